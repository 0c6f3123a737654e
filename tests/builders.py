"""Small cycler installations built in the tests. All names, times and values
are made up for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from voltaic.schema import TABLE_SCHEMAS, TICKS_PER_SECOND
from voltaic.tables import CyclerTables

B = 1_500_000_000


def tick(s: float, base: int = B) -> int:
    """Ticks of `s` seconds after `base` (exact for whole and tenth seconds)."""
    return (base * TICKS_PER_SECOND) + int(round(s * TICKS_PER_SECOND))


RUN_WINDOWS_FULL = T.StructType([
    *TABLE_SCHEMAS["run_windows"].fields,
    T.StructField("schedule_file", T.StringType()),
    T.StructField("creator", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("cell_mass_g", T.DoubleType()),
])


def make_tables(spark: SparkSession, **rows) -> CyclerTables:
    """Tables from lists of tuples in declared column order; missing tables
    are empty. run_windows rows may carry the four extra catalog columns."""
    frames = {}
    for name, schema in TABLE_SCHEMAS.items():
        data = rows.get(name, [])
        if name == "run_windows":
            data = [tuple(r) + (None,) * (9 - len(r)) for r in data]
            schema = RUN_WINDOWS_FULL
        frames[name] = spark.createDataFrame(data, schema)
    return CyclerTables.from_frames(**frames)


def golden_tables(spark: SparkSession) -> CyclerTables:
    """Test 7 ('cellA') on channel 0, one window from B to B+100 over
    databases r1 and r2."""
    steps = [("r1", 10, 1, 1), ("r1", 11, 1, 1), ("r1", 20, 2, 1), ("r1", 30, 1, 1),
             ("r2", 60, 1, 2)]
    readings = [("r1", 0, 22, 9.0), ("r1", 5, 22, 0.0), ("r1", 5, 21, 3.0), ("r1", 12, 22, 1.0),
                ("r1", 12, 22, 7.0), ("r1", 12, 23, 0.5), ("r1", 20, 21, 3.5),
                ("r1", 25, 22, -2.0), ("r1", 25, 24, 0.25), ("r1", 35, 22, -1.0),
                ("r2", 50, 22, -1.0), ("r2", 50, 21, 2.5), ("r2", 65, 22, 2.0),
                ("r2", 65, 30, 0.125), ("r2", 100, 22, 9.0)]
    aux = [("r1", 15, 1, 30.0), ("r1", 33, 1, 32.0)]
    return make_tables(
        spark,
        tests=[(7, B, "cellA")],
        test_channels=[(7, 0)],
        run_windows=[(7, 0, B, B + 100, "r1,r2,")],
        step_events=[(db, 7, 0, tick(s), i, st, cy) for i, (db, s, st, cy) in enumerate(steps)],
        readings=[(db, 0, tick(s), c, i, v) for i, (db, s, c, v) in enumerate(readings)],
        aux_readings=[(db, 0, tick(s), c, i, v) for i, (db, s, c, v) in enumerate(aux)],
    )
