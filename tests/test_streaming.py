"""The refresh stream over fact files landed in two rounds (with a restart
from the stream checkpoint between them) leaves the same series exports as a
batch rebuild over all facts."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.builders import make_tables, tick
from voltaic.plans.export import ExportLayout
from voltaic.plans.timeseries import channel_timeseries
from voltaic.schema import SERIES_COLUMNS
from voltaic.sources.csv_export import read_partitioned_csv
from voltaic.streaming import LandedFacts, start_refresh
from voltaic.tables import CyclerTables
from voltaic.testing import compare_frames

NOW = 1788220800
SERIES_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("Data_Point", T.LongType())]
    + [T.StructField(c, T.IntegerType() if c in ("Step_Index", "Cycle_Index") else T.DoubleType())
       for c in SERIES_COLUMNS])


def _land(tables, landed, dbs):
    for name, path in landed.paths().items():
        df = getattr(tables, name).where(F.col("db").isin(dbs))
        df.write.mode("append").partitionBy("db").parquet(path)


def test_stream_equals_batch_rebuild(spark, data_dir, tmp_path):
    tables = CyclerTables.from_parquet(spark, os.path.join(data_dir, "sf0.001"))
    dbs = sorted(r[0] for r in tables.readings.select("db").distinct().collect())
    half = len(dbs) // 2
    landed = LandedFacts(*(str(tmp_path / "landing" / t)
                           for t in ("step_events", "readings", "aux_readings")))
    layout = ExportLayout(str(tmp_path / "exports"))

    for part in (dbs[:half], dbs[half:]):
        _land(tables, landed, part)
        q = start_refresh(spark, tables, landed, layout, now=lambda: NOW)
        q.awaitTermination(600)
        assert q.exception() is None

    got = read_partitioned_csv(spark, layout.series, SERIES_SCHEMA).toPandas()
    want = (channel_timeseries(tables, NOW).select("name", "Data_Point", *[F.col(f"`{c}`") for c in SERIES_COLUMNS])
            .toPandas())
    problems = compare_frames(got, want)
    assert not problems, problems[:5]


def test_event_on_one_channel_and_new_test_refresh_exports(spark, tmp_path):
    """A late event extends the stop of the test's other channel, and a test added to the
    catalog between two batches is exported."""
    def catalog_rows(tests):
        return make_tables(spark, tests=[(t, 10, f"t{t}") for t in tests],
                           test_channels=[(t, c) for t in tests for c in (3 * t, 3 * t + 1)],
                           run_windows=[(t, c, 10, 20, "d1,") for t in tests for c in (3 * t, 3 * t + 1)])

    def events(*rows):
        return make_tables(spark, step_events=[("d1", t, c, tick(s, 0), s, 1, 1) for t, c, s in rows],
                           readings=[("d1", c, tick(s, 0), 22, 100 * c + s, 1.0) for c in (3, 4, 6)
                                     for s in (12, 15, 25)] if len(rows) > 1 else [])

    root = str(tmp_path / "catalog")
    landed = LandedFacts(*(str(tmp_path / "landing" / t) for t in ("step_events", "readings", "aux_readings")))
    layout = ExportLayout(str(tmp_path / "exports"))

    def save(tests):
        tables = catalog_rows(tests)
        for name in ("tests", "test_channels", "run_windows", "export_state", "excluded_tests"):
            getattr(tables, name).write.mode("overwrite").parquet(f"{root}/{name}.parquet")

    def refresh(facts):
        _land(facts, landed, ["d1"])
        for path in landed.paths().values():
            os.makedirs(path, exist_ok=True)
        query = start_refresh(spark, catalog, landed, layout, now=lambda: 1_000)
        query.awaitTermination(600)
        assert query.exception() is None
        rows = read_partitioned_csv(spark, layout.series, SERIES_SCHEMA).groupBy("name").count().collect()
        return {r["name"]: r["count"] for r in rows}

    save([1])
    catalog = CyclerTables.from_parquet(spark, root)
    assert refresh(events((1, 3, 11), (1, 4, 11))) == {"t1_CH4": 2, "t1_CH5": 2}
    save([1, 2])
    assert refresh(events((1, 4, 30)))["t1_CH4"] == 3
    assert refresh(events((2, 6, 11)))["t2_CH7"] == 2
