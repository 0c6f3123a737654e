"""Shelf temperatures next to the cell temperature.

Each channel band has two shelf sensors on their own clock. `shelf_exact_join`
keeps the ticks where the cell and both shelf sensors logged; `shelf_asof_join`
pairs every cell reading with the latest reading of each shelf sensor strictly
before it.

The as-of join orders cell and shelf rows by (tick, side) with cell rows first
on equal ticks and takes a running `last(value, ignorenulls)`; no inequality
join is formed. The scan is split into tick chunks per segment
with a small carry table between chunks (see `operators.fill`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.operators.fill import chunk_carry, chunk_edges, chunk_ranges, local_fill, resolve_fill, with_carry
from voltaic.operators.segments import SEG_BOUNDS, scan_sensors
from voltaic.schema import AUX_TEMPERATURE, SEGMENT_KEY
from voltaic.session import materialize

DEFAULT_ASOF_CHUNK_ROWS = 250_000


def shelf_exact_join(aux_readings: DataFrame, segments: DataFrame, segment_rows: int,
                     code: int = AUX_TEMPERATURE) -> DataFrame:
    """Ticks at which the cell and both its shelf sensors logged, with the value of the lowest
    seq of each (maybe null). One scan and one grouping serve all three sensors."""
    raw = scan_sensors(aux_readings, segments, segment_rows, code, with_cell=True)
    values = [F.min_by("data_value", F.when(F.col("sensor") == i, F.col("seq"))).alias(name)
              for i, name in enumerate(["Temperature", "Shelf_Temp", "Shelf_Temp2"])]
    logged = [F.count(F.when(F.col("sensor") == i, 1)).alias(f"_n{i}") for i in range(3)]
    return (raw.groupBy(*SEGMENT_KEY, "date_time").agg(*values, *logged)
            .where("_n0 > 0 and _n1 > 0 and _n2 > 0").drop("_n0", "_n1", "_n2"))


def shelf_asof_join(aux_readings: DataFrame, segments: DataFrame, segment_rows: int,
                    code: int = AUX_TEMPERATURE,
                    chunk_rows: int = DEFAULT_ASOF_CHUNK_ROWS) -> DataFrame:
    """Each cell temperature (one per tick, lowest seq) with the latest
    reading of each shelf sensor strictly before its tick (its value, even a
    null one); cell rows lacking an earlier reading of either sensor are
    dropped. `segments` has the segment key and bounds; `segment_rows` is its
    row count, which decides the interval join and bounds the chunk table.

    Cell and shelf readings come from one interval join. They are shuffled once by (segment,
    chunk) to as many tasks as there are times `chunk_rows` rows, so that a task's share does not
    grow with the table, de-duplicated and filled on that partitioning and stored; only a small table of
    values is carried from chunk to chunk."""
    keys = [*SEGMENT_KEY, "chunk"]

    def readings(of: DataFrame, rows: int, *carried: str) -> DataFrame:
        return scan_sensors(aux_readings, of, rows, code, with_cell=True, carried=carried)

    counts = (readings(segments, segment_rows).groupBy(*SEGMENT_KEY)
              .agg(F.count(F.lit(1)).alias("rows"), F.min("date_time").alias("min_tick")))
    counted = materialize(segments.select(*SEG_BOUNDS).join(counts, SEGMENT_KEY))
    tasks = -(-(counted.agg(F.sum("rows")).first()[0] or 1) // chunk_rows)
    ranges = materialize(chunk_ranges(counted, lambda crowded: readings(crowded, segment_rows), chunk_rows))
    deduped = (readings(ranges, ranges.count(), "chunk")
               .repartition(tasks, *keys)
               .groupBy(*keys, "date_time", "sensor")
               .agg(F.min_by("data_value", "seq").alias("value")))
    # Values are null only where no reading exists: a shelf reading whose value
    # is null (NaN in the source) is carried as NaN and turned back into null.
    nan = F.lit(float("nan"))
    no_value = F.lit(None).cast("double")
    sensor = F.col("sensor")
    # Cell rows come first on equal ticks, and no two rows have the same place.
    rows = deduped.select(*keys, "date_time", (F.col("date_time") * 4 + sensor).alias("_at"),
                          (sensor == 0).alias("_cell"),
                          F.when(sensor == 0, F.col("value")).alias("Temperature"),
                          F.when(sensor == 1, F.coalesce("value", nan)).alias("_s1"),
                          F.when(sensor == 2, F.coalesce("value", nan)).alias("_s2"))
    cols = ["_s1", "_s2"]
    rows = materialize(local_fill(rows, keys, "_at", cols))
    edges = materialize(rows.groupBy(*keys).agg(*chunk_edges(cols, "_at")))
    carry = chunk_carry(edges, SEGMENT_KEY, "chunk", cols, backward=False)
    out = with_carry(rows.where("_cell"), carry.select(*keys, *[f"_in_{c}" for c in cols]), keys, edges.count())
    s1, s2 = resolve_fill("_s1", False), resolve_fill("_s2", False)
    return (out.where(s1.isNotNull() & s2.isNotNull())
            .select(*SEGMENT_KEY, "date_time", "Temperature",
                    F.nanvl(s1, no_value).alias("Shelf_Temp"),
                    F.nanvl(s2, no_value).alias("Shelf_Temp2")))
