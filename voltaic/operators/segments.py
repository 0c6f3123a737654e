"""Segment scans: fetch each segment's facts, de-duplicate and describe them.

Segments come from `windows.assign_segments`; the scans use the interval join
in `intervals`. Every function here works on all segments at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions import shelf_sensor_ids
from voltaic.functions.steps import pack_step, unpack_cycle, unpack_step
from voltaic.operators.intervals import DEFAULT_MAX_BROADCAST_SEGMENTS, assign_to_segments
from voltaic.schema import AUX_TEMPERATURE, CURRENT_CODE, METRIC_CODES, SEGMENT_KEY
from voltaic.session import materialize

SEG_BOUNDS = [*SEGMENT_KEY, "db", "lo_tick", "hi_tick"]


def scan_readings(readings: DataFrame, segments: DataFrame, segment_rows: int) -> DataFrame:
    """All readings of every code inside each segment (repeats kept)."""
    facts = readings.select("db", "channel_id", "date_time", "data_type", "seq", "data_value")
    return (assign_to_segments(facts, segments.select(*SEG_BOUNDS), segment_rows=segment_rows)
            .select(*SEGMENT_KEY, "date_time", "data_type", "seq", "data_value"))


def scan_step_events(step_events: DataFrame, segments: DataFrame, segment_rows: int) -> DataFrame:
    """Step events inside each segment, matched by channel and time only (the
    event's own test id is not compared), renamed Step_Index and Cycle_Index."""
    facts = step_events.select("db", "channel_id", "date_time", "seq",
                               F.col("step_id").alias("Step_Index"),
                               F.col("cycle_id").alias("Cycle_Index"))
    return (assign_to_segments(facts, segments.select(*SEG_BOUNDS), segment_rows=segment_rows)
            .select(*SEGMENT_KEY, "date_time", "seq", "Step_Index", "Cycle_Index"))


def scan_metric(scanned_readings: DataFrame, code: int = 30, name: str = "Unknown") -> DataFrame:
    """One metric code of each segment as a named series, duplicates kept."""
    return (scanned_readings.where(F.col("data_type") == int(code))
            .select(*SEGMENT_KEY, "date_time", F.col("data_value").alias(name)))


def scan_aux(aux_readings: DataFrame, segments: DataFrame, segment_rows: int,
             code: int = AUX_TEMPERATURE, name: str = "Temperature") -> DataFrame:
    """The cell's own auxiliary series (sensor id = channel id) of one code in
    each segment, one value per tick: the lowest seq wins."""
    facts = (aux_readings.where(F.col("data_type") == int(code))
             .select("db", F.col("aux_ch_id").alias("channel_id"), "date_time", "seq", "data_value"))
    scanned = assign_to_segments(facts, segments.select(*SEG_BOUNDS), segment_rows=segment_rows)
    return (scanned.groupBy(*SEGMENT_KEY, "date_time")
            .agg(F.min_by("data_value", "seq").alias(name)))


def dedup_readings(scanned_readings: DataFrame) -> DataFrame:
    """One reading per segment, code and tick: the value of the lowest seq
    (a null first value stays null)."""
    return (scanned_readings.groupBy(*SEGMENT_KEY, "data_type", "date_time")
            .agg(F.min_by("data_value", "seq").alias("data_value")))


def dedup_steps(scanned_steps: DataFrame) -> DataFrame:
    """Each segment's earliest event of every (step, cycle) pair; re-entering
    a pair later in the segment is dropped. Where kept events share a tick,
    the highest (cycle, step) wins."""
    firsts = (scanned_steps.groupBy(*SEGMENT_KEY, "Step_Index", "Cycle_Index")
              .agg(F.min("date_time").alias("date_time")))
    top = F.max(pack_step("Cycle_Index", "Step_Index")).alias("_st")
    return (firsts.groupBy(*SEGMENT_KEY, "date_time").agg(top)
            .select(*SEGMENT_KEY, "date_time", unpack_step(F.col("_st")).alias("Step_Index"),
                    unpack_cycle(F.col("_st")).alias("Cycle_Index")))


def has_code_column(code: int) -> str:
    return f"has_{int(code)}"


def segment_stats(scanned_readings: DataFrame, *more: F.Column) -> DataFrame:
    """Per segment with readings: row count, first and last tick (any code,
    unknown ones included) and, for every metric code, whether it occurs
    (a row with a null value counts), and any `more` aggregates."""
    flags = [F.bool_or(F.col("data_type") == c).alias(has_code_column(c)) for c in METRIC_CODES]
    return scanned_readings.groupBy(*SEGMENT_KEY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("date_time").alias("min_tick"),
        F.max("date_time").alias("max_tick"),
        *flags, *more)


def content_marks(*columns: str) -> list[F.Column]:
    """Aggregates that tell sets of rows apart, whatever their order: the number of rows and the
    sums of both halves of a 64-bit hash of the columns."""
    h = F.xxhash64(*columns)
    return [F.count(F.lit(1)), F.sum(F.shiftrightunsigned(h, 32)), F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF).cast("long")))]


def default_missing_metrics(stats: DataFrame) -> DataFrame:
    """A 0 at the segment's first reading tick for every metric other than
    current that the segment never logged."""
    codes = [c for c in METRIC_CODES if c != CURRENT_CODE]
    absent = F.array(*[F.when(~F.col(has_code_column(c)), F.lit(c)) for c in codes])
    return (stats.select(*SEGMENT_KEY, "min_tick", F.explode(F.array_compact(absent)).alias("data_type"))
            .select(*SEGMENT_KEY, F.col("data_type").cast("int").alias("data_type"),
                    F.col("min_tick").alias("date_time"), F.lit(0.0).alias("data_value")))


def pivot_readings(scanned_readings: DataFrame) -> DataFrame:
    """Long to wide: one row per segment and tick that has a reading of a
    metric code, one column per metric, of repeated readings the lowest seq. Unknown
    codes are left out, and a metric the segment never logged stays missing.
    De-duplication and pivot are one grouping."""
    known = scanned_readings.where(F.col("data_type").isin(list(METRIC_CODES)))
    return known.groupBy(*SEGMENT_KEY, "date_time").agg(*_metric_values())


def _metric_values() -> list[F.Column]:
    return [F.min_by("data_value", F.when(F.col("data_type") == c, F.col("seq"))).alias(n)
            for c, n in METRIC_CODES.items()]


def pivot_with_defaults(scanned_readings: DataFrame, segment_rows: int,
                        max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_SEGMENTS) -> DataFrame:
    """`pivot_readings`, with 0 at the segment's first reading of any code for every metric but
    current that the segment never logged.

    The readings are scanned and shuffled once. The pivot is stored, and which metrics
    a segment lacks is found from it. `segment_rows`, the number of segments, decides whether that
    small table is broadcast."""
    has = {c: has_code_column(c) for c in METRIC_CODES}
    wide = materialize(scanned_readings.groupBy(*SEGMENT_KEY, "date_time").agg(
        *_metric_values(), *[F.bool_or(F.col("data_type") == c).alias(h) for c, h in has.items()]))
    found = wide.groupBy(*SEGMENT_KEY).agg(F.min("date_time").alias("_first"),
                                           *[F.bool_or(h).alias(f"_{h}") for h in has.values()])
    rows = wide.join(F.broadcast(found) if segment_rows <= max_broadcast_rows else found, SEGMENT_KEY)
    lacks = {c: (F.col("date_time") == F.col("_first")) & ~F.col(f"_{h}") for c, h in has.items() if c != CURRENT_CODE}
    given = reduce(Column.__or__, [*[F.col(h) for h in has.values()], *lacks.values()])
    return rows.where(given).select(
        *SEGMENT_KEY, "date_time",
        *[F.when(lacks[c], 0.0).otherwise(F.col(f"`{n}`")).alias(n) if c in lacks else F.col(f"`{n}`")
          for c, n in METRIC_CODES.items()])


def distinct_data_types(scanned_readings: DataFrame) -> DataFrame:
    """The codes present in each segment, unknown ones included."""
    return scanned_readings.select(*SEGMENT_KEY, "data_type").distinct()


def skip_empty_segments(segments: DataFrame, stats: DataFrame) -> DataFrame:
    """Only segments holding at least one reading, with their reading count."""
    return (segments.join(stats.select(*SEGMENT_KEY, "readings"), SEGMENT_KEY)
            .select(*SEGMENT_KEY, "db", "readings"))


def filter_channel_range(readings: DataFrame, windows: DataFrame, window_rows: int) -> DataFrame:
    """Readings of each window's channel strictly inside its unextended tick
    range, any database. `windows` has test_id, channel_id, window_seq,
    lo_tick and hi_tick."""
    facts = readings.select("db", "channel_id", "date_time", "data_type", "seq", "data_value")
    segs = windows.select("test_id", "channel_id", "window_seq", "lo_tick", "hi_tick")
    return (assign_to_segments(facts, segs, segment_rows=window_rows, match_db=False)
            .select("test_id", "channel_id", "window_seq", "db", "date_time", "data_type", "seq",
                    "data_value"))


def scan_sensors(aux_readings: DataFrame, segments: DataFrame, segment_rows: int,
                 code: int = AUX_TEMPERATURE, with_cell: bool = False, carried: Sequence[str] = ()) -> DataFrame:
    """Readings of one code from the two shelf sensors of each segment's
    channel band (sensor 1 and 2) and, `with_cell`, from the cell's own sensor
    (sensor 0), repeats kept. One interval join serves all sensors: each
    segment is listed once per sensor id. Columns: the segment key (with the
    cell's channel), the `carried` columns of `segments`, sensor, aux_ch_id, date_time, seq,
    data_value."""
    id1, id2 = shelf_sensor_ids("channel_id")
    targets = [F.struct(F.lit(1).alias("sensor"), id1.alias("aux_ch_id")),
               F.struct(F.lit(2).alias("sensor"), id2.alias("aux_ch_id"))]
    if with_cell:
        targets.insert(0, F.struct(F.lit(0).alias("sensor"), F.col("channel_id").alias("aux_ch_id")))
    sensors = segments.select(*SEG_BOUNDS, *carried, F.explode(F.array(*targets)).alias("_s"))
    sensors = sensors.select(*SEG_BOUNDS, *carried,
                             F.col("_s.sensor").cast("int").alias("sensor"),
                             F.col("_s.aux_ch_id").alias("aux_ch_id"),
                             F.col("channel_id").alias("cell_channel_id"))
    # The interval join matches on the sensor id, so it stands in the channel column.
    sensors = sensors.drop("channel_id").withColumn("channel_id", F.col("aux_ch_id"))
    facts = (aux_readings.where(F.col("data_type") == int(code))
             .select("db", F.col("aux_ch_id").alias("_sensor_ch"), "date_time", "seq", "data_value"))
    scanned = assign_to_segments(facts, sensors, segment_rows=len(targets) * segment_rows,
                                 channel_col="_sensor_ch")
    return scanned.select("test_id", F.col("cell_channel_id").alias("channel_id"), "window_seq",
                          "db_pos", *carried, "sensor", "aux_ch_id", "date_time", "seq", "data_value")


def shelf_temperatures(aux_readings: DataFrame, segments: DataFrame, segment_rows: int,
                       code: int = AUX_TEMPERATURE) -> DataFrame:
    """The two shelf sensors of each segment's channel band, de-duplicated
    per (segment, sensor, tick) by lowest seq."""
    return (scan_sensors(aux_readings, segments, segment_rows, code)
            .groupBy(*SEGMENT_KEY, "sensor", "aux_ch_id", "date_time")
            .agg(F.min_by("data_value", "seq").alias("value")))
