"""The channel time series: one wide, filled, labelled row per sample tick.

For every work item (a channel of the latest run of a test) and each of its
run windows and listed result databases (a segment):

* readings are de-duplicated per code and tick (lowest seq wins) and pivoted
  to one column per metric; ticks that carry only unknown codes give no row;
* the cell temperature (auxiliary sensor with the channel's id) and the step
  events (first event of each step/cycle pair) are aligned on exact ticks, so
  a tick with only a temperature or only a step still gives a row;
* every column is filled forward and then backward within the segment; a
  metric the segment never logged is 0 throughout (current excepted);
* Step_Time is the time since the step event in force, Test_Time the time since
  the first aligned row of the window's first non-empty segment;
* rows at a step event's own tick are dropped after filling, and Data_Point
  numbers the remaining rows 0, 1, ... across the item's windows and databases.

Plan: facts are joined to segments without a shuffle (broadcast of a counted
segment table), then readings, temperatures, steps and default anchors are
unioned and shuffled once by (segment, chunk). A chunk is a tick range that holds
about a given number of readings, so a busy channel or a burst of samples spreads over
many tasks. De-duplication, pivot, alignment, fill and numbering within the chunk run in
the stage behind that shuffle, and its rows are stored (`write_rows`). What depends on other
chunks, segments and windows is a small table, which is joined to the stored rows
without shuffling them again (`placed_series`). Stored rows of a segment therefore stay
valid while its own facts do not change (see `plans.series_store`).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.functions import ticks_to_seconds
from voltaic.functions.steps import pack_step, unpack_cycle, unpack_step
from voltaic.operators.catalog import work_list
from voltaic.operators.fill import (chunk_carry, chunk_edges, chunk_offsets, chunk_ranges, local_fill,
                                   resolve_fill, with_carry)
from voltaic.operators.intervals import (DEFAULT_BUCKET_TICKS, DEFAULT_MAX_BROADCAST_SEGMENTS,
                                         assign_to_segments)
from voltaic.operators.segments import (SEG_BOUNDS, has_code_column, scan_readings,
                                        segment_stats)
from voltaic.operators.windows import assign_segments, extend_stop_time
from voltaic.schema import (AUX_TEMPERATURE, AUX_VOLTAGE, CHANNEL_KEY, CURRENT_CODE, METRIC_CODES,
                            SEGMENT_KEY, WINDOW_KEY)
from voltaic.session import materialize, work_dir
from voltaic.tables import CyclerTables


@dataclass(frozen=True)
class SeriesOptions:
    """Tuning of the series plan.

    chunk_rows: target number of reading rows per fill chunk; it bounds the
        rows one task sorts and scans for a single segment.
    max_broadcast_segments: largest segment table that is broadcast to the
        fact scans; larger ones use the bucketed shuffle join.
    bucket_ticks: tick bucket of that shuffle join.
    temperature_code: auxiliary code of the cell temperature.
    extended: the extended layout, which adds the cell's auxiliary voltage
        (aligned and filled like the temperature) and the constant columns
        AC_Impedance, Is_FC_Data and ACI_Phase_Angle (0).
    """

    chunk_rows: int = 2_000_000
    max_broadcast_segments: int = DEFAULT_MAX_BROADCAST_SEGMENTS
    bucket_ticks: int = DEFAULT_BUCKET_TICKS
    temperature_code: int = AUX_TEMPERATURE
    extended: bool = False

    @property
    def fill_columns(self) -> list[str]:
        return [*_FILL, "_auxv"] if self.extended else list(_FILL)


_METRIC = {code: f"_m{code}" for code in METRIC_CODES}
_CHUNK_KEY = [*SEGMENT_KEY, "chunk"]
# Stored rows keep the window number that they were built with.
STORED_KEY = ["build", "test_id", "channel_id", "stored_seq", "db_pos"]
_FILL = [*_METRIC.values(), "_temp", "_st", "_marker"]


def series_segments(tables: CyclerTables, now: int, items: DataFrame) -> DataFrame:
    """Segments of the given work items (name, test_id, channel_id), with exact
    (possibly extended) bounds and the item's name."""
    ext = extend_stop_time(tables.run_windows, tables.step_events)
    return assign_segments(ext, now).join(items.select("name", *CHANNEL_KEY), CHANNEL_KEY)


MAX_PRUNED_KEYS = 1_000


def facts_within(tables: CyclerTables, segments: DataFrame) -> tuple[int, CyclerTables]:
    """The number of segments, and the tables with their facts restricted to the segments'
    time range, databases and channels. The bounds are literals, so they reach the file scans
    and skip partitions and row groups; long lists of databases or channels are left out."""
    n, lo, hi, *keys = segments.agg(
        F.count("*"), F.min("lo_tick"), F.max("hi_tick"), F.approx_count_distinct("db"),
        F.approx_count_distinct("channel_id")).first()
    if not n:
        return 0, tables
    bound = (F.col("date_time") > lo) & (F.col("date_time") < hi)
    on_channel = bound
    if max(keys) < MAX_PRUNED_KEYS:
        dbs, channels = segments.agg(F.collect_set("db"), F.collect_set("channel_id")).first()
        bound = bound & F.col("db").isin(dbs)
        on_channel = bound & F.col("channel_id").isin(channels)
    return n, tables.with_tables(readings=tables.readings.where(on_channel),
                                 step_events=tables.step_events.where(on_channel),
                                 aux_readings=tables.aux_readings.where(bound))


def live_segments(tables: CyclerTables, segments: DataFrame, segment_rows: int) -> DataFrame:
    """Segments that hold readings, with their reading statistics."""
    stats = segment_stats(scan_readings(tables.readings, segments, segment_rows))
    return segments.join(stats, SEGMENT_KEY)


def _ranges(tables: CyclerTables, live: DataFrame, live_rows: int, options: SeriesOptions) -> DataFrame:
    """The chunks of every live segment, as segments of their own."""
    def ticks(crowded: DataFrame) -> DataFrame:
        return assign_to_segments(tables.readings.select("db", "channel_id", "date_time"), crowded.select(*SEG_BOUNDS),
                                  segment_rows=live_rows, max_broadcast_rows=options.max_broadcast_segments,
                                  bucket_ticks=options.bucket_ticks)

    counted = live.select(*SEG_BOUNDS, "min_tick", F.col("readings").alias("rows"))
    return chunk_ranges(counted, ticks, options.chunk_rows)


def _long_rows(tables: CyclerTables, live: DataFrame, live_rows: int,
               options: SeriesOptions) -> DataFrame:
    """Readings, temperatures, first step events and default anchors of every
    live segment in one long table, each row tagged with its chunk."""
    ranges = materialize(_ranges(tables, live, live_rows, options))
    n_ranges = ranges.count()

    def assign(facts: DataFrame) -> DataFrame:
        return assign_to_segments(facts, ranges, segment_rows=n_ranges,
                                  max_broadcast_rows=options.max_broadcast_segments,
                                  bucket_ticks=options.bucket_ticks)

    def shape(df: DataFrame, **cols: F.Column) -> DataFrame:
        nulls = {"code": T.IntegerType(), "seq": T.LongType(), "value": T.DoubleType(),
                 "acode": T.IntegerType(), "tseq": T.LongType(), "tval": T.DoubleType(),
                 "st": T.LongType()}
        return df.select(*SEGMENT_KEY, cols.pop("chunk", F.col("chunk")).alias("chunk"),
                         cols.pop("date_time", F.col("date_time")).alias("date_time"),
                         *[cols.get(n, F.lit(None).cast(t)).alias(n) for n, t in nulls.items()])

    readings = assign(tables.readings.where(F.col("data_type").isin(list(METRIC_CODES)))
                      .select("db", "channel_id", "date_time", "data_type", "seq", "data_value"))
    readings = shape(readings, code=F.col("data_type"), seq=F.col("seq"), value=F.col("data_value"))

    aux_codes = [int(options.temperature_code)] + ([AUX_VOLTAGE] if options.extended else [])
    temps = assign(tables.aux_readings.where(F.col("data_type").isin(aux_codes))
                   .select("db", F.col("aux_ch_id").alias("channel_id"), "date_time",
                           F.col("data_type").alias("acode"), F.col("seq").alias("tseq"),
                           F.col("data_value").alias("tval")))
    temps = shape(temps, acode=F.col("acode"), tseq=F.col("tseq"), tval=F.col("tval"))

    steps = assign(tables.step_events.select("db", "channel_id", "date_time", "step_id", "cycle_id"))
    steps = (steps.groupBy(*SEGMENT_KEY, "step_id", "cycle_id")
             .agg(F.min("date_time").alias("date_time"), F.min("chunk").alias("chunk")))
    steps = shape(steps, st=pack_step("cycle_id", "step_id"))

    absent = F.lit(False)
    for code in METRIC_CODES:
        if code != CURRENT_CODE:
            absent = absent | ~F.col(has_code_column(code))
    anchors = shape(live.where(absent), chunk=F.lit(0), date_time=F.col("min_tick"))

    return readings.unionByName(temps).unionByName(steps).unionByName(anchors)


def write_rows(tables: CyclerTables, live: DataFrame, root: str, options: SeriesOptions = SeriesOptions()) -> str:
    """Build the rows of the live segments and store them under `root` as a new build, whose
    name is returned.

    `rows` has a row per aligned tick: whether it is kept (no step event's own tick), how many
    kept rows the chunk has up to it, and the columns filled forward within the chunk.
    `edges` has a row per chunk: its first tick, kept rows and first and last values."""
    fill = options.fill_columns

    def aux(code: int) -> F.Column:
        return F.min_by("tval", F.when(F.col("acode") == int(code), F.col("tseq")))

    extra = [aux(AUX_VOLTAGE).alias("_auxv")] if options.extended else []
    rows = (_long_rows(tables, live, live.count(), options)
            .repartition(*_CHUNK_KEY)
            .groupBy(*_CHUNK_KEY, "date_time")
            .agg(*[F.min_by("value", F.when(F.col("code") == c, F.col("seq"))).alias(_METRIC[c])
                   for c in METRIC_CODES],
                 aux(options.temperature_code).alias("_temp"),
                 *extra,
                 F.max("st").alias("_st"))
            .withColumns({"_marker": F.when(F.col("_st").isNotNull(), F.col("date_time")),
                          "kept": F.col("_st").isNull()}))
    rows = local_fill(rows, _CHUNK_KEY, "date_time", fill, rank=F.col("kept"))
    build = f"b{uuid.uuid4().hex}"
    rows.withColumnRenamed("window_seq", "stored_seq").write.parquet(f"{root}/rows/build={build}")
    chunks = (_stored(tables.spark, root, "rows", build).groupBy(*STORED_KEY[1:], "chunk")
              .agg(*chunk_edges(fill, "date_time"),
                   F.min("date_time").alias("_min_tick"),
                   F.count(F.when(F.col("kept"), F.lit(1))).alias("_kept")))
    chunks.write.parquet(f"{root}/edges/build={build}")
    return build


def _stored(spark: SparkSession, root: str, part: str, build: str | None = None) -> DataFrame:
    """One part of a build, or of all builds with the build as a column."""
    return spark.read.parquet(f"{root}/{part}/build={build}" if build else f"{root}/{part}")


def placed_series(spark: SparkSession, root: str, live: DataFrame,
                  options: SeriesOptions = SeriesOptions()) -> DataFrame:
    """The series of segments whose rows are stored under `root`: Data_Point and Test_Time follow
    the segments given, wherever their rows come from.

    `live` has the segment key, the item's name, the metrics' presence and, as build and
    stored_seq, the build that holds the rows and the window number there."""
    codes = list(METRIC_CODES)
    fill = options.fill_columns
    has_cols = [has_code_column(c) for c in codes]
    chunks = materialize(_stored(spark, root, "edges").join(
        live.select(*STORED_KEY, "window_seq", "name", *has_cols), STORED_KEY))
    n_chunks = chunks.count()
    chunks = chunk_carry(chunks.repartition(*CHANNEL_KEY), SEGMENT_KEY, "chunk", fill)
    chunks = chunk_offsets(chunks, CHANNEL_KEY, ["window_seq", "db_pos", "chunk"], "_kept")
    first_row = (Window.partitionBy(*WINDOW_KEY).orderBy("db_pos", "chunk")
                 .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    chunks = chunks.withColumn("_origin", F.first("_min_tick").over(first_row))
    key = [*STORED_KEY, "chunk"]
    carry = chunks.select(*key, "window_seq", "name", "_origin", "_offset", *has_cols,
                          *[f"_in_{c}" for c in fill], *[f"_head_{c}" for c in fill])
    out = with_carry(_stored(spark, root, "rows").where("kept"), carry, key, n_chunks)
    step = resolve_fill("_st")
    marker = resolve_fill("_marker")
    metrics = {}
    for code, name in METRIC_CODES.items():
        value = resolve_fill(_METRIC[code])
        if code != CURRENT_CODE:
            value = F.coalesce(value, F.when(~F.col(has_code_column(code)), F.lit(0.0)))
        metrics[name] = value
    return out.select(
        "name", *SEGMENT_KEY, "date_time",
        (F.col("_offset") + F.col("rank") - 1).cast("long").alias("Data_Point"),
        ticks_to_seconds(F.col("date_time") - F.col("_origin")).alias("Test_Time"),
        ticks_to_seconds("date_time").alias("DateTime"),
        ticks_to_seconds(F.col("date_time") - marker).alias("Step_Time"),
        unpack_step(step).alias("Step_Index"),
        unpack_cycle(step).alias("Cycle_Index"),
        *[v.alias(n) for n, v in metrics.items()],
        *([F.lit(0).alias(c) for c in ("Is_FC_Data", "AC_Impedance", "ACI_Phase_Angle")]
          if options.extended else []),
        resolve_fill("_temp").alias("Temperature"),
        *([resolve_fill("_auxv").alias("Aux_Voltage")] if options.extended else []),
    )


def segment_series(tables: CyclerTables, now: int, items: DataFrame | None = None,
                   options: SeriesOptions = SeriesOptions()) -> DataFrame:
    """The series of every work item (default: the work list), with the item's
    name, the segment and tick of each row, Data_Point and the 14 series columns. `now` resolves running
    windows and is fixed once per call. The rows are built and stored here; reading the
    result joins them with a small table."""
    if items is None:
        items = work_list(tables.tests, tables.test_channels, tables.excluded_tests)
    segments = materialize(series_segments(tables, now, items))
    n_segments, tables = facts_within(tables, segments)
    live = materialize(live_segments(tables, segments, n_segments))
    root = work_dir(tables.spark, "series")
    build = write_rows(tables, live, root, options)
    return placed_series(tables.spark, root, live.withColumns(
        {"build": F.lit(build), "stored_seq": F.col("window_seq")}), options)


def channel_timeseries(tables: CyclerTables, now: int, items: DataFrame | None = None,
                       options: SeriesOptions = SeriesOptions()) -> DataFrame:
    """`segment_series` without the window, database and tick of each row."""
    return segment_series(tables, now, items, options).drop("window_seq", "db_pos", "date_time")
