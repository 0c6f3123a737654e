"""Run-window operators: ordering, stop resolution and extension, high-water
marks and segments.

A run window is one start/stop interval of a run on a channel; a segment is
one window in one of the result databases it lists. Segments are the scope of
de-duplication, alignment and filling in the time series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions import (database_list, latest_database as _latest_db,
                               resolve_open_stop as _resolve, seconds_to_ticks,
                               ticks_to_seconds)
from voltaic.schema import CHANNEL_KEY, SEGMENT_KEY

_WINDOW_ORDER = ("first_start", "last_end", "dbs")


def order_run_windows(run_windows: DataFrame) -> DataFrame:
    """Add window_seq (1-based, by first_start, last_end, dbs within a run and
    channel) and windows (the pair's window count). All columns are kept."""
    pair = Window.partitionBy(*CHANNEL_KEY)
    return (run_windows
            .withColumn("window_seq", F.row_number().over(pair.orderBy(*_WINDOW_ORDER)))
            .withColumn("windows", F.count(F.lit(1)).over(pair)))


def resolve_open_stop(run_windows: DataFrame, now: int) -> DataFrame:
    """Add stop: last_end, or the pass clock `now` for a running window."""
    return run_windows.withColumn("stop", _resolve("last_end", now))


def convert_ticks(run_windows: DataFrame, now: int) -> DataFrame:
    """Add the window's exact tick bounds lo_tick and hi_tick (open stops
    resolved to `now`, no extension)."""
    return (run_windows
            .withColumn("lo_tick", seconds_to_ticks("first_start"))
            .withColumn("hi_tick", seconds_to_ticks(_resolve("last_end", now))))


def explode_databases(run_windows: DataFrame) -> DataFrame:
    """One row per listed result database with its 0-based db_pos."""
    return run_windows.select("*", F.posexplode(database_list("dbs")).alias("db_pos", "db"))


def latest_database(run_windows: DataFrame) -> DataFrame:
    """Per run and channel, the database the restart check reads: the last
    database listed by the first window (window_seq 1)."""
    first = F.min(F.struct(*_WINDOW_ORDER)).alias("first")
    return (run_windows.groupBy(*CHANNEL_KEY).agg(first)
            .select(*CHANNEL_KEY, _latest_db(F.col("first.dbs")).alias("db")))


def last_event_time(step_events: DataFrame) -> DataFrame:
    """The latest step event of each run in each database, any channel."""
    return step_events.groupBy("db", "test_id").agg(F.max("date_time").alias("last_tick"))


def extend_stop_time(run_windows: DataFrame, step_events: DataFrame) -> DataFrame:
    """Detect runs that restarted after their recorded stop.

    Per run and channel with no running window: if the run's latest event in
    the first window's last database is after the greatest stop m (and m > 0),
    the lowest-numbered window ending at m gets that event's tick as its stop.
    Everything is compared in exact ticks. Returns every window with
    window_seq, stop_tick and extended, plus all catalog columns.

    The per-pair values are window functions over one partitioning of the
    catalog by run and channel; the events are one partial aggregation.
    """
    pair = Window.partitionBy(*CHANNEL_KEY)
    whole = pair.orderBy("window_seq").rowsBetween(Window.unboundedPreceding,
                                                   Window.unboundedFollowing)
    ordered = (order_run_windows(run_windows)
               .withColumn("_open", F.bool_or(F.col("last_end") == 0).over(pair))
               .withColumn("_m", F.max("last_end").over(pair))
               .withColumn("_db", _latest_db(F.first("dbs").over(whole))))
    ordered = ordered.withColumn(
        "_target", F.min(F.when(F.col("last_end") == F.col("_m"), F.col("window_seq"))).over(pair))
    events = last_event_time(step_events).select(
        F.col("db").alias("_db"), F.col("test_id"), F.col("last_tick"))
    out = ordered.join(events, ["_db", "test_id"], "left")
    restarted = (~F.col("_open") & F.col("last_tick").isNotNull() & (F.col("_m") > 0)
                 & (F.col("last_tick") > seconds_to_ticks("_m")))
    extended = F.coalesce(restarted & (F.col("window_seq") == F.col("_target")), F.lit(False))
    return (out.withColumn("extended", extended)
            .withColumn("stop_tick", F.when(F.col("extended"), F.col("last_tick"))
                        .otherwise(seconds_to_ticks("last_end")))
            .drop("_open", "_m", "_target", "last_tick", "_db"))


def channel_high_water(extended_windows: DataFrame) -> DataFrame:
    """Per run and channel: 0 while any window is running, else the greatest
    (possibly extended) stop in seconds."""
    return extended_windows.groupBy(*CHANNEL_KEY).agg(
        F.when(F.bool_or(F.col("last_end") == 0), F.lit(0.0))
        .otherwise(ticks_to_seconds(F.max("stop_tick"))).alias("last_time"))


def assign_segments(extended_windows: DataFrame, now: int) -> DataFrame:
    """One segment per window and listed database, with the exclusive tick
    bounds (lo_tick, hi_tick) a fact must fall strictly inside."""
    hi = F.when(F.col("last_end") == 0, seconds_to_ticks(F.lit(int(now)))).otherwise(F.col("stop_tick"))
    return (explode_databases(extended_windows)
            .select(*SEGMENT_KEY[:3], F.col("db_pos").cast("int").alias("db_pos"), "db",
                    seconds_to_ticks("first_start").alias("lo_tick"), hi.alias("hi_tick")))


def pending_windows(extended_windows: DataFrame, state: DataFrame, now: int) -> DataFrame:
    """Windows that end after the item's stored high-water mark. `state` has
    test_id, channel_id, name and prev_last_time."""
    stop = F.when(F.col("last_end") == 0, F.lit(float(now))).otherwise(ticks_to_seconds("stop_tick"))
    return (extended_windows.join(state, CHANNEL_KEY)
            .withColumn("stop", stop)
            .where(F.col("stop") > F.col("prev_last_time"))
            .select("name", "test_id", "channel_id", "window_seq", "first_start", "stop",
                    "prev_last_time"))


def join_run_windows(items: DataFrame, run_windows: DataFrame) -> DataFrame:
    """Every work item with each of its run windows (repeats kept)."""
    return (items.select("name", *CHANNEL_KEY).join(run_windows, CHANNEL_KEY)
            .select("name", *CHANNEL_KEY, "first_start", "last_end", "dbs"))


def scan_metadata(items: DataFrame, run_windows: DataFrame) -> DataFrame:
    """Every catalog column of each work item's run windows, as stored."""
    cols = [c for c in run_windows.columns if c not in CHANNEL_KEY]
    return (items.select("name", *CHANNEL_KEY).join(run_windows, CHANNEL_KEY)
            .select("name", *CHANNEL_KEY, *cols))
