"""Which logged readings the exports cover, and when channels logged nothing.

Old result databases are deleted once nothing in them is still needed, so every reading
has to be accounted for: exported, logged for another run, or in no run window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.operators.intervals import assign_to_segments
from voltaic.schema import CHANNEL_KEY, TICKS_PER_SECOND, WINDOW_KEY


def reading_coverage(readings: DataFrame, segments: DataFrame, segment_rows: int, items: DataFrame) -> DataFrame:
    """Per database and channel, its readings and how many are exported, belong to other runs
    only, or to no segment, with the tick range of the last kind.

    Rows equal in seq are one reading, and a reading in several segments counts once. One
    aggregation by seq settles both, so a busy channel is spread over all tasks.
    """
    exported = items.select(*CHANNEL_KEY).distinct().withColumn("exported", F.lit(True))
    bounds = (segments.join(exported, CHANNEL_KEY, "left")
              .select("db", "channel_id", "lo_tick", "hi_tick", F.coalesce("exported", F.lit(False)).alias("exported")))
    placed = assign_to_segments(readings.select("db", "channel_id", "date_time", "seq"), bounds,
                                segment_rows=segment_rows, keep_unassigned=True)
    once = placed.groupBy("db", "channel_id", "seq").agg(
        F.min("date_time").alias("date_time"), F.max("exported").alias("exported"))
    alone = F.col("exported").isNull()
    return once.groupBy("db", "channel_id").agg(
        F.count("*").alias("readings"),
        F.count_if("exported").alias("exported"),
        F.count_if(~F.col("exported")).alias("other_runs"),
        F.count_if(alone).alias("unassigned"),
        F.min(F.when(alone, F.col("date_time"))).alias("first_unassigned"),
        F.max(F.when(alone, F.col("date_time"))).alias("last_unassigned"))


def logging_gaps(readings: DataFrame, windows: DataFrame, window_rows: int, longer_than: int = 3600) -> DataFrame:
    """Times of more than `longer_than` seconds in which a run window's channel logged nothing,
    in any database. A gap starts at the window's start or a reading and ends at the next reading
    (`resumed`) or at the window's stop. `windows` has the window key, lo_tick and hi_tick.

    Two readings in the same stretch of `longer_than` seconds have no gap between them. So the
    readings are first reduced to the first and last of each stretch, before any shuffle, and only
    these are put in order."""
    gap = int(longer_than) * TICKS_PER_SECOND
    bounds = [*WINDOW_KEY, "lo_tick", "hi_tick"]
    logged = assign_to_segments(readings.select("db", "channel_id", "date_time"), windows.select(*bounds),
                                segment_rows=window_rows, match_db=False)
    stretches = (logged.groupBy(*bounds, F.expr(f"(date_time - lo_tick) div {gap}").alias("stretch"))
                 .agg(F.min("date_time").alias("gap_end"), F.max("date_time").alias("last"))
                 .select(*WINDOW_KEY, "lo_tick", "gap_end", "last", F.lit(True).alias("resumed")))
    stops = windows.select(*WINDOW_KEY, "lo_tick", F.col("hi_tick").alias("gap_end"), F.col("hi_tick").alias("last"),
                           F.lit(False).alias("resumed"))
    before = F.lag("last").over(Window.partitionBy(*WINDOW_KEY).orderBy("gap_end"))
    return (stretches.unionByName(stops)
            .withColumn("gap_start", F.coalesce(before, "lo_tick"))
            .where(F.col("gap_end") - F.col("gap_start") > gap)
            .select(*WINDOW_KEY, "gap_start", "gap_end", "resumed"))
