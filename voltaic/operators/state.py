"""Export state: look up marks, decide what to write, detect stalls, merge.

State has one row per export name (repeats are possible in old state):
last_time, the high-water mark in seconds (-1 never converted, 0 running),
and record_length, the labelled row count of the last export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.schema import CHANNEL_KEY


def lookup_state(items: DataFrame, export_state: DataFrame) -> DataFrame:
    """Each work item's previous mark and count. Repeated names merge to their
    greatest last_time and greatest non-null record_length; a name without
    state gets (-1, 0)."""
    prev = export_state.groupBy("name").agg(
        F.max("last_time").alias("_lt"), F.max("record_length").alias("_rl"),
        F.lit(True).alias("_known"))
    known = F.coalesce(F.col("_known"), F.lit(False))
    return (items.select("name", *CHANNEL_KEY).join(prev, "name", "left")
            .select("name", *CHANNEL_KEY,
                    F.when(known, F.col("_lt")).otherwise(F.lit(-1.0)).alias("prev_last_time"),
                    F.when(known, F.col("_rl")).otherwise(F.lit(0).cast("long")).alias("prev_length")))


def export_decision(state: DataFrame, high_water: DataFrame) -> DataFrame:
    """write is false exactly when 0 < last_time <= prev_last_time: a running
    item (0), a new item (-1) and an item without windows (null) are written."""
    j = state.join(high_water.select(*CHANNEL_KEY, "last_time"), CHANNEL_KEY, "left")
    done = (F.col("last_time") > 0) & (F.col("last_time") <= F.col("prev_last_time"))
    return j.select("name", *CHANNEL_KEY, "last_time", "prev_last_time", "prev_length",
                    (~F.coalesce(done, F.lit(False))).alias("write"))


def record_length(items: DataFrame, series: DataFrame) -> DataFrame:
    """Per item, the number of its series rows with a cycle label (0 when it
    has none)."""
    counts = series.groupBy(*CHANNEL_KEY).agg(F.count("Cycle_Index").alias("_n"))
    return (items.select("name", *CHANNEL_KEY).join(counts, CHANNEL_KEY, "left")
            .select("name", *CHANNEL_KEY,
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("record_length")))


def detect_stalled(decision: DataFrame, lengths: DataFrame, now: int) -> DataFrame:
    """For written items: the new mark is `now` when the labelled row count
    equals the previous one (a null previous count never does), else the
    item's high-water mark."""
    written = decision.where(F.col("write"))
    j = written.join(lengths.select(*CHANNEL_KEY, "record_length"), CHANNEL_KEY, "left")
    rl = F.coalesce(F.col("record_length"), F.lit(0).cast("long"))
    stalled = F.coalesce(rl == F.col("prev_length"), F.lit(False))
    return j.select("name", *CHANNEL_KEY, rl.alias("record_length"), "prev_length",
                    F.when(stalled, F.lit(float(now))).otherwise(F.col("last_time"))
                    .alias("new_last_time"))


def upsert_state(export_state: DataFrame, stalled: DataFrame) -> DataFrame:
    """Old rows of names not written, unchanged and with repeats, plus one new
    row per written item."""
    new = stalled.select("name", F.col("new_last_time").alias("last_time"), "record_length")
    keep = export_state.join(new.select("name"), "name", "left_anti")
    return keep.select("name", "last_time", "record_length").unionByName(new)
