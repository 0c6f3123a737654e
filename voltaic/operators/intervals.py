"""Interval join of fact rows to the segments that contain them.

A fact belongs to a segment when it has the segment's database and channel and
its tick lies strictly inside (lo_tick, hi_tick). Overlapping windows give a
fact to each of them.

Segments are listed once per coarse tick bucket that they touch, so a fact is
compared only with the segments of its database, channel and bucket, however
long the history of the channel is. That list comes from the catalog and is
small next to the facts. It is broadcast only when its counted size is under a
limit: the facts then stream through the hash join and are never shuffled. Past
the limit both sides are shuffled on the same keys, and the bucket spreads one
busy channel over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.schema import TICKS_PER_SECOND

DEFAULT_MAX_BROADCAST_SEGMENTS = 1_000_000
DEFAULT_BUCKET_TICKS = 86_400 * TICKS_PER_SECOND


def assign_to_segments(facts: DataFrame, segments: DataFrame, *, segment_rows: int,
                       channel_col: str = "channel_id", match_db: bool = True,
                       max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_SEGMENTS,
                       bucket_ticks: int = DEFAULT_BUCKET_TICKS,
                       keep_unassigned: bool = False) -> DataFrame:
    """Join every fact to each segment containing it.

    `facts` needs db, `channel_col` and date_time; `segments` needs db,
    channel_id, lo_tick and hi_tick and may carry more columns (db is needed
    only with `match_db`; without it intervals match on channel alone). `segment_rows`
    is the counted size of `segments`; with the number of buckets they touch it decides the
    join strategy, never the rows. The
    result has every segment column and every fact column except the fact's db
    and channel. With `keep_unassigned`, facts in no segment come too, with their own
    db and channel and nulls in the other segment columns.
    """
    f = facts.withColumnRenamed("db", "_f_db").withColumnRenamed(channel_col, "_f_ch")
    fact_cols = [c for c in f.columns if c not in ("_f_db", "_f_ch")]
    clash = set(fact_cols) & set(segments.columns)
    if clash:
        raise ValueError(f"fact columns clash with segment columns: {sorted(clash)}")
    s = segments.where(F.col("hi_tick") - F.col("lo_tick") > 1)
    in_range = (f["date_time"] > s["lo_tick"]) & (f["date_time"] < s["hi_tick"])
    same = f["_f_ch"] == s["channel_id"]
    if match_db:
        same = same & (f["_f_db"] == s["db"])
    how = "left" if keep_unassigned else "inner"
    first = F.expr(f"(lo_tick + 1) div {int(bucket_ticks)}")
    last = F.expr(f"(hi_tick - 1) div {int(bucket_ticks)}")
    small = segment_rows <= max_broadcast_rows and (
        s.agg(F.sum(last - first + 1)).first()[0] or 0) <= max_broadcast_rows
    s = s.withColumn("_bucket", F.explode(F.sequence(first, last)))
    f = f.withColumn("_f_bucket", F.expr(f"date_time div {int(bucket_ticks)}"))
    joined = f.join(F.broadcast(s) if small else s,
                    same & (f["_f_bucket"] == s["_bucket"]) & in_range, how)
    own = {"db": f["_f_db"].alias("db"), "channel_id": f["_f_ch"].alias("channel_id")} if keep_unassigned else {}
    out = joined.select(*[own.get(c, s[c]) for c in segments.columns], *[f[c] for c in fact_cols])
    if not match_db and "_f_db" in f.columns:
        out = joined.select(*[s[c] for c in segments.columns], f["_f_db"].alias("db"),
                            *[f[c] for c in fact_cols])
    return out
