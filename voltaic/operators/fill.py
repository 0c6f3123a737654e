"""Ordered scans split into chunks: forward/backward fill and dense numbering.

An ordered scan over one group (carrying the last value forward, numbering
rows) would put each group in one task, and one busy channel can hold a large
share of all rows. Each group is therefore cut into chunks by its order key.
Every chunk is scanned in its own task; a small table with one row per chunk
carries each chunk's edge values and row counts to the chunks after it. The
rows are never collected anywhere, and the chunk table grows only with the
number of chunks.

Usage: `chunk_ranges` cuts the groups, `local_fill` fills each chunk in the stage that
shuffled the rows, and its result is stored. `chunk_edges` gives the aggregates for the
chunk table, `chunk_carry` turns it into carry-in values, and `resolve_fill` combines them
after `with_carry` joined the carry to the stored rows, which are not shuffled again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.schema import SEGMENT_KEY


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _order(order: str | Sequence[str]) -> list[str]:
    return [order] if isinstance(order, str) else list(order)


def _order_value(order: str | Sequence[str]) -> Column:
    cols = _order(order)
    return F.col(cols[0]) if len(cols) == 1 else F.struct(*cols)


def local_fill(rows: DataFrame, chunk_keys: Sequence[str], order: str | Sequence[str],
               columns: Sequence[str], **counts: Column) -> DataFrame:
    """Replace each column by its last non-null value up to each row within the chunk, rows
    ordered by `order` (one column or several). Each of `counts` names a new column: how many
    rows up to this one meet its condition."""
    w = (Window.partitionBy(*chunk_keys).orderBy(*_order(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    others = [_q(c) for c in rows.columns if c not in columns]
    return rows.select(*others, *[F.last(_q(c), ignorenulls=True).over(w).alias(c) for c in columns],
                       *[F.count(F.when(met, 1)).over(w).alias(name) for name, met in counts.items()])


def chunk_edges(columns: Sequence[str], order: str | Sequence[str]) -> list[Column]:
    """Aggregates giving each chunk's first and last non-null value of every
    column (`_first_<c>`, `_last_<c>`)."""
    aggs = []
    for c in columns:
        present = F.when(_q(c).isNotNull(), _order_value(order))
        aggs.append(F.min_by(_q(c), present).alias("_first_" + c))
        aggs.append(F.max_by(_q(c), present).alias("_last_" + c))
    return aggs


def chunk_carry(chunks: DataFrame, group: Sequence[str], chunk: str,
                columns: Sequence[str], backward: bool = True) -> DataFrame:
    """On the chunk table: `_in_<c>` is the last non-null value of c in any
    earlier chunk of the group; with `backward`, `_head_<c>` is the group's
    first non-null value, which fills the group's leading gap."""
    before = (Window.partitionBy(*group).orderBy(chunk)
              .rowsBetween(Window.unboundedPreceding, -1))
    whole = (Window.partitionBy(*group).orderBy(chunk)
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    cols = [F.last(_q("_last_" + c), ignorenulls=True).over(before).alias("_in_" + c)
            for c in columns]
    if backward:
        cols += [F.first(_q("_first_" + c), ignorenulls=True).over(whole).alias("_head_" + c)
                 for c in columns]
    return chunks.select("*", *cols)


MAX_BROADCAST_CHUNKS = 200_000


def with_carry(rows: DataFrame, carry: DataFrame, keys: Sequence[str], chunks: int) -> DataFrame:
    """Join the chunk table to its rows. `chunks`, its counted size, decides whether it is
    broadcast; only beyond the limit are the rows shuffled."""
    return rows.join(F.broadcast(carry) if chunks <= MAX_BROADCAST_CHUNKS else carry, list(keys))


def resolve_fill(column: str, backward: bool = True) -> Column:
    """The filled value: this chunk's own fill, else the carry from earlier
    chunks, else (backward) the group's first value."""
    parts = [_q(column), _q("_in_" + column)]
    if backward:
        parts.append(_q("_head_" + column))
    return F.coalesce(*parts)


def chunk_offsets(chunks: DataFrame, group: Sequence[str], order: Sequence[str],
                  count: str, alias: str = "_offset") -> DataFrame:
    """Add the number of counted rows in all earlier chunks of the group, so a
    row's dense number is its offset plus its rank within the chunk."""
    before = (Window.partitionBy(*group).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return chunks.withColumn(alias, F.coalesce(F.sum(count).over(before), F.lit(0)).cast("long"))


def chunk_ranges(segments: DataFrame, ticks: Callable[[DataFrame], DataFrame], target_rows: int) -> DataFrame:
    """Cut segments into tick ranges of about `target_rows` rows each, however unevenly the rows
    lie in time: one row per range with the segment's key, db, chunk (from 0), lo_tick and hi_tick.

    `segments` has these columns but chunk, and the number of `rows` and the `min_tick` of each.
    The borders are quantiles of the ticks of crowded segments; `ticks` gives the rows of such
    segments (the key and date_time). The first range holds the segment's first row."""
    most = segments.agg(F.max("rows")).first()[0] or 0
    parts = -(-most // target_rows)
    borders = F.array().cast("array<long>")
    if parts > 1:
        found = ticks(segments.where(F.col("rows") > target_rows)).groupBy(*SEGMENT_KEY).agg(
            F.percentile_approx("date_time", [i / parts for i in range(1, parts)], max(10_000, 20 * parts)).alias("_cuts"))
        segments = segments.join(found, SEGMENT_KEY, "left")
        own = F.ceil(F.col("rows") / target_rows)
        picked = F.transform(F.sequence(F.lit(1).cast("long"), own - 1),
                             lambda i: F.get("_cuts", (F.floor(i * parts / own) - 1).cast("int")))
        borders = F.when(own > 1, F.filter(F.array_distinct(picked), lambda b: b > F.col("min_tick"))).otherwise(borders)
    ranges = F.arrays_zip(F.concat(F.array("lo_tick"), F.transform("_borders", lambda b: b - 1)).alias("lo"),
                          F.concat("_borders", F.array("hi_tick")).alias("hi"))
    return (segments.withColumn("_borders", borders).select(*SEGMENT_KEY, "db", F.posexplode(ranges).alias("chunk", "_r"))
            .select(*SEGMENT_KEY, "db", "chunk", F.col("_r.lo").alias("lo_tick"), F.col("_r.hi").alias("hi_tick")))
