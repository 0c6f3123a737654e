"""Chunks hold about equally many rows, however unevenly the rows lie in time."""

from pyspark.sql import functions as F

from voltaic.operators.fill import chunk_ranges


def _sizes(spark, ticks, target):
    """The number of rows in each chunk of one segment per list of ticks."""
    rows = spark.createDataFrame([(1, 0, s, 0, t) for s, found in enumerate(ticks) for t in found],
                                 "test_id long, channel_id long, window_seq int, db_pos int, date_time long")
    key = rows.columns[:4]
    segments = rows.groupBy(*key).agg(F.count("*").alias("rows"), F.min("date_time").alias("min_tick")).withColumns(
        {"db": F.lit("d"), "lo_tick": F.lit(-1).cast("long"), "hi_tick": F.lit(10**12)})
    ranges = chunk_ranges(segments, lambda crowded: rows.join(crowded.select(*key), key, "left_semi"), target)
    held = rows.join(ranges, key).where("date_time > lo_tick and date_time < hi_tick")
    found = held.groupBy("window_seq", "chunk").count().collect()
    assert sum(r["count"] for r in found) == rows.count()
    return [[r["count"] for r in sorted(found) if r.window_seq == s] for s in range(len(ticks))]


def test_burst_in_a_long_sparse_segment_is_cut(spark):
    burst = [*range(1_000), 10**11]
    sizes = _sizes(spark, [burst, [5, 10**9]], target=100)
    assert len(sizes[0]) >= 10 and max(sizes[0]) <= 110
    assert sizes[1] == [2]


def test_even_rows_are_cut_evenly(spark):
    sizes = _sizes(spark, [range(0, 740_000, 37), range(0, 50_000, 1_000)], target=1_000)
    assert len(sizes[0]) == 20 and max(sizes[0]) <= 1_050
    assert sizes[1] == [50]


def test_repeated_ticks_stay_together(spark):
    assert _sizes(spark, [[7] * 30 + [9] * 30], target=20) == [[30, 30]]
