"""Intermediate tables and key ranges shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.session import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the shared checkpoint folder and read
    it back: it is computed once and survives lost executors."""
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_ranges(df: DataFrame, key: str, rows_per_range: int) -> list:
    """Upper bounds, in ascending order, of key ranges of about equal row counts.

    Every bound is a key of the table and the last one is its largest. Without
    any non-null key the list is empty.
    """
    n, top = df.agg(F.count(key), F.max(key)).first()
    if not n:
        return []
    m = math.ceil(n / rows_per_range)
    cuts = [i / m for i in range(1, m)]
    inner = df.agg(F.percentile_approx(key, cuts, max(10_000, 20 * m))).first()[0] if cuts else []
    return sorted({*inner, top})


def range_of(key: str, bounds: list) -> F.Column:
    """Index of the range that holds `key`: a binary search over `bounds`.
    A null key is in range 0, as are all keys when there are no bounds."""
    if not bounds:
        return F.lit(0)
    steps = [1 << b for b in reversed(range(len(bounds).bit_length()))]
    table = F.lit(bounds)

    def narrow(at, step):
        return F.when((at + step <= len(bounds)) & (F.get(table, at + step - 1) < F.col(key)),
                      at + step).otherwise(at)

    return F.aggregate(F.lit(steps), F.lit(0), narrow)
