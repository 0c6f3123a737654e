"""Catalog operators: test names, runs, channels and the export work list.

The catalog is small next to the fact tables, but every operator is still a
distributed aggregate or join; groups (a test name's runs, a run's channels)
are reduced with partial aggregation rather than collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions import export_name as _export_name


def distinct_test_names(tests: DataFrame) -> DataFrame:
    """Every test name once. Names compare exactly, as stored."""
    return tests.select("test_name").distinct()


def exclude_tests(tests: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop runs whose name is on the deny list (exact, case- and
    blank-sensitive). The list is an input table, not a constant."""
    deny = excluded.select("test_name").where(F.col("test_name").isNotNull()).distinct()
    return tests.join(deny, "test_name", "left_anti").select(*tests.columns)


def order_test_runs(tests: DataFrame) -> DataFrame:
    """Number the runs of each name by start (ties by test id); runs = the
    name's run count, so the latest run has run_no = runs."""
    w = Window.partitionBy("test_name").orderBy("first_start", "test_id")
    runs = tests.groupBy("test_name").agg(F.count(F.lit(1)).alias("runs"))
    return (tests.withColumn("run_no", F.row_number().over(w))
            .join(runs, "test_name")
            .select("test_name", "test_id", "first_start", "run_no", "runs"))


def latest_test_run(tests: DataFrame) -> DataFrame:
    """The latest run of every name: greatest start, then greatest test id.

    A max over a (first_start, test_id) struct, so it is a plain partial
    aggregation however many runs one name has."""
    latest = F.max(F.struct("first_start", "test_id")).alias("latest")
    return (tests.groupBy("test_name").agg(latest)
            .select("test_name", F.col("latest.test_id").alias("test_id"),
                    F.col("latest.first_start").alias("first_start")))


def join_test_channels(tests: DataFrame, test_channels: DataFrame) -> DataFrame:
    """Each run with every channel it uses; a channel listed once per resume
    appears once. Channel rows of unknown runs are dropped."""
    pairs = test_channels.select("test_id", "channel_id").distinct()
    return (pairs.join(tests.select("test_id", "test_name", "first_start"), "test_id")
            .select("test_id", "channel_id", "test_name", "first_start"))


def export_names(tests: DataFrame, test_channels: DataFrame) -> DataFrame:
    """The export name of every known run and channel."""
    return (join_test_channels(tests, test_channels)
            .select("test_id", "channel_id",
                    _export_name("test_name", "channel_id").alias("name")))


def work_list(tests: DataFrame, test_channels: DataFrame, excluded: DataFrame) -> DataFrame:
    """The export work items: every channel of the latest run of each test name
    that is not on the deny list. Older runs of a name give nothing, even on
    channels the latest run does not use."""
    latest = latest_test_run(exclude_tests(tests, excluded))
    pairs = test_channels.select("test_id", "channel_id").distinct()
    return (pairs.join(latest.select("test_id", "test_name"), "test_id")
            .select("test_name", "test_id", "channel_id",
                    _export_name("test_name", "channel_id").alias("name")))


def limit_work_list(items: DataFrame, n: int = 6) -> DataFrame:
    """The first n work items by (name, test_id, channel_id); a top-k, so each
    partition keeps at most n rows before the final merge."""
    return items.orderBy("name", "test_id", "channel_id").limit(int(n))
