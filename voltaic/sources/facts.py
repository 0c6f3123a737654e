"""Loading fact tables into one table each, partitioned by result database.

Rows keep their declared types (ticks and ids long, codes and steps int,
values double; ticks are never turned into timestamps), NaN values become
null, and every row is stored, repeats and late rows included. Partitioning
by `db` lets later scans prune to the databases a window lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.schema import FACT_SCHEMAS
from voltaic.tables import conform


def read_fact(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one fact table with its declared schema enforced on read."""
    schema = FACT_SCHEMAS[table]
    return conform(spark.read.schema(schema).parquet(path), schema)


def store_fact(df: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    """Write a fact table partitioned by db (one folder per database).

    Rows are rebalanced by db, which gathers small databases in few files and splits large
    ones over many tasks, and sorted by channel and tick, so that later scans skip row groups
    by their bounds. Files are capped at `max_records_per_file` rows."""
    channel = "aux_ch_id" if "aux_ch_id" in df.columns else "channel_id"
    (df.hint("rebalance", "db").sortWithinPartitions("db", channel, "date_time").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", int(max_records_per_file))
     .partitionBy("db").parquet(path))


def fact_profile(spark: SparkSession, stored: dict[str, str]) -> DataFrame:
    """Per stored table and database: row count and null data values."""
    frames = []
    for table, path in stored.items():
        df = spark.read.schema(FACT_SCHEMAS[table]).parquet(path)  # a database may be named 001
        nulls = (F.count(F.when(F.col("data_value").isNull(), 1)) if "data_value" in df.columns
                 else F.lit(0))
        frames.append(df.groupBy("db").agg(F.count(F.lit(1)).alias("rows"),
                                           nulls.cast("long").alias("null_values"))
                      .select(F.lit(table).alias("fact_table"), "db", "rows", "null_values"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
