"""Reading cycler tables from a relational database over JDBC.

Catalog tables are read whole. Fact tables are read per result database (one
JDBC URL each, or one URL and a database-qualified table name), tagged with
`db`, split into parallel range reads on `date_time`, and combined with
unionByName. Literal tick bounds are pushed into the database's WHERE clause.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.schema import FACT_SCHEMAS
from voltaic.tables import conform


def read_table(spark: SparkSession, url: str, table: str,
               properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def read_fact_databases(spark: SparkSession, table: str, databases: Sequence[str],
                        url_for: Callable[[str], str], source_table: str,
                        lower_tick: int, upper_tick: int, partitions: int = 8,
                        properties: dict[str, str] | None = None) -> DataFrame:
    """One fact table from every listed database, as one DataFrame.

    Each database is read with `partitions` parallel range queries over
    `date_time` between the tick bounds; rows outside them are filtered in the
    database. `source_table` is the table name in each database and its
    columns must carry the declared names (use a view to rename)."""
    frames = []
    for db in databases:
        df = spark.read.jdbc(url_for(db), source_table, column="date_time",
                             lowerBound=int(lower_tick), upperBound=int(upper_tick),
                             numPartitions=int(partitions), properties=dict(properties or {}))
        df = df.where((F.col("date_time") >= int(lower_tick)) & (F.col("date_time") <= int(upper_tick)))
        frames.append(df.withColumn("db", F.lit(db)))
    if not frames:
        return spark.createDataFrame([], FACT_SCHEMAS[table])
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return conform(out, FACT_SCHEMAS[table])
