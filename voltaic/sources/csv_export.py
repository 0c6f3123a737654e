"""CSV exports: one folder `name=<export name>` per item, holding its rows in
files sorted by the export's order columns. Small exports are one file per name.
A split export (the series) deals all rows to tasks in ranges of name and order,
so that a very large item is written by many tasks; the files of a name then
follow its order by their own names.

File systems take folder names of up to 255 bytes. The folder of a longer export name has the
name's beginning and its hash instead, and the whole name is kept under `_long_names`.

Files are standard CSV (header, '"' quoting with doubled quotes, empty field
for null, UTF-8). Writing uses dynamic partition overwrite, so a pass replaces
the files of the names it writes and leaves every other name alone; a rerun of
the same pass rewrites identical files.

Time columns are written as fixed-point decimals so they never appear in
exponent form.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.sources import fs

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "nullValue": "", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}

# No double has more digits behind its point than this.
_ALL_DIGITS = "0." + "#" * 340

LONGEST_FOLDER = 255
# In folder names Spark writes each of these characters as three.
_ESCAPED = r"""\x01-\x1F\x7F"#%'*/:=?\\{\[\]\^"""
_WHOLE_NAME = "_whole_name"


def _q(c: str) -> F.Column:
    return F.col(f"`{c}`")


def plain_number(c: str) -> F.Column:
    """A double as a string with all its digits and no exponent; null and NaN give null."""
    x = _q(c)
    return (F.when(F.abs(x) == float("inf"), x.cast("string"))
            .when(~F.isnan(x), F.call_function("format_number", x, F.lit(_ALL_DIGITS))))


def _too_long(partition_col: str) -> F.Column:
    """Whether no folder can have the value in its name."""
    c, room = _q(partition_col), LONGEST_FOLDER - len(f"{partition_col}=")
    escaped = F.length(F.regexp_replace(c, f"[^{_ESCAPED}]", ""))
    return (F.octet_length(c) > room // 3) & (F.octet_length(c) + 2 * escaped > room)


def _folder(partition_col: str) -> F.Column:
    """The value as its folder has it."""
    c = _q(partition_col)
    short = F.concat(F.substring(c, 1, 40), F.lit("~"), F.sha2(c, 256))
    return F.when(_too_long(partition_col), short).otherwise(c)


def _long_names(path: str) -> str:
    return f"{path}/_long_names/by_folder"


def write_partitioned_csv(df: DataFrame, path: str, order: Sequence[str],
                          partition_col: str = "name",
                          plain_columns: Sequence[str] = (),
                          split: bool = False, names: DataFrame | None = None) -> None:
    """Write the rows of each value of `partition_col` to its folder, sorted
    by `order`; `plain_columns` are doubles written without exponent. `names`, a small table
    with all values of `partition_col`, saves a pass over `df` in search of long ones.

    Each value's rows are hashed to one task, which writes its single file. With `split`, tasks
    take ranges of (value, order) instead, whatever the size of a value."""
    long = (df if names is None else names).select(_q(partition_col)).where(_too_long(partition_col)).distinct()
    (long.select(_q(partition_col).alias(_WHOLE_NAME), _folder(partition_col).alias(partition_col))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(_long_names(path)))
    df = df.withColumn(partition_col, _folder(partition_col))
    cols = []
    for f in df.schema.fields:
        if f.name in plain_columns:
            cols.append(plain_number(f.name).alias(f.name))
        else:
            cols.append(_q(f.name))
    dealt = df.repartitionByRange(partition_col, *order) if split else df.repartition(partition_col)
    out = dealt.sortWithinPartitions(partition_col, *order).select(*cols)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**CSV_OPTIONS).partitionBy(partition_col).csv(path))


def read_partitioned_csv(spark: SparkSession, path: str, schema: T.StructType,
                         partition_col: str = "name") -> DataFrame:
    """Read such an export back with declared types; the partition value comes
    from the folder name, or from the list of long names."""
    data = T.StructType([f for f in schema.fields if f.name != partition_col])
    full = T.StructType([*data.fields, T.StructField(partition_col, T.StringType())])
    # A quoted empty field is an empty string and an unquoted one is null; the
    # reader reports the former as a mark that no text can hold, which is mapped back.
    empty = uuid.uuid4().hex
    df = (spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
          .option("emptyValue", empty).option("enforceSchema", "true").schema(full).csv(path))
    cols = []
    for f in data.fields:
        c = _q(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == empty, F.lit("")).otherwise(c).alias(f.name)
        cols.append(c)
    df = df.select(partition_col, *cols)
    if not fs.list_dirs(spark, _long_names(path)):
        return df
    names = spark.read.schema(f"{_WHOLE_NAME} string, `{partition_col}` string").parquet(_long_names(path))
    return (df.join(names, partition_col, "left")
            .withColumn(partition_col, F.coalesce(_WHOLE_NAME, partition_col)).drop(_WHOLE_NAME))
