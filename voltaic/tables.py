"""The cycler tables of one installation, loaded with their declared types."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.schema import FACT_SCHEMAS, TABLE_SCHEMAS, TICKS_PER_SECOND


def conform(df: DataFrame, schema: T.StructType, keep_extra: bool = False) -> DataFrame:
    """Cast the declared columns to their declared types (a no-op when they
    already match) and turn NaN in `data_value` into null. Extra columns are
    kept only when asked, after the declared ones."""
    cols = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    if keep_extra:
        declared = {f.name for f in schema.fields}
        cols += [F.col(f"`{c}`") for c in df.columns if c not in declared]
    out = df.select(*cols)
    if "data_value" in out.columns:
        out = out.withColumn("data_value", F.nanvl("data_value", F.lit(None).cast("double")))
    return out


class CyclerTables:
    """Catalog, fact and state tables as DataFrames.

    Fact tables carry a `db` column naming the result database each row came
    from; `seq` is the source row number used to break duplicate ties.

    A table may be given as a DataFrame or as a function returning one; the
    function is called on first use, so a job that reads three tables does
    not open (and infer the schema of) the other five.
    """

    tests: DataFrame
    test_channels: DataFrame
    run_windows: DataFrame
    step_events: DataFrame
    readings: DataFrame
    aux_readings: DataFrame
    export_state: DataFrame
    excluded_tests: DataFrame

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]) -> None:
        if set(tables) != set(TABLE_SCHEMAS):
            raise ValueError(f"expected tables {sorted(TABLE_SCHEMAS)}, got {sorted(tables)}")
        self._tables = dict(tables)
        self._given = dict(tables)

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("_tables")
        if tables is None or name not in tables:
            raise AttributeError(name)
        value = tables[name]
        if not isinstance(value, DataFrame):
            value = tables[name] = value()
        return value

    @property
    def spark(self) -> SparkSession:
        return self.tests.sparkSession

    def reopened(self) -> "CyclerTables":
        """The same tables, with those read from files opened anew: a DataFrame keeps
        the file list it was opened with, so rows added since are seen only this way."""
        return CyclerTables(**self._given)

    def with_tables(self, **tables: DataFrame) -> "CyclerTables":
        return CyclerTables(**{**self._tables, **tables})

    def as_of(self, now: int) -> "CyclerTables":
        """The tables as a pass at `now` (seconds) saw them: without later runs, windows and
        facts, and with windows that had not stopped yet still running."""
        stop = F.when(F.col("last_end") <= now, F.col("last_end")).otherwise(0).cast("long")
        facts = {name: getattr(self, name).where(F.col("date_time") <= now * TICKS_PER_SECOND)
                 for name in FACT_SCHEMAS}
        return self.with_tables(tests=self.tests.where(F.col("first_start") <= now),
                                run_windows=self.run_windows.where(F.col("first_start") <= now)
                                .withColumn("last_end", stop), **facts)

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> "CyclerTables":
        """Conform DataFrames given by table name; run_windows keeps any further
        catalog columns."""
        return cls(**{name: conform(frames[name], schema, keep_extra=(name == "run_windows"))
                      for name, schema in TABLE_SCHEMAS.items()})

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str,
                     paths: dict[str, str] | None = None) -> "CyclerTables":
        """Read every table from `<root>/<name>.parquet` (a file or a directory,
        e.g. facts partitioned by db); `paths` overrides single tables. Each
        table is opened on first use."""
        paths = dict(paths or {})

        def loader(name: str, schema: T.StructType) -> Callable[[], DataFrame]:
            path = paths.get(name) or os.path.join(root, f"{name}.parquet")
            if not path.endswith(".parquet") and not paths.get(name):
                path = os.path.join(root, name)
            return lambda: conform(spark.read.parquet(path), schema,
                                   keep_extra=(name == "run_windows"))

        return cls(**{name: loader(name, schema) for name, schema in TABLE_SCHEMAS.items()})
