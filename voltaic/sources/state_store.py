"""The export state, and other small tables, as versioned Parquet tables.

Each pass writes a complete new version folder `version=<n>`; a version counts
only once its writer committed it (`_SUCCESS`). Readers take the newest
committed version, so a pass that stops part way leaves the previous state
readable and unchanged, and the version being read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from voltaic.schema import EXPORT_STATE
from voltaic.sources import fs
from voltaic.tables import conform


class StateStore:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = EXPORT_STATE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        out = []
        for name in fs.list_dirs(self.spark, self.root):
            if name.startswith("version=") and name[8:].isdigit():
                v = int(name[8:])
                if fs.exists(self.spark, f"{self._path(v)}/_SUCCESS"):
                    out.append(v)
        return sorted(out)

    def read(self, initial: DataFrame | None = None) -> DataFrame:
        """The newest committed version, else `initial` (an empty state when
        that is None too)."""
        vs = self.versions()
        if vs:
            return conform(self.spark.read.parquet(self._path(vs[-1])), self.schema)
        if initial is not None:
            return initial
        return self.spark.createDataFrame([], self.schema)

    def write(self, state: DataFrame) -> str:
        """Save `state` as the next version and return its folder."""
        vs = [int(n[8:]) for n in fs.list_dirs(self.spark, self.root)
              if n.startswith("version=") and n[8:].isdigit()]
        path = self._path(max(vs, default=0) + 1)
        state.select(*self.schema.names).write.mode("errorifexists").parquet(path)
        return path
