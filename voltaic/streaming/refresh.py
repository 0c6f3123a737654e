"""Keep the series exports current as fact files land.

Fact files (step events, readings, auxiliary readings) land in Parquet folders
partitioned by result database. A streaming query watches the three folders and, for each
micro-batch, finds the segments (a run window in one database) that hold new rows, are new
themselves or end elsewhere than before; an event on one channel can extend the stop
of the test's other channels. Only those are built again, from all landed facts of theirs,
since new rows can change earlier ones: back-filling, the zero defaults of absent metrics and
late rows all revise rows already written. No watermark drops late rows.

The rows of all other segments come from the layout's series store. The exports of items
with a rebuilt segment are then written whole, later row numbers moving up; other exports
are left alone. A replayed micro-batch (after a failure, the stream restarts from its
checkpoint) writes the same files.

Catalog changes that bring no new facts (a window closing) are picked up by
the batch export pass (`plans.export`).
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from voltaic.operators.catalog import work_list
from voltaic.plans.export import ExportLayout, write_metadata, write_series
from voltaic.plans.timeseries import SeriesOptions
from voltaic.schema import CHANNEL_KEY, FACT_SCHEMAS
from voltaic.session import materialize
from voltaic.tables import CyclerTables, conform


@dataclass(frozen=True)
class LandedFacts:
    """Folders the fact files land in, each partitioned by `db`."""

    step_events: str
    readings: str
    aux_readings: str

    def paths(self) -> dict[str, str]:
        return {"step_events": self.step_events, "readings": self.readings,
                "aux_readings": self.aux_readings}


def _landing_schema(table: str) -> T.StructType:
    return FACT_SCHEMAS[table]


def read_landed(spark: SparkSession, landed: LandedFacts) -> dict[str, DataFrame]:
    """Batch view of everything landed so far, with declared types."""
    return {t: conform(spark.read.schema(_landing_schema(t)).parquet(p), FACT_SCHEMAS[t])
            for t, p in landed.paths().items()}


def places(stream: DataFrame, table: str) -> DataFrame:
    """Where the rows of a fact table lie: database, channel and tick."""
    channel = "aux_ch_id" if table == "aux_readings" else "channel_id"
    return stream.select("db", F.col(channel).alias("channel_id"), "date_time")


def refresh_batch(catalog: CyclerTables, landed: LandedFacts, layout: ExportLayout,
                  now: Callable[[], int] = lambda: int(time.time()),
                  options: SeriesOptions = SeriesOptions()) -> Callable[[DataFrame, int], None]:
    """The foreachBatch function: rebuild and rewrite the touched items."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tables = catalog.reopened().with_tables(**read_landed(spark, landed))
        clock = int(now())
        items = materialize(work_list(tables.tests, tables.test_channels, tables.excluded_tests))
        store = layout.store(spark, options)
        segments = store.update(tables, clock, items, landed=materialize(batch.distinct()))
        written = items.join(segments.where("not reused").select(*CHANNEL_KEY).distinct(), CHANNEL_KEY, "left_semi")
        write_series(store.series(segments.join(written.select(*CHANNEL_KEY), CHANNEL_KEY, "left_semi")),
                     layout.series, written)
        write_metadata(written, tables.run_windows, layout.metadata)

    return run


def start_refresh(spark: SparkSession, catalog: CyclerTables, landed: LandedFacts,
                  layout: ExportLayout, trigger: dict | None = None,
                  now: Callable[[], int] = lambda: int(time.time()),
                  options: SeriesOptions = SeriesOptions(),
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the refresh stream. `catalog` supplies the catalog tables
    (those read from files are opened anew in every batch); `trigger` is
    passed to DataStreamWriter.trigger, by default availableNow."""
    streams = []
    for table, path in landed.paths().items():
        reader = spark.readStream.schema(_landing_schema(table))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        streams.append(places(reader.parquet(path), table))
    rows = streams[0]
    for s in streams[1:]:
        rows = rows.unionByName(s)
    return (rows.writeStream
            .foreachBatch(refresh_batch(catalog, landed, layout, now, options))
            .option("checkpointLocation", f"{layout.root}/_checkpoints/refresh")
            .trigger(**(trigger or {"availableNow": True}))
            .start())
