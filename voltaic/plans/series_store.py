"""Stored series rows that later passes go on from.

The rows of a segment (one run window in one result database) depend on its own readings, step
events and cell temperatures alone: fills stay inside it, and Data_Point and Test_Time are
placed when the rows are read. The store keeps the rows of every segment with marks of
the facts they were built from. An update compares the marks and builds only segments
whose facts changed; a finished window of a channel that runs on is never built again.

A build is a new folder, and the list of segments is a new version that counts once it is
complete, so an update that stops part way leaves the store as it was. Rows of segments that
were built again stay in their old folders until the store is rebuilt at another root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.functions import seconds_to_ticks
from voltaic.operators.catalog import work_list
from voltaic.operators.intervals import assign_to_segments
from voltaic.operators.segments import (SEG_BOUNDS, content_marks, has_code_column, scan_readings,
                                        segment_stats)
from voltaic.plans.timeseries import (SeriesOptions, facts_within, placed_series, series_segments,
                                      write_rows)
from voltaic.schema import AUX_VOLTAGE, CHANNEL_KEY, METRIC_CODES, SEGMENT_KEY
from voltaic.session import materialize
from voltaic.sources.state_store import StateStore
from voltaic.tables import CyclerTables

# A window keeps these from pass to pass; its number and its stop may change.
_WINDOW = ["test_id", "channel_id", "lo_tick", "db_pos", "db"]
_MARKS = [f"{table}_{part}" for table in ("readings", "steps", "temps") for part in ("n", "high", "low")]
_STATS = ["readings", "min_tick", *[has_code_column(c) for c in METRIC_CODES]]


def _fields(names: list[str], kind: T.DataType) -> list[T.StructField]:
    return [T.StructField(n, kind) for n in names]


ENTRIES = T.StructType([
    *_fields(["test_id", "channel_id", "lo_tick", "hi_tick"], T.LongType()), T.StructField("running", T.BooleanType()),
    *_fields(["db_pos", "stored_seq"], T.IntegerType()), *_fields(["db", "build"], T.StringType()),
    *_fields(_STATS[:2], T.LongType()), *_fields(_STATS[2:], T.BooleanType()), *_fields(_MARKS, T.LongType())])


def segment_contents(tables: CyclerTables, segments: DataFrame, segment_rows: int, options: SeriesOptions) -> DataFrame:
    """The segments with their reading statistics and marks of the facts they hold. A segment
    without readings has 0 of them."""
    def marks(rows: DataFrame, table: str, *columns: str) -> DataFrame:
        names = [m for m in _MARKS if m.startswith(table)]
        return rows.groupBy(*SEGMENT_KEY).agg(*[m.alias(n) for m, n in zip(content_marks(*columns), names)])

    def within(facts: DataFrame) -> DataFrame:
        return assign_to_segments(facts, segments.select(*SEG_BOUNDS), segment_rows=segment_rows)

    codes = [int(options.temperature_code)] + ([AUX_VOLTAGE] if options.extended else [])
    readings = scan_readings(tables.readings, segments, segment_rows)
    steps = within(tables.step_events.select("db", "channel_id", "date_time", "seq", "step_id", "cycle_id"))
    temps = within(tables.aux_readings.where(F.col("data_type").isin(codes))
                   .select("db", F.col("aux_ch_id").alias("channel_id"), "date_time", "data_type", "seq", "data_value"))
    parts = [segment_stats(readings, *[m.alias(n) for m, n in zip(
                 content_marks("date_time", "data_type", "seq", "data_value"), _MARKS)]),
             marks(steps, "steps", "date_time", "seq", "step_id", "cycle_id"),
             marks(temps, "temps", "date_time", "data_type", "seq", "data_value")]
    for part in parts:
        segments = segments.join(part, SEGMENT_KEY, "left")
    return segments.fillna(0, ["readings", *_MARKS])


@dataclass(frozen=True)
class SeriesStore:
    """Series rows under `root`, built with `options`."""

    spark: SparkSession
    root: str
    options: SeriesOptions = SeriesOptions()

    @property
    def _list(self) -> StateStore:
        return StateStore(self.spark, f"{self.root}/segments", ENTRIES)

    def update(self, tables: CyclerTables, now: int, items: DataFrame | None = None,
               landed: DataFrame | None = None) -> DataFrame:
        """Bring the stored rows of the work items (default: the work list) up to date and
        return their segments: name, segment key, where the rows are, and whether they were
        `reused`. Stored rows of other items stay.

        The facts of every segment are compared with those it was built from. If `landed` has all
        rows (db, channel_id, date_time) added since the last update, only segments that hold one
        of them, are new or end elsewhere than before are compared."""
        if items is None:
            items = work_list(tables.tests, tables.test_channels, tables.excluded_tests)
        segments = materialize(series_segments(tables, now, items).withColumn(
            "running", F.col("hi_tick") == seconds_to_ticks(F.lit(int(now)))))
        known = self._list.read()
        asked, kept = segments, None
        if landed is not None:
            hit = assign_to_segments(landed, segments.select(*SEG_BOUNDS), segment_rows=segments.count())
            same_stop = (F.col("hi_tick") == F.col("was_hi")) | (F.col("running") & F.col("was_running"))
            old = known.withColumnsRenamed({"hi_tick": "was_hi", "running": "was_running"})
            kept = materialize(segments.join(hit.select(*SEGMENT_KEY).distinct(), SEGMENT_KEY, "left_anti")
                               .join(old, _WINDOW).where(same_stop).drop("was_hi", "was_running")
                               .dropDuplicates(SEGMENT_KEY))
            asked = materialize(segments.join(kept.select(*SEGMENT_KEY), SEGMENT_KEY, "left_anti"))
        n_asked, near = facts_within(tables, asked)
        found = segment_contents(near, asked, n_asked, self.options)
        found = materialize(found.join(known.select(*_WINDOW, *_MARKS, "build", "stored_seq"), [*_WINDOW, *_MARKS], "left")
                            .dropDuplicates(SEGMENT_KEY))

        fresh = materialize(found.where("build is null and readings > 0").drop("build", "stored_seq"))
        columns = [*segments.columns, *_STATS, *_MARKS, "build", "stored_seq", "reused"]
        placed = found.where("build is not null or readings = 0").withColumn("reused", F.col("build").isNotNull()).select(*columns)
        if not (fresh.isEmpty() and self._list.versions()):  # a store has at least one build
            _, near = facts_within(tables, fresh)
            build = write_rows(near, fresh, self.root, self.options)
            placed = placed.unionByName(fresh.withColumns(
                {"build": F.lit(build), "stored_seq": F.col("window_seq"), "reused": F.lit(False)}).select(*columns))
        if kept is not None:
            placed = placed.unionByName(kept.withColumn("reused", F.lit(True)).select(*columns))
        placed = materialize(placed)
        others = known.join(items.select(*CHANNEL_KEY).distinct(), CHANNEL_KEY, "left_anti")
        self._list.write(others.select(*ENTRIES.names).unionByName(placed.select(*ENTRIES.names)))
        return placed

    def series(self, segments: DataFrame) -> DataFrame:
        """The series of the segments that an update returned, as `segment_series` has it."""
        return placed_series(self.spark, self.root, segments.where("readings > 0"), self.options)
