"""The incremental export pass.

One pass, with one fixed clock `now`:

1. the work list and each item's previous state (mark and row count);
2. each item's high-water mark; an item is written unless
   0 < high-water <= previous mark (finished and already exported);
3. for written items, the full series of every window (a resumed test is exported
   whole, never only its new windows) is written as CSV files per name, together with
   the item's run-window metadata. Rows of windows and databases whose facts have not
   changed since an earlier pass come from the layout's series store;
4. labelled row counts come from the same series; an item whose count did
   not change gets `now` as its mark (stalled);
5. only after all exports, the merged state is saved as a new version.

Exports use dynamic partition overwrite, so a pass that stops before step 5
can simply be run again: it rewrites identical files and then saves state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.operators.catalog import work_list
from voltaic.operators.state import (detect_stalled, export_decision, lookup_state,
                                     record_length, upsert_state)
from voltaic.operators.summary import cycle_summary
from voltaic.operators.windows import channel_high_water, extend_stop_time, scan_metadata
from voltaic.plans.series_store import SeriesStore
from voltaic.plans.timeseries import SeriesOptions
from voltaic.schema import CHANNEL_KEY, EXTENDED_SERIES_COLUMNS, SERIES_COLUMNS, SUMMARY_COLUMNS
from voltaic.session import materialize
from voltaic.sources.csv_export import write_partitioned_csv
from voltaic.sources.state_store import StateStore
from voltaic.tables import CyclerTables


@dataclass(frozen=True)
class ExportLayout:
    """Where a pass writes: series and metadata exports, optional summaries,
    state versions, and the stored series rows that the next pass goes on from."""

    root: str

    @property
    def series(self) -> str:
        return f"{self.root}/series"

    @property
    def metadata(self) -> str:
        return f"{self.root}/metadata"

    @property
    def summary(self) -> str:
        return f"{self.root}/summary"

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    def store(self, spark: SparkSession, options: SeriesOptions) -> SeriesStore:
        return SeriesStore(spark, f"{self.root}/{'extended' if options.extended else 'plain'}-rows", options)


def metadata_rows(items: DataFrame, run_windows: DataFrame) -> DataFrame:
    """Each item's run-window rows as stored, with its name and window_seq."""
    rows = scan_metadata(items, run_windows)
    w = Window.partitionBy(*CHANNEL_KEY).orderBy("first_start", "last_end", "dbs")
    cols = [c for c in rows.columns if c != "name"]
    return rows.select("name", F.row_number().over(w).alias("window_seq"), *cols)


def write_metadata(items: DataFrame, run_windows: DataFrame, path: str) -> None:
    rows = metadata_rows(items, run_windows)
    doubles = [f.name for f in rows.schema.fields if f.dataType.typeName() in ("double", "float")]
    write_partitioned_csv(rows, path, ["window_seq"], plain_columns=doubles, names=items)


def write_series(series: DataFrame, path: str, items: DataFrame | None = None) -> None:
    """Write each item's series, in the extended layout if it has those columns. An item's
    files, read in the order of their names, hold its rows by Data_Point. `items`, if given, has
    the names of all items of the series."""
    extended = set(EXTENDED_SERIES_COLUMNS) <= set(series.columns)
    cols = ["name", "Data_Point", *(EXTENDED_SERIES_COLUMNS if extended else SERIES_COLUMNS)]
    doubles = [f.name for f in series.schema.fields if f.dataType.typeName() == "double"]
    write_partitioned_csv(series.select(*[F.col(f"`{c}`") for c in cols]), path,
                          ["Data_Point"], plain_columns=doubles, split=True, names=items)


def write_summary(summary: DataFrame, path: str, items: DataFrame | None = None) -> None:
    """Write each item's summary; `items`, if given, has the names of all its items."""
    cols = ["name", "Cycle_Index", *SUMMARY_COLUMNS]
    write_partitioned_csv(summary.select(*cols), path, ["Cycle_Index"],
                          plain_columns=SUMMARY_COLUMNS, names=items)


@dataclass
class PassPlan:
    """What one pass decided, before anything is written."""

    tables: CyclerTables
    layout: ExportLayout
    now: int
    decision: DataFrame
    written: DataFrame


def plan_pass(tables: CyclerTables, layout: ExportLayout, now: int) -> PassPlan:
    """Decide what to write. The pass goes on from the newest state saved under the layout;
    `tables.export_state` counts only while there is none."""
    saved = StateStore(tables.spark, layout.state).read(tables.export_state)
    tables = tables.with_tables(export_state=saved)
    items = work_list(tables.tests, tables.test_channels, tables.excluded_tests)
    state = lookup_state(items, tables.export_state)
    high_water = channel_high_water(extend_stop_time(tables.run_windows, tables.step_events))
    decision = materialize(export_decision(state, high_water))
    return PassPlan(tables, layout, now, decision, decision.where(F.col("write")))


def write_exports(plan: PassPlan, options: SeriesOptions = SeriesOptions(),
                  with_summary: bool = False) -> DataFrame:
    """Export the series and metadata of every written item; returns the
    series (for counting)."""
    store = plan.layout.store(plan.tables.spark, options)
    series = store.series(store.update(plan.tables, plan.now, plan.written))
    write_series(series, plan.layout.series, plan.written)
    write_metadata(plan.written, plan.tables.run_windows, plan.layout.metadata)
    if with_summary:
        write_summary(cycle_summary(series), plan.layout.summary, plan.written)
    return series


def save_state(plan: PassPlan, series: DataFrame) -> str:
    """Merge the written items' marks and counts into the state and save it
    as a new version."""
    lengths = record_length(plan.written, series)
    stalled = detect_stalled(plan.decision, lengths, plan.now)
    new_state = upsert_state(plan.tables.export_state, stalled)
    return StateStore(plan.tables.spark, plan.layout.state).write(new_state)


def run_pass(tables: CyclerTables, layout: ExportLayout, now: int,
             options: SeriesOptions = SeriesOptions(), with_summary: bool = False) -> DataFrame:
    """One complete pass; returns the saved state version."""
    return finish_pass(plan_pass(tables, layout, now), options, with_summary)


def finish_pass(plan: PassPlan, options: SeriesOptions = SeriesOptions(),
                with_summary: bool = False) -> DataFrame:
    """Write what the plan decided, then save and return the new state."""
    path = save_state(plan, write_exports(plan, options, with_summary))
    return plan.tables.spark.read.parquet(path)


def pass_report(plan: PassPlan, state: DataFrame) -> DataFrame:
    """What a finished pass did: every item, whether it was written, and the mark and count
    that the state now holds for its name."""
    held = lookup_state(plan.decision, state).select(
        *CHANNEL_KEY, F.col("prev_last_time").alias("last_time"), F.col("prev_length").alias("record_length"))
    return (plan.decision.select("name", *CHANNEL_KEY, F.col("write").alias("written")).join(held, CHANNEL_KEY)
            .select(F.lit(plan.now).cast("long").alias("pass_time"), "name", *CHANNEL_KEY, "written",
                    "last_time", "record_length"))
