"""Runnable jobs: each reads an installation's tables from a Parquet folder
`root` and returns its result as a DataFrame.

`now` is the pass clock that resolves running windows. It is fixed once per
call; the default, 2026-09-01 00:00 UTC, keeps results reproducible, and a
live pass gives `int(time.time())`. Jobs that write (exports, state, loaded
facts) write to a new folder under the shared checkpoint folder
(spark.checkpoint.dir) unless `out` is given, and return what they read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.functions import metric_name
from voltaic.functions import shelf_sensor_ids as _shelf_ids
from voltaic.operators import catalog, cell_health, coverage, segments as seg, state as st, summary, windows
from voltaic.plans import auxiliary, export
from voltaic.plans.series_store import SeriesStore
from voltaic.plans.timeseries import (SeriesOptions, channel_timeseries as _series, facts_within, segment_series,
                                      series_segments)
from voltaic.schema import AUX_TEMPERATURE, FACT_SCHEMAS, SEGMENT_KEY, SUMMARY_COLUMNS, WINDOW_KEY
from voltaic.session import materialize, work_dir
from voltaic.sources import csv_export, facts as fact_io
from voltaic.sources.state_store import StateStore
from voltaic.tables import CyclerTables

DEFAULT_NOW = 1788220800


def tables(spark: SparkSession, root: str) -> CyclerTables:
    return CyclerTables.from_parquet(spark, root)


def _items(t: CyclerTables) -> DataFrame:
    return catalog.work_list(t.tests, t.test_channels, t.excluded_tests)


def _segments(t: CyclerTables, now: int) -> tuple[DataFrame, int]:
    """All segments of all run windows, materialized and counted."""
    s = materialize(windows.assign_segments(
        windows.extend_stop_time(t.run_windows, t.step_events), now))
    return s, s.count()


def _run_windows(t: CyclerTables, now: int) -> DataFrame:
    """All run windows with their unextended tick bounds, materialized."""
    return materialize(windows.convert_ticks(windows.order_run_windows(t.run_windows), now)
                       .select(*WINDOW_KEY, "lo_tick", "hi_tick"))


# Catalog -------------------------------------------------------------------

def distinct_test_names(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct test name of the catalog."""
    return catalog.distinct_test_names(tables(spark, root).tests)


def exclude_tests(spark: SparkSession, root: str) -> DataFrame:
    """Catalog runs whose name is not on the deny list."""
    t = tables(spark, root)
    return catalog.exclude_tests(t.tests, t.excluded_tests)


def order_test_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of each test name numbered in start order."""
    return catalog.order_test_runs(tables(spark, root).tests)


def latest_test_run(spark: SparkSession, root: str) -> DataFrame:
    """The latest run of every test name."""
    return catalog.latest_test_run(tables(spark, root).tests)


def join_test_channels(spark: SparkSession, root: str) -> DataFrame:
    """Every run with the channels it uses."""
    t = tables(spark, root)
    return catalog.join_test_channels(t.tests, t.test_channels)


def export_name(spark: SparkSession, root: str) -> DataFrame:
    """The export name of every run and channel."""
    t = tables(spark, root)
    return catalog.export_names(t.tests, t.test_channels)


def work_list(spark: SparkSession, root: str) -> DataFrame:
    """The export work items."""
    return _items(tables(spark, root))


def limit_work_list(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """The first n work items, for a trial pass."""
    return catalog.limit_work_list(_items(tables(spark, root)), n)


# Run windows ------------------------------------------------------------------

def join_run_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every work item with its run windows."""
    t = tables(spark, root)
    return windows.join_run_windows(_items(t), t.run_windows)


def order_run_windows(spark: SparkSession, root: str) -> DataFrame:
    """Run windows numbered in start order per run and channel."""
    rw = windows.order_run_windows(tables(spark, root).run_windows)
    return rw.select("test_id", "channel_id", "window_seq", "first_start", "last_end", "dbs",
                     "windows")


def scan_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog column of each work item's run windows."""
    t = tables(spark, root)
    return windows.scan_metadata(_items(t), t.run_windows)


def resolve_open_stop(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Run windows with running stops replaced by the pass clock."""
    rw = tables(spark, root).run_windows
    return windows.resolve_open_stop(rw, now).select(
        "test_id", "channel_id", "first_start", "last_end", "dbs", "stop")


def convert_ticks(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Run windows with exact tick bounds."""
    rw = tables(spark, root).run_windows
    return windows.convert_ticks(rw, now).select(
        "test_id", "channel_id", "first_start", "last_end", "lo_tick", "hi_tick")


def explode_databases(spark: SparkSession, root: str) -> DataFrame:
    """Run windows split into their listed result databases."""
    rw = tables(spark, root).run_windows
    return windows.explode_databases(rw).select(
        "test_id", "channel_id", "first_start", "last_end", "dbs",
        F.col("db_pos").cast("int").alias("db_pos"), "db")


def latest_database(spark: SparkSession, root: str) -> DataFrame:
    """The database the restart check reads, per run and channel."""
    return windows.latest_database(tables(spark, root).run_windows)


def last_event_time(spark: SparkSession, root: str) -> DataFrame:
    """The latest step event of each run in each database."""
    return windows.last_event_time(tables(spark, root).step_events)


def extend_stop_time(spark: SparkSession, root: str) -> DataFrame:
    """Run windows with restart-extended stops in ticks."""
    t = tables(spark, root)
    return windows.extend_stop_time(t.run_windows, t.step_events).select(
        "test_id", "channel_id", "window_seq", "first_start", "last_end", "stop_tick", "extended")


def channel_high_water(spark: SparkSession, root: str) -> DataFrame:
    """Each run and channel's high-water mark in seconds (0 while running)."""
    t = tables(spark, root)
    return windows.channel_high_water(windows.extend_stop_time(t.run_windows, t.step_events))


def assign_segments(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Segments (window x listed database) with exclusive tick bounds."""
    t = tables(spark, root)
    return windows.assign_segments(windows.extend_stop_time(t.run_windows, t.step_events), now)


def filter_channel_range(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Readings strictly inside each window's unextended range, any database."""
    t = tables(spark, root)
    w = _run_windows(t, now)
    return seg.filter_channel_range(t.readings, w, w.count())


# Segment scans ----------------------------------------------------------------

def scan_step_events(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Step events inside each segment."""
    t = tables(spark, root)
    s, n = _segments(t, now)
    return seg.scan_step_events(t.step_events, s, n)


def scan_readings(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """All readings inside each segment."""
    t = tables(spark, root)
    s, n = _segments(t, now)
    return seg.scan_readings(t.readings, s, n)


def scan_metric(spark: SparkSession, root: str, now: int = DEFAULT_NOW, code: int = 30,
                name: str = "Unknown") -> DataFrame:
    """One metric code of each segment as a named series, duplicates kept."""
    return seg.scan_metric(scan_readings(spark, root, now), code, name)


def scan_aux(spark: SparkSession, root: str, now: int = DEFAULT_NOW,
             code: int = AUX_TEMPERATURE) -> DataFrame:
    """Each segment's cell temperature, one value per tick."""
    t = tables(spark, root)
    s, n = _segments(t, now)
    return seg.scan_aux(t.aux_readings, s, n, code)


def decode_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metric codes found in the readings, named, with row counts."""
    r = tables(spark, root).readings
    return (r.groupBy("data_type").agg(F.count(F.lit(1)).alias("rows"))
            .select("data_type", metric_name("data_type").alias("metric"), "rows"))


def distinct_data_types(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Codes present in each segment."""
    return seg.distinct_data_types(scan_readings(spark, root, now))


def dedup_readings(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """One reading per segment, code and tick."""
    return seg.dedup_readings(scan_readings(spark, root, now))


def dedup_steps(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """First event of each step/cycle pair per segment, one label per tick."""
    return seg.dedup_steps(scan_step_events(spark, root, now))


def default_missing_metrics(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """A zero at each segment's first reading for every metric it never logged."""
    return seg.default_missing_metrics(seg.segment_stats(scan_readings(spark, root, now)))


def pivot_readings(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Each segment's readings as one row per tick and one column per metric,
    metrics the segment never logged at 0 from its first reading."""
    t = tables(spark, root)
    s, n = _segments(t, now)
    return seg.pivot_with_defaults(seg.scan_readings(t.readings, s, n), n)


def pivot_readings_nulls(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """The same pivot with metrics a segment never logged left missing."""
    return seg.pivot_readings(scan_readings(spark, root, now))


def skip_empty_segments(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Segments with at least one reading, with their reading count."""
    t = tables(spark, root)
    s, n = _segments(t, now)
    return seg.skip_empty_segments(s, seg.segment_stats(seg.scan_readings(t.readings, s, n)))


# Time series and summaries ----------------------------------------------------

def channel_timeseries(spark: SparkSession, root: str, now: int = DEFAULT_NOW,
                       options: SeriesOptions = SeriesOptions()) -> DataFrame:
    """The wide, filled, labelled series of every work item."""
    return _series(tables(spark, root), now, options=options)


def project_extended(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """The series in the extended layout: with the cell's auxiliary voltage and
    the constant AC_Impedance, Is_FC_Data and ACI_Phase_Angle columns."""
    return _series(tables(spark, root), now, options=SeriesOptions(extended=True))


def series_update(spark: SparkSession, root: str, clocks: tuple[int, ...] = (1780272000, DEFAULT_NOW),
                  out: str | None = None) -> DataFrame:
    """The series brought up to date at several times, each with the tables as they were then.
    Returns the segments of the last series, and which of them kept the rows stored before."""
    t = tables(spark, root)
    store = SeriesStore(spark, out or work_dir(spark, "series_update"))
    for now in clocks:
        segments = store.update(t.as_of(now), now)
    series = store.series(segments).groupBy(*SEGMENT_KEY).agg(
        F.count("*").alias("rows"), F.min("Data_Point").alias("first_point"))
    return segments.join(series, SEGMENT_KEY).select(*SEGMENT_KEY, "reused", "rows", "first_point")


def classify_phase(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Series rows labelled charge or discharge."""
    return summary.classify_phase(channel_timeseries(spark, root, now))


def distinct_cycles(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Each item's cycles in first-seen order."""
    return summary.distinct_cycles(channel_timeseries(spark, root, now))


def cycle_summary(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Per-cycle summary of every work item."""
    return summary.cycle_summary(channel_timeseries(spark, root, now))


def capacity_fade(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Discharge capacity of each test's cells by cycle, relative to each cell's first."""
    return summary.capacity_fade(cycle_summary(spark, root, now), _items(tables(spark, root)))


def reading_coverage(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """How many readings of each database and channel are exported, logged for other runs or
    in no run window: what would be lost with the database."""
    t = tables(spark, root)
    s, n = _segments(t, now)
    return coverage.reading_coverage(t.readings, s, n, _items(t))


def logging_gaps(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Times of over an hour in which a channel that should have been running logged nothing."""
    t = tables(spark, root)
    w = _run_windows(t, now)
    return coverage.logging_gaps(t.readings, w, w.count())


def discharge_curve_change(spark: SparkSession, root: str, now: int = DEFAULT_NOW,
                           block_rows: int = cell_health.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """How far each cycle's discharge curve lies from the cell's first one, an early sign of how
    long the cell will last."""
    return cell_health.discharge_curve_change(channel_timeseries(spark, root, now), block_rows)


def self_heating(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """How much warmer than its shelf each cell gets per cycle, charging and discharging."""
    t = tables(spark, root)
    items = _items(t)
    s = materialize(series_segments(t, now, items))
    n, near = facts_within(t, s)
    return cell_health.self_heating(segment_series(t, now, items), auxiliary.shelf_asof_join(near.aux_readings, s, n))


def record_length(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Each item's count of series rows with a cycle label."""
    t = tables(spark, root)
    items = _items(t)
    return st.record_length(items, _series(t, now, items=items))


# Auxiliary sensors ------------------------------------------------------------

def shelf_sensor_ids(spark: SparkSession, root: str) -> DataFrame:
    """The two shelf sensors of each channel's band."""
    ch = tables(spark, root).test_channels.select("channel_id").distinct()
    a, b = _shelf_ids("channel_id")
    return ch.select("channel_id", a.alias("shelf_id_1"), b.alias("shelf_id_2"))


def shelf_temperatures(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Both shelf sensor series of each segment's channel, de-duplicated."""
    t = tables(spark, root)
    s, n = _segments(t, now)
    return seg.shelf_temperatures(t.aux_readings, s, n)


def shelf_exact_join(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Cell and both shelf temperatures where all three share a tick."""
    t = tables(spark, root)
    s, n = _segments(t, now)
    return auxiliary.shelf_exact_join(t.aux_readings, s, n)


def shelf_asof_join(spark: SparkSession, root: str, now: int = DEFAULT_NOW,
                    chunk_rows: int = auxiliary.DEFAULT_ASOF_CHUNK_ROWS) -> DataFrame:
    """Each cell temperature with the last earlier reading of each shelf sensor."""
    t = tables(spark, root)
    s, n = _segments(t, now)
    return auxiliary.shelf_asof_join(t.aux_readings, s, n, chunk_rows=chunk_rows)


# Export state and passes ------------------------------------------------------

def lookup_state(spark: SparkSession, root: str) -> DataFrame:
    """Each work item's previous mark and row count."""
    t = tables(spark, root)
    return st.lookup_state(_items(t), t.export_state)


def _decision(t: CyclerTables) -> DataFrame:
    hw = windows.channel_high_water(windows.extend_stop_time(t.run_windows, t.step_events))
    return st.export_decision(st.lookup_state(_items(t), t.export_state), hw)


def export_decision(spark: SparkSession, root: str) -> DataFrame:
    """Whether this pass writes each work item."""
    return _decision(tables(spark, root)).drop("prev_length")


def pending_windows(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Windows of each work item ending after its stored mark."""
    t = tables(spark, root)
    ext = windows.extend_stop_time(t.run_windows, t.step_events)
    return windows.pending_windows(ext, st.lookup_state(_items(t), t.export_state), now)


def _stalled(t: CyclerTables, now: int) -> DataFrame:
    decision = materialize(_decision(t))
    written = decision.where(F.col("write"))
    lengths = st.record_length(written, _series(t, now, items=written))
    return st.detect_stalled(decision, lengths, now)


def detect_stalled(spark: SparkSession, root: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Written items with their new mark (now when their count is unchanged)."""
    return _stalled(tables(spark, root), now)


def upsert_state(spark: SparkSession, root: str, now: int = DEFAULT_NOW,
                 out: str | None = None) -> DataFrame:
    """Merge the written items' new rows into the saved state, save that as a new version
    and return it."""
    t = tables(spark, root)
    store = StateStore(spark, out or work_dir(spark, "upsert_state"))
    store.write(st.upsert_state(store.read(t.export_state), _stalled(t, now)))
    return store.read()


def _layout(spark: SparkSession, name: str, out: str | None) -> export.ExportLayout:
    return export.ExportLayout(out or work_dir(spark, name))


def incremental_export(spark: SparkSession, root: str, now: int = DEFAULT_NOW,
                       out: str | None = None) -> DataFrame:
    """One export pass; returns the state it saved."""
    return export.run_pass(tables(spark, root), _layout(spark, "incremental_export", out), now)


def export_pass_retry(spark: SparkSession, root: str, now: int = DEFAULT_NOW,
                      out: str | None = None) -> DataFrame:
    """A pass that stopped after its exports but before saving state, run
    again on the same inputs; returns the state of the completed rerun."""
    t = tables(spark, root)
    layout = _layout(spark, "export_pass_retry", out)
    export.write_exports(export.plan_pass(t, layout, now))
    return export.run_pass(t, layout, now)


def repeat_pass_stable(spark: SparkSession, root: str, now: int = DEFAULT_NOW,
                       out: str | None = None) -> DataFrame:
    """Two passes on unchanged input, the second going on from the state the first
    saved; returns the state after the second."""
    t = tables(spark, root)
    layout = _layout(spark, "repeat_pass_stable", out)
    export.run_pass(t, layout, now)
    return export.run_pass(t, layout, now)


def continued_passes(spark: SparkSession, root: str, clocks: tuple[int, ...] = (1780272000, DEFAULT_NOW),
                     out: str | None = None) -> DataFrame:
    """Passes at several times, each over the tables as they were then. The first has no saved
    state, and each later one goes on from the state before it; returns what every pass did."""
    t = tables(spark, root)
    t = t.with_tables(export_state=t.export_state.limit(0))
    layout = _layout(spark, "continued_passes", out)
    reports = []
    for now in clocks:
        plan = export.plan_pass(t.as_of(now), layout, now)
        reports.append(export.pass_report(plan, export.finish_pass(plan)))
    return reduce(DataFrame.unionByName, reports)


def metadata_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each work item's run-window rows written as one CSV per export name,
    read back."""
    t = tables(spark, root)
    path = out or work_dir(spark, "metadata_export")
    rows = export.metadata_rows(_items(t), t.run_windows)
    export.write_metadata(_items(t), t.run_windows, path)
    schema = rows.schema
    return csv_export.read_partitioned_csv(spark, path, schema).select(*rows.columns)


def summary_export(spark: SparkSession, root: str, now: int = DEFAULT_NOW,
                   out: str | None = None) -> DataFrame:
    """Each work item's cycle summary written as one CSV per export name,
    read back."""
    path = out or work_dir(spark, "summary_export")
    summ = cycle_summary(spark, root, now)
    export.write_summary(summ, path, _items(tables(spark, root)))
    schema = summ.select("name", "Cycle_Index", *SUMMARY_COLUMNS).schema
    return csv_export.read_partitioned_csv(spark, path, schema)


def load_facts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store every fact table with declared types, partitioned by database;
    returns rows and null values per table and database, read back."""
    base = out or work_dir(spark, "load_facts")
    stored = {}
    for table in FACT_SCHEMAS:
        path = f"{base}/{table}"
        fact_io.store_fact(fact_io.read_fact(spark, f"{root}/{table}.parquet", table), path)
        stored[table] = path
    return fact_io.fact_profile(spark, stored)
