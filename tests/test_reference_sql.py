"""Every job against its reference SQL, run by DuckDB over the same Parquet
tables: the small scale and the odd tables (nulls, repeated rows, repeated
keys). The series is also checked with small chunks and with the shuffle
join, on real data at the next scale."""

import os

import pytest

from voltaic import jobs
from voltaic.operators import catalog_sql, cell_health_sql, coverage_sql, segments_sql, state_sql, windows_sql
from voltaic.plans import timeseries_sql
from voltaic.plans.timeseries import SeriesOptions
from voltaic.sources import facts_sql
from voltaic.testing import compare_frames, duckdb_frame

CASES = {
    "distinct_test_names": (jobs.distinct_test_names, catalog_sql.DISTINCT_TEST_NAMES),
    "exclude_tests": (jobs.exclude_tests, catalog_sql.EXCLUDE_TESTS),
    "order_test_runs": (jobs.order_test_runs, catalog_sql.ORDER_TEST_RUNS),
    "latest_test_run": (jobs.latest_test_run, catalog_sql.LATEST_TEST_RUN),
    "join_test_channels": (jobs.join_test_channels, catalog_sql.JOIN_TEST_CHANNELS),
    "export_name": (jobs.export_name, catalog_sql.EXPORT_NAME),
    "work_list": (jobs.work_list, catalog_sql.WORK_LIST),
    "limit_work_list": (jobs.limit_work_list, catalog_sql.LIMIT_WORK_LIST),
    "join_run_windows": (jobs.join_run_windows, windows_sql.JOIN_RUN_WINDOWS),
    "order_run_windows": (jobs.order_run_windows, windows_sql.ORDER_RUN_WINDOWS),
    "scan_metadata": (jobs.scan_metadata, windows_sql.SCAN_METADATA),
    "resolve_open_stop": (jobs.resolve_open_stop, windows_sql.RESOLVE_OPEN_STOP),
    "convert_ticks": (jobs.convert_ticks, windows_sql.CONVERT_TICKS),
    "explode_databases": (jobs.explode_databases, windows_sql.EXPLODE_DATABASES),
    "latest_database": (jobs.latest_database, windows_sql.LATEST_DATABASE),
    "last_event_time": (jobs.last_event_time, windows_sql.LAST_EVENT_TIME),
    "extend_stop_time": (jobs.extend_stop_time, windows_sql.EXTEND_STOP_TIME),
    "channel_high_water": (jobs.channel_high_water, windows_sql.CHANNEL_HIGH_WATER),
    "assign_segments": (jobs.assign_segments, windows_sql.ASSIGN_SEGMENTS),
    "filter_channel_range": (jobs.filter_channel_range, windows_sql.FILTER_CHANNEL_RANGE),
    "scan_step_events": (jobs.scan_step_events, segments_sql.SCAN_STEP_EVENTS),
    "scan_readings": (jobs.scan_readings, segments_sql.SCAN_READINGS),
    "scan_metric": (jobs.scan_metric, segments_sql.SCAN_METRIC),
    "scan_aux": (jobs.scan_aux, segments_sql.SCAN_AUX),
    "decode_metrics": (jobs.decode_metrics, segments_sql.DECODE_METRICS),
    "distinct_data_types": (jobs.distinct_data_types, segments_sql.DISTINCT_DATA_TYPES),
    "dedup_readings": (jobs.dedup_readings, segments_sql.DEDUP_READINGS),
    "dedup_steps": (jobs.dedup_steps, segments_sql.DEDUP_STEPS),
    "default_missing_metrics": (jobs.default_missing_metrics, segments_sql.DEFAULT_MISSING_METRICS),
    "skip_empty_segments": (jobs.skip_empty_segments, segments_sql.SKIP_EMPTY_SEGMENTS),
    "shelf_sensor_ids": (jobs.shelf_sensor_ids, segments_sql.SHELF_SENSOR_IDS),
    "shelf_temperatures": (jobs.shelf_temperatures, segments_sql.SHELF_TEMPERATURES),
    "shelf_exact_join": (jobs.shelf_exact_join, segments_sql.SHELF_EXACT_JOIN),
    "shelf_asof_join": (jobs.shelf_asof_join, segments_sql.SHELF_ASOF_JOIN),
    "channel_timeseries": (jobs.channel_timeseries, timeseries_sql.CHANNEL_TIMESERIES),
    "pivot_readings": (jobs.pivot_readings, segments_sql.PIVOT_READINGS),
    "pivot_readings_nulls": (jobs.pivot_readings_nulls, segments_sql.PIVOT_READINGS_NULLS),
    "project_extended": (jobs.project_extended, timeseries_sql.PROJECT_EXTENDED),
    "cycle_summary": (jobs.cycle_summary, timeseries_sql.CYCLE_SUMMARY),
    "summary_export": (jobs.summary_export, timeseries_sql.SUMMARY_EXPORT),
    "classify_phase": (jobs.classify_phase, timeseries_sql.CLASSIFY_PHASE),
    "distinct_cycles": (jobs.distinct_cycles, timeseries_sql.DISTINCT_CYCLES),
    "capacity_fade": (jobs.capacity_fade, timeseries_sql.CAPACITY_FADE),
    "reading_coverage": (jobs.reading_coverage, coverage_sql.READING_COVERAGE),
    "logging_gaps": (jobs.logging_gaps, coverage_sql.LOGGING_GAPS),
    "discharge_curve_change": (jobs.discharge_curve_change, cell_health_sql.DISCHARGE_CURVE_CHANGE),
    "self_heating": (jobs.self_heating, cell_health_sql.SELF_HEATING),
    "record_length": (jobs.record_length, timeseries_sql.RECORD_LENGTH),
    "lookup_state": (jobs.lookup_state, state_sql.LOOKUP_STATE),
    "export_decision": (jobs.export_decision, state_sql.EXPORT_DECISION),
    "pending_windows": (jobs.pending_windows, state_sql.PENDING_WINDOWS),
    "detect_stalled": (jobs.detect_stalled, state_sql.DETECT_STALLED),
    "upsert_state": (jobs.upsert_state, state_sql.UPSERT_STATE),
    "incremental_export": (jobs.incremental_export, state_sql.INCREMENTAL_EXPORT),
    "export_pass_retry": (jobs.export_pass_retry, state_sql.EXPORT_PASS_RETRY),
    "repeat_pass_stable": (jobs.repeat_pass_stable, state_sql.REPEAT_PASS_STABLE),
    "metadata_export": (jobs.metadata_export, state_sql.METADATA_EXPORT),
    "load_facts": (jobs.load_facts, facts_sql.LOAD_FACTS),
}

# Jobs whose every step is cheap enough to run on two table sets.
SCALES = ["sf0.001", "odd"]


def _check(spark, job, sql, root):
    got = job(spark, root).toPandas()
    want = duckdb_frame(sql, root)
    problems = compare_frames(got, want)
    assert not problems, "\n".join(problems[:8])


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", list(CASES))
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale) if scale != "odd" else os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    _check(spark, job, sql, root)


@pytest.mark.parametrize("options", [
    SeriesOptions(chunk_rows=300),
    SeriesOptions(chunk_rows=50, max_broadcast_segments=0),
], ids=["small_chunks", "small_chunks_shuffle_join"])
def test_series_plan_variants_match_reference_sql(spark, data_dir, options):
    root = os.path.join(data_dir, "sf0.01")
    _check(spark, lambda s, r: jobs.channel_timeseries(s, r, options=options),
           timeseries_sql.CHANNEL_TIMESERIES, root)


def test_asof_join_with_small_chunks_matches_reference_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    _check(spark, lambda s, r: jobs.shelf_asof_join(s, r, chunk_rows=40),
           segments_sql.SHELF_ASOF_JOIN, root)
