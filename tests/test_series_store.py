"""Updating stored series: only segments whose facts changed are built again, and the result
equals a full rebuild."""

import os

import pytest
from pyspark.sql import functions as F

from tests.builders import B, make_tables, tick
from voltaic import jobs
from voltaic.plans.series_store import SeriesStore
from voltaic.plans.timeseries import SeriesOptions, segment_series
from voltaic.schema import SEGMENT_KEY
from voltaic.tables import CyclerTables
from voltaic.testing import compare_frames

EARLIER, NOW = 1780272000, 1788220800
DONE = [("r1", 3, tick(s), 22, s, float(s)) for s in range(10, 40)]
LATER = [("r2", 3, tick(s), 22, s, 1.0) for s in range(210, 240)]


def _tables(spark, readings, **more):
    return make_tables(
        spark, tests=[(1, B, "cell")], test_channels=[(1, 3)],
        run_windows=[(1, 3, B, B + 100, "r1,"), (1, 3, B + 200, 0, "r2,")], readings=readings,
        step_events=[("r1", 1, 3, tick(5), 0, 1, 1), ("r2", 1, 3, tick(205), 1, 1, 2)], **more)


def _reused(segments):
    return {r.window_seq: r.reused for r in segments.where("readings > 0").collect()}


def _check(store, tables, now, segments):
    """The stored series is that of a full rebuild."""
    got, want = store.series(segments), segment_series(tables, now, options=store.options)
    assert not compare_frames(got.toPandas(), want.select(*got.columns).toPandas())


def _places(rows):
    return [(db, channel, at) for db, channel, at, *_ in rows]


def test_a_finished_window_is_not_built_again(spark, tmp_path):
    store = SeriesStore(spark, str(tmp_path), SeriesOptions(chunk_rows=7))
    first = store.update(_tables(spark, DONE + LATER[:10]), B + 220)
    assert _reused(first) == {1: False, 2: False}
    tables = _tables(spark, DONE + LATER)
    second = store.update(tables, B + 300)
    assert _reused(second) == {1: True, 2: False}
    _check(store, tables, B + 300, second)
    # A late row in the finished window moves the numbers of the other one.
    late = ("r1", 3, tick(50), 22, 99, 5.0)
    tables = _tables(spark, DONE + LATER + [late])
    third = store.update(tables, B + 300, landed=spark.createDataFrame(_places([late]), "db string, channel_id long, date_time long"))
    assert _reused(third) == {1: False, 2: True}
    _check(store, tables, B + 300, third)


def test_only_segments_with_landed_rows_are_read(spark, tmp_path):
    """Rows that are not named as landed are not noticed; those that are named are."""
    store = SeriesStore(spark, str(tmp_path))
    store.update(_tables(spark, DONE[:9] + LATER[:9]), B + 300)
    landed = spark.createDataFrame(_places(LATER[9:]), "db string, channel_id long, date_time long")
    segments = store.update(_tables(spark, DONE + LATER), B + 300, landed=landed)
    assert _reused(segments) == {1: True, 2: False}
    _check(store, _tables(spark, DONE[:9] + LATER), B + 300, segments)


@pytest.mark.parametrize("change", [
    {"readings": DONE[:-1] + [("r1", 3, tick(39), 22, 39, 0.0)]}, {"readings": DONE + DONE[:1]},
    {"readings": DONE, "aux_readings": [("r1", 3, tick(11), 1, 0, 30.0)]}])
def test_any_changed_fact_is_noticed(spark, tmp_path, change):
    store = SeriesStore(spark, str(tmp_path))
    store.update(_tables(spark, DONE), NOW)
    tables = _tables(spark, **change)
    segments = store.update(tables, NOW)
    assert _reused(segments) == {1: False}
    _check(store, tables, NOW, segments)


def test_a_window_before_the_others_renumbers_them(spark, tmp_path):
    store = SeriesStore(spark, str(tmp_path))
    tables = _tables(spark, DONE + LATER)
    store.update(tables.with_tables(run_windows=tables.run_windows.where(F.col("first_start") > B)), NOW)
    segments = store.update(tables, NOW)
    assert _reused(segments) == {1: False, 2: True}
    _check(store, tables, NOW, segments)


def test_update_months_later_equals_a_rebuild(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    got = jobs.series_update(spark, root, out=str(tmp_path)).toPandas()
    tables = CyclerTables.from_parquet(spark, root)
    want = segment_series(tables.as_of(NOW), NOW)
    store = SeriesStore(spark, str(tmp_path))
    segments = store.update(tables.as_of(NOW), NOW)
    assert not compare_frames(store.series(segments).toPandas(), want.toPandas())
    totals = want.groupBy(*SEGMENT_KEY).agg(F.count("*").alias("rows"), F.min("Data_Point").alias("first_point"))
    assert not compare_frames(got.drop(columns="reused"), totals.toPandas())
    assert 0 < got.reused.sum() < len(got)
