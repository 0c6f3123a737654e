"""Edge cases of the series, catalog and shelf operators on hand-built rows.
All names and values are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tests.builders import B, make_tables, tick
from voltaic.functions import database_list, latest_database
from voltaic.operators import catalog, segments as seg, windows
from voltaic.plans import auxiliary
from voltaic.plans.timeseries import channel_timeseries

NOW = B + 1000


def _one_window(spark, steps=(), readings=(), aux=(), dbs="r1,", windows_=None, **extra):
    return make_tables(
        spark,
        tests=[(1, B, "edge")], test_channels=[(1, 3)],
        run_windows=windows_ if windows_ is not None else [(1, 3, B, B + 100, dbs)],
        step_events=[("r1", 1, 3, t, i, s, c) for i, (t, s, c) in enumerate(steps)],
        readings=[("r1", 3, t, code, i, v) for i, (t, code, v) in enumerate(readings)],
        aux_readings=[(db, ch, t, code, i, v) for i, (db, ch, t, code, v) in enumerate(aux)],
        **extra)


def _series(t):
    return channel_timeseries(t, NOW).orderBy("Data_Point").collect()


def test_readings_without_current_keep_null_current(spark):
    rows = _series(_one_window(spark, steps=[(tick(1), 1, 1)],
                               readings=[(tick(2), 21, 3.0), (tick(3), 21, 3.1)]))
    assert len(rows) == 2
    assert all(r["Current"] is None for r in rows)
    assert [r["Voltage"] for r in rows] == [3.0, 3.1]
    assert all(r["Charge_Capacity"] == 0 for r in rows)


def test_two_steps_at_one_tick_highest_label_wins(spark):
    rows = _series(_one_window(spark, steps=[(tick(1), 2, 1), (tick(1), 1, 2)],
                               readings=[(tick(2), 22, 1.0)]))
    assert [(r["Cycle_Index"], r["Step_Index"]) for r in rows] == [(2, 1)]


def test_channel_without_window_has_no_rows(spark):
    t = _one_window(spark, readings=[(tick(2), 22, 1.0)], windows_=[])
    assert channel_timeseries(t, NOW).count() == 0


def test_segment_without_readings_gives_nothing(spark):
    t = _one_window(spark, steps=[(tick(1), 1, 1)], aux=[("r1", 3, tick(2), 1, 25.0)])
    assert channel_timeseries(t, NOW).count() == 0


def test_unknown_code_first_tick_still_anchors_defaults(spark):
    rows = _series(_one_window(spark, readings=[(tick(1), 99, 7.0), (tick(2), 22, 1.0)]))
    assert [r["DateTime"] for r in rows] == [B + 1.0, B + 2.0]
    assert rows[0]["Current"] == 1.0 and rows[0]["Voltage"] == 0.0


def test_only_unknown_codes_and_no_absent_metric_give_no_extra_row(spark):
    codes = [21, 22, 23, 24, 25, 26, 27, 30]
    readings = [(tick(2), c, 1.0) for c in codes] + [(tick(1), 99, 5.0), (tick(3), 31, 5.0)]
    rows = _series(_one_window(spark, readings=readings))
    assert [r["DateTime"] for r in rows] == [B + 2.0]


def test_sample_one_tick_after_step_is_kept(spark):
    step = tick(1)
    rows = _series(_one_window(spark, steps=[(step, 1, 1)],
                               readings=[(step, 22, 5.0), (step + 1, 22, 1.0)]))
    assert len(rows) == 1
    assert rows[0]["Step_Time"] == pytest.approx(1e-7, abs=1e-12)
    assert rows[0]["Current"] == 1.0


def test_no_step_events_keeps_all_rows_with_null_step_time(spark):
    rows = _series(_one_window(spark, readings=[(tick(1), 22, 1.0), (tick(2), 22, 2.0)]))
    assert len(rows) == 2 and all(r["Step_Time"] is None and r["Cycle_Index"] is None for r in rows)


def test_step_ticks_never_survive(spark):
    steps = [(tick(s), 1 + s % 3, 1 + s // 3) for s in range(1, 40, 4)]
    readings = [(tick(s), 22, float(s)) for s in range(1, 40)]
    rows = _series(_one_window(spark, steps=steps, readings=readings))
    assert all(r["Step_Time"] != 0 for r in rows)
    assert [r["Data_Point"] for r in rows] == list(range(len(rows)))


def test_database_list_edges(spark):
    df = spark.createDataFrame([("a,b,",), ("a,b",), ("a,",), ("",), (" , ,",)], "dbs string")
    got = [tuple(r) for r in df.select(database_list("dbs"), latest_database("dbs")).collect()]
    assert got == [(["a", "b"], "b"), (["a"], "a"), (["a"], "a"), ([], None), ([" ", " "], " ")]


def test_exclusion_is_exact(spark):
    t = make_tables(spark, tests=[(1, B, "Test"), (2, B, "TEST"), (3, B, "Test ")],
                    test_channels=[(1, 0), (2, 0), (3, 0)], excluded_tests=[("Test",)])
    names = sorted(r[0] for r in catalog.work_list(t.tests, t.test_channels, t.excluded_tests)
                   .select("name").collect())
    assert names == ["TEST_CH1", "Test _CH1"]


def test_equal_start_goes_to_greater_test_id(spark):
    t = make_tables(spark, tests=[(5, B, "dup"), (9, B, "dup"), (7, B - 1, "dup")],
                    test_channels=[(5, 0), (9, 1), (7, 2)])
    got = catalog.work_list(t.tests, t.test_channels, t.excluded_tests).collect()
    assert [(r["test_id"], r["channel_id"]) for r in got] == [(9, 1)]


def test_stop_extension_only_without_running_window(spark):
    t = make_tables(
        spark, tests=[(1, B, "x"), (2, B, "y")], test_channels=[(1, 0), (2, 1)],
        run_windows=[(1, 0, B, B + 50, "d1,"), (1, 0, B + 60, B + 100, "d2,"),
                     (2, 1, B, B + 100, "d1,"), (2, 1, B + 110, 0, "d1,")],
        step_events=[("d1", 1, 5, tick(150), 0, 1, 1), ("d1", 2, 1, tick(150), 1, 1, 1)])
    rows = {(r["test_id"], r["window_seq"]): r for r in
            windows.extend_stop_time(t.run_windows, t.step_events).collect()}
    assert rows[(1, 2)]["extended"] and rows[(1, 2)]["stop_tick"] == tick(150)
    assert not rows[(1, 1)]["extended"]
    assert not any(rows[(2, s)]["extended"] for s in (1, 2))


def test_shelf_reading_at_cell_tick(spark):
    # channel 3 belongs to the first band: sensors 49 and 50
    aux = [("r1", 3, tick(10), 1, 30.0),
           ("r1", 49, tick(5), 1, 20.0), ("r1", 49, tick(10), 1, 21.0),
           ("r1", 50, tick(6), 1, None), ("r1", 50, tick(10), 1, 23.0)]
    t = _one_window(spark, readings=[(tick(1), 22, 1.0)], aux=aux)
    segs = windows.assign_segments(windows.extend_stop_time(t.run_windows, t.step_events), NOW)
    exact = auxiliary.shelf_exact_join(t.aux_readings, segs, 1).collect()
    assert [(r["Temperature"], r["Shelf_Temp"], r["Shelf_Temp2"]) for r in exact] == [(30.0, 21.0, 23.0)]
    asof = auxiliary.shelf_asof_join(t.aux_readings, segs, 1, chunk_rows=1).collect()
    assert [(r["Temperature"], r["Shelf_Temp"], r["Shelf_Temp2"]) for r in asof] == [(30.0, 20.0, None)]


def test_shelf_asof_drops_cells_without_earlier_reading(spark):
    aux = [("r1", 3, tick(4), 1, 30.0), ("r1", 49, tick(5), 1, 20.0), ("r1", 50, tick(2), 1, 22.0)]
    t = _one_window(spark, readings=[(tick(1), 22, 1.0)], aux=aux)
    segs = windows.assign_segments(windows.extend_stop_time(t.run_windows, t.step_events), NOW)
    cell = seg.scan_aux(t.aux_readings, segs, 1)
    shelves = seg.shelf_temperatures(t.aux_readings, segs, 1)
    assert auxiliary.shelf_asof_join(t.aux_readings, segs, 1).count() == 0
    assert shelves.where(F.col("sensor") == 2).count() == 1


def test_shelf_asof_rows_are_dealt_by_their_number(spark):
    """So a task's share stays the same however many rows there are."""
    shelf = [("d", s, tick(t), 1, 1000 * s + t, float(t)) for s in (49, 50) for t in range(1, 101)]
    t = make_tables(spark, aux_readings=shelf + [("d", 0, tick(t), 1, t, 1.0) for t in range(2, 101)])
    segs = spark.createDataFrame([(1, 0, 1, 0, "d", tick(0), tick(200))],
                                 "test_id long, channel_id long, window_seq int, db_pos int, db string, "
                                 "lo_tick long, hi_tick long")
    got = auxiliary.shelf_asof_join(t.aux_readings, segs, 1, chunk_rows=15)
    assert got.count() == 99
    assert len(got.inputFiles()) > 8
