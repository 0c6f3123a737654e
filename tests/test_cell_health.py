"""Discharge curves, self-heating and gaps in logging on hand-worked rows."""

import pytest

from tests.builders import tick
from voltaic.operators.cell_health import discharge_curve_change, discharge_curves, self_heating
from voltaic.operators.coverage import logging_gaps

SERIES = ("name string, test_id long, channel_id long, Cycle_Index int, Data_Point long, Current double, "
          "Voltage double, Discharge_Capacity double")


def _series(spark, cycles):
    """One cell; each cycle is a list of (voltage, capacity) under a current of -1."""
    rows, point = [], 0
    for cycle, samples in cycles.items():
        for v, c in samples:
            rows.append(("a_CH1", 1, 0, cycle, point, -1.0, v, c))
            point += 1
    return spark.createDataFrame(rows, SERIES)


@pytest.mark.parametrize("block_rows", [1, 2, 3, 1000])
def test_a_curve_takes_the_first_fall_through_each_level(spark, block_rows):
    # Falls through 3.10 and 3.05, rises, falls through 3.15 and both again, and ends exactly on 3.00.
    series = _series(spark, {1: [(3.125, 0.0), (3.025, 1.0), (3.2, 2.0), (3.025, 3.0), (None, 9.0), (3.0, 4.0)]})
    got = {r["level"]: r["capacity"] for r in discharge_curves(series, block_rows).collect()}
    assert got == {60: pytest.approx(4.0), 61: pytest.approx(0.75), 62: pytest.approx(0.25), 63: pytest.approx(2 + 2 / 7)}


def test_curve_change_compares_the_levels_that_both_curves_have(spark):
    series = _series(spark, {
        1: [(3.5, 0.0)],  # a single sample gives no curve, so cycle 2 is the first
        2: [(3.12, 0.0), (3.02, 1.0)],
        3: [(3.12, 0.0), (2.97, 1.5), (2.96, 1.6)],
        4: [(3.12, 1.0), (3.02, 3.0)],
        5: [(2.52, 0.0), (2.47, 1.0)]})
    got = {r["Cycle_Index"]: (r["points"], r["mean_change"], r["var_change"])
           for r in discharge_curve_change(series).collect()}
    assert set(got) == {2, 3, 4, 5}
    assert got[2] == (2, 0, 0)
    assert got[3] == (2, pytest.approx(0, abs=1e-9), pytest.approx(0, abs=1e-9))
    assert got[4] == (2, pytest.approx(1.45), pytest.approx(0.0625))
    assert got[5] == (0, None, None)


def test_self_heating_leaves_out_ticks_without_a_cycle_or_temperature(spark):
    key = "test_id long, channel_id long, window_seq int, db_pos int, date_time long, "
    at = [(1, 0, 1, 0, t) for t in range(6)]
    series = spark.createDataFrame(
        [("a_CH1", *at[0], 1, 1.0), ("a_CH1", *at[1], 1, -1.0), ("a_CH1", *at[2], 1, 0.0),
         ("a_CH1", *at[3], None, 1.0), ("a_CH1", *at[4], 1, 1.0)], "name string, " + key + "Cycle_Index int, Current double")
    shelf = spark.createDataFrame(
        [(*at[0], 30.0, 24.0, 26.0), (*at[1], 24.0, 25.0, 25.0), (*at[2], 27.0, 25.0, 25.0),
         (*at[3], 90.0, 25.0, 25.0), (*at[4], 90.0, None, 25.0), (*at[5], 90.0, 25.0, 25.0)],
        key + "Temperature double, Shelf_Temp double, Shelf_Temp2 double")
    assert [tuple(r) for r in self_heating(series, shelf).collect()] == [("a_CH1", 1, 0, 1, 3, 2.0, 5.0, 5.0, -1.0)]


def test_gaps_are_longer_than_an_hour_to_the_tick(spark):
    hour = 3600
    windows = spark.createDataFrame(
        [(1, 0, 1, tick(0), tick(5 * hour)),
         (1, 0, 2, tick(10 * hour), tick(12 * hour)),     # logs nothing
         (1, 0, 3, tick(20 * hour), tick(21 * hour)),     # nothing, but only for an hour
         (1, 0, 4, tick(3 * hour), tick(2 * hour))],      # stops before its start
        "test_id long, channel_id long, window_seq int, lo_tick long, hi_tick long")
    times = [tick(hour), tick(hour), tick(2 * hour) + 1, tick(3 * hour), tick(3.5 * hour)]
    readings = spark.createDataFrame([(f"r{i % 2}", 0, t) for i, t in enumerate(times)],
                                     "db string, channel_id long, date_time long")
    assert sorted(tuple(r)[2:] for r in logging_gaps(readings, windows, 4).collect()) == [
        (1, tick(hour), tick(2 * hour) + 1, True),
        (1, tick(3.5 * hour), tick(5 * hour), False),
        (2, tick(10 * hour), tick(12 * hour), False)]
