"""The hand-worked series and cycle summary of one small test, under every
plan variant: one chunk per segment, many tiny chunks, and the bucketed
shuffle join used when the segment table is too large to broadcast."""

import math

import pytest

from tests.builders import B, golden_tables
from voltaic.operators.summary import cycle_summary
from voltaic.plans.export import write_series
from voltaic.plans.timeseries import SeriesOptions, channel_timeseries
from voltaic.schema import EXTENDED_SERIES_COLUMNS, TICKS_PER_SECOND

COLS = ["Data_Point", "Test_Time", "DateTime", "Step_Time", "Step_Index", "Cycle_Index", "Current",
        "Voltage", "Charge_Capacity", "Discharge_Capacity", "Internal_Resistance", "Temperature"]

# Data_Point, Test_Time, DateTime - B, Step_Time, step, cycle, Current, Voltage,
# Charge_Capacity, Discharge_Capacity, Internal_Resistance, Temperature
EXPECTED = [
    (0, 0, 5, -5, 1, 1, 0, 3, 0.5, 0.25, 0, 30),
    (1, 7, 12, 2, 1, 1, 1, 3, 0.5, 0.25, 0, 30),
    (2, 10, 15, 5, 1, 1, 1, 3, 0.5, 0.25, 0, 30),
    (3, 20, 25, 5, 2, 1, -2, 3.5, 0.5, 0.25, 0, 30),
    (4, 28, 33, 13, 2, 1, -2, 3.5, 0.5, 0.25, 0, 32),
    (5, 30, 35, 15, 2, 1, -1, 3.5, 0.5, 0.25, 0, 32),
    (6, 45, 50, -10, 1, 2, -1, 2.5, 0, 0, 0.125, None),
    (7, 60, 65, 5, 1, 2, 2, 2.5, 0, 0, 0.125, None),
]

VARIANTS = {
    "default": SeriesOptions(),
    "tiny_chunks": SeriesOptions(chunk_rows=1),
    "shuffle_join": SeriesOptions(max_broadcast_segments=0, bucket_ticks=7 * TICKS_PER_SECOND),
    "both": SeriesOptions(chunk_rows=2, max_broadcast_segments=0, bucket_ticks=3 * TICKS_PER_SECOND),
}


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=1e-9)


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


@pytest.mark.parametrize("variant", list(VARIANTS))
def test_series_matches_hand_worked_rows(tables, variant):
    rows = (channel_timeseries(tables, now=B + 1000, options=VARIANTS[variant])
            .orderBy("Data_Point").collect())
    assert [r["name"] for r in rows] == ["cellA_CH1"] * len(EXPECTED)
    got = [tuple(r[c] for c in COLS) for r in rows]
    assert len(got) == len(EXPECTED)
    for g, e in zip(got, EXPECTED):
        e = list(e)
        e[2] = B + e[2]
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)
    for r in rows:
        assert r["Charge_Energy"] == 0 and r["Discharge_Energy"] == 0 and r["dV/dt"] == 0


def test_cycle_summary_matches_hand_worked_values(tables):
    s = {r["Cycle_Index"]: r for r in cycle_summary(channel_timeseries(tables, now=B + 1000)).collect()}
    assert set(s) == {1, 2}
    want = {
        1: dict(Test_Time=30, DateTime=B + 35, Mean_Charge_Current=1, Mean_Discharge_Current=-5 / 3,
                Max_Voltage=3.5, Min_Voltage=3, Charge_Capacity=0.5, Discharge_Capacity=0.25,
                Charge_IR=0, Discharge_IR=0, Mean_Charge_Temperature=30,
                Mean_Discharge_Temperature=94 / 3),
        2: dict(Test_Time=60, DateTime=B + 65, Mean_Charge_Current=2, Mean_Discharge_Current=-1,
                Max_Voltage=2.5, Min_Voltage=2.5, Charge_Capacity=0, Discharge_Capacity=0,
                Charge_IR=0.125, Discharge_IR=0.125, Mean_Charge_Temperature=None,
                Mean_Discharge_Temperature=None),
    }
    for cycle, measures in want.items():
        for k, v in measures.items():
            assert _same(s[cycle][k], v), (cycle, k, s[cycle][k], v)


def test_extended_series_keep_their_columns_in_exports(spark, tmp_path):
    series = channel_timeseries(golden_tables(spark), B + 1000, options=SeriesOptions(extended=True))
    write_series(series, str(tmp_path))
    back = spark.read.option("header", True).csv(str(tmp_path))
    assert back.columns == ["Data_Point", *EXTENDED_SERIES_COLUMNS, "name"]
    assert back.count() == series.count() > 0
