"""Export passes on hand-built items: which items are written, what state is
saved, that a repeated pass changes no export, and that a pass rerun after
stopping before its state save ends as one complete pass."""

import glob
import os

import pytest
from pyspark.sql import types as T

from tests.builders import B, make_tables, tick
from voltaic.plans import export
from voltaic.schema import SERIES_COLUMNS
from voltaic.sources.csv_export import read_partitioned_csv
from voltaic.sources.state_store import StateStore

NOW = 1000

# case: (windows as (start, stop) seconds, sample rows per window, prior state)
CASES = {
    1: ([(10, 100)], [8], None),                       # new, finished
    2: ([(10, 100)], [8], (100.0, 8)),                 # finished, unchanged
    3: ([(10, 0)], [12], (0.0, 8)),                    # running, growing
    4: ([(10, 0)], [12], (0.0, 12)),                   # running, stalled
    5: ([(10, 100), (200, 300)], [8, 5], (100.0, 8)),  # resumed, finished
    6: ([(10, 100), (200, 0)], [8, 3], (100.0, 8)),    # resumed, running
    7: ([(10, 100)], [0], None),                       # new, no readings
}

EXPECTED_STATE = {
    "case1_CH2": (100.0, 8), "case2_CH3": (100.0, 8), "case3_CH4": (0.0, 12),
    "case4_CH5": (1000.0, 12), "case5_CH6": (300.0, 13), "case6_CH7": (0.0, 11),
    "case7_CH8": (1000.0, 0),
}
OLD_ROWS = [("retired_CH1", 5.0, 3), ("retired_CH1", 5.0, 3)]

SERIES_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("Data_Point", T.LongType())]
    + [T.StructField(c, T.IntegerType() if c in ("Step_Index", "Cycle_Index") else T.DoubleType())
       for c in SERIES_COLUMNS])


def _tables(spark, state_rows=None):
    tests, channels, windows, steps, readings, state = [], [], [], [], [], []
    seq = 0
    for case, (wins, counts, prior) in CASES.items():
        tid = 100 + case
        tests.append((tid, 10, f"case{case}"))
        channels.append((tid, case))
        for (start, stop), k in zip(wins, counts):
            windows.append((tid, case, start, stop, "d1,"))
            steps.append(("d1", tid, case, tick(start + 1, 0), seq, 1, 1))
            seq += 1
            for j in range(k):
                readings.append(("d1", case, tick(start + 2 + j, 0), 22, seq, 1.0 + j))
                seq += 1
        if prior:
            state.append((f"case{case}_CH{case + 1}", *prior))
    return make_tables(spark, tests=tests, test_channels=channels, run_windows=windows,
                       step_events=steps, readings=readings,
                       export_state=state_rows if state_rows is not None else state + OLD_ROWS)


def _state(df):
    rows = [tuple(r) for r in df.collect()]
    return {n: (lt, rl) for n, lt, rl in rows if not n.startswith("retired")}, \
        sorted(r for r in rows if r[0].startswith("retired"))


def _files(root):
    out = {}
    for f in sorted(glob.glob(os.path.join(root, "*", "name=*", "*.csv"))):
        key = os.path.relpath(f, root).rsplit(os.sep, 1)[0]
        with open(f, encoding="utf-8") as fh:
            out[key] = out.get(key, "") + fh.read()
    return out


@pytest.fixture(scope="module")
def first_pass(spark, tmp_path_factory):
    layout = export.ExportLayout(str(tmp_path_factory.mktemp("pass")))
    state = export.run_pass(_tables(spark), layout, NOW)
    return layout, state


def test_pass_saves_expected_state(first_pass):
    _, state = first_pass
    got, old = _state(state)
    assert got == EXPECTED_STATE
    assert old == sorted(OLD_ROWS)


def test_pass_writes_changed_items_only(spark, first_pass):
    layout, _ = first_pass
    series = read_partitioned_csv(spark, layout.series, SERIES_SCHEMA)
    counts = {r["name"]: r["n"] for r in series.groupBy("name").count().withColumnRenamed(
        "count", "n").collect()}
    assert counts == {"case1_CH2": 8, "case3_CH4": 12, "case4_CH5": 12, "case5_CH6": 13,
                      "case6_CH7": 11}
    for name, n in counts.items():
        points = sorted(r[0] for r in series.where(series.name == name).select("Data_Point").collect())
        assert points == list(range(n))
    meta = {d.split("name=", 1)[1] for d in os.listdir(layout.metadata) if d.startswith("name=")}
    assert meta == {"case1_CH2", "case3_CH4", "case4_CH5", "case5_CH6", "case6_CH7", "case7_CH8"}


def test_state_versions_are_kept(spark, first_pass):
    layout, _ = first_pass
    assert StateStore(spark, layout.state).versions() == [1]


def test_repeat_pass_changes_no_export(spark, tmp_path):
    layout = export.ExportLayout(str(tmp_path))
    first = export.run_pass(_tables(spark), layout, NOW)
    before = _files(layout.root)
    second = export.run_pass(_tables(spark, state_rows=[tuple(r) for r in first.collect()]),
                             layout, NOW)
    got, old = _state(second)
    want = {n: ((float(NOW), rl) if lt in (0.0, None) else (lt, rl))
            for n, (lt, rl) in EXPECTED_STATE.items()}
    assert got == want
    assert old == sorted(OLD_ROWS)
    assert _files(layout.root) == before
    assert StateStore(spark, layout.state).versions() == [1, 2]


def test_rerun_after_stop_equals_one_pass(spark, tmp_path, first_pass):
    layout = export.ExportLayout(str(tmp_path))
    t = _tables(spark)
    export.write_exports(export.plan_pass(t, layout, NOW))
    assert StateStore(spark, layout.state).versions() == []
    state = export.run_pass(t, layout, NOW)
    assert _state(state) == _state(first_pass[1])
    assert _files(layout.root) == _files(first_pass[0].root)


def test_second_pass_goes_on_from_the_saved_state(spark, tmp_path):
    """The tables are the same object, with the state from before the first pass."""
    layout = export.ExportLayout(str(tmp_path))
    tables = _tables(spark)
    export.run_pass(tables, layout, NOW)
    written = {r.name for r in export.plan_pass(tables, layout, NOW).written.collect()}
    assert written == {"case3_CH4", "case4_CH5", "case6_CH7"}  # those still running


def test_later_pass_sees_new_data_and_goes_on_from_saved_state(spark, tmp_path):
    """A finished run is exported once; one that was still running at the first pass again."""
    tables = make_tables(
        spark, tests=[(1, B, "done"), (2, B, "running"), (3, B + 500, "new")],
        test_channels=[(1, 0), (2, 1), (3, 2)],
        run_windows=[(1, 0, B, B + 50, "r1,"), (2, 1, B, B + 200, "r1,"), (3, 2, B + 500, B + 600, "r1,")],
        step_events=[("r1", i, i - 1, tick(s), i, 1, 1) for i, s in ((1, 5), (2, 5), (3, 505))],
        readings=[("r1", ch, tick(s), 22, ch * 1000 + s, 1.0)
                  for ch, s in ((0, 10), (1, 10), (1, 150), (2, 510))])
    layout = export.ExportLayout(str(tmp_path))
    found = {}
    for now in (B + 100, B + 1000):
        plan = export.plan_pass(tables.as_of(now), layout, now)
        for r in export.pass_report(plan, export.finish_pass(plan)).collect():
            found[r.pass_time - B, r.name] = r.written, r.last_time, r.record_length
    assert found == {
        (100, "done_CH1"): (True, B + 50.0, 1), (100, "running_CH2"): (True, 0.0, 1),
        (1000, "done_CH1"): (False, B + 50.0, 1), (1000, "running_CH2"): (True, B + 200.0, 2),
        (1000, "new_CH3"): (True, B + 600.0, 1)}
