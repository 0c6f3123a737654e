"""Checks on the physical plans: no Python UDFs, no cartesian or nested-loop
joins, no window over the whole table, facts joined to segments by broadcast,
and column pruning down to the Parquet scan."""

import os
import re

import pytest

from voltaic import jobs

BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
          "FlatMapGroupsInPandas", "MapInPandas"]


def _executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", ["channel_timeseries", "cycle_summary", "shelf_asof_join",
                                  "dedup_steps", "work_list", "extend_stop_time"])
def test_plan_has_no_python_or_cartesian_work(spark, root, name):
    plan = _executed(getattr(jobs, name)(spark, root))
    for op in BANNED:
        assert op not in plan, (name, op)
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), f"{name}: a window without partitioning"


def test_fact_scan_is_broadcast_joined_and_pruned(spark, root):
    plan = _executed(jobs.scan_readings(spark, root))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    df = jobs.decode_metrics(spark, root)
    text = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text) or re.findall(r"struct<[^>]*>", text)
    assert any(s == "struct<data_type:int>" for s in schemas), schemas


def test_facts_meet_only_segments_of_their_time(spark, root):
    plan = _executed(jobs.scan_readings(spark, root))
    keys = re.search(r"BroadcastHashJoin \[(.*?)\], \[", plan).group(1)
    assert "_f_bucket" in keys, keys


@pytest.mark.parametrize("name", ["channel_timeseries", "shelf_asof_join", "pivot_readings"])
def test_stored_rows_are_not_shuffled_again(spark, root, name):
    """What lies above the first broadcast table in the plan is the path of the wide rows."""
    plan = _executed(getattr(jobs, name)(spark, root))
    final = plan.split("+- == Initial Plan ==")[0]
    streamed = final[:final.index("BroadcastQueryStage")]
    assert "FileScan parquet" in streamed or "Scan parquet" in streamed, streamed
    assert "Exchange" not in streamed and "ShuffleQueryStage" not in streamed, streamed
