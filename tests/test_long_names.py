"""Exports of tests whose names are longer than a folder name may be. The tests are made up."""

import pytest
from pyspark.sql import types as T

from tests.builders import golden_tables
from voltaic import jobs
from voltaic.plans.export import ExportLayout
from voltaic.schema import TABLE_SCHEMAS
from voltaic.sources.csv_export import read_partitioned_csv
from voltaic.streaming import LandedFacts, start_refresh
from voltaic.tables import CyclerTables

LONG = "formation at 45 °C, " * 14


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("tables")
    tables = golden_tables(spark)
    tables = tables.with_tables(tests=tables.tests.replace("cellA", LONG, "test_name"))
    for name in TABLE_SCHEMAS:
        getattr(tables, name).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", ["continued_passes", "export_pass_retry", "incremental_export",
                                 "metadata_export", "repeat_pass_stable", "summary_export"])
def test_long_names_are_exported_whole(spark, root, job):
    assert {r["name"] for r in getattr(jobs, job)(spark, root).select("name").collect()} == {LONG + "_CH1"}


def test_the_stream_exports_long_names_whole(spark, root, tmp_path):
    landed = LandedFacts(*(f"{root}/{t}.parquet" for t in ("step_events", "readings", "aux_readings")))
    layout = ExportLayout(str(tmp_path))
    query = start_refresh(spark, CyclerTables.from_parquet(spark, root), landed, layout, now=lambda: jobs.DEFAULT_NOW)
    query.awaitTermination(600)
    assert query.exception() is None
    rows = read_partitioned_csv(spark, layout.series, T.StructType([T.StructField("Data_Point", T.LongType())]))
    assert {r["name"] for r in rows.select("name").distinct().collect()} == {LONG + "_CH1"}
