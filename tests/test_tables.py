"""Tables are opened on first use: a job needs only the tables it reads."""

import os

import pytest
from pyspark.errors import AnalysisException

from voltaic.operators.catalog import work_list
from voltaic.tables import CyclerTables


def test_job_runs_with_only_the_tables_it_reads(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    for name in ("tests", "test_channels", "excluded_tests"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    partial = CyclerTables.from_parquet(spark, str(tmp_path))
    full = CyclerTables.from_parquet(spark, src)
    got = sorted(tuple(r) for r in work_list(partial.tests, partial.test_channels,
                                             partial.excluded_tests).collect())
    want = sorted(tuple(r) for r in work_list(full.tests, full.test_channels,
                                              full.excluded_tests).collect())
    assert got == want and got
    with pytest.raises(AnalysisException):
        partial.readings.count()


def test_replacing_a_table_keeps_the_others(spark, data_dir):
    tables = CyclerTables.from_parquet(spark, os.path.join(data_dir, "sf0.001"))
    empty = tables.export_state.limit(0)
    swapped = tables.with_tables(export_state=empty)
    assert swapped.export_state.count() == 0
    assert swapped.tests.count() == tables.tests.count()
    with pytest.raises(ValueError):
        CyclerTables(tests=tables.tests)
