"""Properties of the series: it does not depend on input row order or
partitioning, Data_Point is dense per item, and no step-event tick survives."""

import os

from pyspark.sql import functions as F

from voltaic.plans.timeseries import SeriesOptions, channel_timeseries
from voltaic.tables import CyclerTables
from voltaic.testing import compare_frames

NOW = 1788220800


def _shuffled(tables: CyclerTables) -> CyclerTables:
    def mix(df, n):
        return df.repartition(n).orderBy(F.rand(7))
    return tables.with_tables(readings=mix(tables.readings, 5),
                              step_events=mix(tables.step_events, 3),
                              aux_readings=mix(tables.aux_readings, 4),
                              run_windows=mix(tables.run_windows, 2))


def test_series_does_not_depend_on_input_order(spark, data_dir):
    tables = CyclerTables.from_parquet(spark, os.path.join(data_dir, "odd"))
    a = channel_timeseries(tables, NOW).toPandas()
    b = channel_timeseries(_shuffled(tables), NOW, options=SeriesOptions(chunk_rows=500)).toPandas()
    assert not compare_frames(b, a)


def test_data_point_dense_and_no_zero_step_time(spark, data_dir):
    tables = CyclerTables.from_parquet(spark, os.path.join(data_dir, "sf0.01"))
    s = channel_timeseries(tables, NOW, options=SeriesOptions(chunk_rows=200))
    per_item = s.groupBy("test_id", "channel_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("Data_Point").alias("lo"),
        F.max("Data_Point").alias("hi"), F.countDistinct("Data_Point").alias("d"))
    bad = per_item.where((F.col("lo") != 0) | (F.col("hi") != F.col("n") - 1) | (F.col("d") != F.col("n")))
    assert bad.count() == 0
    assert s.where(F.col("Step_Time") == 0).count() == 0
