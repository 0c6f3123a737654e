"""Per-cycle summaries of a channel time series.

All are single partial/final aggregations keyed by run, channel and cycle, so
a long channel is spread over its cycles and pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions import phase
from voltaic.schema import CHANNEL_KEY, SUMMARY_COLUMNS


def classify_phase(series: DataFrame) -> DataFrame:
    """Label each row 'charge' (Current > 0) or 'discharge' (< 0), else null."""
    return series.select(*CHANNEL_KEY, "Data_Point", "Cycle_Index", "Current",
                         phase("Current").alias("phase"))


def distinct_cycles(series: DataFrame) -> DataFrame:
    """Each item's cycles with the first Data_Point of each (first-seen order)
    and its row count."""
    return (series.where(F.col("Cycle_Index").isNotNull())
            .groupBy(*CHANNEL_KEY, "Cycle_Index")
            .agg(F.min("Data_Point").alias("first_point"), F.count(F.lit(1)).alias("rows")))


def cycle_summary(series: DataFrame) -> DataFrame:
    """Per (item, cycle): end times, voltage range, capacities and per-row
    means of current, resistance and temperature over charge and discharge
    rows. Rows without a cycle are left out; means ignore nulls."""
    charge = F.col("Current") > 0
    discharge = F.col("Current") < 0
    aggs = {
        "Test_Time": F.max("Test_Time"),
        "DateTime": F.max("DateTime"),
        "Mean_Charge_Current": F.avg(F.when(charge, F.col("Current"))),
        "Mean_Discharge_Current": F.avg(F.when(discharge, F.col("Current"))),
        "Max_Voltage": F.max("Voltage"),
        "Min_Voltage": F.min("Voltage"),
        "Charge_Capacity": F.max("Charge_Capacity"),
        "Discharge_Capacity": F.max("Discharge_Capacity"),
        "Charge_IR": F.avg(F.when(charge, F.col("Internal_Resistance"))),
        "Discharge_IR": F.avg(F.when(discharge, F.col("Internal_Resistance"))),
        "Mean_Charge_Temperature": F.avg(F.when(charge, F.col("Temperature"))),
        "Mean_Discharge_Temperature": F.avg(F.when(discharge, F.col("Temperature"))),
    }
    return (series.where(F.col("Cycle_Index").isNotNull())
            .groupBy("name", *CHANNEL_KEY, "Cycle_Index")
            .agg(*[aggs[c].cast("double").alias(c) for c in SUMMARY_COLUMNS]))


def capacity_fade(summary: DataFrame, items: DataFrame) -> DataFrame:
    """How the cells of each test fade: per test name and cycle, the number of cells and the
    mean, least and greatest retention. Retention is a cycle's discharge capacity divided by
    that of the cell's first cycle with a capacity above 0; cells without one are left out."""
    cell = Window.partitionBy(*CHANNEL_KEY)
    capacity = F.col("Discharge_Capacity")
    started = F.when(capacity > 0, F.col("Cycle_Index"))
    cycles = (summary.select(*CHANNEL_KEY, "Cycle_Index", "Discharge_Capacity")
              .withColumn("first_cycle", F.min(started).over(cell))
              .withColumn("retention", capacity / F.min_by(capacity, started).over(cell))
              .where((F.col("Cycle_Index") >= F.col("first_cycle")) & F.col("retention").isNotNull()))
    return (cycles.join(items.select("test_name", *CHANNEL_KEY), CHANNEL_KEY)
            .groupBy("test_name", "Cycle_Index")
            .agg(F.count("*").alias("cells"), F.avg("retention").alias("mean_retention"),
                 F.min("retention").alias("min_retention"), F.max("retention").alias("max_retention")))
