"""Signs of ageing and stress of each cell, read from its series.

`discharge_curve_change` compares the shape of every cycle's discharge with the cell's first one,
and `self_heating` tells how much warmer than its shelf a cell gets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.schema import CHANNEL_KEY, SEGMENT_KEY

# Voltages of a discharge curve: 2.00, 2.05, ... 4.20.
STEPS_PER_VOLT = 20
FIRST_LEVEL, LAST_LEVEL = 40, 84
DEFAULT_BLOCK_ROWS = 1_000_000
_CYCLE = [*CHANNEL_KEY, "Cycle_Index"]


def _level_at_or_above(voltage: Column) -> Column:
    """The lowest level k with k / 20 >= voltage, compared as doubles and not by rounding."""
    guess = F.ceil(voltage * STEPS_PER_VOLT)
    return (F.when((guess - 1) / STEPS_PER_VOLT >= voltage, guess - 1)
            .when(guess / STEPS_PER_VOLT < voltage, guess + 1).otherwise(guess))


def discharge_curves(series: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Each cycle's discharge capacity at the voltage levels it falls through, as level and
    capacity: where the voltage first drops from above a level to it or below, interpolated between
    the two samples. Samples lacking a cycle, voltage or capacity are left out.

    A cycle may be months long, so its samples are paired in blocks of `block_rows`. Only samples
    that cross a level and the ends of blocks go on to the second pairing, over the cycle."""
    samples = (series.where((F.col("Current") < 0) & F.col("Cycle_Index").isNotNull()
                            & F.col("Voltage").isNotNull() & F.col("Discharge_Capacity").isNotNull())
               .select("name", *_CYCLE, "Data_Point", F.col("Voltage").alias("v"), F.col("Discharge_Capacity").alias("c"),
                       F.expr(f"Data_Point div {int(block_rows)}").alias("block")))
    sample = F.struct("v", "c")
    block = Window.partitionBy(*_CYCLE, "block").orderBy("Data_Point")
    cycle = Window.partitionBy(*_CYCLE).orderBy("Data_Point")
    lowest = F.greatest(_level_at_or_above(F.col("v")), F.lit(FIRST_LEVEL))
    highest = F.least(_level_at_or_above(F.col("before.v")) - 1, F.lit(LAST_LEVEL))
    pairs = (samples.withColumns({"before": F.lag(sample).over(block), "ends": F.lead("v").over(block).isNull()})
             .where(F.col("before").isNull() | F.col("ends") | (lowest <= highest))
             .withColumn("before", F.coalesce("before", F.lag(sample).over(cycle)))
             .where(F.col("before").isNotNull() & (lowest <= highest)))
    level = F.col("level") / STEPS_PER_VOLT
    part = (F.col("before.v") - level) / (F.col("before.v") - F.col("v"))
    return (pairs.withColumn("level", F.explode(F.sequence(lowest, highest)))
            .withColumn("capacity", F.col("before.c") + (F.col("c") - F.col("before.c")) * part)
            .groupBy("name", *_CYCLE, "level").agg(F.min_by("capacity", "Data_Point").alias("capacity")))


def discharge_curve_change(series: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """How far each cycle's discharge curve lies from the cell's first one: the mean and the
    population variance of the capacity differences over the voltage levels that both curves have,
    and the number of these levels. Both are null when there are none."""
    cell = Window.partitionBy(*CHANNEL_KEY)
    capacity, cycle = F.col("capacity"), F.col("Cycle_Index")
    change = capacity - F.max(F.when(cycle == F.col("first_cycle"), capacity)).over(
        Window.partitionBy(*CHANNEL_KEY, "level"))
    return (discharge_curves(series, block_rows)
            .withColumn("first_cycle", F.min(cycle).over(cell))
            .withColumn("change", change)
            .groupBy("name", *_CYCLE)
            .agg(F.count("change").alias("points"), F.avg("change").alias("mean_change"),
                 F.var_pop("change").alias("var_change")))


def self_heating(series: DataFrame, shelf: DataFrame) -> DataFrame:
    """How much warmer than its shelf each cell is, per cycle: the number of samples, the mean and
    greatest rise, and the mean while charging and while discharging (null without such samples).

    `series` has the segment and tick of each row, and `shelf` the cell's and both shelf
    temperatures at its ticks. A rise is the cell's temperature minus the mean of the shelf's; where
    one is missing, or the series has no such tick or no cycle there, there is none."""
    rise = F.col("Temperature") - (F.col("Shelf_Temp") + F.col("Shelf_Temp2")) / 2
    rises = shelf.select(*SEGMENT_KEY, "date_time", rise.alias("rise")).where("rise is not null")
    rows = (series.where(F.col("Cycle_Index").isNotNull())
            .select("name", *SEGMENT_KEY, "date_time", "Cycle_Index", "Current"))
    return (rows.join(rises, [*SEGMENT_KEY, "date_time"])
            .groupBy("name", *_CYCLE)
            .agg(F.count("*").alias("samples"), F.avg("rise").alias("mean_rise"), F.max("rise").alias("max_rise"),
                 F.avg(F.when(F.col("Current") > 0, F.col("rise"))).alias("charge_rise"),
                 F.avg(F.when(F.col("Current") < 0, F.col("rise"))).alias("discharge_rise")))
