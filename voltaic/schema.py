"""Declared schemas of the cycler tables and the metric dictionary.

Fact times are 100 ns ticks since the Unix epoch (seconds x 10^7) and stay
``long`` throughout: a Spark timestamp holds only microseconds and would merge
distinct ticks, and a double cannot hold ticks near 1.8e16 exactly.
"""

from __future__ import annotations

from pyspark.sql import types as T

TICKS_PER_SECOND = 10_000_000

# Metric codes of the readings table and the column names the series uses,
# in the order of the exported series.
METRIC_CODES: dict[int, str] = {
    22: "Current",
    21: "Voltage",
    23: "Charge_Capacity",
    24: "Discharge_Capacity",
    25: "Charge_Energy",
    26: "Discharge_Energy",
    27: "dV/dt",
    30: "Internal_Resistance",
}

# The current code; it is the one metric that never gets a default of 0.
CURRENT_CODE = 22

# Auxiliary table codes: 1 is a temperature, 0 an auxiliary voltage.
AUX_TEMPERATURE = 1
AUX_VOLTAGE = 0

# Columns of the exported time series, in file order after Data_Point.
SERIES_COLUMNS = [
    "Test_Time", "DateTime", "Step_Time", "Step_Index", "Cycle_Index",
    "Current", "Voltage", "Charge_Capacity", "Discharge_Capacity",
    "Charge_Energy", "Discharge_Energy", "dV/dt", "Internal_Resistance",
    "Temperature",
]

# Columns of the extended series layout, in file order after Data_Point.
EXTENDED_SERIES_COLUMNS = [
    *SERIES_COLUMNS[:-1], "Is_FC_Data", "AC_Impedance", "ACI_Phase_Angle",
    "Temperature", "Aux_Voltage",
]

# Columns of the per-cycle summary, in file order after Cycle_Index.
SUMMARY_COLUMNS = [
    "Test_Time", "DateTime", "Mean_Charge_Current", "Mean_Discharge_Current",
    "Max_Voltage", "Min_Voltage", "Charge_Capacity", "Discharge_Capacity",
    "Charge_IR", "Discharge_IR", "Mean_Charge_Temperature",
    "Mean_Discharge_Temperature",
]

CHANNEL_KEY = ["test_id", "channel_id"]
WINDOW_KEY = ["test_id", "channel_id", "window_seq"]
SEGMENT_KEY = ["test_id", "channel_id", "window_seq", "db_pos"]

TESTS = T.StructType([
    T.StructField("test_id", T.LongType()),
    T.StructField("first_start", T.LongType()),
    T.StructField("test_name", T.StringType()),
])

TEST_CHANNELS = T.StructType([
    T.StructField("test_id", T.LongType()),
    T.StructField("channel_id", T.LongType()),
])

# Only the first five columns are required; further catalog columns are kept
# as they are by the metadata export.
RUN_WINDOWS = T.StructType([
    T.StructField("test_id", T.LongType()),
    T.StructField("channel_id", T.LongType()),
    T.StructField("first_start", T.LongType()),
    T.StructField("last_end", T.LongType()),
    T.StructField("dbs", T.StringType()),
])

STEP_EVENTS = T.StructType([
    T.StructField("db", T.StringType()),
    T.StructField("test_id", T.LongType()),
    T.StructField("channel_id", T.LongType()),
    T.StructField("date_time", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("step_id", T.IntegerType()),
    T.StructField("cycle_id", T.IntegerType()),
])

READINGS = T.StructType([
    T.StructField("db", T.StringType()),
    T.StructField("channel_id", T.LongType()),
    T.StructField("date_time", T.LongType()),
    T.StructField("data_type", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("data_value", T.DoubleType()),
])

AUX_READINGS = T.StructType([
    T.StructField("db", T.StringType()),
    T.StructField("aux_ch_id", T.LongType()),
    T.StructField("date_time", T.LongType()),
    T.StructField("data_type", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("data_value", T.DoubleType()),
])

EXPORT_STATE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("last_time", T.DoubleType()),
    T.StructField("record_length", T.LongType()),
])

EXCLUDED_TESTS = T.StructType([
    T.StructField("test_name", T.StringType()),
])

FACT_SCHEMAS: dict[str, T.StructType] = {
    "step_events": STEP_EVENTS,
    "readings": READINGS,
    "aux_readings": AUX_READINGS,
}

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "tests": TESTS,
    "test_channels": TEST_CHANNELS,
    "run_windows": RUN_WINDOWS,
    **FACT_SCHEMAS,
    "export_state": EXPORT_STATE,
    "excluded_tests": EXCLUDED_TESTS,
}
