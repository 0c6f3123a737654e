"""End-to-end plans: work list, channel time series, cycle summary and the
incremental export pass."""
