"""voltaic: battery-cycler test data on Spark.

Reads a cycler installation's catalog (tests, channels, run windows) and its
long-format fact tables (step events, readings, auxiliary sensors) from Parquet
or JDBC, and turns every channel of the latest run of each test into a wide,
de-duplicated, gap-filled time series labelled by step and cycle. On top of that
it computes per-cycle summaries and keeps CSV exports current, in incremental
passes or with Structured Streaming.

All work is expressed as DataFrame plans over all channels at once; nothing is
looped over or collected on the driver.
"""

from voltaic.tables import CyclerTables

__all__ = ["CyclerTables"]
