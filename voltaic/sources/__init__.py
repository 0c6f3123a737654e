"""Sources and sinks: Parquet and JDBC readers, the fact loader, CSV exports
and the versioned export-state table."""
