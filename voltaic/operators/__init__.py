"""DataFrame -> DataFrame operators: catalog, run windows, segments, time
series and export state."""
