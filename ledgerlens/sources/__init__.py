"""Sources and sinks: stored tables, landing folders, exports and JDBC."""
