"""Jobs: functions of (spark, base folder) that read the stored tables and run a report."""
