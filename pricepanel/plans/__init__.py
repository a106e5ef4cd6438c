"""The panel's queries: functions of ``(spark, root)`` returning a DataFrame."""
