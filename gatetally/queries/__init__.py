"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds the Parquet datasets named in ``gatetally.sources.tables``. It is treated as read-only; a query that
runs a job uses a working copy in the scratch space.
"""
