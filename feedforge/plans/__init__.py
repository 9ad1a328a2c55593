"""Jobs: functions of ``(spark, data_dir)`` that read the stored tables under
``data_dir`` (``<data_dir>/<table>.parquet``) and compose operators into one
result DataFrame."""
