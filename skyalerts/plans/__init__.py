"""Ready-made jobs over a folder of input tables.

Each function takes ``(spark, base_dir)``, where ``base_dir`` holds the input
tables as ``<name>.parquet`` (``alert_messages``, ``run_log``,
``source_catalog``, ...), and returns the job's result as a DataFrame.
"""
