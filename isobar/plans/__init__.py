"""Named jobs. Each takes ``(spark, root)``, where ``root`` is a folder of
parquet tables named ``<table>.parquet``, and returns a DataFrame.

Modules that state a job's result in SQL keep that SQL beside the job as a
module constant (DuckDB dialect, tables as views under their own names);
the test suite runs both and compares them.
"""
