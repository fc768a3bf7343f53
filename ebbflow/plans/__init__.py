"""Ready-made jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``.
"""
