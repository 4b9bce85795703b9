"""Job entry points. Each takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` and returns a DataFrame.

Jobs that write output accept an ``output_dir``, which defaults to a new scratch directory. A module's
companion ``<module>_sql.py`` contains equivalent DuckDB queries that the tests use as a reference.
"""
