"""Predefined plans that run the library's jobs on a single data directory (see ``dataset``).

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that write output use a
new directory under ``spark.checkpoint.dir`` and return the data read back from it. The ``*_sql`` modules
define equivalent DuckDB queries for the tests.
"""
