"""Predefined queries over a folder of Parquet tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Those that publish a result
also take an ``output_dir``, overwrite their previous output there, and return the written data. If it is
omitted, they write to a new folder under ``spark.checkpoint.dir``.

Where a query can be expressed in SQL, a ``<NAME>_SQL`` constant next to the function holds the DuckDB
equivalent, which the tests use as the reference implementation.
"""
