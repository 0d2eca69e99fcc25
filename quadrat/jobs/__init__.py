"""End-to-end jobs, from raw tables to results.

Every job is called as ``job(spark, source)`` and returns a DataFrame. ``source`` is a directory of Parquet
tables, or a mapping from table names to headerless text files. Jobs that write files also take
``output``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB reference queries for the tests.
"""
