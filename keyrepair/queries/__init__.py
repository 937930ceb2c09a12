"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The input directory is read-only:
queries that modify a table work on a copy in a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL. The tests compare the
results of the two.
"""
