"""Predefined jobs that run on a directory of the standard tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules hold equivalent DuckDB SQL, which the tests use as a reference.
"""
