"""Runnable jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that also write tables accept ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``.sql`` file next to each job is a reference implementation in plain
DuckDB SQL, and the tests check that both produce the same result.
"""
