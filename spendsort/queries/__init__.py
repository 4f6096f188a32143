"""Predefined jobs over the standard tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write output use a new workspace under ``spark.checkpoint.dir``. To write results to
a custom location, call the functions in :mod:`spendsort.plans` and :mod:`spendsort.streaming`.

Each ``*_sql`` module holds the equivalent DuckDB SQL for its sibling module; the tests compare their results.
"""
