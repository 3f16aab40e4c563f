"""Predefined queries over a directory of shop tables. Each takes `(spark, data_dir)`.

A `*_SQL` constant next to a query holds the equivalent DuckDB SQL; the tests compare their results.
Queries that write output use a new directory under `spark.checkpoint.dir`.
"""
