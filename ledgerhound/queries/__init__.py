"""Predefined queries, each a function that takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` is a directory of input tables (see `sources.inputs`). Views and reports also accept the
location of a stored warehouse. A query that wraps a job runs it against scratch storage and returns
the job's output; use `plans` or `streaming` directly to choose the output location.

Each function `name` has a matching `NAME_SQL` constant with the equivalent DuckDB SQL over the input
tables. It serves as the query's specification, and the tests check that both give the same result.
"""
