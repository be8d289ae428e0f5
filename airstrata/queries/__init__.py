"""Predefined queries: each takes a session and a directory of input tables, and returns a DataFrame.

Queries that run a job write to a new directory under `spark.checkpoint.dir` and read the result
back; the input tables are never modified. Each module has a matching `_sql` module with equivalent
DuckDB SQL, and the tests compare their results.
"""
