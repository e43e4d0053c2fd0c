"""Named queries: functions of `(spark, data_dir)` that run an operator or job on the tables in a data directory.

Jobs write their outputs to a new path in the shared directory and return their main result. Queries that can be
expressed in SQL have a DuckDB reference implementation in the matching `_sql` module, which the tests compare against.
"""
