"""Predefined queries over a folder of input tables. Each takes `(spark, folder)` and returns a DataFrame.

Queries that write tables also take a `target`, the warehouse root, which defaults to a new folder under
`spark.checkpoint.dir`. Each module has a companion `_sql` module with independent DuckDB reference queries for the
results that SQL can express, and the tests compare the two.
"""
