"""Named queries over a directory of input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job write to
scratch storage and return the stored output. Where a query can be expressed in SQL, the adjacent
`<NAME>_SQL` constant holds the DuckDB equivalent, and the tests compare the two results.
"""
