"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

The directory contains the tables in `tillbook.sources.datasets` and is treated as read-only.
Queries that write use a new directory under `spark.checkpoint.dir`. Each query module has a `_sql`
counterpart with equivalent DuckDB SQL, and the tests compare their results.
"""
