"""Entry points that run each job on a dataset directory: `query(spark, data_dir)` returns a DataFrame.

The directory contains the tables declared in `quotemart.sources.dataset`. Queries that write tables
use a new warehouse under `spark.checkpoint.dir` and return the written data, so the dataset is never
modified. To run a job on a persistent warehouse, call it from `plans`, `analytics` or `streaming`.

`sql/` contains DuckDB SQL reference implementations of most queries, which the tests compare against.
"""
