"""Exact deduplication by a tree merge of sorted digest runs, using only built-in DataFrame functions.

Each input partition produces one sorted run of text digests, with the minimum ID and row count per
digest. Each round merges runs whose numbers differ in only one base-`fan_in` digit into the
lowest-numbered run, as in a binomial tree reduction. Runs are partitioned across tasks by digest,
so even the final merge is distributed. No merge receives a digest more than `fan_in` times,
regardless of how many duplicates exist. Texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)

from quotemart.llm.columns import collapse_whitespace, doc_id_sort_key
from quotemart.operators.joins import lookup
from quotemart.scratch import materialize

# Include the text length and a second, independent hash to guard against digest collisions.
_DEDUP_KEY = ["digest", "n_bytes", "witness"]


def _sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _merge_runs(runs: DataFrame, span: int) -> DataFrame:
    """Merge each group of `span` consecutive runs into its first. `min` on a struct uses sort-based aggregation."""
    target_run = col("run") - col("run") % span
    return runs.groupBy(target_run.alias("run"), *_DEDUP_KEY).agg(
        F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
    )


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 16, digest: Callable[[Column], Column] = _sha256
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and a binary `digest` per row of `docs` (`doc_id`, `text`).

    Texts are duplicates if they match after collapsing ASCII whitespace, and are hashed in full
    regardless of length. The row with the smallest ID is the canonical row of its group. Null text is
    treated as empty, and null IDs sort last. Identical rows are each counted and returned, but only one
    row per group is marked `kept`. Other columns are ignored. Empty input produces empty output.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    text = col("text")
    fingerprints = materialize(
        docs.select("doc_id", collapse_whitespace("text").alias("text")).select(
            "doc_id",
            digest(text).alias("digest"),
            octet_length(text).alias("n_bytes"),
            xxhash64(text).alias("witness"),
            spark_partition_id().alias("run"),
            monotonically_increasing_id().alias("row_id"),
        )
    )
    max_run_id = fingerprints.agg(F.max("run")).first()[0] or 0

    leaf_runs = fingerprints.select(
        "run",
        *_DEDUP_KEY,
        doc_id_sort_key("row_id").alias("keeper"),
        lit(1).alias("group_size"),
    )
    runs = _merge_runs(leaf_runs, fan_in)
    span = fan_in
    while span <= max_run_id:
        span *= fan_in
        runs = _merge_runs(runs, span)

    # Most texts are unique, and only duplicate groups need to be joined back.
    duplicate_groups = materialize(runs.filter("group_size > 1").drop("run"))
    canonical_row = coalesce("keeper", doc_id_sort_key("row_id"))
    return lookup(
        fingerprints, duplicate_groups, _DEDUP_KEY, salt_by=["row_id"]
    ).select(
        "doc_id",
        canonical_row.doc_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_row.row_id == col("row_id")).alias("kept"),
        "digest",
    )
