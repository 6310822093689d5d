"""Entry points that run each corpus operator with production settings on a directory of Parquet tables."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    octet_length,
    size,
)

from quotemart.llm.columns import null_to_empty
from quotemart.llm.decontamination import find_leaks, items_from_texts
from quotemart.llm.exact_dedup import find_exact_duplicates
from quotemart.llm.html_extraction import extract_main_text
from quotemart.llm.jaccard_join import find_near_duplicates
from quotemart.llm.language import fit_language_model, identify_languages
from quotemart.llm.line_dedup import remove_similar_lines
from quotemart.llm.mixing import assign_cyclic_weights, plan_mix
from quotemart.llm.partenum import Similarity
from quotemart.llm.quality import fit_quality_model, score_quality
from quotemart.llm.sharding import assign_shards
from quotemart.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from quotemart.sources.dataset import read_table

MIN_GOOD_SCORE = 0.3
N_SHARDS = 8
SOURCE_WEIGHT_CYCLE = (5, 2, 1)

# DuckDB SQL equivalent of `exact_duplicates`.
EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER (PARTITION BY text) AS keep_id,
    count(*) OVER (PARTITION BY text) AS group_size,
    row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) = 1 AS kept,
    sha256(text) AS text_sha256
FROM normalised
"""


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC32 of `doc_id` modulo `n_folds` equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality, holding out a fifth of the labels."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    is_held_out = _in_fold(5, 0)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, LABELS).filter(~is_held_out)
    )
    predicted = (col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same text after whitespace normalisation."""
    duplicates_df = find_exact_duplicates(read_table(spark, data_dir, DOCUMENTS))
    return duplicates_df.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched item ids and their maximum score and overlaps."""
    items = items_from_texts(read_table(spark, data_dir, BENCHMARK))
    max_metrics = (
        coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name)
        for name in ("score", "question_overlap", "answer_overlap")
    )
    leaks_df = find_leaks(
        read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text"), items
    )
    return leaks_df.select(
        "doc_id", "contaminated", col("leaks.item_id").alias("item_ids"), *max_metrics
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, DOCUMENTS), Similarity(4, Fraction(85, 100))
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_table(spark, data_dir, PAGES)).select(
        "page_id", "url", "text", "n_chars"
    )


def texts_without_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near-duplicates of an earlier line in the corpus."""
    cleaned_df = remove_similar_lines(
        read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    )
    return cleaned_df.withColumn("n_removed", size("removed_lines").cast("long"))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot using a deterministic shuffle that balances shards by row count."""
    metadata_df = read_table(spark, data_dir, DOCUMENTS).select(
        "doc_id",
        (octet_length(null_to_empty("text")).cast("long") + 1).alias("size"),
        crc32(null_to_empty("text")).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(metadata_df, N_SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mix, holding out a quarter of the labels."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    is_held_out = _in_fold(4, 2)
    predictions_df = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized data mix, capped at three epochs."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    plan_df = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    return plan_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )
