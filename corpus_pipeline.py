"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Its result is
materialized as Parquet, so losing an executor recomputes at most one stage. No stage modifies a row
or drops a column, regardless of its name, and an empty input produces an empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from quotemart.llm.decontamination import drop_contaminated, items_from_texts
from quotemart.llm.jaccard_join import drop_near_duplicates
from quotemart.llm.language import fit_language_model, filter_known_languages
from quotemart.llm.mixing import assign_cyclic_weights, mix_sources
from quotemart.llm.queries import N_SHARDS, SOURCE_WEIGHT_CYCLE
from quotemart.llm.sharding import assign_shards, write_shards
from quotemart.llm.tables import BENCHMARK, DOCUMENTS
from quotemart.scratch import frees_scratch, materialize
from quotemart.session import build_session
from quotemart.sources.dataset import read_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is null, has no letters, or is mostly outside the languages found in `lang`.

    Rows with a null `lang` are evaluated like any other, and duplicate rows are kept or dropped together.
    """
    return filter_known_languages(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on five-word shingles at a Jaccard threshold of 0.8, keeping each cluster's smallest id.

    Null ids sort last. Exact duplicates are also removed. Texts that are null or have no words never match and are kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(
        docs, items_from_texts(read_table(spark, sf_dir, BENCHMARK))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that each source's share of words matches its weight.

    Null counts as a source. Null and empty texts have no words, and duplicate rows are sampled together.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite `shard` and `slot`. The pair is unique per row, even for duplicates or rows with nulls."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", shuffle_into_shards),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into shuffled training shards."
    )
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.corpus), args.output)


if __name__ == "__main__":
    main()
