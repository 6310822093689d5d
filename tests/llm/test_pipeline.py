from collections import Counter
from random import Random

import pytest

from corpus_pipeline import STAGES, run
from quotemart.llm.tables import BENCHMARK, DOCUMENTS
from quotemart.scratch import materialize
from quotemart.sources.dataset import table_path
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

CLEAN_IDS = set(range(60))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a corpus of 60 clean documents (one long), plus documents that each filtering stage should drop."""
    rng = Random(1)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    benchmark_text = generate_text(rng, 30)
    langs = ["ka", "lo"]
    sources = ["big", "big", "small", None]
    rows = [
        (
            n,
            generate_text(rng, 150 if n else 30_000, langs[n % 2]),
            langs[n % 2],
            sources[n % 4],
        )
        for n in range(59)
    ]
    rows += [(59, generate_text(rng, 100), None, None)]
    rows += [
        (100, None, "ka"),
        (101, "", "ka"),
        (102, "1 2 3", "ka"),
        (103, "αβγ δεζ " * 40),
    ]
    rows += [
        rows[2],
        (None, *rows[4][1:]),
        (200, apply_random_edits(rng, rows[6][1], 1), "ka", "big"),
    ]
    rows += [(300, f"{generate_text(rng, 100)} {benchmark_text}", "ka", "big")]
    create_documents_df(spark, rows).write.parquet(table_path(data_dir, DOCUMENTS))
    spark.createDataFrame(
        [(1, benchmark_text), (2, None)], BENCHMARK.ddl
    ).write.parquet(table_path(data_dir, BENCHMARK))
    return data_dir


def test_each_stage_processes_previous_output_and_preserves_other_columns(
    spark, corpus
):
    docs = with_conflicting_columns(
        spark.read.parquet(table_path(corpus, DOCUMENTS)), "score", "copies"
    )
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus))
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in docs.select("doc_id").collect()
        )
    assert ids_by_stage["language_id"] == Counter([*CLEAN_IDS, 2, None, 200, 300])
    assert ids_by_stage["near_duplicates"] == Counter([*CLEAN_IDS, 300])
    assert ids_by_stage["decontamination"] == Counter(CLEAN_IDS)
    assert (
        ids_by_stage["source_mixing"].keys() <= CLEAN_IDS
        and max(ids_by_stage["source_mixing"].values()) == 3
    )
    assert ids_by_stage["sharding"] == ids_by_stage["source_mixing"]


def test_end_to_end_run_produces_eight_shards_with_contiguous_slots(spark, corpus):
    sharded_df = run(spark, corpus)
    rows = sharded_df.select("doc_id", "shard", "slot").collect()
    assert sharded_df.columns == [*DOCUMENTS.columns, "shard", "slot"]
    assert rows and {row.doc_id for row in rows} <= CLEAN_IDS
    assert sorted(8 * row.slot + row.shard for row in rows) == list(range(len(rows)))


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_empty_input_returns_no_rows(spark, corpus, name, stage):
    assert stage(spark, create_documents_df(spark, []), corpus).collect() == [], name
