from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from quotemart.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import (
    sort_rows,
    create_documents_df,
    get_executed_plan,
    with_conflicting_columns,
)


def groups(docs, **options):
    return sort_rows(find_exact_duplicates(docs, **options).drop("digest").collect())


def test_normalises_only_ascii_whitespace(spark):
    texts = ["a b", "a \t\r\n\x0b\x0cb", "a\nb", "a\xa0b", " a b", "A b", "\n\na  b"]
    docs = create_documents_df(spark, enumerate(texts))
    actual = sort_rows(
        find_exact_duplicates(docs).select("doc_id", "keep_id", "digest").collect()
    )
    assert [keep_id for _, keep_id, _ in actual] == [0, 0, 0, 3, 4, 5, 4]
    assert actual[1][2] == sha256(b"a b").digest()


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "word " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (None, "x"),
        (7, "x"),
        (7, "x"),
        (None, "y"),
        (8, long_text + "a"),
        (9, long_text + "b"),
    ]
    assert groups(with_conflicting_columns(create_documents_df(spark, rows))) == [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (7, 7, 3, False),
        (7, 7, 3, True),
        (8, 8, 1, True),
        (9, 9, 1, True),
        (None, 7, 3, False),
        (None, None, 1, True),
    ]


@pytest.mark.parametrize("fan_in", [2, 3, 16])
def test_merges_skewed_group_across_all_aggregation_levels(spark, as_if_large, fan_in):
    range_df = spark.range(300, numPartitions=11)
    docs = range_df.selectExpr(
        "299 - id AS doc_id", "if(id % 3 = 2, 'hot', string(id % 100)) AS text"
    )
    ids_by_text = {}
    for doc_id, text in docs.collect():
        ids_by_text.setdefault(text, []).append(doc_id)
    expected = sorted(
        (n, min(ids), len(ids), n == min(ids))
        for ids in ids_by_text.values()
        for n in ids
    )
    assert groups(docs, fan_in=fan_in) == expected


def test_hash_collisions_do_not_merge_different_texts(spark):
    docs = create_documents_df(spark, enumerate(["ab", "cd", "ab", "cde"]))
    assert [row[1] for row in groups(docs, digest=lambda text: lit(b"same"))] == [
        0,
        1,
        0,
        3,
    ]


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    result_df = find_exact_duplicates(create_documents_df(spark, []))
    assert result_df.count() == 0
    assert "Python" not in get_executed_plan(result_df)
