"""Validate the queries on the sample corpus against SQL and Python reference implementations and held-out labels."""

import html
import re
from collections import Counter
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest

from quotemart.llm import queries
from tests.llm.corpus import sort_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def read_column_by_id(folder, table_name, column_name):
    """Return a column's values keyed by the table's ID (its first column)."""
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def test_exact_duplicates_match_reference_sql(spark, folder):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
    expected = connection.sql(queries.EXACT_DUPLICATES_SQL)
    actual = queries.exact_duplicates(spark, folder)
    assert actual.columns == expected.columns
    assert sort_rows(actual.collect()) == sort_rows(expected.fetchall())


def test_predicts_quality_for_held_out_documents_of_both_classes(spark, folder):
    labels = read_column_by_id(folder, "labels", "quality")
    rows = queries.quality_scores(spark, folder).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= 20 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 4 * confusion_matrix[0, 1]
    )


def test_predicts_languages_for_held_out_documents(spark, folder):
    langs = read_column_by_id(folder, "documents", "lang")
    rows = queries.document_languages(spark, folder).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == langs[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_flags_only_documents_with_benchmark_ngram_overlap(spark, folder):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.casefold())
        return {tuple(words[start : start + 12]) for start in range(len(words) - 11)}

    benchmark_ngrams = set().union(
        *map(extract_ngrams, read_column_by_id(folder, "benchmark", "text").values())
    )
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams)
        for doc_id, text in read_column_by_id(folder, "documents", "text").items()
    }
    assert {
        row.doc_id: row.contaminated
        for row in queries.benchmark_leaks(spark, folder).collect()
    } == expected


def test_page_main_text_matches_article_element_blocks(spark, folder):
    def extract_article_text(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"<article>(.*)</article>", page, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in read_column_by_id(folder, "pages", "html").items()
    }
    assert {
        row.page_id: row.text
        for row in queries.page_main_texts(spark, folder).collect()
    } == expected


def test_shard_assignments_include_each_document_exactly_once(spark, folder):
    texts = read_column_by_id(folder, "documents", "text")
    rows = queries.shard_assignments(spark, folder).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert sort_rows(row[:4] for row in rows) == sort_rows(expected)
    assert sorted(8 * row.slot + row.shard for row in rows) == list(range(len(texts)))


def test_source_mix_meets_each_target_within_tolerance(spark, folder):
    sources = read_column_by_id(folder, "documents", "source")
    rows = queries.source_mix(spark, folder).collect()
    assert sum(
        {sources[row.doc_id]: row.target for row in rows}.values()
    ) == pytest.approx(sum(r.size for r in rows))
    for source in set(sources.values()):
        source_rows = [row for row in rows if sources[row.doc_id] == source]
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
