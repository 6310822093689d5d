"""Detect benchmark contamination in training text using BM25 retrieval and n-gram overlap.

Benchmark items are stored in an inverted index of word bigrams. Each document passage is used as a
query, and block-max WAND retrieves all items that meet a score threshold. Scores are normalized by
the score of the item's own text, so a single threshold works for all items. Each candidate's
question and answer are then verified separately against the document.

Words are case-insensitive alphanumeric sequences. The corpus is read once and never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    substr,
    xxhash64,
)

from quotemart.llm.columns import null_to_empty, pack_rows, unpack
from quotemart.llm.tasks import hash_ngrams, hash_words, map_bytes, sorted_distinct
from quotemart.llm.wand import BlockMaxIndex
from quotemart.scratch import frees_scratch, materialize
from quotemart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Standard BM25 parameters for term-frequency saturation and length normalization.
K1, B = 1.2, 0.75
WORDS_PER_TERM = 2
# Items are indexed in chunks of at most this many terms. Passages are twice as long and overlap by
# 50%, so any chunk that occurs in a document is fully contained in one of its passages.
TERMS_PER_CHUNK = 48

_WORDS_PER_SEARCH = 100_000
_ASCII_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_OTHER_SEPARATOR = re.compile(r"[^\x00-\x7F\w]")
_LEAKS_DDL = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    The item's retrieval score must be at least `min_score`. The overlap of a question or answer is the
    fraction of its words covered by n-grams of size `run_words` that also occur in the document. Parts
    that meet `min_overlap` must together match at least `min_words` words (or every word of a shorter
    item), since short matches can occur by chance.
    """

    min_score: float = 0.35
    run_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 8


def items_from_texts(benchmark: DataFrame) -> DataFrame:
    """Split `text` into `question` and `answer`, using the last sentence as the answer if there are several."""
    question = regexp_extract(
        null_to_empty("text"), r"(?s)^(.*(?:[.?!]\s|\n)(?=\s*\S)|.*)", 1
    )
    with_question = benchmark.select("item_id", "text", question.alias("question"))
    return with_question.select(
        "item_id", "question", substr("text", F.length("question") + 1).alias("answer")
    )


def _words(text: bytes) -> np.ndarray:
    normalized = _OTHER_SEPARATOR.sub(" ", text.decode(errors="replace").casefold())
    return hash_words(normalized.encode().translate(_ASCII_SEPARATORS).split())


def _pieces(texts: Iterable[bytes]) -> Iterator[list[np.ndarray]]:
    for text in texts:
        terms = hash_ngrams(_words(text), WORDS_PER_TERM).view(np.int64)
        yield (
            np.array_split(terms, ceil(len(terms) / TERMS_PER_CHUNK))
            if len(terms)
            else []
        )


def build_bm25_postings(items: DataFrame) -> DataFrame:
    """Compute the BM25 `weight` per `item_no`, chunk (`piece`) and `term`, normalized to sum to 1 per chunk."""
    terms = map_bytes(
        _pieces, concat_ws(" ", "question", "answer"), "array<array<bigint>>"
    )
    chunks = materialize(
        items.select("item_no", posexplode(terms).alias("piece", "terms"))
    )
    n_chunks, mean_length = chunks.agg(
        count("*"), coalesce(avg(size("terms")), lit(1))
    ).first()
    term_counts = (
        chunks.select(
            "item_no",
            "piece",
            size("terms").alias("length"),
            explode("terms").alias("term"),
        )
        .groupBy("item_no", "piece", "length", "term")
        .agg(count("*").alias("tf"))
    )
    idf = term_counts.groupBy("term").agg(
        expr(f"ln(1 + ({n_chunks} - count(*) + 0.5d) / (count(*) + 0.5d)) AS idf")
    )
    bm25 = (
        col("idf")
        * col("tf")
        * (K1 + 1)
        / (col("tf") + K1 * (1 - B + B * col("length") / mean_length))
    )
    weight = bm25 / F.sum(bm25).over(Window.partitionBy("item_no", "piece"))
    return term_counts.join(idf, "term").select(
        "item_no", "piece", "term", weight.alias("weight")
    )


def _collect_shard(items: DataFrame, postings: DataFrame) -> tuple:
    """Collect a shard's posting arrays, entry-to-item mapping, and item IDs and texts to the driver."""
    table = postings.toArrow()
    item_nos, chunk_nos, terms, weights = (
        table[name].to_numpy() for name in ("item_no", "piece", "term", "weight")
    )
    entry_keys, entry_ids = np.unique(
        np.column_stack([item_nos, chunk_nos]), axis=0, return_inverse=True
    )
    texts = {
        row.item_no: (row.item_id, row.question.encode(), row.answer.encode())
        for row in items.collect()
    }
    return (
        (terms.view(np.uint64), entry_ids.ravel(), weights),
        entry_keys[:, 0].tolist(),
        texts,
    )


def _retrieve_candidates(
    index: BlockMaxIndex, documents: list[np.ndarray], min_score: float
) -> Iterator[tuple[int, int, float]]:
    """Yield (document index, entry ID, score) for each passage-entry pair scoring at least `min_score`."""
    vocab_size = len(index.vocabulary)
    passage_offsets, cursors = [0], []
    for words in documents:
        positions, term_ids = index.find_terms(hash_ngrams(words, WORDS_PER_TERM))
        last_passage = max(len(words) // TERMS_PER_CHUNK - 1, 0)
        stride_indices = positions // TERMS_PER_CHUNK
        for passages in (
            np.maximum(stride_indices - 1, 0),
            np.minimum(stride_indices, last_passage),
        ):
            cursors.append((passage_offsets[-1] + passages) * vocab_size + term_ids)
        passage_offsets.append(passage_offsets[-1] + last_passage + 1)
    passage_to_doc = np.repeat(np.arange(len(documents)), np.diff(passage_offsets))
    for passage, entry_id, score in index.search(
        *np.divmod(sorted_distinct(np.concatenate(cursors)), vocab_size), min_score
    ):
        yield passage_to_doc[passage], entry_id, score


class _NgramIndex:
    """A document's sorted n-gram hashes, built lazily and cached per n-gram size."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._by_length: dict[int, np.ndarray] = {}

    def cover(self, query_words: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return a boolean mask of the `query_words` covered by n-grams that occur in the document.

        A query shorter than `ngram_size` must match in full.
        """
        length = min(ngram_size, len(query_words))
        if not 0 < length <= len(self._words):
            return np.zeros(len(query_words), bool)
        if length not in self._by_length:
            self._by_length[length] = np.sort(hash_ngrams(self._words, length))
        doc_ngrams = self._by_length[length]
        ngrams = hash_ngrams(query_words, length)
        return (
            np.convolve(
                doc_ngrams.take(np.searchsorted(doc_ngrams, ngrams), mode="clip")
                == ngrams,
                np.ones(length),
            )
            > 0
        )


def _verify_overlap(
    ngram_index: _NgramIndex, question: bytes, answer: bytes, rule: LeakRule
) -> list[float | None] | None:
    """Return the question and answer overlaps (None for a part with no words), or None if `rule` is not met."""
    masks = [
        ngram_index.cover(_words(part), rule.run_words) for part in (question, answer)
    ]
    overlaps = [mask.mean() if len(mask) else None for mask in masks]
    n_matched = sum(
        mask.sum()
        for mask, overlap in zip(masks, overlaps)
        if (overlap or 0) >= rule.min_overlap
    )
    return overlaps if n_matched >= min(rule.min_words, sum(map(len, masks))) else None


def _batch_documents(texts: Iterable[bytes]) -> Iterator[list[np.ndarray]]:
    batch, n_words = [], 0
    for text in texts:
        batch.append(_words(text))
        n_words += len(batch[-1])
        if n_words >= _WORDS_PER_SEARCH:
            yield batch
            batch, n_words = [], 0
    if batch:
        yield batch


def _search_shard(
    shard: Broadcast, rule: LeakRule, texts: Iterable[bytes]
) -> Iterator[list[tuple]]:
    postings, entry_to_item, items = shard.value
    index = BlockMaxIndex(*postings)
    for documents in _batch_documents(texts):
        scores_by_doc = [{} for _ in documents]
        for doc_idx, entry_id, score in _retrieve_candidates(
            index, documents, rule.min_score
        ):
            scores = scores_by_doc[doc_idx]
            scores[entry_to_item[entry_id]] = max(
                score, scores.get(entry_to_item[entry_id], 0)
            )
        for words, scores in zip(documents, scores_by_doc):
            ngram_index = _NgramIndex(words)
            candidates = (
                (items[n][0], score, _verify_overlap(ngram_index, *items[n][1:], rule))
                for n, score in scores.items()
            )
            yield [
                (item_id, round(score, 9), *overlaps)
                for item_id, score, overlaps in candidates
                if overlaps
            ]


@frees_scratch
def _search_benchmark(
    docs: DataFrame, items: DataFrame, rule: LeakRule, shard_bytes: int
) -> DataFrame:
    items = items.select(
        "item_id", *(null_to_empty(name).alias(name) for name in ("question", "answer"))
    ).distinct()
    items = materialize(items.withColumn("item_no", monotonically_increasing_id()))
    postings = materialize(build_bm25_postings(items))
    n_bytes = (
        items.agg(F.sum(octet_length("question") + octet_length("answer"))).first()[0]
        or 0
    )
    n_shards = ceil(n_bytes / shard_bytes)

    sc = docs.sparkSession.sparkContext
    annotated_docs = pack_rows(docs, leaks=array().cast(_LEAKS_DDL))
    for shard_id in range(n_shards):
        in_shard = pmod(xxhash64("item_no"), lit(n_shards)) == shard_id
        shard = sc.broadcast(
            _collect_shard(items.filter(in_shard), postings.filter(in_shard))
        )
        # Materialize the previous pass so that each task holds only one shard at a time.
        annotated_docs = materialize(annotated_docs) if shard_id else annotated_docs
        shard_leaks = map_bytes(
            partial(_search_shard, shard, rule), "row.text", _LEAKS_DDL
        )
        annotated_docs = annotated_docs.withColumn(
            "leaks", sort_array(concat("leaks", shard_leaks))
        )
    return annotated_docs


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = 2**24,
) -> DataFrame:
    """Search each row's full `text` and add a `leaks` array, sorted by item ID, and a `contaminated` flag.

    `items` has columns `item_id`, `question` and `answer`. Each leak has `item_id`, `score`,
    `question_overlap` and `answer_overlap`. The index is broadcast in shards of about `shard_bytes` of
    item text, with one pass over the corpus per shard. Weights are computed across all items, so the
    result is independent of the sharding.

    Null texts, questions and answers are treated as empty, and null IDs are preserved. Single-word items
    have no bigrams and never match. Items are deduplicated, and tied items are all reported. Every row
    of `docs` is kept, and output columns replace existing columns with the same name. If `items` is
    empty, no rows are flagged.
    """
    annotated_docs = _search_benchmark(docs, items, rule, shard_bytes)
    return unpack(
        annotated_docs.withColumn("contaminated", size("leaks") > 0),
        "contaminated",
        "leaks",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_bytes: int = 2**24,
) -> DataFrame:
    """Drop the rows that `find_leaks` would flag and return the rest unchanged."""
    return unpack(
        _search_benchmark(docs, items, rule, shard_bytes).filter(size("leaks") == 0)
    )
