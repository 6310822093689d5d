"""Language identification that treats a document as a mixture of languages.

Each language is a distribution over hashed letter n-grams. A text is split into short spans, each
with a likelihood under every language, and expectation-maximisation estimates the mixture weights.
Languages are added greedily as long as the log-likelihood gain exceeds a penalty (following Lui,
Lau and Baldwin, TACL 2014). A uniform background component accounts for text that fits none of the
languages, such as an unknown script.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, lit, struct

from quotemart.llm.columns import pack_rows, unpack
from quotemart.llm.tasks import hash_ngrams, map_bytes, limit_arrow_batch_size
from quotemart.scratch import materialize, scratch_scope
from quotemart.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 3, 4)
BUCKET_BITS = 17
SPAN_CHARS = 24

_N_BUCKETS = 1 << BUCKET_BITS
# Long texts are processed in windows of whole spans to bound task memory.
_WINDOW_CHARS = 2048 * SPAN_CHARS
# Fraction of each language's probability mass that is spread uniformly over all buckets.
_SMOOTHING = 0.05
# Log-likelihood gain required to add a language, on top of the Bayesian information criterion penalty.
_LANGUAGE_PENALTY = 6.0
_CONVERGENCE_TOLERANCE = 1e-4

_RESULT_DDL = (
    "lang_pred string, score double, languages array<struct<lang:string,share:double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram distributions for a set of languages.

    `log_probabilities` has one row per hash bucket and one column per language, plus a final column
    for the uniform background distribution.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps each code point to itself if it is a letter, otherwise to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return code_points * np.char.isalpha(code_points.view("U1"))


def _iter_ngram_buckets(
    text: bytes, letter_table: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Yield each window's n-gram buckets by position, one array per order. Text with no letters yields nothing."""
    lowered = f" {text.decode(errors='replace').lower()} "
    letters = letter_table.take(np.frombuffer(lowered.encode("utf-32-le"), np.uint32))
    # Keep a single separator before each word. The padding terminates the last word.
    letters = letters[:-1][(letters[:-1] | letters[1:]) > 0]
    overlap = max(NGRAM_ORDERS) - 1
    padded = np.concatenate([letters, np.zeros(overlap, np.uint32)])
    for start in range(0, len(letters), _WINDOW_CHARS):
        window = padded[start : start + _WINDOW_CHARS + overlap].astype(np.uint64)
        hashes = (hash_ngrams(window, n)[: len(window) - overlap] for n in NGRAM_ORDERS)
        yield [
            (hashed >> np.uint64(64 - BUCKET_BITS)).view(np.int64) for hashed in hashes
        ]


def _count_ngram_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letter_table = _build_letter_table()
    counts = defaultdict(lambda: np.zeros(_N_BUCKETS, np.int64))
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            for buckets in _iter_ngram_buckets(text.as_py(), letter_table):
                np.add.at(counts[lang], np.concatenate(buckets), 1)
    for lang, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(buckets)),
                "cell": buckets,
                "n": bucket_counts[buckets],
            }
        )


@scratch_scope()
def fit_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit a language model from the n-gram counts of each full `text`, grouped by `lang`.

    Rows with a null `lang` or no letters are ignored, and duplicate rows are each counted. The model
    uses 0.5 MB per language regardless of corpus size. Raises `ValueError` if there are more than
    `max_languages` distinct labels.
    """
    labelled = docs.select("lang", col("text").cast("binary").alias("text")).filter(
        "lang IS NOT NULL"
    )
    if (n_labels := labelled.select("lang").distinct().count()) > max_languages:
        raise ValueError(
            f"There are {n_labels} language labels, but max_languages is {max_languages}"
        )
    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = labelled.dropna().mapInArrow(
        _count_ngram_buckets, "lang string, cell long, n long"
    )
    totals = partial_counts.groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    per_language = materialize(
        totals.groupBy("lang").agg(collect_list(struct("cell", "n")).alias("counts"))
    )
    count_table = (
        per_language.select("lang", "counts.cell", "counts.n").toArrow().sort_by("lang")
    )

    probabilities = np.full(
        (_N_BUCKETS, len(count_table) + 1), 1 / _N_BUCKETS, np.float32
    )
    for column, (buckets, counts) in enumerate(
        zip(count_table["cell"], count_table["n"])
    ):
        counts = counts.values.to_numpy()
        probabilities[:, column] *= _SMOOTHING
        probabilities[buckets.values.to_numpy(), column] += (
            (1 - _SMOOTHING) * counts / counts.sum()
        )
    return LanguageModel(tuple(count_table["lang"].to_pylist()), np.log(probabilities))


def _compute_span_log_likelihoods(
    buckets: list[np.ndarray], log_probabilities: np.ndarray
) -> np.ndarray:
    """Return span-by-language log-likelihoods, averaged over n-gram orders since all cover the same letters."""
    per_position = sum(
        log_probabilities.take(order_buckets, axis=0) for order_buckets in buckets
    )
    tail_start = len(per_position) // SPAN_CHARS * SPAN_CHARS
    spans = np.ones(SPAN_CHARS, np.float32) @ per_position[:tail_start].reshape(
        -1, SPAN_CHARS, per_position.shape[1]
    )
    if tail_start < len(per_position):
        spans = np.vstack([spans, per_position[tail_start:].sum(axis=0)])
    return spans / len(buckets)


def _estimate_shares(likelihoods: np.ndarray) -> np.ndarray:
    """Estimate each column's maximum-likelihood mixture weight using expectation-maximisation."""
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    while True:
        updated = (
            shares * ((1 / (likelihoods @ shares)) @ likelihoods) / len(likelihoods)
        )
        if np.abs(updated - shares).max() < _CONVERGENCE_TOLERANCE:
            return updated / updated.sum()
        shares = updated


def infer_mixture(log_likelihoods: np.ndarray) -> np.ndarray:
    """Return the mixture weight of each component (column) over the spans (rows).

    Components are selected greedily by penalised likelihood. Unselected components get weight 0.
    """
    likelihoods = np.exp(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True), dtype=np.float64
    )
    penalty = _LANGUAGE_PENALTY + np.log(len(likelihoods)) / 2
    selected = [log_likelihoods.sum(axis=0).argmax()]
    shares = np.ones(1)
    while True:
        mixture_likelihoods = likelihoods[:, selected] @ shares
        # Upper bound on each language's gain, assuming it is assigned every span that it fits better.
        max_gains = np.log(
            np.maximum(likelihoods / mixture_likelihoods[:, None], 1)
        ).sum(axis=0)
        max_gains[selected] = 0
        best_gain, best_mixture = penalty, None
        for candidate in np.argsort(-max_gains):
            if max_gains[candidate] <= best_gain:
                break
            trial = [*selected, candidate]
            trial_shares = _estimate_shares(likelihoods[:, trial])
            if (
                gain := np.log(
                    likelihoods[:, trial] @ trial_shares / mixture_likelihoods
                ).sum()
            ) > best_gain:
                best_gain = gain
                best_mixture = (trial, trial_shares)
        if best_mixture is None:
            return np.bincount(selected, shares, likelihoods.shape[1])
        selected, shares = best_mixture


def _predict_languages(
    languages: tuple[str, ...], log_probabilities: Broadcast, texts: Iterable[bytes]
) -> Iterator[tuple]:
    letter_table = _build_letter_table()
    for text in texts:
        windows = [
            _compute_span_log_likelihoods(buckets, log_probabilities.value)
            for buckets in _iter_ngram_buckets(text, letter_table)
        ]
        if not windows or not languages:
            yield UNDETERMINED, 0.0, []
            continue
        spans = np.concatenate(windows)
        shares = infer_mixture(spans)[:-1]
        ranked = [
            (languages[i], shares[i])
            for i in np.lexsort([-spans.sum(axis=0)[:-1], -shares])
        ]
        yield *ranked[0], [entry for entry in ranked if entry[1] > 0]


def _add_language_predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    prediction = map_bytes(
        partial(_predict_languages, model.languages, broadcast_log_probs),
        "text",
        _RESULT_DDL,
    )
    return pack_rows(docs, found=prediction).select("row", "found.*")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `languages`, sorted by descending share, and the top language and its share as `lang_pred` and `score`.

    Predictions use only `text`, without truncation. The result is 'und' with score 0 if the text is null
    or has no letters, or if the model has no languages. A text that fits no language gets the closest one
    with score 0. Ties are broken by label order. All rows are kept, including duplicates and rows with
    nulls. Output columns overwrite existing columns of the same name. No shuffle is required.
    """
    return unpack(
        _add_language_predictions(docs, model), "lang_pred", "score", "languages"
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_share: float = 0.5
) -> DataFrame:
    """Keep rows, unchanged, where the model's languages together account for at least `min_share` of the text.

    Texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    known_share = aggregate(
        "languages.share", lit(0.0), lambda total, share: total + share
    )
    return unpack(
        _add_language_predictions(docs, model).filter(
            (col("score") > 0) & (known_share >= min_share)
        )
    )
