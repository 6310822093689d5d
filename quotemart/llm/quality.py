"""Text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is trained on good text and one on bad. A text's `margin` is the number of bytes the
good dictionary saves over the bad one, per byte of text. Texts are compressed in short blocks,
because a long text would soon act as its own dictionary.

Logistic regression converts the margin to a probability. The compression `ratio` is a second
feature, because highly repetitive text compresses well without either dictionary and has no margin.
The regression must be fitted on texts the dictionaries were not trained on, so there is one
dictionary pair per held-out fold. Features for new texts are averaged over all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    exp,
    lit,
    pmod,
    when,
    xxhash64,
)

from quotemart.llm.columns import null_to_empty, pack_rows, unpack
from quotemart.llm.tasks import map_bytes
from quotemart.scratch import materialize, scratch_scope
from quotemart.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_BYTES = 1024
COMPRESSION_LEVEL = 3
N_FOLDS = 3
BAD, GOOD = 0, 1

# Short texts give noisy features, so smooth each text with a prior worth this many bytes of typical text.
_PRIOR_BYTES = 256
# Keeps the coefficients finite when the classes are perfectly separable.
_RIDGE_PENALTY = 0.05

DictionaryPair = tuple[bytes, bytes]


@dataclass(frozen=True)
class QualityModel:
    """Per-fold (bad, good) dictionaries, plus the priors and regression coefficients for margin and ratio."""

    dictionaries: tuple[DictionaryPair, ...]
    typical: tuple[float, float]
    slopes: tuple[float, float]
    intercept: float


def _measure_compression(
    pairs: Sequence[DictionaryPair], texts: Iterable[bytes]
) -> Iterator[tuple[float, float, int]]:
    def make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        return zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
        )

    compressors = [
        [make_compressor(pair[label]).compress for pair in pairs]
        for label in (BAD, GOOD)
    ]
    for text in texts:
        blocks = [
            text[start : start + BLOCK_BYTES]
            for start in range(0, len(text), BLOCK_BYTES)
        ]
        bad_size, good_size = (
            sum(len(fn(block)) for fn in fns for block in blocks) / len(pairs)
            for fns in compressors
        )
        yield bad_size - good_size, good_size, len(text)


def _compression_stats(pairs: Sequence[DictionaryPair]) -> Column:
    return map_bytes(
        partial(_measure_compression, pairs),
        "text",
        "saved double, compressed double, n_bytes long",
    )


def _train_dictionary(blocks: list[bytes], dictionary_bytes: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, blocks, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few blocks, in which case they are small enough to use as a raw dictionary.
        return b"".join(blocks)


def _train_fold_dictionaries(
    texts: DataFrame, max_blocks: int, dictionary_bytes: int
) -> list[bytes]:
    """Train one dictionary per fold on blocks from the other folds."""
    offsets_sql = f"sequence(1, length(text), {BLOCK_BYTES})"
    blocks_df = texts.filter("length(text) > 0").selectExpr(
        "fold",
        f"explode(transform({offsets_sql}, start -> substring(text, start, {BLOCK_BYTES}))) AS block",
    )
    sample = (
        blocks_df.distinct()
        .orderBy(xxhash64("block", "fold"))
        .limit(max_blocks)
        .collect()
    )
    training_sets = (
        [bytes(row.block) for row in sample if row.fold != fold]
        for fold in range(N_FOLDS)
    )
    return [
        _train_dictionary(train_blocks, dictionary_bytes)
        for train_blocks in training_sets
    ]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[tuple[float, ...], float]:
    """Fit a weighted logistic regression by Newton's method with step halving. Return (slopes, intercept)."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0).clip(min=1e-6)
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + _RIDGE_PENALTY * coefs @ coefs / 2
        )

    coefs = np.zeros(design.shape[1])
    while True:
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = design.T * (
            weights * probs * (1 - probs)
        ) @ design + _RIDGE_PENALTY * np.eye(len(coefs))
        step = np.linalg.solve(
            hessian, design.T @ (weights * (labels - probs)) - _RIDGE_PENALTY * coefs
        )
        while loss(coefs + step) > loss(coefs):
            step /= 2
        if loss(coefs) - loss(coefs + step) < 1e-9:
            slopes = coefs[:-1] / scale
            return tuple(slopes.tolist()), float(coefs[-1] - slopes @ mean)
        coefs += step


def _calibrate(
    df: DataFrame, pairs: tuple[DictionaryPair, ...], class_counts: np.ndarray
) -> QualityModel:
    """Fit the regression on out-of-fold features, weighting each class by its share of all labelled rows."""
    fold_dfs = (
        df.filter(df.fold == fold).withColumn("sizes", _compression_stats([pair]))
        for fold, pair in enumerate(pairs)
    )
    doc_stats_df = (
        reduce(DataFrame.union, fold_dfs)
        .groupBy("doc_id", "quality")
        .agg(F.max("sizes").alias("sizes"))
    )
    stats_table = (
        doc_stats_df.select("doc_id", "quality", "sizes.*")
        .filter("n_bytes > 0")
        .toArrow()
        .sort_by("doc_id")
    )
    labels, saved, compressed, n_bytes = (
        column.to_numpy() for column in stats_table.columns[1:]
    )
    sample_counts = np.bincount(labels, minlength=2)
    if not sample_counts.all():
        prior_log_odds = np.log((class_counts[GOOD] + 1) / (class_counts[BAD] + 1))
        return QualityModel(pairs, (0.0, 0.0), (0.0, 0.0), float(prior_log_odds))
    sizes = np.column_stack([saved, compressed])
    lengths = n_bytes[:, None]
    feature_priors = np.median(
        (sizes / lengths)[labels == class_counts.argmax()], axis=0
    )
    features = (sizes + _PRIOR_BYTES * feature_priors) / (lengths + _PRIOR_BYTES)
    weights = (class_counts / class_counts.sum() * len(labels) / sample_counts)[labels]
    return QualityModel(
        pairs,
        tuple(feature_priors.tolist()),
        *_fit_logistic_regression(features, labels, weights),
    )


@scratch_scope()
def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = 5_000,
    max_blocks_per_class: int = 8_192,
    dictionary_bytes: int = 2**14,
) -> QualityModel:
    """Train a model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `quality`), where 1 is good and 0 is bad.

    Samples up to `max_rows_per_class` ids per class by hash, and trains the dictionaries on up to
    `max_blocks_per_class` blocks of their texts. The dictionaries are kept small so that they capture
    a class's style rather than memorise its passages.

    Labels with no id, no text or a value other than 0 or 1 are not trained on. An id with conflicting
    labels is treated as bad, and duplicate rows count once. If either class has no text, as with empty
    tables, the model predicts the smoothed proportion of good labels for every text.
    """
    valid_labels_df = labels.filter(
        col("doc_id").isNotNull() & col("quality").isin(BAD, GOOD)
    )
    deduped_df = materialize(
        valid_labels_df.groupBy("doc_id").agg(
            F.min("quality").cast("int").alias("quality")
        )
    )
    class_counts = np.array(
        deduped_df.agg(
            *(count_if(col("quality") == label) for label in (BAD, GOOD))
        ).first()
    )
    bad_ids_df, good_ids_df = (
        deduped_df.filter(col("quality") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows_per_class)
        for label in (BAD, GOOD)
    )
    texts = docs.select("doc_id", null_to_empty("text").cast("binary").alias("text"))
    # Assign folds by content hash so that duplicate texts land in the same fold.
    fold = pmod(xxhash64("text"), lit(N_FOLDS))
    sample_df = materialize(
        texts.join(broadcast(bad_ids_df.union(good_ids_df)), "doc_id").withColumn(
            "fold", fold
        )
    )
    bad_dicts, good_dicts = (
        _train_fold_dictionaries(
            sample_df.filter(sample_df.quality == label),
            max_blocks_per_class,
            dictionary_bytes,
        )
        for label in (BAD, GOOD)
    )
    return _calibrate(sample_df, tuple(zip(bad_dicts, good_dicts)), class_counts)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `margin`, `ratio` and `score` (the probability that `text` is good) without a shuffle.

    The score depends only on the full text, so identical texts get identical scores. Null or empty
    text scores 0. All rows are preserved, including duplicates and rows with nulls. Existing columns
    with the output names are overwritten.
    """
    n_bytes = col("sizes.n_bytes")
    margin, ratio = (
        (col(f"sizes.{name}") + _PRIOR_BYTES * prior) / (n_bytes + _PRIOR_BYTES)
        for name, prior in zip(("saved", "compressed"), model.typical)
    )
    logit = margin * model.slopes[0] + ratio * model.slopes[1] + model.intercept
    results = {
        "margin": margin,
        "ratio": ratio,
        "score": when(n_bytes > 0, 1 / (1 + exp(-logit))).otherwise(0.0),
    }
    return unpack(
        pack_rows(docs, sizes=_compression_stats(model.dictionaries)).withColumns(
            results
        ),
        *results,
    )
