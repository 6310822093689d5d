"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006).

Sets of similar size that meet a Jaccard threshold have a bounded Hamming distance. For each size
band, the shingle domain is hashed into more than half that many partitions, so two such sets differ
by at most one element in some partition. Each partition has three buckets, and every subset that
omits one bucket produces a signature: a hash of the set's elements in those buckets. The subset
that omits the differing element gives both sets the same signature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from quotemart.llm.tasks import hash_ngrams, hash_words, mix64, sorted_distinct
from quotemart.session import register_pickle_by_value

register_pickle_by_value(__name__)

BUCKETS_PER_PARTITION = 3
_BUCKET_SUBSETS = np.array(
    list(combinations(range(BUCKETS_PER_PARTITION), BUCKETS_PER_PARTITION - 1))
)


@dataclass(frozen=True)
class Similarity:
    """Match criterion: the Jaccard similarity of two texts' `shingle_words`-word shingles is at least `threshold`."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(80, 100)

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not isinstance(self.threshold, Fraction)
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "shingle_words must be positive, and threshold a Fraction above 0 and at most 1"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles.

        Words are split on ASCII whitespace, and only A to Z are lowercased. A text with at least one
        word but fewer than `shingle_words` produces a single shingle.
        """
        word_hashes = hash_words(text.lower().split())
        return sorted_distinct(
            mix64(
                hash_ngrams(
                    word_hashes, max(min(self.shingle_words, len(word_hashes)), 1)
                )
            )
        )

    def links(
        self, overlap: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        union = sizes + other_sizes - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def min_overlap(self, size: int) -> int:
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def max_partner_size(self, size: int) -> int:
        return size * self.threshold.denominator // self.threshold.numerator

    def max_differences(self, size: int, other_size: int) -> int:
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )


def size_bands(size: int, similarity: Similarity) -> tuple[int, int]:
    """Return the upper bounds of the band containing `size` and the next band. Matching sets share at least one."""
    upper_bound = similarity.max_partner_size(1)
    while upper_bound < size:
        upper_bound = similarity.max_partner_size(upper_bound + 1)
    return upper_bound, similarity.max_partner_size(upper_bound + 1)


def generate_signatures(
    shingles: np.ndarray, similarity: Similarity
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (band, minimum signatures shared with any match, signatures) for each of the set's two size bands.

    Uses more partitions than are needed to guarantee one shared signature. Matching sets then share
    several, so a join can skip each set's most frequent signatures, such as those of empty buckets.
    """
    size = len(shingles)
    for band in size_bands(size, similarity):
        n_partitions = similarity.max_differences(band, band) * 5 // 8 + 3
        buckets = np.zeros(n_partitions * BUCKETS_PER_PARTITION, np.uint64)
        np.add.at(
            buckets, (shingles % np.uint64(len(buckets))).view(np.int64), shingles
        )
        projections = (
            buckets.reshape(n_partitions, BUCKETS_PER_PARTITION)[:, _BUCKET_SUBSETS]
            .sum(axis=2)
            .ravel()
        )
        subset_salts = mix64(
            np.arange(len(projections), dtype=np.uint64) + np.uint64(band << 32)
        )

        # The first difference in a partition changes all but one of its signatures; a second can change the last.
        max_distance = similarity.max_differences(
            size, min(band, similarity.max_partner_size(size))
        )
        min_shared = max(
            len(projections) - (BUCKETS_PER_PARTITION - 1) * max_distance,
            2 * n_partitions - max_distance,
        )
        yield band, min_shared, mix64(projections + subset_salts).view(np.int64)
