"""Inverted index with block-max WAND search (Ding and Suel, SIGIR 2011), vectorised across queries."""

from __future__ import annotations

import numpy as np

from quotemart.llm.tasks import run_starts
from quotemart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Score upper bounds are cumulative sums, so allow for floating-point rounding error.
_SCORE_TOLERANCE = 1e-6


class BlockMaxIndex:
    """Index of (term, entry, weight) postings, split into blocks that record their last entry and maximum weight.

    All posting lists are concatenated into one array, sorted by term and entry. Each list ends with
    a sentinel posting for the entry `end`, where an exhausted cursor stops.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        block_size: int = 8,
    ):
        self.end = int(entries.max(initial=-1)) + 1
        self.vocabulary, list_ids = np.unique(terms, return_inverse=True)
        all_list_ids = np.arange(len(self.vocabulary))
        keys = np.concatenate(
            [self._key(list_ids, entries), self._key(all_list_ids, self.end)]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._weights = np.concatenate([weights, np.zeros(len(all_list_ids))])[order]
        list_ids, self._entries = np.divmod(self._keys, self.end + 1)

        self._list_starts = np.flatnonzero(run_starts(list_ids))
        self._list_max = np.maximum.reduceat(self._weights, self._list_starts)
        block_starts = np.flatnonzero(
            (np.arange(len(list_ids)) - self._list_starts[list_ids]) % block_size == 0
        )
        self._block_max = np.maximum.reduceat(self._weights, block_starts)
        self._block_last = np.maximum.reduceat(self._entries, block_starts)
        self._block_keys = np.maximum.reduceat(self._keys, block_starts)

    def _key(self, prefix: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        return prefix * (self.end + 1) + entries

    def find_terms(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the `terms` that are in the vocabulary, and their posting list ids."""
        list_ids = np.searchsorted(self.vocabulary, terms)
        in_bounds = np.flatnonzero(list_ids < len(self.vocabulary))
        positions = in_bounds[self.vocabulary[list_ids[in_bounds]] == terms[in_bounds]]
        return positions, list_ids[positions]

    def search(
        self, query_ids: np.ndarray, list_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query, entry, score) whose weights sum to at least `threshold`, which must be positive.

        `query_ids` and `list_ids` pair each query with each of its terms' posting lists exactly once.
        Each pair is a cursor, and each iteration runs one WAND step for all active queries.
        """
        hits = []
        entries = self._entries[self._list_starts[list_ids]]
        while len(query_ids):
            order = np.argsort(self._key(query_ids, entries), kind="stable")
            query_ids = query_ids[order]
            list_ids = list_ids[order]
            entries = entries[order]
            is_first = run_starts(query_ids)
            starts = np.flatnonzero(is_first)
            groups = np.cumsum(is_first) - 1

            # The pivot is the first entry at which the lists' cumulative upper bound reaches the threshold.
            bounds = np.cumsum(self._list_max[list_ids])
            bounds -= (bounds - self._list_max[list_ids])[starts][groups]
            pivots = np.minimum.reduceat(
                np.where(bounds >= threshold - _SCORE_TOLERANCE, entries, self.end),
                starts,
            )
            is_active = (pivots < self.end)[groups]
            needs_seek = is_active & (entries <= pivots[groups])
            seek_lists = list_ids[needs_seek]
            seek_groups = groups[needs_seek]

            # Score the pivot only if the summed maxima of the blocks that could contain it also reach the threshold.
            pivot_keys = self._key(seek_lists, pivots[seek_groups])
            blocks = np.searchsorted(self._block_keys, pivot_keys)
            is_candidate = (
                np.bincount(seek_groups, self._block_max[blocks], len(starts))
                >= threshold - _SCORE_TOLERANCE
            )
            postings = np.searchsorted(
                self._keys, pivot_keys[is_candidate[seek_groups]]
            )
            matched_weights = self._weights[postings] * (
                self._keys[postings] == pivot_keys[is_candidate[seek_groups]]
            )
            scores = np.bincount(
                seek_groups[is_candidate[seek_groups]], matched_weights, len(starts)
            )
            is_hit = scores >= threshold
            hits.extend(
                zip(
                    query_ids[starts][is_hit].tolist(),
                    pivots[is_hit].tolist(),
                    scores[is_hit].tolist(),
                )
            )

            # If the block-max check fails, no entry can qualify until one of those blocks ends or another list begins.
            skip_to = np.where(needs_seek, self.end, entries)
            skip_to[needs_seek] = self._block_last[blocks] + 1
            targets = np.where(
                is_candidate, pivots + 1, np.minimum.reduceat(skip_to, starts)
            ).clip(max=self.end)
            entries[needs_seek] = self._entries[
                np.searchsorted(self._keys, self._key(seek_lists, targets[seek_groups]))
            ]
            keep_mask = is_active & (entries < self.end)
            query_ids = query_ids[keep_mask]
            list_ids = list_ids[keep_mask]
            entries = entries[keep_mask]
        return hits
