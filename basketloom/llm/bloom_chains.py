"""Text similarity based on chains of small Bloom filters, with one chain per text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from basketloom.llm import batches

# Capacity of one filter. A full filter has about a third of its bits set.
FEATURES_PER_FILTER = 160
FILTER_BITS = 2_048
FILTER_BYTES = FILTER_BITS // 8
BITS_PER_FEATURE = 5
# Overlap only counts beyond this many standard deviations above the mean for unrelated filters.
CHANCE_DEVIATIONS = 4

_INDEX_BITS = FILTER_BITS.bit_length() - 1
_FILTER_WORDS = FILTER_BITS // 64
_PAIRS_PER_BATCH = 1 << 14


class Chains(NamedTuple):
    """Chain ``i`` is ``filters[offsets[i]:offsets[i + 1]]``. No chain is empty."""

    filters: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> "Chains":
        """Build one chain per row by inserting its deduplicated features in order."""
        _, first_indices = np.unique(
            batches.combine_hashes(rows.astype(np.uint64), hashes), True
        )
        first_indices.sort()
        rows = rows[first_indices]
        hashes = hashes[first_indices]
        n_features = np.bincount(rows, minlength=n_rows)
        offsets = batches.lengths_to_offsets(-(-n_features // FEATURES_PER_FILTER))
        index_in_row = (
            np.arange(len(rows)) - batches.lengths_to_offsets(n_features)[rows]
        )
        word_offsets = (
            offsets[rows] + index_in_row // FEATURES_PER_FILTER
        ) * _FILTER_WORDS
        words = np.zeros(offsets[-1] * _FILTER_WORDS, "<u8")
        for n in range(1, BITS_PER_FEATURE + 1):
            bits = hashes >> 64 - n * _INDEX_BITS & FILTER_BITS - 1
            np.bitwise_or.at(
                words, word_offsets + (bits >> 6).astype(np.int64), 1 << (bits & 63)
            )
        return cls(words.reshape(-1, _FILTER_WORDS), offsets)

    @classmethod
    def from_blobs(cls, blobs: list[bytes]) -> "Chains":
        """Deserialise chains from the output of ``blobs``."""
        filters = np.frombuffer(b"".join(blobs), "<u8").reshape(-1, _FILTER_WORDS)
        return cls(
            filters,
            batches.lengths_to_offsets([len(blob) // FILTER_BYTES for blob in blobs]),
        )

    def blobs(self) -> list[bytes]:
        """Serialise each chain to bytes."""
        data = self.filters.tobytes()
        byte_offsets = (self.offsets * FILTER_BYTES).tolist()
        return [data[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])]

    def rows(self) -> np.ndarray:
        """Return the chain index of each filter."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def chain_similarity(left: Chains, right: Chains) -> np.ndarray:
    """Return each row's containment of one chain in the other, taking the larger direction.

    Each filter is scored against its best match and weighted by its number of set bits. An edit
    shifts all later features along the chain, so the match is also tried merged with each neighbour.
    """
    n_left = _count_set_bits(left.filters)
    n_right = _count_set_bits(right.filters)
    best_left = _BestMatches(len(n_left))
    best_right = _BestMatches(len(n_right))
    rows = left.rows()
    pair_counts = np.diff(right.offsets)[rows]
    for batch in batches.slice_by_size(pa.array(pair_counts), _PAIRS_PER_BATCH):
        left_indices = np.repeat(np.arange(batch.start, batch.stop), pair_counts[batch])
        right_indices = batches.concat_ranges(
            right.offsets[rows[batch]], pair_counts[batch]
        )
        n_shared = _count_set_bits(
            left.filters[left_indices] & right.filters[right_indices]
        )
        scores = _normalise_overlap(
            n_shared, n_left[left_indices], n_right[right_indices]
        )
        best_left.offer(left_indices, right_indices, scores)
        best_right.offer(right_indices, left_indices, scores)
    return np.maximum(
        _weighted_mean(left, best_left.with_neighbours(left, right), n_left),
        _weighted_mean(right, best_right.with_neighbours(right, left), n_right),
    )


class _BestMatches:
    """Tracks each filter's best score and matching filter. Ties go to the highest index."""

    def __init__(self, n_filters: int) -> None:
        self._scores = np.zeros(n_filters)
        self._others = np.zeros(n_filters, np.int64)

    def offer(
        self, filters: np.ndarray, candidates: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the best matches. A filter's candidate indices must not decrease across calls."""
        np.maximum.at(self._scores, filters, scores)
        is_best = (scores > 0) & (scores == self._scores[filters])
        np.maximum.at(self._others, filters[is_best], candidates[is_best])

    def with_neighbours(self, source: Chains, target: Chains) -> np.ndarray:
        """Return the best scores after also trying each match merged with an adjacent filter."""
        scores = self._scores.copy()
        chain_ids = np.append(target.rows(), -1)
        matched = np.flatnonzero(scores)
        for step in (-1, 1):
            target_indices = self._others[matched]
            eligible = matched[
                chain_ids[target_indices + step] == chain_ids[target_indices]
            ]
            filters = source.filters[eligible]
            target_indices = self._others[eligible]
            merged = (
                target.filters[target_indices] | target.filters[target_indices + step]
            )
            merged_scores = _normalise_overlap(
                *map(_count_set_bits, (filters & merged, filters, merged))
            )
            scores[eligible] = np.maximum(scores[eligible], merged_scores)
        return scores


def _normalise_overlap(
    n_shared: np.ndarray, n_left: np.ndarray, n_right: np.ndarray
) -> np.ndarray:
    """Scale shared bit counts from 0 (explained by chance) to 1 (maximum possible overlap)."""
    max_shared = np.minimum(n_left, n_right)
    density = np.maximum(n_left, n_right) / FILTER_BITS
    cutoff = max_shared * density + CHANCE_DEVIATIONS * np.sqrt(
        max_shared * density * (1 - density)
    )
    return np.divide(
        n_shared - cutoff,
        max_shared - cutoff,
        np.zeros(len(max_shared)),
        where=n_shared > cutoff,
    )


def _weighted_mean(
    chains: Chains, scores: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    rows = chains.rows()
    return np.bincount(rows, scores * weights) / np.maximum(
        np.bincount(rows, weights), 1
    )


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=np.int64)
