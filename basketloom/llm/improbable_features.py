"""Select statistically improbable features: byte windows with the rarest entropy (Roussev, 2010).

Selection uses only integer arithmetic on each window's own bytes, so a text's features never
depend on the other texts in its batch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from basketloom.llm import batches

# Entropy scores range from 0 (all bytes identical) to this value (all bytes distinct).
MAX_SCORE = 1_000

_NO_WINDOW = MAX_SCORE + 1
# This byte never occurs in valid UTF-8, so it is safe for padding short texts.
_PADDING_BYTE = 0xFF
_FIXED_POINT_SCALE = 1 << 12
# Score and rank windows in chunks of this size so they fit in the CPU cache.
_CHUNK_SIZE = 1 << 16
_POSITION_BITS = 20


class ByteWindows:
    """Sliding windows of ``width`` bytes over a batch of texts. Shorter texts are padded to ``width``.

    ``data`` holds the concatenated texts, and ``scores`` holds the entropy score of the window at
    each position. Windows that extend past the end of their text get the ``_NO_WINDOW`` sentinel.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        data, offsets = batches.get_bytes_and_offsets(texts)
        lengths = np.diff(offsets)
        if (pad_lengths := np.maximum(width - lengths, 0)).any():
            data = np.insert(data, np.repeat(offsets[1:], pad_lengths), _PADDING_BYTE)
        self.width = width
        self.data = data
        self.bounds = batches.lengths_to_offsets(lengths + pad_lengths)
        self.scores = np.empty(len(data), np.uint16)
        for start, chunk in _iter_overlapping_chunks(data, width):
            scores = _entropy_scores(chunk, width)
            self.scores[start : start + len(scores)] = scores
        self.scores[(self.bounds[1:, None] - np.arange(1, width)).ravel()] = _NO_WINDOW

    def score_counts(self) -> np.ndarray:
        """Return the number of windows with each entropy score."""
        return np.bincount(self.scores, minlength=_NO_WINDOW + 1)[:_NO_WINDOW]

    def features(
        self, ranks: np.ndarray, min_votes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of each selected window, in text order.

        Each span of ``width`` consecutive positions votes for its lowest-ranked window, with ties
        going to the first. Spans also cross text boundaries, so a text's rarest window is always
        selected.
        """
        padding = np.full(self.width - 1, _NO_WINDOW, np.uint16)
        scores = np.concatenate([padding, self.scores])
        rank_keys = np.append(ranks, _NO_WINDOW).astype(np.uint32) << _POSITION_BITS
        votes = np.zeros(len(scores), np.uint8)
        for start, chunk in _iter_overlapping_chunks(scores, self.width):
            packed_keys = rank_keys.take(chunk) | np.arange(len(chunk), dtype=np.uint32)
            min_keys = _window_minima(packed_keys, self.width)
            run_starts = np.append(0, np.flatnonzero(min_keys[1:] != min_keys[:-1]) + 1)
            positions = start + (
                min_keys[run_starts] & (1 << _POSITION_BITS) - 1
            ).astype(np.int64)
            votes[positions] += np.diff(run_starts, append=len(min_keys)).astype(
                np.uint8
            )
        selected = np.flatnonzero(votes[len(padding) :] >= min_votes)
        return np.searchsorted(self.bounds, selected, side="right") - 1, self._hashes(
            selected
        )

    def _hashes(self, positions: np.ndarray) -> np.ndarray:
        if len(positions) == 0:
            return np.zeros(0, np.uint64)
        lanes = sliding_window_view(self.data, self.width)[positions].view("<u8")
        hashes = np.full(len(positions), self.width, np.uint64)
        for lane in lanes.T:
            hashes = batches.combine_hashes(hashes, lane)
        return hashes


def _iter_overlapping_chunks(
    values: np.ndarray, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(start, chunk)`` pairs, overlapping so that each window fits in exactly one chunk."""
    for start in range(0, len(values) - width + 1, _CHUNK_SIZE):
        yield start, values[start : start + _CHUNK_SIZE + width - 1]


def _entropy_scores(data: np.ndarray, width: int) -> np.ndarray:
    """Score each window's entropy with a rolling sum of ``n log n`` over its byte counts."""
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, width):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_equal
        matches_after[:-distance] += is_equal
    counts = np.arange(width + 1)
    scale = MAX_SCORE * _FIXED_POINT_SCALE / (width * np.log2(width))
    weights = np.rint(counts * np.log2(np.maximum(counts, 1)) * scale).astype(np.int32)
    weight_deltas = np.diff(weights)
    score_deltas = np.empty(len(data) - width + 1, np.int32)
    score_deltas[0] = weights[width] - weights[np.bincount(data[:width])].sum()
    np.subtract(
        weight_deltas.take(matches_after[:-width]),
        weight_deltas.take(matches_before[width:]),
        out=score_deltas[1:],
    )
    return np.cumsum(score_deltas, dtype=np.int32) // _FIXED_POINT_SCALE


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
