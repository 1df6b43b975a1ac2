"""Split texts into tiles that can be searched independently for the periods of one octave.

A span has period ``q`` if words ``q`` apart are equal. The positions of the earlier word in each
such pair form its match interval. An octave's boundaries are spaced so that every run's match
interval contains one. A tile is the words around one boundary. Forward and backward Z-functions
from the boundary give the part of each match interval that lies within one stride of it (Main and
Lorentz, 1984). These fragments overlap, and their union is the full interval.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from basketloom.llm import batches

# Sentinel that differs from every word code.
_SEPARATOR = -1


class Tiles(NamedTuple):
    """Tiles for periods in ``[octave, 2 * octave)``, spanning ``lengths`` words from ``starts``.

    ``starts`` are positions in the batch; ``boundaries`` are positions in the text of ``rows``.
    """

    octave: int
    rows: np.ndarray
    boundaries: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("min_repeats must be at least 2")

    def min_matches(self, period: int) -> int:
        """Return the minimum match interval length for a run with this period."""
        return max(self.min_words, self.min_repeats * period) - period

    def stride(self, octave: int) -> int:
        """Return the boundary spacing: the shortest match interval of any period in the octave."""
        crossover = self.min_words // self.min_repeats
        periods = (
            min(max(period, octave), 2 * octave - 1)
            for period in (crossover, crossover + 1)
        )
        return min(map(self.min_matches, periods))

    def tiles(self, words: batches.DictionaryEncodedRows) -> Iterator[Tiles]:
        """Yield each octave's tiles for a batch of texts, pruning those that cannot hold a fragment.

        A fragment extends at least half a stride to one side of its boundary, so the n-gram next to
        the boundary on that side must recur at a distance of some period in the octave. Tiles that
        lie within a run of a lower octave hold no fragment either, so a long run is processed once
        instead of once per multiple of its period.
        """
        n_words = np.diff(words.offsets)
        max_period = int(n_words.max(initial=0)) // self.min_repeats
        octaves = [1 << n for n in range(max_period.bit_length())]
        if not octaves:
            return
        ngram_size = -(-min(map(self.stride, octaves)) // 2)
        padded = np.pad(
            words.codes.astype(np.uint64) + 1,
            (ngram_size, ngram_size + 2 * octaves[-1]),
        )
        # Entry p hashes the n-gram ending at position p; entry p + ngram_size, the one starting there.
        ngram_hashes = batches.hash_windows(padded, ngram_size).astype(np.uint32)

        for octave in octaves:
            stride = self.stride(octave)
            long_enough = n_words >= max(self.min_words, self.min_repeats * octave)
            n_tiles = -(-(n_words - octave) // stride) * long_enough
            rows = np.repeat(np.arange(len(n_words)), n_tiles)
            boundaries = batches.concat_ranges(np.zeros_like(n_tiles), n_tiles) * stride
            positions = words.offsets[rows] + boundaries
            shifted_hashes = sliding_window_view(ngram_hashes[octave:], octave)
            anchors = np.stack([positions, positions + ngram_size])
            recurs = (shifted_hashes[anchors] == ngram_hashes[anchors, None]).any(
                axis=(0, 2)
            )
            rows, boundaries, positions = (
                rows[recurs],
                boundaries[recurs],
                positions[recurs],
            )
            n_before = np.minimum(boundaries, stride)
            n_after = np.minimum(n_words[rows] - boundaries, stride + 2 * octave - 1)
            starts, lengths = positions - n_before, n_before + n_after
            first_ngram = starts + ngram_size
            period_matches = (
                sliding_window_view(ngram_hashes, octave)[first_ngram]
                == ngram_hashes[first_ngram, None]
            )
            period_matches[:, 0] = False
            keep_mask = ~_have_period(
                words.codes, starts, lengths, period_matches.argmax(axis=1)
            )
            yield Tiles(
                octave,
                *(field[keep_mask] for field in (rows, boundaries, starts, lengths))
            )

    def fragments(
        self, tile: list[int], octave: int, boundary: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield the period, start and end of each match interval that touches a tile's boundary.

        Intervals are clipped to one stride from the boundary. Those that are too short for any run,
        or whose words also have a smaller period, are skipped.
        """
        stride = self.stride(octave)
        n_before = min(boundary, stride)
        max_period = min(2 * octave - 1, len(tile) - n_before - 1)
        z_forward = z_function(tile[n_before:], max_period + 1)
        reversed_codes = [
            *tile[:n_before][::-1],
            _SEPARATOR,
            *tile[: n_before + max_period][::-1],
        ]
        z_backward = z_function(reversed_codes, n_before + 2 + max_period - octave)
        multiples = _multiples_of_shorter_periods(z_forward)
        for period in range(octave, max_period + 1):
            right_len = min(z_forward[period], stride)
            left_len = z_backward[n_before + 1 + max_period - period]
            if right_len + left_len >= stride and period not in multiples:
                yield period, boundary - left_len, boundary + right_len


def z_function(values: list[int], n_entries: int) -> list[int]:
    """Return the first ``n_entries`` Z-values: each suffix's common prefix length with ``values``."""
    size = len(values)
    z_values = [size] * n_entries
    left = right = 0
    for position in range(1, n_entries):
        if position < right and z_values[position - left] < right - position:
            z_values[position] = z_values[position - left]
            continue
        left, right = position, max(right, position)
        while right < size and values[right] == values[right - position]:
            right += 1
        z_values[position] = right - position
    return z_values


def _have_period(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return whether each span has the given period throughout. A period of 0 never matches."""
    n_pairs = np.where(periods > 0, np.maximum(lengths - periods, 0), 0)
    positions = batches.concat_ranges(starts, n_pairs)
    cum_mismatches = batches.lengths_to_offsets(
        codes[positions] != codes[positions + np.repeat(periods, n_pairs)]
    )
    return (n_pairs > 0) & (
        np.diff(cum_mismatches[batches.lengths_to_offsets(n_pairs)]) == 0
    )


def _multiples_of_shorter_periods(z_values: list[int]) -> set[int]:
    """Given Z-values, return each ``n`` for which the length-``n`` prefix repeats a shorter one."""
    multiples: set[int] = set()
    for period in range(1, (len(z_values) + 1) // 2):
        if z_values[period] >= period and period not in multiples:
            multiples.update(
                range(
                    2 * period,
                    min(period + z_values[period] + 1, len(z_values)),
                    period,
                )
            )
    return multiples
