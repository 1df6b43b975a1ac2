"""Brute-force periodic run detection: check every period at every position."""

import numpy as np


def reference_periodic_runs(words, min_words=24, min_repeats=3):
    """Return ``(start, length, period)`` for every periodic run, sorted by start, then period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        starts, ends = np.flatnonzero(np.diff(match_mask)).reshape(-1, 2).T
        lengths = ends - starts + period
        for n in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            min_period_by_span.setdefault((int(starts[n]), int(lengths[n])), period)
    runs = [(*span, period) for span, period in min_period_by_span.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeats(words, runs):
    """Return the words with everything after the first period of each run removed."""
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return [word for n, word in enumerate(words) if n not in dropped]
