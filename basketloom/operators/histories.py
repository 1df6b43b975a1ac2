"""Count the items that follow sequence prefixes, locally in tasks over short purchase histories.

The module is pickled by value with the tasks, so executors need only NumPy and PyArrow.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.runtime.broadcasts import share
from basketloom.runtime.joins import cogroup_in_blocks, fits_broadcast

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Block sizes for the cogroup fallback, used when the sequences are too large to broadcast.
_BLOCK_SEQUENCES = 10_000
_BLOCK_HISTORIES = 2_000

_COUNTS_SCHEMA = "prefix long, code long, freq long"


def collect_histories(purchases: DataFrame) -> DataFrame:
    """Return a time-ordered ``history`` of ``paid_at`` and ``code`` for each ``shopper_id``."""
    history = F.sort_array(F.collect_list(F.struct("paid_at", "code")))
    return purchases.groupBy("shopper_id").agg(history.alias("history"))


def count_next_items(histories: DataFrame, sequences: DataFrame) -> DataFrame:
    """Return partial counts (``freq``) of shoppers who buy ``code`` after sequence ``prefix``.

    ``sequences`` has a numeric ID in ``prefix`` and the sequence's items in ``codes``.
    """
    sequences = sequences.select("prefix", "codes")
    if not fits_broadcast(sequences):
        keyed_dfs = (df.withColumn("all", F.lit(True)) for df in (histories, sequences))
        blocks = cogroup_in_blocks(
            *keyed_dfs, "all", _BLOCK_HISTORIES, _BLOCK_SEQUENCES
        )
        return blocks.applyInArrow(_count_block, _COUNTS_SCHEMA)
    broadcast_sequences = share(sequences.sparkSession, sequences.toArrow())

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _count_block(
                pa.table(batch), broadcast_sequences.value
            ).to_batches()

    return histories.select("history").mapInArrow(count_batches, _COUNTS_SCHEMA)


def _count_block(histories: pa.Table, sequences: pa.Table) -> pa.Table:
    """Count next items in one block, sorting sequences so common prefixes are matched only once."""
    results = [np.empty((3, 0), np.int64)]
    if histories.num_rows:
        visits = _Visits(histories["history"].combine_chunks())
        path = []
        match_ends = []
        sequence_rows = zip(
            sequences["codes"].to_pylist(), sequences["prefix"].to_pylist()
        )
        for codes, prefix in sorted(sequence_rows):
            while path != codes[: len(path)]:
                del path[-1], match_ends[-1]
            for code in codes[len(path) :]:
                match_ends.append(
                    visits.earliest(
                        code, match_ends[-1] if match_ends else visits.openings
                    )
                )
                path.append(code)
            next_codes, freq = visits.bought_after(match_ends[-1])
            results.append(np.stack([np.full(len(freq), prefix), next_codes, freq]))
    return pa.table(list(np.concatenate(results, axis=1)), ["prefix", "code", "freq"])


class _Visits:
    """Index of visits with consecutive IDs per shopper. Each history starts with a sentinel ID."""

    def __init__(self, histories: pa.Array) -> None:
        shopper_ids, (times, codes) = (
            pc.list_parent_indices(histories),
            histories.flatten().flatten(),
        )
        shopper_ids = shopper_ids.to_numpy()
        codes = codes.dictionary_encode()
        is_new_shopper = np.diff(shopper_ids, prepend=-1) > 0
        is_new_time = np.append(True, np.asarray(pc.not_equal(times[1:], times[:-1])))
        visit_ids = np.cumsum(np.where(is_new_shopper, 2, is_new_time))
        self.openings = visit_ids[is_new_shopper] - 1
        end_sentinel = visit_ids[-1] + 1
        all_ids = np.arange(end_sentinel)
        next_shopper = np.searchsorted(self.openings, all_ids, "right")
        self._closing = np.append(self.openings, end_sentinel)[next_shopper]

        self._codes = codes.dictionary.to_numpy()
        item_ids = codes.indices.to_numpy()
        item_order = np.argsort(item_ids, kind="stable")
        item_changes = np.diff(item_ids[item_order]) > 0
        postings = zip(
            self._codes.tolist(),
            np.split(visit_ids[item_order], np.flatnonzero(item_changes) + 1),
        )
        self._holding = {
            code: np.append(item_visits, end_sentinel) for code, item_visits in postings
        }

        # A shopper's last purchase of an item determines whether the item follows a given visit.
        last_rows = np.sort(
            item_order[
                np.append(item_changes | (np.diff(shopper_ids[item_order]) > 0), True)
            ]
        )
        self._last_items = item_ids[last_rows]
        self._first_after = np.searchsorted(visit_ids[last_rows], all_ids, "right")
        self._n_after = (
            np.searchsorted(visit_ids[last_rows], self._closing) - self._first_after
        )

    def earliest(self, code: int, after_visits: np.ndarray) -> np.ndarray:
        """For each given visit, return the shopper's next visit containing ``code``, if any."""
        if code not in self._holding:
            return after_visits[:0]
        next_visits = self._holding[code][
            np.searchsorted(self._holding[code], after_visits, "right")
        ]
        return next_visits[next_visits < self._closing[after_visits]]

    def bought_after(self, visit_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Given one visit per shopper, return the items bought later and their shopper counts."""
        sizes = self._n_after[visit_ids]
        offsets = np.repeat(
            self._first_after[visit_ids] - np.cumsum(sizes) + sizes, sizes
        )
        freq = np.bincount(self._last_items[offsets + np.arange(len(offsets))])
        item_ids = np.flatnonzero(freq)
        return self._codes[item_ids], freq[item_ids]
