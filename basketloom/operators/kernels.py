"""NumPy kernels that run inside tasks, on one block of baskets at a time.

Spark has no expression that tests thousands of itemsets against a row. These kernels transpose a
block into bitmaps, with one bit per basket and item, so a single AND tests 64 baskets at once.

The module is pickled by value with the tasks, so executors need only NumPy and PyArrow.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per-block limits on the number of baskets and the size of the bit matrix.
BLOCK_BASKETS = 16_384
BLOCK_BITS = 1 << 29
# Itemsets tested per step, sized to keep their bitmaps in the CPU cache.
SETS_PER_STEP = 512


class SetIndex(NamedTuple):
    """Itemsets encoded as contiguous runs of condition IDs that a basket must satisfy.

    With ``v`` items in the vocabulary, condition ``i`` is "contains item i", ``v + i`` is "does not
    contain item i" and ``2v + g`` is "belongs to group g".
    """

    vocabulary: pa.Array
    groups: pa.Array
    conditions: np.ndarray
    sizes: np.ndarray


def index_sets(itemsets: pa.Table) -> SetIndex:
    """Index itemsets by ``_all`` (required items), ``_not`` (excluded item) and ``_group``."""
    required, excluded, group = (
        itemsets[name].combine_chunks() for name in ("_all", "_not", "_group")
    )
    vocabulary = pc.unique(pa.concat_arrays([required.flatten(), excluded.drop_null()]))
    groups = pc.unique(group)
    set_ids = np.arange(itemsets.num_rows)
    set_id_chunks = [
        pc.list_parent_indices(required),
        set_ids[np.asarray(excluded.is_valid())],
        set_ids,
    ]
    conditions = [
        _lookup_indices(required.flatten(), vocabulary),
        _lookup_indices(excluded.drop_null(), vocabulary) + len(vocabulary),
        _lookup_indices(group, groups) + 2 * len(vocabulary),
    ]
    condition_set_ids = np.concatenate(set_id_chunks)
    sorted_conditions = np.concatenate(conditions)[
        np.argsort(condition_set_ids, kind="stable")
    ]
    return SetIndex(
        vocabulary, groups, sorted_conditions, np.bincount(condition_set_ids)
    )


def blocks(
    index: SetIndex, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Recursively halve basket batches (``items`` and ``_group``) until they fit in memory."""
    for batch in batches:
        n_items = min(len(index.vocabulary), len(batch["items"].flatten()))
        n_bits = batch.num_rows * (2 * n_items + len(index.groups))
        if batch.num_rows > BLOCK_BASKETS or (
            batch.num_rows > 64 and n_bits > BLOCK_BITS
        ):
            midpoint = batch.num_rows // 2
            yield from blocks(index, [batch.slice(0, midpoint), batch.slice(midpoint)])
        elif batch.num_rows:
            yield batch


def sum_matching_weights(
    index: SetIndex, block: pa.RecordBatch, weight_cols: Sequence[str]
) -> np.ndarray:
    """Sum each integer weight column over the baskets that match each itemset."""
    totals = np.zeros((len(weight_cols), len(index.sizes)), np.int64)
    planes_by_col = [
        _build_weight_bit_planes(block[name].to_numpy()) for name in weight_cols
    ]
    for set_ids, matches in _hits(index, block):
        for total, planes in zip(totals, planes_by_col):
            total[set_ids] = sum(
                value * _popcount_rows(matches[:, words] & bits)
                for value, words, bits in planes
            )
    return totals


def find_first_matches(index: SetIndex, block: pa.RecordBatch) -> pa.Array:
    """Return the ID of the first matching itemset for each basket, or null if none matches."""
    first_match = np.full(block.num_rows, -1)
    matched_mask = _pack_bits(first_match >= 0)
    for set_ids, matches in _hits(index, block):
        cumulative_masks = np.bitwise_or.accumulate(np.vstack([matched_mask, matches]))
        rows, basket_ids = _find_set_bits(matches & ~cumulative_masks[:-1])
        first_match[basket_ids], matched_mask = set_ids[rows], cumulative_masks[-1]
    return pa.array(first_match, mask=first_match < 0)


def iter_matches(
    index: SetIndex, block: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the basket and itemset indices of all matches, in chunks of bounded size."""
    for set_ids, matches in _hits(index, block):
        rows, basket_ids = _find_set_bits(matches)
        yield basket_ids, set_ids[rows]


def translate(
    baskets: pa.Array, vocabulary: pa.Array, values: pa.DictionaryArray
) -> pa.Array:
    """Map each basket's known items to distinct values, in the order of ``values.dictionary``."""
    basket_ids, item_ids = _index_known_items(baskets, vocabulary)
    packed_keys = np.sort(basket_ids << 32 | values.indices.to_numpy()[item_ids])
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
    offsets = np.searchsorted(packed_keys >> 32, np.arange(len(baskets) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, values.dictionary.take(packed_keys & 0xFFFFFFFF)
    )


def _hits(
    index: SetIndex, block: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of ascending itemset IDs, with a bitmap of matching baskets per itemset."""
    bitmaps, condition_rows = _build_condition_bitmaps(index, block)
    rows = condition_rows[index.conditions]
    starts = np.cumsum(index.sizes) - index.sizes
    candidate_ids = np.flatnonzero(
        np.logical_and.reduceat(bitmaps.any(axis=1)[rows], starts)
    )
    for offset in range(0, len(candidate_ids), SETS_PER_STEP):
        set_ids = candidate_ids[offset : offset + SETS_PER_STEP]
        set_starts = starts[set_ids]
        last_positions = index.sizes[set_ids] - 1
        matches = bitmaps[rows[set_starts]]
        for position in range(1, last_positions.max() + 1):
            matches &= bitmaps[rows[set_starts + np.minimum(position, last_positions)]]
        yield set_ids, matches


def _build_condition_bitmaps(
    index: SetIndex, block: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return bitmaps of the baskets satisfying each condition, and a condition-to-row mapping.

    All items absent from the block share a single all-zero row.
    """
    basket_ids, item_ids = _index_known_items(block["items"], index.vocabulary)
    is_present = np.bincount(item_ids, minlength=len(index.vocabulary)) > 0
    item_rows = np.cumsum(is_present) * is_present
    item_bitmaps = _build_bit_matrix(
        item_rows[item_ids], basket_ids, is_present.sum() + 1, block.num_rows
    )
    group_ids = _lookup_indices(block["_group"], index.groups)
    grouped_baskets = np.flatnonzero(group_ids >= 0)
    group_bitmaps = _build_bit_matrix(
        group_ids[grouped_baskets], grouped_baskets, len(index.groups), block.num_rows
    )
    condition_rows = [
        item_rows,
        item_rows + len(item_bitmaps),
        np.arange(len(group_bitmaps)) + 2 * len(item_bitmaps),
    ]
    return np.concatenate([item_bitmaps, ~item_bitmaps, group_bitmaps]), np.concatenate(
        condition_rows
    )


def _lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(values, vocabulary).fill_null(-1).to_numpy()


def _index_known_items(
    baskets: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the basket index and vocabulary index of every item found in the vocabulary."""
    item_ids = _lookup_indices(baskets.flatten(), vocabulary)
    return (
        pc.list_parent_indices(baskets).to_numpy()[item_ids >= 0],
        item_ids[item_ids >= 0],
    )


def _build_bit_matrix(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int
) -> np.ndarray:
    """Build a bit matrix with the given positions set, packing 64 columns per word."""
    bits = np.zeros((n_rows, -(-n_columns // 64)), np.uint64)
    words = rows.astype(np.int64) * bits.shape[1] + (columns >> 6)
    np.bitwise_or.at(
        bits.reshape(-1), words, np.uint64(1) << (columns & 63).astype(np.uint64)
    )
    return bits


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    columns = np.flatnonzero(flags)
    return _build_bit_matrix(np.zeros_like(columns), columns, 1, len(flags))[0]


def _popcount_rows(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=1, dtype=np.uint32).astype(np.int64)


def _find_set_bits(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of every set bit."""
    rows, words = np.nonzero(bits)
    flags = np.unpackbits(
        bits[rows, words].astype("<u8").view(np.uint8), bitorder="little"
    )
    positions = np.flatnonzero(flags.view(bool))
    return rows[positions >> 6], words[positions >> 6] * 64 + (positions & 63)


def _build_weight_bit_planes(
    weights: np.ndarray,
) -> list[tuple[int, np.ndarray | slice, np.ndarray]]:
    """Decompose weights into bit planes of (signed power of two, word indices, basket bitmap)."""
    magnitudes = np.abs(weights)
    planes = [
        (
            sign << power,
            _pack_bits((np.sign(weights) == sign) & (magnitudes >> power & 1 == 1)),
        )
        for sign in (1, -1)
        for power in range(int(magnitudes.max()).bit_length())
    ]
    nonzero_planes = (
        (value, np.flatnonzero(plane), plane) for value, plane in planes if plane.any()
    )
    return [
        (
            (value, words, plane[words])
            if 4 * len(words) < len(plane)
            else (value, slice(None), plane)
        )
        for value, words, plane in nonzero_planes
    ]
