"""A Gray-order hierarchical index that links 64-bit fingerprints within a Hamming distance.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries
Over MapReduce" (2015). Fingerprints that are adjacent in Gray order share many bits. Each tree node
stores, as a mask and a pattern, the bits common to all fingerprints in its subtree that no ancestor
already stores. A search accumulates the Hamming distance as it descends, and prunes a subtree as
soon as the maximum distance is exceeded.

The upper levels are DataFrames that Spark traverses with joins to pair segments of bounded size.
The levels within a segment are in-memory arrays in the task that searches it.

Two fingerprints within distance ``d`` match on at least one of ``d + 1`` bit blocks. The index is
therefore built once per block, with that block rotated to the front, and only segments that match
on the leading block are paired. Each segment is then compared with only a few neighbours,
regardless of the total number of segments.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.runtime.joins import fits_broadcast, lookup_join, task_count
from basketloom.runtime.numbering import add_row_numbers
from basketloom.runtime.workspace import carry_over

SEGMENT_SIZE = 16_384
UPPER_FAN_OUT = 16

_FAN_OUT = 4
_SEGMENTS_PER_TASK = 32
# Maximum number of (probe, node) pairs that a task examines at a time.
_MAX_FRONTIER_SIZE = 1 << 15


def gray_rank(bits: Column) -> Column:
    """Return a long sort key that puts bit patterns in reflected Gray code order."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(F.lit(-(1 << 63)))


def find_spanning_edges(
    entries: DataFrame,
    max_distance: int,
    segment_size: int = SEGMENT_SIZE,
    fan_out: int = UPPER_FAN_OUT,
) -> DataFrame:
    """Return ``(high, low)`` id edges that span the connected components of close fingerprints.

    ``entries`` has one ``id`` per distinct ``fingerprint``, and is read more than once. Each task
    reduces its close pairs to a spanning forest, which avoids emitting every pair in a dense cluster.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    block_bits = 64 // (max_distance + 1)
    segments = carry_over(
        _build_segments(entries, max_distance + 1, block_bits, segment_size)
    )
    n_segments = segments.count()
    pairs = _find_candidate_segment_pairs(
        segments, n_segments, fan_out, max_distance, block_bits
    )
    probes = segments.select("rotation", F.col("node").alias("probe"), "members").toDF(
        "rotation", "probe", "probes"
    )
    segment_pairs = (
        pairs.join(probes.hint("merge"), ["rotation", "probe"])
        .join(segments.hint("merge"), ["rotation", "node"])
        .select((F.col("probe") == F.col("node")).alias("same"), "probes", "members")
        .repartition(max(task_count(segments), n_segments // _SEGMENTS_PER_TASK))
    )
    return segment_pairs.mapInArrow(
        lambda batches: _search_segment_pairs(batches, max_distance),
        "high long, low long",
    )


def _build_segments(
    entries: DataFrame, n_rotations: int, block_bits: int, size: int
) -> DataFrame:
    """Split Gray-ordered fingerprints into segments of ``size`` and compute their shared bits."""
    bits = F.col("fingerprint")
    rotations = [
        F.shiftleft(bits, shift).bitwiseOR(
            F.shiftrightunsigned(bits, (64 - shift) % 64)
        )
        for shift in range(0, n_rotations * block_bits, block_bits)
    ]
    rotated = entries.select(
        "id", F.posexplode(F.array(*rotations)).alias("rotation", "pattern")
    )
    ranked = rotated.withColumn("rank", gray_rank(F.col("pattern")))
    members = F.sort_array(F.collect_list(F.struct("rank", "pattern", "id")))
    return (
        add_row_numbers(ranked, ["rotation", "rank"], "position")
        .withColumn("mask", F.lit(-1).cast("long"))
        .groupBy("rotation", F.expr(f"position div {size}").alias("node"))
        .agg(
            *_shared_bits(),
            F.transform(members, lambda m: m.dropFields("rank")).alias("members"),
        )
    )


def _shared_bits() -> list[Column]:
    """Return aggregate expressions that compute a parent's mask and pattern from its children."""
    differing_bits = F.bit_or("pattern").bitwiseXOR(F.bit_and("pattern"))
    mask = F.bit_and("mask").bitwiseAND(F.bitwise_not(differing_bits))
    return [mask.alias("mask"), F.bit_and("pattern").alias("pattern")]


def _find_candidate_segment_pairs(
    segments: DataFrame,
    n_segments: int,
    fan_out: int,
    max_distance: int,
    block_bits: int,
) -> DataFrame:
    """Traverse the upper levels to pair each segment with itself and later candidate segments."""
    parent = F.expr(f"node div {fan_out}")
    levels = [segments.select("rotation", "node", "mask", "pattern")]
    while fan_out ** len(levels) < n_segments:
        levels.append(
            levels[-1].groupBy("rotation", parent.alias("node")).agg(*_shared_bits())
        )
    can_broadcast = fits_broadcast(levels[0])

    probe_columns = ["rotation", "probe", "probe_mask", "probe_pattern"]
    root_state = {
        name: F.lit(0).cast("long") for name in ("parent", "parent_mask", "differences")
    }
    frontier = levels[0].toDF(*probe_columns).withColumns(root_state)
    differing_bits = F.expr(
        "(pattern ^ probe_pattern) & probe_mask & mask & ~parent_mask"
    )
    distance = F.col("differences") + F.bit_count(differing_bits)
    for height, nodes in reversed(list(enumerate(levels))):
        children = nodes.withColumn("parent", parent)
        frontier = (
            lookup_join(frontier, children, ["rotation", "parent"], small=can_broadcast)
            .filter(F.expr(f"node >= probe div {fan_out**height}"))
            .filter(F.shiftrightunsigned(differing_bits, 64 - block_bits) == 0)
            .filter(distance <= max_distance)
            .select(*probe_columns, "node", "mask", distance)
            .toDF(*probe_columns, *root_state)
        )
    return frontier.select("rotation", "probe", F.col("parent").alias("node"))


def _search_segment_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for same_segment, *sides in zip(*batch.columns):
            probes, members = (
                side.values.field("pattern").to_numpy().view(np.uint64)
                for side in sides
            )
            all_ids = np.concatenate(
                [side.values.field("id").to_numpy() for side in sides]
            )
            ids, id_indices = np.unique(all_ids, return_inverse=True)
            roots = np.arange(len(ids))
            for probe, member in _find_close_pairs(
                probes, members, max_distance, same_segment.as_py()
            ):
                roots = _union_components(
                    roots, id_indices[probe], id_indices[len(probes) + member]
                )
            non_root = ids[roots] != ids
            yield pa.record_batch({"high": ids[non_root], "low": ids[roots[non_root]]})


def _build_tree(fingerprints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build each level's masks and patterns bottom-up. Each row holds the children of one parent."""
    masks, patterns = ~np.zeros_like(fingerprints), fingerprints
    levels = []
    while not levels or len(patterns) > 1:
        masks, patterns = (
            np.pad(values, (0, -len(values) % _FAN_OUT), "edge").reshape(-1, _FAN_OUT)
            for values in (masks, patterns)
        )
        shared_masks = np.bitwise_and.reduce(
            masks & ~(patterns ^ patterns[:, :1]), axis=1
        )
        if len(shared_masks) == 1:
            shared_masks[:] = 0
        levels.append((masks & ~shared_masks[:, None], patterns))
        masks, patterns = shared_masks, patterns[:, 0]
    return levels


def _find_close_pairs(
    probes: np.ndarray, members: np.ndarray, max_distance: int, same_segment: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of close (probe, member) pairs. Within a segment, match only later members."""
    levels = _build_tree(members)
    probe_indices = np.arange(len(probes))
    stack = [
        (
            len(levels) - 1,
            probe_indices,
            np.zeros_like(probe_indices),
            np.zeros(len(probes), np.uint8),
        )
    ]
    while stack:
        height, probe, parent, distances = stack.pop()
        masks, patterns = levels[height]
        differing_bits = (patterns[parent] ^ probes[probe, None]) & masks[parent]
        distances = distances[:, None] + np.bitwise_count(differing_bits)
        row, child = np.nonzero(distances <= max_distance)
        probe = probe[row]
        distances = distances[row, child]
        node = parent[row] * _FAN_OUT + child
        span = _FAN_OUT**height
        is_valid = node * span < len(members)
        if same_segment:
            is_valid &= (node + 1) * span - 1 > probe
        probe = probe[is_valid]
        node = node[is_valid]
        distances = distances[is_valid]
        if height == 0:
            yield probe, node
            continue
        for start in range(0, len(probe), _MAX_FRONTIER_SIZE):
            chunk = slice(start, start + _MAX_FRONTIER_SIZE)
            stack.append((height - 1, probe[chunk], node[chunk], distances[chunk]))


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of each pair, so that every node points to its component's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
