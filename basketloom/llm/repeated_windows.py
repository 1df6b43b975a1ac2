"""One level of the duplicate search: find windows of a given length shared by multiple documents.

Passages are hash-partitioned into blocks by id and text. A block looks up each distinct window
once, with the hashes packed into one request blob per receiver. The response has one byte per hash,
in request order, and is mapped back to the block's windows. Positions never cross the network.

Requests are routed through a butterfly network with about as many nodes per stage as there are
blocks. Each stage partitions them by one more digit of the hash, and each node deduplicates the
hashes it receives before forwarding them. No block or node sends to more than ``MAX_FAN_OUT``
others, so a stage's rows and groups scale linearly with the number of blocks, and even a window
that occurs in every block causes no task skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from basketloom.llm import batches
from basketloom.llm.frames import ROW_KEY
from basketloom.runtime.joins import task_count

RUN_SCHEMA = "doc_id long, text_key long, start long, text string, copied array<long>"

# At the usual block size, one stage handles 4 GB of text, two stages 4 TB and three 4 PB.
MAX_FAN_OUT = 1_024

_QUESTION_SCHEMA = "sender int, node int, hashes binary, first_docs binary"
_ANSWER_SCHEMA = "sender int, node int, flags binary"
_BLOCKS_PER_TASK = 4
# Bit flags in a response.
_SHARED, _SEEN_EARLIER = 1, 2


class ShuffleStage(NamedTuple):
    """A stage that range-partitions the hashes within each group of ``n_buckets`` nodes."""

    n_buckets: int
    last: bool


def plan_shuffle_stages(n_blocks: int) -> list[ShuffleStage]:
    """Plan the fewest stages, with the smallest fan-out, that merge all blocks into one group."""
    n_stages = next(n for n in count(1) if MAX_FAN_OUT**n >= n_blocks)
    fan_out = next(n for n in count(1) if n**n_stages >= n_blocks)
    return [ShuffleStage(fan_out**n, n == n_stages) for n in range(1, n_stages + 1)]


class _HashGroups(NamedTuple):
    """Groups of equal hashes, stored as the sort order and each group's start offset in it."""

    order: np.ndarray
    starts: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.order))

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(values[self.order], self.starts)

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        values = np.empty(len(self.order), group_values.dtype)
        values[self.order] = np.repeat(group_values, self.sizes())
        return values


def _group(lanes: np.ndarray) -> _HashGroups:
    """Group the equal columns of a matrix of hash lanes.

    The leading bits of the first lane almost always determine the order. Packing the column index
    into the low bits allows a direct sort, which is several times faster than an argsort.
    """
    n_columns = lanes.shape[1]
    index_mask = np.uint64((1 << n_columns.bit_length()) - 1)
    prefixes = lanes[0].astype(np.uint64) << 64 - 8 * lanes.itemsize & ~index_mask
    order = (
        np.sort(prefixes | np.arange(n_columns, dtype=np.uint64)) & index_mask
    ).view(np.int64)
    sorted_lanes = lanes.take(order, axis=1)
    differs = np.diff(sorted_lanes) != 0
    if (differs.any(axis=0) & (sorted_lanes[0, 1:] <= sorted_lanes[0, :-1])).any():
        order = np.lexsort(lanes[::-1])
        differs = np.diff(lanes.take(order, axis=1)) != 0
    is_first = np.ones(len(order), bool)
    is_first[1:] = differs[0] | differs[-1]
    return _HashGroups(order, np.flatnonzero(is_first))


def _find_run_bounds(
    positions: np.ndarray, rows: np.ndarray, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last position of each run within a row, with gaps up to ``reach``."""
    breaks = np.ones(len(positions) + 1, bool)
    breaks[1:-1] = (np.diff(positions) > reach) | (np.diff(rows[positions]) != 0)
    return positions[breaks[:-1]], positions[breaks[1:]]


def _joined(blobs: pa.ChunkedArray) -> np.ndarray:
    return batches.get_bytes_and_offsets(blobs.combine_chunks())[0]


def _responses_to_mask(responses: pa.Table) -> np.ndarray:
    """Concatenate the response flags for one requester, in the order of its distinct hashes."""
    return _joined(responses.sort_by("sender")["flags"])


class _WindowBlock:
    """The windows of a block's passages, grouped by hash."""

    def __init__(self, passages: pa.Table, length: int, n_lanes: int) -> None:
        self.words = batches.split_words(passages["text"].combine_chunks())
        self.rows = self.words.rows()
        self.starts = self.words.window_starts(length)
        lanes = batches.hash_strings(self.words.vocabulary)[:n_lanes]
        self.hashes = np.stack(
            [
                batches.hash_windows(lane[self.words.codes], length)[self.starts]
                for lane in lanes
            ]
        )
        self.groups = _group(self.hashes)

    def per_window(self, passage_values: pa.ChunkedArray) -> np.ndarray:
        return passage_values.to_numpy()[self.rows[self.starts]]


@dataclass(frozen=True)
class WindowLevel:
    """A window length to test, and the length that matching candidates are extended to next.

    A screening level compares 32 hash bits within a final-stage bucket, since a collision only
    passes an extra candidate to the next level. Other levels compare 128 bits. A deciding level
    also reports which words lie in a window that also occurs in a document with a smaller id.
    """

    length: int
    next_length: int
    screening: bool = False
    deciding: bool = False

    def _block(self, passages: pa.Table) -> _WindowBlock:
        return _WindowBlock(passages, self.length, n_lanes=1 if self.screening else 2)

    def _lane_type(self, stage: ShuffleStage) -> type:
        return np.uint32 if self.screening and stage.last else np.uint64

    def ask(self, passages: pa.Table, stage: ShuffleStage) -> pa.Table:
        """Build the lookup requests for a block."""
        block = self._block(passages)
        doc_ids = block.per_window(passages["doc_id"]) if self.deciding else None
        return self._questions(
            passages["block"][0], block.hashes, block.groups, doc_ids, stage
        )

    def relay(
        self, questions: pa.Table, stage: ShuffleStage, next_stage: ShuffleStage
    ) -> pa.Table:
        """Merge a node's incoming requests into deduplicated requests for the next stage."""
        hashes, doc_ids, _ = self._heard(questions, stage)
        return self._questions(
            questions["node"][0], hashes, _group(hashes), doc_ids, next_stage
        )

    def answer(
        self, questions: pa.Table, stage: ShuffleStage, relayed: pa.Table | None = None
    ) -> pa.Table:
        """Build a node's responses, flagging hashes from other requests and relayed responses."""
        hashes, doc_ids, offsets = self._heard(questions, stage)
        groups = _group(hashes)
        flags = groups.spread(groups.sizes() > 1) * np.uint8(_SHARED)
        if self.deciding:
            flags[
                doc_ids > groups.spread(groups.reduce(np.minimum, doc_ids))
            ] |= _SEEN_EARLIER
        if relayed is not None:
            flags |= groups.spread(_responses_to_mask(relayed))
        blobs = batches.from_bytes(flags, offsets, pa.binary())
        return pa.table(
            {"sender": questions["node"], "node": questions["sender"], "flags": blobs}
        )

    def _questions(
        self,
        sender: pa.Scalar,
        hashes: np.ndarray,
        groups: _HashGroups,
        doc_ids: np.ndarray,
        stage: ShuffleStage,
    ) -> pa.Table:
        """Serialize the sorted distinct hashes into one blob per node in the sender's group."""
        distinct = hashes.take(groups.order[groups.starts], axis=1)
        buckets = ((distinct[0] >> 32) * stage.n_buckets >> 32).astype(np.int32)
        offsets = np.append(np.flatnonzero(np.diff(buckets, prepend=-1)), len(buckets))
        payload = distinct.T.astype(self._lane_type(stage))
        first_docs = pa.nulls(len(offsets) - 1, pa.binary())
        if self.deciding:
            min_ids = groups.reduce(np.minimum, doc_ids)
            first_docs = batches.from_bytes(
                min_ids, offsets * min_ids.itemsize, pa.binary()
            )
        hash_bytes = payload.itemsize * payload.shape[1]
        return pa.table(
            {
                "sender": pa.repeat(sender, len(offsets) - 1),
                "node": sender.as_py() // stage.n_buckets * stage.n_buckets
                + buckets[offsets[:-1]],
                "hashes": batches.from_bytes(
                    payload, offsets * hash_bytes, pa.binary()
                ),
                "first_docs": first_docs,
            }
        )

    def _heard(
        self, questions: pa.Table, stage: ShuffleStage
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deserialize requests into hash lanes, first document ids and per-request offsets."""
        data, offsets = batches.get_bytes_and_offsets(
            questions["hashes"].combine_chunks()
        )
        n_lanes = 1 if self.screening else 2
        hashes = np.ascontiguousarray(
            data.view(self._lane_type(stage)).reshape(-1, n_lanes).T
        )
        doc_ids = _joined(questions["first_docs"]).view(np.int64)
        return hashes, doc_ids, offsets // (hashes.itemsize * n_lanes)

    def survivors(self, passages: pa.Table, responses: pa.Table) -> pa.Table:
        """Return a block's runs of shared windows, given the responses to all its requests."""
        block = self._block(passages)
        words = block.words
        rows = block.rows
        groups = block.groups
        flags = _responses_to_mask(responses)
        doc_keys = block.per_window(
            pc.bit_wise_xor(passages["doc_id"], passages["text_key"])
        )
        is_shared = groups.reduce(np.maximum, doc_keys) > groups.reduce(
            np.minimum, doc_keys
        )
        is_shared |= flags & _SHARED > 0

        first, last = _find_run_bounds(
            block.starts[groups.spread(is_shared)], rows, reach=1
        )
        n_words = last + self.length - first
        n_words[n_words < self.next_length] = 0
        if self.screening:
            first = first[n_words > 0]
            n_words = n_words[n_words > 0]
        run_words = words.vocabulary.take(
            words.codes[batches.concat_ranges(first, n_words)]
        )
        texts = pc.binary_join(
            batches.to_list_array(run_words, batches.lengths_to_offsets(n_words)), " "
        )
        doc_offsets = passages["start"].to_numpy() - words.offsets[:-1]

        copied = pa.nulls(len(first), pa.list_(pa.int64()))
        if self.deciding:
            doc_ids = block.per_window(passages["doc_id"])
            seen_earlier = groups.spread(flags & _SEEN_EARLIER > 0)
            seen_earlier |= doc_ids > groups.spread(groups.reduce(np.minimum, doc_ids))
            begin, end = _find_run_bounds(
                block.starts[seen_earlier], rows, reach=self.length
            )
            spans = (
                np.stack([begin, end + self.length], axis=1)
                + doc_offsets[rows[begin], None]
            )
            span_offsets = np.append(np.searchsorted(begin, first), len(begin))
            copied = batches.to_list_array(spans.ravel(), 2 * span_offsets)
        return pa.table(
            {
                "doc_id": passages["doc_id"].take(rows[first]),
                "text_key": passages["text_key"].take(rows[first]),
                "start": first + doc_offsets[rows[first]],
                "text": pc.if_else(pa.array(n_words > 0), texts, None),
                "copied": copied,
            }
        )


def shared_runs(passages: DataFrame, level: WindowLevel, n_blocks: int) -> DataFrame:
    """Return the maximal runs of windows that each occur in another document, as ``RUN_SCHEMA``.

    ``passages`` has the first four columns of that schema. ``ROW_KEY`` identifies a document, and
    ``start`` is a word position in it. ``text`` is null if the run is too short for the next level;
    a screening level drops such runs. ``copied`` holds alternating start and end positions.
    """
    tasks = max(min(n_blocks, task_count(passages)), -(-n_blocks // _BLOCKS_PER_TASK))
    stages = plan_shuffle_stages(n_blocks)
    blocks = _group_round_robin(assign_blocks(passages, n_blocks), "block", tasks)
    requests = blocks.applyInArrow(
        lambda rows: level.ask(rows, stages[0]), _QUESTION_SCHEMA
    )
    cogrouped = blocks.cogroup(_answers(requests, level, stages, tasks))
    return cogrouped.applyInArrow(
        lambda rows, responses: level.survivors(rows, responses), RUN_SCHEMA
    )


def assign_blocks(passages: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each passage a ``block`` by document key, also distributing texts that share an id."""
    block = F.pmod(F.xxhash64(*ROW_KEY), F.lit(n_blocks)).cast("int").alias("block")
    return passages.select(block, *ROW_KEY, "start", "text")


def _answers(
    questions: DataFrame, level: WindowLevel, hops: Sequence[ShuffleStage], tasks: int
) -> GroupedData:
    """Return one response per request, grouped by requester."""
    stage, *remaining_stages = hops
    received = _group_round_robin(questions, "node", tasks)
    if remaining_stages:
        forwarded = received.applyInArrow(
            lambda rows: level.relay(rows, *hops[:2]), _QUESTION_SCHEMA
        )
        cogrouped = received.cogroup(
            _answers(forwarded, level, remaining_stages, tasks)
        )
        responses = cogrouped.applyInArrow(
            lambda rows, relayed: level.answer(rows, stage, relayed), _ANSWER_SCHEMA
        )
    else:
        responses = received.applyInArrow(
            lambda rows: level.answer(rows, stage), _ANSWER_SCHEMA
        )
    return _group_round_robin(responses, "node", tasks)


def _group_round_robin(rows: DataFrame, group_id_col: str, tasks: int) -> GroupedData:
    """Assign numbered groups to tasks round-robin, since hash partitioning would cause skew."""
    return rows.repartitionById(tasks, group_id_col).groupBy(group_id_col)
