"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

A text is segmented into the pieces with the highest total log score. A double-array trie finds the
pieces that match at each character, and the Viterbi algorithm picks the best path through them.
"""

from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from basketloom.llm import batches
from basketloom.llm.double_array import DoubleArrayTrie
from basketloom.llm.frames import pack, unpack

SPACE_MARKER = "▁"
# A character encoded by byte fallback scores this much less than the lowest-scoring piece.
FALLBACK_PENALTY = 10.0

_FALLBACK = -1
# The lattice uses about 100 times the memory of its text, so it is built in chunks.
_LATTICE_BYTES = 256 * 1024
_IDS_PER_BATCH = 1 << 20
# Few sublattices are longer than this, so a plain loop finishes them faster than vectorized steps.
_ARRAY_STEPS = 512


class UnigramTokenizer:
    """A unigram tokenizer with byte fallback that encodes and decodes Spark columns.

    Texts are not normalized, so the round trip is lossless. Spaces are represented by
    ``SPACE_MARKER``, and one is prepended to the text. Out-of-vocabulary characters and literal
    occurrences of the marker are encoded as the ids of their UTF-8 bytes.
    """

    def __init__(
        self, pieces: Mapping[int, tuple[str, float]], byte_ids: Sequence[int]
    ) -> None:
        """``pieces`` maps an id to its text and log score; ``byte_ids[b]`` is the id of byte b."""
        if len(byte_ids) != 256:
            raise ValueError("the vocabulary needs an id for each of the 256 bytes")
        id_to_bytes = {
            n: text.replace(SPACE_MARKER, " ").encode()
            for n, (text, _) in pieces.items()
        }
        if any(b" " in piece.lstrip(b" ") for piece in id_to_bytes.values()):
            raise ValueError("pieces may have the space marker only at their start")
        vocab_size = max([*pieces, *byte_ids]) + 1
        self.trie = DoubleArrayTrie({piece: n for n, piece in id_to_bytes.items()})
        self.byte_ids = np.array(byte_ids, np.int32)
        min_score = min((score for _, score in pieces.values()), default=0.0)
        # The extra trailing entries hold the ``_FALLBACK`` score and the bytes for unknown ids.
        self.scores = np.full(vocab_size + 1, min_score - FALLBACK_PENALTY)
        self.scores[list(pieces)] = [score for _, score in pieces.values()]
        id_to_bytes |= {n: bytes([byte]) for byte, n in enumerate(byte_ids)}
        self.spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(vocab_size + 1)], pa.binary()
        )

    @classmethod
    def from_model_file(cls, path: str | Path) -> "UnigramTokenizer":
        """Load a SentencePiece model that has byte fallback.

        A unigram model's log scores are used unchanged. A BPE model stores integer merge ranks
        instead, so its pieces are assigned log probabilities from their order using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            n
            for n in range(len(model))
            if not any(check(n) for check in special_checks)
        ]
        scores = np.array([model.get_score(n) for n in ids])
        if (scores == np.round(scores)).all():
            weights = 1 / np.arange(1, len(ids) + 1)
            # Round to single precision, as in a model file, so that sums and ties are exact.
            scores = np.log(weights / weights.sum()).astype(np.float32).tolist()
        pieces = dict(zip(ids, zip(map(model.id_to_piece, ids), scores)))
        return cls(pieces, [n for n in range(len(model)) if model.is_byte(n)])

    def encode(self, text: Column) -> Column:
        """Encode a text column as token ids. Null stays null; empty text gives an empty array.

        Ties between paths are broken in favor of the longest last piece.
        """

        def encode_texts(texts: pa.Array) -> pa.Array:
            return batches.apply_in_slices(self.encode_batch, texts)

        return F.arrow_udf(encode_texts, "array<int>")(text)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text. Null stays null; control, unknown and null ids are skipped.

        Bytes that are not valid UTF-8 become U+FFFD.
        """

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            chunks = batches.slice_by_size(
                pc.list_value_length(id_lists), _IDS_PER_BATCH
            )
            return pa.concat_arrays(
                [self.decode_batch(id_lists[chunk]) for chunk in chunks]
            )

        return F.arrow_udf(decode_ids, "string")(ids)

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow array as in ``encode``, processing each distinct segment once."""
        texts = texts.cast(pa.string())
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        segments = batches.split_segments(prefixed)
        chunks = batches.slice_by_size(
            pc.binary_length(segments.vocabulary), _LATTICE_BYTES
        )
        encoded = pa.concat_arrays(
            [self._encode_each(segments.vocabulary[chunk]) for chunk in chunks]
        )
        ids, offsets = segments.expand(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids, mask=texts.is_null()
        )

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Decode an Arrow array as in ``decode``."""
        unknown_id = len(self.spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self.spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        joined = pc.binary_join(
            batches.to_list_array(token_bytes, batches.lengths_to_offsets(lengths)), b""
        )
        texts = [
            raw.removeprefix(b" ").decode(errors="replace")
            for raw in joined.to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=batches.to_numpy_mask(id_lists.is_null())
        )

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        data, offsets = batches.get_bytes_and_offsets(segments)
        lattice = self._lattice(data, offsets)
        starts, ends, pieces = lattice[
            :, _best_path(*lattice[:2], self.scores[lattice[2]])
        ]
        n_ids = np.where(pieces == _FALLBACK, ends - starts, 1)
        ids = np.repeat(pieces, n_ids)
        positions = batches.concat_ranges(starts, n_ids)
        ids = np.where(ids == _FALLBACK, self.byte_ids[data[positions]], ids)
        return batches.to_list_array(ids, np.searchsorted(positions, offsets))

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start, end and id of each matching piece and unknown-character fallback."""
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data)).astype(
            np.int32
        )
        starts = char_offsets[:-1]
        char_ends = np.zeros(len(data), np.int32)
        char_ends[starts] = char_offsets[1:]
        segment_ends = np.repeat(offsets[1:], np.diff(offsets))[starts]
        matches = self.trie.matches(data, starts, segment_ends)
        is_piece = np.zeros(len(data), bool)
        is_piece[matches[0, char_ends[matches[0]] == matches[1]]] = True
        oov_starts = starts[~is_piece[starts]]
        fallbacks = np.stack(
            [oov_starts, char_ends[oov_starts], np.full_like(oov_starts, _FALLBACK)]
        )
        return np.concatenate([matches, fallbacks], axis=1)


def _best_path(starts: np.ndarray, ends: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the edge indices of the Viterbi path through a lattice, in order.

    Every path passes through the cut points, the positions that no edge spans. They split the
    lattice into independent sublattices, and each search step advances all of them by one byte.
    """
    positions = np.arange(ends.max(initial=0) + 1, dtype=np.int32)
    max_ends = np.zeros_like(positions)
    np.maximum.at(max_ends, starts + 1, ends)
    is_cut = np.maximum.accumulate(max_ends) <= positions
    depths = ends - np.maximum.accumulate(positions * is_cut)[starts]

    best_scores = np.full(len(positions), -np.inf)
    backpointers = positions.copy()
    *edges_by_depth, deep_edges = _group_edges_by_depth(depths)
    for edges in edges_by_depth:
        start, end = starts[edges], ends[edges]
        totals = np.where(is_cut[start], 0.0, best_scores[start]) + scores[edges]
        np.maximum.at(best_scores, end, totals)
        is_best = totals == best_scores[end]
        np.minimum.at(backpointers, end[is_best], start[is_best])
    if len(deep_edges):
        deep_edges = deep_edges[np.lexsort([starts[deep_edges], ends[deep_edges]])]
        totals = best_scores.tolist()
        pointers = backpointers.tolist()
        cut_flags = is_cut.tolist()
        for start, end, score in zip(
            *(column[deep_edges].tolist() for column in (starts, ends, scores))
        ):
            if (total := score if cut_flags[start] else totals[start] + score) > totals[
                end
            ]:
                totals[end], pointers[end] = total, start
        backpointers = np.array(pointers)

    on_path = is_cut.copy()
    frontier = positions[is_cut]
    while len(frontier):
        frontier = backpointers[frontier]
        frontier = frontier[~is_cut[frontier]]
        on_path[frontier] = True
    path_edges = np.flatnonzero(on_path[ends] & (backpointers[ends] == starts))
    return path_edges[np.argsort(starts[path_edges])]


def _group_edges_by_depth(depths: np.ndarray) -> list[np.ndarray]:
    """Group edge indices by ascending depth, with those beyond ``_ARRAY_STEPS`` in a last group."""
    capped_depths = np.minimum(depths, _ARRAY_STEPS + 1).astype(np.uint16)
    sizes = np.bincount(capped_depths)[: _ARRAY_STEPS + 1]
    return np.split(
        np.argsort(capped_depths, kind="stable"), np.cumsum(sizes[sizes > 0])
    )


def encode_documents(docs: DataFrame, tokenizer: UnigramTokenizer) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to ``text``).

    Existing columns with those names are replaced. Each row is encoded in full and independently,
    so document ids, nulls in other columns and duplicate rows have no effect. Null text gives null
    ids and 0 tokens, empty text gives an empty array, and empty input gives an empty DataFrame.
    """

    def encode_and_check(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode_batch(texts)
        round_trip = pc.equal(tokenizer.decode_batch(ids), texts).fill_null(True)
        return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

    # Use one UDF for both steps, since Spark would encode again for ``decode(encode(text))``.
    def encode_in_slices(texts: pa.Array) -> pa.Array:
        return batches.apply_in_slices(encode_and_check, texts)

    pieces = F.arrow_udf(encode_in_slices, "ids array<int>, round_trip boolean")("text")
    return unpack(
        pack(docs, pieces.alias("pieces")),
        token_ids=F.col("pieces.ids"),
        n_tokens=F.zeroifnull(F.array_size("pieces.ids")).cast("long"),
        round_trip=F.col("pieces.round_trip"),
    )
