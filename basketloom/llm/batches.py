"""Vectorised helpers for processing the texts in an Arrow batch.

Texts are split into words or segments and dictionary-encoded, so that expensive operations run
once per distinct word and the results are then mapped back to each occurrence.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate bytes of text that a task expands into arrays at a time. A text is never split.
SLICE_BYTES = 4 * 1024 * 1024

_SPACE = ord(" ")
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class DictionaryEncodedRows(NamedTuple):
    """Rows of strings. Row ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of each position in ``codes``."""
        lengths = np.diff(self.offsets)
        return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one integer per position, within each row."""
        return np.diff(lengths_to_offsets(values)[self.offsets])

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start of every window of ``length`` strings that fits within a row."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - length + 1, 0)
        )

    def expand(
        self, parts: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each string with its slice of ``parts``. Return the parts and row offsets."""
        lengths = np.diff(offsets)[self.codes]
        return (
            parts[concat_ranges(offsets[self.codes], lengths)],
            lengths_to_offsets(lengths)[self.offsets],
        )


def split_words(texts: pa.Array) -> DictionaryEncodedRows:
    """Split texts on ASCII whitespace. A null text produces no words."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return _dictionary_encode(word_lists.flatten(), lengths_to_offsets(lengths))


def split_segments(texts: pa.Array) -> DictionaryEncodedRows:
    """Split texts losslessly before each run of spaces adjacent to a visible ASCII character.

    Subword tokenizers start a new token there, so each segment can be encoded independently.
    """
    data, text_offsets = get_bytes_and_offsets(texts)
    is_space = data == _SPACE
    is_visible = (data > _SPACE) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (
        is_space[1:-1] & ~is_space[:-2] & (is_visible[:-2] | is_visible[2:])
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        from_bytes(data, boundaries, pa.string()),
        np.searchsorted(boundaries, text_offsets),
    )


def _dictionary_encode(strings: pa.Array, offsets: np.ndarray) -> DictionaryEncodedRows:
    encoded = strings.dictionary_encode()
    return DictionaryEncodedRows(
        encoded.dictionary, encoded.indices.to_numpy(), offsets
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from a data buffer and byte offsets."""
    buffers = [offsets.astype(np.int32), np.ascontiguousarray(data)]
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_numpy_mask(booleans: pa.Array) -> np.ndarray:
    """Convert an Arrow boolean array to a NumPy mask."""
    return booleans.to_numpy(zero_copy_only=False)


def slice_by_size(sizes: pa.Array, target_size: int) -> Iterator[slice]:
    """Return one or more row slices, each with a total size of about ``target_size``."""
    ends = np.cumsum(sizes.fill_null(0).to_numpy())
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(ends // target_size)) + 1).tolist(),
        len(sizes),
    ]
    return map(slice, boundaries, boundaries[1:])


def slice_by_text_bytes(texts: pa.Array) -> Iterator[slice]:
    """Return row slices that each contain about ``SLICE_BYTES`` of text."""
    return slice_by_size(pc.binary_length(texts), SLICE_BYTES)


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``slice_by_text_bytes`` to its ``text`` column."""
    return (
        batch[rows] for batch in batches for rows in slice_by_text_bytes(batch["text"])
    )


def apply_in_slices(
    func: Callable[..., pa.Array], texts: pa.Array, *other_columns: pa.Array
) -> pa.Array:
    """Apply ``func``, which returns one result per row, slice by slice to limit memory use."""
    columns = (texts, *other_columns)
    return pa.concat_arrays(
        [
            func(*(column[rows] for column in columns))
            for rows in slice_by_text_bytes(texts)
        ]
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 128-bit hashes of the strings as a ``(2, n)`` array of 64-bit halves."""
    digests = b"".join(
        map(xxhash.xxh3_128_digest, strings.cast(pa.binary()).to_numpy(False))
    )
    return np.ascontiguousarray(np.frombuffer(digests, np.uint64).reshape(-1, 2).T)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one 64-bit hash."""
    hashes = first * _HASH_MULTIPLIERS[0] + second
    hashes ^= hashes >> np.uint64(32)
    hashes *= _HASH_MULTIPLIERS[1]
    return hashes


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` hashes by combining pairs of shorter windows."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_length += step
    return hashes
