import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from basketloom.llm import batches
from tests.llm.texts import words

TEXTS = st.lists(
    st.none() | st.text("ab é\t\n\x0b\x1c\xa0\x00語", max_size=12), max_size=6
)


def decode_rows(encoded):
    tokens = encoded.vocabulary.take(encoded.codes).to_pylist()
    return [
        tokens[start:end] for start, end in zip(encoded.offsets, encoded.offsets[1:])
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_split_words_splits_on_ascii_whitespace_only(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert decode_rows(batches.split_words(sliced)) == [words(text) for text in texts]


@settings(deadline=None, derandomize=True, database=None)
@given(TEXTS)
def test_split_segments_is_lossless(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    joined = ["".join(row) for row in decode_rows(batches.split_segments(sliced))]
    assert joined == [text or "" for text in texts]


def test_slices_cover_every_row_once():
    slices = list(batches.slice_by_size(pa.array([3, None, 9, 1, 1, 30, 2]), 5))
    assert len(slices) > 2
    assert [row for row_slice in slices for row in range(7)[row_slice]] == list(
        range(7)
    )


def test_window_hashes_are_equal_iff_windows_are_equal():
    rng = np.random.default_rng(0)
    codes = rng.integers(0, 2, 5_000)
    token_hashes = batches.hash_strings(pa.array(["a", "b"]))[0][codes]
    for length in (1, 4, 13):
        windows = [tuple(codes[n : n + length]) for n in range(len(codes) - length + 1)]
        hashes = batches.hash_windows(token_hashes, length).tolist()
        assert (
            len(set(windows))
            == len(set(hashes))
            == len(set(zip(windows, hashes, strict=True)))
        )
