import random
import re
import struct
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from basketloom.llm import queries
from basketloom.llm.double_array import DoubleArrayTrie
from basketloom.llm.inputs import read_table
from basketloom.llm.pieces import UnigramTokenizer, encode_documents
from basketloom.llm.vocabularies import get_vocabulary_path
from tests.helpers import assert_rows_equal, create_df, collect_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_clashing_columns_survive,
    prose,
    with_clashing_columns,
)

DETERMINISTIC_SETTINGS = settings(deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module")
def tokenizer():
    return UnigramTokenizer.from_model_file(get_vocabulary_path(queries.PIECE_MODEL))


def build_unigram_model(scores):
    """Build a SentencePiece model protobuf that uses byte fallback and preserves whitespace."""

    def encode_field(field, content):
        return bytes([field << 3 | 2, len(content)]) + content

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal, unknown, byte = 1, 2, 6
    pieces = [
        encode_piece("<unk>", 0, unknown),
        *(encode_piece(f"<0x{n:02X}>", 0, byte) for n in range(256)),
    ]
    pieces += [encode_piece(text, score, normal) for text, score in scores.items()]
    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    keep_extra_spaces = encode_field(3, b"\x20\x00")
    return b"".join([*pieces, unigram_with_byte_fallback, keep_extra_spaces])


@DETERMINISTIC_SETTINGS
@given(
    st.sets(st.text("ab\x00é", min_size=1, max_size=3)), st.text("ab\x00é", max_size=12)
)
def test_trie_finds_every_key_at_every_position(keys, text):
    key_ids = {key.encode(): n for n, key in enumerate(keys)}
    data = text.encode()
    starts = np.arange(len(data), dtype=np.int32)
    matches = DoubleArrayTrie(key_ids).matches(
        np.frombuffer(data, np.uint8), starts, np.full_like(starts, len(data))
    )
    assert sorted(matches.T.tolist()) == sorted(
        [start, start + len(key), n]
        for key, n in key_ids.items()
        for start in range(len(data))
        if data.startswith(key, start)
    )


@pytest.mark.parametrize("array_steps", [0, 2, 512])
def test_token_ids_match_sentencepiece(tmp_path, monkeypatch, array_steps):
    monkeypatch.setattr("basketloom.llm.pieces._ARRAY_STEPS", array_steps)
    rng = random.Random(0)
    pieces = {"▁", "▁▁", "a", "b"} | {
        rng.choice(["", "▁"]) + "".join(rng.choices("abcé", k=rng.randint(2, 4)))
        for _ in range(90)
    }
    # Multiples of 0.25 sum exactly, so ties do not depend on floating-point precision.
    scores = {piece: -rng.randint(4, 30) / 4 for piece in sorted(pieces)}
    path = tmp_path / "unigram.model"
    path.write_bytes(build_unigram_model(scores))
    texts = [
        "".join(rng.choices("aabbcé  \n語", k=rng.randint(0, 40))) for _ in range(500)
    ]

    actual = UnigramTokenizer.from_model_file(path).encode_batch(pa.array(texts))
    assert actual.to_pylist() == SentencePieceProcessor(model_file=str(path)).encode(
        texts
    )


def test_prefers_highest_scoring_path_over_longest_match():
    pieces = {
        0: ("▁", -1.0),
        1: ("▁ab", -2.0),
        2: ("c", -9.0),
        3: ("▁a", -2.0),
        4: ("bc", -2.0),
    }
    encoded = UnigramTokenizer(pieces, range(10, 266)).encode_batch(
        pa.array(["abc", "x"])
    )
    assert encoded.to_pylist() == [[3, 4], [0, 10 + ord("x")]]


@DETERMINISTIC_SETTINGS
@given(st.lists(st.none() | st.text() | st.text(" ▁\na<s>")))
def test_encode_decode_round_trip(tokenizer, texts):
    encoded = tokenizer.encode_batch(pa.array(texts, pa.string()))
    assert tokenizer.decode_batch(encoded).to_pylist() == texts


def test_encode_documents_handles_edge_cases(spark, tokenizer):
    rows = [(1, None), (2, ""), (None, "the"), (None, "the")]
    rows += [(3, prose(0, 90_000)), (4, "a" * 9_000)]
    docs = with_clashing_columns(
        spark, [(*row, "old") for row in rows], f"{DOCS_SCHEMA}, n_tokens string"
    )
    encoded = encode_documents(docs, tokenizer).toArrow()

    assert encoded["token_ids"].to_pylist()[:2] == [None, []]
    assert encoded["n_tokens"].to_pylist()[:4] == [0, 0, 1, 1]
    assert encoded["round_trip"].to_pylist() == [True] * len(rows)
    assert_clashing_columns_survive(encoded)
    assert_rows_equal(
        encode_documents(create_df(spark, [], DOCS_SCHEMA), tokenizer), []
    )


def test_decode_handles_special_ids_invalid_ids_and_partial_utf8(spark, tokenizer):
    ((token_id,),) = tokenizer.encode_batch(pa.array(["the"])).to_pylist()
    rows = [([1, token_id, None, -4, 10**6, 2],), ([int(tokenizer.byte_ids[0xC3])],)]
    decoded = create_df(spark, rows, "ids array<int>").select(
        tokenizer.decode(F.col("ids"))
    )
    assert_rows_equal(decoded, [("the",), ("\ufffd",)])


def test_piece_encoding_query_on_sample_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    encoded = queries.piece_encoding(spark, data_dir).join(docs, "doc_id")
    totals = encoded.agg(
        F.count_if("round_trip"), F.sum("n_chars") / F.sum("n_tokens")
    ).first()
    assert totals[0] == docs.count() and totals[1] > 2


def test_piece_encoding_query_matches_reference_viterbi(spark, data_dir, tokenizer):
    model = SentencePieceProcessor(
        model_file=str(get_vocabulary_path(queries.PIECE_MODEL))
    )
    special_checks = (model.is_byte, model.is_control, model.is_unknown)
    normal_ids = (
        n for n in range(len(model)) if not any(check(n) for check in special_checks)
    )
    piece_ids = {model.id_to_piece(n).replace("▁", " "): n for n in normal_ids}

    def get_score_and_ids(segment):
        if segment in piece_ids:
            return tokenizer.scores[piece_ids[segment]], [piece_ids[segment]]
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in segment.encode()]
        return tokenizer.scores.min(), byte_ids

    @cache
    def viterbi_encode(word):
        paths = [(0.0, [])]
        for end in range(1, len(word) + 1):
            starts = (n for n in range(end) if word[n:end] in piece_ids or n == end - 1)
            steps = ((paths[n], get_score_and_ids(word[n:end])) for n in starts)
            candidates = [
                (path[0] + step[0], path[1] + step[1]) for path, step in steps
            ]
            paths.append(max(candidates, key=lambda candidate: candidate[0]))
        return paths[-1][1]

    expected = [
        (
            doc_id,
            [
                n
                for word in re.findall(" +[^ ]*", f" {text}")
                for n in viterbi_encode(word)
            ],
        )
        for doc_id, text, *_ in collect_rows(read_table(spark, data_dir, "documents"))
    ]
    assert_rows_equal(
        queries.piece_encoding(spark, data_dir).select("doc_id", "token_ids"), expected
    )
