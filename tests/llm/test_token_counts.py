import random
from base64 import b64decode

import pytest
import tiktoken

from basketloom.llm.token_counts import (
    SPLIT_PATTERN,
    TokenRollup,
    count_tokens,
    compute_signed_deltas,
)
from basketloom.llm.vocabularies import TOKENIZER_DIR_ENV_VAR, get_vocabulary_path
from basketloom.sources.folders import Location
from tests.helpers import assert_rows_equal, create_df, stopping_at
from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_clashing_columns_survive,
    prose,
    with_clashing_columns,
)

COUNTS_SCHEMA = (
    "source string, lang string, tokenizer string, n_bytes long, n_tokens long"
)


@pytest.fixture(scope="module")
def rank_files():
    names = {"v1": "byte_bpe_50k.tiktoken", "v2": "byte_bpe_multi_50k.tiktoken"}
    return {version: get_vocabulary_path(name) for version, name in names.items()}


def test_token_counts_match_tiktoken_on_full_texts(spark, rank_files):
    rng = random.Random(0)
    parts = [
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "it",
        "'s",
        "42",
        "é",
        "語",
        "!",
        "<|endoftext|>",
    ]
    random_texts = ["".join(rng.choices(parts, k=25)) for _ in range(300)]
    whitespace_runs = [
        "".join(rng.choices(" \n\t\xa0\u3000", k=n))
        for n in (999, 1_000, 1_001, 30_000)
    ]
    random_texts += [
        f"{a}{run}{b}"
        for run in whitespace_runs
        for a in ("", "é")
        for b in ("", "b", " b", "\x1c")
    ]
    rows = [
        *enumerate([None, "", prose(0, 80_000), *random_texts]),
        (None, "twice"),
        (None, "twice"),
    ]
    expected = []
    for version, path in rank_files.items():
        lines = map(bytes.split, path.read_bytes().splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        bpe = tiktoken.Encoding(
            "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        texts = [(doc_id, text or "") for doc_id, text in rows]
        expected += [
            (n, version, len(t.encode()), len(bpe.encode_ordinary(t))) for n, t in texts
        ]

    token_counts = count_tokens(
        with_clashing_columns(spark, rows, DOCS_SCHEMA), rank_files
    ).toArrow()
    assert_rows_equal(
        token_counts.select(["doc_id", "tokenizer", "n_bytes", "n_tokens"]), expected
    )
    assert_clashing_columns_survive(token_counts)
    assert_rows_equal(count_tokens(create_df(spark, [], DOCS_SCHEMA), rank_files), [])


def test_million_character_whitespace_run_is_counted_exactly(spark, rank_files):
    rows = [(1, f"a{' ' * 1_100_001}b"), (2, f"a{chr(10) * 1_100_001}b")]
    token_counts = count_tokens(
        create_df(spark, rows, DOCS_SCHEMA), {"v1": rank_files["v1"]}
    )
    # This vocabulary has tokens for " b" and two newlines, but no longer runs of spaces or newlines.
    assert_rows_equal(
        token_counts.select("doc_id", "n_tokens"), [(1, 1_100_002), (2, 550_003)]
    )


@pytest.mark.parametrize("order", ["abcdab", "dcbac"])
def test_batch_commits_are_idempotent_and_order_independent(spark, tmp_path, order):
    def make_counts(*rows):
        return create_df(spark, rows, COUNTS_SCHEMA)

    web = ("web", "en", "v1", 40, 10)
    book = ("book", "en", "v1", 9, 3)
    unknown = (None, None, "v1", 0, 0)
    revised = ("web", "de", "v1", 50, 13)
    batches = {
        "a": compute_signed_deltas(inserted=make_counts(web, web, book, unknown)),
        "b": compute_signed_deltas(revised=(make_counts(web), make_counts(revised))),
        "c": compute_signed_deltas(
            deleted=make_counts(book), inserted=make_counts(("web", "en", "v2", 40, 8))
        ),
        "d": compute_signed_deltas(inserted=make_counts()),
    }
    applied = [
        TokenRollup(spark, str(tmp_path)).commit(name, batches[name]) for name in order
    ]

    assert applied == [True] * 4 + [False] * (len(order) - 4)
    assert_rows_equal(
        TokenRollup(spark, str(tmp_path)).totals(),
        [
            ("web", "en", "v1", 1, 40, 10),
            ("web", "de", "v1", 1, 50, 13),
            ("web", "en", "v2", 1, 40, 8),
            (None, None, "v1", 1, 0, 0),
        ],
    )


def test_interrupted_commit_has_no_effect_and_can_be_retried(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    deltas = compute_signed_deltas(
        inserted=create_df(spark, [("web", "en", "v1", 4, 1)], COUNTS_SCHEMA)
    )
    with stopping_at(Location, "publish_json"):
        rollup.commit("first", deltas)
    assert_rows_equal(rollup.totals(), [])

    assert rollup.commit("first", deltas)
    assert_rows_equal(rollup.totals(), [("web", "en", "v1", 1, 4, 1)])


def test_missing_tokenizer_dir_error_names_env_var(monkeypatch):
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(ValueError, match=TOKENIZER_DIR_ENV_VAR):
        get_vocabulary_path("any.model")
