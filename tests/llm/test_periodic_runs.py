import random
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketloom.llm import batches
from basketloom.llm.periodic_runs import (
    RUNS_TYPE,
    collapse_runs,
    find_runs,
    most_repeated_run,
)
from basketloom.llm.run_tiles import RunRule, z_function
from tests.helpers import assert_rows_equal, create_df, collect_rows
from tests.llm.plain_runs import reference_periodic_runs, remove_repeats
from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_clashing_columns_survive,
    prose,
    with_clashing_columns,
    words,
)


def generate_nested_repeats(rng, depth=3):
    """Generate nested repeats over a small vocabulary, interrupted by random words."""
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 4))
    pattern = generate_nested_repeats(rng, depth - 1) + rng.choices(
        "abcd", k=rng.randint(0, 2)
    )
    repeated = (pattern * 9)[: rng.randint(len(pattern), 7 * len(pattern))]
    return (
        rng.choices("abc", k=rng.randint(0, 5))
        + repeated
        + generate_nested_repeats(rng, depth - 1)
    )


def fibonacci_words(length):
    shorter, longer = ["a"], ["a", "b"]
    while len(longer) < length:
        shorter, longer = longer, longer + shorter
    return longer[:length]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 1), min_size=1, max_size=40))
def test_z_function_matches_brute_force(values):
    expected = [len(commonprefix([values, values[n:]])) for n in range(len(values))]
    assert z_function(values, len(values)) == expected


@pytest.mark.parametrize(
    ("min_words", "min_repeats"), [(24, 3), (2, 2), (7, 2), (50, 4)]
)
def test_find_runs_matches_brute_force(spark, min_words, min_repeats):
    rng = random.Random(min_words)
    texts = [generate_nested_repeats(rng) for _ in range(120)] + [
        fibonacci_words(1_500)
    ]
    docs = create_df(spark, enumerate(map(" ".join, texts)), DOCS_SCHEMA)
    actual = find_runs(docs, RunRule(min_words, min_repeats)).drop("text_key")
    runs = [reference_periodic_runs(text, min_words, min_repeats) for text in texts]
    assert sum(map(len, runs)) > 200
    assert_rows_equal(
        actual, [(n, *run) for n, doc_runs in enumerate(runs) for run in doc_runs]
    )


def test_minimum_run_length_is_enforced_at_every_offset(spark):
    texts, expected = [], []
    for period in (1, 2, 7, 8, 9, 15, 16, 31, 32):
        min_length = max(24, 3 * period)
        for start in range(2 * period + 25):
            for length in (min_length, min_length - 1):
                run_words = [f"loop{n % period}" for n in range(length)]
                expected += [(len(texts), start, length, period)] * (
                    length == min_length
                )
                texts.append(
                    " ".join(
                        [*map(str, range(start)), *run_words, *["end"] * (start % 2)]
                    )
                )
    assert_rows_equal(
        find_runs(create_df(spark, enumerate(texts), DOCS_SCHEMA)).drop("text_key"),
        expected,
    )


@pytest.mark.parametrize("period", [1, 4, 100])
def test_long_run_is_tiled_only_at_its_smallest_period(period):
    text = " ".join(f"word{n % period}" for n in range(100_000))
    nonempty_tiles = [
        t for t in RunRule().tiles(batches.split_words(pa.array([text]))) if len(t.rows)
    ]
    assert [tiles.octave for tiles in nonempty_tiles] == [1 << period.bit_length() - 1]


def test_collapse_runs_handles_edge_cases(spark, either_join):
    repeated_phrase = "la  di\nda " * 10
    page = prose("page", 5_000)
    rows = [
        (1, f"Intro: {repeated_phrase}the end "),
        (1, f"Intro: {repeated_phrase}the end "),
        (1, "no " * 30),
        (None, "no " * 24),
        (None, "no " * 23),
        (2, "no No " * 11 + "no\xa0No no No"),
        (3, f"start {page} {page} {page} stop"),
        (4, None),
        (5, ""),
        (6, " \n "),
    ]
    indexed_rows = [(*row, n, "old") for n, row in enumerate(rows)]
    docs = with_clashing_columns(
        spark, indexed_rows, f"{DOCS_SCHEMA}, n int, runs string"
    )
    result = collapse_runs(docs).toArrow().sort_by("n")

    assert_clashing_columns_survive(result)
    for (_, text), actual in zip(rows, result.to_pylist(), strict=True):
        runs = reference_periodic_runs(words(text))
        assert [
            (run["start"], run["length"], run["period"]) for run in actual["runs"]
        ] == runs
        assert words(actual["text"]) == remove_repeats(words(text), runs)
        assert actual["n_removed"] == len(words(text)) - len(words(actual["text"]))
        assert runs or actual["text"] == text
    assert result["text"][0].as_py() == "Intro: la  di\nda the end"


def test_repeated_word_yields_one_fragment_per_first_octave_tile():
    rule = RunRule()
    encoded = batches.split_words(pa.array(["no " * 23_000]))
    fragments = [
        fragment
        for tiles in rule.tiles(encoded)
        for boundary, start, size in zip(tiles.boundaries, tiles.starts, tiles.lengths)
        for fragment in rule.fragments(
            encoded.codes[start:][:size].tolist(), tiles.octave, boundary
        )
    ]
    assert [period for period, _, _ in fragments] == [1] * 1_000


def test_non_repetitive_text_yields_no_tiles():
    encoded = batches.split_words(pa.array([prose(n, 3_000) for n in range(5)]))
    assert sum(len(tiles.rows) for tiles in RunRule().tiles(encoded)) == 0


def test_most_repeated_run_returns_first_run_with_exact_max_exponent(spark):
    near_tie = [(0, 300_001, 100_000), (5, 299_998, 99_999)]
    rows = [([],), ([(0, 24, 8), (1, 28, 7), (2, 24, 6)],), (near_tie,)]
    actual = create_df(spark, rows, f"runs {RUNS_TYPE}").select(
        most_repeated_run(F.col("runs"))["start"]
    )
    assert collect_rows(actual) == [(None,), (1,), (5,)]


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(collapse_runs(create_df(spark, [], DOCS_SCHEMA)), [])


def test_run_rule_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="min_repeats"):
        RunRule(min_repeats=1)
