"""Check that multi-stage shuffle lookups match a brute-force window count and scale linearly."""

from collections import Counter, defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from basketloom.llm import repeated_windows
from basketloom.llm.frames import row_key
from basketloom.llm.repeated_windows import (
    WindowLevel,
    plan_shuffle_stages,
    shared_runs,
)
from tests.helpers import create_df, plan_of, collect_rows
from tests.llm.texts import DOCS_SCHEMA, prose, words

WINDOW_LENGTH = 5
# One passage is shared by all texts, another by a pair of distant texts, and the rest is unique.
TEXTS = [
    f"{prose(n, 7)} {prose('all', 9)} {prose(-n - 100, 6)} {prose(f'pair {n % 20}', 8)}"
    for n in range(36)
]


def windows(text):
    return list(
        enumerate(zip(*(words(text)[offset:] for offset in range(WINDOW_LENGTH))))
    )


@pytest.mark.parametrize("deciding", [False, True])
def test_three_stage_shuffle_matches_brute_force(spark, monkeypatch, deciding):
    monkeypatch.setattr(repeated_windows, "MAX_FAN_OUT", 3)
    docs = create_df(spark, enumerate(TEXTS), DOCS_SCHEMA)
    passages = docs.select(*row_key(), F.lit(0).cast("long").alias("start"), "text")
    runs = shared_runs(
        passages,
        WindowLevel(WINDOW_LENGTH, WINDOW_LENGTH, not deciding, deciding),
        n_blocks=11,
    )
    assert plan_of(runs).count("FlatMapCoGroupsInArrow") == 3

    occurrences = [
        (n, start, window)
        for n, text in enumerate(TEXTS)
        for start, window in windows(text)
    ]
    ids_by_window = defaultdict(set)
    for n, _, window in occurrences:
        ids_by_window[window].add(n)
    shared, duplicate_positions = set(), set()
    for n, _, start, text, bounds in collect_rows(runs):
        shared |= {(n, start + offset, window) for offset, window in windows(text)}
        spans = zip(bounds[::2], bounds[1::2]) if deciding else ()
        duplicate_positions |= {
            (n, position) for span in spans for position in range(*span)
        }

    assert shared == {
        occurrence
        for occurrence in occurrences
        if len(ids_by_window[occurrence[2]]) > 1
    }
    duplicates = [
        (n, start)
        for n, start, window in occurrences
        if deciding and min(ids_by_window[window]) < n
    ]
    assert duplicate_positions == {
        (n, start + offset)
        for n, start in duplicates
        for offset in range(WINDOW_LENGTH)
    }


@pytest.mark.parametrize("n_blocks", [16, 64])
def test_stage_rows_and_groups_scale_linearly_with_blocks(spark, monkeypatch, n_blocks):
    monkeypatch.setattr(repeated_windows, "MAX_FAN_OUT", 4)
    texts = [f"{prose(n, 40)} {prose('all', 9)}" for n in range(5 * n_blocks)]
    docs = create_df(spark, enumerate(texts), DOCS_SCHEMA)
    passages = docs.select(*row_key(), F.lit(0).cast("long").alias("start"), "text")
    with patch.object(
        repeated_windows, "_answers", wraps=repeated_windows._answers
    ) as stage_spy:
        shared_runs(passages, WindowLevel(WINDOW_LENGTH, WINDOW_LENGTH), n_blocks)

    assert 4**stage_spy.call_count == n_blocks
    for call in stage_spy.call_args_list:
        requests = collect_rows(
            call.args[0].select("sender", "node", F.length("hashes") / 16)
        )
        senders, nodes = (Counter(row[column] for row in requests) for column in (0, 1))
        assert max(len(senders), len(nodes)) <= n_blocks
        assert max(*senders.values(), *nodes.values()) <= 4
        assert sum(n_hashes for *_, n_hashes in requests) <= 45 * len(texts)


def test_100_terabytes_require_three_shuffle_stages():
    assert [stage.n_buckets for stage in plan_shuffle_stages(25_000_000)] == [
        293,
        293**2,
        293**3,
    ]
    assert [stage.n_buckets for stage in plan_shuffle_stages(1)] == [1]
