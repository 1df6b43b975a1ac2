import hashlib
import random
from collections import defaultdict
from itertools import islice
from unittest.mock import patch

import numpy as np

from basketloom.llm import queries, repeated_windows, substrings
from basketloom.llm.inputs import read_table
from basketloom.llm.substrings import remove_repeated_passages, window_lengths
from tests.helpers import assert_rows_equal, create_df, collect_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_clashing_columns_survive,
    prose,
    with_clashing_columns,
    words,
)


def holders(rows, length):
    """Map each window to the ids of the documents that contain it."""
    ids_by_window = defaultdict(set)
    for doc_id, text in rows:
        if doc_id is not None:
            for window in zip(*(words(text)[offset:] for offset in range(length))):
                ids_by_window[window].add(doc_id)
    return ids_by_window


def reference_cut_positions(rows, length):
    ids_by_window = holders(rows, length)
    for doc_id, text in rows:
        windows = zip(*(words(text)[offset:] for offset in range(length)))
        starts = [
            n
            for n, w in enumerate(windows)
            if doc_id is not None and min(ids_by_window[w]) < doc_id
        ]
        yield sorted({start + offset for start in starts for offset in range(length)})


def get_remaining_words(text, cut_positions):
    removed = set(cut_positions)
    return [word for n, word in enumerate(words(text)) if n not in removed]


def make_edge_case_documents():
    rng = random.Random(0)
    passage = prose("shared", 30)
    thirteen_words = prose("thirteen", 13)
    twelve_words = prose("twelve", 12)
    random_docs = [(100 + n, " ".join(rng.choices("ab", k=60))) for n in range(20)]
    return [
        (7, f"{prose(1, 5)} {passage}\n\n{prose(2, 5)} {thirteen_words}"),
        (
            -3,
            f"  {passage.replace(' ', chr(9) + chr(10))} {twelve_words} x {thirteen_words}  ",
        ),
        (9, passage),
        (9, passage),
        (9, f"{prose(3, 20)} {twelve_words} y"),
        (10, passage.upper()),
        (11, passage.replace(" ", "\xa0")),
        (12, f"{prose(4, 15)} {prose(4, 15)}"),
        (13, f"{prose(5, 60_000)} {passage} end"),
        (None, f"{passage} {prose(6, 20)}"),
        (14, prose(6, 20)),
        (15, None),
        (16, ""),
        (17, " \n "),
        *random_docs,
    ]


def test_edge_cases_across_blocks_match_brute_force(spark):
    rows = make_edge_case_documents()
    indexed_rows = [(*row, n) for n, row in enumerate(rows)]
    docs = with_clashing_columns(spark, indexed_rows, f"{DOCS_SCHEMA}, n int")
    result = remove_repeated_passages(docs, block_bytes=1_500).toArrow().sort_by("n")
    assert_clashing_columns_survive(result)

    longest_repeats = {
        doc_id: length
        for length in (13, 26, 52)
        for ids in holders(rows, length).values()
        for doc_id in ids
        if len(ids) > 1
    }
    for (doc_id, text), cut_positions, actual in zip(
        rows, reference_cut_positions(rows, 13), result.to_pylist(), strict=True
    ):
        assert [
            n for s in actual["removed_spans"] for n in range(s["start"], s["end"])
        ] == cut_positions
        assert actual["n_removed"] == len(cut_positions)
        assert words(actual["text"]) == get_remaining_words(text, cut_positions)
        assert cut_positions or actual["text"] == text
        assert doc_id == 9 or actual["longest_repeat"] == longest_repeats.get(doc_id, 0)
    assert result["text"][0].as_py() == f"{prose(1, 5)} {prose(2, 5)}"


def test_hot_keys_and_duplicate_rows_do_not_skew_blocks(spark, either_join):
    passage = prose("shared", 15)
    unique_text = prose("own", 30)
    hot_key_rows = [(5, f"{prose(n, 20)} {passage}") for n in range(200)]
    rows = [(1, passage), *hot_key_rows, *[(7, f"{passage} {unique_text}")] * 200]
    with patch.object(
        substrings, "shared_runs", wraps=substrings.shared_runs
    ) as shared_runs_spy:
        result = remove_repeated_passages(
            create_df(spark, rows, DOCS_SCHEMA), block_bytes=2_000
        )

    trimmed_rows = [(5, prose(n, 20), 15, 13) for n in range(200)] + [
        (7, unique_text, 15, 13)
    ] * 200
    columns = ["doc_id", "text", "n_removed", "longest_repeat"]
    assert_rows_equal(result.select(*columns), [(1, passage, 0, 13), *trimmed_rows])
    first_call = shared_runs_spy.call_args_list[0]
    blocks = repeated_windows.assign_blocks(first_call.args[0], **first_call.kwargs)
    assert max(n for _, n in collect_rows(blocks.groupBy("block").count())) < 30


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(remove_repeated_passages(create_df(spark, [], DOCS_SCHEMA)), [])


def test_window_lengths_double_and_include_target_length():
    assert list(islice(window_lengths(4, 13), 5)) == [4, 8, 13, 26, 52]
    assert list(islice(window_lengths(4, 3), 3)) == [3, 6, 12]


def test_hashes_matching_in_only_one_lane_are_grouped_separately():
    groups = repeated_windows._group(np.array([[5, 5, 5, 1], [7, 8, 7, 7]], np.uint64))
    assert groups.spread(groups.sizes()).tolist() == [2, 1, 2, 1]


def test_hashes_differing_only_in_low_bits_sort_correctly():
    lanes = np.array([[3, 2, 3, 1, 2**63, 0]], np.uint64)
    assert lanes[0, repeated_windows._group(lanes).order].tolist() == [
        0,
        1,
        2,
        3,
        3,
        2**63,
    ]


def test_substring_dedup_query_on_sample_documents(spark, data_dir):
    rows = collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    expected = []
    for (doc_id, text), cut_positions in zip(rows, reference_cut_positions(rows, 13)):
        digest = hashlib.sha256(
            " ".join(get_remaining_words(text, cut_positions)).encode()
        ).hexdigest()
        expected.append((doc_id, len(words(text)), len(cut_positions), digest))
    assert_rows_equal(
        queries.substring_dedup(spark, data_dir).drop("longest_repeat"), expected
    )
