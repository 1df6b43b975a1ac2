import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from basketloom.llm import queries
from basketloom.llm.components import find_connected_components
from basketloom.llm.gray_index import gray_rank, find_spanning_edges
from basketloom.llm.inputs import read_table
from basketloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.helpers import assert_rows_equal, create_df, collect_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_clashing_columns_survive,
    prose,
    with_clashing_columns,
    words,
)

LONG_TEXT = prose("long", 70_000)
EDGE_CASE_ROWS = [
    (5, LONG_TEXT),
    (4, f"{LONG_TEXT} one more line"),
    (6, "Two\tWORDS"),
    (7, "two words\n"),
    (7, "two words\n"),
    (8, "É"),
    (9, "é"),
    (9, "é"),
    (-1, None),
    (2, " "),
    (None, "two words"),
]


def signed(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [tokens[n : n + 3] for n in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_components(fingerprints, distance):
    """Map each id in ``{id: fingerprint}`` to its component's smallest id by comparing all pairs."""
    roots = {}
    for start in sorted(fingerprints):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += [
                    n
                    for n in fingerprints
                    if (fingerprints[n] ^ fingerprints[node]).bit_count() <= distance
                ]
    return roots


@pytest.mark.parametrize(("distance", "segment_size"), [(2, 7), (3, 5_000), (5, 40)])
def test_index_components_match_brute_force(spark, distance, segment_size):
    rng = random.Random(distance)
    hashes = {0, 2**64 - 1, 2**63}
    for _ in range(60):
        bits = rng.getrandbits(64)
        for _ in range(8):
            for bit in rng.sample(range(64), rng.randint(1, distance + 1)):
                bits ^= 1 << bit
            hashes.add(bits)
    fingerprints = dict(enumerate(rng.sample(sorted(hashes), len(hashes))))
    entries = create_df(
        spark,
        [(n, signed(b)) for n, b in fingerprints.items()],
        "id long, fingerprint long",
    )

    roots = {node: node for node in fingerprints}
    for high, low in collect_rows(
        find_spanning_edges(entries, distance, segment_size, fan_out=4)
    ):
        new_root, old_root = sorted((roots[high], roots[low]))
        roots = {
            node: new_root if root == old_root else root for node, root in roots.items()
        }
    assert roots == reference_components(fingerprints, distance)


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    high_bytes = spark.range(256).select(F.shiftleft("id", 56).alias("bits"))
    ordered = [
        bits % 2**64
        for (bits,) in collect_rows(high_bytes.orderBy(gray_rank(F.col("bits"))))
    ]
    assert ordered[0] == 0
    assert {(a ^ b).bit_count() for a, b in zip(ordered, ordered[1:])} == {1}


def test_connected_components_of_path_and_star_graphs(spark, either_join):
    path = random.Random(0).sample(range(24), 24)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(100, 300))]
    edges = create_df(
        spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    expected = [(n, 0) for n in range(1, 24)] + [
        (n, 100) for n in (*range(101, 300), 999)
    ]
    assert_rows_equal(find_connected_components(edges), expected)


def test_find_near_duplicate_groups_handles_edge_cases(spark):
    roots = [4, 4, 6, 6, 6, 8, 9, 9, -1, -1, None]
    expected = [
        (n, signed(fingerprint(text)), root)
        for (n, text), root in zip(EDGE_CASE_ROWS, roots)
    ]
    assert_rows_equal(
        find_near_duplicate_groups(
            with_clashing_columns(spark, EDGE_CASE_ROWS, DOCS_SCHEMA)
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark, either_join):
    deduplicated = drop_near_duplicates(
        with_clashing_columns(spark, EDGE_CASE_ROWS, DOCS_SCHEMA)
    ).toArrow()
    assert_rows_equal(
        deduplicated.select(["doc_id"]), [(4,), (6,), (8,), (9,), (-1,), (None,)]
    )
    assert_clashing_columns_survive(deduplicated)


def test_deduplication_breaks_id_ties_by_text_order(spark):
    rows = [
        (1, "pears"),
        (1, "apples"),
        (2, "plums"),
        (2, None),
        *[(3, "figs")] * 500,
        (4, "figs"),
    ]
    deduplicated = drop_near_duplicates(create_df(spark, rows, DOCS_SCHEMA))
    assert_rows_equal(deduplicated, [(1, "apples"), (2, None), (3, "figs")])


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_near_duplicate_groups(create_df(spark, [], DOCS_SCHEMA)), [])
    assert_rows_equal(drop_near_duplicates(create_df(spark, [], DOCS_SCHEMA)), [])


def test_simhash_groups_query_on_sample_documents(spark, data_dir):
    rows = collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    expected = [
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in reference_components(fingerprints, 2).items()
    ]
    assert_rows_equal(queries.simhash_groups(spark, data_dir), expected)
