from collections import Counter

import pytest
import xxhash

from basketloom.llm import queries
from basketloom.llm.inputs import read_table
from basketloom.llm.sharding import (
    assign_shards,
    build_lookup_table,
    make_shard_names,
    write_shards,
)
from tests.helpers import assert_rows_equal, create_df, plan_of, collect_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_clashing_columns_survive,
    with_clashing_columns,
)


def reference_lookup_table(shards, size):
    """Build a Maglev table round-robin, giving each shard the next free slot in its permutation."""

    def get_permutation(name):
        offset, skip = (xxhash.xxh64_intdigest(name.encode(), seed) for seed in (0, 1))
        return ((offset + n * (skip % (size - 1) + 1)) % size for n in range(size))

    permutations = [(name, get_permutation(name)) for name in sorted(shards)]
    lookup = [None] * size
    for step in range(size):
        name, permutation = permutations[step % len(permutations)]
        lookup[next(slot for slot in permutation if lookup[slot] is None)] = name
    return lookup


def get_slot(doc_id, size):
    bits = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
    return (bits - (bits >> 63 << 64)) % size


@pytest.mark.parametrize(
    ("shards", "size"), [("a", 2), ("cab", 7), ("abcdefg", 7), ("xy", 1_009)]
)
def test_lookup_table_matches_reference(shards, size):
    assert build_lookup_table(shards, size) == reference_lookup_table(shards, size)


def test_document_shards_query_assigns_every_sample_document(spark, data_dir):
    lookup = reference_lookup_table(make_shard_names(64), 65_537)
    docs = collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "n_chars")
    )
    expected = [
        (n, get_slot(n, 65_537), lookup[get_slot(n, 65_537)], size) for n, size in docs
    ]
    assert_rows_equal(queries.document_shards(spark, data_dir), expected)


def test_shard_slot_counts_differ_by_at_most_one():
    slot_counts = Counter(build_lookup_table(make_shard_names(64)))
    assert (
        len(slot_counts) == 64
        and max(slot_counts.values()) - min(slot_counts.values()) == 1
    )


def test_adding_shard_causes_near_minimal_reassignment():
    before = build_lookup_table(make_shard_names(64))
    after = build_lookup_table(make_shard_names(65)[::-1])
    moved_fraction = sum(old != new for old, new in zip(before, after)) / len(before)
    assert 1 / 66 < moved_fraction < 1 / 65 + 0.01


@pytest.mark.parametrize(
    ("shards", "size"),
    [([], 7), (["a", "a"], 7), (["a"], 9), (["a"], 1), (list("abc"), 2)],
)
def test_build_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assigns_shards_by_key_without_shuffle(spark):
    rows = [(n, "text") for n in range(-5, 50)] + [
        (3, "text"),
        (4, None),
        (6, "x" * 1_000_000),
    ]
    docs = with_clashing_columns(
        spark, [(*row, "old") for row in rows], f"{DOCS_SCHEMA}, shard string"
    )
    assigned = assign_shards(docs, list("abc"), table_size=101)
    lookup = build_lookup_table("abc", 101)

    slots = [get_slot(n, 101) for n, _ in rows]
    expected = [(*row, slot, lookup[slot]) for row, slot in zip(rows, slots)]
    assert_rows_equal(assigned.select("doc_id", "text", "slot", "shard"), expected)
    assert_clashing_columns_survive(assigned.toArrow())
    assert "hashpartitioning" not in plan_of(assigned)


@pytest.mark.parametrize(
    "rows", [[], [(None, "no id"), (None, ""), *enumerate("abcdefgh")]]
)
def test_write_shards_preserves_all_rows(spark, tmp_path, rows):
    assigned = assign_shards(
        create_df(spark, rows, DOCS_SCHEMA), make_shard_names(3), table_size=101
    )
    written = write_shards(assigned, f"{tmp_path}/out")

    assert_rows_equal(written, collect_rows(assigned))
    assert len(collect_rows(written)) == len(rows)
    with pytest.raises(FileExistsError):
        write_shards(assigned, f"{tmp_path}/out")
