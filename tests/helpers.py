"""Test helpers for building small DataFrames and comparing rows."""

import math
import random
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketloom.operators.baskets import tokenize_baskets
from basketloom.sources.inputs import SCHEMAS, table_path
from basketloom.sources.tables import Table


def create_arrow_table(rows, schema):
    """Create an Arrow table from tuples and a Spark DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples and a Spark DDL schema string."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_baskets_df(spark, lines, id_col="user_id"):
    """Tokenize lines into a DataFrame of baskets with sequential ids starting at 0."""
    return tokenize_baskets(
        create_df(spark, enumerate(lines), f"{id_col} long, line string")
    )


def collect_rows(result):
    """Collect the rows of a DataFrame or an Arrow table as tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(statement, data_dir):
    """Run DuckDB SQL against the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(statement))


def collect_itemset_counts(itemsets_df):
    """Collect ``{itemset: freq}``, asserting that itemsets are unique and in canonical form."""
    rows = collect_rows(itemsets_df.select("items", "freq"))
    assert all(items == sorted(set(items)) for items, _ in rows)
    counts = {frozenset(items): freq for items, freq in rows}
    assert len(counts) == len(rows)
    return counts


def collect_rules(rules_df):
    """Collect ``{(antecedent, consequent): confidence}``, asserting that rules are unique."""
    rows = collect_rows(rules_df.select("antecedent", "consequent", "confidence"))
    rules = {
        (frozenset(antecedent), item): confidence
        for antecedent, item, confidence in rows
    }
    assert len(rules) == len(rows)
    return rules


def assert_rows_equal(result, expected):
    """Assert that rows are equal as multisets, with a relative tolerance of 1e-9 for floats."""

    def get_sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(collect_rows(result), key=get_sort_key)
    expected = sorted(expected, key=get_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _values_equal(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted


def plan_of(result):
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as stdout:
        result.explain()
    return stdout.getvalue()


def random_lines(seed, n_lines, n_items=9, longest=7):
    """Generate lines of item ids, sampled with replacement and skewed towards low ids."""
    rng = random.Random(seed)
    weights = range(2 * n_items, n_items, -1)
    sizes = (rng.randint(0, longest) for _ in range(n_lines))
    baskets = (rng.choices(range(n_items), weights, k=size) for size in sizes)
    return [" ".join(map(str, items)) for items in baskets]


class SimulatedCrash(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stopping_at(target, method):
    """Patch ``target.method`` to raise ``SimulatedCrash`` and assert that the block raises it."""
    with patch.object(target, method, side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        yield


@contextmanager
def jobs_run(spark):
    """Record the ids of the Spark jobs triggered inside the block."""
    sc = spark.sparkContext
    group_id = uuid4().hex
    job_ids = []
    sc.setJobGroup(group_id, "counted")
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(group_id))


@contextmanager
def folders_read():
    """Record the ``Table`` folders read inside the block."""
    recorded_folders = []
    original_read = Table._read_folders

    def record_read(table, folders, state):
        recorded_folders.extend(folders)
        return original_read(table, folders, state)

    with patch.object(Table, "_read_folders", record_read):
        yield recorded_folders


def write_text(path, lines):
    """Write a text file with a line feed after every line."""
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def read_single_file(output_dir):
    """Read the lines from a directory that must contain exactly one text part file."""
    (part_file,) = output_dir.glob("part-*")
    *lines, trailing = part_file.read_bytes().decode().split("\n")
    assert trailing == ""
    return lines
