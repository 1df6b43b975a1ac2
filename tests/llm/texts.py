"""Synthetic documents for tests."""

import random
import re

from basketloom.llm.inputs import SCHEMAS
from tests.helpers import create_df

DOCS_SCHEMA = "doc_id long, text string"
FULL_DOCS_SCHEMA = SCHEMAS["documents"]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = [
    "row",
    "text_key",
    "cut",
    "key",
    "features",
    "copy",
    "_salt",
    "counts",
    "a.b",
]


def words(text):
    """Split text into words on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n_words):
    """Generate lowercase pseudo-words mixed with stop words. Different seeds share no passage."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

    def generate_word():
        return "".join(rng.choices(syllables, k=rng.randint(2, 3)))

    return " ".join(
        (
            rng.choice(["the", "of", "and", "in"])
            if rng.random() < 0.25
            else generate_word()
        )
        for _ in range(n_words)
    )


def with_clashing_columns(spark, rows, schema):
    """Create a DataFrame with an extra column set to "mine" for each of ``CLASHING_NAMES``."""
    extra_fields = "".join(f", `{name}` string" for name in CLASHING_NAMES)
    return create_df(
        spark,
        [(*row, *["mine"] * len(CLASHING_NAMES)) for row in rows],
        schema + extra_fields,
    )


def assert_clashing_columns_survive(table):
    """Assert that an operator's Arrow output preserves the columns added by ``with_clashing_columns``."""
    assert all(set(table[name].to_pylist()) == {"mine"} for name in CLASHING_NAMES)
