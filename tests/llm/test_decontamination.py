"""Benchmark decontamination tests. The benchmark questions are synthetic."""

import random
import re
from collections import Counter
from unittest.mock import patch

import pytest

from basketloom.llm import benchmark_index, decontamination, queries
from basketloom.llm.decontamination import (
    REPARAMETERISED,
    VERBATIM,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    trace_leaks,
)
from basketloom.llm.inputs import SCHEMAS, read_table
from tests.helpers import assert_rows_equal, create_df, collect_rows
from tests.llm import questions
from tests.llm.plain_leaks import reference_matches
from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_clashing_columns_survive,
    prose,
    with_clashing_columns,
)

format_question = (
    "{} walks {} to the market and meets {} on the way. "
    "If {} then walks {} back, how far has {} not walked?"
).format
ORIGINAL = format_question("Maya", "3 km", "Omar", "Maya", "3 km", "Omar")
SHORT = "which river flows through the old town of stone bridges"
NUMERIC_TEXT = "2 3 5 7 11 13 17 19 23 29 31 37 41 43"
BENCHMARK = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (None, SHORT),
    (3, NUMERIC_TEXT),
    (4, None),
    (5, "too short"),
]

CASES = [
    (f"{prose(0, 80_000)} {ORIGINAL} {prose(1, 50)}", VERBATIM),
    (ORIGINAL.upper().replace(" ", " \n| "), VERBATIM),
    (ORIGINAL.lower(), VERBATIM),
    (ORIGINAL.replace("way.", "way, as it happens."), VERBATIM),
    (f"{prose(2, 30)}: {SHORT}?", VERBATIM),
    (f"primes {NUMERIC_TEXT}", VERBATIM),
    (
        format_question("Ines", "12.5miles", "Kofi", "Ines", "12.5 miles", "Kofi"),
        REPARAMETERISED,
    ),
    (
        format_question("Omar", "nine yards", "Maya", "Omar", "nine yards", "Maya"),
        REPARAMETERISED,
    ),
    (format_question("Ines", "5 km", "Kofi", "Lena", "5 km", "Kofi"), None),
    (format_question("Ines", "5 km", "Kofi", "Ines", "8 km", "Kofi"), None),
    (format_question("Ines", "5 km", "Ines", "Ines", "5 km", "Ines"), None),
    (format_question("7", "Ines km", "8", "7", "Ines km", "8"), None),
    (" ".join(ORIGINAL.split()[:9]), None),
    (" ".join(map(str, range(100, 130))), None),
    ("too short", None),
    (prose(3, 500), None),
    ("", None),
    (None, None),
]


def test_flags_verbatim_and_consistently_reparameterised_copies(spark, either_join):
    rows = [(n, text, "old") for n, (text, _) in enumerate(CASES)]
    docs = with_clashing_columns(spark, rows, f"{DOCS_SCHEMA}, item_id string")
    flagged = flag_contaminated(
        docs, create_df(spark, BENCHMARK, SCHEMAS["benchmark"])
    ).toArrow()

    expected = [
        (n, bool(kind), int(bool(kind)), kind) for n, (_, kind) in enumerate(CASES)
    ]
    assert_rows_equal(
        flagged.select(["doc_id", "contaminated", "n_items", "match_kind"]), expected
    )
    assert_clashing_columns_survive(flagged)


def find_leaks_and_count_alignments(spark, texts, items):
    """Return the leaks and the number of aligned window pairs, using list indices as IDs."""
    docs = create_df(spark, enumerate(texts), DOCS_SCHEMA)
    benchmark = create_df(spark, enumerate(items), SCHEMAS["benchmark"])
    with patch.object(
        decontamination, "_contained", wraps=decontamination._contained
    ) as spy:
        leaks = find_leaks(docs, benchmark).select("doc_id", "item_id", "match_kind")
    return set(collect_rows(leaks)), sum(
        call.args[0].count() for call in spy.call_args_list
    )


def test_shared_instruction_does_not_cause_join_explosion(spark):
    instruction = prose("instruction", 20)
    items = [f"{instruction} {prose(n, 15)}" for n in range(200)]
    instruction_texts = [f"{'filler ' * n}{instruction}" for n in range(300)]
    leaks, n_alignments = find_leaks_and_count_alignments(
        spark, items + instruction_texts, items
    )

    assert leaks == {(doc, item, VERBATIM) for doc in range(500) for item in range(200)}
    # A naive join on the instruction's 13 windows alone would produce 500 * 200 * 13 pairs.
    assert n_alignments < 200 * 60


def make_overlapping_items_and_texts():
    """Generate benchmark items that share text, templates and instructions, plus documents.

    The documents contain verbatim, partial, reparameterised and inconsistent copies of the items.
    """
    rng = random.Random(0)
    instructions = [
        "",
        "",
        f"{prose('long', 16)}:",
        "Answer in 3 words, as Dr. Quill would do:",
    ]

    def make_question(resample_prob=0.0):
        question = questions.ask(
            rng.choice(questions.TEMPLATES[:4]), rng, choices=4, slip=resample_prob
        )
        return f"{rng.choice(instructions)} {question}".strip()

    items = [make_question() for _ in range(70)] + [
        f"{instructions[2]} {prose(n, 9)}" for n in range(9)
    ]
    items += [
        *items[:5],
        items[0],
        SHORT,
        f"what is the mean of {NUMERIC_TEXT}",
        "Li Wei has $5 left",
    ]
    copies = [make_question(resample_prob=0.15) for _ in range(60)] + [
        make_question().lower() for _ in range(15)
    ]
    copies += items[::3] + [
        variant
        for item in items[:9]
        for variant in (item[:70], f"{make_question()} {item}")
    ]
    copies += [
        instructions[2],
        f"so what is the mean of 1 {NUMERIC_TEXT}",
        "Bo has two euros left",
    ]
    return items, [
        f"{prose(n, n % 4)}. {copy} {prose(-n, n % 3)}" for n, copy in enumerate(copies)
    ]


@pytest.mark.parametrize("few_holders", [0, 2, 8, 1_000])
def test_leaks_match_brute_force_regardless_of_item_grouping(
    spark, monkeypatch, few_holders
):
    monkeypatch.setattr(benchmark_index, "FEW_HOLDERS", few_holders)
    items, texts = make_overlapping_items_and_texts()
    benchmark = create_df(spark, enumerate(items), SCHEMAS["benchmark"])
    leaks = trace_leaks(create_df(spark, enumerate(texts), DOCS_SCHEMA), benchmark)

    matches = reference_matches(texts, items)
    assert min(Counter(kind for *_, kind in matches).values()) > 500
    assert_rows_equal(leaks.pairs().drop("text_key", "item_tokens"), matches)

    ranked_matches = sorted(
        matches, key=lambda row: (-row[2], row[3] != VERBATIM, row[1])
    )
    best_by_doc = {doc: match for doc, *match in reversed(ranked_matches)}
    per_document = [
        (doc, n, *best_by_doc[doc])
        for doc, n in Counter(row[0] for row in matches).items()
    ]
    assert_rows_equal(leaks.per_document().drop("text_key"), per_document)

    kinds_by_item = [
        [kind for _, item, _, kind in matches if item == n] for n in range(len(items))
    ]
    per_item = [
        (n, len(kinds), kinds.count(VERBATIM)) for n, kinds in enumerate(kinds_by_item)
    ]
    assert_rows_equal(leaks.per_item().drop("item_tokens"), per_item)


def test_items_sharing_a_template_are_aligned_once(spark):
    render = "{} has {} apples and gives {} apples to {}. How many apples does {} have left?".format
    items = [render("Tom", 100 + n % 20, n // 20, "Ann", "Tom") for n in range(300)]
    texts = [
        render("Li Wei", 1_000 + n, 2_000 + n, "Eve", "Li Wei") for n in range(200)
    ]
    leaks, n_alignments = find_leaks_and_count_alignments(spark, texts, items)
    assert leaks == {
        (doc, item, REPARAMETERISED) for doc in range(200) for item in range(300)
    }
    assert n_alignments == 200 * 10


def test_matches_multi_token_slots_and_prefers_verbatim_on_ties(spark):
    render = "{} has {} apples and gives {} apples to {}. How many apples does {} have left?".format
    items = [
        render("Tom", 12, 5, "Ann", "Tom"),
        render("Mary Jane", 9, 2, "Bo", "Mary Jane"),
    ]
    cases = [
        (items[1], 1, VERBATIM),
        (render("Tom", 12, 5, "Li Wei", "Tom"), 1, REPARAMETERISED),
        (render("Mr. Lee", 12, 5, "Mrs. Park", "Mr. Lee"), 1, REPARAMETERISED),
        (render("Tom", "twenty-five", "twenty-one", "Ann", "Tom"), 1, REPARAMETERISED),
        (render("Sam", 7, 3, "Eve", "Sam"), 0, REPARAMETERISED),
        (render("Easy Sums\nSam", 7, 3, "Eve", "Sam"), 1, REPARAMETERISED),
        (render("Mr. Lee", 12, 5, "Mrs. Park", "Mr. Park"), None, None),
        (render("Li Wei", 12, 5, "Li Wei", "Li Wei"), None, None),
    ]
    docs = create_df(spark, enumerate(text for text, *_ in cases), DOCS_SCHEMA)
    flagged = flag_contaminated(
        docs, create_df(spark, enumerate(items), SCHEMAS["benchmark"])
    )
    expected = [
        (n, 2 * bool(kind), item, kind) for n, (_, item, kind) in enumerate(cases)
    ]
    assert_rows_equal(
        flagged.select("doc_id", "n_items", "item_id", "match_kind"), expected
    )


def test_recall_on_reparameterised_questions(spark):
    rng = random.Random(1)
    templates = questions.TEMPLATES[:8]
    held_out = questions.TEMPLATES[8:]
    items = [questions.ask(template, rng) for template in templates]
    variants = [
        questions.ask(template, rng) for template in 100 * templates + 100 * held_out
    ]
    texts = [
        f"{prose(n, 40)}. {question} {prose(-n, 40)}"
        for n, question in enumerate(variants)
    ]
    leaks, _ = find_leaks_and_count_alignments(spark, texts, items)

    assert all(doc < 800 and item == doc % 8 for doc, item, _ in leaks)
    assert len(leaks) / 800 >= 0.99


def test_recall_when_reparameterisation_changes_grammar(spark):
    rng = random.Random(2)
    templates = questions.HARDER_TEMPLATES
    items = [questions.ask(template, rng) for template in templates]
    variants = [
        questions.ask(template, rng)
        for template in 100 * templates + 20 * questions.TEMPLATES
    ]
    texts = [
        f"{prose(n, 40)}. {question} {prose(-n, 40)}"
        for n, question in enumerate(variants)
    ]
    leaks, _ = find_leaks_and_count_alignments(spark, texts, items)

    assert all(doc < 600 and item == doc % 6 for doc, item, _ in leaks)
    assert len(leaks) / 600 >= 0.99


def test_drop_contaminated_also_checks_original_text_of_edited_rows(spark, either_join):
    suffix = " ".join(ORIGINAL.split()[-9:])
    originals = [
        (1, ORIGINAL),
        (2, ORIGINAL),
        (2, "clean"),
        (3, "all clean"),
        (None, ORIGINAL),
    ]
    expected = [(2, "clean"), (3, "clean"), (None, suffix), (4, "new"), (5, None)]
    docs = create_df(
        spark,
        [(1, suffix), (1, suffix), (2, suffix), (3, SHORT), *expected],
        DOCS_SCHEMA,
    )
    benchmark = create_df(spark, BENCHMARK, SCHEMAS["benchmark"])
    assert_rows_equal(
        drop_contaminated(docs, benchmark, create_df(spark, originals, DOCS_SCHEMA)),
        expected,
    )


def test_later_items_of_a_template_match_verbatim_and_reparameterised(spark):
    items = [ORIGINAL, format_question("Ines", "5 km", "Kofi", "Lena", "8 km", "Noor")]
    second_item_variant = format_question(
        "Abel", "1 mile", "Bea", "Cleo", "2 mile", "Dov"
    )
    unmatched_text = format_question("Abel", "1 mile", "Abel", "Abel", "1 mile", "Abel")
    leaks, _ = find_leaks_and_count_alignments(
        spark, [items[1], second_item_variant, unmatched_text], items
    )
    assert leaks == {(0, 1, VERBATIM), (1, 1, REPARAMETERISED)}


def test_slot_heavy_questions_are_matched_by_template(spark):
    render = (
        "{} drives {} in {} hours and {} drives {} in {} hours. Who is faster?".format
    )
    numbers = " ".join(map(str, range(100, 114)))
    headline = "which famous painter made seven large murals inside the old harbour customs house"
    items = [
        render("Tom", "60 miles", 2, "Ann", "90 miles", 3),
        f"what is the mean of {NUMERIC_TEXT}",
        f"{NUMERIC_TEXT} and {NUMERIC_TEXT}",
        headline,
        f"{NUMERIC_TEXT} add up to what",
    ]
    texts = [
        render("Sam", "80 km", 4, "Eve", "50 km", 5),
        f"what is the mean of {numbers}",
        f"{numbers} and {numbers}",
        headline.title(),
        f"{numbers} add up to what",
        render("Sam", "80 km", 4, "Sam", "50 km", 5),
        render("Sam", "80 km", 4, "Eve", "50 yards", 5),
    ]
    docs = create_df(spark, enumerate(texts), DOCS_SCHEMA)
    leaks = find_leaks(docs, create_df(spark, enumerate(items), SCHEMAS["benchmark"]))
    expected = [
        (0, 0, 18, REPARAMETERISED),
        (1, 1, 19, REPARAMETERISED),
        (3, 3, 13, VERBATIM),
        (4, 4, 18, REPARAMETERISED),
    ]
    assert_rows_equal(
        leaks.select("doc_id", "item_id", "matched_tokens", "match_kind"), expected
    )


def test_finds_multiple_leaks_of_same_template_in_one_document(spark, either_join):
    items = [ORIGINAL, format_question("Ines", "5 km", "Kofi", "Lena", "8 km", "Noor")]
    second_item_variant = format_question(
        "Abel", "1 mile", "Bea", "Cleo", "2 mile", "Dov"
    )
    unmatched_text = format_question("Abel", "1 mile", "Abel", "Abel", "1 mile", "Abel")
    texts = [
        f"{ORIGINAL} {prose(0, 20)} {copy}"
        for copy in (second_item_variant, unmatched_text)
    ]
    benchmark = create_df(spark, zip([None, 1], items), SCHEMAS["benchmark"])
    leaks = find_leaks(create_df(spark, enumerate(texts), DOCS_SCHEMA), benchmark)
    expected = [
        (0, None, 26, VERBATIM),
        (0, 1, 26, REPARAMETERISED),
        (1, None, 26, VERBATIM),
    ]
    assert_rows_equal(
        leaks.select("doc_id", "item_id", "matched_tokens", "match_kind"), expected
    )


def test_short_items_require_full_match_and_too_short_items_are_logged(spark, caplog):
    items = [
        "name the longest river",
        "what is 12 times 12 plus 5",
        "why is that",
        None,
        SHORT,
    ]
    texts = [
        f"{prose(0, 30)} Name the Longest River! {prose(1, 30)}",
        "so what is 7 times 7 plus 2?",
        f"{items[0]} {SHORT}",
        items[0],
        "so what is 7 times 8 plus 2?",
        "what is 12 times 12 plus nothing, and name the longest road",
        "why is that",
    ]
    leaks, _ = find_leaks_and_count_alignments(spark, texts, items)

    verbatim = {(doc, item, VERBATIM) for doc, item in [(0, 0), (2, 0), (2, 4), (3, 0)]}
    assert leaks == verbatim | {(1, 1, REPARAMETERISED)}
    assert "2 of 5 benchmark items have fewer than 4 tokens" in caplog.text


def test_repeated_phrase_in_item_counts_once(spark):
    phrase = "how many apples are there in the basket"
    item = f"{phrase} before lunch and {phrase} after it"
    leaks, _ = find_leaks_and_count_alignments(
        spark, [f"she asked {phrase} today", item], [item]
    )
    assert leaks == {(1, 0, VERBATIM)}


def test_alignment_count_is_linear_for_long_repetitive_item(spark):
    leaks, n_alignments = find_leaks_and_count_alignments(
        spark, ["la " * 30_000], ["la " * 20_000]
    )
    assert leaks == {(0, 0, VERBATIM)} and n_alignments < 50_000


def test_drops_rows_by_text_despite_null_or_duplicate_ids(spark):
    clean_rows = [(None, "clean"), (1, "clean"), (2, None), (2, None)]
    docs = create_df(
        spark,
        [(None, ORIGINAL), (1, ORIGINAL), (1, ORIGINAL), *clean_rows],
        DOCS_SCHEMA,
    )
    assert_rows_equal(
        drop_contaminated(docs, create_df(spark, BENCHMARK, SCHEMAS["benchmark"])),
        clean_rows,
    )


@pytest.mark.parametrize(("docs", "items"), [([], BENCHMARK), ([(1, ORIGINAL)], [])])
def test_handles_empty_tables(spark, docs, items):
    result = drop_contaminated(
        create_df(spark, docs, DOCS_SCHEMA),
        create_df(spark, items, SCHEMAS["benchmark"]),
    )
    assert_rows_equal(result, docs)


def test_benchmark_leaks_query_flags_contaminated_sample_documents(spark, data_dir):
    def read_normalised_texts(table_name):
        rows = collect_rows(read_table(spark, data_dir, table_name))
        return {row[0]: " ".join(re.findall(r"\w+", row[1].casefold())) for row in rows}

    items = read_normalised_texts("benchmark").values()
    expected = [
        (n, any(item in text for item in items))
        for n, text in read_normalised_texts("documents").items()
    ]
    assert sum(is_contaminated for _, is_contaminated in expected) > 10
    assert_rows_equal(
        queries.benchmark_leaks(spark, data_dir).select("doc_id", "contaminated"),
        expected,
    )
