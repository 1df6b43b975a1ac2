"""Tests for quality filtering. The low-quality texts defined here are synthetic."""

import math
import random
import re
from collections import Counter
from statistics import median_high

import pytest
import xxhash
from pyspark.sql import functions as F

from basketloom.llm import queries
from basketloom.llm.inputs import read_table
from basketloom.llm.quality import RULES, binomial_upper_bound, evaluate_quality
from basketloom.llm.text_statistics import compute_text_statistics
from tests.helpers import assert_rows_equal, create_df, plan_of, collect_rows
from tests.llm.texts import DOCS_SCHEMA, prose, with_clashing_columns, words

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABELS_SCHEMA = "doc_id long, quality int"


def counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = list(zip(*(tokens[offset:] for offset in range(5))))
    window_counts = Counter(windows)
    repeated = {
        n + k
        for n, window in enumerate(windows)
        if window_counts[window] > 1
        for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_statistics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    parts = ["a ", "b ", "a\n", "\n", " \n", "\r\n", "#😀\xa0 "]
    texts = [
        None,
        "",
        " \n \n",
        "a a a a a",
        "a a a a a a",
        "x " * 50_000,
        prose(0, 60_000),
    ]
    texts += ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(200)]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    stats = compute_text_statistics(
        with_clashing_columns(spark, rows, DOCS_SCHEMA), "doc_id"
    )
    assert_rows_equal(
        stats.select("doc_id", *COUNT_COLUMNS), [(n, *counts(text)) for n, text in rows]
    )


def test_binomial_tail_at_upper_bound_equals_significance_level(spark):
    cases = create_df(
        spark, [(0, 60), (3, 100), (900, 50_000), (5, 5), (0, 0)], "k long, n long"
    )
    bound = binomial_upper_bound(F.col("k"), F.col("n"), 0.01)
    for k, n, rate in collect_rows(cases.withColumn("bound", bound)):
        if k == n:
            assert rate == 1
            continue
        log_probs = (
            math.log(math.comb(n, j)) + j * math.log(rate) + (n - j) * math.log1p(-rate)
            for j in range(k + 1)
        )
        assert sum(map(math.exp, log_probs)) == pytest.approx(0.01, rel=1e-4)


def test_cutoffs_apply_only_to_strata_validated_on_holdout(spark):
    def make_noisy_text(seed):
        return prose(seed, 40).replace(" ", "### ")

    # Good "code" texts can also be symbol-heavy, and "rare" has too few labels to validate cutoffs.
    specs = (
        [("en", 1, prose)] * 900 + [(None, 1, prose)] * 240 + [("rare", 1, prose)] * 20
    )
    specs += [("code", 1, prose)] * 200 + [("code", 1, make_noisy_text)] * 30
    specs += [(lang, 0, make_noisy_text) for lang in ("en", None, "rare", "code")] * 60
    docs = [
        (n, make_noisy_text(n) if factory is make_noisy_text else prose(n, 40), lang)
        for n, (lang, _, factory) in enumerate(specs)
    ]
    edge_cases = [
        (None, None, "en"),
        (-1, "", "en"),
        (-2, "far too short", "new"),
        docs[0],
    ]
    labels = [(n, is_good) for n, (_, is_good, _) in enumerate(specs)] + [
        (None, 0),
        (0, None),
        (1, 0),
    ]
    docs_df = with_clashing_columns(
        spark, docs + edge_cases, f"{DOCS_SCHEMA}, lang string"
    )
    report = evaluate_quality(docs_df, create_df(spark, labels, LABELS_SCHEMA))

    expected = [
        (n, not ("#" in text and lang in ("en", None))) for n, text, lang in docs
    ]
    expected += [(None, False), (-1, False), (-2, False), (0, True)]
    assert_rows_equal(report.verdicts.select("doc_id", "kept"), expected)
    assert all(
        bound <= 0.05
        for (bound,) in collect_rows(report.thresholds.select("risk_bound"))
    )


def test_empty_input_returns_no_rows(spark):
    report = evaluate_quality(
        create_df(spark, [], DOCS_SCHEMA),
        create_df(spark, [], LABELS_SCHEMA),
        strata=(),
    )
    assert_rows_equal(report.verdicts, [])
    assert_rows_equal(report.thresholds, [])


def test_plan_splits_text_once_without_udfs_or_shuffles(spark, data_dir):
    plan = plan_of(
        compute_text_statistics(read_table(spark, data_dir, "documents"), "doc_id")
    )
    assert plan.count(r"\x0D]+, 0)") == 1
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_quality_decisions_query_on_sample_documents(spark, data_dir):
    decisions = queries.quality_decisions(spark, data_dir)
    expected = []
    for doc_id, text in collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ):
        n_words, *_, n_repeat_words = stats = counts(text)
        expected.append(
            (doc_id, *stats, n_words < 10 or 100 * n_repeat_words > 20 * n_words)
        )
    assert_rows_equal(
        decisions.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )

    labels = read_table(spark, data_dir, "labels")
    labelled = decisions.filter("not base_failed").join(labels, "doc_id")
    pass_rates = dict(
        collect_rows(labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))))
    )
    assert pass_rates[1] >= 0.95 and pass_rates[0] < 0.7


def measures(text):
    """Return the metric for each rule in ``RULES``, or None if the text fails the base rules."""
    n_words, n_chars, n_symbols, n_dup_lines, n_repeat_words = counts(text)
    if n_words < 10 or 5 * n_repeat_words > n_words:
        return None
    n_lines = sum(bool(words(line)) for line in text.split("\n"))
    upper_ratio = sum(map(str.isupper, text)) / n_chars
    repeat_ratios = [n_dup_lines / n_lines, n_repeat_words / n_words]
    non_alpha_ratio = (n_chars - sum(map(str.isalpha, text))) / n_chars
    return [
        n_symbols / n_words,
        *repeat_ratios,
        upper_ratio,
        non_alpha_ratio,
        n_chars / n_words,
        n_lines / n_words,
    ]


def proposal(examples, penalty):
    """Yield each rule's best cutoff on ``(is_good, metrics)`` pairs, or inf if none scores above 0."""
    for n, rule in enumerate(RULES):
        gains = [
            (metrics[n], -penalty if is_good else 1) for is_good, metrics in examples
        ]
        scores = {
            c: sum(gain for value, gain in gains if value > c) for c in rule.cutoffs
        }
        best_score = max(scores.values())
        yield (
            median_high(c for c in scores if scores[c] == best_score)
            if best_score > 0
            else math.inf
        )


def test_quality_decisions_match_reference_learn_then_test(spark, sample_tables):
    sample_dir = f"{sample_tables}/sf0.1"
    docs = [
        (*row[:3], measures(row[1]))
        for row in collect_rows(read_table(spark, sample_dir, "documents"))
    ]
    labels = dict(
        collect_rows(
            read_table(spark, sample_dir, "labels").select("doc_id", "quality")
        )
    )
    labelled = [
        doc
        for label in (0, 1)
        for doc in docs
        if doc[3] and labels.get(doc[0]) == label
    ]
    train_set, holdouts = [], {}
    for (text, lang), example in {
        d[1:3]: (labels[d[0]], d[3]) for d in labelled
    }.items():
        text_hash = int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True)
        (holdouts.setdefault(lang, []) if text_hash % 3 else train_set).append(example)

    def passes_cutoffs(metrics, cutoffs):
        return all(value <= cutoff for value, cutoff in zip(metrics, cutoffs))

    def iter_validated_cutoffs(holdout):
        for cutoffs in (list(proposal(train_set, penalty)) for penalty in (25, 5, 1)):
            rejected = [
                is_good
                for is_good, metrics in holdout
                if not passes_cutoffs(metrics, cutoffs)
            ]
            n, false_rejects = sum(is_good for is_good, _ in holdout), sum(rejected)
            p_value = sum(
                math.comb(n, k) * 0.05**k * 0.95 ** (n - k)
                for k in range(false_rejects + 1)
            )
            if p_value > 0.05 / len(holdouts):
                return
            yield 2 * false_rejects - len(rejected), cutoffs

    cutoffs_by_lang = {
        lang: min(
            iter_validated_cutoffs(holdout),
            key=lambda candidate: candidate[0],
            default=(0, []),
        )[1]
        for lang, holdout in holdouts.items()
    }
    assert sum(map(bool, cutoffs_by_lang.values())) > 1
    expected = [
        (n, bool(v) and passes_cutoffs(v, cutoffs_by_lang.get(lang, [])))
        for n, _, lang, v in docs
    ]
    assert_rows_equal(
        queries.quality_decisions(spark, sample_dir).select("doc_id", "kept"), expected
    )
