"""All toxic texts in this module are synthetic test data."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketloom.llm import queries, toxicity
from basketloom.llm.inputs import read_table
from basketloom.llm.toxicity import fit_toxicity
from basketloom.llm.toxicity_features import (
    FEATURES,
    FULL_LEXICON_FOLD,
    Lexicon,
    compute_dense_features,
    learn_lexicon,
    measure_batch,
)
from tests.helpers import assert_rows_equal, create_df, plan_of, collect_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    assert_clashing_columns_survive,
    prose,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed):
    """Generate text with synthetic slurs that share a prefix and appear in no word list."""
    rng = random.Random(seed)
    slurs = (f"zorg{rng.choice('abcdefgh')}{rng.choice('abcdefgh')}" for _ in range(4))
    return " ".join(
        f"{prose(f'{seed} {n}', 15)} {slur}" for n, slur in enumerate(slurs)
    )


def features(text, edition=FULL_LEXICON_FOLD):
    tier_masks = {"strong": [1 << FULL_LEXICON_FOLD, 0], "weak": [0, -1]}
    lexicon = pa.table({"term": ["zorg", "meh "], **tier_masks})
    (values,) = measure_batch(
        lexicon, pa.array([text], pa.string()), pa.array([edition])
    )
    return dict(zip(FEATURES, values.as_py()))


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, generate_toxic_text(n) if n % 5 == 0 else prose(n, 64)) for n in range(400)
    ]
    docs += [(None, "no id"), (400, None), docs[0]]
    labels = [(n, int(n % 5 == 0)) for n in range(401)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (999, 1),
    ]
    return fit_toxicity(
        create_df(spark, docs, DOCS_SCHEMA),
        create_df(spark, labels, LABELS_SCHEMA),
        n_trees=4,
    )


def test_features_match_expected_values():
    assert features("YOU are an 1d1ot!! meh, mehr zorgling m.o.r.o.n") == pytest.approx(
        {
            "abusive_density": 3 / 8,
            "abusive_words": 3,
            "insult_density": 2 / 8,
            "strong_term_density": 1 / 8,
            "weak_term_density": 1 / 8,
            "second_person_density": 1 / 8,
            "second_person_proximity": 1 / 3,
            "capital_word_rate": 1 / 8,
            "exclamation_rate": 2 / 8,
            "punctuation_rate": 3 / 8,
            "obfuscation_rate": 2 / 8,
        }
    )
    assert features("zorgling", edition=0)["strong_term_density"] == 0
    assert set(features(None).values()) == set(features(" ").values()) == {0}


def test_detects_unseen_slur_variants_and_handles_edge_case_rows(spark, model):
    clean = [(1, prose("new", 64))] * 2 + [(2, None), (3, ""), (4, prose(0, 90_000))]
    toxic = [
        (None, generate_toxic_text("new")),
        (5, generate_toxic_text("other").replace("zorg", "zorgul")),
    ]
    rows = [(*row, "old") for row in clean + toxic]
    docs = with_clashing_columns(spark, rows, f"{DOCS_SCHEMA}, score string")
    scored = model.score(docs).toArrow()

    assert scored["predicted"].to_pylist() == [0] * len(clean) + [1] * len(toxic)
    scores = scored["score"].to_pylist()
    assert all(0 <= score <= 1 for score in scores)
    assert (scores[0], scores[2]) == (scores[1], scores[3])
    assert_clashing_columns_survive(scored)
    assert_rows_equal(model.drop_toxic(docs).select("doc_id", "text"), clean)
    assert_rows_equal(model.score(create_df(spark, [], DOCS_SCHEMA)), [])


def test_lexicon_matches_reference_and_has_no_size_limit(spark):
    long_text = " ".join(f"w{n:05}" for n in range(25_000))
    rows = [
        (generate_toxic_text(n) if n % 3 == 0 else prose(n, 64), int(n % 3 == 0), n % 8)
        for n in range(90)
    ]
    rows += [(long_text, 1, fold) for fold in range(4)] + [
        ("zorg " * 64, 1, 0),
        ("zorga", 0, 1),
    ]

    occurrences_by_term = defaultdict(list)
    for text, label, fold in rows:
        prefixes = (
            word[:n] for word in text.split() for n in range(4, 9) if n <= len(word)
        )
        for term, count in Counter(
            [*prefixes, *(f"{word} " for word in text.split())]
        ).items():
            occurrences_by_term[term].append(
                (label, fold, round(64 * (1 + math.log2(count))) / 64)
            )

    def compute_fold_mask(occurrences, min_hits, min_ratio):
        def is_in_lexicon(held_out_fold):
            training_hits = [
                (label, hits)
                for label, fold, hits in occurrences
                if fold != held_out_fold
            ]
            clean, toxic = (
                [hits for label, hits in training_hits if label == target]
                for target in (0, 1)
            )
            meets_ratio = 9 * sum(toxic) >= min_ratio * (sum(clean) + 1)
            return len(toxic) >= 2 and sum(toxic) >= min_hits and meets_ratio

        return sum(
            is_in_lexicon(held_out_fold) << held_out_fold for held_out_fold in range(9)
        )

    tier_masks = [
        (term, compute_fold_mask(occ, 8, 40), compute_fold_mask(occ, 4, 20))
        for term, occ in occurrences_by_term.items()
    ]
    lexicon = learn_lexicon(
        create_df(spark, rows, "text string, label int, fold int"), 9
    )
    assert_rows_equal(lexicon.terms, [row for row in tier_masks if any(row[1:])])
    assert len(lexicon.shipped) > 50_000


def test_scores_match_reference_tree_traversal_and_calibration(spark, model):
    def traverse_tree(lines, values):
        """Evaluate a tree from its Spark debug string: If, left subtree, Else, right subtree."""
        head, *rest = lines
        if leaf := re.search(r"Predict: (\S+)", head):
            return float(leaf[1])
        feature, threshold = re.search(r"feature (\d+) <= (\S+)\)", head).groups()
        if values[int(feature)] <= float(threshold):
            return traverse_tree(rest, values)
        return traverse_tree(
            rest[rest.index(head.replace("If", "Else").replace("<=", ">")) + 1 :],
            values,
        )

    def compute_score(text):
        trees = [tree.toDebugString.splitlines()[1:] for tree in model.trees.trees]
        leaf_values = [
            traverse_tree(tree, values)
            for tree in trees
            for values in extract_features(text)
        ]
        raw_score = 1 / (
            1 + math.exp(-2 * np.dot(leaf_values, model.trees.treeWeights))
        )
        return np.interp(
            raw_score, model.calibration.boundaries, model.calibration.predictions
        )

    def extract_features(text):
        texts = pa.array([text])
        folds = pa.array([FULL_LEXICON_FOLD])
        return measure_batch(model.lexicon.shipped, texts, folds).to_pylist()

    texts = [generate_toxic_text("a"), prose("b", 64), f"{prose('c', 900)} zorgaa", ""]
    scored = (
        model.score(create_df(spark, enumerate(texts), DOCS_SCHEMA))
        .toArrow()
        .sort_by("doc_id")
    )
    assert scored["score"].to_pylist() == pytest.approx(
        list(map(compute_score, texts)), abs=1e-6
    )


def test_join_fallback_for_large_lexicon_gives_same_features(
    spark, model, no_broadcasts
):
    rows = [
        (1, generate_toxic_text("new")),
        (1, generate_toxic_text("new")),
        (None, prose(0, 64)),
        (2, None),
        (3, "Z0RGAB!"),
    ]
    docs = with_clashing_columns(spark, rows, DOCS_SCHEMA)
    joined = compute_dense_features(docs, Lexicon(model.lexicon.terms, shipped=None))
    assert_rows_equal(joined, collect_rows(compute_dense_features(docs, model.lexicon)))


def test_drop_toxic_evaluates_udf_once_without_shuffle(spark, model):
    plan = plan_of(model.drop_toxic(create_df(spark, [(1, "text")], DOCS_SCHEMA)))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (1, 0)], 1.0)]
)
def test_falls_back_to_base_rate_with_fewer_than_two_classes(spark, labels, score):
    docs = create_df(spark, [(1, "text")], DOCS_SCHEMA)
    scored = fit_toxicity(docs, create_df(spark, labels, LABELS_SCHEMA)).score(docs)
    assert_rows_equal(scored, [(1, "text", score, int(score))])


def test_training_sample_size_is_bounded(spark):
    docs = spark.range(100).select(
        F.col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    labels = spark.range(0, 1_000, 2).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("toxic")
    )
    assert toxicity._sample_training_data(docs, labels, 30).count() == 30


def test_held_out_f1_score_on_sample_documents(spark, data_dir):
    scores = queries.toxicity_scores(spark, data_dir)
    labeled_scores = scores.filter("held_out").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    outcomes = collect_rows(labeled_scores.select("toxic", "predicted"))
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.85
