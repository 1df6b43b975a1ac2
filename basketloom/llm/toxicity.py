"""Toxicity scores: gradient-boosted trees over dense features, with isotonic calibration."""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.llm.frames import pack, unpack
from basketloom.llm.toxicity_features import (
    N_FOLDS,
    Lexicon,
    compute_dense_features,
    learn_lexicon,
)
from basketloom.runtime.joins import task_count
from basketloom.runtime.workspace import carry_over

THRESHOLD = 0.5
MAX_TRAINING_ROWS = 20_000

# Number of folds held out for calibration. The trees are trained on the remaining folds.
_CALIBRATION_FOLDS = 2
_ROWS_PER_FITTING_TASK = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Always scores ``base_rate`` if trained on fewer than two classes."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (probability that ``text`` is toxic) and ``predicted`` (1 if score >= 0.5).

        Existing columns with those names are replaced. The score depends only on the full text, so
        null ids have no effect and duplicate rows get the same score. Null text is treated as
        empty, and empty input returns an empty DataFrame. Does not shuffle.
        """
        score = F.col("score")
        return unpack(
            self._scored(docs), score=score, predicted=(score >= THRESHOLD).cast("int")
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score below 0.5, unchanged.

        A model trained on fewer than two classes cannot discriminate, so it keeps every row.
        """
        if self.trees is None:
            return docs
        return unpack(self._scored(docs).filter(F.col("score") < THRESHOLD))

    def _scored(self, docs: DataFrame) -> DataFrame:
        if self.trees is None:
            return pack(docs, F.lit(self.base_rate).alias("score"))
        features_df = _with_features(docs, self.lexicon)
        return self.calibration.transform(_with_raw_score(self.trees, features_df))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 20,
) -> ToxicityModel:
    """Fit the lexicon, trees and calibration on ``labels`` (columns ``doc_id`` and ``toxic``).

    Samples at most ``max_training_rows`` labelled documents by id hash and deduplicates them by
    text. Labels with a null id, a value other than 0 or 1, or no matching document are ignored.
    Conflicting labels for the same id or text resolve to toxic.
    """
    sample = carry_over(_sample_training_data(docs, labels, max_training_rows))
    is_holdout = F.col("fold") < _CALIBRATION_FOLDS
    base_rate, n_classes = sample.agg(
        F.avg("label"), F.count_distinct(F.when(~is_holdout, F.col("label")))
    ).first()
    if n_classes < 2:
        return ToxicityModel(base_rate or 0.0)

    lexicon = learn_lexicon(sample, (1 - base_rate) / base_rate)
    features_df = _with_features(sample, lexicon, "fold").select(
        "row.label", "row.fold", "features"
    )
    n_partitions = min(task_count(sample), sample.count() // _ROWS_PER_FITTING_TASK + 1)
    features_df = carry_over(features_df.repartition(n_partitions))
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=3, maxBins=128, stepSize=0.3, seed=0
    )
    trees = classifier.fit(features_df.filter(~is_holdout))
    holdout_df = _with_raw_score(trees, features_df.filter(is_holdout)).select(
        "raw", "label"
    )
    # Anchor each endpoint with one row so the curve increases even with a small holdout set.
    endpoints = sample.sparkSession.sql("values (0d, 0), (1d, 1)")
    isotonic = IsotonicRegression(featuresCol="raw", predictionCol="score")
    return ToxicityModel(
        base_rate, lexicon, trees, isotonic.fit(holdout_df.union(endpoints))
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    sampled_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(N_FOLDS)).cast("int"))
        .sortWithinPartitions("fold")
    )


def _with_features(
    docs: DataFrame, lexicon: Lexicon, fold_column: str | None = None
) -> DataFrame:
    vectors = array_to_vector(F.col("features"))
    return compute_dense_features(docs, lexicon, fold_column).withColumn(
        "features", vectors
    )


def _with_raw_score(trees: GBTClassificationModel, features_df: DataFrame) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "raw", vector_to_array(F.col("probability"))[1]
    )
