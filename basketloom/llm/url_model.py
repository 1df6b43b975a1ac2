"""Character language models of accepted and rejected URLs, using only DataFrame operations.

Each class has a variable-order Markov model: rare contexts are pruned, and the rest are
interpolated with lower-order contexts by Witten-Bell smoothing. A URL's log ratio is its mean
per-character log-likelihood under the rejected model minus that under the accepted model.

Hosts are split into folds, with one model variant ("edition") per held-out fold. Every URL is
scored by the edition trained without its host. The calibration is fitted on these out-of-fold
scores, so it reflects generalization to unseen hosts rather than memorization of training hosts.
"""

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from basketloom.llm.frames import pack, unpack
from basketloom.runtime.joins import fits_broadcast, lookup_join
from basketloom.runtime.workspace import carry_over

CLASSES = ("accepted", "rejected")
N_FOLDS = 4
# Z-score for a one-sided 95% confidence bound, applied on each side of a probability.
CONFIDENCE_Z_SCORE = 1.645

_START, _END = "\x02", "\x03"
# Visible ASCII minus uppercase and nine digits, plus an unknown-character token and the end marker.
_ALPHABET_SIZE = 94 - 26 - 9 + 1 + 1
_RATIO_DIGITS = 2


def _normalize_address(address: Column) -> Column:
    """Normalize an address to a small, fixed alphabet.

    Lowercases letters, maps digits to 0 and replaces characters outside visible ASCII with spaces.
    """
    ascii_address = F.regexp_replace(F.coalesce(address, F.lit("")), "[^!-~]", " ")
    return F.regexp_replace(F.lower(ascii_address), "[1-9]", "0")


def _char_ngrams(order: int) -> Column:
    """Extract n-grams of ``order`` characters from ``address``, padded with start/end markers."""
    padded = F.concat(
        F.lit(_START * (order - 1)), _normalize_address(F.col("address")), F.lit(_END)
    )
    return F.regexp_extract_all(padded, F.lit(f"(?=(.{{{order}}}))"), 1)


def _with_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode ``gram`` to one row per ``suffix``, with the ``context`` before its last character."""
    suffixes = F.array(*(F.right("gram", F.lit(n)) for n in range(1, order + 1)))
    context = F.left("suffix", F.length("suffix") - 1)
    return ngrams.withColumn("suffix", F.explode(suffixes)).withColumn(
        "context", context
    )


class Calibration(NamedTuple):
    """A logistic curve over the log ratio, with log-odds ``variance`` as polynomial coefficients."""

    slope: float
    intercept: float
    variance: tuple[float, float, float]

    def probability(self, ratio: Column, z_score: float) -> Column:
        """Return the calibrated probability, with log odds shifted by ``z_score`` standard errors."""
        constant, linear, quadratic = self.variance
        std_error = F.sqrt(F.abs(constant + ratio * (linear + ratio * quadratic)))
        return 1 / (
            1 + F.exp(-(self.slope * ratio + self.intercept + z_score * std_error))
        )


@dataclass(frozen=True)
class UrlModel:
    """``suffix`` and ``context`` counts per ``edition`` and class, plus a calibration curve.

    ``calibration`` is None if the models cannot separate the classes on held-out hosts.
    """

    order: int
    counts: DataFrame
    contexts: DataFrame
    calibration: Calibration | None = None

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``log_ratio`` and ``block_probability`` to rows with a ``host`` and an ``address``.

        Also adds the confidence bounds ``low_probability`` and ``high_probability``. All are null
        if the host's edition has no examples of one of the classes. Per-character ratios are
        aggregated map-side, so only partial sums are shuffled.
        """
        row_id = F.monotonically_increasing_id().alias("number")
        indexed_df = carry_over(
            pack(urls, "address", _assign_fold().alias("edition"), row_id)
        )
        ngrams = indexed_df.select(
            "number", "edition", F.explode(_char_ngrams(self.order)).alias("gram")
        )
        ratios = carry_over(self._gram_ratios(ngrams.drop("number").distinct()))
        mean_ratios = lookup_join(ngrams, ratios, ["edition", "gram"]).groupBy("number")
        mean_ratios = mean_ratios.agg(F.avg("ratio").cast("double").alias("mean"))

        def compute_probability(z_score: float) -> Column:
            if self.calibration is None:
                return F.lit(None).cast("double")
            return self.calibration.probability(F.col("mean"), z_score)

        return unpack(
            indexed_df.join(mean_ratios, "number"),
            log_ratio=F.col("mean"),
            block_probability=compute_probability(0),
            low_probability=compute_probability(-CONFIDENCE_Z_SCORE),
            high_probability=compute_probability(CONFIDENCE_Z_SCORE),
        )

    def _gram_ratios(self, ngrams: DataFrame) -> DataFrame:
        can_broadcast = fits_broadcast(self.counts) and fits_broadcast(self.contexts)
        suffixes = _with_suffixes(ngrams, self.order)
        suffixes = lookup_join(
            suffixes, self.counts, ["edition", "suffix"], "left", can_broadcast
        )
        suffixes = lookup_join(
            suffixes, self.contexts, ["edition", "context"], "left", can_broadcast
        ).fillna(0)
        count_columns = [name for name in suffixes.columns if name.startswith(CLASSES)]
        counts_by_order = F.sort_array(
            F.collect_list(F.struct(F.length("suffix"), *count_columns))
        )
        log_p_accepted, log_p_rejected = (
            F.log(_interpolate_probability(F.col("steps"), name)) for name in CLASSES
        )
        has_both_classes = (
            F.least(*(F.col("steps")[0][f"{name}_total"] for name in CLASSES)) > 0
        )
        # Decimal sums are exact, so scores do not depend on row order.
        ratio = F.when(has_both_classes, log_p_rejected - log_p_accepted).cast(
            "decimal(8, 5)"
        )
        ngram_stats = suffixes.groupBy("edition", "gram").agg(
            counts_by_order.alias("steps")
        )
        return ngram_stats.withColumn("ratio", ratio).drop("steps")


def _assign_fold() -> Column:
    return (F.crc32(F.col("host").cast("binary")) % N_FOLDS).cast("int")


def _interpolate_probability(counts_by_order: Column, class_name: str) -> Column:
    """Apply Witten-Bell interpolation over increasing context lengths, from a uniform prior."""

    def interpolate(lower_order_prob: Column, counts: Column) -> Column:
        total = counts[f"{class_name}_total"]
        n_distinct = counts[f"{class_name}_kinds"]
        interpolated = (counts[class_name] + n_distinct * lower_order_prob) / (
            total + n_distinct
        )
        return F.when(total > 0, interpolated).otherwise(lower_order_prob)

    return F.aggregate(counts_by_order, F.lit(1 / _ALPHABET_SIZE), interpolate)


def fit_url_model(
    examples: DataFrame, order: int = 5, min_context_count: int = 3
) -> UrlModel:
    """Fit and calibrate on ``host``, ``address`` and ``rejected``, ignoring rows with nulls."""
    if order < 1:
        raise ValueError("order must be at least 1")
    examples = examples.select("host", "address", "rejected").dropna()
    class_counts = [
        F.count_if(~F.col("rejected")).alias("accepted"),
        F.count_if("rejected").alias("rejected"),
    ]
    ngrams = examples.select(
        "rejected", _assign_fold().alias("fold"), _char_ngrams(order).alias("gram")
    )
    ngrams = (
        ngrams.withColumn("gram", F.explode("gram"))
        .groupBy("fold", "gram")
        .agg(*class_counts)
    )
    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(N_FOLDS - 1)), F.col("fold")
    )
    counts = carry_over(
        _with_suffixes(ngrams.withColumn("edition", F.explode(other_folds)), order)
        .groupBy("edition", "suffix", "context")
        .agg(*(F.sum(name).alias(name) for name in CLASSES))
    )
    contexts = counts.groupBy("edition", "context").agg(
        *(
            F.when(F.sum(n) >= min_context_count, F.sum(n)).alias(f"{n}_total")
            for n in CLASSES
        ),
        *(F.count_if(F.col(name) > 0).alias(f"{name}_kinds") for name in CLASSES),
    )
    contexts = contexts.dropna(how="all", subset=[f"{name}_total" for name in CLASSES])
    model = UrlModel(order, counts.drop("context"), carry_over(contexts))
    return replace(
        model, calibration=_fit_platt_scaling(_build_histogram(model.score(examples)))
    )


def _build_histogram(scored_df: DataFrame) -> list[Row]:
    """Collect the weight of each class per log-ratio bin. The log scale keeps the bin count low.

    Pages from the same host are highly correlated, so n pages of one host and class get a combined
    weight of log2(1 + n).
    """
    ratio = F.round("log_ratio", _RATIO_DIGITS).alias("ratio")
    n_pages = F.sum("count").over(Window.partitionBy("host", "rejected"))
    weight = (F.col("count") / n_pages * F.log2(1 + n_pages)).cast("decimal(18, 12)")
    page_counts = scored_df.groupBy("host", "rejected", ratio).count().dropna()
    sums = (
        F.sum(F.when(in_class, F.col("weight")).otherwise(0)).cast("double").alias(name)
        for name, in_class in zip(CLASSES, (~F.col("rejected"), F.col("rejected")))
    )
    return sorted(
        page_counts.withColumn("weight", weight).groupBy("ratio").agg(*sums).collect()
    )


def _fit_platt_scaling(bins: list[Row]) -> Calibration | None:
    """Fit an increasing logistic curve by Newton's method, using Platt's smoothed targets."""
    accepted, rejected = (sum(row[name] for row in bins) for name in CLASSES)
    if not accepted or not rejected:
        return None
    neg_target = 1 / (accepted + 2)
    pos_target = (rejected + 1) / (rejected + 2)
    slope = intercept = 0.0
    for _ in range(50):
        weights, residuals = [], []
        for row in bins:
            prob = (1 + math.tanh((slope * row.ratio + intercept) / 2)) / 2
            weights.append((row.accepted + row.rejected) * prob * (1 - prob))
            residuals.append(
                row.accepted * (neg_target - prob) + row.rejected * (pos_target - prob)
            )
        w, wx, wxx = (_moment(bins, weights, power) for power in range(3))
        grad_intercept, grad_slope = (
            _moment(bins, residuals, power) for power in range(2)
        )
        w, wxx = w + 1e-6, wxx + 1e-6
        determinant = w * wxx - wx * wx
        slope += (w * grad_slope - wx * grad_intercept) / determinant
        intercept += (wxx * grad_intercept - wx * grad_slope) / determinant
    variance = wxx / determinant, -2 * wx / determinant, w / determinant
    return (
        Calibration(slope, intercept, variance) if slope > 0 and len(bins) > 1 else None
    )


def _moment(bins: list[Row], values: list[float], power: int) -> float:
    return math.fsum(value * row.ratio**power for row, value in zip(bins, values))
