"""Quality rules with statistically certified cutoffs, using only DataFrame operations.

Follows Angelopoulos et al., "Learn then Test" (2021). One split of the labelled texts is used to
propose a few sets of cutoffs, from lenient to strict. The rest is a holdout, used to compute an
exact binomial upper bound on each set's false rejection rate per stratum. Within a stratum, the
sets are tested in order, stopping at the first whose bound is too high. The error budget is split
evenly across strata (Bonferroni correction), so all guarantees hold simultaneously.
"""

from collections.abc import Sequence
from itertools import groupby
from statistics import median_high
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.llm.text_statistics import compute_text_statistics
from basketloom.runtime.joins import lookup_join
from basketloom.runtime.workspace import carry_over


class QualityRule(NamedTuple):
    """Rejects a text whose ``measure`` (SQL over its statistics) exceeds the selected cutoff."""

    name: str
    measure: str
    cutoffs: Sequence[float]


_RATIO_CUTOFFS = [n / 50 for n in range(1, 50)]
RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", _RATIO_CUTOFFS),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", _RATIO_CUTOFFS),
    QualityRule(
        "repeated_words", "try_divide(n_repeat_words, n_words)", _RATIO_CUTOFFS
    ),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", _RATIO_CUTOFFS),
    QualityRule("non_letters", "try_divide(n_non_letters, word_chars)", _RATIO_CUTOFFS),
    QualityRule("long_words", "try_divide(word_chars, n_words)", range(7, 31)),
    QualityRule("short_lines", "try_divide(n_lines, n_words)", _RATIO_CUTOFFS),
)
BASE_REJECTION_CONDITION = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"

# One set of cutoffs is proposed per cost: the rejected bad texts that offset one false rejection.
_FALSE_REJECTION_COSTS = (25, 5, 1)
# One in this many labelled texts goes to the proposal split; the rest form the holdout.
_PROPOSAL_SPLIT_MODULUS = 3
_BISECTION_ITERATIONS = 30


class QualityReport(NamedTuple):
    """Per-document verdicts and the certified cutoffs for each stratum."""

    verdicts: DataFrame
    thresholds: DataFrame


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Sequence[QualityRule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> QualityReport:
    """Evaluate each document against the base rules and its stratum's certified cutoffs.

    ``labels`` has ``doc_id`` and ``quality``: 1 for good, 0 for bad. With the given ``confidence``,
    in all strata simultaneously, the cutoffs reject at most ``max_false_rejection`` of the distinct
    good texts that pass the base rules. A stratum with too few labels to certify any cutoffs uses
    only the base rules.

    ``verdicts`` has one row per input row: ``doc_id``, the ``compute_text_statistics`` columns,
    ``base_failed``, ``kept`` and ``failed_rules``. Null or empty text fails the base rules, a
    measure equal to its cutoff passes, and null is a valid stratum. Null labels and ids are
    excluded from calibration, identical texts are deduplicated, and conflicting labels resolve to
    good. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    stratum = F.struct(*strata or [F.lit("all").alias("scope")]).alias("stratum")
    stats = compute_text_statistics(
        docs, "doc_id", stratum, F.xxhash64("text").alias("text_key")
    )
    stats = carry_over(stats).withColumn(
        "base_failed", F.expr(BASE_REJECTION_CONDITION)
    )

    labelled = carry_over(_get_labelled_texts(stats, labels, rules))
    in_proposal_split = F.pmod("text_key", F.lit(_PROPOSAL_SPLIT_MODULUS)) == 0
    proposals = _propose_cutoffs(labelled.filter(in_proposal_split), rules)
    thresholds = carry_over(
        _certify_cutoffs(
            labelled.filter(~in_proposal_split),
            proposals,
            max_false_rejection,
            1 - confidence,
        )
    )

    cutoffs = F.coalesce("cutoffs", _cutoff_map({}))
    verdicts = (
        lookup_join(stats, thresholds.select("stratum", "cutoffs"), ["stratum"], "left")
        .withColumn("failed_rules", _failed_rules(_measure_map(rules), cutoffs))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("stratum", "text_key", "cutoffs")
    )
    return QualityReport(verdicts, thresholds)


def binomial_upper_bound(failures: Column, trials: Column, alpha: float) -> Column:
    """Return the exact (Clopper-Pearson) upper bound on a failure rate at confidence ``1 - alpha``.

    The bound is found by bisection on the binomial CDF and rounded up.
    """

    def bisect_step(interval: Column, _: Column) -> Column:
        midpoint = (interval[0] + interval[1]) / 2
        below_bound = _log_binomial_cdf(failures, trials, midpoint) > F.log(
            F.lit(alpha)
        )
        lower_half = F.array(interval[0], midpoint)
        upper_half = F.array(midpoint, interval[1])
        return F.when(below_bound, upper_half).otherwise(lower_half)

    steps = F.sequence(F.lit(1), F.lit(_BISECTION_ITERATIONS))
    return F.aggregate(steps, F.array(F.lit(0.0), F.lit(1.0)), bisect_step)[1]


def _log_binomial_cdf(failures: Column, trials: Column, rate: Column) -> Column:
    """Compute the binomial CDF in log space, since the first terms underflow for many trials."""

    def add_term(acc: Column, k: Column) -> Column:
        term = acc[0] + F.log((trials - k + 1) / k * rate / (1 - rate))
        total = F.greatest(term, acc[1]) + F.log1p(F.exp(-F.abs(term - acc[1])))
        return F.when(k > 0, F.array(term, total)).otherwise(acc)

    first_term = trials * F.log1p(-rate)
    return F.aggregate(
        F.sequence(F.lit(0), failures), F.array(first_term, first_term), add_term
    )[1]


def _measure_map(rules: Sequence[QualityRule]) -> Column:
    values = F.array(*(F.expr(rule.measure).cast("double") for rule in rules))
    return F.map_from_arrays(F.lit([rule.name for rule in rules]), values)


def _cutoff_map(cutoffs: dict[str, float]) -> Column:
    entries = (
        F.lit(part)
        for name, cutoff in cutoffs.items()
        for part in (name, float(cutoff))
    )
    return F.create_map(*entries).cast("map<string, double>")


def _failed_rules(measures: Column, cutoffs: Column) -> Column:
    exceeded = F.map_zip_with(
        measures, cutoffs, lambda _, measure, cutoff: measure > cutoff
    )
    return F.map_keys(F.map_filter(exceeded, lambda _, failed: failed))


def _get_labelled_texts(
    stats: DataFrame, labels: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Return the distinct labelled texts that pass the base rules.

    Duplicates are removed because they are not independent trials.
    """
    labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    return (
        stats.filter(~F.col("base_failed"))
        .join(labels_by_doc.agg((F.max("quality") == 1).alias("good")), "doc_id")
        .groupBy("stratum", "text_key")
        .agg(
            F.bool_or("good").alias("good"),
            F.any_value(_measure_map(rules)).alias("measures"),
        )
    )


def _propose_cutoffs(
    labelled: DataFrame, rules: Sequence[QualityRule]
) -> list[dict[str, float]]:
    """For each false rejection cost, pick each rule's cutoff with the best positive gain, if any.

    The histogram collected to the driver has at most one row per rule and cutoff.
    """
    grids = {rule.name: sorted(map(float, rule.cutoffs)) for rule in rules}
    grid = F.map_from_arrays(F.lit(list(grids)), F.lit(list(grids.values())))[
        F.col("rule")
    ]
    n_exceeded = F.size(F.filter(grid, lambda cutoff: F.col("value") > cutoff))
    histogram = (
        labelled.select("good", F.explode("measures").alias("rule", "value"))
        .groupBy("rule", n_exceeded.alias("exceeded"))
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    proposals: dict[int, dict[str, float]] = {
        cost: {} for cost in _FALSE_REJECTION_COSTS
    }
    for name, rows in groupby(sorted(histogram.collect()), lambda row: row.rule):
        bins = list(rows)
        for cost, cutoffs in proposals.items():
            gains = {
                cutoff: sum(
                    row.bad - cost * row.good for row in bins if row.exceeded > index
                )
                for index, cutoff in enumerate(grids[name])
            }
            if (max_gain := max(gains.values())) > 0:
                cutoffs[name] = median_high(
                    c for c, gain in gains.items() if gain == max_gain
                )
    return list(proposals.values())


def _certify_cutoffs(
    holdout: DataFrame, proposals: list[dict[str, float]], max_rate: float, alpha: float
) -> DataFrame:
    """Select each stratum's certified proposal with the fewest errors, the most lenient on ties."""
    n_strata = max(holdout.select("stratum").distinct().count(), 1)
    candidates = F.array(*map(_cutoff_map, proposals))
    good = F.col("good")
    rejected = F.size(_failed_rules(F.col("measures"), F.col("cutoffs"))) > 0
    risk_bound = binomial_upper_bound(
        F.col("good_rejected"), F.col("n_good"), alpha / n_strata
    )
    proposal_window = Window.partitionBy("stratum").orderBy("proposal")
    error_rank_window = Window.partitionBy("stratum").orderBy(
        F.col("good_rejected") - F.col("bad_rejected"), "proposal"
    )
    return (
        holdout.select("*", F.posexplode(candidates).alias("proposal", "cutoffs"))
        .groupBy("stratum", "proposal")
        .agg(
            F.count_if(good).alias("n_good"),
            F.count_if(good & rejected).alias("good_rejected"),
            F.count_if(~good).alias("n_bad"),
            F.count_if(~good & rejected).alias("bad_rejected"),
        )
        .withColumn("risk_bound", risk_bound)
        .withColumn("certified", F.max("risk_bound").over(proposal_window) <= max_rate)
        .filter("certified")
        .withColumn("place", F.row_number().over(error_rank_window))
        .filter("place = 1")
        .withColumn("cutoffs", candidates[F.col("proposal")])
        .drop("proposal", "certified", "place")
    )
