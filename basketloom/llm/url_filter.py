"""URL filtering with explicit rules and a model fallback that blocks only at high confidence."""

import json
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.llm.url_model import fit_url_model
from basketloom.runtime.joins import fits_broadcast, lookup_join
from basketloom.runtime.workspace import carry_over

ALLOW, BLOCK = "allow", "block"
BY_RULE = "rule"
BY_MODEL = "model"
BY_DEFAULT = "default"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULES_SCHEMA = "array<struct<verdict: string, host: string, path: string>>"


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    labelled_df: DataFrame | None = None,
    order: int = 5,
    block_threshold: float = 0.5,
    id_column: str = "page_id",
) -> DataFrame:
    """Classify the ``url`` of each row as allowed or blocked.

    ``rules`` is a list, or a DataFrame of any size with the columns of ``UrlRule``. The longest
    matching rule applies, and block takes precedence on ties. URLs matched by a rule, plus those in
    ``labelled_df`` (``url`` and a boolean ``rejected``; null means unlabelled), are used to train
    two character n-gram models of the given ``order``. Top-level domains are stripped from the
    model input, so a rule for a few pages cannot bias the models against an entire TLD.

    Unmatched URLs are scored by models trained without their host. A URL is blocked if the lower
    confidence bound of its calibrated block probability is at least ``block_threshold``. If there
    is too little training data for a confident prediction either way, it is allowed by default.

    Returns ``id_column``, ``host`` (ASCII-lowercased), ``path``, ``rule`` (null if none matches),
    ``verdict``, ``decided_by`` (rule, model or default), ``log_ratio`` and ``block_probability``;
    the last two are null if no model could be fitted. A URL that is null or lacks ``://`` is scored
    with an empty host and path. Long URLs are not truncated. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input returns an empty DataFrame.
    """
    row_id = F.monotonically_increasing_id().alias("number")
    parsed_df = carry_over(
        pages.select(F.col(id_column).alias("id"), *_parse_host_and_path(), row_id)
    )
    matches = _match_longest_rules(
        parsed_df, _build_rule_table(pages.sparkSession, rules)
    )
    urls = parsed_df.join(matches, "number", "left").withColumn(
        "rejected", F.col("verdict") == BLOCK
    )
    urls = carry_over(urls.drop("number"))

    examples = urls.select("host", "path", "rejected")
    if labelled_df is not None:
        examples = examples.union(
            labelled_df.select(*_parse_host_and_path(), "rejected")
        )
    scored_df = fit_url_model(_with_address(examples), order).score(_with_address(urls))
    should_block = F.col("low_probability") >= block_threshold
    should_allow = F.col("high_probability") < block_threshold
    decided_by = F.when(F.col("rule").isNotNull(), BY_RULE).when(
        should_block | should_allow, BY_MODEL
    )
    return scored_df.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.when(should_block, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        decided_by.otherwise(BY_DEFAULT).alias("decided_by"),
        "log_ratio",
        "block_probability",
    )


def _parse_host_and_path() -> list[Column]:
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_PATH_PATTERN, group) for group in (1, 2))
    return [_ascii_lower(host).alias("host"), path.alias("path")]


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _with_address(urls: DataFrame) -> DataFrame:
    return urls.withColumn(
        "address", F.concat(F.regexp_replace("host", r"\.[^.]*\z", ""), "path")
    )


def _build_rule_table(
    spark: SparkSession, rules: Sequence[UrlRule] | DataFrame
) -> DataFrame:
    """Validate and deduplicate rules to one ``verdict`` per host ``suffix`` and path ``prefix``."""
    if not isinstance(rules, DataFrame):
        rules_json = json.dumps([UrlRule(*rule)._asdict() for rule in rules])
        rules = spark.range(1).select(
            F.inline(F.from_json(F.lit(rules_json), _RULES_SCHEMA))
        )
    if not rules.filter(
        ~F.col("verdict").isin(ALLOW, BLOCK).eqNullSafe(True)
    ).isEmpty():
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    grouped = rules.groupBy(
        _ascii_lower(F.col("host")).alias("suffix"), F.col("path").alias("prefix")
    )
    verdict = F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    return carry_over(grouped.agg(verdict.alias("verdict")))


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each matched URL ``number``.

    Each URL is expanded into its host suffixes, then into one path prefix per distinct prefix
    length among that suffix's rules. Joining on these keys avoids comparing a URL against the many
    rules that do not match.
    """

    def count_labels(host_column: str) -> Column:
        return F.regexp_count(host_column, F.lit(r"\.")) + 1

    can_broadcast = fits_broadcast(rules)
    max_depth = rules.agg(F.max(count_labels("suffix"))).first()[0] or 1
    depths = F.sequence(F.lit(1), F.least(count_labels("host"), F.lit(max_depth)))
    suffixes = urls.withColumn("depth", F.explode(depths))
    suffixes = suffixes.selectExpr(
        "number", "path", "substring_index(host, '.', -depth) as suffix"
    )
    prefix_lengths = rules.select(
        "suffix", F.length("prefix").alias("length")
    ).distinct()
    prefixes = lookup_join(suffixes, prefix_lengths, ["suffix"], small=can_broadcast)
    prefixes = prefixes.select(
        "number", "suffix", F.left("path", "length").alias("prefix")
    )
    rule = F.concat("suffix", "prefix").alias("rule")
    longest_match = F.max(
        F.struct(F.length(rule), F.col("verdict") == BLOCK, rule, "verdict")
    )
    matches = lookup_join(
        prefixes, rules, ["suffix", "prefix"], small=can_broadcast
    ).groupBy("number")
    return matches.agg(longest_match.alias("fit")).select(
        "number", "fit.rule", "fit.verdict"
    )
