"""Train a new model and promote it only if it outperforms the currently served model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators.baskets import tokenize_baskets
from basketloom.operators.mining import mine
from basketloom.operators.recommend import Recommender
from basketloom.operators.rules import kept_rules
from basketloom.operators.support import DEFAULT_SUPPORT
from basketloom.runtime.workspace import materialize
from basketloom.sources import model_files as files
from basketloom.sources.folders import Location
from basketloom.sources.inputs import SCHEMAS, read_validated_parquet
from basketloom.sources.tables import Table
from basketloom.sources.text import content_digest, find_text_input, read_transactions

SAVED, NEW = "saved", "new"


class ModelRegistry:
    """A registry of rule versions, evaluation reports and the currently served version.

    Artifacts are content-addressed, so writes are idempotent. A single metadata record points to
    the served version and its recommendations, and is replaced atomically.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._root = Location(spark, folder)
        self.record = Table(spark, f"{folder}/served")

    def store(self, kind: str, label: str, rows: DataFrame) -> str:
        """Write ``rows`` under ``kind`` unless already stored, and return the artifact name."""
        name = f"{kind}/{label}-{content_digest(rows).replace(':', '_')}"
        if not (self._root / name).exists():
            (self._root / name).publish_folder(rows.write.parquet)
        return name

    def read(self, name: str) -> DataFrame:
        """Read a stored artifact by name."""
        return self.spark.read.parquet((self._root / name).path)

    def served(self) -> dict[str, str]:
        """Return the served ``model`` and its ``rules`` and ``answers`` artifact names; empty if none.

        ``rival`` names the previously served rules, or the current rules if they were the first.
        """
        return self.record.read().first().asDict() if self.record.exists() else {}

    def serve(self, model: str, rules: str, recommendations: DataFrame) -> None:
        """Promote a stored version and its recommendations. No-op if they are already served."""
        current = self.served()
        desired = {"model": model, "rules": rules, "rival": current.get("rules", rules)}
        if current.get("rules") == rules:
            desired |= current
        desired["answers"] = self.store("answers", desired["model"], recommendations)
        if desired != current:
            fields = (F.lit(value).alias(name) for name, value in desired.items())
            self.record.replace(self.spark.range(1).select(*fields))


def retrain_and_promote(
    spark: SparkSession,
    input_folder: str,
    model_folder: str,
    users_path: str,
    picks_path: str,
    output_folder: str,
    min_support: float = DEFAULT_SUPPORT,
    num_partitions: int = 0,
) -> DataFrame:
    """Mine a new model from a folder's transaction file and promote it if it beats the baseline.

    ``users_path`` and ``picks_path`` are Parquet tables of user lines and the items those users
    added later. Models are scored by hits (recommendations the user picked); ties keep the baseline.
    Return one row of evaluation counts per ``model``, with an ``is_served`` flag.

    The baseline is the model served by the ``ModelRegistry`` at ``output_folder``; ``model_folder``
    only bootstraps an empty registry. If the new model is already served, it is re-evaluated
    against its predecessor.
    """
    transactions_path = find_text_input(spark, input_folder, files.TRANSACTIONS_FILE)
    users = tokenize_baskets(
        read_validated_parquet(spark, users_path, SCHEMAS["user_lines"])
    )
    picks = read_validated_parquet(spark, picks_path, SCHEMAS["user_picks"])
    registry = ModelRegistry(spark, output_folder)
    versions, recommendations, n_rules = {}, {}, {}

    def load_candidate(model: str, version: str) -> None:
        if versions.get(model) != version:
            rules = registry.read(version)
            versions[model], n_rules[model] = version, rules.count()
            recommendations[model] = materialize(
                Recommender(rules).recommend(users, ["user_id"])
            )

    if not registry.served():
        saved_rules = kept_rules(files.load_model(spark, model_folder).itemsets)
        load_candidate(SAVED, registry.store("versions", SAVED, saved_rules))
        registry.serve(SAVED, versions[SAVED], recommendations[SAVED])
    new_model = mine(
        read_transactions(spark, transactions_path),
        min_support,
        num_partitions=num_partitions,
    )
    load_candidate(NEW, registry.store("versions", NEW, kept_rules(new_model.itemsets)))
    served = registry.served()
    load_candidate(
        SAVED, served["rival" if served["rules"] == versions[NEW] else "rules"]
    )

    report = materialize(_head_to_head(recommendations, picks, versions, n_rules))
    report = registry.read(registry.store("tests", "test", report))
    hits = dict(report.select("model", "n_hits").collect())
    best_model = NEW if hits[NEW] > hits[SAVED] else SAVED
    registry.serve(best_model, versions[best_model], recommendations[best_model])
    return report.withColumn(
        "is_served", F.col("version") == registry.served()["rules"]
    )


def _head_to_head(
    recommendations: dict[str, DataFrame],
    picks: DataFrame,
    versions: dict[str, str],
    n_rules: dict[str, int],
) -> DataFrame:
    """Compute evaluation counts for both models over users with at least one pick."""
    eval_df = picks.dropna().distinct()
    flags = []
    for model, model_recs in recommendations.items():
        prediction = F.when(
            F.col("confidence").isNotNull(), F.col("recommendation")
        ).alias(model)
        eval_df = eval_df.join(model_recs.select("user_id", prediction), "user_id")
        flags.append(F.bool_or(F.col(model).isNotNull()).alias(f"{model}_answers"))
        flags.append(
            F.bool_or(F.col(model).eqNullSafe(F.col("item"))).alias(f"{model}_hits")
        )
    metric_structs = (
        F.struct(
            F.lit(model).alias("model"),
            F.lit(versions[model]).alias("version"),
            F.lit(n_rules[model]).cast("long").alias("n_rules"),
            F.count("*").alias("n_judged"),
            F.count_if(f"{model}_answers").alias("n_answered"),
            F.count_if(f"{model}_hits").alias("n_hits"),
            F.count_if(F.col(f"{model}_hits") & ~F.col(f"{other_model}_hits")).alias(
                "n_sole_hits"
            ),
        )
        for model, other_model in ((SAVED, NEW), (NEW, SAVED))
    )
    user_flags = eval_df.groupBy("user_id").agg(*flags)
    return user_flags.agg(F.array(*metric_structs).alias("rows")).select(
        F.inline("rows")
    )
