"""Table-based main job: build a model and recommendations from (basket, item) rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.operators.mining import mine_rows
from basketloom.operators.recommend import NO_ANSWER, Recommender
from basketloom.operators.rules import kept_rules
from basketloom.operators.support import Support
from basketloom.runtime.joins import estimate_salt_count
from basketloom.sources.inputs import require_columns
from basketloom.sources.tables import publish_parquet


def mine_and_recommend_tables(
    table: DataFrame,
    basket_column: str,
    item_column: str,
    min_support: float,
    output_folder: str,
    id_column: str | None = None,
    marker: str = NO_ANSWER,
) -> DataFrame:
    """Mine a long-format table and recommend one additional item per basket.

    Each row is one occurrence of an item. If ``id_column`` is given, duplicate rows with the same
    ID count once. Rows with a null basket or item are dropped. Overwrites the Parquet tables
    ``dictionary``, ``itemsets``, ``rules`` and ``recommendations``, and returns the last of these.
    """
    support = Support.of(min_support)
    columns = [basket_column, item_column, *([id_column] if id_column else [])]
    require_columns(table, columns)

    rows = table.select(*columns).toDF(*["basket", "item", "id"][: len(columns)])
    rows = rows.dropna(subset=["basket", "item"])
    model, baskets = mine_rows(
        _deduplicate_by_basket(rows) if id_column else rows, "basket", support
    )

    publish_parquet(model.dictionary, f"{output_folder}/dictionary")
    itemsets = publish_parquet(model.itemsets, f"{output_folder}/itemsets")
    rules = publish_parquet(kept_rules(itemsets), f"{output_folder}/rules")
    recommendations = Recommender(rules, marker=marker).recommend(baskets, ["basket"])
    recommendations = recommendations.withColumnRenamed("basket", basket_column)
    return publish_parquet(recommendations, f"{output_folder}/recommendations")


def _deduplicate_by_basket(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and partition by basket in one shuffle, salting very large baskets.

    Downstream steps can then aggregate each unsalted basket locally and shuffle it as one row.
    """
    salted = rows.withColumn(
        "salt", F.pmod(F.xxhash64("id"), estimate_salt_count(rows, ["basket"]))
    )
    return salted.repartition("basket", "salt").distinct()
