"""Jobs that read and write text files. Each reads back and returns its output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators.dictionary import with_itemset_ranks
from basketloom.operators.mining import mine
from basketloom.plans import file_job, repair
from basketloom.plans.promotion import retrain_and_promote
from basketloom.plans.scans import export_transactions
from basketloom.queries import common
from basketloom.queries.common import export_text_files, format_array
from basketloom.queries.recommendations import recommend
from basketloom.runtime.workspace import new_scratch_path
from basketloom.sources import model_files as files
from basketloom.sources import text
from basketloom.sources.inputs import table_path
from basketloom.sources.tables import publish_parquet


def mine_and_recommend_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on the transaction and user files, recommending one item per user line."""
    input_dir = export_text_files(spark, data_dir, "transaction_lines", "user_lines")
    output_dir = new_scratch_path(spark, "run")
    file_job.mine_and_recommend_files(spark, input_dir, output_dir)
    return _read_output_recommendations(spark, output_dir)


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the main job after mining, resume from the saved model and return both output files."""
    input_dir = export_text_files(spark, data_dir, "transaction_lines", "user_lines")
    output_dir = new_scratch_path(spark, "run")
    file_job.FileJob(spark, input_dir, output_dir).resume(stop_after_mining=True)
    file_job.FileJob(spark, input_dir, output_dir).resume()
    return _read_output_files(
        spark, output_dir, files.ITEMSETS_FILE, files.RECOMMENDATIONS_FILE
    )


def recommend_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend one item per user line from the saved model files, without mining."""
    input_dir = export_text_files(spark, data_dir, *common.MODEL_TABLES, "user_lines")
    output_dir = new_scratch_path(spark, "run")
    file_job.recommend_from_saved_model(
        spark, input_dir, f"{input_dir}/{files.USERS_FILE}", output_dir
    )
    return _read_output_recommendations(spark, output_dir)


def repair_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber the saved model's ranks, drop invalid records and return the repaired lines."""
    input_dir = export_text_files(spark, data_dir, *common.MODEL_TABLES)
    output_dir = new_scratch_path(spark, "repaired")
    repair.repair_saved_model(spark, input_dir, output_dir)
    return _read_output_files(
        spark, output_dir, *(common.TEXT_FILES[name] for name in common.MODEL_TABLES)
    )


def retrain_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved and retrained models on users' later picks and report which is served."""
    input_dir = export_text_files(
        spark, data_dir, "transaction_lines", *common.MODEL_TABLES
    )
    users_path, picks_path = (
        table_path(data_dir, name) for name in ("user_lines", "user_picks")
    )
    registry = new_scratch_path(spark, "models")
    return retrain_and_promote(
        spark, input_dir, input_dir, users_path, picks_path, registry
    ).drop("version")


def write_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transaction file's frequent itemsets as sorted text, least frequent item first."""
    work_dir = export_text_files(spark, data_dir, "transaction_lines")
    model = mine(text.read_transactions(spark, f"{work_dir}/{files.TRANSACTIONS_FILE}"))
    path = f"{work_dir}/{files.ITEMSETS_FILE}"
    files.write_itemsets(model.itemsets, model.dictionary, path)
    return text.read_numbered_lines(spark, path)


def write_counted_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write frequent itemsets as sorted text, each followed by its count in square brackets."""
    model = mine(common.transactions(spark, data_dir))
    path = f"{new_scratch_path(spark, 'model')}/{files.COUNTED_ITEMSETS_FILE}"
    files.write_counted_itemsets(model.itemsets, model.dictionary, path)
    return text.read_numbered_lines(spark, path)


def write_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write recommendations to a single text file, one line per user in ID order."""
    output_dir = new_scratch_path(spark, "answers")
    path = f"{output_dir}/{files.RECOMMENDATIONS_FILE}"
    files.write_recommendations(recommend(spark, data_dir), path, user="user_id")
    return _read_output_recommendations(spark, output_dir)


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip a new model through its three text files and return itemsets, ranks and counts."""
    model = mine(common.transactions(spark, data_dir))
    model_dir = new_scratch_path(spark, "model")
    files.save_model(model.itemsets, model.dictionary, model_dir)
    loaded = files.load_model(spark, model_dir)
    ranked = with_itemset_ranks(loaded.itemsets, loaded.dictionary)
    return ranked.select(
        format_array("items"), format_array("ranked.rank", "ranks"), "freq"
    )


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction file into a basket table and return tokens and token counts per line."""
    work_dir = export_text_files(spark, data_dir, "transaction_lines")
    baskets = text.read_transactions(spark, f"{work_dir}/{files.TRANSACTIONS_FILE}")
    return publish_parquet(baskets, f"{work_dir}/baskets").select(
        format_array("items", "tokens"),
        F.size("items").alias("n_tokens"),
        F.size(F.array_distinct("items")).alias("n_distinct"),
    )


def read_user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and tokenize a directory of user files, numbering the lines in file order."""
    input_dir = export_text_files(spark, data_dir, "user_lines")
    baskets = text.read_user_baskets(spark, f"{input_dir}/{files.USERS_FILE}")
    return baskets.select("line_no", format_array("items", "tokens"))


def read_item_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read saved items that are both listed and ranked, quarantining other lines with a reason."""
    work_dir = export_text_files(spark, data_dir, "saved_item_ranks", "saved_item_list")
    ranks_path = f"{work_dir}/{files.ITEM_RANKS_FILE}"
    items_path = f"{work_dir}/{files.ITEM_LIST_FILE}"
    dictionary = files.read_item_dictionary(spark, ranks_path, items_path)
    publish_parquet(dictionary.rejected, f"{work_dir}/{file_job.REJECTED_LINES_FOLDER}")
    return dictionary.accepted


def read_counted_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved model's valid itemsets, quarantining other lines with a reason."""
    model_dir = export_text_files(spark, data_dir, *common.MODEL_TABLES)
    model = files.load_model(spark, model_dir)
    publish_parquet(model.rejected, f"{model_dir}/{file_job.REJECTED_LINES_FOLDER}")
    return common.format_itemsets(model.itemsets, "freq")


def export_scans_as_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export POS scans as a transaction file with one line per basket and items in scan order."""
    path = f"{new_scratch_path(spark, 'export')}/{files.TRANSACTIONS_FILE}"
    export_transactions(common.scans(spark, data_dir), path)
    return text.read_numbered_lines(spark, path)


def _read_output_files(spark: SparkSession, output: str, *names: str) -> DataFrame:
    file_dfs = (
        text.read_numbered_lines(spark, f"{output}/{name}").withColumn(
            "file_name", F.lit(name)
        )
        for name in names
    )
    return reduce(DataFrame.unionByName, file_dfs).select(
        "file_name", "line_no", "line"
    )


def _read_output_recommendations(spark: SparkSession, output: str) -> DataFrame:
    lines = text.read_numbered_lines(spark, f"{output}/{files.RECOMMENDATIONS_FILE}")
    return lines.withColumnRenamed("line", "recommendation")
