"""The main file-based job: mine transactions, then generate a recommendation per user line."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators.mining import ItemsetModel, mine
from basketloom.operators.recommend import NO_ANSWER, recommend
from basketloom.operators.support import DEFAULT_SUPPORT, Support
from basketloom.sources import model_files as files
from basketloom.sources.folders import Location
from basketloom.sources.tables import publish_parquet
from basketloom.sources.text import (
    content_digest,
    find_text_input,
    read_lines,
    read_transactions,
    read_user_baskets,
)

MODEL_FOLDER = "model"
REJECTED_LINES_FOLDER = "rejected_model_lines"
_STAMP_FILE = "_MADE_FROM.json"


@dataclass(frozen=True)
class FileJob:
    """Read transactions and users from one folder and write itemsets and recommendations to another.

    Each output is written atomically. If ``single_file`` is false, it is left as part files ordered
    by name. A positive ``num_partitions`` repartitions the transactions, which is needed for a
    single gzipped file because gzip is not splittable.
    """

    spark: SparkSession
    input_folder: str
    output_folder: str
    min_support: float = DEFAULT_SUPPORT
    marker: str = NO_ANSWER
    single_file: bool = True
    num_partitions: int = 0

    def __post_init__(self) -> None:
        Support(self.min_support)

    def run(self) -> None:
        """Run the full job, failing fast if an input is missing or an output already exists."""
        transactions = self._input(files.TRANSACTIONS_FILE)
        users = self._input(files.USERS_FILE)
        itemsets_output = self._output(files.ITEMSETS_FILE)
        recs_output = self._output(files.RECOMMENDATIONS_FILE)
        itemsets_output.require_absent()
        recs_output.require_absent()

        model = self._mine(transactions)
        files.write_itemsets(
            model.itemsets, model.dictionary, itemsets_output.path, self.single_file
        )
        self._write_answers(
            read_user_baskets(self.spark, users), model.itemsets, recs_output.path
        )

    def resume(self, stop_after_mining: bool = False) -> list[str]:
        """Run the remaining steps and return the names of the outputs written by this run.

        The model is saved with its counts so later runs can skip mining. An output is reused
        only if it is complete and was built from the same input and settings.
        """
        transactions = self._input(files.TRANSACTIONS_FILE)
        users = self._input(files.USERS_FILE)
        fingerprint = {
            "transactions": content_digest(read_lines(self.spark, transactions)),
            "min_support": self.min_support,
        }

        @cache
        def load_model() -> files.SavedModel:
            return files.load_model(self.spark, self._output(MODEL_FOLDER).path)

        def save_model(path: str) -> None:
            model = self._mine(transactions)
            files.save_model(model.itemsets, model.dictionary, path)

        def write_itemsets(path: str) -> None:
            files.write_itemsets(
                load_model().itemsets, load_model().dictionary, path, self.single_file
            )

        written_outputs = self._ensure(MODEL_FOLDER, fingerprint, save_model)
        written_outputs += self._ensure(
            files.ITEMSETS_FILE, fingerprint, write_itemsets
        )
        if stop_after_mining:
            return written_outputs
        baskets = read_user_baskets(self.spark, users)
        return written_outputs + self._ensure(
            files.RECOMMENDATIONS_FILE,
            {**fingerprint, "users": content_digest(baskets), "marker": self.marker},
            lambda path: self._write_answers(baskets, load_model().itemsets, path),
        )

    def _input(self, name: str) -> str:
        return find_text_input(self.spark, self.input_folder, name)

    def _mine(self, transactions: str) -> ItemsetModel:
        baskets = read_transactions(self.spark, transactions)
        return mine(baskets, self.min_support, num_partitions=self.num_partitions)

    def _output(self, name: str) -> Location:
        return Location(self.spark, self.output_folder) / name

    def _write_answers(self, users: DataFrame, itemsets: DataFrame, path: str) -> None:
        recommendations = recommend(users, itemsets, ["line_no"], self.marker)
        files.write_recommendations(recommendations, path, single_file=self.single_file)

    def _ensure(
        self, name: str, fingerprint: dict, write: Callable[[str], None]
    ) -> list[str]:
        target = self._output(name)
        fingerprint_file = target / _STAMP_FILE
        if (
            target.is_finished()
            and fingerprint_file.exists()
            and fingerprint_file.read_json() == fingerprint
        ):
            return []

        def write_with_fingerprint(path: str) -> None:
            write(path)
            (Location(self.spark, path) / _STAMP_FILE).publish_json(fingerprint)

        target.publish_folder(write_with_fingerprint, replace=True)
        return [name]


def mine_and_recommend_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    min_support: float = DEFAULT_SUPPORT,
) -> None:
    """Run ``FileJob`` once with its default settings."""
    FileJob(spark, input_folder, output_folder, min_support).run()


def recommend_from_saved_model(
    spark: SparkSession,
    model_folder: str,
    users_path: str,
    output_folder: str,
    marker: str = NO_ANSWER,
    single_file: bool = True,
) -> None:
    """Write recommendations for a user file from a saved model, plus a table of invalid model lines."""
    Location(spark, users_path).require_present()
    target = Location(spark, output_folder) / files.RECOMMENDATIONS_FILE
    target.require_absent()

    model = files.load_model(spark, model_folder)
    publish_parquet(model.rejected, f"{output_folder}/{REJECTED_LINES_FOLDER}")
    recommendations = recommend(
        read_user_baskets(spark, users_path), model.itemsets, ["line_no"], marker
    )
    files.write_recommendations(recommendations, target.path, single_file=single_file)
