"""Filter, deduplicate and decontaminate raw documents, then encode them as token IDs.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last return the same columns
as their input, including any extra ones. Every stage accepts an empty table and reads texts in
full, without truncation.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.llm.decontamination import drop_contaminated
from basketloom.llm.inputs import read_table
from basketloom.llm.pieces import UnigramTokenizer, encode_documents
from basketloom.llm.queries import HOLDOUT_CONDITION, PIECE_MODEL
from basketloom.llm.simhash import drop_near_duplicates
from basketloom.llm.substrings import drop_repeated_passages
from basketloom.llm.toxicity import fit_toxicity
from basketloom.llm.vocabularies import get_vocabulary_path
from basketloom.runtime.session import build_session
from basketloom.runtime.workspace import carry_over


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labelled documents and drop all documents it predicts as toxic.

    Predictions depend only on the text, so null IDs and duplicate rows get no special handling.
    Null text is treated as empty. Unless the labels include both toxic and clean documents, no
    model can be trained and all rows are kept.
    """
    train_labels = read_table(spark, sf_dir, "labels").filter(
        ~F.expr(HOLDOUT_CONDITION)
    )
    return fit_toxicity(docs, train_labels).drop_toxic(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near duplicates.

    Null and blank texts form one cluster. Duplicate rows are kept once, and rows with a null ID
    are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document, and recompute ``n_chars``.

    A document is dropped if all its words are removed. Null texts, short texts and rows with a null
    ID are unchanged. Duplicate rows receive identical edits.
    """
    return drop_repeated_passages(docs, min_words=13)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark question, verbatim or with different values.

    Substring dedup may have removed just enough of a question to prevent a match, so an edited
    document's original text in ``documents`` is also checked. Otherwise matching depends only on
    the text, regardless of IDs or duplicate rows. Rows with null text are kept.
    """
    benchmark, original_docs = (
        read_table(spark, sf_dir, name) for name in ("benchmark", "documents")
    )
    return drop_contaminated(docs, benchmark, original_docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids``, ``n_tokens`` and ``round_trip``. Null text gives null token IDs."""
    return encode_documents(
        docs, UnigramTokenizer.from_model_file(get_vocabulary_path(PIECE_MODEL))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is stored as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = carry_over(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write its result to a new folder."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
