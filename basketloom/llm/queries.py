"""Predefined queries that each apply one text operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.llm import filter_audit
from basketloom.llm.decontamination import flag_contaminated
from basketloom.llm.frames import extract_words
from basketloom.llm.html_text import extract_main_text
from basketloom.llm.inputs import read_table
from basketloom.llm.pieces import UnigramTokenizer, encode_documents
from basketloom.llm.quality import evaluate_quality
from basketloom.llm.sharding import assign_shards, make_shard_names, write_shards
from basketloom.llm.simhash import find_near_duplicate_groups
from basketloom.llm.substrings import remove_repeated_passages
from basketloom.llm.toxicity import fit_toxicity
from basketloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from basketloom.llm.vocabularies import get_vocabulary_path
from basketloom.runtime.workspace import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
N_SHARDS = 64
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Hold out the labels of one in five documents from training, so scores can be evaluated on them.
HOLDOUT_CONDITION = "crc32(cast(cast(doc_id as string) as binary)) % 5 = 0"


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents and return per-document statistics."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_passages(docs, min_words=13)
    return deduplicated.withColumn("kept", extract_words(F.col("text"))).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
        "longest_repeat",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the first document in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to balanced, stable shards and return the shard assignments."""
    assigned = assign_shards(
        read_table(spark, data_dir, "documents"), make_shard_names(N_SHARDS)
    )
    written = write_shards(assigned, new_scratch_path(spark, "shards"))
    return written.select("doc_id", "slot", "shard", "n_chars")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~F.expr(HOLDOUT_CONDITION))
    )
    held_out = F.expr(HOLDOUT_CONDITION).alias("held_out")
    return model.score(docs).select("doc_id", held_out, "score", "predicted")


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the same text."""
    tokenizer = UnigramTokenizer.from_model_file(
        get_vocabulary_path(PIECE_MODEL, tokenizer_dir)
    )
    encoded = encode_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return encoded.select("doc_id", "n_tokens", "round_trip", "token_ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def url_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL, falling back to similarity when no rule matches."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark question, verbatim or with different values."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document, using cutoffs with at most 5% false rejections per language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts = evaluate_quality(docs, labels).verdicts
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of five filters removes per source, for all 120 filter orderings."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    text = F.col("text")
    filters = {
        "A": filter_audit.too_short(text, min_words=200),
        "B": filter_audit.too_repetitive(text, min_percent=50),
        "C": filter_audit.too_many_capitals(text, max_percent=2),
        "D": filter_audit.contains_any(text, "#$%&*|"),
    }
    audit = filter_audit.audit_filters(docs, filters, labels, duplicate_filter="E")
    return audit.orders(separator="")
