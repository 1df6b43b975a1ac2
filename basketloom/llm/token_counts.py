"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas.

Totals are additive, so a batch of changes reduces to positive and negative deltas. A commit
processes only the batch plus one row per group; the full corpus is never recounted.
"""

import re
from base64 import b64decode
from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.llm import batches
from basketloom.llm.frames import pack, unpack
from basketloom.sources.folders import Location

GROUP_COLUMNS = ["source", "lang", "tokenizer"]
MEASURE_COLUMNS = ["n_docs", "n_bytes", "n_tokens"]
TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_bytes long, n_tokens long"

# Pre-tokenization pattern used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Unicode whitespace. The pattern matches a run of it, except the last character if text follows.
_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_GAP_CHARS = 1_000
_LONG_GAP = re.compile(
    f"(?<![{_SPACES}])([{_SPACES}]{{{_LONG_GAP_CHARS},}})(?![^{_SPACES}])"
)


def count_tokens(docs: DataFrame, rank_files: Mapping[str, str | Path]) -> DataFrame:
    """Return one row per document and tokenizer, with ``tokenizer``, ``n_bytes`` and ``n_tokens``.

    ``rank_files`` maps each tokenizer version to its byte-level BPE rank file. ``text`` is dropped,
    existing columns with the output names are replaced, and all others pass through. Null or empty
    text has 0 tokens. Texts are never truncated, and rows are not deduplicated.
    """
    versions = list(rank_files)
    vocabularies = [_read_ranks(rank_files[version]) for version in versions]

    def count_partition_tokens(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counters = list(map(_TokenCounter, vocabularies))
        for texts in text_batches:
            yield batches.apply_in_slices(partial(_count_batch_tokens, counters), texts)

    counts = pack(
        docs, F.arrow_udf(count_partition_tokens, "array<long>")("text").alias("counts")
    )
    return unpack(
        counts.select("row", F.posexplode_outer("counts").alias("version", "n_tokens")),
        tokenizer=F.lit(versions)[F.col("version")],
        n_bytes=F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long"),
        n_tokens=F.col("n_tokens"),
    ).drop("text")


def _read_ranks(path: str | Path) -> dict[bytes, int]:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {b64decode(token): int(rank) for token, rank in lines}


class _TokenCounter:
    """Counts tokens, encoding long whitespace runs separately as they overflow tiktoken's regex."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._encode = self._encoder(SPLIT_PATTERN)
        self._encode_piece = None

    def count(self, text: str) -> int:
        if len(text) < _LONG_GAP_CHARS:
            return len(self._encode(text))
        parts = _LONG_GAP.split(text)
        if len(parts) > 1 and self._encode_piece is None:
            self._encode_piece = self._encoder("(?s).+")
        gap_tokens = (self._encode_piece(gap) for gap in parts[1::2])
        return sum(map(len, map(self._encode, parts[::2]))) + sum(map(len, gap_tokens))

    def _encoder(self, pattern: str) -> Callable[[str], list[int]]:
        bpe = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )
        return bpe.encode_ordinary


def _count_batch_tokens(counters: list[_TokenCounter], texts: pa.Array) -> pa.Array:
    segments = batches.split_segments(texts)
    vocab = segments.vocabulary.to_numpy(False)
    counts = (
        np.fromiter(map(counter.count, vocab), np.int64, len(vocab))
        for counter in counters
    )
    totals = np.stack(
        [segments.row_sums(n_tokens[segments.codes]) for n_tokens in counts], axis=1
    )
    return batches.to_list_array(
        totals.ravel(), np.arange(len(texts) + 1) * len(counters)
    )


def compute_signed_deltas(
    inserted: DataFrame | None = None,
    deleted: DataFrame | None = None,
    revised: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Compute a batch's net change to each group's totals, as ``TOTALS_SCHEMA``.

    The inputs come from ``count_tokens``. ``revised`` holds the rows before and after an update,
    which may change a document's count as well as its source or language. A null source or
    language forms its own group. Groups with no net change are omitted.
    """
    before, after = revised or (None, None)
    changes = [(inserted, 1), (after, 1), (deleted, -1), (before, -1)]
    deltas = [
        df.select(*GROUP_COLUMNS, *_signed_measures(sign))
        for df, sign in changes
        if df is not None
    ]
    if not deltas:
        raise ValueError("a batch needs inserted, deleted or revised rows")
    return _aggregate_deltas(reduce(DataFrame.unionByName, deltas))


def _signed_measures(sign: int) -> list[Column]:
    values = [F.lit(1), F.col("n_bytes"), F.col("n_tokens")]
    return [
        (sign * F.zeroifnull(value)).alias(name)
        for name, value in zip(MEASURE_COLUMNS, values)
    ]


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    sums = deltas.groupBy(*GROUP_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in MEASURE_COLUMNS)
    )
    return sums.filter(" or ".join(f"{name} != 0" for name in MEASURE_COLUMNS))


class TokenRollup:
    """Token totals stored in a directory and updated exactly once per batch id.

    A commit writes the new totals, then publishes a small manifest with their path and all
    committed batch ids. A failure before publishing leaves the previous totals in effect. Deltas
    are commutative, so batches may arrive in any order. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._root = Location(spark, path)

    def totals(self) -> DataFrame:
        """Return the current totals, as ``TOTALS_SCHEMA``. Empty before the first commit."""
        return self._totals(self._latest())

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply ``compute_signed_deltas`` output, or return False if already committed."""
        latest = self._latest()
        if batch_id in latest["batches"]:
            return False
        manifest = {
            "batches": [*latest["batches"], batch_id],
            "totals": f"totals/{uuid4().hex}",
        }
        totals = _aggregate_deltas(
            self._totals(latest).unionByName(
                deltas.select(*GROUP_COLUMNS, *MEASURE_COLUMNS)
            )
        )
        totals.write.parquet((self._root / manifest["totals"]).path)
        (self._root / "commits" / f"{len(manifest['batches']):010d}.json").publish_json(
            manifest
        )
        return True

    def _latest(self) -> dict:
        commits_dir = self._root / "commits"
        names = commits_dir.names()
        return (
            (commits_dir / names[-1]).read_json()
            if names
            else {"batches": [], "totals": None}
        )

    def _totals(self, manifest: dict) -> DataFrame:
        if manifest["totals"] is None:
            return self.spark.createDataFrame([], TOTALS_SCHEMA).limit(0)
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(
            (self._root / manifest["totals"]).path
        )
