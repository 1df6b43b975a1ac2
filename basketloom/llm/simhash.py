"""Near-duplicate detection using SimHash fingerprints and a Gray-order index."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.llm.components import find_connected_components
from basketloom.llm.frames import pack, unpack
from basketloom.llm.gray_index import find_spanning_edges
from basketloom.runtime.joins import lookup_join, skewed_join
from basketloom.runtime.workspace import carry_over

HASH_SEED = 42

# Must stay below 2 ** 16 so that per-batch bit counts fit in uint16.
_SHINGLES_PER_BATCH = 60_000


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle of
    ``shingle_words`` words is joined with spaces and hashed with XXH64; a shorter text is a single
    shingle. A bit is set if more than half of the hashes set it. Null or blank text gives 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        text_bytes = (value.as_py() or b"" for value in texts.cast(pa.binary()))
        return pa.array(
            [_fingerprint(value, shingle_words) for value in text_bytes], pa.int64()
        )

    return F.arrow_udf(fingerprint_batch, "long")(text)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Fingerprints are deduplicated before the search, so
    large groups of exact duplicates do not slow it down.

    Null and blank texts share fingerprint 0 and form one group. A row with a null id gets a
    fingerprint, but no edges and a null component. Duplicate rows are preserved. Texts are never
    truncated, other columns are ignored, and empty input gives an empty result.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = carry_over(docs.select(F.col("doc_id").cast("long"), fingerprint))
    nodes = fingerprints.dropna().groupBy("fingerprint")
    nodes = carry_over(nodes.agg(F.min("doc_id").alias("id"), F.count("*").alias("n")))
    roots = find_connected_components(find_spanning_edges(nodes, max_distance)).toDF(
        "id", "root"
    )
    duplicate_roots = (
        nodes.join(roots, "id", "left")
        .filter((F.col("n") > 1) | F.col("root").isNotNull())
        .select("fingerprint", F.coalesce("root", "id").alias("root"))
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    joined_df = skewed_join(fingerprints, duplicate_roots, ["fingerprint"], "left")
    return joined_df.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Ties are broken by keeping the text that sorts first. Rows with a null id belong to no group and
    are always kept. Only ids with rows to drop are joined to the documents, so no text is shuffled
    as long as those ids can be broadcast.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    is_root = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("leads")
    ids = (
        groups.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(is_root, F.count("*").alias("n_rows"))
    )
    dup_ids = carry_over(ids.filter("not leads or n_rows > 1"))

    rows = pack(docs, F.col("doc_id").cast("long"))
    unaffected_df = lookup_join(rows, dup_ids.select("doc_id"), ["doc_id"], "left_anti")
    tied_df = lookup_join(
        rows, dup_ids.filter("leads").select("doc_id"), ["doc_id"], "left_semi"
    )
    deduped_df = tied_df.groupBy("doc_id").agg(
        F.min_by("row", F.struct("row.text")).alias("row")
    )
    return unpack(unaffected_df).union(unpack(deduped_df))
