"""Similarity digests: fingerprints for estimating text overlap without the original texts.

The frequency of each entropy score is measured over the byte windows of a corpus. Each text is
represented by the windows with the locally rarest scores, which are the least likely to occur in
other texts by chance. These features are inserted into a chain of Bloom filters, and two chains are
compared by their bit overlap beyond that expected by chance (Roussev, 2010). Feature selection is
local, so an edit only affects nearby features.
"""

import zlib
from base64 import b64decode, b64encode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.llm import batches, bloom_chains
from basketloom.llm.bloom_chains import FILTER_BYTES, Chains
from basketloom.llm.frames import pack, unpack
from basketloom.llm.improbable_features import MAX_SCORE, ByteWindows

# Half the window size typically used for files, since many documents are only a few hundred bytes.
WINDOW_BYTES = 32

_NARROW_WINDOW_BYTES = 8
_SHORT_TEXT_WINDOWS = 3


@dataclass(frozen=True)
class FingerprintScheme:
    """The window size and the rank of each entropy score, where rank 0 is the rarest.

    Fingerprints are only comparable if their schemes are equal, so persist the scheme to
    fingerprint new texts later. Both fields are plain Python values.
    """

    ranks: tuple[int, ...]
    window_bytes: int = WINDOW_BYTES

    def __post_init__(self) -> None:
        _validate_window_bytes(self.window_bytes)
        if sorted(self.ranks) != list(range(MAX_SCORE + 1)):
            raise ValueError(f"ranks must hold each number from 0 to {MAX_SCORE} once")

    @property
    def tag(self) -> str:
        """The scheme's checksum, used as the prefix of its fingerprints."""
        return f"{zlib.crc32(np.array([self.window_bytes, *self.ranks], '<u2').tobytes()):08x}"

    def chains(self, texts: pa.Array) -> Chains:
        """Build each text's Bloom filter chain. Short texts have few windows, so add narrow ones."""
        lengths = pc.binary_length(texts).fill_null(0).to_numpy()
        short_indices = np.flatnonzero(
            lengths < _SHORT_TEXT_WINDOWS * self.window_bytes
        )
        rows, hashes = self._features(texts, self.window_bytes)
        short_rows, short_hashes = self._features(
            texts.take(short_indices), _NARROW_WINDOW_BYTES
        )
        rows = np.append(rows, short_indices[short_rows])
        hashes = np.append(hashes, short_hashes)
        sort_order = np.argsort(rows, kind="stable")
        return Chains.of(rows[sort_order], hashes[sort_order], len(texts))

    def _features(self, texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Select as features the windows that get at least a quarter of the possible votes."""
        return ByteWindows(texts, width).features(
            np.array(self.ranks), min_votes=width // 4
        )

    def spell(self, chains: Chains) -> pa.Array:
        """Serialize chains as fingerprints in the format ``<tag>:<base64-encoded filters>``."""
        tag = self.tag
        encoded = [f"{tag}:{b64encode(blob).decode()}" for blob in chains.blobs()]
        return pa.array(encoded, pa.string())


def fit_fingerprint_scheme(
    docs: DataFrame, window_bytes: int = WINDOW_BYTES
) -> FingerprintScheme:
    """Fit a scheme by ranking entropy scores by their window frequency in the ``text`` column.

    Ties are broken by descending entropy; in an empty table, all scores tie. Each task emits only
    one count per score.
    """
    _validate_window_bytes(window_bytes)

    def count_scores(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(MAX_SCORE + 1, np.int64)
        for batch in record_batches:
            for row_slice in batches.slice_by_text_bytes(batch["text"]):
                totals += ByteWindows(
                    batch["text"][row_slice], window_bytes
                ).score_counts()
        yield pa.record_batch(
            {"score": np.flatnonzero(totals), "windows": totals[totals > 0]}
        )

    partial_counts = docs.select(F.col("text").alias("text")).mapInArrow(
        count_scores, "score long, windows long"
    )
    counts = dict(partial_counts.groupBy("score").sum("windows").collect())
    rarest_first = sorted(
        range(MAX_SCORE + 1), key=lambda score: (counts.get(score, 0), -score)
    )
    return FingerprintScheme(tuple(np.argsort(rarest_first).tolist()), window_bytes)


def fingerprint_documents(
    docs: DataFrame,
    scheme: FingerprintScheme,
    compare_with: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a ``fingerprint`` of each row's full ``text``, about a tenth of the text's size.

    ``compare_with`` maps a name to another text column. Each entry adds ``<name>_fingerprint`` for
    that column and ``near_<name>``, its ``fingerprint_similarity`` to the row's ``fingerprint``.

    Identical texts get identical fingerprints. A null text is treated as empty, and a text of up to
    eight bytes is not subdivided, so it only matches exact duplicates. Rows are processed
    independently, without a shuffle: ids are ignored, duplicate rows are preserved, and an empty
    input gives an empty output. Existing columns with the same names as the new ones are replaced.
    """
    other_columns = dict(compare_with or {})
    output_types = {"fingerprint": "string"}
    for name in other_columns:
        output_types |= {
            f"{name}_fingerprint".lower(): "string",
            f"near_{name}".lower(): "double",
        }

    def compute_digests(texts: pa.Array, *other_texts: pa.Array) -> pa.Array:
        chains = scheme.chains(texts)
        fields = [scheme.spell(chains)]
        for other in map(scheme.chains, other_texts):
            fields += [
                scheme.spell(other),
                pa.array(bloom_chains.chain_similarity(chains, other)),
            ]
        return pa.StructArray.from_arrays(fields, list(output_types))

    def digest_in_slices(*columns: pa.Array) -> pa.Array:
        max_lengths = pc.max_element_wise(*map(pc.binary_length, columns))
        slices = batches.slice_by_size(max_lengths, batches.SLICE_BYTES)
        return pa.concat_arrays(
            [
                compute_digests(*(column[row_slice] for column in columns))
                for row_slice in slices
            ]
        )

    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in output_types.items()
    )
    digests = F.arrow_udf(digest_in_slices, schema)("text", *other_columns.values())
    packed = pack(docs, digests.alias("digests"))
    return unpack(packed, **{name: F.col("digests")[name] for name in output_types})


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate how much of one fingerprint's text is contained in the other's, from 0 to 1.

    The score is symmetric, 1 for identical texts, and high for an excerpt and its source. It is null
    if either fingerprint is null or malformed, or if they come from different schemes.
    """

    def compare(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        pairs = [
            tuple(map(_parse_fingerprint, pair))
            for pair in zip(left_values.to_pylist(), right_values.to_pylist())
        ]
        is_comparable = np.array(
            [bool(a and b) and a[0] == b[0] for a, b in pairs], bool
        )
        blobs_by_side = (
            [pairs[i][side][1] for i in np.flatnonzero(is_comparable)]
            for side in (0, 1)
        )
        scores = np.zeros(len(pairs))
        scores[is_comparable] = bloom_chains.chain_similarity(
            *map(Chains.from_blobs, blobs_by_side)
        )
        return pa.array(scores, mask=~is_comparable)

    def compare_in_slices(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        return batches.apply_in_slices(compare, left_values, right_values)

    return F.arrow_udf(compare_in_slices, "double")(left, right)


def _parse_fingerprint(fingerprint: str | None) -> tuple[str, bytes] | None:
    tag, _, encoded = (fingerprint or "").partition(":")
    try:
        blob = b64decode(encoded, validate=True)
    except ValueError:
        return None
    return (tag, blob) if blob and len(blob) % FILTER_BYTES == 0 else None


def _validate_window_bytes(window_bytes: int) -> None:
    if window_bytes not in range(8, 256, 8):
        raise ValueError("window_bytes must be a multiple of 8 from 8 to 248")
