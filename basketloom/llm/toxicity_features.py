"""Dense text features for the toxicity model, and the lexicon used to compute them.

A term is either a whole word (stored with a trailing space) or a stem (a short word prefix).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.llm import batches
from basketloom.llm.frames import ROW_KEY, pack, row_key
from basketloom.llm.screening import join_findings
from basketloom.llm.word_lists import INSULTS, SECOND_PERSON
from basketloom.runtime.joins import fits_broadcast, salted_join
from basketloom.runtime.workspace import carry_over

FEATURES = (
    "abusive_density",
    "abusive_words",
    "insult_density",
    "strong_term_density",
    "weak_term_density",
    "second_person_density",
    "second_person_proximity",
    "capital_word_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

# Labelled texts are split into folds, with one lexicon variant ("edition") per held-out fold.
# Training texts use their out-of-fold edition, like unseen text, to avoid label leakage.
N_FOLDS = 8
FULL_LEXICON_FOLD = N_FOLDS

STEM_LENGTHS = range(4, 9)
# Thresholds per tier: (minimum hits in toxic texts, minimum toxic-to-clean frequency ratio).
TIERS = {"strong": (8, 40), "weak": (4, 20)}

# Hits are summed as fixed-point integers so that totals do not depend on row order.
_HIT_SCALE = 64
# Digits and symbols used as letter substitutes.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_OBFUSCATION_PATTERN = r"\pL[0-9@$*!#]+\pL|\pL[._-]\pL[._-]\pL"
_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"


def _normalize_words(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase, trim punctuation and deobfuscate. Return the words and an obfuscation mask."""
    normalized = pc.utf8_lower(pc.utf8_trim(vocabulary, _PUNCTUATION))
    is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
    char_map = str.maketrans(_LEETSPEAK_MAP | {"!": "i"} | dict.fromkeys("._-"))
    decoded = [
        word.translate(char_map)
        for word in normalized.filter(is_obfuscated).to_pylist()
    ]
    normalized = pc.replace_with_mask(
        normalized, is_obfuscated, pa.array(decoded, pa.string())
    )
    return normalized, batches.to_numpy_mask(is_obfuscated)


def _terms(words: pa.Array) -> list[pa.Array]:
    """Return the whole-word terms and one stem array per length (null for shorter words)."""
    lengths = pc.utf8_length(words)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, n), pc.utf8_slice_codeunits(words, 0, n), None
        )
        for n in STEM_LENGTHS
    ]
    return [pc.binary_join_element_wise(words, "", " "), *stems]


@dataclass(frozen=True)
class Lexicon:
    """One row per ``term``, with a bitmask per tier of the editions that include it.

    ``shipped`` is an Arrow copy of the rows, or None if they exceed the broadcast limit.
    """

    terms: DataFrame
    shipped: pa.Table | None


def learn_lexicon(labelled_df: DataFrame, clean_to_toxic_ratio: float) -> Lexicon:
    """Learn the terms that indicate toxicity from rows of ``text``, ``label`` and ``fold``.

    Uses sublinear term frequency: n occurrences in a text count as 1 + log2(n) hits, so no single
    text dominates.
    """

    def count_partition_terms(record_batches):
        for batch in batches.split_text_batches(record_batches):
            yield from _count_terms(batch)

    metrics = ["toxic_texts", "toxic_hits", "clean_hits"]
    schema = "term string, fold long, " + ", ".join(f"{name} long" for name in metrics)
    fold_counts = (
        labelled_df.select("text", "label", "fold")
        .mapInArrow(count_partition_terms, schema)
        .groupBy("term", "fold")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    terms = fold_counts.groupBy("term").agg(
        F.collect_list(F.struct("fold", *metrics)).alias("folds"),
        F.sum("toxic_hits").alias("evidence"),
    )

    def build_edition_mask(min_hits: int, min_ratio: float) -> Column:
        def qualifies(edition: Column) -> Column:
            training_folds = F.filter("folds", lambda counts: counts["fold"] != edition)
            toxic_texts, toxic_hits, clean_hits = (
                _total(training_folds[name]) for name in metrics
            )
            meets_ratio = toxic_hits * clean_to_toxic_ratio >= min_ratio * (
                clean_hits + _HIT_SCALE
            )
            return (
                (toxic_texts >= 2) & (toxic_hits >= min_hits * _HIT_SCALE) & meets_ratio
            )

        edition_ids = F.sequence(F.lit(FULL_LEXICON_FOLD), F.lit(0))
        return F.aggregate(
            edition_ids, F.lit(0), lambda acc, n: 2 * acc + qualifies(n).cast("int")
        )

    lexicon_df = carry_over(
        terms.filter(
            F.col("evidence") >= _HIT_SCALE * min(hits for hits, _ in TIERS.values())
        )
        .select(
            "term",
            *(
                build_edition_mask(*cutoffs).alias(tier)
                for tier, cutoffs in TIERS.items()
            ),
        )
        .filter(F.greatest(*TIERS) > 0)
    )
    return Lexicon(
        lexicon_df, lexicon_df.toArrow() if fits_broadcast(lexicon_df) else None
    )


def _total(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("long"), lambda total, value: total + value
    )


def _extract_terms(
    texts: pa.Array,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (distinct terms, term indices, row indices, counts) for each term type."""
    words = batches.split_words(texts)
    row_ids, n_rows = words.rows(), len(texts)
    for terms in _terms(_normalize_words(words.vocabulary)[0]):
        encoded = terms.dictionary_encode()
        codes = encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[words.codes]
        pair_keys, counts = np.unique(
            (codes * n_rows + row_ids)[codes >= 0], return_counts=True
        )
        yield encoded.dictionary, *np.divmod(pair_keys, n_rows), counts


def _count_terms(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    labels = batch["label"].to_numpy()
    folds = batch["fold"].to_numpy()
    count_batches = []
    for terms, term_ids, row_ids, hits in _extract_terms(batch["text"]):
        is_toxic = labels[row_ids]
        hits = np.rint(_HIT_SCALE * (1 + np.log2(hits)))
        metrics = {"toxic_texts": is_toxic, "toxic_hits": is_toxic * hits}
        metrics["clean_hits"] = hits - metrics["toxic_hits"]
        group_ids = term_ids * N_FOLDS + folds[row_ids]
        unique_groups = np.flatnonzero(np.bincount(group_ids))
        keys = {
            "term": terms.take(unique_groups // N_FOLDS),
            "fold": unique_groups % N_FOLDS,
        }
        sums = {
            name: np.bincount(group_ids, values)[unique_groups].astype(np.int64)
            for name, values in metrics.items()
        }
        count_batches.append(pa.record_batch(keys | sums))
    return count_batches


def compute_dense_features(
    docs: DataFrame, lexicon: Lexicon, fold_column: str | None = None
) -> DataFrame:
    """Return packed rows with the ``features`` of their full text (all zeros if null or blank).

    Uses the lexicon edition given by ``fold_column``, or the full lexicon by default. A lexicon too
    large to broadcast is joined on term instead, so each row gets only its matching entries.
    """
    text = F.col("row.text")
    broadcast_lexicon = lexicon.shipped
    edition = F.col("row")[fold_column] if fold_column else F.lit(FULL_LEXICON_FOLD)

    def featurize_broadcast(texts: pa.Array, editions: pa.Array) -> pa.Array:
        return batches.apply_in_slices(
            partial(measure_batch, broadcast_lexicon), texts, editions
        )

    def featurize_joined(
        texts: pa.Array, editions: pa.Array, entries: pa.Array
    ) -> pa.Array:
        batch_lexicon = pa.Table.from_struct_array(entries.flatten())
        return batches.apply_in_slices(
            partial(measure_batch, batch_lexicon), texts, editions
        )

    if broadcast_lexicon is not None:
        features = F.arrow_udf(featurize_broadcast, "array<double>")(text, edition)
        return pack(docs).withColumn("features", features)
    features = F.arrow_udf(featurize_joined, "array<double>")(text, edition, "entries")
    return _with_lexicon_entries(docs, lexicon.terms).select(
        "row", features.alias("features")
    )


def _with_lexicon_entries(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return packed rows with the lexicon ``entries`` that occur in their text."""

    def explode_terms(record_batches):
        for batch in batches.split_text_batches(record_batches):
            for terms, term_ids, row_ids, _ in _extract_terms(batch["text"]):
                keys = {name: batch[name].take(row_ids) for name in ROW_KEY}
                yield pa.record_batch(keys | {"term": terms.take(term_ids)})

    texts = pack(docs, F.col("text").alias("text"), F.lit(None).alias("doc_id"))
    keyed_texts = texts.select(*row_key(), "text")
    doc_terms = keyed_texts.mapInArrow(
        explode_terms, "doc_id long, text_key long, term string"
    )
    doc_terms = salted_join(doc_terms, lexicon, ["term"])
    entries = doc_terms.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("term", *TIERS)).alias("entries")
    )
    return join_findings(texts, entries).select("row.row", "entries")


def measure_batch(lexicon: pa.Table, texts: pa.Array, editions: pa.Array) -> pa.Array:
    """Compute one list of feature values per text, in ``FEATURES`` order."""
    words = batches.split_words(texts)
    raw_words = words.vocabulary
    codes = words.codes
    row_ids = words.rows()
    normalized, is_obfuscated = _normalize_words(raw_words)
    is_insult, is_second_person = (
        batches.to_numpy_mask(pc.is_in(normalized, pa.array(list(word_list))))[codes]
        for word_list in (INSULTS, SECOND_PERSON)
    )
    edition_bit = (1 << editions.to_numpy())[row_ids]
    is_strong, is_weak = (
        mask[codes] & edition_bit > 0
        for mask in _lookup_tier_masks(lexicon, normalized)
    )
    is_abusive = is_insult | is_strong
    n_bytes = pc.binary_length(raw_words).to_numpy()
    n_punct = (
        n_bytes
        - pc.binary_length(pc.ascii_trim(raw_words, string.punctuation)).to_numpy()
    )
    is_upper = batches.to_numpy_mask(pc.utf8_is_upper(raw_words)) & (
        pc.utf8_length(normalized).to_numpy() > 1
    )

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return words.row_sums(values) / np.maximum(np.diff(words.offsets), 1)

    features = {
        "abusive_density": mean_per_word(is_abusive),
        "abusive_words": words.row_sums(is_abusive),
        "insult_density": mean_per_word(is_insult),
        "strong_term_density": mean_per_word(is_strong),
        "weak_term_density": mean_per_word(is_weak),
        "second_person_density": mean_per_word(is_second_person),
        "second_person_proximity": _compute_proximity(
            is_abusive, is_second_person, row_ids, len(texts)
        ),
        "capital_word_rate": mean_per_word(is_upper[codes]),
        "exclamation_rate": mean_per_word(
            pc.count_substring(raw_words, "!").to_numpy()[codes]
        ),
        "punctuation_rate": mean_per_word(n_punct[codes]),
        "obfuscation_rate": mean_per_word(is_obfuscated[codes]),
    }
    matrix = np.column_stack([features[name] for name in FEATURES])
    return batches.to_list_array(
        matrix.ravel(), np.arange(len(texts) + 1) * len(FEATURES)
    )


def _lookup_tier_masks(lexicon: pa.Table, words: pa.Array) -> list[np.ndarray]:
    """Return, per tier, a bitmask of the editions that include each word or one of its stems."""
    lexicon_terms = lexicon["term"].combine_chunks().cast(pa.string())
    indices = [
        pc.index_in(terms, lexicon_terms).fill_null(-1).to_numpy()
        for terms in _terms(words)
    ]
    tier_masks = (
        np.append(lexicon[tier].to_numpy(), 0).astype(np.int32) for tier in TIERS
    )
    return [
        reduce(np.bitwise_or, [mask[index] for index in indices]) for mask in tier_masks
    ]


def _compute_proximity(
    is_abusive: np.ndarray,
    is_second_person: np.ndarray,
    row_ids: np.ndarray,
    n_rows: int,
) -> np.ndarray:
    """Return the inverse of the minimum word distance between abusive and second-person words.

    Rows that lack either kind of word get 0.
    """
    positions = np.flatnonzero(is_abusive | is_second_person)
    left, right = positions[:-1], positions[1:]
    is_pair = (is_second_person[left] != is_second_person[right]) & (
        row_ids[left] == row_ids[right]
    )
    proximity = np.zeros(n_rows)
    np.maximum.at(proximity, row_ids[left[is_pair]], 1 / (right - left)[is_pair])
    return proximity
