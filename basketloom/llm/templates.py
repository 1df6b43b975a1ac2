"""Normalize texts into lowercase templates with typed placeholders for numbers, names and units.

"Maya walks 3 km." and "Dr. Omar Aziz walks twenty-one miles" both normalize to
``<name> walks <number> <unit>``. Each text yields two kinds of window: verbatim token n-grams, and
term n-grams that contain a slot and have their fixed words stemmed.
Two windows match if their ``template`` is equal.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.llm import batches, slots
from basketloom.llm.frames import ROW_KEY
from basketloom.llm.screening import BitFilter
from basketloom.llm.slots import FIXED, NAME, PLACEHOLDERS, PRONOUN, UNIT, Terms, Tokens

# ``first`` and ``last`` are token offsets. ``start`` is a term offset, null for verbatim windows.
# ``slots`` holds the slot values, padded with spaces so that names can be matched by substring.
# ``again`` flags a verbatim window that already occurred earlier in the same text.
WINDOW_SCHEMA = (
    "doc_id long, text_key long, n_tokens long, n_terms long, length int, caseless boolean,"
    " hash long, template string, first long, last long, start long, slots array<string>,"
    " again boolean"
)

WindowBatches = Iterator[tuple[np.ndarray, dict[str, pa.Array]]]


def extract_document_windows(
    texts: DataFrame, lengths: Sequence[int], bloom: BitFilter
) -> DataFrame:
    """Extract the windows of each length whose hash passes the Bloom filter.

    ``texts`` must have the ``ROW_KEY`` and ``text`` columns.
    """

    def generate_windows(tokens: Tokens) -> WindowBatches:
        windows = TemplateWindows(tokens)
        for length in lengths:
            for variant in windows.readings(length):
                yield windows.describe(variant.only(bloom.passing(variant.hashes)))

    return _extract_windows(texts, generate_windows)


def extract_item_windows(texts: DataFrame, length: int, min_length: int) -> DataFrame:
    """Extract all windows of ``length``. A shorter text, down to ``min_length``, is one window.

    Windows containing a name also get a ``caseless`` variant that treats the name as fixed words,
    to match all-lowercase or all-uppercase copies.
    """

    def generate_windows(tokens: Tokens) -> WindowBatches:
        for windows in (
            TemplateWindows(tokens),
            TemplateWindows(tokens, caseless=True),
        ):
            for n in range(min(min_length, length), length + 1):
                yield from map(windows.describe, windows.readings(n, whole=n < length))

    return _extract_windows(texts, generate_windows)


def rebase_positions(windows: Column) -> Column:
    """Shift the positions in an array of windows to be relative to the earliest one."""

    def shift_windows(origin: Column) -> Column:
        def shift_window(window: Column) -> Column:
            for name, origin_field in [
                ("first", "first"),
                ("last", "first"),
                ("start", "start"),
            ]:
                window = window.withField(name, window[name] - origin[origin_field])
            return window

        return F.transform(windows, shift_window)

    origin = F.struct(
        *(F.array_min(windows[name]).alias(name) for name in ("first", "start"))
    )
    # Bind the origin as a lambda argument so it is evaluated once rather than once per window.
    return F.transform(F.array(origin), shift_windows)[0]


def digest(*columns: Column | str) -> Column:
    """Return a collision-resistant SHA-224 digest of the given columns."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 224))


def _extract_windows(
    texts: DataFrame, window_fn: Callable[[Tokens], WindowBatches]
) -> DataFrame:
    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_text_batches(record_batches):
            for rows, columns in window_fn(Tokens.of(batch["text"])):
                yield pa.record_batch(
                    {name: batch[name].take(rows) for name in ROW_KEY} | columns
                )

    return texts.mapInArrow(process_partition, WINDOW_SCHEMA)


class Reading(NamedTuple):
    """Windows and hashes for one normalization variant. ``anchors`` are fixed-word positions."""

    length: int
    starts: np.ndarray
    hashes: np.ndarray
    as_written: bool = False
    anchors: np.ndarray | None = None

    def only(self, selection: np.ndarray) -> "Reading":
        """Return the windows selected by an index array or boolean mask."""
        return Reading(
            *(val[selection] if isinstance(val, np.ndarray) else val for val in self)
        )


class TemplateWindows:
    """Generates the windows of a batch of texts.

    With ``caseless``, yields only windows that change when names are treated as fixed words.
    """

    def __init__(self, tokens: Tokens, caseless: bool = False) -> None:
        cased_tags = tokens.letters()
        codes = tokens.coded.codes
        self._tokens = tokens.coded
        self._caseless = caseless
        tags = tokens.letters(caseless=True) if caseless else cased_tags
        self._terms = Terms.of(tokens, tags[codes])
        word_codes = codes[self._terms.bounds[:-1]]
        self._is_slot = self._terms.kinds != FIXED
        self._was_name = slots.is_name(cased_tags)[word_codes] if caseless else None

        # The combined vocabulary holds the words, then their stems, then the placeholders.
        n_words = np.int32(len(cased_tags))
        placeholders = pa.array(PLACEHOLDERS.values())
        self._values = pa.concat_arrays([tokens.values, tokens.stems(), placeholders])
        self._forms = n_words + np.where(
            self._is_slot, n_words - 1 + self._terms.kinds, word_codes
        )
        self._lane = batches.hash_strings(self._values)[0]

    def readings(self, length: int, whole: bool = False) -> Iterator[Reading]:
        """Yield all windows of ``length`` verbatim tokens, and of ``length`` terms with a slot.

        A window made only of slots would match anywhere in a numeric table, so it is anchored once
        to the nearest preceding fixed word and once to the nearest following one.
        With ``whole``, only windows that span an entire text are included.
        """

        def get_window_starts(offsets: np.ndarray) -> np.ndarray:
            excess = np.diff(offsets) - length
            return batches.concat_ranges(
                offsets[:-1], excess == 0 if whole else np.maximum(excess + 1, 0)
            )

        def count_per_window(starts: np.ndarray, flags: np.ndarray) -> np.ndarray:
            prefix_sums = batches.lengths_to_offsets(flags)
            return (prefix_sums[length:] - prefix_sums[:-length])[starts]

        if not self._caseless:
            starts = get_window_starts(self._tokens.offsets)
            hashes = batches.hash_windows(self._lane[self._tokens.codes], length)
            yield Reading(length, starts, hashes[starts], as_written=True)

        offsets = self._terms.offsets
        starts, hashes = get_window_starts(offsets), batches.hash_windows(
            self._lane[self._forms], length
        )
        n_slots = count_per_window(starts, self._is_slot)
        mixed = starts[(n_slots > 0) & (n_slots < length)]
        slot_only = starts[n_slots == length]
        if self._caseless:
            mixed = mixed[count_per_window(mixed, self._was_name) > 0]
        yield Reading(length, mixed, hashes[mixed])

        fixed_positions = np.concatenate(
            [[-1], np.flatnonzero(~self._is_slot), [len(self._forms)]]
        )
        next_idx = np.searchsorted(fixed_positions, slot_only)
        rows = _rows(offsets, slot_only)
        for nearest in (fixed_positions[next_idx - 1], fixed_positions[next_idx]):
            in_text = (offsets[rows] <= nearest) & (nearest < offsets[rows + 1])
            anchored = slot_only[in_text]
            anchors = nearest[in_text]
            anchor_hash = self._lane[self._forms[anchors]] * (
                anchors - anchored
            ).astype(np.uint64)
            variant = Reading(
                length, anchored, hashes[anchored] + anchor_hash, anchors=anchors
            )
            yield variant.only(self._was_name[anchors]) if self._caseless else variant

    def describe(self, variant: Reading) -> tuple[np.ndarray, dict[str, pa.Array]]:
        """Return the source row indices and non-key ``WINDOW_SCHEMA`` columns for the windows."""
        tokens, terms, (length, starts, hashes, *_) = self._tokens, self._terms, variant
        positions = starts[:, None] + np.arange(length)
        if variant.as_written:
            rows = _rows(tokens.offsets, starts)
            first = starts
            end = starts + length
            forms = tokens.codes[positions]
            is_slot = np.zeros(positions.shape, bool)
            start = pa.nulls(len(starts), pa.int64())
            is_repeat = np.ones(len(starts), bool)
            is_repeat[
                np.unique(batches.combine_hashes(rows.astype(np.uint64), hashes), True)[
                    1
                ]
            ] = False
        else:
            rows = _rows(terms.offsets, starts)
            first = terms.bounds[starts]
            end = terms.bounds[starts + length]
            forms = self._forms[positions]
            is_slot = self._is_slot[positions]
            start = starts - terms.offsets[rows]
            is_repeat = np.zeros(len(starts), bool)
        template = self._joined(forms.ravel(), np.full(len(starts), length), " ")
        if variant.anchors is not None:
            anchor_words = self._values.take(self._forms[variant.anchors])
            distances = pa.array(variant.anchors - starts).cast(pa.string())
            template = pc.binary_join_element_wise(
                template, anchor_words, distances, "@"
            )
        values = self._slot_values(positions[is_slot])
        return rows, {
            "n_tokens": np.diff(tokens.offsets)[rows],
            "n_terms": np.diff(terms.offsets)[rows],
            "length": np.full(len(starts), length, np.int32),
            "caseless": np.full(len(starts), self._caseless),
            "hash": hashes.view(np.int64),
            "template": template,
            "first": first - tokens.offsets[rows],
            "last": end - 1 - tokens.offsets[rows],
            "start": start,
            "slots": batches.to_list_array(
                values, batches.lengths_to_offsets(is_slot.sum(axis=1))
            ),
            "again": is_repeat,
        }

    def _slot_values(self, positions: np.ndarray) -> pa.Array:
        """Return slot values, normalized to ignore plurals, possessives and pronouns.

        Name tokens are joined with spaces, and all other tokens with hyphens.
        """
        kinds = self._terms.kinds[positions]
        sources = self._terms.sources[positions]
        starts = self._terms.bounds[sources]
        lengths = self._terms.bounds[sources + 1] - starts
        codes = self._tokens.codes[batches.concat_ranges(starts, lengths)]
        values = self._joined(codes, lengths, pc.if_else(kinds == NAME, " ", "-"))
        values = pc.replace_substring_regex(values, "[ -]s$", "")
        values = pc.if_else(kinds == UNIT, pc.ascii_rtrim(values, "es"), values)
        return pc.binary_join_element_wise(
            "", pc.if_else(kinds == PRONOUN, "", values), "", " "
        )

    def _joined(
        self, codes: np.ndarray, lengths: np.ndarray, sep: pa.Array | str
    ) -> pa.Array:
        lists = batches.to_list_array(
            self._values.take(codes), batches.lengths_to_offsets(lengths)
        )
        return pc.binary_join(lists, sep)


def _rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, side="right") - 1
