"""Rule-based slot tagging for numbers, names and units, each of which may span several tokens.

Each token gets a one-letter tag for its class and a mark for the separator that follows it. For
example, "Mr. Lee owes twenty-five" is encoded as ``r.n w t o``. Multi-token slots are matched by
regular expressions over that encoding. Some tags depend on the previous token: "Miles" is a name,
but not in "5 Miles". Pronouns such as "he" and "her" are also slots, since they vary with names.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketloom.llm import batches, word_lists

# Term kinds, and the placeholder for each slot kind.
FIXED, NUMBER, UNIT, NAME, PRONOUN = range(5)
PLACEHOLDERS = {
    NUMBER: "<number>",
    UNIT: "<unit>",
    NAME: "<name>",
    PRONOUN: "<pronoun>",
}

# Matches a number, a run of letters or a unit symbol. Everything else is a separator.
_TOKEN = re.compile(r"\d+(?:[.,/:]\d+)*|[^\W\d_]+|°[CFcf]\b|[$€£¥₹₽₩¢%°]")

# Digits that continue the preceding number: a fraction, or a digit group as in "1 000".
_NUMBER_TAIL = r"^(\d+/\d+|0\d\d)$"

# Tags assigned by word list; later lists take precedence. The remaining tags are d for digits,
# f for a number continuation, n for a capitalized word, U for a capitalized unit, r for a title,
# i for an initial and w for any other word.
_WORDS_BY_TAG = {
    "o": word_lists.SMALL_NUMBERS,
    "t": word_lists.TENS,
    "h": word_lists.MULTIPLIERS,
    "x": word_lists.ORDINALS,
    "y": word_lists.FRACTIONS,
    "z": word_lists.NUMBER_SUFFIXES,
    "c": word_lists.CURRENCY_SIGNS,
    "u": word_lists.UNITS,
    "m": word_lists.CURRENCY_WORDS,
    "v": word_lists.MEASURE_WORDS,
    "q": word_lists.UNIT_POWERS,
    "p": word_lists.NAME_PARTICLES,
    "g": word_lists.GENDERED_PRONOUNS,
    "a": ["and"],
    "e": ["per"],
    "s": ["s"],
    "A": ["a", "an"],
    "E": ["each", "every"],
    "N": ["negative"],
    "P": ["point"],
    "S": ["second"],
}
_AMOUNT_TAGS = "dfothy"
# Each rule is (tag, preceding tags to match, new tag on a match, new tag otherwise).
_CONTEXT_RULES = [
    ("v", _AMOUNT_TAGS + "uvqe", "u", "w"),
    ("U", _AMOUNT_TAGS + "uvqeU", "u", "n"),
    ("s", _AMOUNT_TAGS + "uv", "u", "s"),
    ("S", _AMOUNT_TAGS + "uveAE", "u", "x"),
]
_SINGLE_TOKEN_TAGS = {NUMBER: b"dfothxy", UNIT: b"cmu", NAME: b"nr", PRONOUN: b"g"}

_UNDER_100 = "(?:t o|[to])"
_NUMBER_PATTERNS = [
    f"(?:{_UNDER_100} |[dA] )?h(?: h| {_UNDER_100}| a {_UNDER_100}(?! [oh]))*",
    f"(?:{_UNDER_100}|d) a [Ao] [xy]",
    f"{_UNDER_100} P(?: o)+",
    "[Ao] [xy]|t [ox]|d z|d(?: f)+",
]
# A currency never starts a compound unit, so "5 dollars per hour" parses like "$5 per hour".
_UNIT_PATTERNS = ["(?:q )?u(?: (?:e )?u| e m)+", "q u", f"(?<=[{_AMOUNT_TAGS}] )e m"]
_NAME_PATTERNS = ["(?:[ri][ .]|n (?:p )*)+n(?: s)?", "n s"]
# One capture group per slot kind, ordered so that the group number equals the kind.
_MULTI_TOKEN_PATTERN = re.compile(
    "(?=[dothANqeunri])(?:((?:N )?(?:{})|N [dot])|({})|({}))".format(
        *map("|".join, (_NUMBER_PATTERNS, _UNIT_PATTERNS, _NAME_PATTERNS))
    ).encode()
)
_OPEN, _FULL_STOP, _PAUSE, _END = b" .,\n"
# Stemming never shortens a word below this length.
_STEM_LETTERS = 3


class Tokens(NamedTuple):
    """Dictionary-encoded tokens (``coded``), lowercase vocabulary (``values``) and ``marks``."""

    coded: batches.DictionaryEncodedRows
    values: pa.Array
    marks: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize a batch of texts. A null text has no tokens."""
        words = batches.split_words(texts)
        trimmed = pc.ascii_trim(words.vocabulary, ".,;:!?()\"'")
        non_alpha = pc.invert(pc.utf8_is_alpha(trimmed))
        spaced = [
            " ".join(_TOKEN.findall(word))
            for word in trimmed.filter(non_alpha).to_pylist()
        ]
        spaced = pc.replace_with_mask(trimmed, non_alpha, pa.array(spaced, pa.string()))
        tokens = batches.split_words(spaced)

        data, bounds = batches.get_bytes_and_offsets(words.vocabulary)
        mark_by_byte = np.full(256, _OPEN, np.uint8)
        mark_by_byte[list(b",;:!?)\"'")], mark_by_byte[_FULL_STOP] = _PAUSE, _FULL_STOP
        marks = np.full(len(tokens.codes), _OPEN, np.uint8)
        has_tokens = np.diff(tokens.offsets) > 0
        marks[tokens.offsets[1:][has_tokens] - 1] = mark_by_byte[
            data[bounds[1:][has_tokens] - 1]
        ]

        indices, offsets = words.expand(
            np.arange(len(marks), dtype=np.int32), tokens.offsets
        )
        marks = marks[indices]
        marks[offsets[offsets > 0] - 1] = _END
        values = pc.replace_substring(pc.utf8_lower(tokens.vocabulary), "ß", "ss")
        return cls(
            batches.DictionaryEncodedRows(
                tokens.vocabulary, tokens.codes[indices], offsets
            ),
            values,
            marks,
        )

    def stems(self) -> pa.Array:
        """Stem ``values`` so singular and plural match, as in "1 box is" and "2 boxes are"."""
        base_forms = word_lists.AGREEMENT_FORMS
        indices = pc.index_in(self.values, pa.array(list(base_forms)))
        words = pc.coalesce(pa.array(base_forms.values()).take(indices), self.values)
        trimmed = pc.ascii_rtrim(words, "esiy")
        too_short = pc.less(pc.binary_length(trimmed), _STEM_LETTERS)
        return pc.if_else(
            too_short, pc.utf8_slice_codeunits(words, 0, _STEM_LETTERS), trimmed
        )

    def letters(self, caseless: bool = False) -> np.ndarray:
        """Return the tag of each vocabulary word, ignoring capitalization if ``caseless``.

        A capitalized stop word is not tagged as a name unless it is also a given name.
        """
        vocab = self.coded.vocabulary

        def is_in(word_set: frozenset[str]) -> np.ndarray:
            return batches.to_numpy_mask(
                pc.is_in(self.values, pa.array(list(word_set)))
            )

        tag_by_word = {
            word: ord(tag) for tag, words in _WORDS_BY_TAG.items() for word in words
        }
        indices = (
            pc.index_in(self.values, pa.array(list(tag_by_word)))
            .fill_null(-1)
            .to_numpy()
        )
        tags = np.array([*tag_by_word.values(), ord("w")], np.uint8)[indices]
        first_char = pc.utf8_slice_codeunits(vocab, 0, 1)
        is_number = batches.to_numpy_mask(pc.utf8_is_decimal(first_char))
        tags[is_number] = ord("d")
        is_tail = batches.to_numpy_mask(
            pc.match_substring_regex(vocab.filter(is_number), _NUMBER_TAIL)
        )
        tags[np.flatnonzero(is_number)[is_tail]] = ord("f")
        if caseless:
            return tags
        is_capital = batches.to_numpy_mask(pc.utf8_is_upper(first_char))
        is_title_case = is_capital & ~batches.to_numpy_mask(pc.utf8_is_upper(vocab))
        is_plain, is_unit = (
            np.isin(tags, list(tag_set)) for tag_set in (b"wpzvsANP", b"uv")
        )
        is_stop_word = is_in(word_lists.STOP_WORDS - word_lists.AMBIGUOUS_NAMES)
        tags[is_title_case & is_plain & ~is_stop_word] = ord("n")
        tags[is_title_case & is_unit] = ord("U")
        tags[is_title_case & is_in(word_lists.TITLES)] = ord("r")
        tags[
            is_capital & is_plain & batches.to_numpy_mask(pc.equal(first_char, vocab))
        ] = ord("i")
        return tags


class Terms(NamedTuple):
    """Texts parsed into fixed words and slots. Row ``i`` has terms ``offsets[i]:offsets[i + 1]``.

    Term ``j`` spans tokens ``bounds[j]:bounds[j + 1]`` and takes its value from the tokens of term
    ``sources[j]``. These differ only for prices, where "$5" is normalized to "5 $".
    """

    kinds: np.ndarray
    bounds: np.ndarray
    sources: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens, tags: np.ndarray) -> "Terms":
        """Group tokens into terms, given the tag of each token."""
        tags = _apply_context_rules(tags, tokens.marks)
        kind_by_tag = np.full(256, FIXED, np.uint8)
        for kind, tag_set in _SINGLE_TOKEN_TAGS.items():
            kind_by_tag[list(tag_set)] = kind
        kinds = kind_by_tag[tags]
        is_term_start = np.ones(len(tags) + 1, bool)
        for match in _MULTI_TOKEN_PATTERN.finditer(
            np.stack([tags, tokens.marks], axis=1).tobytes()
        ):
            first, last = match.start() // 2, match.end() // 2
            kinds[first], is_term_start[first + 1 : last + 1] = match.lastindex, False
        bounds = np.flatnonzero(is_term_start)
        kinds = kinds[bounds[:-1]]
        sources = np.arange(len(bounds) - 1)

        signs = np.searchsorted(bounds, np.flatnonzero(tags == ord("c")))
        signs = signs[np.isin(tokens.marks[bounds[signs]], [_OPEN, _FULL_STOP])]
        follows_number = (kinds[signs - 1] == NUMBER) & (
            tokens.marks[bounds[signs] - 1] == _OPEN
        )
        signs = signs[(kinds[signs + 1] == NUMBER) & ~follows_number]
        kinds[signs], kinds[signs + 1] = NUMBER, UNIT
        sources[signs], sources[signs + 1] = signs + 1, signs
        return cls(
            kinds, bounds, sources, np.searchsorted(bounds, tokens.coded.offsets)
        )


def is_name(tags: np.ndarray) -> np.ndarray:
    """Return a mask of the tags that denote titles, initials or possible names."""
    return np.isin(tags, list(b"nriU"))


def _apply_context_rules(tags: np.ndarray, marks: np.ndarray) -> np.ndarray:
    lookup = np.tile(np.arange(128, dtype=np.uint8), (128, 1))
    for tag, context_tags, matched_tag, default_tag in _CONTEXT_RULES:
        lookup[:, ord(tag)] = ord(default_tag)
        lookup[list(context_tags.encode()), ord(tag)] = ord(matched_tag)
    prev_tags = np.roll(np.where(marks == _OPEN, tags, marks), 1)
    return lookup[prev_tags, tags]
