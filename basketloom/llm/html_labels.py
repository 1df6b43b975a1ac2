"""First-pass classification of HTML blocks by length, link density and stop-word density."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum
from string import punctuation
from typing import NamedTuple

from basketloom.llm.html_blocks import HEADINGS, Block, Element
from basketloom.llm.word_lists import STOP_WORDS

# Scripts written without spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.
_UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]+"
)
# One character in these scripts carries about as much information as this many letters.
_UNSPACED_WIDTH = 3
# Minimum mean clause length (between punctuation or spaces) for these scripts to count as prose.
_CLAUSE_CHARACTERS = 5
_SHORT_WORD_LETTERS = 3
_SENTENCE_ENDS = (".", "!", "?", "؟", "।")


class Label(Enum):
    """First-pass block label. ``GOOD`` and ``BAD`` are decided; the others depend on context."""

    GOOD = "good"
    BAD = "bad"
    NEAR_GOOD = "near good"
    SHORT = "short"
    FEW_STOP_WORDS = "few stop words"


class LabelledBlock(NamedTuple):
    """A block with its label and its ``length`` in characters, weighted for unspaced scripts."""

    number: int
    text: str
    element: Element
    length: int
    label: Label

    @property
    def is_prose(self) -> bool:
        return self.label in (Label.GOOD, Label.NEAR_GOOD)

    @property
    def is_heading(self) -> bool:
        return self.element.tag in HEADINGS

    @property
    def is_readable(self) -> bool:
        return self.label != Label.BAD


def prose_length(blocks: Iterable[LabelledBlock]) -> int:
    """Return the total length of the prose blocks."""
    return sum(block.length for block in blocks if block.is_prose)


def is_titled(blocks: Iterable[LabelledBlock]) -> bool:
    """Return whether the blocks contain a readable (non-link) heading followed by prose."""
    remaining = iter(blocks)
    return any(b.is_heading and b.is_readable for b in remaining) and any(
        b.is_prose for b in remaining
    )


def section_end(page: Sequence[LabelledBlock], heading: LabelledBlock) -> int:
    """Return the exclusive end index of a heading's section.

    A section ends with its enclosing element, or at the next heading of the same or a higher level.
    """
    section = heading.element
    while section.parent and section.end <= heading.number + 1:
        section = section.parent
    end = min(section.end, len(page))
    following = (page[number] for number in range(heading.number + 1, end))
    boundaries = (
        b.number
        for b in following
        if b.is_heading and b.element.tag <= heading.element.tag
    )
    return next(boundaries, end)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for block classification. Lengths are in characters."""

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 200
    story_length: int = 400
    low_stop_density: float = 0.10
    high_stop_density: float = 0.18
    max_link_density: float = 0.25
    max_article_link_density: float = 0.6

    def label(self, blocks: Sequence[Block]) -> list[LabelledBlock]:
        """Classify each block of a page.

        If most of the page's long text has few of the configured stop words, it may be in another
        language. The most frequent words in a language tend to be the shortest, so the fallback
        uses short words and sentence endings as a proxy for stop words.
        """
        labelled = [self._labelled(block, listed_only=True) for block in blocks]
        low_density_blocks = [
            block for block in labelled if block.label == Label.FEW_STOP_WORDS
        ]
        if sum(block.length for block in low_density_blocks) > prose_length(labelled):
            return [self._labelled(block, listed_only=False) for block in blocks]
        return labelled

    def _labelled(self, block: Block, listed_only: bool) -> LabelledBlock:
        number, text, link_density, element, in_sentence = block
        clauses = [] if text.isascii() else _UNSPACED.findall(text)
        n_unspaced = sum(map(len, clauses))
        length = len(text) + (_UNSPACED_WIDTH - 1) * n_unspaced
        use_article_limit = element.mark or in_sentence
        link_limit = (
            self.max_article_link_density
            if use_article_limit
            else self.max_link_density
        )
        if "©" in text and not element.mark:
            label = Label.BAD
        elif link_density > link_limit:
            label = Label.SHORT if in_sentence else Label.BAD
        elif length < self.short_length:
            label = Label.SHORT
        elif 2 * n_unspaced > len(text):
            has_prose_clauses = n_unspaced >= _CLAUSE_CHARACTERS * len(clauses)
            label = self._by_density(length, self.high_stop_density * has_prose_clauses)
        else:
            label = self._by_density(length, self._stop_density(text, listed_only))
        return LabelledBlock(number, text, element, length, label)

    def _stop_density(self, text: str, listed_only: bool) -> float:
        tokens = text.lower().split()
        words = [token.strip(punctuation) for token in tokens]
        n_stops = sum(map(self.stop_words.__contains__, words))
        if not listed_only:
            n_short = sum(
                len(word) <= _SHORT_WORD_LETTERS and word[:1].isalpha()
                for word in words
            )
            n_stops = max(
                n_stops,
                n_short + sum(token.endswith(_SENTENCE_ENDS) for token in tokens),
            )
        return n_stops / len(words)

    def _by_density(self, length: int, stop_density: float) -> Label:
        if stop_density >= self.high_stop_density and length >= self.long_length:
            return Label.GOOD
        return (
            Label.NEAR_GOOD
            if stop_density >= self.low_stop_density
            else Label.FEW_STOP_WORDS
        )
