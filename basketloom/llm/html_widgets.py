"""Detect boilerplate widgets from their text and structure when the markup does not identify them.

Pages with generated class names still label their ads, include controls in their forms and
notices, and repeat the same structure in their teaser lists.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate

from basketloom.llm.html_blocks import TEXT_TAGS, Element
from basketloom.llm.html_labels import BlockRules, Label, LabelledBlock

# Matches the full text of an ad label, in the languages covered by the stop-word list.
_ADVERT_LABEL = re.compile(
    r"(?i)\W*(?:advertisements?|sponsored(?: content| links?)?|anzeige|publicité|publicidad)\W*"
)
_COPYRIGHT_LINE = re.compile(r"(?i)(?:©|copyright)\W*(?:c\W+)?\d{4}")
# Controls next to these elements belong to the content, e.g. a "copy code" button.
_CONTENT_TAGS = frozenset("caption figcaption h1 pre td th".split())
# Maximum blocks in a teaser: a link, a summary and optionally a date or an author.
_TEASER_BLOCKS = 4


def find_widget_blocks(page: Sequence[LabelledBlock], rules: BlockRules) -> set[int]:
    """Return the block numbers of ads, copyright lines, forms, notices and teaser lists.

    Widgets are small relative to the main content, so a page without a good block has none.
    """
    prefix_sums = _BlockPrefixSums(page, rules)
    if not prefix_sums.good:
        return set()
    widgets = (
        *prefix_sums.adverts(),
        *prefix_sums.forms_and_notices(),
        *prefix_sums.teasers(),
    )
    return {
        *prefix_sums.lines(),
        *(number for widget in widgets for number in prefix_sums.span(widget)),
    }


class _BlockPrefixSums:
    """A page's blocks with prefix sums, giving any element's totals in constant time."""

    def __init__(self, page: Sequence[LabelledBlock], rules: BlockRules) -> None:
        self._page, self._rules = page, rules
        self.good = [block.number for block in page if block.label == Label.GOOD]
        self._lengths = [0, *accumulate(block.length for block in page)]
        self._prose = [0, *accumulate(block.length * block.is_prose for block in page)]
        self._content = [
            0,
            *accumulate(block.element.tag in _CONTENT_TAGS for block in page),
        ]

    def span(self, element: Element) -> range:
        """Return the range of block numbers in an element."""
        return range(element.start, min(element.end, len(self._page)))

    def lines(self) -> Iterator[int]:
        """Yield block numbers of ad labels, and of trailing copyright lines outside marked articles."""
        for block in self._page:
            is_trailing = block.number > self.good[-1] and not block.element.article
            is_trailing_line = is_trailing and block.length < self._rules.long_length
            if self._is_advert_label(block) or (
                is_trailing_line and _COPYRIGHT_LINE.match(block.text)
            ):
                yield block.number

    def adverts(self) -> Iterator[Element]:
        """Yield containers that start with an ad label and are shorter than ``long_length``."""
        for block in filter(self._is_advert_label, self._page):
            container = self._box_opened_by(block)
            if (
                container
                and self._total(self._lengths, container) < self._rules.long_length
            ):
                yield container

    def forms_and_notices(self) -> Iterator[Element]:
        """Yield small containers that look like forms or notices.

        These either have an input field, or are unmarked, have a button and come before or after
        all other prose.
        """
        for container in self._elements():
            if (
                not (container.has_field or container.has_button)
                or container.tag in TEXT_TAGS
            ):
                continue
            span = self.span(container)
            prose_length = self._total(self._prose, container)
            is_small = self._total(self._lengths, container) < self._rules.story_length
            if (
                not is_small
                or 2 * prose_length >= self._prose[-1]
                or self._total(self._content, container)
            ):
                continue
            prose_before = self._prose[span.start]
            prose_after = self._prose[-1] - self._prose[span.stop]
            if container.has_field or not (
                container.mark or (prose_before and prose_after)
            ):
                yield container

    def teasers(self) -> Iterator[Element]:
        """Yield repeated link-and-summary items that follow the main content, outside any article."""
        teasers_by_parent = defaultdict(list)
        for block in self._page[self.good[-1] :]:
            if block.is_readable or block.element.article:
                continue
            if (teaser := self._box_opened_by(block)) and len(
                self.span(teaser)
            ) <= _TEASER_BLOCKS:
                if (
                    sum(self._page[number].is_prose for number in self.span(teaser))
                    == 1
                ):
                    teasers_by_parent[teaser.parent].append(teaser)
        for siblings in teasers_by_parent.values():
            if (
                len(siblings) > 1
                and self._prose[siblings[0].start] >= self._rules.story_length
            ):
                yield from siblings

    def _is_advert_label(self, block: LabelledBlock) -> bool:
        is_plain_text = (
            block.element.tag not in _CONTENT_TAGS and not block.element.listed
        )
        is_candidate = (
            is_plain_text
            and block.length < self._rules.short_length
            and not block.is_heading
        )
        return is_candidate and bool(_ADVERT_LABEL.fullmatch(block.text))

    def _box_opened_by(self, block: LabelledBlock) -> Element | None:
        """Return the smallest enclosing multi-block element, if it is non-root and starts at ``block``."""
        container = block.element
        while container.parent and len(self.span(container)) == 1:
            container = container.parent
        return (
            container if container.parent and container.start == block.number else None
        )

    def _elements(self) -> set[Element]:
        visited: set[Element] = set()
        for block in self._page:
            element = block.element
            while element.parent and element not in visited:
                visited.add(element)
                element = element.parent
        return visited

    def _total(self, prefix_sums: Sequence[int], element: Element) -> int:
        span = self.span(element)
        return prefix_sums[span.stop] - prefix_sums[span.start]
