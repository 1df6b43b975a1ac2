"""Remove the boilerplate around an article using markup signals and block labels.

Markup only flags an element as possible boilerplate. The labels of its blocks, compared with those
of the rest of the page, determine whether it is removed. The stronger the markup signal, the more
prose is needed to override it.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

from basketloom.llm.html_blocks import Element
from basketloom.llm.html_comments import THREAD_HEADING
from basketloom.llm.html_labels import (
    BlockRules,
    LabelledBlock,
    is_titled,
    prose_length,
)
from basketloom.llm.html_markup import BoilerplateSignal, ContentSignal


def remove_boilerplate(
    blocks: Sequence[LabelledBlock], rules: BlockRules
) -> list[LabelledBlock]:
    """Return the blocks that have no boilerplate signal or whose signal is overridden."""
    groups: dict[Element | None, list[LabelledBlock]] = defaultdict(list)
    for block in blocks:
        groups[block.element.suspect].append(block)
    unflagged = groups.pop(None, [])

    accepted = {None, *_find_content_wrappers(groups, unflagged, rules)}
    content_blocks = [block for block in blocks if block.element.suspect in accepted]
    prose = [block for block in content_blocks if block.is_prose]
    content_signal = max(
        (block.element.mark for block in content_blocks if block.is_readable),
        default=ContentSignal.NONE,
    )
    prose_parents = {block.element.parent for block in prose}
    for element, group in groups.items():
        if (
            not _has_only_boilerplate_hint(element, group[0])
            or element.parent.suspect not in accepted
        ):
            continue
        is_within_prose = (
            bool(prose) and prose[0].number < element.start < prose[-1].number
        )
        is_prose_sibling = (
            element.parent in prose_parents and element.parent.parent is not None
        )
        in_main_content = (
            element.mark == content_signal
            if content_signal
            else is_within_prose or is_prose_sibling
        )
        if in_main_content and _is_prose(group, rules):
            accepted.add(element)
    return [block for block in blocks if block.element.suspect in accepted]


def _find_content_wrappers(
    groups: dict[Element, list[LabelledBlock]],
    unflagged: Sequence[LabelledBlock],
    rules: BlockRules,
) -> Iterator[Element]:
    """Yield flagged elements that wrap the main content, unless the unflagged blocks fit better."""
    baseline_score = _score_content(unflagged, rules)
    has_unflagged_content = prose_length(unflagged) >= rules.story_length

    def is_content_candidate(element: Element) -> bool:
        group, score = groups[element], scores[element]
        if element.worst_doubt == BoilerplateSignal.PLAIN:
            return (
                not baseline_score
                and is_titled(group)
                and prose_length(group) >= rules.story_length
            )
        if element.worst_doubt == BoilerplateSignal.NAMED and (
            has_unflagged_content or score <= 2 * baseline_score
        ):
            return False
        # An element that contains the whole page, menus included, is a wrapper even with one paragraph.
        wraps_page = not unflagged and (
            element in flagged_ancestors or not all(b.is_readable for b in group)
        )
        return score > baseline_score and score >= (
            rules.long_length if wraps_page else rules.story_length
        )

    flagged_ancestors = {element.parent.suspect for element in groups}
    scores = {
        element: _score_content(group, rules) for element, group in groups.items()
    }
    wrapper = max(filter(is_content_candidate, groups), key=scores.get, default=None)
    while wrapper:
        yield wrapper
        wrapper = wrapper.parent.suspect


def _score_content(blocks: Sequence[LabelledBlock], rules: BlockRules) -> int:
    """Score blocks as main content by prose length, with bonuses for a title and article markup."""
    body = (block for block in blocks if block.is_readable and not block.is_heading)
    has_article_signal = any(
        block.element.mark == ContentSignal.ARTICLE for block in body
    )
    bonus = (
        rules.long_length * is_titled(blocks) + rules.story_length * has_article_signal
    )
    return prose_length(blocks) + bonus


def _has_only_boilerplate_hint(element: Element, first_block: LabelledBlock) -> bool:
    """Return whether the signal is only a hint. An anchor id matching the heading counts as one."""

    def normalize(text: str) -> str:
        return re.sub(r"[\W_]", "", text.lower())

    is_anchor = (
        first_block.is_heading
        and normalize(first_block.text) == normalize(element.doubted_id) != ""
    )
    return element.doubt == BoilerplateSignal.HINT or (
        is_anchor and not THREAD_HEADING.fullmatch(first_block.text)
    )


def _is_prose(blocks: Sequence[LabelledBlock], rules: BlockRules) -> bool:
    """Return whether the blocks are prose. Teaser lists are not, as they have a link per paragraph."""
    n_prose = sum(b.is_prose for b in blocks)
    n_bad = sum(not b.is_readable for b in blocks)
    return (
        is_titled(blocks) or prose_length(blocks) >= rules.long_length
    ) and n_prose > n_bad
