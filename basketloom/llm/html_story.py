"""Locate a page's main content element using markup signals and block labels."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate, takewhile

from basketloom.llm.html_labels import (
    BlockRules,
    Label,
    LabelledBlock,
    is_titled,
    prose_length,
)
from basketloom.llm.html_markup import ContentSignal


def find_main_content(
    blocks: Sequence[LabelledBlock], rules: BlockRules
) -> list[LabelledBlock]:
    """Return the main content among the non-boilerplate blocks, or [] if no element qualifies."""
    max_signal = max(
        (block.element.mark for block in blocks if block.is_readable),
        default=ContentSignal.NONE,
    )
    if max_signal == ContentSignal.NONE:
        return _find_unmarked_content(blocks, rules)
    content = [block for block in blocks if block.element.mark == max_signal]
    if max_signal == ContentSignal.ARTICLE:
        content = _select_main_articles(content, rules)
    return _find_headline_blocks(blocks, content) + content


def _select_main_articles(
    marked_blocks: Sequence[LabelledBlock], rules: BlockRules
) -> list[LabelledBlock]:
    """Return the blocks of the top-scoring article and its peers.

    A peer is either named as an article body, or is a sibling of the top article and has a good
    block. All other articles are treated as teasers or comments.
    """
    blocks_by_article = defaultdict(list)
    for block in marked_blocks:
        blocks_by_article[block.element.article].append(block)

    def score_article(blocks: Sequence[LabelledBlock]) -> tuple[bool, int, int]:
        readable = [block for block in blocks if block.is_readable]
        has_title = any(block.element.tag == "h1" for block in readable)
        score = prose_length(blocks) + rules.story_length * is_titled(blocks)
        return has_title and score > 0, score, sum(block.length for block in readable)

    top_article = max(
        blocks_by_article, key=lambda article: score_article(blocks_by_article[article])
    )

    def is_peer(block: LabelledBlock) -> bool:
        is_sibling = block.element.article.parent is top_article.parent
        return block.element.names_body or (is_sibling and block.label == Label.GOOD)

    selected_articles = {
        top_article,
        *(block.element.article for block in marked_blocks if is_peer(block)),
    }
    return [
        block for block in marked_blocks if block.element.article in selected_articles
    ]


def _find_headline_blocks(
    blocks: Sequence[LabelledBlock], content: Sequence[LabelledBlock]
) -> list[LabelledBlock]:
    """Return the blocks from the nearest preceding h1 up to untitled content, if all are readable."""
    if content[0].is_heading or any(block.element.tag == "h1" for block in content):
        return []
    preceding = (
        block for block in reversed(blocks) if block.number < content[0].number
    )
    candidates = list(takewhile(lambda block: block.is_readable, preceding))
    title_offsets = (
        i for i, block in enumerate(candidates, 1) if block.element.tag == "h1"
    )
    return candidates[: next(title_offsets, 0)][::-1]


def _find_unmarked_content(
    blocks: Sequence[LabelledBlock], rules: BlockRules
) -> list[LabelledBlock]:
    """Return the blocks of the smallest element containing the title and the good blocks after it.

    Covering most of that good text is sufficient if it reaches ``story_length``. If there are no
    good blocks after the title, fall back to the longest block after it.
    """
    readable = [block for block in blocks if block.is_readable]
    headings = (block for block in readable if block.is_heading)
    title = min(headings, key=lambda block: block.element.tag, default=None)
    after_title = [block for block in readable if title and block.number > title.number]
    if not after_title or 2 * prose_length(after_title) < _good_length(readable):
        return []
    body = [block for block in after_title if block.label == Label.GOOD]
    body = body or [max(after_title, key=lambda block: block.length)]
    min_length = max(rules.story_length, _good_length(body) // 2 + 1)
    running_totals = accumulate(block.length for block in body)
    last_block = next(
        (block for block, total in zip(body, running_totals) if total >= min_length),
        body[-1],
    )
    element = title.element.parent
    while not element.holds(last_block):
        element = element.parent
    if element.parent:
        return list(filter(element.holds, blocks))
    return (
        []
        if prose_length(after_title)
        else [b for b in blocks if b.number >= title.number]
    )


def _good_length(blocks: Sequence[LabelledBlock]) -> int:
    return sum(block.length for block in blocks if block.label == Label.GOOD)
