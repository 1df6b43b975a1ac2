"""Extract the main text of web pages by two-pass block classification (after Pomikálek, 2011).

The first pass labels each block by its length, link density and stop-word density. The second pass
resolves short or ambiguous blocks using their nearest decided neighbours.

Markup is one signal, and the labels can override it in either direction. They determine whether an
element named like boilerplate actually contains the main content, and whether prose outside a
marked article belongs to it. On pages without content markup, the labels alone locate the main
content element. Inside that element the second pass is lenient, since tables, lists and code have
few stop words.
"""

from collections.abc import Sequence
from itertools import compress, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.llm.html_blocks import TEXT_TAGS, split_blocks
from basketloom.llm.html_comments import remove_comments
from basketloom.llm.html_furniture import remove_boilerplate
from basketloom.llm.html_labels import (
    BlockRules,
    Label,
    LabelledBlock,
    prose_length,
    section_end,
)
from basketloom.llm.html_story import find_main_content
from basketloom.llm.html_widgets import find_widget_blocks


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace ``html`` with ``text`` (retained blocks joined by blank lines) and add ``n_chars``.

    Existing columns with those names are overwritten and all others pass through. Null HTML and
    pages without main text produce an empty string. Malformed markup is parsed leniently and long
    pages are not truncated. Rows are processed independently, so duplicates are preserved and
    there is no shuffle.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(page.as_py() or "", rules) for page in html), pa.string()
        )

    extracted_df = pages.withColumn(
        "text", F.arrow_udf(extract_batch, "string")("html")
    ).drop("html")
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page."""
    page = rules.label(split_blocks(html))
    widget_numbers = find_widget_blocks(page, rules)
    blocks = [
        block for block in remove_comments(page) if block.number not in widget_numbers
    ]
    blocks = remove_boilerplate(blocks, rules)
    content = find_main_content(blocks, rules)

    outside_numbers = {block.number for block in blocks} - {
        block.number for block in content
    }
    masked_page = [
        block if block.number in outside_numbers else block._replace(label=Label.BAD)
        for block in page
    ]
    retained = _resolve_page_labels(masked_page)
    if content:
        retained_content = _resolve_content_labels(content, rules)
        passages = [
            passage
            for passage in _group_passages(retained)
            if _is_main_content(passage, retained_content, rules)
        ]
        retained = sorted(
            [*retained_content, *(block for passage in passages for block in passage)]
        )
    return "\n\n".join(block.text for block in _remove_empty_sections(retained, page))


def _remove_empty_sections(
    blocks: Sequence[LabelledBlock], page: Sequence[LabelledBlock]
) -> list[LabelledBlock]:
    """Drop headings whose section content was all removed, except the first block and any h1."""

    def is_orphan_heading(block: LabelledBlock, next_number: int) -> bool:
        is_subheading = (
            block.is_heading and block.element.tag != "h1" and block is not blocks[0]
        )
        return (
            is_subheading and block.number + 1 < section_end(page, block) <= next_number
        )

    next_numbers = [*(block.number for block in blocks[1:]), len(page)]
    return [
        block
        for block, next_number in zip(blocks, next_numbers)
        if not is_orphan_heading(block, next_number)
    ]


def _group_passages(blocks: Sequence[LabelledBlock]) -> list[list[LabelledBlock]]:
    runs = groupby(enumerate(blocks), key=lambda entry: entry[1].number - entry[0])
    return [[block for _, block in run] for _, run in runs]


def _is_main_content(
    passage: Sequence[LabelledBlock],
    content: Sequence[LabelledBlock],
    rules: BlockRules,
) -> bool:
    """Return whether a prose passage outside the main content element should also be included.

    The passage must reach ``story_length`` and not be just a list. The element may only be a
    teaser, so unless it is named as the article body, reaching ``long_length`` and exceeding the
    element's length is sufficient. If the element has substantial marked prose, the passage must
    also be a stronger candidate, or continue that prose in plain sibling paragraphs with no new
    heading.
    """
    passage_length, content_length = (
        sum(block.length for block in blocks) for blocks in (passage, content)
    )
    min_length = rules.story_length
    if not any(block.element.names_body for block in content):
        min_length = min(min_length, max(rules.long_length, content_length + 1))
    has_title = any(block.element.tag == "h1" for block in passage)
    is_list = all(block.element.listed for block in passage if block.is_prose)
    if passage_length < min_length or (is_list and not has_title):
        return False
    if (
        prose_length(block for block in content if block.element.mark)
        < rules.long_length
    ):
        return True
    criteria = (
        has_title,
        passage[0].number < content[0].number,
        passage_length > content_length,
    )
    prose_tags = {
        block.element.tag
        for block in content
        if block.is_prose and not block.is_heading
    }
    is_plain_prose = all(
        block.element.tag in prose_tags and not block.element.listed
        for block in passage
    )
    has_same_parent = len({block.element.parent for block in passage}) == 1
    return sum(criteria) > 1 or (is_plain_prose and has_same_parent)


def _find_decided_neighbours(
    labels: Sequence[Label],
) -> list[tuple[int | None, int | None]]:
    """Return the indices of the nearest decided blocks before and after each block.

    A decided (``GOOD`` or ``BAD``) block is its own neighbour on both sides.
    """

    def scan_nearest_decided(indices: range) -> dict[int, int | None]:
        nearest, nearest_by_index = None, {}
        for i in indices:
            nearest = nearest_by_index[i] = (
                i if labels[i] in (Label.GOOD, Label.BAD) else nearest
            )
        return nearest_by_index

    indices = range(len(labels))
    before = scan_nearest_decided(indices)
    after = scan_nearest_decided(indices[::-1])
    return [(before[i], after[i]) for i in indices]


def _resolve_content_labels(
    blocks: Sequence[LabelledBlock], rules: BlockRules
) -> list[LabelledBlock]:
    """Return the blocks to retain inside the main content, treating its boundaries as good.

    An undecided block needs one good neighbour. A block with an atypical tag (neither a text tag
    nor one used by the content's prose) needs two, and is bad if it is long with few stop words.
    """
    blocks = _relabel_linked_headings(blocks)
    prose_tags = {
        block.element.tag for block in blocks if block.is_prose and not block.is_heading
    }
    typical_tags = TEXT_TAGS | prose_tags
    atypical_mask = [
        bool(prose_tags) and block.element.tag not in typical_tags for block in blocks
    ]
    labels = [
        Label.BAD if is_atypical and block.length >= rules.long_length else block.label
        for block, is_atypical in zip(blocks, atypical_mask)
    ]
    keep_mask = (
        (all if is_atypical else any)(
            i is None or labels[i] == Label.GOOD for i in neighbours
        )
        for is_atypical, neighbours in zip(
            atypical_mask, _find_decided_neighbours(labels)
        )
    )
    return list(compress(blocks, keep_mask))


def _relabel_linked_headings(blocks: Sequence[LabelledBlock]) -> list[LabelledBlock]:
    """Relabel linked headings as undecided (``SHORT``) when they introduce content.

    In a marked article, the heading must come first or be followed by prose. Elsewhere, it must be
    followed by a good block.
    """

    def introduces_content(i: int, block: LabelledBlock) -> bool:
        following = blocks[i + 1 : i + 2]
        if block.element.article:
            return i == 0 or any(b.is_prose for b in following)
        return any(b.label == Label.GOOD for b in following)

    return [
        (
            block._replace(label=Label.SHORT)
            if block.is_heading
            and not block.is_readable
            and introduces_content(i, block)
            else block
        )
        for i, block in enumerate(blocks)
    ]


def _resolve_page_labels(blocks: Sequence[LabelledBlock]) -> list[LabelledBlock]:
    """Return the blocks to retain outside the main content, treating page boundaries as bad.

    A near-good block needs one good neighbour. A short block needs two, or one that is its sibling,
    or, for a heading, one that follows it. If there are no good blocks, near-good blocks are
    promoted to good. A block with few stop words counts as short if it has a good sibling, and as
    bad otherwise. If no block is decided, the whole page is retained.
    """
    labels, parents = [block.label for block in blocks], [
        block.element.parent for block in blocks
    ]
    if Label.GOOD not in labels:
        labels = [Label.GOOD if label == Label.NEAR_GOOD else label for label in labels]
    if Label.GOOD not in labels and Label.BAD not in labels:
        return list(blocks)
    prose_parents = {
        parent for parent, label in zip(parents, labels) if label == Label.GOOD
    }
    fallback_labels = [
        Label.SHORT if parent in prose_parents else Label.BAD for parent in parents
    ]
    labels = [
        new if old == Label.FEW_STOP_WORDS else old
        for old, new in zip(labels, fallback_labels)
    ]
    keep_mask = []
    for i, (before, after) in enumerate(_find_decided_neighbours(labels)):
        good_neighbours = [
            j for j in (before, after) if j is not None and labels[j] == Label.GOOD
        ]
        if labels[i] == Label.SHORT and len(good_neighbours) == 1:
            keep_mask.append(
                parents[good_neighbours[0]] is parents[i]
                or blocks[i].is_heading
                and after in good_neighbours
            )
        else:
            keep_mask.append(bool(good_neighbours))
    return list(compress(blocks, keep_mask))
