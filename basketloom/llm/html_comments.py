"""Detect and remove user comments.

Comments are often well-formed prose with no identifying class or id, so threads are detected by
structure: a heading with a reply count, or repeated entries that each have a signature line.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

from basketloom.llm.html_blocks import Element
from basketloom.llm.html_labels import Label, LabelledBlock, section_end

# Heading terms for user comments, in the same languages as the stop words.
_REPLIES = (
    "(?:comments?|repl(?:y|ies)|responses?|kommentare?|antworten|commentaires?|réponses?"
    "|comentarios?|respuestas?)"
)
THREAD_HEADING = re.compile(
    rf"(?i)(?:\d+|no|one|leave an?) {_REPLIES}(?: (?:on|to) [“\"].*)?\W*|{_REPLIES}\W+\d+\W*"
    r"|(?:\d+|one) thoughts? on [“\"].*"
    rf"|(?:reader|user|visitor)s?['’]? comments\W*|(?P<bare>{_REPLIES})\W*"
)
# Matches a time of day, a relative time such as "3 days ago", or a name and verb ending in a colon.
_SIGNATURE = re.compile(r"\b\d\d?:\d\d\b|\d \w+ ago\b|\w [a-z]+ ?:$")
# Like _SIGNATURE, but limited to attribution verbs such as "says" or "wrote".
_BYLINE = re.compile(
    r"\b\d\d?:\d\d\b|\d \w+ ago\b|\b(?:says|said|wrote|sagt|dit|dice) ?:$"
)
_YEAR = re.compile(r"\b(?:19|20)\d\d\b")
# Maximum nesting depth of a signature within its comment element.
_SIGNATURE_DEPTH = 3


def remove_comments(page: Sequence[LabelledBlock]) -> list[LabelledBlock]:
    """Return the page's blocks, excluding comment threads that follow other text."""
    good_blocks = [block for block in page if block.label == Label.GOOD]
    comment_indices = {
        *_find_threads_by_heading(page, good_blocks),
        *_find_threads_by_signature(page, good_blocks),
    }
    return [block for block in page if block.number not in comment_indices]


def _find_threads_by_heading(
    page: Sequence[LabelledBlock], good_blocks: Sequence[LabelledBlock]
) -> Iterator[int]:
    """Yield the block numbers of sections whose heading counts or invites replies.

    A bare heading such as "Comments" may be a topic of the main content. It starts a thread only if
    it follows all good blocks of other sections and, inside a marked article, only if its section
    contains a signature.
    """
    thread_end = 0
    for heading in page[1:]:
        if (
            heading.number < thread_end
            or not heading.is_heading
            or heading.element.tag == "h1"
        ):
            continue
        if not (match := THREAD_HEADING.fullmatch(heading.text)):
            continue
        stop = section_end(page, heading)
        is_last = (
            bool(good_blocks)
            and good_blocks[0].number < heading.number
            and good_blocks[-1].number < stop
        )
        signature_flags = (
            _is_signature(page[number]) for number in range(heading.number, stop)
        )
        if not match["bare"] or (
            is_last and (not heading.element.article or any(signature_flags))
        ):
            yield from range(heading.number, stop)
            thread_end = stop


def _is_signature(block: LabelledBlock) -> bool:
    return block.label in (Label.SHORT, Label.BAD) and bool(_BYLINE.search(block.text))


def _find_threads_by_signature(
    page: Sequence[LabelledBlock], good_blocks: Sequence[LabelledBlock]
) -> Iterator[int]:
    """Yield the block numbers of elements with multiple entries that each have a short signature.

    Only elements after the start of the main content are considered. Dated entries inside its
    marked article count as content. So do entries alongside its paragraphs, unless they come last
    and their signatures have more than a date.
    """
    if not good_blocks:
        return
    content = good_blocks[0].element
    comments_by_thread = defaultdict(set)
    for block in page[good_blocks[0].number :]:
        if block.label not in (Label.SHORT, Label.BAD) or block.is_heading:
            continue
        signature_match = _SIGNATURE.search(block.text)
        if not (signature_match or _YEAR.search(block.text)) or not (
            comment := _find_comment_element(block, page)
        ):
            continue
        thread = comment.parent
        is_sibling = thread.parent is content.parent and bool(
            content.parent and content.parent.parent
        )
        if content.article and content.article.holds(block):
            continue
        if not is_sibling or (signature_match and good_blocks[-1].number < thread.end):
            comments_by_thread[thread].add(comment)
    end = good_blocks[0].number + 1
    for thread in sorted(
        comments_by_thread, key=lambda element: (element.start, -element.end)
    ):
        if len(comments_by_thread[thread]) > 1 and thread.start >= end:
            end = min(thread.end, len(page))
            yield from range(thread.start, end)


def _find_comment_element(
    signature: LabelledBlock, page: Sequence[LabelledBlock]
) -> Element | None:
    """Return the nearest element that contains both the signature and an adjacent prose block."""
    neighbours = page[max(signature.number - 1, 0) : signature.number + 2]
    element = signature.element
    for _ in range(_SIGNATURE_DEPTH + 1):
        if element.parent is None or element.tag == "tr":
            break
        if any(block.is_prose and element.holds(block) for block in neighbours):
            return None if page[element.start].is_heading else element
        element = element.parent
    return None
