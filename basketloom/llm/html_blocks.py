"""Split an HTML page into text blocks, each with its containing element."""

import re
import sys
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from basketloom.llm import html_markup
from basketloom.llm.html_markup import BoilerplateSignal, ContentSignal

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements intended for body text, and the other elements that delimit a block.
TEXT_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre summary td th".split()
)
BLOCK_TAGS = TEXT_TAGS | frozenset(
    """address article aside center details dialog div dl fieldset figure footer form header hr
    legend main menu nav ol section table tbody tfoot thead tr ul""".split()
)
# Void elements, elements whose content is not body text, and elements that contain code.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
CODE_TAGS = frozenset("code kbd pre samp".split())
# Elements that are implicitly closed by the next sibling of their kind if the end tag is omitted.
_SIBLINGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
# Input types for text fields and for buttons.
_FIELD_TYPES = frozenset("email password search tel text url".split())
_BUTTON_TYPES = frozenset("button reset submit".split())
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, repr=False)
class Element:
    """A block element, or the page root if it has no ``parent``. Spans blocks ``[start, end)``.

    ``suspect`` is the nearest ancestor-or-self with a boilerplate signal (``doubt``), and
    ``article`` is the outermost one marked as an article. ``doubted_id`` is the element's id, if the
    signal comes from the id alone. ``worst_doubt``, ``mark``, ``names_body`` and ``listed`` are
    inherited. ``has_field`` and ``has_button`` flag form controls directly in this element or in
    descendants that have no text.
    """

    tag: str = ""
    parent: "Element | None" = None
    start: int = 0
    end: int = sys.maxsize
    doubt: BoilerplateSignal = BoilerplateSignal.NONE
    worst_doubt: BoilerplateSignal = BoilerplateSignal.NONE
    suspect: "Element | None" = None
    doubted_id: str = ""
    article: "Element | None" = None
    mark: ContentSignal = ContentSignal.NONE
    names_body: bool = False
    listed: bool = False
    has_field: bool = False
    has_button: bool = False

    def holds(self, block: "Block") -> bool:
        """Return whether this element contains the block, at any depth."""
        return self.start <= block.number < self.end


class Block(NamedTuple):
    """The text between two block boundaries, numbered in document order.

    ``in_sentence`` is true if the block's links are embedded in a sentence, with non-link words
    before them and a non-link full stop after them.
    """

    number: int
    text: str
    link_density: float
    element: Element
    in_sentence: bool = False


class _OpenTag(NamedTuple):
    """An open tag, its own or enclosing block element, and the parser state for its text.

    ``doubt`` is the boilerplate signal of the inline elements opened since the last block element.
    """

    tag: str
    element: Element
    link: bool = False
    unread: bool = False
    code: bool = False
    doubt: BoilerplateSignal = BoilerplateSignal.NONE


def split_blocks(html: str) -> list[Block]:
    """Split a page into blocks, decoding character references and collapsing whitespace.

    Hidden content and inline boilerplate, such as a sponsored span, are dropped. Classes inside
    code elements are ignored, since they are only used for syntax highlighting.
    """
    parser = _BlockParser()
    # The standard parser raises on some "<![" declarations that browsers treat as comments.
    parser.feed(html.replace("<![", "<!_["))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_OpenTag("", Element())]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._links: list[int] = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag == "br":
            self._line_break()
        elif tag in BLOCK_TAGS:
            self.end_block()
            if self._open[-1].element.tag == "p":
                self.handle_endtag("p")
        enclosing_tag = (
            self._open[-1].element.tag if tag in BLOCK_TAGS else self._open[-1].tag
        )
        if enclosing_tag in _SIBLINGS.get(tag, ()):
            self.handle_endtag(enclosing_tag)
        attributes = {name: value or "" for name, value in attrs}
        self._note_control(tag, attributes)
        if tag not in VOID_TAGS:
            self._open.append(self._opened(tag, attributes))
            self._open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        # Browsers treat an unmatched </br> or </p> as a complete element.
        if tag == "br":
            self._line_break()
        elif tag == "p" and not self._open[-1].unread:
            self.end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1].tag in BLOCK_TAGS:
                self._close(self._open[-1].element)
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.unread and current.doubt < BoilerplateSignal.NAMED:
            if current.link:
                self._links.append(len(self._parts))
            self._parts.append(data)
            self._after_break &= data.isspace()

    def end_block(self) -> None:
        """Flush the buffered text into a new block."""
        if text := " ".join("".join(self._parts).split()):
            density = sum(
                len(" ".join(self._parts[i].split())) for i in self._links
            ) / len(text)
            number = len(self.blocks)
            element = self._open[-1].element
            self.blocks.append(
                Block(number, text, density, element, self._links_in_sentence())
            )
        self._parts, self._links, self._after_break = [], [], False

    def _links_in_sentence(self) -> bool:
        """Return whether the links are embedded in a sentence. "Read more: ..." does not count."""
        if not self._links:
            return False
        prefix = "".join(self._parts[: self._links[0]]).strip()
        suffix = "".join(self._parts[self._links[-1] + 1 :]).strip()
        return (
            prefix[:1].isalpha() and not prefix.endswith(":") and suffix.endswith(".")
        )

    def _note_control(self, tag: str, attributes: dict[str, str]) -> None:
        if (
            tag in ("input", "select", "textarea", "button")
            and not self._open[-1].unread
        ):
            element = self._open[-1].element
            control_type = (
                attributes.get("type", "text").lower() if tag == "input" else tag
            )
            element.has_field |= control_type in _FIELD_TYPES or control_type in (
                "select",
                "textarea",
            )
            element.has_button |= control_type in _BUTTON_TYPES

    def _close(self, element: Element) -> None:
        self.end_block()
        element.end = len(self.blocks)
        if element.start == element.end:
            element.parent.has_field |= element.has_field
            element.parent.has_button |= element.has_button

    def _line_break(self) -> None:
        """Treat a single line break as whitespace and two consecutive ones as a paragraph break."""
        if self._after_break:
            self.end_block()
        self._parts.append(" ")
        self._after_break = True

    def _opened(self, tag: str, attributes: dict[str, str]) -> _OpenTag:
        outer = self._open[-1]
        parent = self._open[-1].element
        is_heading_anchor = parent.tag in HEADINGS and attributes.get(
            "href", ""
        ).startswith("#")
        in_link = outer.link or (
            tag == "a" and "href" in attributes and not is_heading_anchor
        )
        invisible = "hidden" in attributes or _INVISIBLE_STYLE.search(
            attributes.get("style", "")
        )
        skip_text = outer.unread or tag in SKIPPED_TAGS or bool(invisible)
        in_code = outer.code or tag in CODE_TAGS

        role = attributes.get("role", "").lower()
        classes = [] if in_code else attributes.get("class", "").split()
        hidden_signal = (
            BoilerplateSignal.NAMED
            if html_markup.has_hidden_markup(classes, attributes)
            else BoilerplateSignal.NONE
        )
        if tag in BLOCK_TAGS and attributes:
            classes += html_markup.get_descriptive_names(attributes)
        # A footer in a blockquote is an attribution, so treat it as a paragraph.
        effective_tag = "p" if (parent.tag, tag) == ("blockquote", "footer") else tag
        signal = max(
            outer.doubt,
            hidden_signal,
            html_markup.get_boilerplate_signal(
                effective_tag, role, classes, parent.mark
            ),
        )
        if tag not in BLOCK_TAGS:
            return _OpenTag(tag, parent, in_link, skip_text, in_code, signal)
        element = Element(tag, parent, len(self.blocks), doubt=signal)
        # Ignore heading ids: like the ids of inline elements, they are anchors named after the topic.
        _annotate_element(
            element, role, classes, "" if tag in HEADINGS else attributes.get("id", "")
        )
        return _OpenTag(tag, element, in_link, skip_text, in_code)


def _annotate_element(
    element: Element, role: str, classes: list[str], element_id: str
) -> None:
    """Set an element's boilerplate and content signals from its own and its ancestors' markup."""
    parent = element.parent
    names = [*classes, element_id]
    id_signal = element_id and html_markup.get_boilerplate_signal(
        element.tag, role, names, parent.mark
    )
    if id_signal and id_signal > element.doubt:
        element.doubt, element.doubted_id = id_signal, element_id
    if "main" not in (element.tag, role):
        element.worst_doubt = max(element.doubt, parent.worst_doubt)
        element.suspect = element if element.doubt else parent.suspect
    element.mark = max(
        parent.mark, html_markup.get_content_signal(element.tag, role, names)
    )
    element.article = parent.article or (
        element if element.mark == ContentSignal.ARTICLE else None
    )
    element.names_body = parent.names_body or html_markup.names_body(names)
    element.listed = parent.listed or element.tag == "li"
