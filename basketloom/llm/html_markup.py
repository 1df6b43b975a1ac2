"""Content and boilerplate signals from an element's tag, role, class and id. All can be overridden."""

import re
from enum import IntEnum

# Tags, ARIA roles, and class or id words that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pagination paywall popup promo recommended related replies share sidebar
    social sponsor sponsored subscribe""".split()
)
# Class or id words that describe an element's layout rather than its purpose.
LAYOUT_WORDS = frozenset(
    """area bar block body bottom box container content inner item items left links list outer
    panel posts right section slot text thread top widget wrap wrapper""".split()
)
# Classes that common CSS frameworks use to hide an element.
HIDING_CLASSES = frozenset(
    "d-none hidden screen-reader-text sr-only visually-hidden".split()
)

# Classes such as "has-sidebar" or "tag-social" describe the content and do not imply boilerplate.
_DESCRIPTIVE = re.compile(r"(?:has|with|no|tag|category)[-_]")
# Classes and ids that identify the article on pages without an <article> element.
_ARTICLE_NAME = re.compile(r"(?i)(article|entry|post|story)([-_]?(body|content))?")
_ARTICLE_HEADER = re.compile(r"(?i)(article|entry|post|story)[-_]*header")
# Responsive classes such as "md:block" or "d-lg-flex" unhide an element at some screen sizes.
_DISPLAY_OVERRIDE = re.compile(r"(?:\w+:|d-\w+-)(?:block|flex|grid|inline|table)")
_ADVERT_ATTRIBUTE = re.compile(r"data-(ad(?:-.*)?)")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COMPOUND_SUFFIXES = BOILERPLATE_WORDS | LAYOUT_WORDS
_MAX_BOILERPLATE_WORD_LENGTH = max(map(len, BOILERPLATE_WORDS))


class BoilerplateSignal(IntEnum):
    """How strongly the markup indicates that an element is boilerplate.

    The last non-layout word in a name identifies the element's purpose. So "related-work" is only
    a ``HINT``, "user-comments" and "sidebar-wrap" are ``NAMED``, and a boilerplate tag, role or
    name made up entirely of boilerplate words is ``PLAIN``.
    """

    NONE = 0
    HINT = 1
    NAMED = 2
    PLAIN = 3


class ContentSignal(IntEnum):
    """How strongly the markup indicates that an element contains the main content."""

    NONE = 0
    MAIN = 1
    ARTICLE = 2


def get_descriptive_names(attributes: dict[str, str]) -> list[str]:
    """Return the names found in an element's microdata, ``aria-label`` and ad attributes."""
    item_type = attributes.get("itemtype", "").rpartition("/")[2]
    ad_names = (
        match[1] for match in map(_ADVERT_ATTRIBUTE.fullmatch, attributes) if match
    )
    names = [
        *attributes.get("itemprop", "").split(),
        item_type,
        attributes.get("aria-label"),
        *ad_names,
    ]
    return list(filter(None, names))


def has_hidden_markup(classes: list[str], attributes: dict[str, str]) -> bool:
    """Return whether a class or ARIA hides an element. Not conclusive, as scripts may unhide it."""
    hidden_by_class = not HIDING_CLASSES.isdisjoint(classes) and not any(
        map(_DISPLAY_OVERRIDE.match, classes)
    )
    return hidden_by_class or attributes.get("aria-hidden") == "true"


def get_content_signal(tag: str, role: str, names: list[str]) -> ContentSignal:
    """Return the content signal for a block element's tag, role, classes and id."""
    if "article" in (tag, role) or any(map(_ARTICLE_NAME.fullmatch, names)):
        return ContentSignal.ARTICLE
    return ContentSignal.MAIN if "main" in (tag, role) else ContentSignal.NONE


def names_body(names: list[str]) -> bool:
    """Return whether any name identifies an article body, such as "post-content"."""
    return any(match and match[2] for match in map(_ARTICLE_NAME.fullmatch, names))


def get_boilerplate_signal(
    tag: str, role: str, names: list[str], parent_signal: ContentSignal
) -> BoilerplateSignal:
    """Return an element's boilerplate signal.

    A header counts as the page header unless it is inside marked content or is named as an
    article header.
    """
    if "main" in (tag, role) or any(map(_ARTICLE_HEADER.fullmatch, names)):
        return BoilerplateSignal.NONE
    if (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or (tag == "header" and not parent_signal)
    ):
        return BoilerplateSignal.PLAIN
    tag_signal = BoilerplateSignal.NAMED if tag == "form" else BoilerplateSignal.NONE
    return max(
        [
            tag_signal,
            *(_get_name_boilerplate_signal(name, not parent_signal) for name in names),
        ]
    )


def _get_name_boilerplate_signal(
    name: str, header_is_boilerplate: bool
) -> BoilerplateSignal:
    words = [part for word in _NAME_WORD.findall(name) for part in _parts(word.lower())]
    is_boilerplate = [
        word in BOILERPLATE_WORDS or (header_is_boilerplate and word == "header")
        for word in words
    ]
    if not any(is_boilerplate) or _DESCRIPTIVE.match(name):
        return BoilerplateSignal.NONE
    if all(is_boilerplate):
        return BoilerplateSignal.PLAIN
    head_index = max(i for i, word in enumerate(words) if word not in LAYOUT_WORDS)
    return (
        BoilerplateSignal.NAMED
        if is_boilerplate[head_index]
        else BoilerplateSignal.HINT
    )


def _parts(word: str) -> list[str]:
    """Split a boilerplate compound such as "adbox" in two, leaving other words intact."""
    for i in range(2, min(len(word), _MAX_BOILERPLATE_WORD_LENGTH + 1)):
        if word[:i] in BOILERPLATE_WORDS and word[i:] in _COMPOUND_SUFFIXES:
            return [word[:i], word[i:]]
    return [word]
