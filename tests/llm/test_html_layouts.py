"""Text extraction tests for realistic HTML layouts. Pages, notices and commenters are synthetic."""

import time

import pytest

from basketloom.llm.html_text import main_text
from tests.llm.test_html_text import (
    COMMENT,
    FIRST,
    NAV_LINKS,
    SECOND,
    STORY,
    STORY_BLOCKS,
)

BLURB = COMMENT[: len(COMMENT) // 2]
COOKIE_NOTICE = (
    "We use cookies to improve your experience on our site and to show you relevant advertising. "
    "By continuing to browse the site you agree to our use of cookies. To find out more, read our "
    "privacy policy and our cookie policy."
)


def wrap_in_article(markup):
    return f"<article><h1>Title</h1><p>{FIRST}</p>{markup}<p>{SECOND}</p></article>"


def extract_blocks(page):
    return main_text(page).split("\n\n")


@pytest.mark.parametrize(
    "furniture",
    [
        "<p>Advertisement</p>",
        "<div class='x9f'><div>- ADVERTISEMENT -</div><p>Buy hats</p></div>",
        "<ins class='adsbygoogle'>Buy shoes</ins>",
        "<div data-ad-slot='1'>Buy shoes</div>",
        "<div aria-label='Advertisement'>Buy hats</div>",
        f"<div itemscope itemtype='https://schema.org/Comment'><p>{COMMENT}</p></div>",
        f"<div aria-hidden='true'><p>{COMMENT}</p></div>",
        f"<p class='hidden'>{COMMENT}</p>",
        "<div><p>Get our news by mail.</p><div><input type=email></div><button>Go</button></div>",
        "<div><label>Email</label><input></div>",
        "<datalist><option>a<option>b</datalist>",
    ],
)
def test_removes_boilerplate_inside_article(furniture):
    assert extract_blocks(wrap_in_article(furniture)) == STORY_BLOCKS


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<h2><a href='#more'>More</a></h2>", ["More"]),
        ("<h2>More<a href='#more' aria-hidden='true'>¶</a></h2>", ["More"]),
        ("<h2><a href='/shop'>The best kettle</a></h2>", ["The best kettle"]),
        ("<h2>Advertisements</h2>", ["Advertisements"]),
        (
            "<p>See <a href='/x'>the full annual report</a>.</p>",
            ["See the full annual report."],
        ),
        ("<p>Read more: <a href='/x'>another story of ours on the matter</a>.</p>", []),
        (
            "<blockquote><p>So be it.</p><footer>Jo</footer></blockquote>",
            ["So be it.", "Jo"],
        ),
        ("<div><button>Copy</button><pre>x = 1</pre></div>", ["x = 1"]),
        ("<div><button>Why?</button><div><p>Because.</p></div></div>", ["Because."]),
        ("<ul><li><label><input type=checkbox> 2 eggs</label></ul>", ["2 eggs"]),
        ("<p class='hidden md:block'>On wide screens.</p>", ["On wide screens."]),
        ("<p>one</br>two<br/>three</p>", ["one two three"]),
        (
            "<p>Copyright 1710 was the first law.</p>",
            ["Copyright 1710 was the first law."],
        ),
    ],
)
def test_keeps_content_that_resembles_boilerplate(markup, blocks):
    assert extract_blocks(wrap_in_article(markup)) == ["Title", FIRST, *blocks, SECOND]


@pytest.mark.parametrize(
    "thread",
    [
        f"<h2>3 thoughts on “Title”</h2><div><p>{COMMENT}</p></div>",
        f"<h3>Reader comments</h3><div><p>{COMMENT}</p></div>",
        f"<h3>Comments</h3><div><b>ann</b> says:<p>{COMMENT}</p></div>",
        f"<div id='disqus_thread'><p>{COMMENT}</p><p>{COMMENT}</p></div>",
    ],
)
def test_removes_comment_threads_inside_and_after_article(thread):
    assert (
        extract_blocks(f"<article>{STORY}<section>{thread}</section></article>")
        == STORY_BLOCKS
    )
    assert (
        extract_blocks(f"<article>{STORY}</article><section>{thread}</section>")
        == STORY_BLOCKS
    )


TEASERS = f"<div><h3><a href='/1'>Another story</a></h3><p>{BLURB}</p></div>" * 2
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<article><h1><a href='/post'>Title</a></h1>{BODY}</article>",
        f"<article><h1>Title</h1>{FIRST}</p>{SECOND}</article>",
        f"{NAV_LINKS}<header class='post-header'><h1>Title</h1></header><div class='post-body'>{BODY}",
        f"<div><p>{COMMENT}</p></div>{NAV_LINKS}<h1>Title</h1><div itemprop='articleBody'>{BODY}</div>",
        f"<main>{STORY}<section><h2>More stories</h2>{TEASERS}</section></main>",
        f"<main><span class='sr-only'>Main content</span>{STORY}<p>© 2024 Foo Inc.</p></main>",
        f"<div>{STORY}<p>Copyright (c) 2024 Foo Inc. All rights reserved.</p></div>",
        f"<div>{STORY}<div class='x1'><p>{COOKIE_NOTICE}</p><div><button>OK</button></div></div></div>",
    ],
)
def test_extracts_only_main_content(page):
    assert extract_blocks(page) == STORY_BLOCKS


def test_keeps_short_linked_entries_in_list_article():
    entries = ["Another story", BLURB.strip()] * 2
    assert extract_blocks(f"<article>{STORY}{TEASERS}</article>") == [
        *STORY_BLOCKS,
        *entries,
    ]


def test_deeply_nested_widgets_take_linear_time():
    start_time = time.perf_counter()
    nested_widgets = "<div><p>Advertisement</p><input><a href='/'>Home</a>" * 10_000
    assert extract_blocks(f"<article>{STORY}</article>{nested_widgets}") == STORY_BLOCKS
    assert time.perf_counter() - start_time < 20
