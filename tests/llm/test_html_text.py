import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketloom.llm import queries
from basketloom.llm.html_text import extract_main_text, main_text
from basketloom.llm.inputs import read_table
from tests.helpers import assert_rows_equal, create_df, collect_rows
from tests.llm.texts import assert_clashing_columns_survive, with_clashing_columns

FIRST, SECOND, COMMENT = (
    " ".join(
        [f"This is the {name} part of what was written on the page, and it goes on."]
        * 4
    )
    for name in ("first", "second", "reader's")
)
NAV_LINKS = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"
KEYWORDS = "shoes boots sandals sneakers slippers loafers clogs wellingtons moccasins espadrilles"
RUSSIAN = (
    "Вчера в городе открыли новую библиотеку, и в первый же день её посетили сотни жителей. "
    "По словам директора, здание строили три года, а книги для него собирали по всей области. "
    "Осенью здесь начнутся занятия для детей и встречи с писателями."
)
CHINESE = (
    "昨天，市里新建的图书馆正式开放，第一天就有几百名居民前来参观。"
    "馆长说，这座大楼一共建了三年，书是从全省各地收集来的。到了秋天，这里还会为孩子们开设课程。"
)
POLISH = (
    "Wczoraj w mieście otwarto nową bibliotekę, którą już pierwszego dnia odwiedziły setki osób. "
    "Według dyrektora budynek powstawał trzy lata, zaś książki zbierano w całym regionie. "
    "Od jesieni będą się tu odbywać zajęcia dla dzieci oraz spotkania z pisarzami."
)
STORY = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>"
STORY_BLOCKS = ["Title", FIRST, SECOND]
# The commenters and their comments are synthetic.
COMMENTS_WITH_BYLINES = "".join(
    f"<div><div><a href='/u'>{name}</a> on 3 May 2021</div><p>{COMMENT}</p></div>"
    for name in ("ann", "bob")
)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        pytest.param(
            f"<div>My site</div>{NAV_LINKS}<h1>Title</h1><div><p>{FIRST}<p>Short one.<p>{SECOND}"
            f"<p>The end.</div><div><p>Print this</div><p>{KEYWORDS}</p><p>© {FIRST}</p>",
            ["Title", FIRST, "Short one.", SECOND, "The end."],
            id="no helpful markup",
        ),
        pytest.param(
            f"<header><p>{COMMENT}</header><div id='cookieNotice'>{COMMENT}</div><main><article>"
            f"<header><h1>Title</h1></header><p>{FIRST}<div class='ad-slot'>Buy!</div><p>{KEYWORDS}"
            f"<aside>{COMMENT}</aside><form><p>{COMMENT}</form>{NAV_LINKS}<p>More:</p>{NAV_LINKS}"
            f"<section id='comments'><article><p>{COMMENT}</article></section></article>"
            f"<div>{COMMENT}</div></main><footer>{COMMENT}</footer>",
            ["Title", FIRST, KEYWORDS],
            id="furniture around and inside an article",
        ),
        pytest.param(
            "<title>T</title><article><p>a&amp;b &lt;i&gt;\n\t&#233;&#x4E2D; <b>bo</b>ld<br>on"
            "<br> <br>next<script>var p = '</p>';</script><!-- note --><style>p {}</style>"
            "<span hidden>no</span><span class='sponsored'>no</span> line</article>",
            ["a&b <i> é中 bold on", "next line"],
            id="references, inline markup and breaks",
        ),
        pytest.param(
            f"<body class='sidebar'><form><div class='has-sidebar'><article><p class='ad'>Buy!"
            f"<p>See <a href='/x'>this</a> for more.<p><b>{FIRST}",
            ["See this for more.", FIRST],
            id="wrappers and unclosed tags",
        ),
        pytest.param(
            f"<div><p>{FIRST}<p>{KEYWORDS}</div><div><p>{KEYWORDS} again</div>",
            [FIRST, KEYWORDS],
            id="few stop words among prose and apart from it",
        ),
        pytest.param(
            f"<div class='post-content'><p>All of it.</div><div class='post-nav'>{COMMENT}</div>"
            f"<div>{COMMENT}</div>",
            ["All of it."],
            id="an article named by its class",
        ),
        pytest.param(
            f"<div class='content-sidebar-wrap'><article class='post comments-open'><h1>Title</h1>"
            f"<p>{FIRST}</article><div class='sidebar'>{COMMENT}</div></div>",
            ["Title", FIRST],
            id="wrappers named like furniture",
        ),
        pytest.param(
            f"<form>{NAV_LINKS}<div><h1>Title</h1><p>{FIRST}</div><div id='comments'>{COMMENT}</form>",
            ["Title", FIRST],
            id="a form around the whole page",
        ),
        pytest.param(
            f"<header><h1>My site</h1><p>{COMMENT}</header><div class='cookie'>{COMMENT}</div>",
            [],
            id="a title among nothing but furniture",
        ),
        pytest.param(
            f"<main><h1>Title</h1><p>{FIRST}</p>{NAV_LINKS}<article><p>Up next.</article></main>",
            ["Title", FIRST, "Up next."],
            id="a story in main beside a teaser",
        ),
        pytest.param(
            f"<article><div class='entry-content'>Up next.</div></article><div><p>{FIRST}<p>Yes."
            f"<p>{SECOND}</div><div>{KEYWORDS}</div><p>© {FIRST}</p><aside>{COMMENT}</aside>",
            ["Up next.", FIRST, "Yes.", SECOND],
            id="a story in a plain div beside a teaser",
        ),
        pytest.param(
            f"<article>{f'<p>{FIRST}' * 3}</article>{NAV_LINKS}<div><p>{SECOND}<p>{SECOND}</div>",
            [FIRST] * 3 + [SECOND] * 2,
            id="a story that goes on after its article",
        ),
        pytest.param(
            f"{NAV_LINKS}<article class='post comments-open'><h2>Title</h2><p>{FIRST}</article>",
            ["Title", FIRST],
            id="an article whose class mentions furniture",
        ),
        pytest.param(
            f"<p>{COMMENT[:90]}</p><div class='content-sidebar-wrap'><article>{STORY}</article>"
            f"<div class='sidebar'><h3>About</h3><p>{COMMENT}<p>{COMMENT}<p>{COMMENT}</div></div>",
            STORY_BLOCKS,
            id="a wrapper named like furniture and a sentence outside it",
        ),
        pytest.param(
            f"<div><p>{COMMENT[:90]}</div>{NAV_LINKS}<x-page class='left-sidebar'><div class='ad-wrap'>"
            f"{STORY}</div></x-page>",
            STORY_BLOCKS,
            id="two such wrappers around an unmarked story",
        ),
        pytest.param(
            f"<nav>{NAV_LINKS}<div>{STORY}</div>",
            STORY_BLOCKS,
            id="a menu left unclosed",
        ),
        pytest.param(
            f"<div><h1>Title</h1><p>{FIRST[:150]}</div><div class='cookie-box'>{COMMENT}</div>",
            ["Title", FIRST[:150]],
            id="a short story beside a longer notice",
        ),
        pytest.param(
            f"<article><p>{FIRST}<section id='related-work'><h2 id='related'>Related work</h2>"
            f"<p>{SECOND}</section><div class='related-stories'><h3><a href='/x'>Other</a></h3>"
            f"<p>{COMMENT}</div><div class='share-this'>Tell a friend</div></article>",
            [FIRST, "Related work", SECOND],
            id="hinted sections with prose and without",
        ),
        pytest.param(
            f"<article><p>{FIRST}<pre><code>x = 1 <span class='hljs-comment'># one</span>"
            " <span class='token comment'># two</span></code></pre></article>",
            [FIRST, "x = 1 # one # two"],
            id="comments in quoted code",
        ),
        pytest.param(
            f"<article><p>{FIRST}</p><div>{KEYWORDS} {KEYWORDS} {KEYWORDS}</div><p>{SECOND}</p>"
            f"<div>Share:</div>{NAV_LINKS}</article>",
            [FIRST, SECOND],
            id="keywords and a stray label inside an article",
        ),
        *(
            pytest.param(
                f"{NAV_LINKS}<div><p>{text}<p>{text}</div><div><p>{keywords}</div>",
                [text, text],
                id=f"{language} in a plain div",
            )
            for language, text, keywords in [
                ("Russian", RUSSIAN, "сапоги ботинки туфли сандалии кроссовки " * 3),
                ("Chinese", CHINESE, "皮鞋、凉鞋、运动鞋、拖鞋、" * 4),
                ("Polish", POLISH, KEYWORDS),
            ]
        ),
        *(
            pytest.param(
                f"<{tag}>{STORY}</{tag}>{thread}",
                STORY_BLOCKS,
                id=f"{name} after {tag}",
            )
            for tag in ("article", "div")
            for name, thread in [
                (
                    "a named list",
                    f"<ol class='commentlist'>{f'<li><p>{COMMENT}' * 3}</ol>",
                ),
                (
                    "a count",
                    f"<div id='responses'><h3>2 Comments</h3><p>{COMMENT}<p>{COMMENT}",
                ),
                (
                    "a bare heading",
                    f"<div><h2>Kommentare</h2><p>{COMMENT}<p>{COMMENT}</div>",
                ),
                ("signed records", f"<div>{COMMENTS_WITH_BYLINES}</div>"),
            ]
        ),
        pytest.param(
            f"<article>{STORY}</article><ol>{f'<li><p>{COMMENT}' * 3}</ol>{NAV_LINKS}"
            f"<div><h3>What you wrote</h3>{f'<p>{COMMENT}' * 3}</div>",
            STORY_BLOCKS,
            id="threads after an article that no word gives away",
        ),
        pytest.param(
            f"<article><p>{FIRST}<h2>Comments</h2><p>{SECOND}<h2>3 Replies</h2><p>{COMMENT}",
            [FIRST, "Comments", SECOND],
            id="comments as a subject and as a thread",
        ),
        pytest.param(
            f"<article><p>{COMMENT}</article><div>{STORY}</div>",
            [COMMENT, *STORY_BLOCKS],
            id="a story beside a long teaser",
        ),
        pytest.param(
            f"<h1>My site</h1>{NAV_LINKS}<div><h1>Title</h1><p>In short.</p><div class='post-content'>"
            f"<p>{FIRST}<div><h3>Share this</h3>{NAV_LINKS}</div><h2>More</h2><p>{SECOND}<h2>See also"
            f"</h2>{NAV_LINKS}</div></div>",
            ["Title", "In short.", FIRST, "More", SECOND],
            id="a headline before the body, and headings over nothing but links",
        ),
        pytest.param(
            f"<article>{STORY}</article><section><article><h3><a href='/x'>Other</a></h3>"
            f"<p>{COMMENT}</article><article><p>{COMMENT[:90]}</article></section>",
            STORY_BLOCKS,
            id="teasers that are marked as articles too",
        ),
        pytest.param(
            f"<article><h2>One</h2><p>{FIRST}</article><article><h2>Two</h2><p>{SECOND}</article>",
            ["One", FIRST, "Two", SECOND],
            id="two whole posts",
        ),
        pytest.param(
            f"<main>{STORY}<div>{f'<div class=post><i>bob, 2 days ago</i><p>{COMMENT}</div>' * 3}",
            STORY_BLOCKS,
            id="comments that are better marked than the story",
        ),
        pytest.param(
            f"<div>{STORY}<ul><li><p>1999<p>{FIRST}<li><p>2004<p>{SECOND}</ul></div>{NAV_LINKS}",
            [*STORY_BLOCKS, "1999", FIRST, "2004", SECOND],
            id="a timeline is no thread",
        ),
        pytest.param(
            f"<div><p>{COMMENT}</div>{NAV_LINKS}<div>{STORY}</div><div><p>{COMMENT}</div>",
            STORY_BLOCKS,
            id="unnamed notices around an unmarked story",
        ),
        pytest.param(
            f"<article><p>{FIRST}<section id='celestial-navigation'><h2>Celestial navigation</h2>"
            f"<p>{SECOND}</section><div id='comments'><h2>Comments</h2><p>{COMMENT}</div>",
            [FIRST, "Celestial navigation", SECOND],
            id="ids that spell their headings",
        ),
        pytest.param(
            f"<div class='cookie-box'>{COMMENT}</div>", [], id="nothing but a notice"
        ),
        pytest.param(
            f"<article><p>Hi.</article><ol>{f'<li>{COMMENT}' * 3}",
            ["Hi."],
            id="a list of replies",
        ),
        pytest.param(
            f"<form><nav>{NAV_LINKS}</nav><p>{FIRST}</form>",
            [FIRST],
            id="all in a form",
        ),
        pytest.param(
            f"{NAV_LINKS}<h1>Shut</h1><p>Back soon.",
            ["Shut", "Back soon."],
            id="a note",
        ),
        pytest.param("<p>Hello.</p>", ["Hello."], id="nothing but a line"),
        pytest.param(f"{NAV_LINKS}<p>Sign in</p>", [], id="no main text"),
        pytest.param(FIRST, [FIRST], id="plain text"),
    ],
)
def test_main_text_extracts_expected_blocks(page, blocks):
    assert main_text(page) == "\n\n".join(blocks)


MARKUP_FRAGMENTS = [
    *'< > </ <! <![ <!-- & &# ; = " p a li article script x'.split(),
    *(
        "<div>",
        "</div>",
        "<h2>",
        "<main>",
        "<form>",
        "<i class=ad>",
        "<p id=ad-x>",
        "2 Replies",
    ),
    *("<h1>", "<article>", "</article>", "<nav>", "<li>", "bob wrote:"),
    *(
        "<input>",
        "<button>",
        "</button>",
        "</p>",
        "</br>",
        "<p>Advertisement",
        "<a href=/>",
    ),
    *(FIRST, COMMENTS_WITH_BYLINES, NAV_LINKS),
]


@settings(deadline=None, derandomize=True, database=None, max_examples=2_000)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_malformed_html_never_raises(fragments):
    assert isinstance(main_text("".join(fragments)), str)


def test_extract_main_text_handles_edge_case_rows(spark):
    large_page = "<div>" * 20_000 + f"<p>{FIRST}</p>" * 3_000
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (None, FIRST, ""),
        (None, FIRST, ""),
        (3, large_page, ""),
    ]
    schema = "page_id long, html string, text string"
    extracted = extract_main_text(with_clashing_columns(spark, rows, schema)).toArrow()

    texts = ["", "", FIRST, FIRST, "\n\n".join([FIRST] * 3_000)]
    expected = [(row[0], text, len(text)) for row, text in zip(rows, texts)]
    assert_rows_equal(extracted.select(["page_id", "text", "n_chars"]), expected)
    assert_clashing_columns_survive(extracted)
    assert_rows_equal(extract_main_text(create_df(spark, [], schema)), [])


def extract_article_text(page):
    article = re.search("(?s)<article>(.*)</article>", page)[1]
    blocks = re.split("</?(?:p|h1)>", article.replace("<b>", "").replace("<br>", " "))
    return "\n\n".join(
        filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
    )


def test_page_texts_query_extracts_articles_from_sample_pages(spark, data_dir):
    pages = collect_rows(read_table(spark, data_dir, "pages"))
    expected = [
        (n, url, extract_article_text(page), len(extract_article_text(page)))
        for n, url, page in pages
    ]
    assert_rows_equal(queries.page_texts(spark, data_dir), expected)


def test_extracts_sample_articles_without_semantic_markup(sample_tables):
    def strip_semantic_markup(page):
        return re.sub(
            r"(</?)(?:article|nav|footer)>",
            r"\1div>",
            re.sub(r' class="\w+"', "", page),
        )

    pages = pq.read_table(f"{sample_tables}/sf0.1/pages.parquet")["html"].to_pylist()
    exact_matches = [
        main_text(strip_semantic_markup(page)) == extract_article_text(page)
        for page in pages
    ]
    assert sum(exact_matches) / len(pages) >= 0.99
