"""Test main-content extraction on synthetic HTML pages in several layouts."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from evenkeel.llm.html_extraction import (
    ContentWeights,
    extract_pages,
    fit_content_weights,
)
from tests.compare import collect_sorted
from tests.llm.corpus import LONG_TEXT, prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
HEAD = "<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>write('<p>no</p>')</script></head>"
MENU = "<ul>" + "<li><a href='/x?a>b'>Section</a></li>" * 6 + "</ul>"
LAYOUTS = {
    "marked": (
        "{head}<body class='has-sidebar'><header>{short}</header><nav>{menu}</nav><div><p>{long}</p></div>"
        "<main><article><header><h1>{title}</h1></header>{first}<div class='inline-ad'>{short}{menu}</div>{rest}"
        "<section id=comments><article><p>{long}</p></article></section></article></main>"
        "<aside><article>{long}</article></aside><form><p>{short}</p></form><footer>{short}</footer>"
    ),
    "classes": (
        "{head}<div id='cookie-notice'><p>{long}</p></div><div class=menu>{menu}</div><div><h1>{title}</h1>{first}"
        "<!-- <p>hidden</p> --><div class=related>{menu}{menu}</div><p hidden>{long}</p>{rest}</div>"
        "<div class='comment-list'><p>{long}</p><p>{long}</p></div>"
    ),
    "bare": (
        "{head}<table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{menu}</table><div><div>{short}</div></div>"
    ),
    "wrapped": (
        "{head}<div class='page sidebar-right'><div class=content-sidebar-wrap><article class='post comments-open'>"
        "<h1>{title}</h1>{first}{rest}</article><div class=sidebar><p>{long}</p></div></div></div>"
    ),
    "page-wide form": "{head}<form>{menu}<div><h1>{title}</h1>{first}{rest}</div><footer>{long}</footer></form>",
    "roles": (
        "{head}<div><p>{long}</p></div><div role=main><header><h1>{title}</h1></header>{first}{rest}</div>"
        "<div role=dialog><p>{long}</p></div>"
    ),
    "camel case": (
        "{head}<div id=header><p>{long}</p></div><div><h1>{title}</h1>{first}<div class=adSlot>{short}</div>{rest}"
        "</div><div class=readerComments><p>{long}</p></div><div id=sideBar2><p>{long}</p></div>"
    ),
    "marked teaser": "{head}<div><h1>{title}</h1>{first}{rest}</div>{menu}<div><article>{short}</article></div>",
    "headed comments": (
        "{head}<div><h1>{title}</h1>{first}{rest}</div>"
        "<div id=comments><h1>{short}</h1><p>{long}</p><p>{long}</p><p>{long}</p><p>{long}</p></div>"
    ),
}


def page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected main text."""
    title, *paragraphs = (
        prose(words, 10 * seed + n) for n, words in enumerate([5, 40, 70, 2, 25, 3])
    )
    first, *rest = (f"<p>{paragraph}</p>\n" for paragraph in paragraphs)
    boilerplate = {
        "head": HEAD,
        "menu": MENU,
        "short": prose(4, -seed),
        "long": prose(60, -seed),
    }
    html = LAYOUTS[layout].format(
        title=title, first=first, rest="".join(rest), **boilerplate
    )
    return html, "\n".join([title, *paragraphs])


@pytest.fixture(scope="module")
def weights(spark) -> ContentWeights:
    return fit_content_weights(
        spark.createDataFrame(
            [(n, None, page("marked", n)[0]) for n in range(60)], PAGES_SCHEMA
        )
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_weights_fitted_on_semantic_markup_generalize_to_all_layouts(weights, layout):
    for html, text in (page(layout, seed) for seed in range(100, 110)):
        assert weights.extract(html.encode()) == text


def test_extracts_content_from_tag_seen_only_as_boilerplate_in_training(spark):
    train_rows = [
        (n, None, f"<div>{prose(9, n)}</div><article><p>{prose(50, n)}</p></article>")
        for n in range(200)
    ]
    paragraphs = [prose(40, seed) for seed in range(3)]
    html = MENU + "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    assert fit_content_weights(spark.createDataFrame(train_rows, PAGES_SCHEMA)).extract(
        html.encode()
    ) == "\n".join(paragraphs)


def test_learns_layout_without_semantic_markup_from_ground_truth(spark):
    def make_listing_page(seed):
        items = [prose(2, 10 * seed + n) for n in range(8)]
        items_html = "".join(f"<dl><dd>{item}</dd></dl>" for item in items)
        return f"<blockquote>{prose(40, -seed)}</blockquote>{items_html}", "\n".join(
            items
        )

    train_df = spark.createDataFrame(
        [(n, *make_listing_page(n)) for n in range(50)],
        "page_id long, html string, truth string",
    )
    html, text = make_listing_page(99)
    assert ContentWeights().extract(html.encode()) != text
    assert (
        fit_content_weights(train_df, known_text="truth").extract(html.encode()) == text
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<article><p> A&amp;B &lt;p&gt;\n\t&#x1F600; &amp;amp; caf&eacute;</p></article>",
            "A&B <p> 😀 &amp; café",
        ),
        (
            "<ARTICLE><P>un<B>believ</B>able <a href=/x/>link</a><BR>next<p>open",
            "unbelievable link\nnext\nopen",
        ),
        (
            "<article><p>1 < 2 and 3 > 2</p></b></div><p class=ad>Buy<p>More words here to read on</article>",
            None,
        ),
        (
            "<form id=page><nav>Home</nav><article><p>Inside</p></article><footer>Imprint</footer></form>",
            "Inside",
        ),
        (
            "<form><p>Sign up for all our news</p></form><article><p>Beside</p></article>",
            "Beside",
        ),
        (
            "<article><p>One<p id=3ad7>Two<p class=css-1ad2f>Three</article>",
            "One\nTwo\nThree",
        ),
        (
            "<article><p>One<h2 id=related-work>Related work</h2><p>Two</article>",
            "One\nRelated work\nTwo",
        ),
        (
            "<article><pre>x = 1 <span class='token comment'># why</span></pre></article>",
            "x = 1 # why",
        ),
        (
            "<article><p>A <a title='a hidden gem of class=ad'>cove</a> nearby</article>",
            "A cove nearby",
        ),
        (
            "<article><p>One<p class='a hidden'>No<p style='DISPLAY : none'>No<p>Two three</article>",
            "One\nTwo three",
        ),
        ("<article><svg/><p>After an icon</p></article>", "After an icon"),
        (
            "<article><p>Press <svg><path d='M0'/></svg> to play</p></article>",
            "Press to play",
        ),
        ("<div class=masthead><h1>Site name</h1><p>Its motto</p></div>", ""),
        ("plain words only", "plain words only"),
        ("<nav>Home</nav><footer>Imprint</footer>", ""),
        ("<p>seen</p><script>never closed <p>unseen</p>", "seen"),
        ("<p>seen</p><!-- never closed <p>unseen</p>", "seen"),
    ],
)
def test_parses_markup_like_a_browser(weights, html, text):
    assert weights.extract(html.encode()) == (
        "1 < 2 and 3 > 2\nMore words here to read on" if text is None else text
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\" &a",
                "<p>",
                "</p>",
                "<li>",
                "<b>",
                "<nav>",
                "<main>",
                "<!--",
                "<script>",
            ]
        )
    )
)
def test_malformed_html_yields_normalized_non_empty_lines(fragments):
    text = ContentWeights().extract("".join(fragments).encode())
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


@pytest.mark.parametrize(
    "fragment",
    [
        "<div>",
        "<a b='",
        "</b>",
        "<",
        "<p><b>",
        '<i x="',
        "<form>",
        "<div class=ad><h1>a</h1>b",
    ],
)
def test_pathological_markup_takes_linear_time(fragment):
    ContentWeights().extract(fragment.encode() * 50_000)


def test_long_class_name_takes_linear_time():
    assert (
        ContentWeights().extract(b"<p class=" + b"x" * 1_000_000 + b">seen") == "seen"
    )


def test_handles_edge_case_rows(spark):
    duplicate_row = (3, "u", "<article><p>Twice 😀</p></article>")
    rows = [
        (None, None, None),
        (1, None, ""),
        (2, "u", f"<article><p>{LONG_TEXT}</p></article>"),
        duplicate_row,
        duplicate_row,
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
            "*", "1 AS text", "2 AS known"
        )
    )
    assert collect_sorted(extract_pages(pages_df, fit_content_weights(pages_df))) == [
        (None, None, "", 0),
        (1, None, "", 0),
        (2, "u", LONG_TEXT, len(LONG_TEXT)),
        *[(3, "u", "Twice 😀", 7)] * 2,
    ]


def test_handles_empty_input(spark):
    pages_df = spark.createDataFrame([], PAGES_SCHEMA)
    assert extract_pages(pages_df, fit_content_weights(pages_df)).collect() == []
