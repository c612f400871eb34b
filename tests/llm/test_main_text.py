"""Tests for main text extraction. All HTML pages are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from frostline.llm.bilstm import BiLstm
from frostline.llm.html_blocks import read_blocks
from frostline.llm.main_text import extract_main_text, fit_labeller, extract_main_blocks
from frostline.session import create_small_df
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import rows

FIRST, SECOND, OTHER = (generate_text(seed, 40) + "." for seed in (1, 2, 3))
NAV_LINKS_HTML = "<ul>" + "<li><a href='/'>Some page</a>" * 4 + "</ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><h2>More</h2><p>{SECOND}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><div class="cookie-notice"><p>{OTHER}</p></div>
        <main><article>{ARTICLE_HTML}<div class="share">{NAV_LINKS_HTML}</div></article>
        <section id="comments"><h3>Replies</h3><article class="comment"><p>{OTHER}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><form><label>Mail</label><button>Send</button></form><footer>{OTHER}</footer>""",
    "classes": f"""<body class="has-sidebar"><div id="topMenu">{NAV_LINKS_HTML}</div><div class="post-content">{ARTICLE_HTML}</div>
        <div class="sidebar"><p>{OTHER}</p></div><div class="comments"><p>{OTHER}</p></div><div id="footer">x</div>""",
    "interrupted": f"""<article><header><h1>Title</h1></header><p>{FIRST}</p><div class="ad"><p>{OTHER}</p></div>
        <h2>More</h2><aside>{OTHER}</aside><p hidden>{OTHER}</p><p>{SECOND}</p></article>""",
    "unmarked": f"<html><body><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>All rights reserved</div>",
}


def make_pages_df(spark, *records):
    row_dicts = [dict(zip(("page_id", "url", "html"), record)) for record in records]
    df = create_small_df(
        spark, row_dicts, "page_id long, url string, html string, text string"
    )
    return with_conflicting_columns(df)


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_labeller(make_pages_df(spark))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    assert extract_main_blocks([LAYOUTS[layout]], labeller) == [
        ["Title", FIRST, "More", SECOND]
    ]


def test_block_classification_depends_on_page_context(labeller):
    single_block_html = f"<html><body><div><p>{OTHER}</p></div>"
    assert [
        OTHER in blocks
        for blocks in extract_main_blocks(
            [single_block_html, f"{single_block_html}<article>{ARTICLE_HTML}"], labeller
        )
    ] == [True, False]


def test_handles_edge_case_pages_and_does_not_truncate_long_pages(spark, labeller):
    paragraphs = [generate_text(n, n % 30 + 1) for n in range(3_000)]
    long_html = (
        "<article>"
        + "".join(f"<p><b>{text}<br>" for text in paragraphs)
        + "</article><footer>x"
    )
    input_df = make_pages_df(
        spark,
        (None, None, None),
        (1, "u", ""),
        *[(2, "u", f"<nav>{NAV_LINKS_HTML}")] * 2,
        (3, "u", long_html),
    )
    expected = [
        (None, None, ""),
        (1, "u", ""),
        (2, "u", ""),
        (2, "u", ""),
        (3, "u", "\n".join(paragraphs)),
    ]
    assert rows(extract_main_text(input_df, labeller)) == expected
    assert rows(extract_main_text(make_pages_df(spark), labeller)) == []


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<title>t</title><style>p{}</style><script>a='</p>x'</script><!-- c --><p>shown",
            ["shown"],
        ),
        ("<p> a &amp;\n <b>b</b>c&#33; &lt;i&gt; &copy<br>d</p>", ["a & bc! <i> © d"]),
        ("<div>a<p>b<p>c</div>d<ul><li>e<li>f</ul></span><![if x]>g", list("abcdefg")),
        ("<div>" * 5_000 + "deep", ["deep"]),
    ],
    ids=["unshown", "references", "unclosed", "nested"],
)
def test_block_parsing_matches_browser_behaviour(html, texts):
    assert [block.text for block in read_blocks(html)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(5, width=3)
    lengths = np.array([4, 0, 1, 6])
    network.weights = {
        name: rng.normal(size=weights.shape)
        for name, weights in network.weights.items()
    }
    inputs = rng.normal(size=(11, 5))
    labels = rng.integers(0, 2, 11)

    def compute_perturbed_loss(weights: np.ndarray, delta: np.ndarray) -> float:
        weights += delta
        scores = network.predict(inputs, lengths)
        weights -= delta
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in network.gradients(inputs, lengths, labels).items():
        weights, delta = network.weights[name], 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (
            compute_perturbed_loss(weights, delta)
            - compute_perturbed_loss(weights, -delta)
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(central_difference, rel=1e-4)
