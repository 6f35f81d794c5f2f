"""Test leaf block parsing, chain CRF inference and content extraction on unseen layouts."""

import html
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from shopquay.llm.chain_crf import ChainCrf, compute_pairwise_marginals
from shopquay.llm.extraction import predict_main_blocks, train_extractor
from shopquay.llm.html_blocks import Page
from shopquay.llm.html_layouts import generate_synthetic_pages
from shopquay.llm.queries import page_texts
from shopquay.sources.files import read_table
from shopquay.sources.literals import from_rows
from tests.llm.corpora import prose

FIRST, SECOND, OTHER = (f"{prose(seed, 45)}." for seed in range(3))
LINKS = "<ul><li><a href=/>Home</a><li><a href=/a>News</a><li><a href=/b>About</a></ul>"
LAYOUTS = {
    "tags": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><h1>Title</h1>
        <p>{FIRST}<aside>{OTHER}</aside><form><label>Mail</label> Join us</form><p>{SECOND}
        <footer>Filed under x</footer></article><section id=comments><article><p>{OTHER}</article>
        </section></main><footer>© Site</footer>""",
    "classes": f"""<body class="has-sidebar"><div class=cookie-notice>{OTHER}</div>
        <div class="content-sidebar-wrap"><div class="entry tag-social"><h1>Title</h1><p>{FIRST}</p>
        <div class=adSlot>{OTHER}</div><p hidden>{OTHER}</p><p>{SECOND}</p></div>
        <div id=sidebar><p>{OTHER}</div></div>
        <div class=comment><div class=content>{OTHER}</div>""",
    "bare": f"""<div>{LINKS}</div><div><h1>Title</h1><div>{FIRST}</div><div>{SECOND}</div></div>
        <div><h3>More</h3>{LINKS}</div><div>© Site. All rights reserved.</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>Title</h1><p>{FIRST}<p>{SECOND}
        <tr><td>© Site <a href=/p>Privacy</a></table>""",
    "unmarked replies": f"""<div>{LINKS}</div><div><h1>Title</h1><div><p>{FIRST}<p>{SECOND}</div>
        <div><h3>Replies</h3><div><b>Ann</b><p>{OTHER}</div><div><b>Bo</b><p>Yes.""",
    "replies as articles": f"""<article><h1>Title</h1><p>{FIRST}<p>{SECOND}
        <section><article><p>{OTHER}</article></section></article><article><p>{OTHER}</article>""",
    "only teasers are articles": f"""<div><h1>Title</h1><p>{FIRST}<p>{SECOND}</div>
        <div><article><h3><a href=/n>Next</a></h3><p>{OTHER[:80]}</article></div>""",
    "misleading class": f"""<div class=header><h1>Site</h1></div>
        <article class="post comments-open"><h1>Title</h1><p>{FIRST}<p>{SECOND}</article>""",
    "titled teasers": f"""<article><h1>Title</h1><p>{FIRST}<p>{SECOND}</article>
        <div class=related><article><h1>Next</h1><p>{OTHER}</article></div>""",
    "in a form": f"<form><nav>{LINKS}</nav><main><h1>Title</h1><p>{FIRST}<p>{SECOND}</main></form>",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(
        from_rows(spark, [], "html string, main_blocks array<string>")
    )


# Some of this markup is intentionally malformed.
@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>wo<b>rd</b>\n a<br>b<P>&lt;i&gt; &amp;amp; &#233;",
            ["word a b", "<i> &amp; é"],
        ),
        (
            "<title>t</title><script>'</p>'</SCRIPT ><style>p{}</style>a<!-- <p> -->b",
            ["ab"],
        ),
        (
            "<a title='x>y'>1 < 2</a><div>a<b><p>b</b>c</div>d",
            ["1 < 2", "a", "bc", "d"],
        ),
        ("a<script>never closed", ["a"]),
        ("a<div class='cut", ["a"]),
        (f"&#{'9' * 5_000};", ["�"]),
        ("<div>" * 20_000 + "</b>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(7),
)
def test_leaf_blocks(page, blocks):
    assert [block.text for block in Page(page).blocks] == blocks


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_marginals_match_enumeration(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=6)
    transitions = rng.normal(size=(2, 2))
    paths = np.array(list(product((0, 1), repeat=6)))
    transition_scores = [
        sum(transitions[step] for step in pairwise([0, *path])) for path in paths
    ]
    weights = np.exp(paths @ emissions + transition_scores)
    crf = ChainCrf(
        dict(zip("abcdef", emissions.tolist(), strict=True)), transitions.tolist()
    )
    assert crf.decode("abcdef") == paths[weights.argmax()].tolist()
    marginals = compute_pairwise_marginals(
        np.tile(emissions, 2), np.array([6, 6]), transitions
    )
    assert marginals[:, :, 1].sum(1) == pytest.approx(
        np.tile(weights @ paths / weights.sum(), 2)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(model, layout):
    assert predict_main_blocks(LAYOUTS[layout], model) == ["Title", FIRST, SECOND]


def test_keeps_short_texts_and_article_links_but_drops_boilerplate(model):
    assert predict_main_blocks(f"<article>Hi{LINKS}</article>", model) == [
        "Hi",
        "Home",
        "News",
        "About",
    ]
    assert predict_main_blocks(FIRST, model) == [FIRST]
    assert predict_main_blocks(
        "<html><body><p>Hello there</p></body></html>", model
    ) == ["Hello there"]
    assert (
        predict_main_blocks(f"<nav>{LINKS}</nav><footer>{OTHER}</footer>", model) == []
    )


def test_held_out_pages_are_extracted_accurately(model):
    intersection = union = 0
    for page, expected in generate_synthetic_pages(300, seed=1):
        predicted = Counter(predict_main_blocks(page, model))
        intersection += (predicted & Counter(expected)).total()
        union += (predicted | Counter(expected)).total()
    assert intersection / union > 0.95


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_table(spark, sample_dir, "pages").collect()
    actual = {row.page_id: row.text for row in page_texts(spark, sample_dir).collect()}
    assert actual == {page.page_id: extract_article_text(page.html) for page in pages}


def test_extracts_text_from_every_edge_case_page(spark, corpus):
    rows = page_texts(spark, corpus.folder).collect()
    expected = Counter(
        (key, " ".join((text or "").split())) for key, text in corpus.texts
    )
    assert Counter((row.page_id, row.text) for row in rows) == expected
    assert all(row.n_chars == len(row.text) for row in rows)
