"""Test main-text extraction by block classification, including on unseen layouts. All pages are synthetic."""

import html
import re

import numpy as np
import pytest

from spendsort.llm import queries
from spendsort.llm.extraction import MainTextExtractor
from spendsort.llm.html_blocks import BlockParser
from spendsort.llm.lstm import BiLstm
from spendsort.operators.lookup import create_small_table
from tests.llm.corpus import prose, evaluate_on_texts, with_clashing_columns
from tests.support import assert_same_rows, load

HEADLINE = "Ferry returns to the harbour"
PARAGRAPHS = [
    " ".join(prose(n_words, n_words).split()).rstrip(".,") + "."
    for n_words in (70, 45, 9, 110, 60)
]
SECTIONS = ("Home", "World news", "Sport", "About")
PARTS = {
    "story": f"<h1>{HEADLINE}</h1>" + "".join(f"<p>{text}</p>" for text in PARAGRAPHS),
    "paragraphs": "".join(f"<p>{text}" for text in PARAGRAPHS),
    "lines": "<br><br>".join(PARAGRAPHS),
    "headline": HEADLINE,
    "menu": "<ul>"
    + "".join(f"<li><a href='/{name}'>{name}</a>" for name in SECTIONS)
    + "</ul>",
    "notice": "This site uses cookies to improve your visit. By staying you accept them.",
    "blurb": "<h3>About us</h3><p>We have been reporting on the coast and its people for many years now.</p>",
    "comments": "".join(
        f"<div><div><a href='/u'>user{n}</a></div><p>{prose(25, n)}.</p></div>"
        for n in range(4)
    ),
    "legal": "&copy; 2025 Example Press. All rights reserved.",
}
LAYOUTS = {
    "tags": "<header><h1>Example</h1><nav>{menu}</nav></header><main><article>{story}<aside>{blurb}</aside></article>"
    "<section id=comments>{comments}</section></main><footer>{legal}</footer>",
    "names": "<body class='has-sidebar'><div class='cookie-banner'>{notice}</div><div id=topNav>{menu}</div>"
    "<div class='content-sidebar-wrap'><div class='post tag-social'>{story}"
    "<div class='ad-slot'>Buy now and save.</div></div>"
    "<div class=sidebar>{blurb}</div></div><div class='site-footer'>{legal}</div>",
    "article header": "<nav>{menu}</nav><article><header><h1>{headline}</h1></header><div class='entry-content'>"
    "{paragraphs}</div><form><p>{notice}</p><button>Send</button></form><footer>{menu}</footer></article>",
    "no hints": "<div class=a1>{notice}</div><div class=b2>{menu}</div><div><div class=c3>{story}</div>"
    "<div class=d4><h3>Comments</h3>{comments}</div></div><div>{blurb}{menu}</div><div>{legal}</div>",
    "table": "<table><tr><td>{menu}<td><h2>{headline}</h2>{lines}<td>{blurb}{menu}</table><center>{legal}</center>",
    "inside a form": "<form id=page><div class=menu>{menu}</div><div>{story}</div>"
    "<div class=footer>{legal}</div></form>",
    "misnamed wrapper": "<div class=layout-sidebar><main><h2>{headline}</h2>{paragraphs}</main><aside>{blurb}</div>",
    "inline advert": "<article>{story}\n<ins class=advert>Buy <ins>now</ins> and save.</ins></article>",
    "bare": "<title>Example</title>{story}<p hidden>Not shown.</p>",
}


@pytest.fixture(scope="module")
def extractor(spark, sample_dir):
    return MainTextExtractor.fit(queries.read_corpus_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>un<b>bro</b>ken &amp;amp;\n &#233;&#x21;&nbsp;x<br>next",
            ["unbroken &amp; é! x", "next"],
        ),
        ("<script>a('</p><p>x')</script><!-- <p>y</p> --><STYLE>p{}</STYLE>z", ["z"]),
        ("<p title='a > b' class=it's>1 < 2 <3</p></div>after", ["1 < 2 <3", "after"]),
        ("<svg/>kept<svg><title>icon</title></svg><script>never closed", ["kept"]),
        ("cut <a href='x", ["cut"]),
        ("&#" + "9" * 5_000 + ";", ["�"]),
        (
            "<p>un<span hidden>x<span>y</span><br>z</span>broken<p>a <b hidden>b</p>c",
            ["unbroken", "a", "c"],
        ),
    ],
    ids=["inline", "unseen", "brackets", "unclosed", "cut off", "overlong", "hidden"],
)
def test_parses_html_into_text_blocks(markup, blocks):
    assert BlockParser().read(markup).texts == blocks


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm.untrained(5, 3, rng, np.float64)
    inputs = rng.normal(size=(9, 5))
    offsets = np.array([0, 2, 2, 8, 9])
    labels = np.array([0, 1, 1, np.nan, 0, 1, 0, 0, 1])

    def compute_loss():
        margins = network.margins(inputs, offsets)
        return np.nansum(np.logaddexp(0, margins) - labels * margins)

    for weights, gradient in zip(
        network.parameters, network.gradients(inputs, offsets, labels), strict=True
    ):
        base_loss = compute_loss()
        perturbation = rng.normal(size=weights.shape) * 1e-7
        weights += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weights -= perturbation


def test_lstm_is_bidirectional_and_respects_sequence_boundaries():
    rng = np.random.default_rng(0)
    network = BiLstm.untrained(4, 8, rng, np.float64)
    inputs = rng.normal(size=(9, 4))
    perturbed = inputs + (np.arange(9) == 4)[:, None]
    offsets = np.array([0, 2, 7, 9])
    changed = ~np.isclose(
        network.margins(inputs, offsets),
        network.margins(perturbed, offsets),
        rtol=0,
        atol=1e-12,
    )
    assert np.flatnonzero(changed).tolist() == [2, 3, 4, 5, 6]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_unseen_layouts(spark, extractor, layout):
    page = LAYOUTS[layout].format(**PARTS)
    assert evaluate_on_texts(spark, extractor.main_text("text"), [page]) == [
        " ".join([HEADLINE, *PARAGRAPHS])
    ]


@pytest.mark.parametrize("tag", ["section", "div"])
def test_keeps_article_sections_with_boilerplate_like_ids(spark, extractor, tag):
    titles = ["Methods", "Related work", "Binary search", "Discussion"]
    sections = "".join(
        f"<{tag} id='{title.lower().replace(' ', '-')}'><h2>{title}</h2><p>{text}</p></{tag}>"
        for title, text in zip(titles, PARAGRAPHS, strict=False)
    )
    story = f"<h1>{HEADLINE}</h1>{sections}<h2 id=side-effects>Side effects</h2><p>{PARAGRAPHS[4]}</p>"
    boilerplate_layout = (
        "<div id=top-menu>{menu}</div><article>{story}<div id=ad-slot-1>Buy now and save.</div>"
        "<section id=comments><p>{notice}</p></section></article><section id=discussion><h3>Discussion</h3>{comments}"
        "</section><div id=right-sidebar>{blurb}</div><div id=site-footer>{legal}</div>"
    )
    pages = [
        f"<article>{story}</article>",
        boilerplate_layout.format(**PARTS | {"story": story}),
    ]
    expected = " ".join(
        [
            HEADLINE,
            *map(" ".join, zip([*titles, "Side effects"], PARAGRAPHS, strict=True)),
        ]
    )
    assert (
        evaluate_on_texts(spark, extractor.main_text("text"), pages) == [expected] * 2
    )


def test_lstm_matches_reference_loop():
    rng = np.random.default_rng(0)
    network = BiLstm.untrained(4, 3, rng, np.float64)
    inputs = rng.normal(size=(9, 4))
    embedded = np.maximum(inputs[2:7] @ network.embedding + network.embedding_bias, 0)
    states = np.zeros((2, 5, 3))
    for direction, steps in enumerate([range(5), range(4, -1, -1)]):
        state, cell = np.zeros((2, 3))
        for step in steps:
            gates = (
                embedded[step] @ network.from_input[direction]
                + state @ network.from_state[direction]
            )
            gates += network.gate_bias[direction, 0]
            input_gate, forget_gate, output_gate = 1 / (
                1 + np.exp(-gates[:9].reshape(3, 3))
            )
            cell = forget_gate * cell + input_gate * np.tanh(gates[9:])
            state = states[direction, step] = output_gate * np.tanh(cell)
    expected = np.hstack([embedded, *states]) @ network.output + network.output_bias
    np.testing.assert_allclose(
        network.margins(inputs, np.array([0, 2, 7, 9]))[2:7], expected
    )


def test_training_does_not_truncate_long_pages(spark, monkeypatch):
    lengths = set()
    original_gradients = BiLstm.gradients

    def gradients_spy(network, inputs, offsets, labels):
        lengths.update(np.diff(offsets))
        return original_gradients(network, inputs, offsets, labels)

    monkeypatch.setattr(BiLstm, "gradients", gradients_spy)
    monkeypatch.setattr("spendsort.llm.extraction._N_STEPS", 1)
    page = f"<article>{PARTS['paragraphs'] * 100}</article>"
    MainTextExtractor.fit(
        create_small_table(spark, [(1, page)], "page_id long, html string"), n_layouts=1
    )
    assert max(lengths) == 500


def test_edge_case_pages(spark, extractor):
    long_page = (
        f"<nav>{PARTS['menu']}</nav><article>{PARTS['paragraphs'] * 600}</article>"
    )
    nested_page = "<div>" * 3_000 + PARAGRAPHS[0]
    pages = [
        None,
        "",
        "<html></html>",
        f"<nav>{PARTS['menu']}</nav><footer>x</footer>",
        long_page,
        nested_page,
    ]
    expected = ["", "", "", "", " ".join(PARAGRAPHS * 600), PARAGRAPHS[0]]
    assert (
        evaluate_on_texts(spark, extractor.main_text("text"), pages * 2) == expected * 2
    )
    assert evaluate_on_texts(spark, extractor.main_text("text"), []) == []


def test_fit_without_any_usable_page(spark):
    pages = with_clashing_columns(
        create_small_table(spark, [(None, None), (1, "")], "page_id long, html string")
    )
    text_col = MainTextExtractor.fit(pages, n_layouts=300).main_text("text")
    assert evaluate_on_texts(spark, text_col, [LAYOUTS["tags"].format(**PARTS)]) == [
        " ".join([HEADLINE, *PARAGRAPHS])
    ]


def test_main_texts(spark, larger_dir):
    expected = []
    for page in load(larger_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.main_texts(spark, larger_dir), expected)
