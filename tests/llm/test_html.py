"""All pages here are made up for the tests."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from landfall.llm.crf import ChainCrf
from landfall.llm.html_blocks import leaf_blocks
from landfall.llm.html_extraction import HtmlExtractor, label_by_markup
from landfall.llm.html_features import FEATURE_BYTES, packed_features
from landfall.llm.html_starter import generate_starter_pages
from tests.llm.support import prose, with_clashing_columns
from tests.support.compare import collect_rows

TITLE = "The big news"
ONE = prose(40, 1)
TWO = prose(35, 2)
THREE = prose(30, 3)
OTHER_TEXT = prose(25, "other")
NAV_LINKS = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/b>Contact</a></ul>"
BODY = f"<p>{ONE}<h2>Why</h2><p>{TWO}</p><ul><li>First<li>Second</ul><p>{THREE}</p><p>End.</p>"
EXPECTED_ARTICLE = "\n\n".join(
    [TITLE, ONE, "Why", TWO, "First", "Second", THREE, "End."]
)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{NAV_LINKS}</nav></header><main><article>
        <h1>{TITLE}</h1>{BODY}</article><section id=comments><article><p>{OTHER_TEXT}</article>
        </section></main><aside><p>{OTHER_TEXT}</aside><footer><p>{OTHER_TEXT}</footer>""",
    "clutter inside": f"""<div class=cookie-banner><p>{OTHER_TEXT}<button>OK</button></div><article>
        <header><h1>{TITLE}</h1></header><div class=ad>{OTHER_TEXT}</div>{BODY}
        <form><label>Your mail</label><input></form><div class=comments><p>{OTHER_TEXT}</div>""",
    "classes": f"""<body class=has-sidebar><div id=topNav>{NAV_LINKS}</div><div class=post>
        <h1>{TITLE}</h1><div class=entry-content>{BODY}</div></div><div class=comment-list>
        <div class=comment-body><p>{prose(300, 4)}</div></div><div id=footer>{OTHER_TEXT}</div>""",
    "wrapped": f"""<form id=page><div class="layout with-sidebar"><nav>{NAV_LINKS}</nav><article>
        <h1>{TITLE}</h1>{BODY}</article><div class=sidebar><p>{OTHER_TEXT}</div></div></form>""",
    "main only": f"<nav>{NAV_LINKS}</nav><main><h1>{TITLE}</h1>{BODY}</main><div>{OTHER_TEXT}</div>",
    "nameless": f"""<div class=x1>{NAV_LINKS}</div><div class=x2><h1>{TITLE}</h1>{BODY}</div>
        <div class=x3><h3>More</h3>{NAV_LINKS}</div><div class=x4>&copy; Somebody</div>""",
    "table": f"""<table><tr><td>{NAV_LINKS}<td><h1>{TITLE}</h1>{BODY}<td>{NAV_LINKS}
        <tr><td colspan=3>&copy; Somebody</table>""",
}


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a <b>b</b>c<br>d<p>\n e\t&amp;&#233;&lt;p&gt; ", ["a bc d", "e &é<p>"]),
        (
            "<title>t</title><style>p{}</style><script>'</p>'</script><!-- <p>c -->x",
            ["x"],
        ),
        ("<div>a<p>b</p>c</div></div></p>d", ["a", "b", "c", "d"]),
        ("<p>a<button><div>no</div></button><svg/> b<![what]]>", ["a b"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        (" <p> </p>", []),
        ("<p>a < b <a href='cut", ["a < b"]),
        ("<p>R&D", ["R&D"]),
    ],
    ids=range(8),
)
def test_splits_html_into_leaf_blocks(html, texts):
    assert [block.text for block in leaf_blocks(html)] == texts


MARKUP_FRAGMENTS = "<p> </p> <li> <td> <tr> </div> <div> <a> </a> <h1> <nav> <svg> </svg> < &# <! </>".split()


@given(
    st.lists(
        st.sampled_from([*MARKUP_FRAGMENTS, *"x \xa0", "<i class>", "&#" + "9" * 5000])
    ).map("".join)
)
def test_malformed_html_yields_features_for_every_block(html):
    blocks = leaf_blocks(html)
    assert len(packed_features(blocks)) == FEATURE_BYTES * len(blocks)


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([4, 0, 1, 6, 4])
    crf = ChainCrf(rng.normal(size=(5, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(0, 2, (lengths.sum(), 5))
    best_labels = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for emissions in np.split(features @ crf.weights, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(emissions))), int)
        path_scores = emissions[np.arange(len(emissions)), paths].sum(axis=1)
        path_scores += crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
        best_labels += paths[path_scores.argmax()].tolist()
        marginals += np.tensordot(path_probs, np.eye(3)[paths], 1).tolist()
        np.add.at(transition_counts, (paths[:, :-1], paths[:, 1:]), path_probs[:, None])
    assert crf.decode(features, lengths).tolist() == best_labels
    actual_marginals, actual_counts = crf.expectations(features, lengths)
    assert np.allclose(actual_marginals, marginals) and np.allclose(
        actual_counts, transition_counts
    )


@pytest.fixture(scope="module")
def extractor(spark):
    edge_cases = spark.createDataFrame(
        [(None, "x"), ("<p>x", None), ("", "")], "html string, text string"
    )
    return HtmlExtractor.train(
        generate_starter_pages(spark).union(edge_cases).union(edge_cases)
    )


def extract_texts(spark, extractor, pages) -> list[str]:
    df = spark.createDataFrame([(page,) for page in pages], "html string")
    rows = collect_rows(with_clashing_columns(df, "text"), extractor.main_text())
    return [text for (text,) in rows]


def test_labels_held_out_pages_accurately(spark, extractor):
    pages = generate_starter_pages(spark, 200, seed=1).select(
        "text", extractor.main_text()
    )
    pairs = [[set(text.split("\n\n")) for text in row] for row in collect_rows(pages)]
    assert sum(len(a & b) for a, b in pairs) > 0.97 * sum(len(a | b) for a, b in pairs)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(spark, extractor, layout):
    assert extract_texts(spark, extractor, [LAYOUTS[layout]]) == [EXPECTED_ARTICLE]


def test_handles_edge_case_pages(spark, extractor):
    long_page = f"<nav>{NAV_LINKS}</nav><article>{f'<p>{ONE}' * 20_000}"
    pages = [None, "", f"<nav>{NAV_LINKS}</nav>", ONE, ONE, long_page]
    assert extract_texts(spark, extractor, pages) == [
        "",
        "",
        "",
        ONE,
        ONE,
        "\n\n".join([ONE] * 20_000),
    ]
    assert extract_texts(spark, extractor, []) == []


def test_label_by_markup_requires_semantic_markup(spark):
    pages = [
        (LAYOUTS[name],)
        for name in ("semantic", "clutter inside", "nameless", "semantic")
    ]
    labelled = label_by_markup(spark.createDataFrame([*pages, (None,)], "html string"))
    assert collect_rows(labelled, "text") == [(EXPECTED_ARTICLE,)] * 2


def test_extracts_no_text_without_training_data(spark):
    untrained = HtmlExtractor.train(generate_starter_pages(spark, 0))
    assert extract_texts(spark, untrained, [LAYOUTS["semantic"]]) == [""]
