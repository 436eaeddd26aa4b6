"""Test main-text extraction: CRF inference against brute force, and accuracy on held-out pages."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sondeline.llm import queries
from sondeline.llm.dom import Nodes
from sondeline.llm.html_extraction import extract_main_text, train_content_model
from sondeline.llm.starter.pages import generate_labelled_pages
from sondeline.llm.tree_crf import edge_marginals
from tests.builders import values
from tests.llm.corpus import prose, with_conflicting_columns
from tests.llm.sample_pages import PAGES, ARTICLE_HTML, ARTICLE_TEXT

PAGE_SCHEMA = "page_id long, html string"


@pytest.fixture(scope="module")
def model(spark):
    return train_content_model(generate_labelled_pages(spark))


def test_message_passing_marginals_match_brute_force():
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    potentials = np.random.default_rng(0).normal(0, 2, (7, 3, 3))
    nodes = np.arange(7)
    expected = np.zeros_like(potentials)
    for states in product(range(3), repeat=7):
        indices = nodes, np.array([*states, 0])[parents], states
        expected[indices] += np.exp(potentials[indices].sum())
    actual = edge_marginals(potentials, parents, depths, damping=np.ones(7))
    assert np.allclose(actual, expected / expected[0].sum())


@pytest.mark.parametrize("name", PAGES)
def test_extracts_exact_article_text_from_sample_pages(model, name):
    page, expected = PAGES[name]
    assert model.extract(pa.array([page]))[0] == [expected]


@pytest.mark.parametrize("words", [1, 8, 60])
@pytest.mark.parametrize("paragraphs", [1, 30, 2000])
def test_container_classification_is_independent_of_paragraph_count(
    model, paragraphs, words
):
    texts = [prose(seed, words) for seed in range(paragraphs)]
    body = "".join(f"<p>{text}</p>" for text in texts)
    page = f'<article><h1>Title</h1>{body}</article><div class="comments">{body}</div>'
    assert model.extract(pa.array([page]))[0] == [" ".join(["Title", *texts])]


def test_word_level_accuracy_on_held_out_pages(spark, model):
    pages = generate_labelled_pages(spark, 300, seed=1).withColumnRenamed(
        "text", "expected"
    )
    pairs = values(extract_main_text(pages, model), "text", "expected")
    word_sets = [
        (set(actual.split()), set(expected.split())) for actual, expected in pairs
    ]
    assert np.mean([(len(a & b) + 1) / (len(a | b) + 1) for a, b in word_sets]) > 0.97


def test_query_extracts_article_from_every_page(spark, medium_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = values(
        queries.read_corpus_table(spark, medium_dir, "pages"), "page_id", "url", "html"
    )
    actual = values(
        queries.page_main_texts(spark, medium_dir), "page_id", "url", "text", "n_chars"
    )
    assert actual == [
        (key, url, extract_article(page), len(extract_article(page)))
        for key, url, page in pages
    ]


def test_model_learns_main_content_from_custom_labels(spark):
    def make_labelled_page(seed: int) -> tuple[str, str]:
        main_text = prose(-seed, 30)
        return (
            f"<article><p>{prose(seed, 30)}</article><aside><p>{main_text}</aside>",
            main_text,
        )

    labelled = spark.createDataFrame(
        [*map(make_labelled_page, range(1, 40)), (None, None)], ["html", "text"]
    )
    held_out_page, expected = make_labelled_page(99)
    assert train_content_model(labelled, steps=40).extract(pa.array([held_out_page]))[
        0
    ] == [expected]
    with pytest.raises(ValueError, match="no labelled pages"):
        train_content_model(labelled.limit(0))


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "<!-- never closed"),
        (4, ARTICLE_HTML),
        (4, ARTICLE_HTML),
        (None, "<p>🌊 é"),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA), "text", "N_CHARS"
    )
    result = extract_main_text(pages, model)
    assert values(result, "text", "n_chars", "confidence IS NULL", by="page_id") == [
        ("🌊 é", 3, False),
        *[("", 0, True)] * 3,
        *[(ARTICLE_TEXT, len(ARTICLE_TEXT), False)] * 2,
    ]
    assert set(values(result, "_fields", "`a.b c`")) == {("theirs", "theirs")}
    assert extract_main_text(pages.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<div>x " * 5000, "x " * 4999 + "x"),
        ("a" + "</div>" * 100_000 + "b", "ab"),
        ("a<p " + 'x="' * 100_001, "a"),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \N{REPLACEMENT CHARACTER}"),
    ],
    ids=["deep", "stray end tags", "endless tag", "long references"],
)
def test_parses_pathological_html_without_truncation(page, expected):
    assert " ".join("".join(Nodes([page]).texts).split()) == expected


_HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> </a> <br> <svg> </h2> <h1> <!-- --> < > & x".split()


@given(
    st.lists(
        st.sampled_from([*_HTML_FRAGMENTS, " ", "<a href=x>", "<b id=q>", "</b>"]),
        max_size=40,
    )
)
def test_malformed_html_parses_to_single_tree(fragments):
    nodes = Nodes(["".join(fragments)])
    for node, parent in list(enumerate(nodes.parents))[1:]:
        assert 0 <= parent < node < nodes.ends[node] <= nodes.ends[parent]
