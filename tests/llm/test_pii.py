"""Test PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sondeline.llm import lstm_crf, pii, queries
from sondeline.llm.pii_rules import find_rule_spans
from sondeline.llm.starter.spans import generate_labelled_spans
from tests.builders import values
from tests.llm.corpus import documents, prose, with_conflicting_columns

CARD_NUMBER = "4111 1111 1111 1111"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def _reference_pii_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [
            int(character) for character in reversed(candidate) if character.isdigit()
        ]
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (k, m)
        for k, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, medium_dir):
    docs = queries.read_corpus_table(spark, medium_dir, "documents")
    return pii.train_tagger(generate_labelled_spans(docs))


@pytest.fixture(scope="module")
def shout_tagger(spark):
    """Train a tagger on custom labels that mark any run of uppercase letters as a name."""

    def make_example(seed: int) -> tuple:
        prefix = prose(seed, seed % 7)
        name = prose(-seed, 1 + seed % 5).upper().replace(" ", "")
        span = ("name", len(prefix) + 1, len(prefix) + 1 + len(name))
        return (
            f"{prefix} {name}{', .'[seed % 3]} a@b.c 🌊 {seed} {prose(seed + 0.5, 3)}",
            [span],
        )

    rows = [
        *map(make_example, range(1, 400)),
        (None, None),
        ("odd", [None, (None, 0, 1)]),
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return pii.train_tagger(spark.createDataFrame(rows, schema), hidden=8, steps=120)


_PII_FRAGMENTS = [
    *"a@.+-_ (1é٣",
    "25",
    "256",
    "007",
    "1.2.3",
    "a@b.c",
    "+1 (555) 01",
    CARD_NUMBER,
]


@given(st.lists(st.sampled_from(_PII_FRAGMENTS), max_size=14).map("".join))
def test_rule_spans_match_reference_patterns(text):
    assert find_rule_spans(text) == _reference_pii_spans(text)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = lstm_crf.init_weights(symbols=5, width=2, hidden=3, tags=3)
    weights = {name: rng.normal(0, 0.5, value.shape) for name, value in weights.items()}
    symbols = rng.integers(5, size=(6, 4))
    tags = rng.integers(3, size=(6, 4))
    loss, gradients = lstm_crf.loss_and_gradient(weights, symbols, tags)
    for name, value in weights.items():
        delta = rng.normal(0, 1e-7, value.shape)
        perturbed_loss, _ = lstm_crf.loss_and_gradient(
            weights | {name: value + delta}, symbols, tags
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=(5, 3, 200))
    transitions = -rng.uniform(size=(3, 3))
    emissions[:, 0] += 1.5
    transitions[0, 0] = 0
    paths = np.array(list(product(range(3), repeat=5)))
    path_scores = (
        emissions[np.arange(5), paths].sum(1)
        + transitions[paths[:, :-1], paths[:, 1:]].sum(1)[:, None]
    )
    path_scores += (transitions[0, paths[:, 0]] + transitions[paths[:, -1], 0])[:, None]
    decoded_indices, tags = lstm_crf.viterbi_decode(emissions, transitions)
    actual = np.zeros((200, 5), int)
    actual[decoded_indices] = tags.T
    assert (
        0 < len(decoded_indices) < 200
        and (actual == paths[path_scores.argmax(0)]).all()
    )


def test_exact_match_precision_and_recall_on_held_out_spans(spark, small_dir, tagger):
    held_out_docs = queries.read_corpus_table(spark, small_dir, "documents")
    rows = generate_labelled_spans(held_out_docs, 1500, seed=1).collect()
    expected = {
        (i, s.kind, s.start, s.end) for i, row in enumerate(rows) for s in row.spans
    }
    actual = {
        (i, *s)
        for i, spans in enumerate(tagger.spans([row.text for row in rows]))
        for s in spans
    }
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_detects_most_hand_written_pii_examples(tagger):
    cases = [
        ("Hello, my name is ", "Olga Petrova", " and I am new here."),
        ("We moved to ", "42 Baker Street", " in the spring."),
        ("Please ring ", "555-010-0199", " before noon."),
        ("Or mail ", "olga [at] site [dot] org", " instead."),
        ("The patient was born on ", "07/07/1952", " at home."),
        ("Their number is ", "078-05-1120", ", they said."),
    ]
    actual = tagger.spans(["".join(case) for case in cases])
    expected = [[(len(prefix), len(prefix + value))] for prefix, value, _ in cases]
    assert (
        sum(
            [span[1:] for span in spans] == offsets
            for spans, offsets in zip(actual, expected)
        )
        >= 5
    )


@pytest.mark.parametrize("size", [9, 500])
def test_spans_are_independent_of_window_boundaries(shout_tagger, size):
    small_window_tagger = replace(shout_tagger, stride=24, margin=8)
    texts = [f"{prose(0, 30)[:start]} {'K' * size} is it" for start in range(40, 70)]
    expected = [[("name", start + 1, start + 1 + size)] for start in range(40, 70)]
    assert small_window_tagger.spans(texts) == shout_tagger.spans(texts) == expected


def test_handles_edge_case_rows(spark, shout_tagger):
    text = f"🌊 so this is JANEMILLER, at KIMLEEKIM@example.org or 10.0.0.1 with {CARD_NUMBER}."
    redacted = "🌊 so this is [NAME], at [EMAIL] or [IP] with [CARD]."
    filler = "and so the story goes on. " * 12_000
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (4, filler + text),
        (None, "nothing here"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "spans", "redacted")
    result = pii.find_personal_data(docs, shout_tagger, redact=True)
    kinds = ["email", "ip", "card", "name"]
    assert values(result, "redacted", "spans.kind", by="doc_id") == [
        ("nothing here", []),
        *[("", [])] * 2,
        *[(redacted, kinds)] * 2,
        (filler + redacted, kinds),
    ]
    assert pii.find_personal_data(docs.limit(0), shout_tagger).collect() == []
    assert shout_tagger.spans(["", ""]) == [[], []]


def test_rules_avoid_catastrophic_backtracking_on_long_runs():
    text = f"{'a' * 10**6} @ {'1' * 10**6} {'0' * 10**4}1.2.3.4"
    assert find_rule_spans(text) == [("ip", len(text) - 10_007, len(text))]


def test_training_allows_empty_corpus_but_requires_labelled_spans(spark):
    labelled = generate_labelled_spans(documents(spark, {1: None}).limit(0), 200)
    assert "name" in pii.train_tagger(labelled, steps=2).kinds
    with pytest.raises(ValueError, match="no labelled spans"):
        pii.train_tagger(labelled.filter("size(spans) = 0"))


def test_query_keeps_rule_spans_with_few_false_positives(
    spark, medium_dir, tagger, monkeypatch
):
    # Skip retraining: the fixture was trained the same way on the same table.
    monkeypatch.setattr(pii, "train_tagger", lambda labelled: tagger)
    docs = queries.read_corpus_table(spark, medium_dir, "documents")
    texts = dict(values(docs, "doc_id", "text"))
    rows = queries.personal_data_spans(spark, medium_dir).collect()
    num_with_extra_spans = 0
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        spans = _reference_pii_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [serialized.count(kind) for kind in REFERENCE_PATTERNS]
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row.spans.startswith(serialized)
        num_with_extra_spans += row.spans != serialized
    assert num_with_extra_spans <= 0.005 * len(rows)
