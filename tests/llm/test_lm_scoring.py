"""Test cross-entropy difference scoring against token-by-token reference n-gram models."""

from collections import Counter
from math import log2

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from sondeline.llm import queries
from sondeline.llm.lm_scoring import cross_entropy_difference
from tests.builders import values
from tests.llm.corpus import documents, prose, with_conflicting_columns


def _ngrams(tokens: list[int], order: int) -> list[tuple]:
    padded = [tokens[-1]] * (order - 1) + tokens
    return [tuple(padded[start : start + order]) for start in range(len(tokens))]


def _build_reference_scorer(corpus: list[tuple], prior: float, vocab_size: int):
    ngram_counts = Counter(
        ngram[start:] for ngram in corpus for start in range(len(ngram))
    )
    context_counts = Counter(
        ngram[start:-1] for ngram in corpus for start in range(len(ngram))
    )

    def probability(ngram: tuple, leave_out: int) -> float:
        backoff_prob = (
            probability(ngram[1:], leave_out) if len(ngram) > 1 else 1 / vocab_size
        )
        count = max(ngram_counts[ngram] - leave_out, 0)
        total = max(context_counts[ngram[:-1]] - leave_out, 0)
        return (count + prior * backoff_prob) / (total + prior)

    return lambda ngrams, leave_out: np.mean(
        [-log2(probability(ngram, leave_out)) for ngram in ngrams]
    )


@pytest.mark.parametrize(("order", "broadcast_grams"), [(1, 1), (2, 300), (3, 10**6)])
def test_scores_match_reference_models(
    spark, tokenizer, tokens_of, order, broadcast_grams
):
    texts = {
        key: prose(key, 5 + key, "abc" if key < 10 else "abcdef") for key in range(30)
    }
    texts |= {30: None, 31: "", 32: texts[29], 33: prose("long", 8000, "abcd")}
    ngrams = {key: _ngrams(tokens_of(text), order) for key, text in texts.items()}
    target_ngrams = [ngram for key in range(10) for ngram in ngrams[key]]
    all_ngrams = [ngram for doc_ngrams in ngrams.values() for ngram in doc_ngrams]
    score_target = _build_reference_scorer(target_ngrams, 50, tokenizer.end_of_text + 1)
    score_background = _build_reference_scorer(
        all_ngrams, 50 * len(all_ngrams) / len(target_ngrams), tokenizer.end_of_text + 1
    )

    docs = with_conflicting_columns(
        documents(spark, texts), "id", "is_target", "gram", "score"
    )
    is_target = when(col("doc_id") != 20, col("doc_id") < 10)
    settings = {"order": order, "broadcast_grams": broadcast_grams}
    result = cross_entropy_difference(docs, is_target, tokenizer, **settings)
    rows = values(result, *result.columns)
    for row, (key, doc_ngrams) in zip(rows, ngrams.items(), strict=True):
        losses = score_target(doc_ngrams, key < 10), score_background(doc_ngrams, 1)
        assert row == pytest.approx(
            (key, len(doc_ngrams), *losses, losses[0] - losses[1]), abs=1e-6
        )
    assert rows[29][1:] == rows[32][1:]


def test_unlabelled_in_domain_texts_score_lowest(spark, tokenizer):
    texts = {key: prose(key, 200, "abcd" if key < 30 else "cdef") for key in range(60)}
    result = cross_entropy_difference(
        documents(spark, texts), col("doc_id") < 20, tokenizer
    )
    assert set(values(result.where("doc_id >= 20"), "doc_id", by="score")[:10]) == set(
        range(20, 30)
    )


def test_handles_duplicate_keys_empty_target_and_empty_input(spark, tokenizer):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, None)])
    result = cross_entropy_difference(docs, lit(False), tokenizer)
    uniform_bits = pytest.approx(log2(tokenizer.end_of_text + 1))
    assert values(result, "n_tokens", "target_bits", by="doc_id") == [
        (1, uniform_bits),
        (4, uniform_bits),
    ]
    assert cross_entropy_difference(docs.limit(0), lit(True), tokenizer).collect() == []


def test_query_scores_good_documents_below_poor_ones(spark, medium_dir):
    docs = queries.read_corpus_table(spark, medium_dir, "documents")
    labels = queries.read_corpus_table(spark, medium_dir, "labels")
    scored = (
        queries.target_likeness(spark, medium_dir)
        .join(labels, "doc_id", "left")
        .toPandas()
    )
    assert sorted(scored.doc_id) == values(docs, "doc_id")
    good_scores, poor_scores = (
        scored.score[scored.quality == quality].to_numpy() for quality in (1, 0)
    )
    assert (good_scores[:, None] < poor_scores).mean() >= 0.75
