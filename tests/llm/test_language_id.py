"""Test language identification: the lattice against brute force, and held-out accuracy."""

import zlib

import numpy as np
from pyspark.sql.functions import col, when

from sondeline.llm import queries
from sondeline.llm.language_id import (
    Lattice,
    PieceTrie,
    identify_language,
    train_language_models,
)
from tests.builders import values
from tests.llm.corpus import documents, prose, with_conflicting_columns

PIECES = [
    b" ",
    b"a",
    b"b",
    b" a",
    b"ab",
    b"ba",
    b"aba",
    b" ab",
    b"\xc3",
    b"\xa9",
    "é".encode(),
]


def _enumerate_segmentations(data: bytes) -> list[list[int]]:
    return [[]] * (not data) + [
        [piece_id, *rest]
        for piece_id, piece in enumerate(PIECES)
        if data.startswith(piece)
        for rest in _enumerate_segmentations(data[len(piece) :])
    ]


def _make_labelled_texts(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def test_lattice_sums_over_all_segmentations():
    words = ["a", "abab", "babaé", "ababab"]
    counts = np.array([1, 2, 3, 4])
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word, count in zip(words, counts):
        paths = _enumerate_segmentations(f" {word}".encode())
        likelihoods.append(sum(piece_probs[path].prod() for path in paths))
        for path in paths:
            np.add.at(
                expected_counts,
                path,
                count * piece_probs[path].prod() / likelihoods[-1],
            )
    lattice = Lattice(PieceTrie(PIECES), words)
    assert np.allclose(
        lattice.forward(np.log(piece_probs))[lattice.last], np.log(likelihoods)
    )
    assert np.allclose(
        lattice.expected_pieces(np.log(piece_probs), counts), expected_counts
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = queries.read_corpus_table(spark, medium_dir, "documents")
    labels = dict(values(docs, "doc_id", "lang"))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_lang = when(col("doc_id").isin(held_out_ids), "hidden").otherwise(
        col("lang")
    )
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")

    rows = queries.document_languages(spark, str(tmp_path)).collect()
    assert (
        len(rows) == len(labels)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert all(row.lang_pred != "hidden" and 0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )


def test_learns_rare_language_despite_class_imbalance(spark, tokenizer):
    rows = [("big", prose(n, 30, "abcdef")) for n in range(600)]
    rows += [("rare", prose(0, 90, "uvwxyz"))] + [
        ("copied", prose(0, 90, "klmnop"))
    ] * 600
    models = train_language_models(
        _make_labelled_texts(spark, rows), tokenizer.pieces, texts_per_language=20
    )
    texts = enumerate(
        prose("unseen", 9, alphabet) for alphabet in ("abcdef", "uvwxyz", "klmnop")
    )
    result = identify_language(documents(spark, texts), models)
    assert values(result, "lang_pred", by="doc_id") == ["big", "rare", "copied"]


def test_handles_edge_case_rows(spark, tokenizer):
    greek = prose(1, 300, "αβγδε")
    rows = [("en", prose(0, 300)), ("twin b", greek), ("twin a", greek)]
    rows += [(None, "no label"), ("empty", None), ("digits", "123")]
    models = train_language_models(_make_labelled_texts(spark, rows), tokenizer.pieces)
    assert models.languages == ("en", "twin a", "twin b")

    texts = [
        (1, None),
        (2, ""),
        (3, "12 - 3\N{COMBINING ACUTE ACCENT} 🌊"),
        (4, "ΑΒΓ δε"),
    ]
    texts += [(4, "ΑΒΓ δε"), (5, f"{greek} {prose(2, 50_000)}"), (None, "xyz" * 30_000)]
    docs = with_conflicting_columns(
        documents(spark, texts), "lang", "lang_pred", "score"
    )
    assert values(
        identify_language(docs, models), "lang_pred", "round(score, 3)", by="doc_id"
    ) == [
        ("en", 1),
        *[("und", 0)] * 3,
        *[("twin a", 0.5)] * 2,
        ("en", 1),
    ]
    assert identify_language(docs.limit(0), models).collect() == []
    empty_models = train_language_models(
        _make_labelled_texts(spark, []), tokenizer.pieces
    )
    assert set(values(identify_language(docs, empty_models), "lang_pred")) == {"und"}
