"""Tests for each stage of the corpus pipeline. All documents and credentials are synthetic."""

import hashlib

import pytest

import corpus_pipeline
from sondeline.llm.secret_scan import MASK
from tests.builders import values
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOKEN = hashlib.sha1(b"made up").hexdigest()
BENCHMARK_ITEM = prose("item", 30)

CLEAN_TEXTS = {
    doc_id: prose(doc_id, 120, "αβγδεζηθ" if doc_id % 2 else "abcdefgh")
    for doc_id in range(1, 21)
}
TEXTS = CLEAN_TEXTS | {
    21: prose("long", 40_000),
    22: f'{prose("secret", 40)} token = "{TOKEN}" end',
    30: None,
    31: "",
    32: "12345 !!!",
    40: CLEAN_TEXTS[1],
    41: apply_random_edits(CLEAN_TEXTS[2], 0, 1),
    50: f"{prose('leak', 80)} {apply_random_edits(BENCHMARK_ITEM, 0, 3)}",
}


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = documents(spark, {1: BENCHMARK_ITEM}).toDF("item_id", "text")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder, tokens_of):
    languages = {doc_id: "el" if doc_id % 2 else "en" for doc_id in CLEAN_TEXTS}
    rows = [
        (doc_id, text, languages.get(doc_id), None, len(text or ""))
        for doc_id, text in TEXTS.items()
    ]
    rows += [rows[2], (None, prose("no id", 50), None, "web", None)]
    conflicting_columns = (
        "score",
        "lang_pred",
        "kept",
        "matches",
        "contaminated",
        "secrets",
        "document",
    )
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), *conflicting_columns
    )
    outputs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, outputs[-1], folder).write.parquet(f"{folder}/{name}")
        outputs.append(spark.read.parquet(f"{folder}/{name}"))

    retained_ids = [0, *CLEAN_TEXTS, 21, 22]
    assert [values(output, "nvl(doc_id, 0)") for output in outputs[1:5]] == [
        sorted([*retained_ids, 3, 40, 41, 50]),
        [*retained_ids, 50],
        retained_ids,
        retained_ids,
    ]
    assert all(output.dtypes == docs_df.dtypes for output in outputs[1:5])
    masked_text = TEXTS[22].replace(TOKEN, MASK)
    [changed_row] = set(outputs[4].collect()) - set(docs_df.collect())
    assert changed_row == (
        22,
        masked_text,
        None,
        None,
        len(masked_text),
        *["theirs"] * 9,
    )
    token_counts = dict(outputs[5].groupBy("doc_id").sum("n_tokens").collect())
    assert token_counts == {
        row.doc_id: len(tokens_of(row.text)) for row in outputs[4].collect()
    }


def test_language_filter_without_labels_drops_only_texts_without_letters(spark, folder):
    rows = [(doc_id, TEXTS[doc_id], None, None, None) for doc_id in (1, 30, 32)]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    assert values(
        corpus_pipeline.keep_known_languages(spark, docs_df, folder), "doc_id"
    ) == [1]


def test_empty_corpus_passes_through_all_stages(spark, folder):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
