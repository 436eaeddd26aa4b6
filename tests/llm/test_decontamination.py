"""Test benchmark decontamination against a dynamic-programming edit distance reference."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sondeline.llm import queries
from sondeline.llm.__main__ import main
from sondeline.llm.decontamination import find_best_alignment, find_benchmark_items
from tests.builders import values
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)


def _substring_edit_distances(pattern, text) -> list[int]:
    """Return the minimum edit distance from the pattern to a substring ending at each position."""
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, symbol in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (symbol != pattern_symbol),
                )
            )
    return row


def _make_benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    distances = _substring_edit_distances(pattern, text)
    assert find_best_alignment(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize("index_characters", [600, 10**6])
def test_finds_exactly_the_matches_within_max_edit_distance(spark, index_characters):
    items = {key: prose(key, 8 + 9 * key, "ab") for key in range(8)}
    leaks = {
        key: apply_random_edits(items[key % 8], key, key // 8) for key in range(120)
    }
    texts = {
        k: f"{prose(-k, k % 5, 'ab')} {leak} {prose(k + 0.5, 9)}"
        for k, leak in leaks.items()
    }
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in texts.items()
        for item_id, words in (
            (item_id, item.split()) for item_id, item in items.items()
        )
        if (distance := min(_substring_edit_distances(words, text.split())))
        <= len(words) // 5
    ]
    docs = documents(spark, texts)
    benchmark = _make_benchmark(spark, items)
    result = find_benchmark_items(docs, benchmark, index_characters=index_characters)
    matches = result.selectExpr("doc_id", "inline(matches)")
    assert values(matches, "doc_id", "item_id", "distance") == expected
    assert 40 < len(expected) < 110


def test_handles_edge_case_rows(spark):
    item = "What is the boiling point of water at sea level?"
    leak = "WHAT is the boiling-point\nof water, at sea level"
    filler = prose(0, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"🌊 {leak}!"),
        (3, f"🌊 {leak}!"),
        (4, f"{filler} {leak}"),
    ]
    rows += [(5, "too short. What is the boiling point"), (6, "of water at sea level?")]
    rows.append((None, item))
    docs = with_conflicting_columns(
        documents(spark, rows).coalesce(1), "matches", "contaminated"
    )
    benchmark = _make_benchmark(
        spark, [(7, item), (7, item), (8, None), (9, ""), (None, "too short")]
    )
    result = find_benchmark_items(docs, benchmark)
    assert values(
        result, "contaminated", "matches.start", "matches.end", by="doc_id"
    ) == [
        (True, [0], [len(item) - 1]),
        *[(False, [], [])] * 2,
        *[(True, [2], [2 + len(leak)])] * 2,
        (True, [len(filler) + 1], [len(filler) + 1 + len(leak)]),
        *[(False, [], [])] * 2,
    ]
    assert not any(
        values(find_benchmark_items(docs, benchmark.limit(0)), "contaminated")
    )
    assert find_benchmark_items(docs.limit(0), benchmark).collect() == []


def test_query_flags_contaminated_documents(spark, medium_dir):
    def read_normalized(table_name: str, id_col: str) -> dict[int, str]:
        rows = values(
            queries.read_corpus_table(spark, medium_dir, table_name), id_col, "text"
        )
        return {
            key: f" {' '.join(re.findall(r'\w+', text.lower()))} " for key, text in rows
        }

    docs = read_normalized("documents", "doc_id")
    items = read_normalized("benchmark", "item_id")
    rows = queries.benchmark_leaks(spark, medium_dir).collect()
    assert len(rows) == len(docs) and any(row.contaminated for row in rows)
    for row in rows:
        matches = [
            tuple(map(int, m.split(":")[:2])) for m in row.matches.split(",") if m
        ]
        assert {
            (key, 0) for key, item in items.items() if item in docs[row.doc_id]
        } <= set(matches)
        for key, distance in matches:
            assert distance == min(
                _substring_edit_distances(items[key].split(), docs[row.doc_id].split())
            )


def test_cli_runs_query_and_saves_output(spark, small_dir, tmp_path):
    main(["benchmark_leaks", "--data", small_dir, "--save", f"{tmp_path}/leaks"])
    docs = queries.read_corpus_table(spark, small_dir, "documents")
    assert values(spark.read.parquet(f"{tmp_path}/leaks"), "doc_id") == values(
        docs, "doc_id"
    )
