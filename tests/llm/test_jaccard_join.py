"""Test the Jaccard similarity join on shingles against a brute-force all-pairs comparison."""

from itertools import combinations

import pytest

from sondeline.llm import queries
from sondeline.llm.jaccard_join import (
    LABEL_DIGITS,
    Forest,
    drop_near_duplicates,
    jaccard_classes,
)
from sondeline.llm.linking import connected_components
from tests.builders import values
from tests.llm.corpus import (
    brute_force_components,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)


def _reference_classes(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    words = {
        key: text.lower().split()
        for key, text in texts.items()
        if text and text.split()
    }
    shingles = {
        k: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}
        for k, w in words.items()
    }
    edges = {
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if 9 * len(left & right) >= 4 * (len(left) + len(right))
    }
    return brute_force_components(texts, edges)


def _collect_classes(classes_df) -> dict[int, tuple[int, int]]:
    rows = classes_df.collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: (row.class_id, row.n_links) for row in rows}


def test_query_finds_all_near_duplicate_pairs(spark, medium_dir):
    docs = queries.read_corpus_table(spark, medium_dir, "documents")
    expected = _reference_classes(dict(values(docs, "doc_id", "text")))
    assert (
        _collect_classes(queries.near_duplicate_classes(spark, medium_dir)) == expected
    )
    assert any(n_links for _, n_links in expected.values())


def test_handles_dense_clusters_chains_threshold_ties_and_edge_cases(spark):
    base_text = prose("base", 150)
    chain_words = prose("chain", 400).split()
    long_text = prose("long", 60_000)
    tie_words = prose("tie", 14).split()
    texts = [
        *(apply_random_edits(base_text, seed, seed % 5) for seed in range(90)),
        *(" ".join(chain_words[start : start + 100]) for start in range(296, -1, -8)),
        *(" ".join(tie_words[:size]) for size in (14, 12, 11)),
        *(
            long_text,
            apply_random_edits(long_text, 0, 50),
            f"{long_text[:200_000]} {prose('other end', 30_000)}",
        ),
        *(
            None,
            None,
            "",
            " \n",
            "two words",
            "TWO\twords ",
            "two words more",
            "ΟΔΟΣ",
            "οδος",
        ),
    ]
    texts = {key - 7: text for key, text in enumerate(texts)}
    docs = with_conflicting_columns(
        documents(spark, texts), "id", "version", "payload", "class_id"
    )
    assert _collect_classes(jaccard_classes(docs, block_rows=16)) == _reference_classes(
        texts
    )


def test_keeps_one_row_per_cluster_and_per_duplicate_key(spark):
    text_a, text_b = prose(1, 50), prose(2, 50)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_a),
        (3, None),
        (3, text_b),
        (None, text_a),
        (None, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "count", "row")
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert values(deduped, "nvl(doc_id, 0)", "text") == [
        (0, ""),
        (0, text_a),
        (1, text_a),
        (3, text_b),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, {})).collect() == []


def test_prefix_depth_is_reduced_to_meet_probe_recall():
    forest = Forest()
    depth = forest.matched_depth({LABEL_DIGITS: 1000})
    assert forest.expected_recall(depth) >= 0.9995 > forest.expected_recall(depth + 1)
    assert forest.matched_depth({LABEL_DIGITS: 990, 3: 10}) == 3
    with pytest.raises(ValueError, match="cannot reach"):
        Forest(threshold=0.1, trees=4)


def test_long_path_with_permuted_ids_is_one_component(spark):
    edges = spark.range(500).selectExpr(
        "id * 37 % 503 AS one", "(id + 1) * 37 % 503 AS other"
    )
    assert values(connected_components(edges), "parent") == [0] * 500
