"""Test linking on 1-D points, where expected links and comparison counts are easy to compute."""

from itertools import combinations

import numpy as np

from sondeline.llm import linking
from sondeline.llm.jaccard_join import jaccard_classes
from tests.builders import values
from tests.llm.corpus import (
    brute_force_components,
    documents,
    apply_random_edits,
    prose,
)


def _link_points(spark, points: dict[int, tuple[float, list[int]]]) -> tuple[list, int]:
    """Link bucketed points within distance 1 and return the result and the comparison count."""
    comparisons = spark.sparkContext.accumulator(0)

    def make_comparator(max_distance: float):
        def compare(payloads, left, right):
            comparisons.add(len(left) * len(right))
            positions = payloads.to_numpy()
            return np.abs(positions[left, None] - positions[right]) <= max_distance

        return compare

    df = spark.createDataFrame(
        [
            (key, 0, 1, position, position, buckets)
            for key, (position, buckets) in points.items()
        ],
        "id long, version long, weight int, fingerprint double, payload double, own array<long>",
    )
    duplicate_groups = linking.group_exact_duplicates(df)
    representatives = linking.select_representatives(df, duplicate_groups)
    buckets = representatives.selectExpr("id", "weight", "explode(own) AS bucket")
    payloads = df.select("id", "version", "payload")
    result = linking.link_classes(
        duplicate_groups,
        buckets,
        payloads,
        make_comparator(1),
        make_comparator(0.5),
        16,
        16,
    )
    return values(result, "class_id", "n_links", by="id"), comparisons.value


def test_dense_cluster_needs_few_comparisons_per_point(spark):
    # No bucket contains the whole cluster. Only point 1000, at its centre, is in every bucket.
    points = {key: (key / 2048, [key % 3]) for key in range(2000)}
    points[1000] = (0.5 + 1 / 4096, [0, 1, 2])
    # Add a duplicate of point 0, an outlier in range of points 1024 to 1999, and an isolated point.
    points |= {2000: points[0], -1: (1.5, [0, 1, 2]), -2: (9.0, [0])}
    actual, comparisons = _link_points(spark, points)
    neighbours = {1000, *range(1024, 2000)}
    assert actual == [
        (-2, 0),
        (-1, 977),
        *((-1, 2000 + (key in neighbours)) for key in range(2001)),
    ]
    assert comparisons < 4 * len(points)


def test_links_between_two_cores_are_counted_once(spark):
    # Two dense clusters whose adjacent ends share a bucket that excludes their centres, 20 and 80.
    points = {key: (key / 64, [0]) for key in range(50)}
    points |= {key: (key / 64 + 0.875, [1]) for key in range(50, 100)}
    for key in range(40, 60):
        points[key][1].append(2)
    for start, bucket in ((0, 3), (60, 4)):
        for key in range(start, start + 21):
            points[key][1].append(bucket)
    edges = {
        (a, b) for a, b in combinations(points, 2) if points[b][0] - points[a][0] <= 1
    }
    assert _link_points(spark, points)[0] == list(
        brute_force_components(points, edges).values()
    )


def test_near_duplicates_of_varying_similarity_match_brute_force(spark):
    texts = {key: apply_random_edits(prose(0, 300), key, key % 7) for key in range(140)}
    doc_words = {key: text.split() for key, text in texts.items()}
    shingles = {
        key: set(zip(*(words[i:] for i in range(5))))
        for key, words in doc_words.items()
    }
    pairs = combinations(texts, 2)
    edges = {
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= 0.8
    }
    result = jaccard_classes(documents(spark, texts), block_rows=16)
    assert values(result, "class_id", "n_links", by="doc_id") == [
        *brute_force_components(texts, edges).values()
    ]
