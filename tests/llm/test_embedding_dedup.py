"""Test embedding deduplication by lattice LSH against a brute-force all-pairs comparison."""

from math import inf, nan

import numpy as np

from sondeline.llm import queries
from sondeline.llm.embedding_dedup import (
    E8_ROOTS,
    LatticeTables,
    embedding_components,
    nearest_e8,
)
from tests.builders import values
from tests.llm.corpus import brute_force_components, with_conflicting_columns


def _make_embeddings(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_similar_pairs(vectors: np.ndarray) -> set[tuple[int, int]]:
    return set(
        map(
            tuple,
            np.argwhere(
                np.triu(_normalize_vectors(vectors) @ _normalize_vectors(vectors).T, 1)
                >= 0.9
            ),
        )
    )


def _rotate_vectors(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = _normalize_vectors(
        orthogonal - (orthogonal * unit_vectors).sum(1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_e8(points)
    assert len(E8_ROOTS) == 240 and (nearest.sum(1) % 2 == 0).all()
    assert ((nearest - nearest[:, :1]) % 1 == 0).all() and (2 * nearest % 1 == 0).all()
    assert ((points - nearest) @ E8_ROOTS.T <= 1).all()


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    unit_vectors = _normalize_vectors(rng.normal(size=(1000, 64)))
    above = _rotate_vectors(unit_vectors[:500], 0.9001, rng)
    below = _rotate_vectors(unit_vectors[500:], 0.8999, rng)
    rows = enumerate(np.vstack([unit_vectors, 7 * above, below]).tolist())
    n_links = np.array(
        values(
            embedding_components(_make_embeddings(spark, rows)), "n_links", by="vec_id"
        )
    )
    assert n_links[:500].mean() >= 0.97 and (n_links[:500] == n_links[1000:1500]).all()
    assert (
        n_links.max() == 1 and not n_links[500:1000].any() and not n_links[1500:].any()
    )


def test_dense_cluster_and_exact_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(100, 32))
    cluster = centres[0] + rng.normal(0, 0.1, (120, 32))
    vectors = rng.permutation(
        np.vstack([centres, cluster, cluster[:3], *[centres[1]] * 150])
    )
    result = embedding_components(
        _make_embeddings(spark, enumerate(vectors.tolist())), block_rows=16
    )
    expected = brute_force_components(range(len(vectors)), _find_similar_pairs(vectors))
    assert values(result, "component_id", "n_links", by="vec_id") == list(
        expected.values()
    )


def test_query_assigns_every_vector_to_its_component(spark, medium_dir):
    embeddings = queries.read_corpus_table(spark, medium_dir, "embeddings")
    ids, vectors = zip(*values(embeddings, "vec_id", "embedding"))
    expected = brute_force_components(
        ids, {(ids[i], ids[j]) for i, j in _find_similar_pairs(np.array(vectors))}
    )
    result = queries.embedding_duplicates(spark, medium_dir)
    assert values(result, *result.columns) == [
        (vec_id, n_links, root, vec_id == root)
        for vec_id, (root, n_links) in expected.items()
    ]


def test_invalid_vectors_stay_unlinked_and_extreme_magnitudes_link(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [inf, 1.0]] * 2
    valid = [
        [3e300, 4e300],
        [3e-300, 4e-300],
        [3.0, 4.0],
        [3.0, 4.0, 0.0],
        [-3.0, -4.0],
    ]
    rows = [*enumerate(valid + invalid), (2, [3.0, 4.0]), (None, [3.0, 4.0])]
    df = with_conflicting_columns(
        _make_embeddings(spark, rows), "id", "payload", "n_links"
    )
    assert values(
        embedding_components(df), "n_links", "component_id", "kept", by="vec_id"
    ) == [
        (0, None, True),
        (2, 0, True),
        *[(2, 0, False)] * 2,
        *[(0, vec_id, True) for vec_id in range(3, 17)],
    ]
    assert embedding_components(df.limit(0)).collect() == []


def test_plan_uses_finer_cells_and_more_hash_tables_for_more_rows():
    small, large = (
        LatticeTables.plan(num_rows, 0.9, 0.99, probes=3) for num_rows in (10**4, 10**9)
    )
    assert small.groups < large.groups and small.tables < large.tables
