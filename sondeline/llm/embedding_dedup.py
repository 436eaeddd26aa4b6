"""Near-duplicate detection for embeddings using E8 lattice locality-sensitive hashing (LSH).

Each hash table randomly projects a unit vector to a few groups of eight coordinates and quantizes
each group to its nearest E8 point. Together, these points identify a cell (an LSH bucket). Each
vector also probes the neighbouring cells with the closest boundaries. Vectors that share a cell are
candidate pairs and are verified by cosine similarity. See Jégou, Amsaleg, Schmid and Gros,
"Query-adaptative locality sensitive hashing", 2008.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, explode, expr, xxhash64

from sondeline.llm import linking
from sondeline.llm.arrays import mix
from sondeline.llm.frames import prepare_for_udf
from sondeline.workspace import save_pass

# The 240 shortest vectors of E8. Each is the offset from a cell to one of its adjacent cells.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if sum(map(abs, root)) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Per-coordinate standard deviation, in lattice units, of the projected difference between two
# vectors whose similarity equals the threshold.
_SPREAD = 0.156
_SKETCH_BITS = 128
_BLOCK_COMPONENTS = 2_000_000
_BATCH_ROWS = 1024
_BUFFER_ROWS = 50_000


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row of eight coordinates (Conway and Sloane, 1982)."""
    int_points = _nearest_d8(points)
    half_points = _nearest_d8(points - 0.5) + 0.5
    use_int = ((points - int_points) ** 2).sum(-1) <= ((points - half_points) ** 2).sum(
        -1
    )
    return np.where(use_int[..., None], int_points, half_points)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Round each row to the nearest integer vector with an even sum.

    If the rounded sum is odd, the coordinate with the largest error is rounded the other way.
    """
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.abs(errors).argmax(-1)[..., None] == np.arange(8)
    return rounded + is_max_error * np.copysign(
        rounded.sum(-1, keepdims=True) % 2, errors
    )


@dataclass(frozen=True)
class LatticeTables:
    """E8 LSH tables. Projections are generated deterministically, so they need no broadcast."""

    threshold: float
    groups: int
    probes: int
    tables: int = 1

    @classmethod
    def plan(
        cls, row_count: int, threshold: float, recall: float, probes: int
    ) -> LatticeTables:
        """Choose enough groups to keep cells sparse, then enough tables to reach ``recall``.

        Each group reduces collisions between unrelated vectors about twentyfold. Per-table recall
        at the threshold is independent of the data, so it is estimated from simulated pairs.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1.")
        lsh = cls(
            threshold, max(4, math.ceil(math.log(max(row_count, 1) / 16, 20))), probes
        )
        rng = np.random.default_rng(0)
        points = rng.uniform(0, 2, (4000, lsh.groups, 8))
        perturbed = points + rng.normal(0, _SPREAD, points.shape)
        hit_rate = (
            (lsh.cells(points)[:, :, None] == lsh.cells(perturbed)[:, None, :])
            .any((1, 2))
            .mean()
        )
        return replace(
            lsh, tables=math.ceil(math.log(1 - recall) / math.log(1 - hit_rate))
        )

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Return the hashes of each point's cell and of the neighbouring cells it probes."""
        multipliers = mix(np.arange(1, 8 * self.groups + 1, dtype=np.uint64)).view(
            np.int64
        )
        multipliers = multipliers.reshape(self.groups, 8)
        centres = nearest_e8(points)
        base_hashes = ((2 * centres).astype(np.int64) * multipliers).sum((1, 2))
        # The hash is linear, so each neighbour's hash is the base hash plus a constant.
        hash_deltas = (multipliers @ (2 * E8_ROOTS).astype(np.int64).T).ravel()
        offsets = (points - centres).reshape(-1, 8).astype(np.float32)
        probe_scores = (offsets @ E8_ROOTS.T.astype(np.float32)).reshape(
            len(points), -1
        )
        cells = [base_hashes]
        for _ in range(self.probes):
            best_probe = probe_scores.argmax(1)
            probe_scores[np.arange(len(points)), best_probe] = -np.inf
            cells.append(base_hashes + hash_deltas[best_probe])
        return np.column_stack(cells)

    def hash(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's cell hashes in all tables and its 128-bit SimHash sketch."""
        dim = unit_vectors.shape[1]
        rng = np.random.default_rng(dim)
        sketches = np.packbits(
            unit_vectors @ rng.normal(size=(dim, _SKETCH_BITS)) > 0, axis=1
        )
        scale = _SPREAD / math.sqrt(2 - 2 * self.threshold)
        cells = []
        for _ in range(self.tables):
            points = unit_vectors @ rng.normal(0, scale, (dim, 8 * self.groups))
            points += rng.uniform(0, 2, 8 * self.groups)
            cells.append(
                self.cells(points.reshape(len(unit_vectors), -1, 8))
                ^ rng.integers(2**63)
            )
        return np.hstack(cells), sketches.view(np.int64)

    def sketch_limit(self) -> float:
        """Return the maximum Hamming distance allowed between a candidate pair's sketches.

        The limit is five standard deviations above the mean for a pair exactly at the threshold.
        """
        flip_prob = math.acos(self.threshold) / math.pi
        return _SKETCH_BITS * flip_prob + 5 * math.sqrt(
            _SKETCH_BITS * flip_prob * (1 - flip_prob)
        )

    def compare(
        self, vectors: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a ``left`` by ``right`` mask of the pairs that meet the cosine threshold."""
        dims = pc.list_value_length(vectors).to_numpy()
        matrix = _to_scaled_matrix(vectors)
        sq_norms = (matrix * matrix).sum(1)
        cosines = (
            matrix[left]
            @ matrix[right].T
            / np.sqrt(sq_norms[left, None] * sq_norms[right])
        )
        return (cosines >= self.threshold) & (dims[left, None] == dims[right])

    def halved(self) -> LatticeTables:
        """Return a copy that links within just under half the angular distance (a true metric)."""
        return replace(
            self,
            threshold=math.sqrt((1 + self.threshold) / 2) + linking.ROUNDING_TOLERANCE,
        )


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.99,
    probes: int = 3,
    key: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = linking.BLOCK_ROWS,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Two vectors are linked if LSH selects them as a candidate pair and their double-precision cosine
    similarity is at least ``threshold``. A pair exactly at the threshold is selected with
    probability ``recall``, and more similar pairs with higher probability.

    Returns one row per ``key``. ``n_links`` is the number of other vectors linked directly,
    ``component_id`` is the smallest key in the component, and ``kept`` is true for that key.

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked.
    Neither are vectors of different dimensions. Duplicate keys are reduced to one vector, chosen by
    hash. Null keys produce a single kept, unlinked row. Other columns are ignored, and empty input
    returns no rows.
    """
    vectors_df = embeddings.select(
        col(key).cast("long").alias("id"), col(vector).alias("payload")
    )
    vectors_df = vectors_df.withColumn(
        "version", xxhash64("payload", array_size("payload"))
    )
    tables = LatticeTables.plan(vectors_df.count(), threshold, recall, probes)
    signatures_df = save_pass(
        prepare_for_udf(vectors_df).mapInArrow(
            lambda batches: _generate_signatures(batches, tables),
            "id long, version long, weight int, fingerprint binary, "
            "signs_0 long, signs_1 long, cells array<long>",
        )
    )
    exact_groups = linking.group_exact_duplicates(signatures_df)
    # Include the id in the range partitioning key to spread a skewed cell across many tasks.
    candidates_df = (
        linking.select_representatives(signatures_df, exact_groups)
        .select("id", "weight", "signs_0", "signs_1", explode("cells").alias("bucket"))
        .repartitionByRange("bucket", "id")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            lambda batches: _prefilter_candidates(batches, tables.sketch_limit()),
            "id long, weight int, bucket long",
        )
    )
    components_df = linking.link_classes(
        exact_groups,
        candidates_df,
        vectors_df,
        tables.compare,
        tables.halved().compare,
        _BLOCK_COMPONENTS,
        block_rows,
    )
    return components_df.select(
        col("id").alias(key),
        "n_links",
        col("class_id").alias("component_id"),
        expr("id <=> class_id").alias("kept"),
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to float64 rows, scaled by powers of two to avoid overflow when squared.

    Shorter vectors are zero-padded. Vectors with null or non-finite values become all zeros.
    """
    dims = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), max(dims.max(), 1)))
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    matrix[np.arange(matrix.shape[1]) < dims[:, None]] = values
    matrix[~np.isfinite(matrix).all(1)] = 0
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])


def _generate_signatures(
    batches: Iterator[pa.RecordBatch], tables: LatticeTables
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = pc.list_value_length(batch["payload"]).fill_null(0).to_numpy()
        for dim in np.unique(dims):
            same_dim_batch = batch.filter(dims == dim)
            for start in range(0, len(same_dim_batch), _BATCH_ROWS):
                yield _build_signature_batch(
                    same_dim_batch.slice(start, _BATCH_ROWS), tables
                )


def _build_signature_batch(
    batch: pa.RecordBatch, tables: LatticeTables
) -> pa.RecordBatch:
    matrix = _to_scaled_matrix(batch["payload"])
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    cells, sketches = tables.hash(matrix / np.where(norms > 0, norms, 1))
    fingerprints = [
        xxhash.xxh3_128_digest(row) if row.any() else None for row in matrix
    ]
    return pa.record_batch(
        {
            "id": batch["id"],
            "version": batch["version"],
            "weight": np.full(len(batch), matrix.shape[1], np.int32),
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "signs_0": sketches[:, 0],
            "signs_1": sketches[:, 1],
            "cells": list(cells),
        }
    )


def _prefilter_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: float
) -> Iterator[pa.RecordBatch]:
    """Drop rows with no other sketch in their cell within Hamming distance ``max_distance``.

    Input must be sorted by cell. Only the remaining rows need their vectors fetched. The first and
    last cells of a batch are not filtered, since they may continue in another batch or partition.
    """
    for batch in _coalesce_batches(batches):
        cells = batch["bucket"].to_numpy()
        sketches = np.column_stack([batch["signs_0"], batch["signs_1"]]).view(np.uint64)
        is_candidate = (cells == cells[0]) | (cells == cells[-1])
        for direction in (1, -1):
            pending = np.flatnonzero(~is_candidate)
            offset = direction
            while len(pending := pending[cells[pending] == cells[pending + offset]]):
                is_close = (
                    np.bitwise_count(
                        sketches[pending] ^ sketches[pending + offset]
                    ).sum(1)
                    <= max_distance
                )
                is_candidate[pending[is_close]] = True
                pending = pending[~is_close]
                offset = offset + direction
        yield batch.select(["id", "weight", "bucket"]).filter(is_candidate)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches so that fewer cells span batch boundaries."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BUFFER_ROWS:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
