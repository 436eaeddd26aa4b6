"""Jaccard similarity self-join on word shingles using a MinHash LSH forest.

Each distinct shingle set gets a label of eight MinHash digits in each tree. Sorting a tree by label
gives a flattened prefix trie, in which sets under the same node are adjacent. The prefix length is
reduced until the target recall is reached, and sets that share a node at that depth are compared
exactly. See Bawa, Condie and Ganesan, "LSH Forest", 2005.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, min_by, posexplode, struct, xxhash64

from sondeline.llm import linking
from sondeline.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    mix,
    concat_ranges,
    run_starts,
    split_words,
)
from sondeline.llm.frames import (
    broadcast_if_small,
    prepare_for_udf,
    apply_text_kernel,
    to_valid_utf8,
    with_fields,
)
from sondeline.workspace import save_pass

LABEL_DIGITS = 8

_BLOCK_SHINGLES = 500_000
_SIGNATURE_SCHEMA = (
    "fingerprint binary, weight int, probe_depth int, labels array<long>"
)
_BATCH_CELLS = 2_000_000

# Approximate cost of counting one pair individually, in matrix multiply-add operations.
_PAIR_COST = 256


@dataclass(frozen=True)
class Forest:
    """Similarity and recall settings for a MinHash LSH forest."""

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    target_recall: float = 0.9995

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs a word."
            )
        if self.expected_recall(1) < self.target_recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.target_recall}."
            )

    def expected_recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold collides at ``depth`` in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    def matched_depth(self, probe_counts: Mapping[int, int]) -> int:
        """Return the longest prefix length at which expected and measured recall meet the target.

        Recall is measured with one probe per text: a subset of its shingles that just meets the
        threshold. ``probe_counts`` is a histogram of the deepest trie level at which each probe
        matches its source text. The result is at least 1.
        """
        required_hits = self.target_recall * sum(probe_counts.values())
        depth = LABEL_DIGITS
        hits = probe_counts.get(LABEL_DIGITS, 0)
        while depth > 1 and (
            hits < required_hits or self.expected_recall(depth) < self.target_recall
        ):
            depth -= 1
            hits += probe_counts.get(depth, 0)
        return depth

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit hashes of each text's shingles."""
        words = split_words(texts.to_pylist(), lambda char: not char.isspace())
        padding = self.shingle_words - 1
        padded = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0)
        hashes = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(self.shingle_words):
            hashes = hashes * HASH_MULTIPLIER + padded[offset : offset + len(hashes)]
        hashes = mix(hashes)

        sets = []
        for text_idx, (word_start, word_end) in enumerate(
            pairwise(words.bounds.tolist())
        ):
            start = word_start + text_idx * padding
            shingles = np.sort(
                hashes[
                    start : start
                    + max(word_end - word_start - padding, word_end > word_start)
                ]
            )
            sets.append(shingles[run_starts(shingles)])
        return sets

    def sign(self, texts: pa.Array) -> tuple:
        """Compute each text's signature: fingerprint, shingle count, probe depth and labels."""
        sets = self.shingle_sets(texts)
        fingerprints = [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets
        ]
        sets = [hashes if len(hashes) else np.zeros(1, np.uint64) for hashes in sets]
        sizes = np.array([len(hashes) for hashes in sets])
        starts = sizes_to_offsets(sizes)[:-1]

        # Hash order is pseudorandom, so a prefix of each set is a probe with no extra hashing.
        probe_sizes = np.ceil(self.threshold * sizes).astype(np.int64)
        boundaries = np.column_stack(
            [starts, starts + np.minimum(probe_sizes, sizes - 1)]
        ).ravel()
        shingles = np.concatenate(sets).astype(np.uint32)
        multipliers = (
            mix(np.arange(1, self.trees * LABEL_DIGITS + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        minhashes = np.column_stack(
            [np.minimum.reduceat(shingles * m, boundaries) for m in multipliers]
        )
        labels = _minhash_to_labels(np.minimum(minhashes[::2], minhashes[1::2]))
        depths = _common_prefix_length(labels, _minhash_to_labels(minhashes[::2])).max(
            axis=1
        )
        return (
            fingerprints,
            sizes,
            np.where(probe_sizes < sizes, depths, -1),
            list(labels),
        )

    def compare(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a ``left`` by ``right`` mask of the pairs that meet the Jaccard threshold."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(hashes) for hashes in sets])
        intersections = _count_intersections(
            [sets[i] for i in left], [sets[i] for i in right]
        )
        return (
            intersections / (sizes[left, None] + sizes[right] - intersections)
            >= self.threshold
        )

    def halved(self) -> "Forest":
        """Return a copy that links within just under half the Jaccard distance (a true metric)."""
        return replace(
            self,
            threshold=min((1 + self.threshold) / 2 + linking.ROUNDING_TOLERANCE, 1),
        )


def jaccard_classes(
    docs: DataFrame,
    forest: Forest = Forest(),
    *,
    key: str = "doc_id",
    text: str = "text",
    block_rows: int = linking.BLOCK_ROWS,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least the
    threshold. Returns one row per ``key``. ``n_links`` is the number of other documents linked
    directly, ``class_id`` is the smallest key in the component, and ``kept`` is true for that key.

    Words are split on whitespace and compared case-insensitively. Texts are never truncated. A text
    shorter than the shingle size forms a single shingle, and null or empty texts are never linked.
    Duplicate keys are reduced to one text, chosen by hash. Null keys produce a single kept,
    unlinked row. Other columns are ignored, and empty input returns no rows.
    """
    texts_df = docs.select(
        col(key).cast("long").alias("id"), to_valid_utf8(text).alias("payload")
    )
    texts_df = texts_df.withColumn("version", xxhash64("payload"))
    signatures_df = with_fields(
        prepare_for_udf(texts_df),
        apply_text_kernel(forest.sign, _SIGNATURE_SCHEMA, "payload"),
    )
    signatures_df = save_pass(signatures_df.drop("payload"))
    exact_groups = linking.group_exact_duplicates(signatures_df)

    probe_counts_df = (
        signatures_df.filter("probe_depth >= 0").groupBy("probe_depth").count()
    )
    depth = forest.matched_depth(dict(probe_counts_df.collect()))
    # Include the id in the range partitioning key to spread a skewed node across many tasks.
    leaves_df = (
        linking.select_representatives(signatures_df, exact_groups)
        .select("id", "weight", posexplode("labels").alias("tree", "label"))
        .repartitionByRange("tree", "label", "id")
        .sortWithinPartitions("tree", "label")
    )
    candidates_df = leaves_df.mapInArrow(
        lambda batches: _find_shared_nodes(batches, depth),
        "id long, weight int, bucket long",
    )
    components_df = linking.link_classes(
        exact_groups,
        candidates_df,
        texts_df,
        forest.compare,
        forest.halved().compare,
        _BLOCK_SHINGLES,
        block_rows,
    )
    is_representative = expr("id <=> class_id").alias("kept")
    return components_df.select(
        col("id").alias(key), "class_id", "n_links", is_representative
    )


def drop_near_duplicates(
    docs: DataFrame,
    forest: Forest = Forest(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, retaining the keys that ``jaccard_classes`` marks as ``kept``.

    All columns are preserved. Duplicate keys are reduced to one row containing the text that was
    compared. Rows with a null key are always retained.
    """

    def filter_by_keys(keys_df: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_if_small(keys_df), docs[key] == keys_df[key], how)

    components_df = jaccard_classes(docs, forest, key=key, text=text)
    dropped_keys_df = save_pass(components_df.filter("NOT kept").select(key))
    duplicate_keys_df = save_pass(
        docs.groupBy(key).count().dropna().filter("count > 1").select(key)
    )
    if duplicate_keys_df.isEmpty():
        return filter_by_keys(dropped_keys_df, "left_anti")
    sort_keys = [~to_valid_utf8(text).rlike(r"(?U)\S"), xxhash64(to_valid_utf8(text))]
    duplicates_df = filter_by_keys(
        duplicate_keys_df.subtract(dropped_keys_df), "left_semi"
    )
    deduped_df = duplicates_df.groupBy(key).agg(
        min_by(struct("*"), struct(*sort_keys)).alias("row")
    )
    return filter_by_keys(dropped_keys_df.union(duplicate_keys_df), "left_anti").union(
        deduped_df.select("row.*")
    )


def _minhash_to_labels(minhashes: np.ndarray) -> np.ndarray:
    """Reduce each MinHash value to a one-byte digit and pack every eight into a 64-bit label."""
    digits = (minhashes * np.uint32(0x9E3779B1) >> 24).astype(np.uint8, order="C")
    return digits.view(">i8").astype(np.int64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of leading digits shared by each pair of labels."""
    diff_bits = left ^ right
    return sum((diff_bits >> 8 * digit) == 0 for digit in range(LABEL_DIGITS))


def _find_shared_nodes(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Bucket sorted leaves by their trie node at ``depth`` and drop singleton buckets."""
    for batch in batches:
        trees = batch["tree"].to_numpy()
        labels = batch["label"].to_numpy()
        same_bucket = (trees[1:] == trees[:-1]) & (
            _common_prefix_length(labels[1:], labels[:-1]) >= depth
        )
        prefixes = labels.view(np.uint64) >> 8 * (LABEL_DIGITS - depth)
        bucket_ids = (mix(prefixes) + trees.astype(np.uint64)).view(np.int64)
        # Always keep the first and last rows, since their buckets may continue in another batch.
        is_candidate = np.r_[True, same_bucket] | np.r_[same_bucket, True]
        bucketed = batch.select(["id", "weight"]).append_column(
            "bucket", pa.array(bucket_ids)
        )
        yield bucketed.filter(is_candidate)


def _count_intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of every set in ``left`` with every set in ``right``.

    Frequent shingles are counted by matrix multiplication, and the rest by enumerating pairs.
    """
    left_keys, left_starts, left_sizes, left_postings = _build_inverted_index(left)
    right_keys, right_starts, right_sizes, right_postings = _build_inverted_index(right)
    match_idx = np.searchsorted(right_keys, left_keys) % len(right_keys)
    right_starts = right_starts[match_idx]
    right_sizes = right_sizes[match_idx]
    pair_counts = left_sizes * right_sizes * (right_keys[match_idx] == left_keys)
    counts = np.zeros((len(left), len(right)), np.int64)
    is_frequent = pair_counts * _PAIR_COST > counts.size

    def build_indicator_matrix(shingle_ids, starts, sizes, postings, num_sets):
        matrix = np.zeros((len(shingle_ids), num_sets), np.float32)
        rows = np.repeat(np.arange(len(shingle_ids)), sizes[shingle_ids])
        matrix[
            rows, postings[concat_ranges(starts[shingle_ids], sizes[shingle_ids])]
        ] = 1
        return matrix

    for shingle_ids in _batch_by_cost(is_frequent * (len(left) + len(right))):
        left_matrix = build_indicator_matrix(
            shingle_ids, left_starts, left_sizes, left_postings, len(left)
        )
        right_matrix = build_indicator_matrix(
            shingle_ids, right_starts, right_sizes, right_postings, len(right)
        )
        counts += (left_matrix.T @ right_matrix).astype(np.int64)
    for shingle_ids in _batch_by_cost(pair_counts * ~is_frequent):
        repeated_ids = np.repeat(shingle_ids, left_sizes[shingle_ids])
        rows = left_postings[
            concat_ranges(left_starts[shingle_ids], left_sizes[shingle_ids])
        ]
        columns = right_postings[
            concat_ranges(right_starts[repeated_ids], right_sizes[repeated_ids])
        ]
        flat_indices = np.repeat(rows, right_sizes[repeated_ids]) * len(right) + columns
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)
    return counts


def _build_inverted_index(sets: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Return the distinct shingles, their posting list offsets and sizes, and the postings."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    starts = run_starts(shingles[order])
    set_ids = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(hashes) for hashes in sets]
    )
    return (
        shingles[order[starts]],
        starts,
        np.diff(starts, append=len(order)),
        set_ids[order],
    )


def _batch_by_cost(costs: np.ndarray) -> list[np.ndarray]:
    """Split the indices with non-zero cost into batches of bounded total cost."""
    indices = np.flatnonzero(costs)
    batch_ids = np.cumsum(costs[indices]) // _BATCH_CELLS
    return np.split(indices, run_starts(batch_ids))[1:]
