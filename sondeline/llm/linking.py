"""Cluster similar rows from candidate buckets without materializing a DataFrame of pairs.

Both similarity joins share these final stages:

1. Exact duplicates are collapsed into one representative, so each group costs as much as one row.
2. Each representative that shares a bucket picks the most central row in its buckets as its *pivot*
   (the ``home`` column). Each pivot group is split into *blocks* of bounded size.
3. In a group with several blocks, the members within half the distance threshold of the pivot form
   its *core*. By the triangle inequality they are all linked, so their links are counted without
   pairwise comparisons, and a tight cluster of near-duplicates takes linear time.
4. Every other pair of blocks that share a bucket forms a *tile*, which one task compares as a matrix.
   A row pair is in at most one tile however many buckets it shares, so link counts can be summed.
5. Cores and tiles emit one row per member: its local link count and the smallest reachable id.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from sondeline.llm.frames import broadcast_if_small
from sondeline.operators.groups import skew_safe_join
from sondeline.workspace import save_pass

BLOCK_ROWS = 512

# Similarity margin for inferred links, so that floating-point rounding cannot invalidate them.
ROUNDING_TOLERANCE = 1e-9

# Takes a tile's payloads and its left and right row indices; returns a boolean matrix of links.
Comparison = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


def group_exact_duplicates(fingerprints: DataFrame) -> DataFrame:
    """Return one row per ``id`` with its representative ``rep`` and duplicate group size ``copies``.

    ``fingerprints`` has an ``id``, a ``version`` that distinguishes rows with the same id, and a
    ``fingerprint`` that is equal for exact duplicates and null for rows that cannot be linked.
    """
    preferred_row = F.min(
        struct(isnull("fingerprint"), "version", "fingerprint")
    ).alias("row")
    fingerprint = "IF(id IS NULL, NULL, row.fingerprint) AS fingerprint"
    rows = (
        fingerprints.groupBy("id")
        .agg(preferred_row)
        .selectExpr("id", "row.version", fingerprint)
    )
    groups = (
        rows.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("rep"), count("*").alias("copies"))
    )
    return save_pass(skew_safe_join(rows, groups, ["fingerprint"]).drop("fingerprint"))


def select_representatives(rows: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    """Filter ``rows`` to the representative of each duplicate group."""
    return rows.join(
        duplicate_groups.filter("id = rep"), ["id", "version"], "left_semi"
    )


def link_classes(
    duplicate_groups: DataFrame,
    buckets: DataFrame,
    payloads: DataFrame,
    compare: Comparison,
    within_half: Comparison,
    block_weight: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per ``id`` in ``duplicate_groups``, with ``n_links`` and ``class_id``.

    ``buckets`` has a ``bucket``, ``id`` and ``weight`` for each bucket a representative is in, and
    ``payloads`` has an ``id``, ``version`` and ``payload`` per row. A block holds about
    ``block_rows`` rows or ``block_weight`` total weight, whichever limit is reached first. Any two
    payloads that are ``within_half`` of a third must be linked by ``compare``.
    """
    block_fraction = greatest(col("weight") / block_weight, lit(1 / block_rows))
    group_sizes = duplicate_groups.filter("id = rep").select("id", "version", "copies")
    members = save_pass(
        _find_candidate_members(save_pass(buckets), block_fraction).join(
            group_sizes, "id"
        )
    )
    members = _with_core_flags(save_pass(_with_pivots(members)), payloads, within_half)
    tile_keys = least("block", "partner").alias("low"), greatest(
        "block", "partner"
    ).alias("high")
    partial_links = save_pass(
        _with_payloads(save_pass(_plan_block_comparisons(members)), payloads)
        .withColumn("partner", explode("partners"))
        .select(*tile_keys, "block", "id", "copies", "payload")
        .groupBy("low", "high")
        .applyInArrow(
            lambda tile: _compare_tile(tile, compare),
            "id long, links long, reached long",
        )
        .unionByName(_summarize_core_links(members.filter("in_core")))
    )
    link_counts = partial_links.groupBy(col("id").alias("rep")).agg(
        F.sum("links").alias("links")
    )
    roots = connected_components(partial_links.select("id", "reached")).toDF(
        "rep", "root"
    )
    return skew_safe_join(
        duplicate_groups, link_counts.join(roots, "rep", "left"), ["rep"]
    ).select(
        "id",
        expr("coalesce(copies - 1, 0) + coalesce(links, 0)").alias("n_links"),
        coalesce("root", "rep", "id").alias("class_id"),
    )


def _find_candidate_members(buckets: DataFrame, block_fraction: Column) -> DataFrame:
    """Return ids that share a bucket, with those ``buckets`` and their total size as ``company``."""
    shared_buckets = (
        buckets.groupBy("bucket")
        .agg(count("*").alias("size"), expr("min(id) < max(id) AS is_shared"))
        .filter("is_shared")
    )
    return (
        skew_safe_join(buckets, shared_buckets, ["bucket"], "inner")
        .groupBy("id")
        .agg(
            F.sum("size").alias("company"),
            F.max(block_fraction).alias("share"),
            collect_set("bucket").alias("buckets"),
        )
    )


def _with_pivots(members: DataFrame) -> DataFrame:
    """Add the pivot id as ``home``: the row with the largest ``company`` in a member's buckets."""
    memberships = members.select("id", "company", explode("buckets").alias("bucket"))
    bucket_pivots = memberships.groupBy("bucket").agg(
        F.max(struct("company", "id")).alias("centre")
    )
    candidates = skew_safe_join(
        memberships.drop("company"), bucket_pivots, ["bucket"], "inner"
    )
    return members.join(
        candidates.groupBy("id").agg(F.max("centre")["id"].alias("home")), "id"
    )


def _with_block_assignments(members: DataFrame, keys: list[str]) -> DataFrame:
    """Add each group's block count as ``parts`` and each member's block index as ``part``."""
    load = F.sum(col("share").cast("decimal(20, 9)"))
    block_counts = members.groupBy(*keys).agg(ceil(load).cast("long").alias("parts"))
    block_index = pmod(xxhash64("id"), "parts")
    return skew_safe_join(members, block_counts, keys, "inner").withColumn(
        "part", block_index
    )


def _with_payloads(rows: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join ``payload`` onto materialized rows. For small inputs, only matching payloads are shuffled."""
    matching_payloads = payloads.join(
        broadcast_if_small(rows.select("id")), "id", "left_semi"
    )
    return matching_payloads.join(rows, ["id", "version"])


def _with_core_flags(
    members: DataFrame, payloads: DataFrame, within_half: Comparison
) -> DataFrame:
    """Add ``in_core`` by comparing each block of a multi-block group with a copy of its pivot."""

    def find_core_members(block: pa.Table) -> pa.Table:
        is_pivot = block["is_centre"].to_numpy()
        pivot_idx = np.flatnonzero(is_pivot)[:1]
        member_idx = np.flatnonzero(~is_pivot)
        if len(member_idx):
            member_idx = member_idx[
                within_half(block["payload"].combine_chunks(), pivot_idx, member_idx)[0]
            ]
        return pa.table({"id": np.unique(block["id"].to_numpy()[member_idx])})

    large_groups = _with_block_assignments(members, ["home"]).filter("parts > 1")
    large_groups = save_pass(
        large_groups.selectExpr("id", "version", "home", "part", "false AS is_centre")
    )
    if large_groups.isEmpty():
        return members.withColumn("in_core", lit(False))
    pivots = large_groups.selectExpr(
        "home AS id", "home", "part", "true AS is_centre"
    ).distinct()
    pivots = save_pass(pivots.join(members.select("id", "version"), "id"))
    cores = save_pass(
        _with_payloads(large_groups.unionByName(pivots), payloads)
        .groupBy("home", "part")
        .applyInArrow(find_core_members, "id long")
        .withColumn("in_core", lit(True))
    )
    return members.join(cores, "id", "left").fillna(False, ["in_core"])


def _summarize_core_links(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("home").agg(
        F.sum("copies").alias("total"), F.min("id").alias("reached")
    )
    return skew_safe_join(cores, totals, ["home"]).selectExpr(
        "id", "total - copies AS links", "reached"
    )


def _plan_block_comparisons(members: DataFrame) -> DataFrame:
    """Return the members to compare, with their ``block`` and its candidate blocks as ``partners``.

    A core takes one entry in a bucket's list and is expanded into blocks only for rows outside it.
    """
    memberships = _with_block_assignments(members, ["home", "in_core"]).selectExpr(
        "id",
        "xxhash64(home, in_core, part) AS block",
        "IF(in_core, struct(home, parts), NULL) AS core",
        "explode(buckets) AS bucket",
    )
    bucket_contents = memberships.groupBy("bucket").agg(
        expr("collect_set(block) FILTER (WHERE core IS NULL) AS blocks"),
        collect_set("core").alias("cores"),
    )
    partner_aggs = (
        array_distinct(flatten(collect_set(c))).alias(c) for c in ("blocks", "cores")
    )
    other_core_blocks = """flatten(transform(
        filter(cores, other -> NOT other <=> core),
        other -> transform(sequence(0L, other.parts - 1), part -> xxhash64(other.home, true, part))
    ))"""
    return (
        skew_safe_join(memberships, bucket_contents, ["bucket"], "inner")
        .groupBy("id", "block", "core")
        .agg(*partner_aggs)
        .selectExpr("id", "block", f"concat(blocks, {other_core_blocks}) AS partners")
        .filter("size(partners) > 0")
        .join(members.select("id", "version", "copies"), "id")
    )


def _compare_tile(tile: pa.Table, compare: Comparison) -> pa.Table:
    ids, first_idx = np.unique(tile["id"].to_numpy(), return_index=True)
    tile = tile.take(first_idx)
    block = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    linked = left[:, None] != right
    # A row outside a core is sent to all of the core's blocks, so some tiles have no pairs to compare.
    if linked.any():
        linked &= compare(tile["payload"].combine_chunks(), left, right)

    link_counts = np.zeros(len(ids), np.int64)
    link_counts[left], link_counts[right] = (
        linked @ copies[right],
        copies[left] @ linked,
    )
    rows, columns = np.nonzero(linked)
    root_ids = ids[_local_connected_components(len(ids), left[rows], right[columns])]
    return pa.table({"id": ids, "links": link_counts, "reached": root_ids}).filter(
        link_counts > 0
    )


def _local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its component as ``parent``.

    In each iteration, every node takes its smallest neighbour as parent and then jumps to its
    grandparent, while its other edges are reattached to the parents. This halves the path lengths.
    """

    def orient_edge(src: str | Column, dst: str | Column) -> list[Column]:
        return [greatest(src, dst).alias("node"), least(src, dst).alias("parent")]

    edges = edges.select(orient_edge(*edges.columns)).filter("node > parent")
    while True:
        parents = edges.groupBy("node").agg(F.min("parent").alias("best"))
        joined = skew_safe_join(
            skew_safe_join(edges, parents, ["node"]),
            parents.toDF("parent", "above"),
            ["parent"],
        )
        new_src = expr("if(parent = best, node, best)")
        changed = expr("parent != best OR above IS NOT NULL").alias("moved")
        next_edges = save_pass(
            joined.select(*orient_edge(new_src, coalesce("above", "parent")), changed)
            .filter("node > parent")
            .groupBy("node", "parent")
            .agg(F.max("moved").alias("moved"))
        )
        edges = next_edges.drop("moved")
        if next_edges.filter("moved").count() == 0:
            return edges
