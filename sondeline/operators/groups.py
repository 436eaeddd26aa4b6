"""Grouping, join and reshaping operators that stay parallel under key skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, expr, lit, row_number, xxhash64

from sondeline.schema import UNKNOWN
from sondeline.workspace import materialize

# Maximum number of rows per group that an operator processes in a single task.
MAX_GROUP_ROWS = 25_000

# Maximum row count for broadcasting a lookup table. Lookup rows are at most about 1 KB each.
BROADCAST_ROWS = 100_000

_MAX_COLLECTED_GROUPS = 1000


def get_top_k_limit(rows: DataFrame) -> int:
    """Return the largest per-group limit that Spark will apply before a shuffle."""
    return int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], count: int = 1
) -> DataFrame:
    """Return each group's first ``count`` rows by ``order``, numbered in ``rank_no``.

    Spark applies the limit in every task before the shuffle, so no task receives a whole large
    group. This holds only up to ``get_top_k_limit``; ``series.distributed_top_k_per_group``
    supports any count.
    """
    rank_no = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_no", rank_no).filter(col("rank_no") <= count)


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order``.

    Each task shuffles only one row per group.
    """
    return top_k_per_group(rows, keys, [desc(name) for name in order]).drop("rank_no")


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table on ``keys`` using null-safe equality.

    Adaptive query execution splits skewed partitions, but only if no adjacent operator shares the
    join's shuffle. Null-safe join keys give the join its own shuffle.
    """
    renamed = lookup.withColumnsRenamed({key: f"_their_{key}" for key in keys})
    join_condition = expr(" AND ".join(f"{key} <=> _their_{key}" for key in keys))
    return rows.join(renamed, join_condition, how).drop(
        *(f"_their_{key}" for key in keys)
    )


def merge_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``skew_safe_join`` as a sort-merge join, for two tables that both grow with the data.

    Neither side is broadcast. Spark estimates table size from file size, so a highly compressed or
    exploded table looks small but can take hundreds of times more memory when broadcast.
    """
    return skew_safe_join(rows, right.hint("merge"), keys, how)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``skew_safe_join`` against a computed lookup table that is much smaller than ``rows``.

    Spark cannot estimate the lookup's size and would shuffle ``rows`` before it is known. The
    lookup is therefore materialized and counted eagerly, and broadcast only if small enough.
    """
    lookup = materialize(lookup)
    return skew_safe_join(
        rows,
        broadcast(lookup) if lookup.count() <= BROADCAST_ROWS else lookup,
        keys,
        how,
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level ``aggregates`` to each row without materializing the input.

    Groups are counted from the key columns alone. If there are few enough, the aggregates are
    broadcast within the same query, so both sides of the join reuse one shuffle.
    """
    aggregated = rows.groupBy(*keys).agg(*aggregates)
    can_broadcast = rows.select(*keys).distinct().count() <= BROADCAST_ROWS
    return skew_safe_join(
        rows, broadcast(aggregated) if can_broadcast else aggregated, keys
    )


def with_well_attributes(
    rows: DataFrame, wells: DataFrame, *attributes: str
) -> DataFrame:
    """Add ``attributes`` from ``wells``, using ``unknown`` for null values and unmatched wells."""
    joined = skew_safe_join(rows, wells.select("well_id", *attributes), ["well_id"])
    return joined.fillna(UNKNOWN, subset=list(attributes))


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], limit: int = MAX_GROUP_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups of at most ``limit`` rows and larger groups (``None`` if none)."""
    # Hash collisions are harmless: a small group is just treated as large.
    hashed = rows.withColumn("_group", xxhash64(*keys))
    large_groups = (
        hashed.groupBy("_group").count().filter(col("count") > limit).select("_group")
    )
    hash_literals = [
        f"{key_hash}L"
        for (key_hash,) in large_groups.limit(_MAX_COLLECTED_GROUPS + 1).collect()
    ]
    if not hash_literals:
        return rows, None
    if len(hash_literals) <= _MAX_COLLECTED_GROUPS:
        # Unlike a join, a filter is pushed down to the scan.
        is_large = expr(f"xxhash64({', '.join(keys)}) IN ({', '.join(hash_literals)})")
        return rows.filter(~is_large), rows.filter(is_large)
    flagged = lookup_join(
        hashed, large_groups.withColumn("_large", lit(True)), ["_group"]
    )
    return tuple(
        flagged.filter(condition).select(rows.columns)
        for condition in ("_large IS NULL", "_large")
    )


def unpivot_curves(
    rows: DataFrame,
    keep: Sequence[str],
    curves: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Unpivot each row into one row per ``curve``.

    ``columns`` maps output column names to SQL templates, where ``{c}`` is the curve name and
    ``{i}`` is its index.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    structs = ", ".join(
        f"struct('{c}' AS curve, {fields.format(c=c, i=i)})"
        for i, c in enumerate(curves)
    )
    return rows.selectExpr(*keep, f"inline(array({structs}))")


def aggregate_per_curve(
    rows: DataFrame,
    keys: Sequence[str],
    curves: Sequence[str],
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Compute SQL ``aggregates`` per group and ``curve``, with ``{c}`` as the curve placeholder.

    All curves are aggregated in wide format first, so only the aggregated rows are unpivoted.
    """
    agg_exprs = [
        expr(f"{aggregate.format(c=curve)} AS {name}_{curve}")
        for curve in curves
        for name, aggregate in aggregates.items()
    ]
    aggregated = rows.groupBy(*keys).agg(*agg_exprs)
    return unpivot_curves(
        aggregated, keys, curves, {name: f"{name}_{{c}}" for name in aggregates}
    )
