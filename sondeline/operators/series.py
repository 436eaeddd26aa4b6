"""Skew-safe window operations for logs that are too large for one task.

A window partitioned by well sends a whole well through one task, and one well can hold a large
share of all rows. This module splits each well into consecutive blocks and runs windows per block.
Two techniques keep the results exact across block boundaries:

* ``Series.scan`` reduces each block to one row of partial aggregates, runs the same window over
  those rows, and joins the results back to each block. It works over any distance.
* ``add_halo_rows`` replicates rows near a boundary into the adjacent block. It is cheaper, and
  sufficient when only rows within a known distance matter.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from sondeline.functions.clock import time_bucket
from sondeline.functions.readings import sql_double
from sondeline.operators.groups import top_k_per_group, lookup_join, get_top_k_limit
from sondeline.workspace import materialize

BLOCK_COLUMN = "_block"

# Depths are 32-bit floats, so below 4,096 m a block cannot hold more than 131,072 distinct ones.
BLOCK_METRES = 64
BLOCK_DURATION = timedelta(hours=4)

# Window specification for a SQL ``OVER (...)`` clause: one well and block, ordered by depth.
BLOCK_WINDOW_SPEC = f"PARTITION BY {BLOCK_COLUMN}, well_id ORDER BY depth"

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def depth_block(depth_expr: str = "depth") -> Column:
    """Return the index of the block that contains a depth."""
    return expr(f"floor(({depth_expr}) / {BLOCK_METRES})")


def repartition_by_depth_block(df: DataFrame) -> DataFrame:
    """Co-locate neighbouring depths, so that per-well aggregates benefit from map-side combining."""
    return df.repartition("well_id", depth_block())


def add_halo_rows(df: DataFrame, halo_metres: float) -> DataFrame:
    """Assign each row to its own block and replicate it to any other within ``halo_metres``.

    A window over ``BLOCK_WINDOW_SPEC`` then sees everything within ``halo_metres`` of a block's own
    rows. Use ``drop_halo_rows`` to remove the copies afterwards.
    """
    # The extra 1% absorbs floating-point error at block boundaries.
    margin = sql_double(halo_metres * 1.01)
    blocks = sequence(
        depth_block(f"depth - {margin}"), depth_block(f"depth + {margin}")
    )
    return df.withColumn(BLOCK_COLUMN, explode(blocks))


def drop_halo_rows(df: DataFrame) -> DataFrame:
    """Drop the copies added by ``add_halo_rows``."""
    return df.filter(col(BLOCK_COLUMN) == depth_block()).drop(BLOCK_COLUMN)


class ScanAggregate(NamedTuple):
    """SQL templates that compute a running aggregate block by block."""

    value: str
    inside: str
    digest: str
    across: str
    combine: str


def running_sum(value: str) -> ScanAggregate:
    """Sum ``value`` up to and including each row, defaulting to zero if all values are null."""
    return ScanAggregate(
        value,
        inside=f"sum({{value}}) OVER ({{window}} {_CUMULATIVE_FRAME})",
        digest="sum({value})",
        across=f"sum({{value}}) OVER ({{window}} {_PRECEDING_FRAME})",
        combine="coalesce({across}, 0) + coalesce({inside}, 0)",
    )


def series_sum(value: str) -> ScanAggregate:
    """Sum ``value`` over the row's whole series, defaulting to zero if all values are null."""
    total_sql = f"sum({{value}}) OVER ({{window}} {_UNBOUNDED_FRAME})"
    return ScanAggregate(
        value, total_sql, "sum({value})", total_sql, "coalesce({across}, {inside}, 0)"
    )


def max_before(value: str) -> ScanAggregate:
    """Take the maximum of ``value`` over the preceding rows."""
    max_sql = f"max({{value}}) OVER ({{window}} {_PRECEDING_FRAME})"
    return ScanAggregate(
        value, max_sql, "max({value})", max_sql, "greatest({inside}, {across})"
    )


def previous_non_null(value: str) -> ScanAggregate:
    """Take the last non-null ``value`` before each row."""
    previous_sql = f"last({{value}}, true) OVER ({{window}} {_PRECEDING_FRAME})"
    partial_sql = "max_by({value}, {place}) FILTER (WHERE {value} IS NOT NULL)"
    return ScanAggregate(
        value, previous_sql, partial_sql, previous_sql, "coalesce({inside}, {across})"
    )


def next_non_null(value: str) -> ScanAggregate:
    """Take the first non-null ``value`` after each row."""
    next_sql = "lead({value}) IGNORE NULLS OVER ({window})"
    partial_sql = "min_by({value}, {place}) FILTER (WHERE {value} IS NOT NULL)"
    return ScanAggregate(
        value, next_sql, partial_sql, next_sql, "coalesce({inside}, {across})"
    )


@dataclass(frozen=True)
class Series:
    """Rows that form one ordered series for each combination of non-null ``keys``."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def in_blocks(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        block_id: Column,
    ) -> Series:
        """Partition the series by ``block_id``, which must be non-decreasing along ``order_by``."""
        # A non-nullable block column avoids an inferred null filter on one side of the join in
        # ``scan``, which lets both sides reuse the same shuffle.
        blocked = df.withColumn(BLOCK_COLUMN, coalesce(block_id, lit(0)))
        return cls(blocked.repartition(BLOCK_COLUMN, *keys), keys, order_by)

    @classmethod
    def by_depth(
        cls,
        df: DataFrame,
        order_by: Sequence[str] = ("depth",),
        keys: Sequence[str] = ("well_id",),
    ) -> Series:
        """Order by increasing depth. ``order_by`` must start with a depth that has few duplicates."""
        return cls.in_blocks(df, keys, order_by, depth_block(order_by[0]))

    @classmethod
    def by_time(cls, df: DataFrame, time_col: str) -> Series:
        """Order each well by a timestamp, which must be unique within the well."""
        return cls.in_blocks(
            df, ["well_id"], [time_col], time_bucket(time_col, BLOCK_DURATION)
        )

    @classmethod
    def by_range(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Series:
        """Range-partition into blocks of similar size, for sort keys with no natural block width."""
        partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
            BLOCK_COLUMN, spark_partition_id()
        )
        return cls.in_blocks(
            materialize(partitioned), keys, order_by, col(BLOCK_COLUMN)
        )

    @classmethod
    def uncut(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Series:
        """Skip block partitioning, for use when every series is known to be short."""
        return cls(df.drop(BLOCK_COLUMN), keys, order_by)

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply ``transform`` to filter rows or add columns between two scans."""
        return replace(self, rows=transform(self.rows))

    def scan(self, **steps: ScanAggregate) -> Series:
        """Add one column for each aggregate in ``steps``, named after its keyword."""
        has_blocks = BLOCK_COLUMN in self.rows.columns
        partition_keys = [BLOCK_COLUMN, *self.keys] if has_blocks else list(self.keys)
        window = (
            f"PARTITION BY {', '.join(partition_keys)} ORDER BY {', '.join(self.order)}"
        )
        local_exprs = [
            f"{step.inside.format(value=f'({step.value})', window=window)} AS _inside_{name}"
            for name, step in steps.items()
        ]
        df = self.rows.selectExpr("*", *local_exprs)
        if has_blocks:
            # Rows are already partitioned and sorted for a merge join, so only block aggregates shuffle.
            df = df.join(self._carries(steps).hint("merge"), partition_keys)
        combined_exprs = [
            step.combine.format(
                inside=f"_inside_{name}",
                across=f"_across_{name}" if has_blocks else "NULL",
            )
            + f" AS {name}"
            for name, step in steps.items()
        ]
        return replace(self, rows=df.selectExpr(*self.rows.columns, *combined_exprs))

    def _carries(self, steps: dict[str, ScanAggregate]) -> DataFrame:
        """Return one row per block with the carry-in values from the other blocks of its series."""
        sort_key = (
            self.order[0]
            if len(self.order) == 1
            else f"struct({', '.join(self.order)})"
        )
        window = f"PARTITION BY {', '.join(self.keys)} ORDER BY {BLOCK_COLUMN}"
        partial_aggs = [
            expr(
                f"{step.digest.format(value=f'({step.value})', place=sort_key)} AS {name}"
            )
            for name, step in steps.items()
        ]
        carry_exprs = [
            f"{step.across.format(value=name, window=window)} AS _across_{name}"
            for name, step in steps.items()
        ]
        blocks = self.rows.groupBy(BLOCK_COLUMN, *self.keys).agg(*partial_aggs)
        return blocks.selectExpr(BLOCK_COLUMN, *self.keys, *carry_exprs)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a 1-based global row number without a single-task sort. ``order_by`` must have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    # Collect one row per partition. The generated IDs are consecutive within a partition.
    partition_stats = sorted(
        indexed.groupBy("_range").agg(F.min("_place"), count("*")).collect()
    )
    start_rows = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = {
        index: start - first_id
        for (index, first_id, _), start in zip(partition_stats, start_rows)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    row_number = expr(f"_place + array({offsets_sql})[_range]")
    return indexed.withColumn(output_col, row_number).drop("_range", "_place")


def with_group_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``rank_no``, the 1-based rank within each group, and ``group_rows``, the group's size.

    Also adds ``table_row``, the global row number across all groups.
    """
    numbered = with_global_row_number(df, [*keys, *order_by], "table_row")
    group_stats = numbered.groupBy(*keys).agg(
        F.min("table_row").alias("_first"), count("*").alias("group_rows")
    )
    group_rank = expr("table_row - _first + 1")
    return (
        lookup_join(numbered, group_stats, keys)
        .withColumn("rank_no", group_rank)
        .drop("_first")
    )


def distributed_top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Run ``groups.top_k_per_group``, falling back to a distributed sort for large ``k``."""
    if k <= get_top_k_limit(df):
        return top_k_per_group(df, keys, order_by, k)
    top_rows = with_group_rank(df, keys, order_by).filter(col("rank_no") <= k)
    return top_rows.selectExpr(*df.columns, "int(rank_no) AS rank_no")


def group_overlapping_intervals(
    intervals: Series, start_col: str, end_col: str
) -> DataFrame:
    """Add ``interval_no``, shared by intervals that transitively overlap or touch.

    The series must be ordered by ``start_col``.
    """
    new_group_flag = f"IF({start_col} <= reached, 0, 1)"
    return (
        intervals.scan(reached=max_before(end_col))
        .scan(interval_no=running_sum(new_group_flag))
        .rows
    )
