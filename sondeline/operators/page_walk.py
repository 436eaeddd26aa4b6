"""Compute every page a viewer receives when paginating whole logs with a depth-only cursor.

A page that ends among rows of equal depth skips the remaining rows at that depth, so each page
depends on the previous one. To paginate a long well in parallel, it is split into segments. The
rows a segment returns depend only on its starting offset within the current page, which has just
``page_size`` possible values. Each segment builds a lookup table of row counts for all of them,
the tables are chained per well to find the actual offsets, and then each segment is paginated
independently.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, posexplode, size

from sondeline.functions.readings import is_comparable
from sondeline.operators.groups import BROADCAST_ROWS, skew_safe_join, lookup_join
from sondeline.operators.paging import PAGE_SIZE
from sondeline.operators.series import Series, max_before, with_group_rank, running_sum
from sondeline.workspace import materialize, save_pass

# Number of distinct depths per segment.
DEPTHS_PER_SEGMENT = 8192

_PAGE_FRAGMENT_COLUMNS = {
    "page_no": "bigint",
    "page_rows": "bigint",
    "first_depth": "double",
    "cursor_depth": "double",
    "skipped_rows": "bigint",
}


def page_walk(
    samples: DataFrame,
    page_size: int = PAGE_SIZE,
    depths_per_segment: int = DEPTHS_PER_SEGMENT,
    keys: Sequence[str] = ("well_id",),
) -> DataFrame:
    """Return one row per log and page, with its skipped row count. ``keys`` identify a log."""
    depth_counts = samples.where(is_comparable("depth")).groupBy(*keys, "depth").count()
    key_schema = ", ".join(map(" ".join, samples.select(*keys).dtypes))
    segments = materialize(
        Series.by_depth(depth_counts, keys=keys)
        .scan(place=running_sum("least(count, 1)"))
        .rows.groupBy(
            *keys, expr(f"(place - 1) div {depths_per_segment}").alias("stretch")
        )
        .agg(expr("sort_array(collect_list(struct(depth, count))) AS runs"))
        .selectExpr(*keys, "stretch", "runs.depth AS depths", "runs.count AS counts")
    )
    # Only a full segment can be followed by another, so short wells need no lookup table.
    row_count_tables = segments.where(size("counts") == depths_per_segment).mapInPandas(
        partial(_build_row_count_tables, page_size),
        f"{key_schema}, stretch bigint, gains array<bigint>",
    )
    offsets_sql = f"""
        aggregate(
            sort_array(collect_list(struct(stretch, gains))).gains,
            array(0L),
            (shown, gains) -> shown || array(
                element_at(shown, -1) + gains[int(element_at(shown, -1) % {page_size})]
            )
        ) AS starts
    """
    segment_offsets = (
        row_count_tables.groupBy(*keys)
        .agg(expr(offsets_sql))
        .select(*keys, posexplode("starts").alias("stretch", "shown"))
    )
    fragment_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _PAGE_FRAGMENT_COLUMNS.items()
    )
    return (
        segments.join(segment_offsets, [*keys, "stretch"], "left")
        .fillna({"shown": 0})
        .mapInPandas(
            partial(_paginate_segments, keys, page_size),
            f"{key_schema}, {fragment_schema}",
        )
        .groupBy(*keys, "page_no")
        .agg(
            F.sum("page_rows").alias("page_rows"),
            F.min("first_depth").alias("first_depth"),
            F.max("cursor_depth").alias("cursor_depth"),
            F.sum("skipped_rows").alias("skipped_rows"),
        )
    )


def paginate_by_day(
    daily_samples: DataFrame, cursors: DataFrame, page_size: int = PAGE_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Paginate each well day by day from its ``cursor_depth``, returning the pages and their rows.

    Each day is read to the end, which leaves the cursor at the maximum depth so far. The start
    depth of each ``ingest_date`` is therefore known in advance, and all days run in parallel.
    """
    keys = ["well_id", "ingest_date"]
    rows = daily_samples.where(is_comparable("depth"))
    max_depths = rows.groupBy(*keys).agg(F.max("depth").alias("deepest"))
    max_depths = Series.uncut(
        skew_safe_join(max_depths, cursors, ["well_id"]), ["well_id"], ["ingest_date"]
    )
    start_depths = max_depths.scan(earlier=max_before("deepest")).rows
    start_depths = start_depths.selectExpr(
        *keys, "greatest(earlier, cursor_depth) AS start"
    )
    unread_rows = _filter_after_start_depths(rows, materialize(start_depths), keys)
    pages = materialize(page_walk(unread_rows, page_size, keys=keys))

    page_ends = pages.selectExpr(*keys, "cursor_depth AS depth", "skipped_rows")
    skip_counts = page_ends.where("skipped_rows > 0")
    if skip_counts.isEmpty():
        return pages, unread_rows
    joined = lookup_join(unread_rows, skip_counts, [*keys, "depth"])
    ranked_ties = with_group_rank(
        joined.where("skipped_rows > 0"), [*keys, "depth"], [desc("seq")]
    )
    parts = joined.where("skipped_rows IS NULL"), ranked_ties.where(
        "rank_no > skipped_rows"
    )
    return pages, DataFrame.union(*(part.select(unread_rows.columns) for part in parts))


def _filter_after_start_depths(
    rows: DataFrame, start_depths: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Save and return the rows deeper than the ``start`` depth for their well and day.

    Days are batched so that each batch's start depths are small enough to broadcast, which avoids
    shuffling a long history.
    """
    day_batches, batch_size = [[]], 0
    for day, well_count in (
        start_depths.groupBy("ingest_date").count().orderBy("ingest_date").collect()
    ):
        if batch_size and batch_size + well_count > BROADCAST_ROWS:
            day_batches.append([])
            batch_size = 0
        day_batches[-1].append(day)
        batch_size += well_count

    def filter_batch(days: list) -> DataFrame:
        ingest_date = col("ingest_date")
        in_batch = ingest_date.isin(days) | (ingest_date.isNull() & lit(None in days))
        joined = lookup_join(rows.where(in_batch), start_depths.where(in_batch), keys)
        return save_pass(joined.where("start IS NULL OR depth > start").drop("start"))

    return reduce(DataFrame.union, map(filter_batch, day_batches))


def _count_returned_rows(counts: np.ndarray, page_size: int) -> np.ndarray:
    """Count the rows a segment returns for each possible starting offset within a page."""
    cumulative_counts = np.cumsum(counts)
    page_start = -np.arange(page_size)
    returned_counts = np.full(page_size, cumulative_counts[-1])
    while (is_full_page := page_start + page_size <= cumulative_counts[-1]).any():
        page_end = page_start[is_full_page] + page_size
        page_start[is_full_page] = cumulative_counts[
            np.searchsorted(cumulative_counts, page_end)
        ]
        returned_counts[is_full_page] -= page_start[is_full_page] - page_end
    return returned_counts


def _build_row_count_tables(
    page_size: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for segments in batches:
        returned_counts = [
            _count_returned_rows(counts, page_size) for counts in segments["counts"]
        ]
        yield segments.drop(columns=["depths", "counts"]).assign(gains=returned_counts)


def _pieces(
    depths: np.ndarray, counts: np.ndarray, offset: int, page_size: int
) -> Iterator[tuple]:
    """Yield one segment's page fragments. ``offset`` is the number of rows returned before it."""
    cumulative_counts = np.cumsum(counts)
    first = 0
    while first < len(depths):
        rows_before = cumulative_counts[first] - counts[first]
        capacity = page_size - offset % page_size
        last = min(
            np.searchsorted(cumulative_counts, rows_before + capacity), len(depths) - 1
        )
        scanned = cumulative_counts[last] - rows_before
        returned = min(capacity, scanned)
        yield offset // page_size + 1, returned, depths[first], depths[
            last
        ], scanned - returned
        offset += returned
        first = last + 1


def _paginate_segments(
    keys: Sequence[str], page_size: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for segments in batches:
        fragments = [
            (*(getattr(segment, key) for key in keys), *fragment)
            for segment in segments.itertuples()
            for fragment in _pieces(
                segment.depths, segment.counts, segment.shown, page_size
            )
        ]
        yield pd.DataFrame(fragments, columns=[*keys, *_PAGE_FRAGMENT_COLUMNS])
