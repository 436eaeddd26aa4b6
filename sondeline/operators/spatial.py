"""Exact k-nearest-neighbour search over wells, without an all-pairs join in dense areas.

Each well probes the surrounding grid cells for candidates. Sparse cells are searched directly. A
dense cell is guaranteed to hold enough candidates, so the distance to its far corner bounds the
search radius. It is then subdivided, and only the subcells still within that radius are probed.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, floor, lit, sequence

from sondeline.functions.readings import is_finite, sql_double
from sondeline.operators.groups import top_k_per_group, merge_join
from sondeline.operators.view import compute_logged_ranges
from sondeline.workspace import materialize, save_pass

# A cell with more candidates than this is subdivided instead of searched.
CELL_CAPACITY = 64

# Subdivisions per axis when a cell is split. A power of two keeps cell boundaries aligned.
_CELL_SPLIT_FACTOR = 4

# Below this size in metres, positions differ by floating-point error only.
_MIN_CELL_SIZE = 1e-9

# The initial bound on a search radius considers cells down to 1/32,768 of the full radius.
_MAX_CELL_HALVINGS = 16

# Maps each target coordinate column to the matching query point column.
_AXES = {"x": "east_m", "y": "north_m"}


def find_nearest_wells(
    wells: DataFrame,
    candidates: DataFrame,
    count: int,
    radius: float,
    group_keys: Sequence[str] = (),
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Find each well's ``count`` nearest candidates within ``radius`` metres, excluding itself.

    Both inputs need ``well_id``, ``east_m`` and ``north_m``. Ties are broken by well ID. Neighbours
    must match on ``group_keys``, and a well may appear once per group.
    """
    location_keys = [*group_keys, "east_m", "north_m"]
    has_position = is_finite("east_m") & is_finite("north_m")
    located_wells = wells.filter(has_position).select("well_id", *location_keys)

    # Co-located wells share one query, which fetches an extra neighbour to allow for a self-match.
    k = count + 1
    targets = top_k_per_group(
        candidates.filter(has_position), location_keys, ["well_id"], k
    ).selectExpr(
        *group_keys, "well_id AS offset_well_id", "east_m AS x", "north_m AS y"
    )
    pairs = _find_candidate_pairs(
        located_wells.select(*location_keys).distinct(),
        targets,
        radius,
        group_keys,
        k,
        cell_capacity,
    )
    order_by = ["distance_m", "offset_well_id"]
    nearest = top_k_per_group(pairs, location_keys, order_by, k).select(
        *location_keys, *order_by
    )
    neighbours = merge_join(located_wells, nearest, location_keys, "inner").filter(
        "well_id <> offset_well_id"
    )
    return top_k_per_group(
        neighbours, ["well_id", *group_keys], order_by, count
    ).select("well_id", *group_keys, "rank_no", "offset_well_id", "distance_m")


def impute_well_positions(wells: DataFrame) -> tuple[DataFrame, float]:
    """Return the wells that belong to a field, and a radius large enough to span any field.

    Missing positions are imputed with the centre of the field and have ``is_placed`` set to false.
    """
    has_position = coalesce(is_finite("east_m") & is_finite("north_m"), lit(False))
    field_wells = wells.filter("field_name IS NOT NULL").withColumn(
        "is_placed", has_position
    )
    field_extents = materialize(
        field_wells.filter("is_placed").groupBy("field_name").agg(*_extents(_AXES))
    )
    max_diagonal = field_extents.selectExpr(
        f"max({_distance_sql('max_x - min_x', 'max_y - min_y')})"
    ).first()[0]
    position_exprs = (
        f"IF(is_placed, {coord}, nvl((min_{axis} + max_{axis}) / 2, 0)) AS {coord}"
        for axis, coord in _AXES.items()
    )
    imputed = merge_join(field_wells, field_extents, ["field_name"])
    imputed = imputed.selectExpr("well_id", "field_name", "is_placed", *position_exprs)
    return save_pass(imputed), 1.001 * (max_diagonal or 1.0)


def find_nearest_logged_wells(
    wells: DataFrame, samples: DataFrame, count: int = 3, radius: float = 5000.0
) -> DataFrame:
    """Find the nearest logged wells and their logged depth ranges for every registered well."""
    logged_wells = materialize(wells.join(compute_logged_ranges(samples), "well_id"))
    depth_ranges = logged_wells.selectExpr(
        "well_id AS offset_well_id", "top_depth", "base_depth"
    )
    return merge_join(
        find_nearest_wells(wells, logged_wells, count, radius),
        depth_ranges,
        ["offset_well_id"],
    )


def _extents(columns: Mapping[str, str]) -> list[Column]:
    """Build bounding box aggregates: the minimum and maximum of each axis's column."""
    aggs = ("min", "max")
    return [
        expr(f"{agg}({coord}) AS {agg}_{axis}")
        for axis, coord in columns.items()
        for agg in aggs
    ]


def _distance_sql(dx: str, dy: str) -> str:
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def _find_candidate_pairs(
    query_points: DataFrame,
    targets: DataFrame,
    radius: float,
    group_keys: Sequence[str],
    k: int,
    cell_capacity: int,
) -> DataFrame:
    """Return (query point, target) pairs that include each query point's ``k`` nearest targets."""
    cell_keys = [*group_keys, "cell_x", "cell_y"]
    cell_size = max(radius, _MIN_CELL_SIZE)
    extents = _extents({axis: axis for axis in _AXES})
    queries = query_points.withColumn("reach", lit(float(radius)))
    probes, pair_dfs = None, []
    while True:
        targets = targets.withColumns(
            {
                f"cell_{axis}": expr(f"floor({axis} / {sql_double(cell_size)})")
                for axis in _AXES
            }
        )
        cell_stats = targets.groupBy(*cell_keys).agg(
            F.count("*").alias("held"), *extents
        )
        dense_cells = materialize(
            cell_stats.filter(col("held") > max(cell_capacity, k))
        )
        max_extent = dense_cells.selectExpr(
            "max(greatest(max_x - min_x, max_y - min_y))"
        ).first()[0]
        is_last_pass = max_extent is None or cell_size <= _MIN_CELL_SIZE
        if probes is None:
            if not is_last_pass:
                queries = _tighten_search_radii(
                    queries, targets, dense_cells, cell_size, group_keys, k
                )
            probes = _explode_search_cells(queries, cell_size)
        sparse_targets = (
            targets
            if is_last_pass
            else merge_join(targets, dense_cells, cell_keys, "left_anti")
        )
        pair_dfs.append(
            merge_join(probes, sparse_targets, cell_keys, "inner")
            .withColumn("distance_m", expr(_distance_sql("east_m - x", "north_m - y")))
            .filter("distance_m <= reach")
        )
        if is_last_pass:
            return reduce(DataFrame.unionByName, pair_dfs)

        cell_size /= _CELL_SPLIT_FACTOR
        while cell_size > max(max_extent, _MIN_CELL_SIZE):
            cell_size /= _CELL_SPLIT_FACTOR
        remaining = _prune_distant_cells(
            merge_join(probes, dense_cells, cell_keys, "inner"), query_points.columns
        )
        probes = save_pass(
            _explode_search_cells(remaining, cell_size).select(probes.columns)
        )
        targets = save_pass(merge_join(targets, dense_cells, cell_keys, "left_semi"))


def _tighten_search_radii(
    queries: DataFrame,
    targets: DataFrame,
    crowded: DataFrame,
    cell_size: float,
    group_keys: Sequence[str],
    k: int,
) -> DataFrame:
    """Bound each search radius by the smallest enclosing quadtree cell with at least ``k`` targets.

    Groups without a dense cell are left unchanged, as they are cheaper to search directly.
    """

    def explode_grid_levels(points: DataFrame, x_col: str, y_col: str) -> DataFrame:
        cell_sizes = explode(
            lit([cell_size / 2**level for level in range(_MAX_CELL_HALVINGS)])
        )
        cell_exprs = [
            f"floor({x_col} / side) AS cell_x",
            f"floor({y_col} / side) AS cell_y",
        ]
        return points.withColumn("side", cell_sizes).selectExpr("*", *cell_exprs)

    unchanged = queries.limit(0)
    if group_keys:
        dense_groups = crowded.select(*group_keys).distinct()
        unchanged = merge_join(queries, dense_groups, group_keys, "left_anti")
        queries = merge_join(queries, dense_groups, group_keys, "left_semi")
        targets = merge_join(targets, dense_groups, group_keys, "left_semi")
    cell_keys = [*group_keys, "side", "cell_x", "cell_y"]
    cell_counts = (
        explode_grid_levels(targets.select(*group_keys, *_AXES), *_AXES)
        .groupBy(*cell_keys)
        .count()
    )
    eligible_cells = cell_counts.filter(f"count >= {k}")
    query_cells = merge_join(
        explode_grid_levels(queries, *_AXES.values()), eligible_cells, cell_keys
    )
    # Points in a cell are at most one diagonal apart, which is under 1.415 times the cell size.
    search_radius = expr(
        "min(least(reach, IF(count IS NULL, NULL, 1.415D * side))) AS reach"
    )
    return save_pass(
        query_cells.groupBy(*group_keys, *_AXES.values())
        .agg(search_radius)
        .unionByName(unchanged)
    )


def _explode_search_cells(queries: DataFrame, cell_size: float) -> DataFrame:
    """Emit one row per cell in each query's search range, clamped to its extents if present."""
    for axis, coord in _AXES.items():
        # The extra 0.1% absorbs floating-point error at cell boundaries.
        bounds = [f"{coord} - 1.001D * reach", f"{coord} + 1.001D * reach"]
        if f"min_{axis}" in queries.columns:
            bounds = [
                f"least(greatest({bound}, min_{axis}), max_{axis})" for bound in bounds
            ]
        cells = sequence(*(floor(expr(bound) / cell_size) for bound in bounds))
        queries = queries.withColumn(f"cell_{axis}", explode(cells))
    return queries


def _prune_distant_cells(probes: DataFrame, location_keys: Sequence[str]) -> DataFrame:
    """Drop probes of dense cells that are farther away than another dense cell's far corner."""
    axes = _AXES.items()
    min_dist = _distance_sql(
        *(
            f"greatest(min_{axis} - {coord}, {coord} - max_{axis}, 0)"
            for axis, coord in axes
        )
    )
    max_dist = _distance_sql(
        *(
            f"greatest({coord} - min_{axis}, max_{axis} - {coord})"
            for axis, coord in axes
        )
    )
    search_radii = probes.groupBy(*location_keys).agg(
        expr(f"min(least(reach, {max_dist})) AS reach")
    )
    return merge_join(probes.drop("reach"), search_radii, location_keys).filter(
        f"{min_dist} <= reach"
    )
