"""Depth-based joins of clean logs to formation tops and core measurements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, lit, lower, trim

from sondeline.functions.readings import is_present, sql_double
from sondeline.operators.groups import skew_safe_join, keep_last, merge_join
from sondeline.operators.series import (
    BLOCK_COLUMN,
    BLOCK_WINDOW_SPEC,
    Series,
    depth_block,
    previous_non_null,
    add_halo_rows,
)
from sondeline.operators.spatial import find_nearest_wells, impute_well_positions
from sondeline.workspace import save_pass

# A plug further than this many metres from any log row is left unmatched.
MAX_PLUG_DISTANCE = 0.5


def get_latest_tops(picks: DataFrame) -> DataFrame:
    """Return the latest valid pick per well and formation, with names trimmed and lower-cased."""
    valid_picks = picks.filter(is_present("top_depth"))
    normalized = valid_picks.withColumn("formation", lower(trim("formation")))
    return keep_last(normalized, ["well_id", "formation"], ["picked_at", "pick_id"])


def with_formation(log: DataFrame, picks: DataFrame) -> DataFrame:
    """Add each row's ``formation`` and ``top_depth``, keeping only rows at or below a top.

    This is an as-of join, implemented as a union and an ordered scan to avoid a range join. If two
    tops share a depth, the one with the higher ``pick_id`` is used.
    """
    tops = get_latest_tops(picks).selectExpr(
        "well_id",
        "top_depth AS depth",
        "0 AS turn",
        "pick_id",
        "struct(formation, top_depth) AS top",
    )
    combined = log.withColumn("turn", lit(1)).unionByName(
        tops, allowMissingColumns=True
    )
    return (
        Series.by_depth(combined, ["depth", "turn", "pick_id"])
        .scan(top_above=previous_non_null("top"))
        .rows.filter("turn = 1 AND top_above IS NOT NULL")
        .selectExpr(*log.columns, "top_above.*")
    )


def summarize_formations(log: DataFrame, picks: DataFrame) -> DataFrame:
    """Compute mean gamma ray, porosity and water saturation per well and formation."""
    return (
        with_formation(log, picks)
        .groupBy("well_id", "formation", "top_depth")
        .agg(
            count("*").alias("points"),
            *(avg(name).alias(f"mean_{name}") for name in ("dgrc", "phi", "sw")),
        )
    )


def predict_tops(
    wells: DataFrame, picks: DataFrame, num_neighbours: int = 3
) -> DataFrame:
    """For each well without picks, predict the top depth of every formation picked in its field.

    Tops from the ``num_neighbours`` nearest wells with that formation are weighted by inverse
    squared distance. There is no maximum distance, and distances under a metre are clamped to one.
    A well without a position is assigned the centre of its field and has a null ``nearest_m``.
    """
    positions, radius = impute_well_positions(wells)
    group_keys = ["field_name", "formation"]
    tops = save_pass(
        merge_join(get_latest_tops(picks), positions, ["well_id"], "inner")
    )
    unpicked_wells = positions.join(tops.hint("merge"), "well_id", "left_anti")
    targets = save_pass(
        merge_join(
            unpicked_wells, tops.select(*group_keys).distinct(), ["field_name"], "inner"
        )
    )
    offset_tops = tops.selectExpr("well_id AS offset_well_id", "formation", "top_depth")
    neighbours = find_nearest_wells(targets, tops, num_neighbours, radius, group_keys)
    return (
        merge_join(neighbours, offset_tops, ["offset_well_id", "formation"])
        .join(positions.select("well_id", "is_placed").hint("merge"), "well_id")
        .withColumn("weight", expr("pow(greatest(distance_m, 1), -2)"))
        .groupBy("well_id", "formation")
        .agg(
            expr("sum(weight * top_depth) / sum(weight)").alias("expected_depth"),
            count("*").alias("offset_wells"),
            expr("min(distance_m) FILTER (WHERE is_placed)").alias("nearest_m"),
            expr("max(top_depth) - min(top_depth)").alias("disagreement"),
        )
    )


def with_nearest_row(
    plugs: DataFrame,
    log: DataFrame,
    columns: Sequence[str],
    max_distance: float = MAX_PLUG_DISTANCE,
) -> DataFrame:
    """Add ``log_depth`` and ``columns`` from the well's log row nearest to ``plug_depth``.

    Ties go to the shallower row. The added columns are null if no row is within ``max_distance``.
    """
    row_sql = f"struct(depth AS log_depth, {', '.join(columns)}) AS row"
    log_rows = add_halo_rows(log.selectExpr("well_id", "depth", row_sql), max_distance)
    plug_depths = (
        plugs.filter(is_present("plug_depth"))
        .selectExpr("well_id", "plug_depth AS depth")
        .distinct()
        .withColumn(BLOCK_COLUMN, depth_block())
    )
    # Only a small part of a well is cored, so prune blocks without plugs before sorting.
    cored_rows = log_rows.join(plug_depths, [BLOCK_COLUMN, "well_id"], "left_semi")
    below_is_nearer = (
        "above IS NULL OR below.log_depth - depth < depth - above.log_depth"
    )
    matches = (
        cored_rows.unionByName(plug_depths, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"lag(row) IGNORE NULLS OVER ({BLOCK_WINDOW_SPEC}) AS above",
            f"lead(row) IGNORE NULLS OVER ({BLOCK_WINDOW_SPEC}) AS below",
        )
        .filter("row IS NULL")
        .selectExpr(
            "well_id",
            "depth AS plug_depth",
            f"IF({below_is_nearer}, below, above) AS row",
        )
        .filter(f"abs(row.log_depth - plug_depth) <= {sql_double(max_distance)}")
        .select("well_id", "plug_depth", "row.*")
    )
    return skew_safe_join(plugs, matches, ["well_id", "plug_depth"])


def match_core_to_log(plugs: DataFrame, log: DataFrame) -> DataFrame:
    """Match each core plug to its nearest log row and compute log minus core porosity."""
    return with_nearest_row(plugs, log, ["alcdlc", "tnps", "phi"]).selectExpr(
        "plug_id",
        "well_id",
        "log_depth",
        "alcdlc",
        "tnps",
        "phi",
        "IF(core_porosity BETWEEN 0 AND 1, phi - core_porosity, NULL) AS phi_error",
    )
