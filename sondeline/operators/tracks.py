"""Build the data for the viewer's curve tracks. ``view`` is a clean log within the depth window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    first,
    floor,
    least,
    lit,
)

from sondeline.functions.readings import non_null_bitmask
from sondeline.operators.groups import (
    aggregate_per_curve,
    unpivot_curves,
    with_group_aggregates,
)
from sondeline.operators.series import (
    Series,
    next_non_null,
    previous_non_null,
    running_sum,
)
from sondeline.schema import CURVES, PLOTTED_CURVES, VIEW_WINDOW, DepthWindow
from sondeline.workspace import materialize

# The height of the viewer's chart.
CHART_PIXELS = 950


def with_default_labels(df: DataFrame) -> DataFrame:
    """Fill a null ``descr`` with the curve's name and a null ``unit`` with ``Units``."""
    return df.withColumns(
        {
            "descr": expr("coalesce(descr, upper(curve))"),
            "unit": expr("nvl(unit, 'Units')"),
        }
    )


def resolve_curve_styles(catalog: DataFrame, axes: DataFrame) -> DataFrame:
    """Return each catalogued curve's display style with defaults applied (at most 13 rows).

    A curve's overlay axis overrides its track's axis. A track takes its title from its first curve.
    """
    track_window = Window.partitionBy("track_no").orderBy("track_slot", "curve")
    return (
        with_default_labels(catalog)
        .fillna({"track_no": 1, "line_style": "solid"})
        .withColumn("track_title", first("descr").over(track_window))
        .filter(col("curve").isin(*CURVES))
        .join(axes, "track_no", "left")
        .withColumn("is_overlay", col("overlay_scale").isNotNull())
        .selectExpr(
            "curve",
            "track_no",
            "track_title",
            "descr",
            "unit",
            "line_style",
            "is_overlay",
            *(
                f"IF(is_overlay, overlay_{p}, axis_{p}) AS axis_{p}"
                for p in ("scale", "lo", "hi")
            ),
        )
    )


def count_curve_points(view: DataFrame) -> DataFrame:
    """Count the non-null readings per well and curve as ``points``, omitting empty curves."""
    return aggregate_per_curve(
        view, ["well_id"], CURVES, {"points": "count({c})"}
    ).filter("points > 0")


def build_track_layout(
    view: DataFrame, catalog: DataFrame, axes: DataFrame
) -> DataFrame:
    """Return the track, labels, axis and line style of every catalogued curve that a well has."""
    styles = resolve_curve_styles(catalog, axes)
    layout = count_curve_points(view).join(broadcast(styles), "curve")
    return layout.select("well_id", "curve", "points", *styles.columns[1:])


def build_curve_tracks(view: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the depth series to plot. Null readings are kept so that they show as line breaks."""
    # The catalog has one row per curve, which bounds the broadcast at 13 rows.
    tracks = catalog.filter(col("curve").isin(*CURVES)).selectExpr(
        "curve", "coalesce(track_no, 1) AS track_no", "upper(curve) AS trace_name"
    )
    with_bitmask = with_group_aggregates(
        view, ["well_id"], bit_or(non_null_bitmask(CURVES)).alias("held")
    )
    column_templates = {"reading": "{c}", "is_drawn": "getbit(held, {i}) = 1"}
    return (
        unpivot_curves(with_bitmask, ["well_id", "depth"], CURVES, column_templates)
        .filter("is_drawn")
        .join(broadcast(tracks), "curve")
        .select("well_id", "curve", "depth", "track_no", "trace_name", "reading")
    )


def find_curve_segments(view: DataFrame) -> DataFrame:
    """Find each plotted curve's contiguous segments. Nulls end a segment, but depth jumps do not.

    Each row is reduced to a non-null bitmask, and only segment boundary rows are processed further.
    """
    boundary_rows = (
        Series.by_depth(
            view.select(
                "well_id", "depth", non_null_bitmask(PLOTTED_CURVES).alias("held")
            )
        )
        .scan(
            place=running_sum("1"),
            above=previous_non_null("held"),
            below=next_non_null("held"),
        )
        .rows.selectExpr(
            "*", "held & ~nvl(above, 0) AS opens", "held & ~nvl(below, 0) AS closes"
        )
        .filter("opens | closes <> 0")
    )
    column_templates = {
        "is_top": "getbit(opens, {i})",
        "is_base": "getbit(closes, {i})",
    }
    boundaries = unpivot_curves(
        boundary_rows, ["well_id", "depth", "place"], PLOTTED_CURVES, column_templates
    )
    return (
        Series.by_depth(
            materialize(boundaries.filter("is_top + is_base > 0")),
            keys=["well_id", "curve"],
        )
        .scan(segment_no=running_sum("is_top"))
        .rows.groupBy("well_id", "curve", "segment_no")
        .agg(
            F.min("depth").alias("top_depth"),
            F.max("depth").alias("base_depth"),
            expr("max(place) - min(place) + 1").alias("points"),
        )
    )


def decimate(
    view: DataFrame, window: DepthWindow = VIEW_WINDOW, pixels: int = CHART_PIXELS
) -> DataFrame:
    """Downsample each plotted curve to its min and max per pixel row, and flag gaps."""
    scaled_depth = (col("depth") - window.top) * pixels / (window.base - window.top)
    pixel_no = least(lit(pixels - 1), floor(scaled_depth)).cast("int")
    # Negate the depth so that ties for the maximum resolve to the shallowest sample.
    curve_aggs = [
        expr(aggregate)
        for c in PLOTTED_CURVES
        for aggregate in (
            f"count({c}) AS points_{c}",
            f"min(struct({c} AS value, depth)) FILTER (WHERE {c} IS NOT NULL) AS low_{c}",
            f"max(struct({c} AS value, -depth AS height)) AS high_{c}",
        )
    ]
    per_pixel = (
        view.filter(col("depth").between(*window))
        .withColumn("pixel_no", pixel_no)
        .repartition("pixel_no", "well_id")
        .groupBy("pixel_no", "well_id")
        .agg(count("*").alias("pixel_rows"), *curve_aggs)
    )
    column_templates = {
        "pixel_no": "pixel_no",
        "points": "points_{c}",
        "min_value": "low_{c}.value",
        "depth_of_min": "low_{c}.depth",
        "max_value": "high_{c}.value",
        "depth_of_max": "-high_{c}.height",
        "has_gap": "points_{c} < pixel_rows",
    }
    return unpivot_curves(
        per_pixel, ["well_id"], PLOTTED_CURVES, column_templates
    ).filter("points > 0")
