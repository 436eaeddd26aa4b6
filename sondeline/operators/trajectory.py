"""Convert measured depth to true vertical depth using the minimum-curvature method."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from sondeline.functions.readings import is_present
from sondeline.operators.groups import keep_last
from sondeline.operators.series import (
    Series,
    next_non_null,
    previous_non_null,
    running_sum,
)
from sondeline.operators.view import filter_valid_depths
from sondeline.workspace import save_pass

_AXES = ("north", "east", "down")

# Unit vectors count as opposite or equal if the norm of their sum or difference is below this.
_PARALLEL_TOLERANCE = 1e-9


def get_survey_stations(surveys: DataFrame) -> DataFrame:
    """Return the unit ``heading`` vector per well and ``depth``, from the latest valid survey record.

    A vertical station is added at the surface for any surveyed well that has no station there.
    """
    valid_surveys = surveys.filter(
        is_present("measured_depth")
        & is_present("azimuth")
        & expr("measured_depth >= 0 AND inclination BETWEEN 0 AND 180")
    )
    # The default station has a null timestamp, so deduplication prefers any real station.
    surface_defaults = dict.fromkeys(
        ["measured_depth", "inclination", "azimuth"], lit(0.0)
    )
    surface_stations = (
        valid_surveys.select("well_id").distinct().withColumns(surface_defaults)
    )
    stations = valid_surveys.unionByName(surface_stations, allowMissingColumns=True)
    inclination = "radians(inclination)"
    azimuth = "radians(pmod(azimuth, 360))"
    components = (
        f"sin({inclination}) * cos({azimuth})",
        f"sin({inclination}) * sin({azimuth})",
        f"cos({inclination})",
    )
    heading = ", ".join(
        f"{component} AS {axis}" for component, axis in zip(components, _AXES)
    )
    latest = keep_last(
        stations, ["well_id", "measured_depth"], ["surveyed_at", "station_id"]
    )
    return latest.selectExpr(
        "well_id", "measured_depth AS depth", f"struct({heading}) AS heading"
    )


def compute_vertical_depths(samples: DataFrame, surveys: DataFrame) -> DataFrame:
    """Compute ``vertical_depth`` and its ``basis`` for each well's distinct non-negative log depths.

    Between two stations (``surveyed``), the wellbore follows the circular arc tangent to both, or a
    straight line if they are parallel. Past the last station (``projected``), it is extrapolated
    linearly. A well without stations is ``unsurveyed``. Arcs are unioned with the depths and
    forward-filled, which avoids a range join.
    """
    depths = (
        filter_valid_depths(samples)
        .filter("depth >= 0")
        .select("well_id", "depth")
        .distinct()
    )
    arcs = save_pass(_build_arcs(get_survey_stations(surveys))).withColumn(
        "turn", lit(0)
    )
    merged = depths.withColumn("turn", lit(1)).unionByName(
        arcs, allowMissingColumns=True
    )
    return (
        Series.by_depth(merged, ["depth", "turn"])
        .scan(above=previous_non_null("arc"))
        .rows.filter("turn = 1")
        .select("well_id", "depth", "above.*")
        .selectExpr(
            "well_id",
            "depth",
            f"level + {_vertical_displacement_sql('(depth - start)')} AS vertical_depth",
            """CASE WHEN start IS NULL THEN 'unsurveyed'
                    WHEN is_last AND depth > start THEN 'projected' ELSE 'surveyed' END AS basis""",
        )
    )


def _vertical_displacement_sql(length: str) -> str:
    """Return SQL for an arc's vertical displacement over its first ``length`` metres."""
    angle = f"curvature * {length}"
    arc_displacement = (
        f"(down * sin({angle}) + 2 * bend * pow(sin({angle} / 2), 2)) / curvature"
    )
    return f"IF(curvature = 0, down * {length}, {arc_displacement})"


def _build_arcs(stations: DataFrame) -> DataFrame:
    """Build the ``arc`` that starts at each station, with ``level`` as its initial vertical depth.

    ``down`` and ``bend`` are the downward components of its unit tangent and normal vectors.
    """
    squared_norm = " + ".join(
        f"pow(next.heading.{axis} {{0}} heading.{axis}, 2)" for axis in _AXES
    )
    diff_norm, sum_norm = (f"sqrt({squared_norm.format(sign)})" for sign in "-+")
    dogleg = f"IF(least({diff_norm}, {sum_norm}) >= {_PARALLEL_TOLERANCE}, 2 * atan2({diff_norm}, {sum_norm}), 0D)"
    geometry_columns = {
        "down": col("heading.down"),
        "bend": expr(
            "try_divide(next.heading.down - cos(dogleg) * heading.down, sin(dogleg))"
        ),
        "curvature": expr("nvl(dogleg / (next.depth - depth), 0D)"),
    }
    displacement = expr(
        f"nvl({_vertical_displacement_sql('(next.depth - depth)')}, 0D)"
    )
    arc_fields = "depth AS start, reached - fall AS level, down, bend, curvature, next IS NULL AS is_last"
    return (
        Series.by_depth(stations)
        .scan(next=next_non_null("struct(depth, heading)"))
        .then(
            lambda df: df.withColumn("dogleg", expr(dogleg)).withColumns(
                geometry_columns
            )
        )
        .then(lambda df: df.withColumn("fall", displacement))
        .scan(reached=running_sum("fall"))
        .rows.selectExpr("well_id", "depth", f"struct({arc_fields}) AS arc")
    )
