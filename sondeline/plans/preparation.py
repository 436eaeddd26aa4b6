"""Queries that prepare logs for interpretation."""

from pyspark.sql import DataFrame, SparkSession

from sondeline.operators import conditioning
from sondeline.operators.spikes import find_spikes
from sondeline.plans import inputs
from sondeline.plans.shared_sql import WITH_LOG, expand_template, unpivot_sql
from sondeline.schema import PLOTTED_CURVES, SENSOR_CURVES


def resample_regular_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample logs with differing or irregular sampling intervals onto a common 0.5 m grid."""
    return conditioning.resample(inputs.log(spark, data_dir))


_INTERPOLATION_SQL = (
    "a.{c} + (b.{c} - a.{c}) * (grid_depth - a.depth) / (b.depth - a.depth)"
)

REGULAR_GRID_SQL = f"""
    {WITH_LOG},
    between_rows AS (
        SELECT a, b, (floor(2 * a.depth) + unnest([1, 2, 3, 4])) / 2 AS grid_depth
        FROM log a ASOF JOIN log b ON a.well_id = b.well_id AND a.depth < b.depth
        WHERE b.depth - a.depth <= 2)
    SELECT well_id, depth AS grid_depth, {", ".join(PLOTTED_CURVES)}
    FROM log WHERE 2 * depth = floor(2 * depth)
    UNION ALL
    SELECT a.well_id, grid_depth, {expand_template(_INTERPOLATION_SQL, PLOTTED_CURVES)}
    FROM between_rows WHERE grid_depth < b.depth
"""


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill short gaps in each curve by linear interpolation, leaving long gaps unfilled."""
    return conditioning.fill_short_gaps(inputs.log(spark, data_dir))


FILLED_GAPS_SQL = f"""
    {WITH_LOG},
    cells AS (SELECT well_id, curve, depth, value FROM {unpivot_sql("log", PLOTTED_CURVES)}),
    known AS (FROM cells WHERE value IS NOT NULL)
    SELECT m.well_id, m.curve, m.depth, a.depth AS depth_above, b.depth AS depth_below,
           a.value + (b.value - a.value) * (m.depth - a.depth) / (b.depth - a.depth) AS reading
    FROM (FROM cells WHERE value IS NULL) m
    ASOF JOIN known a ON m.well_id = a.well_id AND m.curve = a.curve AND m.depth > a.depth
    ASOF JOIN known b ON m.well_id = b.well_id AND m.curve = b.curve AND m.depth < b.depth
    WHERE b.depth - a.depth <= 5
"""


def despike_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes in the sensor curves and report the local median as a candidate replacement."""
    return find_spikes(inputs.log(spark, data_dir))


SPIKES_SQL = f"""
    {WITH_LOG},
    neighbourhoods AS (
        SELECT well_id, curve, depth, value AS reading,
               list(value) OVER (PARTITION BY well_id, curve ORDER BY depth
                                 ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS near,
               list_median(near) AS local_median
        FROM {unpivot_sql("log", SENSOR_CURVES)} WHERE value IS NOT NULL)
    SELECT * EXCLUDE (near), list_median([abs(x - local_median) FOR x IN near]) AS spread
    FROM neighbourhoods
    WHERE len(near) = 11 AND spread > 0 AND abs(reading - local_median) > 8 * spread
"""


def smooth_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the noisy gamma ray, density and neutron curves with a 5 m moving average."""
    return conditioning.smooth(inputs.log(spark, data_dir))


_MOVING_AVERAGE_SQL = (
    "CASE WHEN {c} IS NOT NULL THEN avg({c}) OVER near END AS {c}_smooth"
)

SMOOTHED_CURVES_SQL = f"""
    {WITH_LOG}
    SELECT well_id, depth, count(*) OVER near AS window_rows,
           {expand_template(_MOVING_AVERAGE_SQL, ["dgrc", "alcdlc", "tnps"])}
    FROM log WINDOW near AS (
        PARTITION BY well_id ORDER BY depth RANGE BETWEEN 2.5 PRECEDING AND 2.5 FOLLOWING)
"""


def gamma_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each well's gamma ray to its field's range so readings are comparable across tools."""
    return conditioning.normalize_gamma(
        inputs.log(spark, data_dir), inputs.wells(spark, data_dir)
    )


NORMALIZED_GAMMA_SQL = f"""
    {WITH_LOG},
    per_well AS (
        SELECT well_id, field_name,
               quantile_cont(dgrc, 0.05) AS w5, quantile_cont(dgrc, 0.95) AS w95
        FROM log JOIN wells USING (well_id) WHERE dgrc > 0 GROUP BY ALL),
    per_field AS (
        SELECT field_name, median(w5) AS f5, median(w95) AS f95 FROM per_well GROUP BY ALL)
    SELECT well_id, depth, dgrc,
           f5 + (dgrc - w5) * (f95 - f5) / nullif(w95 - w5, 0) AS dgrc_normalized
    FROM log LEFT JOIN per_well USING (well_id) LEFT JOIN per_field USING (field_name)
    WHERE dgrc > 0
"""
