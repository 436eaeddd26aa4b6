"""Queries that compute exact and sketch-based curve statistics."""

from pyspark.sql import DataFrame, SparkSession

from sondeline.jobs.report import write_statistics_report
from sondeline.operators import sketches, statistics
from sondeline.plans import inputs
from sondeline.plans.shared_sql import (
    WITH_LOG,
    expand_template,
    statistics_sql,
    unpivot_sql,
)
from sondeline.schema import CURVES, ENRICHED_COLUMNS, PLOTTED_CURVES
from sondeline.workspace import create_scratch_folder


def curve_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each well's curves, porosity and water saturation within the depth window."""
    return statistics.compute_curve_statistics(inputs.samples(spark, data_dir))


CURVE_STATISTICS_SQL = f"{WITH_LOG} {statistics_sql('view_rows')}"


def statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a statistics report with one row per well and statistic, and one column per curve."""
    path = f"{create_scratch_folder(spark, 'statistics_report')}/report"
    return write_statistics_report(inputs.samples(spark, data_dir), path)


STATISTICS_PANEL_SQL = f"""
    {WITH_LOG},
    cells AS (
        SELECT well_id, curve,
               unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS statistic,
               unnest([n, mean, std, min_value, p25, p50, p75, max_value]) AS figure
        FROM ({statistics_sql("view_rows")})),
    texts AS (SELECT *, printf('%.2f', if(figure = 0, 0, figure)) AS text FROM cells)
    SELECT well_id, statistic,
           {expand_template("max(text) FILTER (curve = '{c}') AS {c}", ENRICHED_COLUMNS)}
    FROM texts GROUP BY ALL
"""


def field_statistics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up curve statistics by field, by operator and across all wells."""
    return statistics.compute_field_rollup(
        inputs.log(spark, data_dir), inputs.wells(spark, data_dir)
    )


FIELD_ROLLUP_SQL = f"""
    {WITH_LOG}
    SELECT ['field', 'operator', NULL, 'all'][grouping(r.operator_name, r.field_name) + 1]
               AS level_name,
           coalesce(r.operator_name, '*') AS operator_name,
           coalesce(r.field_name, '*') AS field_name, curve, count(DISTINCT well_id) AS wells,
           count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
           max(value) AS max_value
    FROM {unpivot_sql("field_log", CURVES)} r WHERE value IS NOT NULL
    GROUP BY curve, ROLLUP (r.operator_name, r.field_name)
"""


def curve_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with cumulative shares for each well and plotted curve."""
    return statistics.compute_curve_histograms(inputs.log(spark, data_dir))


CURVE_HISTOGRAMS_SQL = f"""
    {WITH_LOG},
    ranged AS (
        SELECT *, min(value) OVER same_curve AS lo, max(value) OVER same_curve AS hi
        FROM {unpivot_sql("log", PLOTTED_CURVES)} WHERE value IS NOT NULL
        WINDOW same_curve AS (PARTITION BY well_id, curve)),
    bins AS (
        SELECT well_id, curve,
               if(hi = lo, 0, least(19, floor((value - lo) / (hi - lo) * 20)))::INT AS bin_no,
               lo, hi, count(*) AS points
        FROM ranged GROUP BY ALL)
    SELECT *, sum(points) OVER (PARTITION BY well_id, curve ORDER BY bin_no)
              / sum(points) OVER (PARTITION BY well_id, curve) AS cumulative_share
    FROM bins
"""


def density_neutron_crossplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each field's samples by density and neutron porosity, with mean gamma ray for colour."""
    log = inputs.log(spark, data_dir)
    return statistics.compute_density_neutron_crossplot(
        log, inputs.wells(spark, data_dir)
    )


CROSSPLOT_SQL = f"""
    {WITH_LOG}
    SELECT field_name, floor(tnps)::INT AS neutron_bin, floor(alcdlc * 50)::INT AS density_bin,
           count(*) AS points, count(DISTINCT well_id) AS wells, avg(dgrc) AS mean_dgrc
    FROM field_log WHERE tnps BETWEEN 0 AND 50 AND alcdlc BETWEEN 0 AND 3.5 GROUP BY ALL
"""


def curve_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pair of plotted curves per well to detect faulty or redundant sensors."""
    return statistics.compute_curve_correlations(inputs.log(spark, data_dir))


CURVE_CORRELATIONS_SQL = f"""
    {WITH_LOG},
    cells AS (SELECT well_id, depth, curve, value FROM {unpivot_sql("log", PLOTTED_CURVES)}),
    pairs AS (
        SELECT well_id, a.curve AS curve_a, b.curve AS curve_b,
               a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
        FROM cells a JOIN cells b USING (well_id, depth) WHERE a.curve < b.curve)
    SELECT well_id, curve_a, curve_b, count(x) AS n,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM pairs GROUP BY ALL
"""


def approx_curve_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each curve's quartiles across all wells, per day and over all time."""
    return sketches.approx_quartiles(inputs.samples(spark, data_dir))


def approx_distinct_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct well depths, to size the view and measure resends."""
    return sketches.approx_distinct_depths(inputs.samples(spark, data_dir))


def approx_frequent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent values, such as undeclared null sentinels and clipped readings."""
    return sketches.find_frequent_readings(inputs.samples(spark, data_dir))
