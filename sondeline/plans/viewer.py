"""Queries for the viewer's charts and tables."""

from pyspark.sql import DataFrame, SparkSession

from sondeline.operators import reading_tables, tracks
from sondeline.plans import inputs
from sondeline.plans.shared_sql import WITH_LOG, unpivot_sql
from sondeline.schema import CURVES, PLOTTED_CURVES
from sondeline.sources.tables import read_table


def curve_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the depth series for the five tracks, excluding curves that are all null for a well."""
    return tracks.build_curve_tracks(
        inputs.view(spark, data_dir), inputs.catalog(spark, data_dir)
    )


CURVE_TRACKS_SQL = f"""
    {WITH_LOG}
    SELECT well_id, curve, depth, coalesce(track_no, 1) AS track_no, upper(curve) AS trace_name,
           value AS reading
    FROM {unpivot_sql("view_rows", CURVES)} JOIN curve_catalog USING (curve)
    QUALIFY count(value) OVER (PARTITION BY well_id, curve) > 0
"""


def track_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track, labels, axis and line style for each well's non-empty curves."""
    axes = read_table(spark, data_dir, "track_axes")
    return tracks.build_track_layout(
        inputs.view(spark, data_dir), inputs.catalog(spark, data_dir), axes
    )


TRACK_LAYOUT_SQL = f"""
    {WITH_LOG},
    defaults AS (
        SELECT * REPLACE (coalesce(track_no, 1) AS track_no, coalesce(descr, upper(curve)) AS descr,
                          coalesce(unit, 'Units') AS unit,
                          coalesce(line_style, 'solid') AS line_style)
        FROM curve_catalog),
    titled AS (
        SELECT *,
               first(descr) OVER (PARTITION BY track_no ORDER BY track_slot, curve) AS track_title
        FROM defaults),
    counts AS (
        SELECT well_id, curve, count(value) AS points
        FROM {unpivot_sql("view_rows", CURVES)} GROUP BY ALL)
    SELECT well_id, curve, points, track_no, track_title, descr, unit, line_style,
           overlay_scale IS NOT NULL AS is_overlay,
           if(is_overlay, overlay_scale, axis_scale) AS axis_scale,
           if(is_overlay, overlay_lo, axis_lo) AS axis_lo,
           if(is_overlay, overlay_hi, axis_hi) AS axis_hi
    FROM counts JOIN titled USING (curve) LEFT JOIN track_axes USING (track_no) WHERE points > 0
"""


def curve_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each plotted curve's contiguous segments, so that no line spans missing readings."""
    return tracks.find_curve_segments(inputs.view(spark, data_dir))


CURVE_SEGMENTS_SQL = f"""
    {WITH_LOG},
    marked AS (
        SELECT *, lag(value) OVER (PARTITION BY well_id, curve ORDER BY depth) IS NULL AS opens
        FROM {unpivot_sql("view_rows", PLOTTED_CURVES)}),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY well_id, curve ORDER BY depth) AS n
        FROM marked WHERE value IS NOT NULL)
    SELECT well_id, curve, n AS segment_no, min(depth) AS top_depth, max(depth) AS base_depth,
           count(*) AS points
    FROM numbered GROUP BY ALL
"""


def plot_decimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each curve to the chart's 950 pixel rows, preserving peaks and gaps."""
    return tracks.decimate(inputs.view(spark, data_dir))


PLOT_DECIMATION_SQL = f"""
    {WITH_LOG}
    SELECT well_id, curve, least(949, floor((depth - 7500) * 950 / 3500))::INT AS pixel_no,
           count(value) AS points,
           min(value) AS min_value, first(depth ORDER BY value NULLS LAST, depth) AS depth_of_min,
           max(value) AS max_value,
           first(depth ORDER BY value DESC NULLS LAST, depth) AS depth_of_max,
           count(value) < count(*) AS has_gap
    FROM {unpivot_sql("view_rows", PLOTTED_CURVES)} GROUP BY ALL HAVING points > 0
"""


def parameter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well's current readings (blank if missing) with mnemonic, description and unit."""
    samples = inputs.samples(spark, data_dir)
    return reading_tables.build_parameter_table(
        samples, inputs.catalog(spark, data_dir)
    )


_LABELLED_READINGS_SQL = f"""
    SELECT well_id, depth, upper(curve) AS mnemonic, coalesce(descr, upper(curve)) AS descr,
           coalesce(unit, 'Units') AS unit, value AS reading
    FROM {unpivot_sql("view_rows", CURVES)} LEFT JOIN curve_catalog USING (curve)
"""

# Omits value_text, which may be any string that parses back to the reading.
CURRENT_READINGS_SQL = f"""
    {WITH_LOG}
    SELECT well_id, mnemonic, depth, descr, unit, reading FROM ({_LABELLED_READINGS_SQL})
    QUALIFY depth = max(depth) OVER (PARTITION BY well_id)
"""


def reading_table_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter all wells' labelled readings to resistivity >= 20 and depth < 10,000 m."""
    filters = {
        "descr": lambda descr: descr.contains("resistivity"),
        "reading": lambda reading: reading >= 20,
        "depth": lambda depth: depth < 10000,
    }
    view = inputs.view(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    return reading_tables.build_labelled_readings(view, catalog, filters)


FILTERED_READINGS_SQL = f"""
    {WITH_LOG}
    SELECT * FROM ({_LABELLED_READINGS_SQL})
    WHERE contains(descr, 'resistivity') AND reading >= 20 AND depth < 10000
"""


def browse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled slowness readings at depth >= 7,600 m, sorted by reading descending."""
    conditions = [("descr", "contains", "slowness"), ("depth", ">=", 7600)]
    view = inputs.view(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    filters = reading_tables.build_column_filters(conditions)
    filtered_readings = reading_tables.build_labelled_readings(view, catalog, filters)
    return reading_tables.sort_table(filtered_readings, "reading", descending=True)


BROWSED_READINGS_SQL = f"""
    {WITH_LOG}
    SELECT row_number() OVER (ORDER BY reading DESC NULLS LAST, well_id, depth, mnemonic)
               AS row_no, *
    FROM ({_LABELLED_READINGS_SQL}) WHERE contains(descr, 'slowness') AND depth >= 7600
"""


def sort_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the view across all wells by gamma ray descending, and add row numbers."""
    samples = inputs.view(spark, data_dir).select("well_id", "depth", "seq", "dgrc")
    return reading_tables.sort_table(samples, "dgrc", descending=True)


SORTED_SAMPLES_SQL = f"""
    {WITH_LOG}
    SELECT row_number() OVER (ORDER BY dgrc DESC NULLS LAST, well_id, depth) AS row_no,
           well_id, depth, seq, dgrc
    FROM view_rows
"""
