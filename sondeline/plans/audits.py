"""Data quality queries for the stored samples."""

from pyspark.sql import DataFrame, SparkSession

from sondeline.operators import quality
from sondeline.plans import inputs
from sondeline.plans.shared_sql import (
    WITH_LOG,
    expand_template,
    is_present_sql,
    unpivot_sql,
    utc_date_sql,
)
from sondeline.schema import CURVES, MEASUREMENT_COLUMNS, SENSOR_CURVES

_DISTINCT_ARRIVALS_SQL = (
    f"(SELECT DISTINCT * FROM log_samples WHERE {is_present_sql('depth')})"
)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values by type for each well and measurement, and flag curves with no data."""
    return quality.profile_missing_values(inputs.samples(spark, data_dir))


MISSING_VALUES_SQL = f"""
    SELECT well_id, curve, count(*) AS row_count, count(*) FILTER (value IS NULL) AS null_count,
           count(*) FILTER (value = -999.25) AS sentinel_count,
           count(*) FILTER (isnan(value)) AS nan_count,
           count(*) FILTER (isinf(value)) AS infinite_count,
           count(*) FILTER (value = 0) AS zero_count,
           count(*) FILTER ({is_present_sql("value")} AND value <> 0) AS other_count,
           zero_count + other_count > 0 AS is_present
    FROM {unpivot_sql("log_samples", MEASUREMENT_COLUMNS)} GROUP BY well_id, curve
"""


def formula_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per well why porosity or water saturation is missing or outside [0, 1]."""
    return quality.audit_formula_inputs(inputs.samples(spark, data_dir))


FORMULA_OUTCOMES_SQL = """
    WITH cases AS (
        SELECT well_id, 'phi' AS formula, r15p AS a, r15p AS b, 1 AS divisor,
               1 - r15p / 2.65 AS result
        FROM log_samples
        UNION ALL
        SELECT well_id, 'sw', r09p, r39p, 1 + r09p / r39p, 1 / (1 + r09p / r39p) FROM log_samples)
    SELECT well_id, formula,
           CASE WHEN a IS NULL OR b IS NULL THEN 'null_input'
                WHEN -999.25 IN (a, b) THEN 'sentinel_input'
                WHEN 0 IN (a, b) THEN 'zero_input'
                WHEN NOT (isfinite(a) AND isfinite(b)) THEN 'non_finite_input'
                WHEN divisor = 0 THEN 'zero_divisor'
                WHEN result < 0 THEN 'below_zero'
                WHEN result > 1 THEN 'above_one'
                ELSE 'in_range' END AS outcome,
           count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY well_id, formula) AS row_share
    FROM cases GROUP BY well_id, formula, outcome
"""


def depth_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find depths ingested more than once, distinguishing duplicates from conflicting readings."""
    return quality.find_depth_conflicts(inputs.samples(spark, data_dir))


_IS_LOST_SQL = (
    f"coalesce(max(seq) FILTER ({is_present_sql('{c}')}) < max(seq), false)::INT"
)

DEPTH_CONFLICTS_SQL = f"""
    SELECT well_id, depth, count(*) AS arrivals,
           count(DISTINCT [{", ".join(CURVES)}]) AS versions, max(seq) AS winning_seq,
           {expand_template(_IS_LOST_SQL, CURVES, " + ")} AS lost_curves
    FROM {_DISTINCT_ARRIVALS_SQL} GROUP BY ALL HAVING arrivals > 1
"""


def sensor_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's bias and RMS difference between repeat passes to detect drift."""
    return quality.compute_repeatability(inputs.samples(spark, data_dir))


REPEATABILITY_SQL = f"""
    WITH passes AS (
        SELECT well_id, depth, curve, first(value ORDER BY seq) AS earlier,
               last(value ORDER BY seq) AS later
        FROM {unpivot_sql(_DISTINCT_ARRIVALS_SQL, SENSOR_CURVES)} GROUP BY well_id, depth, curve
        QUALIFY bool_or(earlier IS DISTINCT FROM later) OVER (PARTITION BY well_id, depth))
    SELECT well_id, curve, count(change) AS depths, count(*) - depths AS impossible,
           avg(change) AS bias, sqrt(avg(change ^ 2)) AS rms_difference
    FROM (
        SELECT *, if(curve = 'aldclc', NOT list_has_any([earlier, later], [-999, -9999]),
                     least(earlier, later) > 0) AS is_sound,
               if(is_sound, later - earlier, NULL) AS change
        FROM passes WHERE {is_present_sql("earlier")} AND {is_present_sql("later")})
    GROUP BY well_id, curve
"""


def late_sample_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late samples per well, which the viewer skips because its depth cursor has passed them."""
    return quality.audit_late_samples(inputs.samples(spark, data_dir))


LATE_SAMPLES_SQL = f"""
    WITH marked AS (
        SELECT *, max(depth) OVER (PARTITION BY well_id ORDER BY epoch_us(ingested_at)
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark,
               coalesce(depth <= mark, false) AS is_late
        FROM {_DISTINCT_ARRIVALS_SQL})
    SELECT well_id, count(*) AS arrivals, count(*) FILTER (is_late) AS late_rows,
           count(DISTINCT depth) - count(DISTINCT depth) FILTER (NOT is_late) AS hidden_depths,
           max(mark - depth) FILTER (is_late) AS max_lag
    FROM marked GROUP BY ALL
"""


def depth_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find depth gaps in each well, relative to that well's median sampling interval."""
    return quality.find_depth_gaps(inputs.samples(spark, data_dir))


DEPTH_GAPS_SQL = f"""
    {WITH_LOG},
    steps AS (
        SELECT well_id, lag(depth) OVER (PARTITION BY well_id ORDER BY depth) AS gap_top,
               depth AS gap_base, gap_base - gap_top AS gap_length
        FROM log)
    SELECT *, median(gap_length) OVER (PARTITION BY well_id) AS usual_step
    FROM steps QUALIFY gap_length > 2.5 * usual_step
"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive depths where a sensor reports an identical reading."""
    return quality.find_stuck_sensor_runs(inputs.log(spark, data_dir))


STUCK_RUNS_SQL = f"""
    {WITH_LOG},
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY well_id, curve ORDER BY depth)
                  - row_number() OVER (PARTITION BY well_id, curve, value ORDER BY depth) AS run
        FROM {unpivot_sql("log", SENSOR_CURVES)})
    SELECT well_id, curve, min(depth) AS top_depth, max(depth) AS base_depth, count(*) AS points,
           value AS reading
    FROM runs WHERE value IS NOT NULL GROUP BY well_id, curve, value, run HAVING points >= 10
"""


def daily_drilling_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each well's end-of-day depth cursor and its change from the previous day."""
    return quality.compute_daily_progress(inputs.samples(spark, data_dir))


DAILY_PROGRESS_SQL = f"""
    WITH days AS (
        SELECT well_id, {utc_date_sql("ingested_at")} AS ingest_date, count(DISTINCT seq) AS arrivals,
               max(depth) FILTER ({is_present_sql("depth")}) AS deepest
        FROM log_samples GROUP BY ALL),
    calendar AS (
        SELECT well_id,
               unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY))::DATE
                   AS ingest_date
        FROM days GROUP BY well_id),
    cursors AS (
        SELECT well_id, ingest_date, coalesce(arrivals, 0) AS arrivals,
               max(deepest) OVER (PARTITION BY well_id ORDER BY ingest_date) AS cursor_depth
        FROM calendar LEFT JOIN days USING (well_id, ingest_date))
    SELECT *, cursor_depth - lag(cursor_depth) OVER (PARTITION BY well_id ORDER BY ingest_date)
                  AS advance
    FROM cursors
"""
