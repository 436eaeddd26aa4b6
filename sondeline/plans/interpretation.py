"""Log interpretation queries: pay, rock physics, formations and offset wells."""

from pyspark.sql import DataFrame, SparkSession

from sondeline.operators import (
    beds,
    evaluation,
    geology,
    minerals,
    spatial,
    trajectory,
    warping,
)
from sondeline.operators.top_propagation import propagate_tops
from sondeline.operators.view import feature_rows
from sondeline.plans import inputs
from sondeline.plans.shared_sql import WITH_LOG, is_present_sql
from sondeline.sources.tables import read_table


def archie_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shale volume, density porosity and Archie water saturation at each depth."""
    return evaluation.compute_archie_evaluation(inputs.log(spark, data_dir))


ARCHIE_EVALUATION_SQL = f"""
    {WITH_LOG},
    ranges AS (
        SELECT well_id, quantile_cont(dgrc, 0.05) AS p5, quantile_cont(dgrc, 0.95) AS p95
        FROM log WHERE dgrc > 0 GROUP BY ALL)
    SELECT well_id, depth,
           CASE WHEN dgrc > 0 AND p95 <> p5
                THEN least(1, greatest(0, (dgrc - p5) / (p95 - p5))) END AS shale_volume,
           CASE WHEN alcdlc > 0
                THEN least(1, greatest(0, (2.65 - alcdlc) / 1.65)) END AS phi_density,
           CASE WHEN phi_density > 0 AND r39p > 0
                THEN least(1, sqrt(0.05 / (phi_density * phi_density * r39p))) END AS sw_archie
    FROM log LEFT JOIN ranges USING (well_id)
"""


def pay_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous intervals that meet the pay cutoffs, ranked by thickness within each well."""
    return evaluation.find_pay_intervals(inputs.log(spark, data_dir))


PAY_INTERVALS_SQL = f"""
    {WITH_LOG},
    marked AS (
        SELECT *, lag(phi >= 0.1 AND sw <= 0.6) OVER downwards
                  AND depth - lag(depth) OVER downwards <= 2 AS continues
        FROM log WINDOW downwards AS (PARTITION BY well_id ORDER BY depth)),
    pay AS (
        SELECT *, max(if(continues, NULL, depth)) OVER (PARTITION BY well_id ORDER BY depth)
                      AS top_depth
        FROM marked WHERE phi >= 0.1 AND sw <= 0.6)
    SELECT well_id, top_depth, max(depth) AS base_depth, base_depth - top_depth AS thickness,
           count(*) AS points, avg(phi) AS mean_phi, avg(sw) AS mean_sw,
           row_number() OVER (PARTITION BY well_id ORDER BY thickness DESC, top_depth) AS rank_no
    FROM pay GROUP BY well_id, top_depth
"""


def bad_hole_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals where tool quality indicators flag density or sonic readings as unreliable."""
    return evaluation.find_bad_hole_intervals(inputs.log(spark, data_dir))


BAD_HOLE_SQL = f"""
    {WITH_LOG},
    marked AS (
        SELECT *, lag(abs(aldclc) > 0.15 OR btsflag > 0) OVER downwards
                  AND depth - lag(depth) OVER downwards <= 2 AS continues
        FROM (SELECT * REPLACE (nullif(nullif(aldclc, -999), -9999) AS aldclc) FROM log)
        WINDOW downwards AS (PARTITION BY well_id ORDER BY depth)),
    doubtful AS (
        SELECT *, max(if(continues, NULL, depth)) OVER (PARTITION BY well_id ORDER BY depth)
                      AS top_depth
        FROM marked WHERE abs(aldclc) > 0.15 OR btsflag > 0)
    SELECT well_id, top_depth, max(depth) AS base_depth, base_depth - top_depth AS thickness,
           count(*) AS points, count(*) FILTER (abs(aldclc) > 0.15) AS doubtful_density,
           count(*) FILTER (btsflag > 0) AS doubtful_sonic
    FROM doubtful GROUP BY well_id, top_depth
"""


def cutoff_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net pay per field over a grid of porosity and water saturation cutoffs."""
    return evaluation.compute_cutoff_sensitivity(
        inputs.log(spark, data_dir), inputs.wells(spark, data_dir)
    )


CUTOFF_SENSITIVITY_SQL = f"""
    {WITH_LOG},
    layers AS (
        SELECT *, lead(depth) OVER (PARTITION BY well_id ORDER BY depth) - depth AS step,
               if(step <= 2, step, 0) AS thickness
        FROM field_log),
    by_phi AS (SELECT *, unnest([0.05, 0.1, 0.2, 0.3, 0.4]::DOUBLE[]) AS phi_cutoff FROM layers),
    by_both AS (SELECT *, unnest([0.4, 0.5, 0.6, 0.7]::DOUBLE[]) AS sw_cutoff FROM by_phi)
    SELECT field_name, phi_cutoff, sw_cutoff, sum(thickness) AS gross_thickness,
           sum(if(phi >= phi_cutoff AND sw <= sw_cutoff, thickness, 0)) AS net_thickness,
           count(DISTINCT well_id) FILTER (phi >= phi_cutoff AND sw <= sw_cutoff) AS pay_wells
    FROM by_both GROUP BY field_name, phi_cutoff, sw_cutoff
"""


def elastic_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocities, acoustic impedance and elastic moduli from the sonic and density curves."""
    return evaluation.compute_elastic_properties(inputs.log(spark, data_dir))


ELASTIC_PROPERTIES_SQL = f"""
    {WITH_LOG}
    SELECT well_id, depth, 304800 / btcs AS vp, if(btcss > btcs, 304800 / btcss, NULL) AS vs,
           if(alcdlc > 0, vp * alcdlc, NULL) AS impedance,
           (vp ^ 2 - 2 * vs ^ 2) / (2 * (vp ^ 2 - vs ^ 2)) AS poisson_ratio,
           if(alcdlc > 0, alcdlc * vs ^ 2 / 1000000, NULL) AS shear_modulus,
           2 * shear_modulus * (1 + poisson_ratio) AS young_modulus
    FROM log WHERE btcs > 0
"""


def sonic_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate each well's sonic slowness over depth to get two-way time for seismic well ties."""
    return evaluation.compute_sonic_travel_time(inputs.log(spark, data_dir))


TRAVEL_TIME_SQL = f"""
    {WITH_LOG},
    steps AS (
        SELECT well_id, depth, depth - lag(depth) OVER downwards AS step,
               (btcs + lag(btcs) OVER downwards) / 2 * step / 304.8 AS milliseconds
        FROM log WHERE btcs > 0 WINDOW downwards AS (PARTITION BY well_id ORDER BY depth))
    SELECT well_id, depth, 2 * sum(coalesce(milliseconds, 0)) OVER downwards AS two_way_ms,
           sum(if(step > 2, step, 0)) OVER downwards AS bridged_length
    FROM steps WINDOW downwards AS (PARTITION BY well_id ORDER BY depth)
"""


def true_vertical_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert measured depths to true vertical depths so thicknesses are comparable across wells."""
    well_paths = read_table(spark, data_dir, "well_paths")
    return trajectory.compute_vertical_depths(
        inputs.samples(spark, data_dir), well_paths
    )


# Vertical displacement over the first {0} metres of an arc, from integrating its interpolated direction.
_VERTICAL_DISPLACEMENT_SQL = """if(sin(dogleg) > 1e-9,
    span / (dogleg * sin(dogleg)) * 2 * sin(dogleg * {0} / span / 2) * (
        heading[3] * sin(dogleg - dogleg * {0} / span / 2)
        + onward[3] * sin(dogleg * {0} / span / 2)),
    heading[3] * {0})"""

VERTICAL_DEPTHS_SQL = f"""
    WITH reported AS (
        SELECT well_id, measured_depth AS start, radians(inclination) AS i, radians(azimuth) AS a
        FROM well_paths
        WHERE isfinite(measured_depth) AND measured_depth >= 0 AND {is_present_sql("azimuth")}
          AND isfinite(inclination) AND inclination BETWEEN 0 AND 180
        QUALIFY row_number() OVER (
            PARTITION BY well_id, start ORDER BY surveyed_at DESC, station_id DESC) = 1),
    stations AS (
        SELECT well_id, start, [sin(i) * cos(a), sin(i) * sin(a), cos(i)] AS heading FROM reported
        UNION ALL
        SELECT well_id, 0, [0, 0, 1] FROM reported GROUP BY well_id HAVING min(start) > 0),
    arcs AS (
        SELECT *, lead(start) OVER downwards - start AS span, lead(heading) OVER downwards AS onward
        FROM stations WINDOW downwards AS (PARTITION BY well_id ORDER BY start)),
    turns AS (
        SELECT *, 2 * atan2(list_distance(heading, onward),
                            list_distance(heading, [-part FOR part IN onward])) AS dogleg
        FROM arcs),
    levels AS (
        SELECT *, coalesce(sum({_VERTICAL_DISPLACEMENT_SQL.format("span")}) OVER (
            PARTITION BY well_id ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) AS level FROM turns),
    depths AS (SELECT DISTINCT well_id, depth FROM log_samples WHERE isfinite(depth) AND depth >= 0)
    SELECT depths.well_id, depth, level + {_VERTICAL_DISPLACEMENT_SQL.format("(depth - start)")} AS vertical_depth,
           CASE WHEN start IS NULL THEN 'unsurveyed'
                WHEN span IS NULL AND depth > start THEN 'projected' ELSE 'surveyed' END AS basis
    FROM depths ASOF LEFT JOIN levels ON depths.well_id = levels.well_id AND depth >= start
"""


def synthetic_seismogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a synthetic seismic trace for each well from its sonic and density curves."""
    return evaluation.build_synthetic_seismogram(inputs.log(spark, data_dir))


SEISMOGRAM_SQL = f"""
    {WITH_LOG},
    samples AS (
        SELECT well_id, floor(two_way_ms / 2) AS place, avg(304800 / btcs * alcdlc) AS impedance
        FROM ({TRAVEL_TIME_SQL}) JOIN log USING (well_id, depth) WHERE alcdlc > 0 GROUP BY ALL),
    echoes AS (
        SELECT b.well_id, b.place, unnest(range(-17, 18)) AS lag,
               (b.impedance - a.impedance) / (b.impedance + a.impedance) AS reflectivity
        FROM samples a JOIN samples b ON a.well_id = b.well_id AND b.place = a.place + 1)
    SELECT well_id, 2 * (place + lag) AS two_way_ms,
           sum(reflectivity * (1 - 2 * phase) * exp(-phase)) AS amplitude
    FROM (SELECT *, (pi() * 30 * lag * 0.002) ^ 2 AS phase FROM echoes) GROUP BY ALL
"""


def mineral_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the best-fit quartz, calcite, clay and water volume fractions at each depth."""
    return minerals.estimate_mineral_volumes(feature_rows(inputs.log(spark, data_dir)))


def formation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean gamma ray, porosity and water saturation per well and picked formation."""
    picks = read_table(spark, data_dir, "formation_tops")
    return geology.summarize_formations(inputs.log(spark, data_dir), picks)


_VALID_PICKS_CTE = f"""
    kept AS (
        SELECT well_id, lower(trim(formation, ' ')) AS name, top_depth, pick_id
        FROM formation_tops WHERE {is_present_sql("top_depth")}
        QUALIFY row_number() OVER (
            PARTITION BY well_id, name ORDER BY picked_at DESC, pick_id DESC) = 1)
"""

FORMATION_SUMMARY_SQL = f"""
    {WITH_LOG}, {_VALID_PICKS_CTE},
    tops AS (FROM kept QUALIFY pick_id = max(pick_id) OVER (PARTITION BY well_id, top_depth))
    SELECT log.well_id, name AS formation, top_depth, count(*) AS points, avg(dgrc) AS mean_dgrc,
           avg(phi) AS mean_phi, avg(sw) AS mean_sw
    FROM log ASOF JOIN tops ON log.well_id = tops.well_id AND depth >= top_depth GROUP BY ALL
"""


def formation_top_prognosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict formation top depths for wells without picks from the nearest wells with picks."""
    picks = read_table(spark, data_dir, "formation_tops")
    return geology.predict_tops(inputs.wells(spark, data_dir), picks)


_IMPUTED_POSITION_SQL = """if(is_placed, {0}, coalesce(
    (min({0}) FILTER (is_placed) OVER field + max({0}) FILTER (is_placed) OVER field) / 2, 0))"""

TOP_PROGNOSIS_SQL = f"""
    WITH {_VALID_PICKS_CTE},
    placed AS (
        SELECT well_id, field_name, is_placed, {_IMPUTED_POSITION_SQL.format("east_m")} AS x,
               {_IMPUTED_POSITION_SQL.format("north_m")} AS y
        FROM (SELECT *, (isfinite(east_m) AND isfinite(north_m)) IS TRUE AS is_placed FROM wells)
        WINDOW field AS (PARTITION BY field_name)),
    neighbours AS (
        SELECT a.well_id, a.is_placed, name, top_depth,
               sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance_m
        FROM placed a JOIN placed b USING (field_name) JOIN kept ON kept.well_id = b.well_id
        WHERE a.well_id NOT IN (SELECT well_id FROM kept)
        QUALIFY row_number() OVER (
            PARTITION BY a.well_id, name ORDER BY distance_m, b.well_id) <= 3)
    SELECT well_id, name AS formation,
           weighted_avg(top_depth, 1 / greatest(distance_m, 1) ^ 2) AS expected_depth,
           count(*) AS offset_wells, min(distance_m) FILTER (is_placed) AS nearest_m,
           max(top_depth) - min(top_depth) AS disagreement
    FROM neighbours GROUP BY well_id, name
"""


def core_log_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each core plug to its nearest log sample and compare log-derived and core porosity."""
    core_plugs = read_table(spark, data_dir, "core_plugs")
    return geology.match_core_to_log(core_plugs, inputs.log(spark, data_dir))


CORE_MATCHES_SQL = f"""
    {WITH_LOG}
    SELECT plug_id, p.well_id, depth AS log_depth, alcdlc, tnps, phi,
           if(core_porosity BETWEEN 0 AND 1, phi - core_porosity, NULL) AS phi_error
    FROM core_plugs p LEFT JOIN log
      ON p.well_id = log.well_id AND {is_present_sql("plug_depth")} AND abs(depth - plug_depth) <= 0.5
    QUALIFY row_number() OVER (PARTITION BY plug_id ORDER BY abs(depth - plug_depth), depth) = 1
"""


def nearest_logged_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest logged wells and their depth ranges for each registered well."""
    samples = inputs.samples(spark, data_dir)
    return spatial.find_nearest_logged_wells(inputs.wells(spark, data_dir), samples)


NEAREST_WELLS_SQL = f"""
    WITH placed AS (FROM wells WHERE isfinite(east_m) AND isfinite(north_m)),
    logged AS (
        SELECT well_id, east_m, north_m, min(depth) AS top_depth, max(depth) AS base_depth
        FROM placed JOIN log_samples USING (well_id) WHERE {is_present_sql("depth")} GROUP BY ALL),
    pairs AS (
        SELECT a.well_id, b.well_id AS offset_well_id, a.east_m - b.east_m AS dx,
               a.north_m - b.north_m AS dy, sqrt(dx * dx + dy * dy) AS distance_m,
               top_depth, base_depth
        FROM placed a JOIN logged b ON b.east_m BETWEEN a.east_m - 5001 AND a.east_m + 5001)
    SELECT well_id,
           row_number() OVER (PARTITION BY well_id ORDER BY distance_m, offset_well_id)::INT
               AS rank_no,
           offset_well_id, distance_m, top_depth, base_depth
    FROM pairs WHERE well_id <> offset_well_id AND distance_m <= 5000 QUALIFY rank_no <= 3
"""


def bed_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each well's gamma ray log into beds using change point detection."""
    return beds.detect_bed_boundaries(inputs.log(spark, data_dir))


def well_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each well to its field's type well by warping its gamma ray log in depth."""
    return warping.align_wells(
        inputs.log(spark, data_dir), inputs.wells(spark, data_dir)
    )


def formation_top_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate picked formation tops to wells without picks by matching log shapes."""
    picks = read_table(spark, data_dir, "formation_tops")
    return propagate_tops(
        inputs.log(spark, data_dir), picks, inputs.wells(spark, data_dir)
    )
