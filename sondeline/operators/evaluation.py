"""Formation evaluation on clean logs: saturation, pay and rock physics."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
)

from sondeline.functions.petrophysics import MATRIX_DENSITY
from sondeline.functions.readings import (
    clamp,
    is_positive,
    is_plausible_reading,
    positive_or_null,
    sql_double,
    floor_as_double,
)
from sondeline.operators.conditioning import compute_gamma_ranges
from sondeline.operators.groups import lookup_join, with_well_attributes
from sondeline.operators.series import (
    BLOCK_WINDOW_SPEC,
    Series,
    previous_non_null,
    with_group_rank,
    running_sum,
    add_halo_rows,
    drop_halo_rows,
)
from sondeline.workspace import materialize

# Formation water density (g/cm3) and resistivity (ohm metres).
WATER_DENSITY = 1.0
WATER_RESISTIVITY = 0.05

# Dividing this by a slowness in microseconds per foot gives metres per second.
MICROMETRES_PER_FOOT = 304_800

# Maximum depth step between consecutive rows, in metres. Larger steps are treated as gaps.
MAX_STEP = 2.0

PHI_CUTOFFS = (0.05, 0.1, 0.2, 0.3, 0.4)
SW_CUTOFFS = (0.4, 0.5, 0.6, 0.7)


def compute_archie_evaluation(
    log: DataFrame,
    matrix_density: float = MATRIX_DENSITY,
    water_resistivity: float = WATER_RESISTIVITY,
) -> DataFrame:
    """Compute gamma ray shale volume, density porosity and Archie water saturation."""
    input_cols = [
        positive_or_null(name).alias(name) for name in ("dgrc", "alcdlc", "r39p")
    ]
    readings = materialize(log.select("well_id", "depth", *input_cols))
    shale_volume = clamp(expr("try_divide(dgrc - p5, p95 - p5)"), 0.0, 1.0)
    phi_density = clamp(
        (matrix_density - col("alcdlc")) / (matrix_density - WATER_DENSITY), 0.0, 1.0
    )
    sw_squared = try_divide(
        lit(water_resistivity), expr("phi_density * phi_density * r39p")
    )
    return (
        lookup_join(readings, compute_gamma_ranges(readings), ["well_id"])
        .withColumns({"shale_volume": shale_volume, "phi_density": phi_density})
        .withColumn("sw_archie", clamp(sqrt(sw_squared), 0.0, 1.0))
        .select("well_id", "depth", "shale_volume", "phi_density", "sw_archie")
    )


def _pay_condition_sql(phi_cutoff: float, sw_cutoff: float) -> str:
    return f"(phi >= {sql_double(phi_cutoff)} AND sw <= {sql_double(sw_cutoff)})"


def find_intervals(log: DataFrame, condition: str, *aggregates: Column) -> DataFrame:
    """Find each well's contiguous intervals matching a SQL condition and apply ``aggregates``."""
    continues_interval = (
        f"above.is_met AND depth - above.depth <= {sql_double(MAX_STEP)}"
    )
    return (
        Series.by_depth(log)
        .scan(above=previous_non_null(f"struct(depth, ({condition}) AS is_met)"))
        .scan(run=running_sum(f"IF({continues_interval}, 0, 1)"))
        .rows.filter(condition)
        .groupBy("well_id", "run")
        .agg(
            F.min("depth").alias("top_depth"),
            F.max("depth").alias("base_depth"),
            expr("max(depth) - min(depth)").alias("thickness"),
            count("*").alias("points"),
            *aggregates,
        )
        .drop("run")
    )


def find_pay_intervals(
    log: DataFrame, phi_cutoff: float = 0.1, sw_cutoff: float = 0.6
) -> DataFrame:
    """Return each well's intervals that pass both cutoffs, ranked by thickness."""
    means = (avg(name).alias(f"mean_{name}") for name in ("phi", "sw"))
    intervals = find_intervals(log, _pay_condition_sql(phi_cutoff, sw_cutoff), *means)
    ranked = with_group_rank(intervals, ["well_id"], [desc("thickness"), "top_depth"])
    return ranked.select(*intervals.columns, "rank_no")


def find_bad_hole_intervals(log: DataFrame, max_correction: float = 0.15) -> DataFrame:
    """Find intervals where tool quality indicators show unreliable readings, such as washouts.

    A row qualifies if its absolute density correction exceeds ``max_correction`` g/cm3 or its
    sonic flag is set. Null sentinels in the correction curve are ignored.
    """
    correction = when(
        is_plausible_reading(col("aldclc"), is_signed=True), col("aldclc")
    )
    is_bad_density = f"abs(aldclc) > {sql_double(max_correction)}"
    is_bad_sonic = "btsflag > 0"
    return find_intervals(
        log.withColumn("aldclc", correction),
        f"{is_bad_density} OR {is_bad_sonic}",
        expr(f"count_if({is_bad_density}) AS doubtful_density"),
        expr(f"count_if({is_bad_sonic}) AS doubtful_sonic"),
    )


def compute_cutoff_sensitivity(
    log: DataFrame,
    wells: DataFrame,
    phi_cutoffs: Sequence[float] = PHI_CUTOFFS,
    sw_cutoffs: Sequence[float] = SW_CUTOFFS,
) -> DataFrame:
    """Compute each field's net pay for every pair of cutoffs in a single pass.

    A row's thickness is the depth step to the next row, or zero if that exceeds ``MAX_STEP``.
    """
    cutoff_pairs = list(product(phi_cutoffs, sw_cutoffs))
    rows = add_halo_rows(log.select("well_id", "depth", "phi", "sw"), MAX_STEP)
    rows = rows.withColumn(
        "step", expr(f"lead(depth) OVER ({BLOCK_WINDOW_SPEC}) - depth")
    )
    net_pay_sql = ", ".join(
        f"struct({sql_double(phi)} AS phi_cutoff, {sql_double(sw)} AS sw_cutoff, "
        f"sum(thickness) FILTER (WHERE {_pay_condition_sql(phi, sw)}) AS net)"
        for phi, sw in cutoff_pairs
    )
    well_totals = (
        drop_halo_rows(rows)
        .withColumn("thickness", expr(f"IF(step <= {sql_double(MAX_STEP)}, step, 0)"))
        .groupBy("well_id")
        .agg(
            F.sum("thickness").alias("gross"),
            expr(f"array({net_pay_sql})").alias("nets"),
        )
    )
    return (
        with_well_attributes(well_totals, wells, "field_name")
        .selectExpr("field_name", "gross", "inline(nets)")
        .groupBy("field_name", "phi_cutoff", "sw_cutoff")
        .agg(
            F.sum("gross").alias("gross_thickness"),
            expr("coalesce(sum(net), 0)").alias("net_thickness"),
            count("net").alias("pay_wells"),
        )
    )


def compute_elastic_properties(log: DataFrame) -> DataFrame:
    """Compute velocities (m/s), acoustic impedance, Poisson's ratio and elastic moduli (GPa)."""
    return (
        log.filter(is_positive("btcs"))
        .withColumn("density", positive_or_null("alcdlc"))
        .selectExpr(
            "well_id",
            "depth",
            "density",
            f"{MICROMETRES_PER_FOOT} / btcs AS vp",
            f"{MICROMETRES_PER_FOOT} / IF(btcss > btcs, btcss, NULL) AS vs",
        )
        .selectExpr(
            "* EXCEPT (density)",
            "vp * density AS impedance",
            "try_divide(vp * vp - 2 * vs * vs, 2 * (vp * vp - vs * vs)) AS poisson_ratio",
            "density * vs * vs / 1e6 AS shear_modulus",
        )
        .withColumn("young_modulus", expr("2 * shear_modulus * (1 + poisson_ratio)"))
    )


def compute_sonic_travel_time(
    log: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Integrate two-way time (ms) from each well's first sonic reading using the trapezoid rule.

    ``bridged_length`` is the cumulative length, in metres, interpolated across gaps larger than
    ``MAX_STEP``.
    """
    step_sql = "(depth - above.depth)"
    two_way_sql = (
        f"(btcs + above.btcs) * {step_sql} / {sql_double(MICROMETRES_PER_FOOT / 1000)}"
    )
    sonic = log.filter(is_positive("btcs")).select(
        "well_id", "depth", "btcs", *extra_cols
    )
    return (
        Series.by_depth(sonic)
        .scan(above=previous_non_null("struct(depth, btcs)"))
        .scan(
            two_way_ms=running_sum(two_way_sql),
            bridged_length=running_sum(
                f"IF({step_sql} > {sql_double(MAX_STEP)}, {step_sql}, 0)"
            ),
        )
        .rows.select("well_id", "depth", "two_way_ms", "bridged_length", *extra_cols)
    )


def build_synthetic_seismogram(
    log: DataFrame, sample_ms: int = 2, peak_hz: float = 30.0
) -> DataFrame:
    """Build a synthetic seismic trace for each well, for use in well-to-seismic ties.

    Impedance is averaged per time sample, and the reflectivity between adjacent samples is
    convolved with a Ricker wavelet. The convolution is a grouped sum, so it needs no sort. Times
    are relative to the well's first sonic reading, so the earliest wavelets start at negative times.
    """
    impedance = try_divide(MICROMETRES_PER_FOOT * positive_or_null("alcdlc"), "btcs")
    impedance_log = materialize(
        log.select("well_id", "depth", "btcs", impedance.alias("impedance"))
    )
    samples = (
        compute_sonic_travel_time(impedance_log, ["impedance"])
        .groupBy(
            "well_id", floor_as_double(f"two_way_ms / {sample_ms}").alias("sample")
        )
        .agg(avg("impedance").alias("impedance"))
    )
    # Emit each sample twice: for its upper boundary (+1) and its lower boundary (-1).
    boundaries_sql = "stack(2, sample, 1, sample + 1, -1) AS (boundary, side)"
    reflections = (
        samples.selectExpr("well_id", "impedance", boundaries_sql)
        .groupBy("well_id", "boundary")
        .agg(
            count("impedance").alias("sides"),
            expr("sum(side * impedance) / sum(impedance)").alias("reflectivity"),
        )
        .filter("sides = 2")
    )
    # Truncate the wavelet one period from its centre, where its amplitude is negligible.
    max_lag = math.ceil(1000 / peak_hz / sample_ms)
    phase_sql = f"pow(pi() * {sql_double(peak_hz)} * lag * {sample_ms} / 1000, 2)"
    return (
        reflections.withColumn("lag", expr(f"explode(sequence(-{max_lag}, {max_lag}))"))
        .groupBy("well_id", expr(f"(boundary + lag) * {sample_ms}").alias("two_way_ms"))
        .agg(
            expr(
                f"sum(reflectivity * (1 - 2 * {phase_sql}) * exp(-{phase_sql})) AS amplitude"
            )
        )
    )
