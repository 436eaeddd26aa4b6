"""Propagate formation tops from picked wells to unpicked wells by matching their gamma logs.

A well that lacks a top gets candidates from the nearest wells that have picked and logged it. Each
source's gamma pattern is cross-correlated with the full target log, and its best match is a vote.
The depth with a weighted majority is accepted and propagated to the target's own neighbours. Their
votes can confirm or revise a top, and voting repeats until the depths converge.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from sondeline.functions.readings import sql_double
from sondeline.operators.geology import get_latest_tops
from sondeline.operators.groups import skew_safe_join, keep_last
from sondeline.operators.spatial import find_nearest_wells, impute_well_positions
from sondeline.operators.view import bin_gamma, collect_gamma_bins
from sondeline.workspace import save_pass

_TOP_KEYS = ["well_id", "formation"]
_FIELD_FORMATION_KEYS = ["field_name", "formation"]

# Minimum fraction of a pattern's length that both logs must cover to be compared.
_MIN_OVERLAP = 0.7


@dataclass(frozen=True)
class MatchingConfig:
    """Parameters for matching formation tops. Lengths are in metres.

    A match must reach ``min_correlation`` over ``half_pattern`` on each side of the top. Its
    evidence is the z-score of the correlation over twice that window, minus a penalty that grows
    slowly with shifts beyond ``usual_shift``. ``hearsay`` is the weight of a propagated top's vote
    relative to a pick's, and the weights of the agreeing votes must total at least ``min_support``.
    """

    neighbours: int = 6
    half_pattern: int = 24
    min_correlation: float = 0.8
    usual_shift: float = 50.0
    min_evidence: float = 5.0
    hearsay: float = 0.5
    min_support: float = 10.0
    agreement: float = 3.0


def propagate_tops(
    log: DataFrame,
    picks: DataFrame,
    wells: DataFrame,
    config: MatchingConfig = MatchingConfig(),
) -> DataFrame:
    """Return the current picks, plus a row for every other formation picked in a logged well's field.

    ``origin`` is ``picked``, ``carried`` or ``unresolved``. A propagated (``carried``) top has the
    number of agreeing ``votes``, and the best vote's ``source_well_id``, ``correlation`` and
    ``hops`` from a pick. An unresolved top has a null depth and a ``reason``: ``no_logged_pick``,
    ``no_match``, ``weak_match``, ``disputed`` or ``out_of_order``.
    """
    positions, radius = impute_well_positions(wells)
    gamma_logs = save_pass(collect_gamma_bins(bin_gamma(log, 1), ["well_id"]))
    picked_tops = save_pass(
        skew_safe_join(get_latest_tops(picks), positions, ["well_id"])
    )
    logged_wells = save_pass(positions.join(log, "well_id", "left_semi"))
    targets = skew_safe_join(
        logged_wells,
        picked_tops.select(*_FIELD_FORMATION_KEYS).distinct(),
        ["field_name"],
        "inner",
    )
    targets = save_pass(targets.join(picked_tops, _TOP_KEYS, "left_anti"))

    nearby_bin_count = f"size(filter(tops, top -> abs(top - floor(top_depth)) <= {config.half_pattern}))"
    has_coverage = expr(nearby_bin_count) >= _MIN_OVERLAP * (
        2 * config.half_pattern + 1
    )
    sources = (
        skew_safe_join(picked_tops, gamma_logs, ["well_id"], "inner")
        .where(has_coverage)
        .select(picked_tops.columns)
    )
    sources = save_pass(sources)
    initial_candidates = skew_safe_join(
        find_nearest_wells(
            targets, sources, config.neighbours, radius, _FIELD_FORMATION_KEYS
        ),
        sources.selectExpr(
            "well_id AS offset_well_id", "formation", "top_depth", "1 AS hops"
        ),
        ["offset_well_id", "formation"],
    )
    edges = find_nearest_wells(
        logged_wells, logged_wells, config.neighbours, radius, ["field_name"]
    )
    edges = save_pass(edges.join(targets.select(*_TOP_KEYS), "well_id"))
    tallies = _vote_until_converged(initial_candidates, edges, gamma_logs, config)

    has_source = sources.select(
        *_FIELD_FORMATION_KEYS, lit(True).alias("has_source")
    ).distinct()
    reason = (
        when(col("has_source").isNull(), "no_logged_pick")
        .when(col("support").isNull(), "no_match")
        .otherwise(col("reason"))
    )
    proposed_tops = skew_safe_join(
        targets.join(tallies, _TOP_KEYS, "left"), has_source, _FIELD_FORMATION_KEYS
    )
    return _validate_stratigraphic_order(
        proposed_tops.withColumn("reason", reason), picked_tops
    )


def _vote_until_converged(
    candidates: DataFrame,
    edges: DataFrame,
    gamma_logs: DataFrame,
    config: MatchingConfig,
) -> DataFrame:
    """Repeat the voting until the top depths converge, and return the final tally.

    A top is propagated again only with a new depth and higher support, which ensures termination.
    """
    votes = save_pass(_compute_votes(candidates, gamma_logs, config))
    propagated = None
    while True:
        tallies = save_pass(_tally_votes(votes, config))
        updates = tallies.where("reason IS NULL")
        if propagated is not None:
            previous = propagated.selectExpr(
                *_TOP_KEYS, "top_depth AS old_depth", "support AS old_support"
            )
            depth_changed = (
                f"abs(top_depth - old_depth) > {sql_double(config.agreement)}"
            )
            is_update = (
                f"old_depth IS NULL OR {depth_changed} AND support >= old_support + 1"
            )
            updates = save_pass(
                updates.join(previous, _TOP_KEYS, "left")
                .where(is_update)
                .select(updates.columns)
            )
        if updates.isEmpty():
            return tallies
        unchanged = (
            updates.limit(0)
            if propagated is None
            else propagated.join(updates, _TOP_KEYS, "left_anti")
        )
        propagated = save_pass(unchanged.unionByName(updates))
        source_updates = updates.withColumnRenamed("well_id", "offset_well_id")
        source_updates = source_updates.withColumn("hops", col("hops") + 1)
        # Do not propagate a top back to its source well.
        candidates = skew_safe_join(
            edges, source_updates, ["offset_well_id", "formation"], "inner"
        )
        candidates = candidates.where("source_well_id <> well_id")
        retained_votes = votes.join(
            source_updates, ["offset_well_id", "formation"], "left_anti"
        )
        votes = save_pass(
            retained_votes.unionByName(_compute_votes(candidates, gamma_logs, config))
        )


def _compute_votes(
    candidates: DataFrame, gamma_logs: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Return a weighted vote for each candidate top's best match, if it has enough evidence.

    Candidates are grouped by well pair, so the two logs are joined once for all their tops.
    """

    @pandas_udf("array<struct<depth: double, correlation: double, evidence: double>>")
    def match_tops(
        depths: pd.Series, sources: pd.DataFrame, targets: pd.DataFrame
    ) -> pd.Series:
        pairs = zip(
            depths, sources.itertuples(index=False), targets.itertuples(index=False)
        )
        return pd.Series(
            [_find_best_matches(*pair, config) for pair in pairs], dtype=object
        )

    pairs = candidates.groupBy("well_id", "offset_well_id").agg(
        collect_list(struct("formation", "top_depth", "hops")).alias("offer")
    )
    for join_key, side in (("well_id", "target"), ("offset_well_id", "source")):
        side_logs = gamma_logs.select(
            col("well_id").alias(join_key), struct("tops", "gammas").alias(side)
        )
        pairs = skew_safe_join(pairs, side_logs, [join_key], "inner")
    weight = f"evidence * IF(hops = 1, 1, {sql_double(config.hearsay)}) AS weight"
    return (
        pairs.withColumn("fit", match_tops("offer.top_depth", "source", "target"))
        .selectExpr("well_id", "offset_well_id", "inline(arrays_zip(offer, fit))")
        .select("well_id", "offset_well_id", "offer.*", "fit.*")
        .where(col("evidence") >= config.min_evidence)
        .selectExpr(
            *_TOP_KEYS, "offset_well_id", "hops", "depth", "correlation", weight
        )
    )


def _find_best_matches(
    depths: np.ndarray, source: tuple, target: tuple, config: MatchingConfig
) -> list[dict]:
    """For each source depth, find the target depth with the highest evidence score."""
    half_width = config.half_pattern
    # Shorten long gaps, and log-transform so that a single spike cannot dominate a correlation.
    steps = np.diff(target.tops, prepend=target.tops[0]).clip(max=2 * half_width + 1)
    bin_indices = np.cumsum(steps).astype(int)
    signal = np.full(bin_indices[-1] + 1, np.nan)
    signal[bin_indices] = np.log(target.gammas)
    matches = []
    for depth in depths:
        offsets = source.tops - np.floor(depth)
        in_window = np.abs(offsets) <= 2 * half_width
        pattern = np.full(4 * half_width + 1, np.nan)
        pattern[offsets[in_window].astype(int) + 2 * half_width] = np.log(
            source.gammas[in_window]
        )
        local_corr, local_overlap = (
            arr[bin_indices]
            for arr in _compute_sliding_correlations(
                pattern[half_width:-half_width], signal
            )
        )
        wide_corr, wide_overlap = (
            arr[bin_indices] for arr in _compute_sliding_correlations(pattern, signal)
        )
        shifts = target.tops - np.floor(depth)
        evidence = np.arctanh(wide_corr.clip(-0.99, 0.99)) * np.sqrt(wide_overlap)
        evidence -= 2 * np.log1p((shifts / config.usual_shift) ** 2)
        evidence *= (local_corr >= config.min_correlation) & (
            local_overlap >= _MIN_OVERLAP * (2 * half_width + 1)
        )
        best_idx = evidence.argmax()
        best_match = (
            depth + shifts[best_idx],
            min(local_corr[best_idx], 1.0),
            evidence[best_idx],
        )
        matches.append(dict(zip(("depth", "correlation", "evidence"), best_match)))
    return matches


def _compute_sliding_correlations(
    pattern: np.ndarray, signal: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the correlation and overlap in metres with ``pattern`` centred on each ``signal`` bin."""
    signal = np.pad(signal, len(pattern) // 2, constant_values=np.nan)
    x = np.nan_to_num(pattern)
    y = np.nan_to_num(signal)
    has_x = 1.0 - np.isnan(pattern)
    has_y = 1.0 - np.isnan(signal)
    overlap = np.correlate(has_y, has_x)
    sum_x = np.correlate(has_y, x)
    sum_y = np.correlate(y, has_x)
    scaled_var_x = overlap * np.correlate(has_y, x * x) - sum_x**2
    scaled_var_y = overlap * np.correlate(y * y, has_x) - sum_y**2
    has_variance = np.minimum(scaled_var_x, scaled_var_y) > 1e-6
    denominator = np.sqrt(np.where(has_variance, scaled_var_x * scaled_var_y, np.inf))
    return (overlap * np.correlate(y, x) - sum_x * sum_y) / denominator, overlap


def _tally_votes(votes: DataFrame, config: MatchingConfig) -> DataFrame:
    """Return each top's best-supported depth, with a ``reason`` if it is weak or disputed.

    Each top has few votes, so it is safe to collect them into an array.
    """
    top_window = Window.partitionBy(*_TOP_KEYS)
    within_tolerance = f"abs(vote.depth - depth) <= {sql_double(config.agreement)}"
    agreeing_votes = expr(f"filter(ballots, vote -> {within_tolerance})")

    def weighted_sum_sql(votes_col: str, term: str = "1") -> str:
        return f"aggregate({votes_col}, 0D, (sum, vote) -> sum + vote.weight * {term})"

    all_votes = sort_array(collect_list(struct("depth", "weight")).over(top_window))
    scored = votes.withColumn("ballots", all_votes).withColumn("near", agreeing_votes)
    scored = scored.withColumn("support", expr(weighted_sum_sql("near")))
    return keep_last(
        scored, _TOP_KEYS, ["support", "weight", "offset_well_id"]
    ).selectExpr(
        *_TOP_KEYS,
        f"depth + {weighted_sum_sql('near', '(vote.depth - depth)')} / support AS top_depth",
        "hops",
        "bigint(size(near)) AS votes",
        "offset_well_id AS source_well_id",
        "correlation",
        "support",
        f"""CASE WHEN support < {sql_double(config.min_support)} THEN 'weak_match'
                 WHEN 2 * support <= {weighted_sum_sql("ballots")} THEN 'disputed' END AS reason""",
    )


def _validate_stratigraphic_order(
    proposed_tops: DataFrame, picked_tops: DataFrame
) -> DataFrame:
    """Union in the picks, and reject any top that is out of order with a better-supported one.

    Two formations have a known order only if the intervals of two standard errors around their
    mean pick depths do not overlap.
    """
    margin = "2 * nvl(stddev(top_depth), 0) / sqrt(count(*))"
    depth_bounds = picked_tops.groupBy(*_FIELD_FORMATION_KEYS).agg(
        expr(f"avg(top_depth) - {margin} AS high"),
        expr(f"avg(top_depth) + {margin} AS low"),
    )
    picks = picked_tops.withColumns({"hops": lit(0), "support": lit(float("inf"))})
    tops = skew_safe_join(
        proposed_tops.unionByName(picks, allowMissingColumns=True),
        depth_bounds,
        _FIELD_FORMATION_KEYS,
    )
    valid_top = expr("IF(reason IS NULL, struct(top_depth, support, high, low), NULL)")
    is_out_of_order = """exists(others, other -> other.support > support AND (
        other.low < high AND other.top_depth > top_depth
        OR other.high > low AND other.top_depth < top_depth))"""
    return (
        tops.withColumn(
            "others", collect_list(valid_top).over(Window.partitionBy("well_id"))
        )
        .withColumn(
            "reason", expr(f"nvl(reason, IF({is_out_of_order}, 'out_of_order', NULL))")
        )
        .selectExpr(
            *_TOP_KEYS,
            "IF(reason IS NULL, top_depth, NULL) AS top_depth",
            "IF(reason IS NULL, IF(hops = 0, 'picked', 'carried'), 'unresolved') AS origin",
            "reason",
            "hops",
            "votes",
            "source_well_id",
            "correlation",
        )
    )
