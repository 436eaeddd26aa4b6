"""Block gamma logs into beds using binary segmentation.

Each well is first aggregated into one-metre bins. An interval within the per-task bin limit, which
is nearly always the whole well, is segmented in a single task. Larger intervals are split using
parallel scans, one split per iteration, until each part fits in a task or needs no further split.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from sondeline.operators.groups import lookup_join, split_by_group_size
from sondeline.operators.series import Series, running_sum
from sondeline.operators.view import bin_gamma, collect_gamma_bins
from sondeline.workspace import materialize, save_pass

# Maximum number of bins to segment in a single task (16 MB).
MAX_BINS_PER_TASK = 1_000_000

_SEGMENT_KEYS = ["well_id", "stretch_top"]
_BED_COLUMNS = {
    "well_id": "string",
    "top_depth": "double",
    "base_depth": "double",
    "bins": "bigint",
    "mean_dgrc": "double",
}

# Gains within this relative tolerance differ only by floating-point error and count as a tie.
_TIE_TOLERANCE = 1e-12


def detect_bed_boundaries(
    log: DataFrame,
    min_gain: float = 1000.0,
    min_bins: int = 3,
    task_bins: int = MAX_BINS_PER_TASK,
) -> DataFrame:
    """Segment each well into beds, numbered from the top down.

    A bed is split at the point that most reduces the sum of squared deviations from the bed means,
    provided the reduction exceeds ``min_gain`` and each side has at least ``min_bins`` bins. Ties
    are broken by choosing the shallowest split.
    """
    criterion = _SplitCriterion(min_gain * (1 + _TIE_TOLERANCE), min_bins)
    bins = materialize(bin_gamma(log, 1).withColumn("stretch_top", lit(float("-inf"))))
    small_segments, large_segments = split_by_group_size(bins, _SEGMENT_KEYS, task_bins)
    bed_dfs = [criterion.segment(small_segments)]
    while large_segments is not None:
        with_splits = lookup_join(
            large_segments, criterion.best_cuts(large_segments), _SEGMENT_KEYS
        )
        bed_dfs.append(_segments_to_beds(with_splits.where("cut IS NULL")))
        new_top = expr("IF(bin_top < cut, stretch_top, cut) AS stretch_top")
        bins = with_splits.where("cut IS NOT NULL").select(
            "well_id", "bin_top", "gamma", new_top
        )
        small_segments, large_segments = split_by_group_size(
            save_pass(bins), _SEGMENT_KEYS, task_bins
        )
        bed_dfs.append(criterion.segment(small_segments))

    if len(bed_dfs) == 1:
        beds = Series.uncut(bed_dfs[0], ["well_id"], ["top_depth"])
    else:
        beds = Series.by_depth(
            materialize(reduce(DataFrame.unionByName, bed_dfs)), ["top_depth"]
        )
    return beds.scan(bed_no=running_sum("1")).rows.selectExpr(
        "well_id",
        "int(bed_no) AS bed_no",
        "top_depth",
        "base_depth",
        "bins",
        "mean_dgrc",
    )


def _segments_to_beds(bins: DataFrame) -> DataFrame:
    """Aggregate each segment's bins into a single bed."""
    beds = bins.groupBy(*_SEGMENT_KEYS).agg(
        F.min("bin_top").alias("top_depth"),
        expr("max(bin_top) + 1").alias("base_depth"),
        count("*").alias("bins"),
        avg("gamma").alias("mean_dgrc"),
    )
    return beds.drop("stretch_top")


@dataclass(frozen=True)
class _SplitCriterion:
    """Split gain is e^2 * n / (k(n - k)), where e sums the first k of n mean-centred bin values."""

    min_gain: float
    min_bins: int

    def best_cuts(self, bins: DataFrame) -> DataFrame:
        """Return the first bin below each segment's best split as ``cut``, if gain > ``min_gain``."""
        stats = bins.groupBy(*_SEGMENT_KEYS).agg(
            count("*").alias("n"), avg("gamma").alias("mean")
        )
        gains = materialize(
            Series.by_depth(
                lookup_join(bins, stats, _SEGMENT_KEYS), ["bin_top"], _SEGMENT_KEYS
            )
            .scan(place=running_sum("1"), excess=running_sum("gamma - mean"))
            .rows.selectExpr("*", "place - 1 AS k", "excess - (gamma - mean) AS e")
            .where(f"least(k, n - k) >= {self.min_bins}")
            .selectExpr(
                *_SEGMENT_KEYS,
                "bin_top",
                "try_divide(e * e * n, double(k) * (n - k)) AS gain",
            )
        )
        max_gains = gains.groupBy(*_SEGMENT_KEYS).agg(F.max("gain").alias("best"))
        return (
            lookup_join(
                gains, max_gains.where(col("best") > self.min_gain), _SEGMENT_KEYS
            )
            .where(col("gain") >= col("best") * (1 - _TIE_TOLERANCE))
            .groupBy(*_SEGMENT_KEYS)
            .agg(F.min("bin_top").alias("cut"))
        )

    def segment(self, bins: DataFrame) -> DataFrame:
        """Split segments that fit in a single task into beds."""
        schema = ", ".join(f"{name} {dtype}" for name, dtype in _BED_COLUMNS.items())
        return collect_gamma_bins(bins, _SEGMENT_KEYS).mapInPandas(
            self._segment_batches, schema
        )

    def _segment_batches(
        self, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            beds = [
                (
                    well_id,
                    tops[start],
                    tops[end - 1] + 1,
                    end - start,
                    gammas[start:end].mean(),
                )
                for well_id, _, tops, gammas in batch.itertuples(index=False)
                for start, end in self._beds(gammas)
            ]
            yield pd.DataFrame(beds, columns=list(_BED_COLUMNS))

    def _beds(self, gammas: np.ndarray) -> Iterator[tuple[int, int]]:
        pending = [(0, len(gammas))]
        while pending:
            start, end = pending.pop()
            split_offset = self._best_cut(gammas[start:end])
            if split_offset is None:
                yield start, end
            else:
                pending += [(start, start + split_offset), (start + split_offset, end)]

    def _best_cut(self, gammas: np.ndarray) -> int | None:
        n = len(gammas)
        k = np.arange(self.min_bins, n - self.min_bins + 1)
        e = np.cumsum(gammas - gammas.mean())[k - 1]
        gains = e * e * n / (k * (n - k))
        max_gain = gains.max(initial=0)
        return (
            int(k[np.argmax(gains >= max_gain * (1 - _TIE_TOLERANCE))])
            if max_gain > self.min_gain
            else None
        )
