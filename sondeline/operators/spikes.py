"""Spike detection with a Hampel filter: a rolling median and median absolute deviation (MAD).

A reading's neighbours are the nearest readings of its curve, however far away, so no fixed depth
halo is guaranteed to contain them. Instead, a first pass evaluates each segment of a log on its
own, which covers all but a few boundary readings. A second pass concatenates the segments'
boundary rows and evaluates those.

Rolling medians are over ten times faster in NumPy than as window expressions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from sondeline.operators.series import depth_block
from sondeline.schema import SENSOR_CURVES

# Interior spikes keep their block. Boundary rows get a null block, which co-locates them per curve.
_SCHEMA = (
    "well_id string, curve string, block bigint, depth double, reading double, "
    "local_median double, spread double"
)


def find_spikes(
    log: DataFrame, half_window: int = 5, threshold: float = 8.0
) -> DataFrame:
    """Find readings that lie more than ``threshold`` MADs from their window's median.

    The window spans ``half_window`` readings on either side. Incomplete windows are skipped.
    """
    hampel = _HampelFilter(half_window, threshold)
    return (
        log.select(depth_block().alias("block"), "well_id", "depth", *SENSOR_CURVES)
        .repartition("block", "well_id")
        .sortWithinPartitions("block", "well_id", "depth")
        .mapInArrow(hampel.within_pieces, _SCHEMA)
        .repartition("well_id", "curve", "block")
        .sortWithinPartitions("well_id", "curve", "block", "depth")
        .mapInArrow(hampel.across_pieces, _SCHEMA)
        .drop("block")
    )


def _assign_group_ids(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Assign an ID to each run of consecutive rows with the same ``keys``."""
    is_new_group = np.zeros(len(batch), dtype=bool)
    for key in keys:
        codes = pc.dictionary_encode(
            batch[key], null_encoding="encode"
        ).indices.to_numpy()
        is_new_group[1:] |= codes[1:] != codes[:-1]
    return np.cumsum(is_new_group)


def _has_full_window(group_ids: np.ndarray, half_window: int) -> np.ndarray:
    """Return a mask of the rows that have ``half_window`` rows of the same group on both sides."""
    mask = np.zeros(len(group_ids), dtype=bool)
    mask[half_window:-half_window] = (
        group_ids[: -2 * half_window] == group_ids[2 * half_window :]
    )
    return mask


@dataclass(frozen=True)
class _HampelFilter:
    half: int
    threshold: float

    def within_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the spikes and boundary rows of each segment (one well and block in one batch)."""
        for batch in batches:
            segment_ids = _assign_group_ids(batch, "block", "well_id")
            for curve in SENSOR_CURVES:
                readings = batch[curve].to_numpy(zero_copy_only=False)
                indices = np.flatnonzero(~np.isnan(readings))
                median, mad = self._measure(readings[indices], segment_ids[indices])
                is_boundary = ~_has_full_window(segment_ids[indices], 2 * self.half)
                keep_mask = is_boundary | self._is_spike(readings[indices], median, mad)
                indices = indices[keep_mask]
                yield pa.record_batch(
                    {
                        "well_id": batch["well_id"].take(indices),
                        "curve": pa.repeat(curve, len(indices)),
                        "block": pa.array(
                            batch["block"].to_numpy()[indices],
                            mask=is_boundary[keep_mask],
                        ),
                        "depth": batch["depth"].take(indices),
                        "reading": readings[indices],
                        "local_median": median[keep_mask],
                        "spread": mad[keep_mask],
                    }
                )

    def across_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the first-pass spikes, plus any among the readings not yet evaluated."""
        overlap = []
        for batch in batches:
            yield self._spikes(
                batch, batch["local_median"].to_numpy(), batch["spread"].to_numpy()
            )
            batch = pa.concat_batches([*overlap, batch])
            overlap = [batch[-2 * self.half :]]
            group_ids = _assign_group_ids(batch, "well_id", "curve", "block")
            median, mad = self._measure(batch["reading"].to_numpy(), group_ids)
            mad[~np.isnan(batch["spread"].to_numpy())] = np.nan
            yield self._spikes(batch, median, mad)

    def _measure(
        self, readings: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the rolling median and MAD. The MAD is NaN where a window crosses a group boundary."""
        half = self.half
        median, mad = np.full((2, len(readings)), np.nan)
        if len(readings) > 2 * half:
            sorted_windows = np.sort(
                sliding_window_view(readings, 2 * half + 1)
            ).T.copy()
            # The values nearest to the median are consecutive once sorted, so one sort is enough.
            deviations = np.abs(sorted_windows - sorted_windows[half])
            median[half:-half] = sorted_windows[half]
            mad[half:-half] = np.maximum(deviations[: half + 1], deviations[half:]).min(
                axis=0
            )
        return median, np.where(_has_full_window(group_ids, half), mad, np.nan)

    def _is_spike(
        self, readings: np.ndarray, median: np.ndarray, mad: np.ndarray
    ) -> np.ndarray:
        return (mad > 0) & (np.abs(readings - median) > self.threshold * mad)

    def _spikes(
        self, batch: pa.RecordBatch, median: np.ndarray, mad: np.ndarray
    ) -> pa.RecordBatch:
        batch_with_stats = pa.record_batch(
            [*batch.columns[:-2], median, mad], schema=batch.schema
        )
        return batch_with_stats.filter(
            self._is_spike(batch["reading"].to_numpy(), median, mad)
        )
