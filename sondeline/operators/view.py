"""Transform ingested samples into logs: one row per well and depth, with derived values."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from sondeline.functions.clock import is_on_dates, utc_date
from sondeline.functions.petrophysics import porosity, water_saturation
from sondeline.functions.readings import (
    is_present,
    reading,
    floor_as_double,
    sentinel_to_null,
)
from sondeline.operators.groups import keep_last
from sondeline.schema import (
    CURVES,
    DEPTH_KEY,
    DERIVED_COLUMNS,
    FEATURES,
    MEASUREMENT_COLUMNS,
    VIEW_WINDOW,
    DepthWindow,
)


def filter_by_ingest_date(
    samples: DataFrame, dates: Collection[date] | None = None
) -> DataFrame:
    """Filter samples to the given UTC ingestion dates, if specified, and add ``ingest_date``."""
    filtered = (
        samples if dates is None else samples.filter(is_on_dates("ingested_at", dates))
    )
    return filtered.withColumn("ingest_date", utc_date("ingested_at"))


def list_ingest_dates(samples: DataFrame) -> list[date]:
    """Return the distinct UTC ingestion dates in ascending order."""
    return sorted(
        day for (day,) in samples.select(utc_date("ingested_at")).distinct().collect()
    )


def enrich(samples: DataFrame) -> DataFrame:
    """Add ``phi`` and ``sw``. NaN and infinite inputs follow floating-point arithmetic."""
    return samples.withColumns({"phi": porosity(), "sw": water_saturation()})


def nullify_sentinels(samples: DataFrame) -> DataFrame:
    """Replace the missing-value sentinel with null in every measurement column, including depth."""
    return samples.withColumns(
        {name: sentinel_to_null(name) for name in MEASUREMENT_COLUMNS}
    )


def clean_readings(samples: DataFrame) -> DataFrame:
    """Replace missing curve values with null and derive ``phi`` and ``sw`` from the cleaned values."""
    enriched = enrich(samples.withColumns({name: reading(name) for name in CURVES}))
    return enriched.withColumns({name: reading(name) for name in DERIVED_COLUMNS})


def filter_valid_depths(
    samples: DataFrame, window: DepthWindow | None = None
) -> DataFrame:
    """Return the samples that have a valid depth, within ``window`` if one is given."""
    valid_samples = samples.filter(is_present("depth"))
    return (
        valid_samples
        if window is None
        else valid_samples.filter(col("depth").between(*window))
    )


def latest_per_depth(samples: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per well and depth, even if an earlier one was more complete."""
    return keep_last(samples, DEPTH_KEY, ["seq"])


def clean_log(samples: DataFrame, window: DepthWindow | None = None) -> DataFrame:
    """Build the base log for analyses: the latest row per depth, with missing values as null."""
    valid_samples = filter_valid_depths(samples, window).selectExpr(
        "well_id", "seq", *MEASUREMENT_COLUMNS
    )
    return clean_readings(latest_per_depth(valid_samples))


def current_view(samples: DataFrame) -> DataFrame:
    """Return the clean log within the viewer's depth window."""
    return clean_log(samples, VIEW_WINDOW)


def feature_rows(log: DataFrame) -> DataFrame:
    """Return the rows of a clean log where all four rock-typing curves are positive."""
    return log.filter(" AND ".join(f"{name} > 0" for name in FEATURES))


def bin_gamma(log: DataFrame, bin_metres: int) -> DataFrame:
    """Average the positive gamma readings per well and non-empty depth bin, starting at ``bin_top``.

    The number of bins is bounded by the well's length, regardless of its sampling density.
    """
    bin_top = (bin_metres * floor_as_double(f"depth / {bin_metres}")).alias("bin_top")
    return (
        log.filter("dgrc > 0")
        .groupBy("well_id", bin_top)
        .agg(avg("dgrc").alias("gamma"))
    )


def collect_gamma_bins(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect ``bin_gamma`` output into ``tops`` and ``gammas`` arrays per group, sorted by depth."""
    return (
        bins.groupBy(*keys)
        .agg(expr("sort_array(collect_list(struct(bin_top, gamma))) AS bins"))
        .selectExpr(*keys, "bins.bin_top AS tops", "bins.gamma AS gammas")
    )


def compute_logged_ranges(samples: DataFrame) -> DataFrame:
    """Return each well's minimum and maximum valid depth as ``top_depth`` and ``base_depth``."""
    return (
        filter_valid_depths(samples)
        .groupBy("well_id")
        .agg(F.min("depth").alias("top_depth"), F.max("depth").alias("base_depth"))
    )
