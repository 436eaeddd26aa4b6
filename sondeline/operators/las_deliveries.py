"""Compare a well's LAS files with each other and with its real-time log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count,
    expr,
    regexp_replace,
    sha2,
    struct,
)

from sondeline.functions import las_text
from sondeline.functions.aggregates import correlation
from sondeline.functions.readings import is_positive, floor_as_double
from sondeline.operators.groups import skew_safe_join, keep_last
from sondeline.operators.las_data import FILE_COLUMNS
from sondeline.operators.series import Series, group_overlapping_intervals
from sondeline.operators.view import filter_valid_depths
from sondeline.workspace import materialize

# Gamma curves are compared in half-metre bins, which are grouped into segments for the join.
_BINS_PER_METRE = 2
_BINS_PER_SEGMENT = 32


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Flag a well's files with duplicate data lines, ignoring names, headers, comments and spacing.

    Only a SHA-256 digest of each file is shuffled. The earliest delivery is the original.
    """
    lines = las_text.data_lines(col("las_text"))
    content = regexp_replace(array_join(lines, "\n"), r"(?U)[^\S\n]++", " ")
    digests = materialize(
        files.select(*FILE_COLUMNS, sha2(content, 256).alias("digest"))
    )
    digests = digests.filter("digest <> sha2('', 256)")
    groups = digests.groupBy("well_id", "digest").agg(
        F.min(struct("delivered_at", "file_id"))["file_id"].alias("original_id"),
        count("*").alias("copies"),
    )
    return skew_safe_join(digests, groups, ["well_id", "digest"]).selectExpr(
        "file_id",
        "well_id",
        "original_id",
        "copies",
        "file_id <> original_id AS is_duplicate",
    )


def compute_depth_coverage(file_samples: DataFrame) -> DataFrame:
    """Merge the depth ranges of each well's files and measure the gap above each interval."""
    ranges = materialize(
        filter_valid_depths(file_samples)
        .groupBy("well_id", "file_id")
        .agg(F.min("depth").alias("top"), F.max("depth").alias("base"))
        .groupBy("well_id", "top")
        .agg(F.max("base").alias("base"), count("*").alias("files"))
    )
    return (
        group_overlapping_intervals(Series.by_depth(ranges, ["top"]), "top", "base")
        .groupBy("well_id", "interval_no")
        .agg(
            F.min("top").alias("top_depth"),
            F.max("base").alias("base_depth"),
            F.sum("files").alias("files"),
            expr("min_by(top - reached, top)").alias("hole_above"),
        )
    )


def _bin_gamma(samples: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    bin_no = floor_as_double(f"{_BINS_PER_METRE} * depth")
    return (
        samples.filter(is_positive("depth") & is_positive("dgrc"))
        .groupBy(*keys, bin_no.alias(f"{prefix}_bin"))
        .agg(avg("dgrc").alias(f"{prefix}_gamma"))
    )


def estimate_depth_shifts(
    file_samples: DataFrame, samples: DataFrame, max_lag: int = 10, min_pairs: int = 20
) -> DataFrame:
    """Estimate each file's depth shift (m) by cross-correlating its gamma ray with the stored log.

    ``max_lag`` is in bins. Both sides are joined on depth segment, so each bin is shuffled about
    once rather than once per lag.
    """
    file_bins = _bin_gamma(file_samples, ["well_id", "file_id"], "file").withColumn(
        "stretch", expr(f"floor(file_bin / {_BINS_PER_SEGMENT})")
    )
    bounds_sql = ", ".join(
        f"floor((log_bin {sign} {max_lag}) / {_BINS_PER_SEGMENT})" for sign in "-+"
    )
    log_bins = _bin_gamma(samples, ["well_id"], "log").withColumn(
        "stretch", expr(f"explode(sequence({bounds_sql}))")
    )
    lag_correlations = (
        skew_safe_join(file_bins, log_bins, ["well_id", "stretch"], "inner")
        .withColumn("lag", expr("log_bin - file_bin"))
        .filter(F.abs("lag") <= max_lag)
        .groupBy("file_id", "well_id", "lag")
        .agg(
            count("*").alias("pairs"),
            correlation("file_gamma", "log_gamma").alias("correlation"),
        )
        .filter((col("pairs") >= min_pairs) & col("correlation").isNotNull())
        # Round the coefficients to ignore floating-point error, and break ties by lowest lag.
        .selectExpr("*", "rint(correlation * 1e12) AS fit", "-lag AS lowness")
    )
    return keep_last(lag_correlations, ["file_id"], ["fit", "lowness"]).selectExpr(
        "file_id",
        "well_id",
        f"lag / {_BINS_PER_METRE} AS depth_shift",
        "pairs",
        "correlation",
    )
