"""Tests for the physical plan properties needed to handle very large, heavily skewed tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number, spark_partition_id

from sondeline.jobs.publish import publish_las_folder
from sondeline.operators import geology, groups, spatial
from sondeline.operators.las_data import data_lines
from sondeline.operators.series import Series, running_sum
from sondeline.plans import (
    inputs,
    interpretation,
    models,
    preparation,
    summaries,
    topics,
    viewer,
)
from sondeline.session import tuned
from sondeline.workspace import save_pass
from tests.builders import NOON, TWELVE_CURVE_VALUES, las_files, table, values

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def final_plan(spark, capsys):
    def get_final_plan(df: DataFrame) -> str:
        with tuned(spark, {"spark.sql.maxMetadataStringLength": 2000}):
            df.collect()
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def _columns_read(plan: str) -> list[str]:
    return re.findall(
        r"(\w+):\w+", re.search(r"log_samples.*ReadSchema: struct<(.*)>", plan)[1]
    )


def _max_partition_fraction(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_depth_and_label_filters_are_pushed_down(spark, small_dir, final_plan):
    plan = final_plan(viewer.reading_table_filter(spark, small_dir))
    assert "GreaterThanOrEqual(depth,7500.0)" in plan
    assert "LessThan(depth,10000.0)" in plan
    assert _columns_read(plan) == ["well_id", "seq", "depth", "r15p", "r39p"]


def test_unused_curve_columns_are_pruned(spark, small_dir, final_plan):
    plan = final_plan(interpretation.elastic_properties(spark, small_dir))
    assert _columns_read(plan) == ["well_id", "seq", "depth", "btcs", "btcss", "alcdlc"]


def test_small_wells_are_cleaned_and_aggregated_in_one_shuffle(
    spark, small_dir, final_plan
):
    assert (
        final_plan(summaries.curve_statistics(spark, small_dir)).count("Exchange") == 1
    )


def test_depths_are_partially_deduplicated_before_shuffle(spark, small_dir, final_plan):
    assert re.search(
        r"WindowGroupLimit .*, 1, Partial", final_plan(inputs.log(spark, small_dir))
    )


def test_chained_series_scans_share_one_file_scan(spark, small_dir, final_plan):
    assert (
        final_plan(interpretation.sonic_travel_time(spark, small_dir)).count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        preparation.resample_regular_grid,
        preparation.fill_short_gaps,
        preparation.smooth_curves,
        interpretation.cutoff_sensitivity,
        interpretation.core_log_match,
    ],
)
def test_windows_and_joins_are_not_partitioned_by_well_alone(
    spark, small_dir, final_plan, query
):
    plan = final_plan(query(spark, small_dir))
    partition_specs = re.findall(r"Window \[.*\], \[(.*)\], \[.*\]", plan)
    extra_keys = [
        set(re.findall(r"(\w+)#", spec)) - {"well_id", "curve"}
        for spec in partition_specs
    ]
    assert extra_keys and all(
        keys in ({"_block"}, {"pivot"}, {"depth"}) for keys in extra_keys
    )
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition|Python", plan)


@pytest.mark.parametrize(
    "query",
    [viewer.curve_tracks, summaries.curve_histograms, models.multivariate_outliers],
)
def test_well_aggregates_reuse_exchange_without_materializing_log(
    spark, small_dir, final_plan, query
):
    plan = final_plan(query(spark, small_dir))
    assert "ExistingRDD" not in plan and "ReusedExchange" in plan


def test_frequent_readings_use_one_scan_and_stay_in_jvm(spark, small_dir, final_plan):
    plan = final_plan(summaries.approx_frequent_readings(spark, small_dir))
    assert plan.count("FileScan") == 1 and not re.search(
        "Python|Arrow|ExistingRDD", plan
    )


def test_lines_are_published_without_shuffle(spark, tmp_path, final_plan):
    (tmp_path / "w.las").write_text(f"1 {TWELVE_CURVE_VALUES} 0")
    plans = []
    topic = SimpleNamespace(
        publish=lambda messages, order: plans.append(final_plan(messages))
    )
    assert publish_las_folder(spark, str(tmp_path), topic) == (1, 1)
    assert "partitioning(" not in plans[0]


def test_messages_are_parsed_once_despite_downstream_filters(
    spark, small_dir, final_plan
):
    plan = final_plan(topics.topic_store_reconciliation(spark, small_dir))
    assert plan.count("from_json(StructField( depth,FloatType") == 1


def test_large_well_is_scanned_across_partitions(spark):
    well_df = spark.range(40_000).selectExpr(
        "'w' AS well_id", "7000 + id / 10 AS depth"
    )
    with tuned(spark, NO_COALESCING):
        scanned_df = Series.by_depth(well_df).scan(place=running_sum("1")).rows
        assert _max_partition_fraction(scanned_df.filter("place > 0")) < 0.3


def test_large_file_is_parsed_across_partitions(spark):
    with tuned(spark, NO_COALESCING):
        assert (
            _max_partition_fraction(data_lines(las_files(spark, "1 2\n" * 60_000)))
            < 0.3
        )


def test_skewed_join_key_is_split_between_aggregate_and_window_on_same_key(
    spark, final_plan
):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id, 1)) AS key", "id"
    )
    agg_df = df.groupBy("key").agg(F.max("id").alias("last_id"))
    rank = row_number().over(Window.partitionBy("key").orderBy("id"))
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with tuned(spark, NO_AUTOMATIC_BROADCAST | low_skew_thresholds):
        joined_df = (
            groups.skew_safe_join(df, agg_df, ["key"])
            .withColumn("rank", rank)
            .filter("rank = 1")
        )
        assert "skew=true" in final_plan(joined_df)


@pytest.mark.parametrize(
    ("limit", "join"), [(100, "BroadcastHashJoin"), (99, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(
    spark, monkeypatch, final_plan, limit, join
):
    monkeypatch.setattr(groups, "BROADCAST_ROWS", limit)
    lookup_df = spark.range(100).selectExpr("id", "-id AS negated")
    with tuned(spark, NO_AUTOMATIC_BROADCAST):
        assert join in final_plan(
            groups.lookup_join(spark.range(1000), lookup_df, ["id"])
        )


def test_predict_tops_does_not_broadcast(spark, monkeypatch, final_plan):
    def capture_plan_and_save(df: DataFrame) -> DataFrame:
        plans.append(final_plan(df))
        return save_pass(df)

    plans = []
    for module in (geology, spatial):
        monkeypatch.setattr(module, "save_pass", capture_plan_and_save)
    field_sizes = {"crowded": spatial.CELL_CAPACITY + 6, "sparse": 3}
    well_keys = [
        (field, index) for field, size in field_sizes.items() for index in range(size)
    ]
    wells = (
        dict(well_id=f"{f}{n}", field_name=f, east_m=10 * n, north_m=0)
        for f, n in well_keys
    )
    picks = (
        dict(
            pick_id=i, well_id=f"{f}{n}", formation="chalk", top_depth=n, picked_at=NOON
        )
        for i, (f, n) in enumerate(well_keys)
        if n
    )
    wells_df = table(spark, "wells", wells)
    tops_df = geology.predict_tops(wells_df, table(spark, "formation_tops", picks))
    assert not any("Broadcast" in plan for plan in [*plans, final_plan(tops_df)])
    actual = values(tops_df, "well_id", "offset_wells", "nearest_m", "disagreement")
    assert actual == [("crowded0", 3, 10, 2), ("sparse0", 2, 10, 1)]
