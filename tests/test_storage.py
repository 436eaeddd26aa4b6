"""Tests for stored tables: incremental updates, idempotent reruns and failure recovery."""

from datetime import date
from types import SimpleNamespace

import pytest

from sondeline.jobs.backfill import backfill
from sondeline.jobs.maintenance import MergedLog, RawStore, VersionHistory
from sondeline.operators.las_data import data_lines, parse_samples
from sondeline.operators.versions import snapshot_as_of
from sondeline.operators.view import enrich
from sondeline.session import tuned
from sondeline.sources.files import Folder
from sondeline.streaming.live_view import LiveView
from sondeline.workspace import (
    create_scratch_folder,
    get_shared_folder,
    staging_folder,
    unique_name,
)
from tests.builders import (
    NOON,
    TWELVE_CURVE_VALUES,
    las_files,
    later,
    count_rows_on_disk,
    samples,
    values,
)

FIRST_DAY = date(2024, 3, 1)
SECOND_DAY = date(2024, 3, 2)


def _make_two_day_samples(spark, r15p):
    return samples(
        spark, (dict(depth=d, r15p=r15p, ingested_at=later(days=d)) for d in (0, 1))
    )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_staging_cleanup_removes_only_its_own_folder(spark):
    shared_folder = Folder(spark, get_shared_folder(spark))
    names_before = shared_folder.names()
    with pytest.raises(InterruptedError), staging_folder(spark, "copy") as folder:
        folder.write_text("rows", "1")
        raise InterruptedError
    assert shared_folder.names() == names_before


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_tuned_respects_user_config_and_restores_on_exit(spark):
    user_set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with tuned(spark, {user_set_key: 1, unset_key: 1}):
        assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == ("8", "1")
    assert spark.conf.get(unset_key, None) is None


def test_backfill_overwrites_only_requested_partitions(spark, tmp_path):
    warehouse = f"{tmp_path}/o'hara's tables"
    table_name = f"{unique_name('test')}.samples"
    backfill(_make_two_day_samples(spark, r15p=1), warehouse, table_name)
    table = backfill(
        _make_two_day_samples(spark, r15p=2), warehouse, table_name, days=[SECOND_DAY]
    )
    assert values(table.read(), "ingest_date", "r15p") == [
        (FIRST_DAY, 1),
        (SECOND_DAY, 2),
    ]
    assert table.read([date(2020, 1, 1)]).count() == 0


def test_recreated_table_recovers_existing_partitions(spark, tmp_path):
    table_name = f"{unique_name('test')}.samples"
    backfill(_make_two_day_samples(spark, r15p=1), str(tmp_path), table_name)
    spark.sql(f"DROP TABLE {table_name}")
    assert (
        backfill(
            _make_two_day_samples(spark, r15p=1), str(tmp_path), table_name, days=[]
        )
        .read()
        .count()
        == 2
    )


def test_backfill_rejects_table_without_dynamic_partition_overwrite(spark, tmp_path):
    table_name = f"default.{unique_name('foreign')}"
    spark.sql(
        f"CREATE TABLE {table_name} (depth double) USING parquet LOCATION '{tmp_path}'"
    )
    with pytest.raises(ValueError, match="dynamic partition overwrite"):
        backfill(_make_two_day_samples(spark, r15p=1), str(tmp_path), table_name)


@pytest.mark.parametrize("size", [300, 3000])
def test_update_writes_only_changed_rows_regardless_of_table_size(
    spark, tmp_path, size
):
    initial = samples(
        spark, (dict(depth=7500 + offset, dgrc=1) for offset in range(size))
    )
    updates = [dict(seq=9001, depth=7501, dgrc=1), dict(seq=9002, depth=7799, dgrc=2)]
    updates = samples(spark, (row | dict(ingested_at=later(days=1)) for row in updates))

    view = LiveView(spark, f"{tmp_path}/view")
    history = VersionHistory(spark, f"{tmp_path}/history")
    merged = MergedLog(spark, f"{tmp_path}/merged")
    merged.start_from(initial)
    for day, batch_df in ((FIRST_DAY, initial), (SECOND_DAY, updates)):
        view.merge(enrich(batch_df))
        history.extend(batch_df, through=day)
        merged.merge_files(
            parse_samples(data_lines(las_files(spark, f"7600 {TWELVE_CURVE_VALUES} 5")))
        )
    extra_row_counts = [
        count_rows_on_disk(tmp_path / name) - size
        for name in ("view", "history", "merged")
    ]
    assert extra_row_counts == [2, 2, 1]


def test_compaction_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    store = RawStore(spark, str(tmp_path))
    store.store(
        samples(spark, [dict(depth=1), dict(depth=1, ingested_at=later(days=1))])
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_text", interrupt)
        store.compact()

    columns = ["ingest_date", "rows_before", "rows_after", "max_seq"]
    assert values(store.compact(), *columns) == [
        (FIRST_DAY, 1, 0, None),
        (SECOND_DAY, 1, 1, 2),
    ]
    assert values(store.compact(), *columns) == [(SECOND_DAY, 1, 1, 2)]


def test_repeated_merge_leaves_measurements_unchanged(spark, tmp_path):
    merged = MergedLog(spark, str(tmp_path))
    merged.start_from(
        samples(spark, [dict(depth=1, aldclc=9), dict(depth=2, aldclc=9)])
    )
    updates = parse_samples(
        data_lines(
            las_files(spark, f"2 {TWELVE_CURVE_VALUES} 5\n3 {TWELVE_CURVE_VALUES} 6")
        )
    )
    merged.merge_files(updates)
    assert values(merged.table.read(), "outcome", by="depth") == [
        "kept",
        "replaced",
        "inserted",
    ]
    merged.merge_files(updates)
    assert values(merged.table.read(), "depth", "aldclc") == [(1, 9), (2, 5), (3, 6)]


def test_history_reproduces_snapshots_and_processes_each_day_once(spark, tmp_path):
    gammas = [10, 10, 20, 10]
    df = samples(
        spark,
        (
            dict(depth=1, dgrc=g, ingested_at=later(days=day))
            for day, g in enumerate(gammas)
        ),
    )
    for day in (1, 2, 3, 3, 2, 4, 4):
        history = VersionHistory(spark, str(tmp_path))
        history.extend(df, through=date(2024, 3, day))
    versions_df = history.table.read()
    assert values(versions_df, "version_no", "seq", "dgrc") == [
        (1, 1, 10),
        (2, 3, 20),
        (3, 4, 10),
    ]
    timestamps = [later(seconds=-1), NOON, later(days=2), later(days=9)]
    assert [
        values(snapshot_as_of(versions_df, ts), "version_no") for ts in timestamps
    ] == [[], [1], [2], [3]]
