"""End-to-end tests for each CLI command, from argument parsing to stored output."""

import shlex
from pathlib import Path

import pytest

from sondeline.cli import main
from sondeline.jobs.maintenance import MergedLog, VersionHistory
from sondeline.workspace import unique_name
from tests.builders import TWELVE_CURVE_VALUES, later, samples, values


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``@`` to a directory containing ``las`` and ``samples``."""
    (tmp_path / "las").mkdir()
    (tmp_path / "las" / "w.las").write_text(
        f"~A\n8000 {TWELVE_CURVE_VALUES} 0\n8000.5 {TWELVE_CURVE_VALUES} 1\nend"
    )
    sample_rows = [
        dict(depth=8000, dgrc=999),
        dict(depth=8001, ingested_at=later(days=1)),
    ]
    samples(spark, sample_rows).write.parquet(f"{tmp_path}/samples")

    def run_command(command: str) -> str:
        main(shlex.split(command.replace("@", str(tmp_path))))
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def space():
    return unique_name("cli")


def test_publish_then_consume(spark, run, space, tmp_path):
    assert "3 data lines loaded, 2 messages" in run(
        "publish --las @/las --broker @/b --topic t"
    )
    table_args = (
        f"--warehouse @/tables --raw-table {space}.raw --enriched-table {space}.rich"
    )
    run(
        f"consume --broker @/b --topic t --folder @/consumer {table_args} --batch-limit 1"
    )
    assert values(spark.table(f"{space}.rich"), "depth", "sw") == [
        (8000, 0.25),
        (8000.5, 0.25),
    ]
    run(
        f"watch-samples live-view --samples @/tables/{space}/raw --folder @/view --save @/rows"
    )
    assert values(spark.read.parquet(f"{tmp_path}/rows"), "aldclc", by="seq") == [0, 1]

    run("quarantine-topic --broker @/b --topic t --output @/sorted")
    assert spark.read.parquet(f"{tmp_path}/sorted/table=accepted").count() == 2
    run("watch-topic feed-health --broker @/b --topic t --folder @/health")
    assert values(spark.read.parquet(f"{tmp_path}/health/output"), "messages") == [2]
    run("watch-latency --broker @/b --topic t --samples @/samples --folder @/latency")
    assert spark.read.parquet(f"{tmp_path}/latency/output").count() == 2


def test_run_all_executes_every_stage(spark, run, space, tmp_path):
    table_args = f"--raw-table {space}.raw --enriched-table {space}.rich"
    run(f"run-all --las @/las --folder @/all {table_args} --save @/statistics")
    stats_df = spark.read.parquet(f"{tmp_path}/statistics")
    assert values(stats_df.filter("curve = 'aldclc'"), "well_id", "n", "mean") == [
        ("w", 2, 0.5)
    ]


def test_directory_watch_commands(spark, run, space, small_dir, tmp_path):
    run(
        f"watch-las --las @/las --folder @/loader --warehouse @/tables --las-table {space}.las"
    )
    assert spark.table(f"{space}.las").count() == 2
    run("watch-samples live-view --samples @/samples --folder @/view --save @/rows")
    assert values(spark.read.parquet(f"{tmp_path}/rows"), "depth") == [8000, 8001]
    run(f"watch-scales --samples @/samples --data {small_dir} --folder @/alerts")
    assert values(spark.read.parquet(f"{tmp_path}/alerts/output"), "curve") == ["dgrc"]


def test_table_maintenance_commands(spark, run, space, tmp_path):
    run(
        f"backfill --samples @/samples --warehouse @/tables --table {space}.t --days 2024-03-02"
    )
    assert values(spark.table(f"{space}.t"), "depth") == [8001]
    assert "rows_after" in run("compact --samples @/samples --folder @/raw")
    assert len(run("superseded --folder @/raw").split()) == 2
    run("merge-las --las @/las --samples @/samples --folder @/merged")
    merged_df = MergedLog(spark, f"{tmp_path}/merged").table.read()
    assert values(merged_df, "outcome", by="depth") == ["replaced", "inserted", "kept"]
    run("history --samples @/samples --folder @/history --through 2024-03-01")
    assert values(
        VersionHistory(spark, f"{tmp_path}/history").table.read(), "depth"
    ) == [8000]


def test_viewer_refresh_writes_all_panels(run, small_dir, tmp_path):
    viewer_args = f"--data {small_dir} --folder @/viewer"
    output = run(
        f"refresh-viewer --samples @/samples {viewer_args} --day 2024-03-01 --times 2"
    )
    assert output == "1 rows fetched\n0 rows fetched\n"
    run(f"panels {viewer_args} --output @/panels")
    panels = sorted(path.name for path in (tmp_path / "panels").iterdir())
    assert panels == ["layout", "parameters", "readings", "statistics", "tracks"]


def test_browse_filters_and_sorts_readings(spark, run, small_dir, tmp_path):
    filter_args = (
        "--filter mnemonic contains DG --filter depth >= 8000 --filter depth < 8001.5"
    )
    run(
        f"browse --samples @/samples --data {small_dir} {filter_args} --descending --save @/table"
    )
    rows = values(spark.read.parquet(f"{tmp_path}/table"), "row_no", "depth", "reading")
    assert rows == [(1, 8001, None), (2, 8000, 999)]


def test_release_publishes_one_batch_per_call(run):
    outputs = [run("release --samples @/samples --folder @/backfill") for _ in range(3)]
    assert outputs == ["released\n", "released\n", "nothing left to release\n"]


def _text(output_dir: Path) -> str:
    return "".join(path.read_text() for path in output_dir.rglob("part-*"))


def test_file_export_commands(spark, run, tmp_path):
    run("report --samples @/samples --output @/report")
    assert _text(tmp_path / "report").startswith("Well,Statistic,DEPTH,DGRC,")
    run("export-las --samples @/samples --output @/export")
    assert "~ASCII\n8000.0 999.0 -999.25" in _text(tmp_path / "export")
    run("quarantine-las --las @/las --output @/rejected")
    assert values(spark.read.parquet(f"{tmp_path}/rejected"), "line_text") == ["end"]
