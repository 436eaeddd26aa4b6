"""Tests for pagination cursors and page boundaries, using pages small enough to verify by hand."""

import random
import re
from datetime import date
from math import nan

import pytest
from pyspark.sql import DataFrameWriter

from sondeline.jobs.viewer import PollingViewer, ticks
from sondeline.operators.page_walk import page_walk, paginate_by_day
from sondeline.operators.reading_tables import TABLE_COLUMNS
from sondeline.operators.view import filter_by_ingest_date
from sondeline.session import tuned
from sondeline.sources.tables import empty_table
from sondeline.workspace import save_pass
from tests.builders import NOON, later, samples, table, values


def _make_samples_at_depths(spark, *depths):
    return samples(spark, (dict(depth=depth) for depth in depths))


def _make_viewer(spark, folder):
    return PollingViewer(spark, str(folder), table(spark, "curve_catalog", []))


def test_polling_viewer_fetches_only_rows_past_cursor(spark, tmp_path):
    def refresh(*depths):
        return _make_viewer(spark, tmp_path).refresh(
            _make_samples_at_depths(spark, *depths), NOON.date(), page_size=3
        )

    stored_depths = [-999.25, -999.25, -999.25, 7000, 8000, 8000, 8001, nan, None]
    assert [refresh(*stored_depths) for _ in range(4)] == [3, 3, 1, 0]
    assert refresh(*stored_depths, 7900, 12_000) == 1
    assert refresh(*stored_depths, 7900, 12_000, 9000) == 0
    viewer = _make_viewer(spark, tmp_path)
    assert values(viewer.view(), "depth", "seq") == [(8000, 6), (8001, 7)]
    refreshes = values(viewer.refreshes(), "refresh_no", "cursor_depth", "view_rows")
    assert refreshes == [(1, -999.25, 0), (2, 8000, 1), (3, 8001, 2), (4, 12_000, 2)]


def test_catch_up_skips_same_rows_as_single_refreshes_and_populates_panels(
    spark, tmp_path
):
    # The first page ends between rows of equal depth, and the second day starts with a row
    # shallower than the cursor.
    records = [
        (0, 8000, 1),
        (0, 8001, 3),
        (0, 8001, 9),
        (0, 8002, None),
        (1, 7900, 9),
        (1, 8003, 3),
    ]
    rows = (
        dict(ingested_at=later(days=n), depth=d, r09p=r, r39p=1) for n, d, r in records
    )
    viewer = _make_viewer(spark, tmp_path)
    daily_df = filter_by_ingest_date(samples(spark, rows))
    assert [viewer.catch_up(daily_df, page_size=2) for _ in range(2)] == [4, 0]
    assert values(
        viewer.refreshes(), "refresh_no", "table_date", "page_rows", "mean_sw"
    ) == [
        (1, date(2024, 3, 1), 2, 0.375),
        (2, date(2024, 3, 1), 1, 0.375),
        (3, date(2024, 3, 2), 1, 1 / 3),
    ]
    panels = viewer.panels(table(spark, "track_axes", []))
    readings = panels["readings"].filter("mnemonic = 'R09P'")
    assert values(readings, "reading", by="depth") == [1, 3, None, 3]
    assert values(panels["statistics"].filter("statistic = 'max'"), "r09p") == ["3.00"]


def test_readings_are_written_without_shuffle_and_deduplicated_to_latest(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_write(writer, path, *args, **kwargs):
        if "/readings/" in path:
            writer._df.explain()
        original_write(writer, path, *args, **kwargs)

    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    rows = (dict(depth=8000, seq=seq, r09p=seq) for seq in (2, 3, 1))
    viewer = _make_viewer(spark, tmp_path)
    assert viewer.catch_up(filter_by_ingest_date(samples(spark, rows))) == 3
    plan = capsys.readouterr().out
    assert "mnemonic" in plan and not re.search(r"partitioning\((part|well_id)", plan)
    readings = viewer.panels(table(spark, "track_axes", []))["readings"]
    assert readings.columns == list(TABLE_COLUMNS)
    assert values(readings.filter("mnemonic = 'R09P'"), "reading") == [3]


def test_long_history_is_paginated_without_shuffle(spark, monkeypatch, capsys):
    for module in ("groups", "page_walk"):
        monkeypatch.setattr(
            f"sondeline.operators.{module}.BROADCAST_ROWS", 2, raising=False
        )

    def explain_and_save(df):
        df.explain()
        return save_pass(df)

    monkeypatch.setattr(
        "sondeline.operators.page_walk.save_pass", explain_and_save, raising=False
    )
    records = [(0, 2), (1, 1), (1, 3), (2, 3), (2, 4)]
    daily_df = filter_by_ingest_date(
        samples(spark, (dict(ingested_at=later(days=n), depth=d) for n, d in records))
    )
    with tuned(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        _, fetched_df = paginate_by_day(
            daily_df, empty_table(spark, "well_id string, cursor_depth double")
        )
        fetched_df.explain()
    assert "partitioning(" not in capsys.readouterr().out
    assert values(fetched_df, "seq") == [1, 3, 5]


def test_refresh_interval_is_half_a_second(monkeypatch):
    delays = []
    monkeypatch.setattr("sondeline.jobs.viewer.sleep", delays.append)
    monkeypatch.setattr("sondeline.jobs.viewer.monotonic", lambda: sum(delays))
    assert list(ticks(limit=3)) == [0, 1, 2] and delays == [0, 0.5, 0.5]


def _reference_pages(depths: list[float], page_size: int) -> list[tuple]:
    pages, remaining = [], sorted(depths)
    while remaining:
        page, tail = remaining[:page_size], remaining[page_size:]
        remaining = [depth for depth in tail if depth > page[-1]]
        pages.append(
            (len(pages) + 1, len(page), page[0], page[-1], len(tail) - len(remaining))
        )
    return pages


@pytest.mark.parametrize(
    ("page_size", "stretch_depths"), [(1, 7), (5, 1), (7, 10), (60, 8)]
)
def test_chunked_pagination_matches_sequential_reference(
    spark, page_size, stretch_depths
):
    rng = random.Random(page_size)
    wells = {
        well_id: [
            d * 3.0 for d in range(size) for _ in range(rng.choice([1, 1, 1, 2, 3, 19]))
        ]
        for well_id, size in (("long", 280), ("odd", 33), ("short", 1))
    }
    df = samples(
        spark, (dict(well_id=w, depth=d) for w, depths in wells.items() for d in depths)
    )
    actual = page_walk(df, page_size, stretch_depths)
    expected = [
        (well_id, *page)
        for well_id in wells
        for page in _reference_pages(wells[well_id], page_size)
    ]
    assert values(actual, *actual.columns) == expected
