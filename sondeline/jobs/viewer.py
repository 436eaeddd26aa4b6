"""Polling refresh loop that updates the viewer for all wells at once."""

from collections.abc import Iterator
from datetime import date
from itertools import count
from time import monotonic, sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sondeline.jobs.database_load import daily_tables, enriched_table_name
from sondeline.jobs.database_poll import rows_past_cursors
from sondeline.operators.groups import skew_safe_join, keep_last
from sondeline.operators.page_walk import paginate_by_day
from sondeline.operators.paging import PAGE_SIZE, next_page, page_ends
from sondeline.operators.reading_tables import (
    build_labelled_readings,
    build_parameter_table,
)
from sondeline.operators.series import BLOCK_COLUMN, Series, running_sum
from sondeline.operators.statistics import format_statistics_panel
from sondeline.operators.tracks import build_curve_tracks, build_track_layout
from sondeline.operators.view import (
    nullify_sentinels,
    clean_readings,
    enrich,
    filter_valid_depths,
)
from sondeline.schema import DERIVED_COLUMNS, VIEW_WINDOW, DepthWindow
from sondeline.sources.database import Database
from sondeline.sources.snapshots import UNPARTITIONED, KeyedTable, well_buckets
from sondeline.streaming.live_view import LiveStatistics
from sondeline.workspace import materialize, save_pass

REFRESH_SECONDS = 0.5

# Running totals stored with each well's cursor: name -> (SQL type, increment per page or view row).
_TOTALS = {
    "refresh_no": ("bigint", "is_page"),
    "view_rows": ("bigint", "1 - is_page"),
    **{
        f"{name}_values": ("bigint", f"int({name} IS NOT NULL)")
        for name in DERIVED_COLUMNS
    },
    **{f"{name}_sum": ("double", name) for name in DERIVED_COLUMNS},
}
_REFRESH_SCHEMA = (
    "well_id string, table_date date, page_rows bigint, cursor_depth double, "
    + (", ".join(f"{name} {sql_type}" for name, (sql_type, _) in _TOTALS.items()))
)
_READING_SCHEMA = (
    "well_id string, depth double, mnemonic string, descr string, unit string, reading double, "
    "seq bigint"
)


class PollingViewer:
    """A view loaded incrementally from daily tables, paginated with one depth cursor per well.

    Requires only a table that can be polled, such as a daily database table, rather than a stream.
    Unlike ``streaming.live_view.LiveView``, it misses late rows at or shallower than the cursor.

    Writes to all tables under ``folder`` are idempotent and the cursors are committed last, so an
    interruption at any point only causes the same page to be fetched again.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: DataFrame,
        window: DepthWindow = VIEW_WINDOW,
    ):
        def build_well_table(name: str, *extra_keys: str) -> KeyedTable:
            table_args = _REFRESH_SCHEMA, well_buckets(spark), ["well_id", *extra_keys]
            return KeyedTable(spark, f"{folder}/{name}", *table_args)

        self._catalog = catalog
        self._live = LiveStatistics(spark, folder, window)
        # Readings have one row per curve, so shuffling them costs many times more than the view.
        table_args = (
            _READING_SCHEMA,
            UNPARTITIONED,
            ["well_id", "depth", "mnemonic"],
            ["seq"],
        )
        self._readings = KeyedTable(spark, f"{folder}/readings", *table_args)
        self._refreshes = build_well_table("refreshes", "refresh_no")
        self.cursors = build_well_table("cursors")

    def refresh(self, samples: DataFrame, day: date, page_size: int = PAGE_SIZE) -> int:
        """Load each well's next page of a day's samples and return the number of rows fetched.

        Rows outside the depth window also advance the cursor.
        """
        cursors = self._cursors_of(samples.select("well_id").distinct())
        page = materialize(next_page(samples, cursors, page_size))
        return self._take_in(page_ends(page).withColumn("ingest_date", lit(day)), page)

    def refresh_from(
        self, database: Database, day: date, page_size: int = PAGE_SIZE
    ) -> int:
        """Run ``refresh`` on a daily table, pushing the cursor filter down to the database."""
        table = daily_tables(database, enriched_table_name).get(day)
        if table is None:
            return 0
        wells = database.read(
            f"""(SELECT DISTINCT "well_id" || '.' AS "id" FROM {table}) wells"""
        )
        cursors = self._cursors_of(
            wells.selectExpr("left(id, length(id) - 1) AS well_id")
        )
        samples = rows_past_cursors(
            database, cursors.withColumn("table_date", lit(day))
        )
        return self.refresh(samples, day, page_size)

    def catch_up(self, daily_df: DataFrame, page_size: int = PAGE_SIZE) -> int:
        """Backfill in one pass, as if refreshing each ``ingest_date`` in order until exhausted."""
        pages, fetched_df = paginate_by_day(daily_df, self.cursors.read(), page_size)
        return self._take_in(pages, nullify_sentinels(enrich(fetched_df)))

    def view(self) -> DataFrame:
        """Return the rows loaded so far."""
        return self._live.view.read()

    def refreshes(self) -> DataFrame:
        """Return each well's non-empty refreshes, with the resulting cursor and view statistics."""
        means = (
            f"try_divide({name}_sum, {name}_values) AS mean_{name}"
            for name in DERIVED_COLUMNS
        )
        return self._refreshes.read().selectExpr(
            "well_id",
            "refresh_no",
            "table_date",
            "page_rows",
            "cursor_depth",
            "view_rows",
            *means,
        )

    def panels(self, axes: DataFrame) -> dict[str, DataFrame]:
        """Return the current data for every viewer panel, keyed by panel name."""
        view_df, catalog = self.view(), self._catalog
        return {
            "readings": self._readings.read().drop("seq"),
            "tracks": build_curve_tracks(clean_readings(view_df), catalog),
            "layout": build_track_layout(clean_readings(view_df), catalog, axes),
            "parameters": build_parameter_table(view_df, catalog, self._live.window),
            "statistics": format_statistics_panel(self._live.result()),
        }

    def _cursors_of(self, wells: DataFrame) -> DataFrame:
        stored_cursors = self.cursors.read().selectExpr(
            "well_id", "cursor_depth AS last_depth"
        )
        return wells.join(stored_cursors, "well_id", "left")

    def _take_in(self, pages: DataFrame, fetched_df: DataFrame) -> int:
        row_count = fetched_df.count()
        if row_count:
            visible_df = clean_readings(
                filter_valid_depths(fetched_df, self._live.window)
            )
            refreshes = save_pass(self._numbered(pages, visible_df))
            self._live.merge(fetched_df)
            self._readings.upsert(
                build_labelled_readings(visible_df, self._catalog, keep=["seq"])
            )
            self._refreshes.upsert(refreshes)
            self.cursors.upsert(keep_last(refreshes, ["well_id"], ["refresh_no"]))
        return row_count

    def _numbered(self, pages: DataFrame, visible_df: DataFrame) -> DataFrame:
        """Compute page totals as running sums by depth, since each page is deeper than the last."""
        pages = pages.selectExpr(
            "well_id", "ingest_date", "page_rows", "cursor_depth AS depth"
        )
        end_markers = pages.selectExpr("well_id", "depth", "1 AS is_page")
        samples = visible_df.selectExpr(
            "well_id", "depth", "seq", *DERIVED_COLUMNS, "0 AS is_page"
        )
        order_by = ["depth", "is_page"]
        merged = Series.by_depth(
            end_markers.unionByName(samples, allowMissingColumns=True), order_by
        )
        latest = merged.then(
            lambda df: keep_last(df, [BLOCK_COLUMN, "well_id", *order_by], ["seq"])
        )
        sums = {f"new_{name}": running_sum(expr) for name, (_, expr) in _TOTALS.items()}
        increments = skew_safe_join(
            latest.scan(**sums).rows.filter("is_page = 1"), pages, ["well_id", "depth"]
        )
        previous_totals = self.cursors.read().select("well_id", *_TOTALS)
        return skew_safe_join(increments, previous_totals, ["well_id"]).selectExpr(
            "well_id",
            "ingest_date AS table_date",
            "page_rows",
            "depth AS cursor_depth",
            *(f"nvl({name}, 0) + new_{name} AS {name}" for name in _TOTALS),
        )


def ticks(seconds: float = REFRESH_SECONDS, limit: int | None = None) -> Iterator[int]:
    """Yield 0, 1, ... at an interval, up to ``limit`` if set. A slow step delays the next tick."""
    next_tick_at = monotonic()
    for tick in count() if limit is None else range(limit):
        sleep(max(next_tick_at - monotonic(), 0))
        next_tick_at = monotonic() + seconds
        yield tick
