"""Run well-log jobs on Spark. Pass --help to any command to see its arguments."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from sondeline.jobs import database_load
from sondeline.jobs.backfill import BACKFILL_TABLE, backfill
from sondeline.jobs.database_poll import poll_pages
from sondeline.jobs.maintenance import MergedLog, RawStore, VersionHistory
from sondeline.jobs.publish import publish_las_folder, run_all_stages
from sondeline.jobs.quarantine import quarantine_lines, quarantine_messages
from sondeline.jobs.report import write_statistics_report
from sondeline.jobs.viewer import REFRESH_SECONDS, PollingViewer, ticks
from sondeline.operators import reading_tables
from sondeline.operators.las_data import parse_samples
from sondeline.operators.view import filter_by_ingest_date, clean_log, current_view
from sondeline.plans import discover_queries
from sondeline.schema import DEFAULT_TOPIC, SAMPLE_SCHEMA
from sondeline.session import JOB_SETTINGS, build_session, tuned
from sondeline.sources.database import database_from_config
from sondeline.sources.las_folder import export_logs, read_data_lines, read_text_stream
from sondeline.sources.snapshots import superseded_folders
from sondeline.sources.tables import read_table
from sondeline.sources.topic import open_topic
from sondeline.streaming import consumer, delivery, live_view, monitors, per_well
from sondeline.streaming.replay import (
    NUM_RELEASES,
    ThrottledBackfill,
    read_parquet_stream,
)

Command = Callable[[SparkSession, Namespace], None]

_SAMPLE_JOBS = {
    "live-view": live_view.LiveView,
    "live-statistics": live_view.LiveStatistics,
    "depth-tail": per_well.DepthTail,
    "sensor-outages": per_well.SensorOutages,
    "drilling-rate": monitors.DrillingRate,
    "depth-bins": monitors.DepthBinStatistics,
}
_MESSAGE_JOBS = {
    "feed-health": monitors.FeedHealth,
    "sessions": per_well.LoggingSessions,
    "drop-resends": delivery.MessageDeduplicator,
}

# Argument definitions shared by all commands. An argument without a default is required
# unless the command lists it in brackets.
_ARGUMENT_SPECS = {
    "query": dict(help="a name from the 'queries' command"),
    "sample_job": dict(choices=_SAMPLE_JOBS),
    "message_job": dict(choices=_MESSAGE_JOBS),
    "--data": dict(help="folder that holds the input tables as <name>.parquet"),
    "--samples": dict(help="Parquet table of stored samples"),
    "--las": dict(help="folder of LAS files"),
    "--broker": dict(help="kafka://host:port, or a folder of messages"),
    "--topic": dict(default=DEFAULT_TOPIC, help="topic name (%(default)s)"),
    "--folder": dict(help="shared folder for the job's state and output"),
    "--warehouse": dict(help="shared folder for the daily tables"),
    "--raw-table": dict(default=consumer.RAW_TABLE, help="(%(default)s)"),
    "--enriched-table": dict(default=consumer.ENRICHED_TABLE, help="(%(default)s)"),
    "--las-table": dict(default=consumer.LAS_TABLE, help="(%(default)s)"),
    "--table": dict(default=BACKFILL_TABLE, help="(%(default)s)"),
    "--days": dict(
        default=None, nargs="+", type=date.fromisoformat, help="UTC dates (all)"
    ),
    "--through": dict(
        type=date.fromisoformat, help="the last UTC date that is complete"
    ),
    "--url": dict(
        help="JDBC address; spark.sondeline.jdbc.* settings give its properties"
    ),
    "--releases": dict(
        default=NUM_RELEASES, type=int, help="number of releases (%(default)s)"
    ),
    "--every": dict(
        default=None, help="keep running at this interval, such as '1 second'"
    ),
    "--batch-limit": dict(
        default=None, type=int, help="most files or Kafka messages in a batch"
    ),
    "--day": dict(
        default=None, type=date.fromisoformat, help="the UTC date to poll (today)"
    ),
    "--interval": dict(
        default=REFRESH_SECONDS, type=float, help="seconds (%(default)s)"
    ),
    "--times": dict(
        default=None, type=int, help="stop after this many refreshes (never)"
    ),
    "--redo": dict(
        default=(), nargs="+", type=date.fromisoformat, help="days to export afresh"
    ),
    "--filter": dict(
        default=[],
        action="append",
        nargs=3,
        metavar=("COLUMN", "COMPARISON", "VALUE"),
        help=f"may be repeated; comparisons: {' '.join(reading_tables.COMPARISONS)}",
    ),
    "--sort": dict(
        default="depth", choices=reading_tables.TABLE_COLUMNS, help="(%(default)s)"
    ),
    "--descending": dict(default=False, action="store_true", help="largest first"),
    "--output": dict(help="new folder to write to"),
    "--save": dict(
        default=None, help="write the result to this new folder instead of showing it"
    ),
}

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, arguments: str = "") -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments.split())
        return handler

    return decorator


def _read_samples(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(SAMPLE_SCHEMA).parquet(
        args.samples, recursiveFileLookup=True
    )


def _read_sample_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet_stream(spark, args.samples, SAMPLE_SCHEMA)


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_topic(spark, args.broker, args.topic).subscribe(args.batch_limit)


def _read_chart_styles(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    return [
        read_table(spark, args.data, name) for name in ("curve_catalog", "track_axes")
    ]


def _show_or_save(result_df: DataFrame, args: Namespace) -> None:
    if args.save is None:
        result_df.show(truncate=False)
    else:
        result_df.write.parquet(args.save)


@_register_command("queries")
def _list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__}")


@_register_command("query", "query --data --save")
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder."""
    queries = discover_queries()
    if args.query not in queries:
        raise SystemExit(f"There is no query named {args.query!r}.")
    _show_or_save(queries[args.query](spark, args.data), args)


@_register_command("publish", "--las --broker --topic")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish samples from LAS files as JSON messages."""
    result = publish_las_folder(
        spark, args.las, open_topic(spark, args.broker, args.topic)
    )
    print(
        f"{result.data_lines} data lines loaded, {result.messages} messages published"
    )


@_register_command(
    "consume",
    "--broker --topic --folder --warehouse --raw-table --enriched-table --every --batch-limit",
)
def _consume(spark: SparkSession, args: Namespace) -> None:
    """Consume the topic's messages into daily raw and enriched tables."""
    table_args = (args.raw_table, args.enriched_table, args.warehouse)
    job = consumer.TopicConsumer(spark, args.folder, *table_args)
    job.run(_read_message_stream(spark, args), args.every)


@_register_command(
    "consume-to-database", "--broker --topic --folder --url --every --batch-limit"
)
def _consume_to_database(spark: SparkSession, args: Namespace) -> None:
    """Consume the topic's messages into date-sharded tables in a relational database."""
    job = consumer.DatabaseConsumer(
        spark, args.folder, database_from_config(spark, args.url)
    )
    job.run(_read_message_stream(spark, args), args.every)


@_register_command("run-all", "--las --folder --raw-table --enriched-table --save")
def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Publish LAS files, consume them into the daily tables, and compute the view's statistics."""
    tables = (args.raw_table, args.enriched_table)
    _show_or_save(run_all_stages(spark, args.las, args.folder, *tables), args)


@_register_command(
    "watch-las", "--las --folder --warehouse --las-table --every --batch-limit"
)
def _watch_las(spark: SparkSession, args: Namespace) -> None:
    """Append samples from each new LAS file to a daily table."""
    job = consumer.LasFolderLoader(spark, args.folder, args.las_table, args.warehouse)
    job.run(read_text_stream(spark, args.las, args.batch_limit), args.every)


@_register_command("watch-samples", "sample_job --samples --folder --every --save")
def _watch_samples(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over samples as they are stored."""
    job = _SAMPLE_JOBS[args.sample_job](spark, args.folder)
    job.run(_read_sample_stream(spark, args), args.every)
    _show_or_save(job.result(), args)


@_register_command(
    "watch-topic", "message_job --broker --topic --folder --every --batch-limit --save"
)
def _watch_topic(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the topic's messages."""
    job = _MESSAGE_JOBS[args.message_job](spark, args.folder)
    job.run(_read_message_stream(spark, args), args.every)
    _show_or_save(job.result(), args)


@_register_command("watch-scales", "--samples --data --folder --every --save")
def _watch_scales(spark: SparkSession, args: Namespace) -> None:
    """Raise alerts for readings outside the chart axis ranges defined in the data folder."""
    job = monitors.OffScaleAlerts(spark, args.folder, *_read_chart_styles(spark, args))
    job.run(_read_sample_stream(spark, args), args.every)
    _show_or_save(job.result(), args)


@_register_command(
    "watch-latency", "--broker --topic --samples --folder --every --batch-limit --save"
)
def _watch_latency(spark: SparkSession, args: Namespace) -> None:
    """Measure each message's latency from publish to storage."""
    sent_df = _read_message_stream(spark, args)
    stored_df = _read_sample_stream(spark, args)
    job = delivery.StoreLatency(spark, args.folder)
    job.run(delivery.union_sent_and_stored(sent_df, stored_df), args.every)
    _show_or_save(job.result(), args)


@_register_command(
    "refresh-viewer", "[--samples] [--url] --day --data --folder --interval --times"
)
def _refresh_viewer(spark: SparkSession, args: Namespace) -> None:
    """Poll stored samples or a database for each well's next page and update the stored view."""
    if (args.samples is None) == (args.url is None):
        raise SystemExit("Give either --samples or --url.")
    viewer = PollingViewer(
        spark, args.folder, read_table(spark, args.data, "curve_catalog")
    )
    for _ in ticks(args.interval, args.times):
        day = args.day or datetime.now(UTC).date()
        if args.url is None:
            num_rows = viewer.refresh(
                filter_by_ingest_date(_read_samples(spark, args), [day]), day
            )
        else:
            num_rows = viewer.refresh_from(database_from_config(spark, args.url), day)
        print(f"{num_rows} rows fetched")


@_register_command("panels", "--data --folder --output")
def _write_panels(spark: SparkSession, args: Namespace) -> None:
    """Write the viewer panels for the view maintained by refresh-viewer."""
    catalog_df, axes_df = _read_chart_styles(spark, args)
    for name, panel_df in (
        PollingViewer(spark, args.folder, catalog_df).panels(axes_df).items()
    ):
        panel_df.write.parquet(f"{args.output}/{name}")


@_register_command("browse", "--samples --data --filter --sort --descending --save")
def _browse(spark: SparkSession, args: Namespace) -> None:
    """Filter, sort and number the labelled readings of all wells."""
    view_df = current_view(_read_samples(spark, args))
    catalog_df = read_table(spark, args.data, "curve_catalog")
    filters = reading_tables.build_column_filters(args.filter)
    filtered_df = reading_tables.build_labelled_readings(view_df, catalog_df, filters)
    _show_or_save(
        reading_tables.sort_table(filtered_df, args.sort, args.descending), args
    )


@_register_command("release", "--samples --folder [--broker] --topic --releases")
def _publish_next_release(spark: SparkSession, args: Namespace) -> None:
    """Publish the next throttled backfill release to <folder>/live and, if given, the broker."""
    topic = args.broker and open_topic(spark, args.broker, args.topic)
    replay = ThrottledBackfill(spark, args.folder, args.topic, topic)
    replay.stage(_read_samples(spark, args), args.releases)
    print("released" if replay.release() else "nothing left to release")


@_register_command("backfill", "--samples --warehouse --table --days")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Enrich stored samples into a daily table, overwriting the processed date partitions."""
    backfill(_read_samples(spark, args), args.warehouse, args.table, args.days)


@_register_command("load-database", "--samples --url --days")
def _load_database(spark: SparkSession, args: Namespace) -> None:
    """Load samples into date-sharded tables in a relational database."""
    database = database_from_config(spark, args.url)
    database_load.load_days(_read_samples(spark, args), database, args.days)


@_register_command("poll-database", "--data --url --save")
def _poll_database(spark: SparkSession, args: Namespace) -> None:
    """Fetch a page of database rows for each request in the page_requests table."""
    requests_df = read_table(spark, args.data, "page_requests")
    _show_or_save(poll_pages(database_from_config(spark, args.url), requests_df), args)


@_register_command("export-history", "--url --folder --redo --save")
def _export_history(spark: SparkSession, args: Namespace) -> None:
    """Export raw database tables that are new or have new rows into a single history table."""
    database = database_from_config(spark, args.url)
    _show_or_save(database_load.export_history(database, args.folder, args.redo), args)


@_register_command("superseded", "--folder")
def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List folders that a table no longer references, so a retention job can expire them."""
    for path in superseded_folders(spark, args.folder):
        print(path)


@_register_command("compact", "--samples --folder --days --save")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Write samples to the raw store by date, then compact the store to remove duplicates."""
    store = RawStore(spark, args.folder)
    store.store(_read_samples(spark, args), args.days)
    _show_or_save(store.compact(), args)


@_register_command("merge-las", "--las --samples --folder")
def _merge_las(spark: SparkSession, args: Namespace) -> None:
    """Upsert LAS files into the merged log, initializing it from the samples on the first run."""
    merged_log = MergedLog(spark, args.folder)
    if merged_log.table.current.version == 0:
        merged_log.start_from(_read_samples(spark, args))
    merged_log.merge_files(parse_samples(read_data_lines(spark, args.las)))


@_register_command("history", "--samples --folder --through")
def _update_history(spark: SparkSession, args: Namespace) -> None:
    """Update the version history of each depth's readings through the end of the given date."""
    VersionHistory(spark, args.folder).extend(_read_samples(spark, args), args.through)


@_register_command("quarantine-las", "--las --output")
def _quarantine_las(spark: SparkSession, args: Namespace) -> None:
    """Write rejected LAS data lines with their rejection reasons."""
    quarantine_lines(read_data_lines(spark, args.las), args.output)


@_register_command("quarantine-topic", "--broker --topic --output")
def _quarantine_topic(spark: SparkSession, args: Namespace) -> None:
    """Split the topic's messages into accepted and quarantine tables."""
    quarantine_messages(open_topic(spark, args.broker, args.topic).read(), args.output)


@_register_command("export-las", "--samples --output")
def _export_las(spark: SparkSession, args: Namespace) -> None:
    """Write each well's cleaned log as a LAS file."""
    export_logs(clean_log(_read_samples(spark, args)), args.output)


@_register_command("report", "--samples --output")
def _write_report(spark: SparkSession, args: Namespace) -> None:
    """Write each well's statistics panel as CSV."""
    write_statistics_report(_read_samples(spark, args), args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sondeline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            arg_name = argument.strip("[]")
            spec = _ARGUMENT_SPECS[arg_name]
            if argument.startswith("--"):
                spec = {"required": "default" not in spec, **spec}
            subparser.add_argument(arg_name, **spec)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sondeline").setLevel(logging.INFO)
    spark = build_session()
    with tuned(spark, JOB_SETTINGS):
        args.run(spark, args)
