"""Command-line interface for the jobs: ``python -m paceline --help``."""

from __future__ import annotations

import argparse
import pkgutil
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from paceline import schemas
from paceline.catalog import QUERIES
from paceline.plans.ingest.publish import RECEIPTS, RECORDS, Producer, publish
from paceline.plans.ingest.record_table import write_record_table
from paceline.plans.registry.edits import merge_changes
from paceline.plans.registry.erasure import ERASURE_LOG, erase_leavers
from paceline.plans.registry.load import (
    LOAD_STATUS,
    THRESHOLD_TABLE,
    load_into_database,
    load_uploads,
    read_thresholds,
)
from paceline.plans.zones.daily import DAILY_TOTALS
from paceline.plans.zones.labelling import backfill
from paceline.session import build_session, scratch_scope
from paceline.sinks.external import deliver_messages, forward_items
from paceline.sinks.keyed import ZONE_ITEMS, compact_table
from paceline.sinks.outbox import MILESTONE_OUTBOX, TOTAL_OUTBOX
from paceline.sinks.store import Store
from paceline.sinks.transactions import connector_from_settings
from paceline.sources.database import Database, DeviceLookupTable
from paceline.sources.files import LandingFolder
from paceline.sources.stores import stream_committed_batches
from paceline.sources.tables import BATCH_BYTES, Stream, read_parquet, stream_parquet
from paceline.streaming import (
    alerts,
    arrivals,
    consumer,
    live_thresholds,
    resends,
    rider_metrics,
    windows,
)
from paceline.streaming.end_to_end import run_pipeline
from paceline.streaming.job import LookupTableProvider, StreamJob
from paceline.streaming.landing import ingest
from paceline.streaming.metric_repair import repair_metrics

DATABASE_PREFIX = "database:"
UPLOAD_FORMATS = ("csv", "parquet")

# Streaming jobs by name: (job function, input stream schema, lookup tables passed after the stream).
LIVE_JOBS = {
    "latest": (consumer.track_latest, schemas.STREAM_RECORDS_SCHEMA, ["thresholds"]),
    "counts": (consumer.count_records, schemas.STREAM_RECORDS_SCHEMA, ["thresholds"]),
    "drop-resends": (resends.drop_resends, schemas.STREAM_RECORDS_SCHEMA, []),
    "rider-metrics": (
        rider_metrics.track_rider_metrics,
        schemas.PUBLISHED_RECORDS_SCHEMA,
        ["thresholds"],
    ),
    "leaderboard": (
        rider_metrics.track_leaderboard,
        schemas.READINGS_SCHEMA,
        ["thresholds"],
    ),
    "red-alerts": (alerts.alert_on_red_runs, schemas.READINGS_SCHEMA, ["thresholds"]),
    "silent-devices": (alerts.warn_of_silence, schemas.READINGS_SCHEMA, []),
    "zone-windows": (
        windows.track_zone_windows,
        schemas.READINGS_SCHEMA,
        ["thresholds"],
    ),
    "sliding-power": (windows.track_sliding_power, schemas.READINGS_SCHEMA, []),
    "rides": (windows.track_rides, schemas.READINGS_SCHEMA, []),
    "classify": (
        live_thresholds.classify_live,
        schemas.READINGS_SCHEMA,
        ["thresholds", "changes"],
    ),
}

_UPSERT_TABLES = {
    table.name: table
    for table in (
        ZONE_ITEMS,
        DAILY_TOTALS,
        consumer.LATEST_ITEMS_TABLE,
        alerts.WARNINGS_TABLE,
        rider_metrics.METRICS_TABLE,
        rider_metrics.LAST_READINGS_TABLE,
    )
}


def _threshold_loader(spark: SparkSession, location: str) -> LookupTableProvider:
    """Return a loader for the thresholds in a store, Parquet files, or ``database:<table>`` in the session's database."""
    if location.startswith(DATABASE_PREFIX):
        return DeviceLookupTable(
            spark, Database.from_settings(spark), location.removeprefix(DATABASE_PREFIX)
        )
    store = Store(spark, location)
    if store.last_batch():
        return lambda: read_thresholds(store)
    return lambda: spark.read.parquet(location)


def _read_records(spark: SparkSession, location: str) -> DataFrame:
    """Batch-read stream records from plain Parquet files or from a store written by ``publish``."""
    store = Store(spark, location)
    schema = schemas.STREAM_RECORDS_SCHEMA
    return (
        store.read(RECORDS, schema)
        if store.last_batch()
        else read_parquet(spark, location, schema)
    )


def _read_stream(
    spark: SparkSession,
    location: str,
    schema: str,
    max_bytes: int | None,
    default_max_bytes: int | None = None,
) -> Stream:
    """Stream records from Parquet files or a store. With ``max_bytes``, a store is read one committed batch at a time."""
    store = Store(spark, location)
    if store.last_batch():
        return stream_committed_batches(
            store, RECORDS, schema, one_at_a_time=bool(max_bytes)
        )
    return stream_parquet(spark, location, schema, max_bytes or default_max_bytes)


def _create_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    return StreamJob(Store(spark, args.store), args.checkpoint, args.interval)


def _read_uploads(spark: SparkSession, location: str, file_format: str) -> DataFrame:
    """Read uploads from CSV files or a Parquet table. CSV is read line by line to support files of any size."""
    if file_format == "csv":
        return LandingFolder(spark, location).lines()
    return read_parquet(spark, location, schemas.UPLOADS_SCHEMA)


def _load_registry(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    uploads_df = _read_uploads(spark, args.uploads, args.format)
    if args.target.startswith(DATABASE_PREFIX):
        return load_into_database(
            uploads_df,
            connector_from_settings(spark),
            args.target.removeprefix(DATABASE_PREFIX),
        )
    registry = Store(spark, args.target)
    if args.start_from:
        registry.seed(THRESHOLD_TABLE, _threshold_loader(spark, args.start_from)())
    load_uploads(uploads_df, registry)
    return registry.read(LOAD_STATUS).orderBy(desc("status_code"))


def _edit_registry(spark: SparkSession, args: argparse.Namespace) -> None:
    merge_changes(
        read_parquet(spark, args.changes, schemas.THRESHOLD_CHANGES_SCHEMA),
        Store(spark, args.store),
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = Store(spark, args.store)
    changes_df = read_parquet(spark, args.changes, schemas.THRESHOLD_CHANGES_SCHEMA)
    for path in erase_leavers(store, changes_df):
        print(
            f"No table uses {path} any more. It may hold erased data, and should be deleted."
        )
    return store.read(ERASURE_LOG)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store)
    for table in store.tables():
        compact_table(store, _UPSERT_TABLES.get(table, table))
    for path in store.leftovers():
        print(f"No table uses {path} any more. It can be deleted.")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    stream_store = Store(spark, args.store)
    producer = Producer(expr(args.clock) if args.clock else None)
    print(
        f"Published {publish(_read_uploads(spark, args.uploads, args.format), stream_store, producer)} records."
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.format == "csv":
        upload_stream = LandingFolder(spark, args.uploads).stream(args.batch_bytes)
    else:
        upload_stream = stream_parquet(
            spark, args.uploads, schemas.UPLOADS_SCHEMA, args.batch_bytes
        )
    handler = {
        "telemetry": arrivals.publish_on_arrival,
        "registry": arrivals.register_on_arrival,
    }[args.kind]
    handler(upload_stream, _create_stream_job(spark, args))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    folders = [
        LandingFolder(spark, path, args.numbered)
        for path in (args.registry_files, args.telemetry_files)
    ]
    ingest(
        *folders,
        Store(spark, args.registry),
        Store(spark, args.stream),
        args.checkpoint,
        args.batch_bytes,
    )


def _infer_table(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        write_record_table(
            _read_records(spark, args.records), Store(spark, args.store)
        ).treeString()
    )


def _repair_metrics(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return repair_metrics(
        Store(spark, args.store),
        _threshold_loader(spark, args.thresholds)(),
        args.stream_has_ended,
    )


def _consume(spark: SparkSession, args: argparse.Namespace) -> None:
    records = _read_stream(
        spark,
        args.records,
        schemas.STREAM_RECORDS_SCHEMA,
        args.batch_bytes,
        BATCH_BYTES,
    )
    consumer.consume(
        records,
        _threshold_loader(spark, args.thresholds),
        _create_stream_job(spark, args),
    )


def _take_over(spark: SparkSession, args: argparse.Namespace) -> None:
    records = _read_stream(
        spark, args.records, schemas.STREAM_RECORDS_SCHEMA, args.batch_bytes
    )
    offsets_df = read_parquet(spark, args.offsets, schemas.SHARD_OFFSETS_SCHEMA)
    consumer.take_over(
        records,
        offsets_df,
        _threshold_loader(spark, args.thresholds),
        _create_stream_job(spark, args),
    )


def _run_live_job(spark: SparkSession, args: argparse.Namespace) -> None:
    run_job, schema, required_tables = LIVE_JOBS[args.job]
    if missing := [f"--{name}" for name in required_tables if not getattr(args, name)]:
        raise SystemExit(f"The job {args.job} needs {' and '.join(missing)}.")
    lookup_loaders = {
        "thresholds": args.thresholds and _threshold_loader(spark, args.thresholds),
        "changes": lambda: read_parquet(
            spark, args.changes, schemas.THRESHOLD_CHANGES_SCHEMA
        ),
    }
    stream = _read_stream(spark, args.input, schema, args.batch_bytes)
    run_job(
        stream,
        *[lookup_loaders[name] for name in required_tables],
        _create_stream_job(spark, args),
    )


def _run_all(spark: SparkSession, args: argparse.Namespace) -> None:
    registry_df, telemetry_df = (
        _read_uploads(spark, location, args.format)
        for location in (args.registry, args.telemetry)
    )
    run_pipeline(
        registry_df,
        telemetry_df,
        args.folder,
        _threshold_loader(spark, args.start_from)() if args.start_from else None,
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    backfill(
        _read_records(spark, args.records),
        _threshold_loader(spark, args.thresholds)(),
        Store(spark, args.store),
    )


def _forward(spark: SparkSession, args: argparse.Namespace) -> None:
    source = Store(spark, args.store)
    progress = Store(spark, args.progress)
    send = pkgutil.resolve_name(args.send)
    if args.table == ZONE_ITEMS.name:
        forward_items(source, progress, send)
    else:
        deliver_messages(source, args.table, progress, send)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return QUERIES[args.name](spark, args.tables)


def _show_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = Store(spark, args.store)
    if not store.has(args.table):
        raise SystemExit(
            f"{args.store} has no table {args.table}. It has: {', '.join(store.tables()) or 'none'}."
        )
    return (
        _UPSERT_TABLES[args.table].read(store)
        if args.table in _UPSERT_TABLES
        else store.read(args.table)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="paceline", description="Cycling telemetry jobs on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default spark-submit or the Spark defaults decide",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler,
        summary: str,
        *locations: str,
        uploads=False,
        stream=False,
        result=False,
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler, output=None)
        for location in (*locations, *(["store", "checkpoint"] if stream else [])):
            subparser.add_argument(f"--{location}", required=True, metavar="LOCATION")
        if uploads:
            subparser.add_argument(
                "--format",
                choices=UPLOAD_FORMATS,
                default="csv",
                help="CSV files, or a table of them",
            )
        if stream:
            subparser.add_argument(
                "--interval",
                help='keep running, as in "3 seconds"; by default stop when caught up',
            )
            subparser.add_argument(
                "--batch-bytes",
                type=int,
                help="take no more files than hold this many bytes at once",
            )
        if result:
            subparser.add_argument(
                "--output",
                metavar="LOCATION",
                help="write Parquet here instead of showing 20 rows",
            )
        return subparser

    start_from_kwargs = {
        "metavar": "LOCATION",
        "help": "thresholds with which a new registry begins",
    }
    summary = "load registry files, each completely or not at all"
    load_parser = add_command(
        "load-registry",
        _load_registry,
        summary,
        "uploads",
        "target",
        uploads=True,
        result=True,
    )
    load_parser.add_argument("--start-from", **start_from_kwargs)
    add_command(
        "edit-registry",
        _edit_registry,
        "merge staff edits into the thresholds",
        "changes",
        "store",
    )
    summary = "erase the devices whose riders have left from a store's tables"
    add_command("erase", _erase, summary, "changes", "store", result=True)
    add_command(
        "compact",
        _compact,
        "rewrite a store's tables into few files, while its job is stopped",
        "store",
    )
    publish_parser = add_command(
        "publish",
        _publish,
        "turn telemetry files into stream records",
        "uploads",
        "store",
        uploads=True,
    )
    publish_parser.add_argument(
        "--clock",
        help="SQL for a row's time, over uploaded_at and row_no; by default 3 s per row",
    )
    watch_parser = add_command(
        "watch",
        _watch,
        "publish or load each file when it lands",
        "uploads",
        uploads=True,
        stream=True,
    )
    watch_parser.add_argument("kind", choices=["telemetry", "registry"])
    summary = "load and publish the CSV files that have landed since the last run"
    locations = "registry-files", "telemetry-files", "registry", "stream", "checkpoint"
    ingest_parser = add_command("ingest", _ingest, summary, *locations)
    ingest_parser.add_argument(
        "--numbered",
        action="store_true",
        help="files are named by their upload id, as in 17.csv",
    )
    ingest_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="the most that one batch takes",
    )
    summary = "store the stream's records under an inferred nested schema"
    add_command("infer-table", _infer_table, summary, "records", "store")
    summary = "merge untimely readings into the stored rider metrics"
    repair_parser = add_command(
        "repair-metrics", _repair_metrics, summary, "store", "thresholds", result=True
    )
    repair_parser.add_argument(
        "--stream-has-ended",
        action="store_true",
        help="also merge those that are ahead of the stream",
    )
    add_command(
        "consume",
        _consume,
        "label the stream's readings and store them",
        "records",
        "thresholds",
        stream=True,
    )
    summary = "classify the records that a stopped consumer had not read"
    add_command(
        "take-over",
        _take_over,
        summary,
        "records",
        "offsets",
        "thresholds",
        stream=True,
    )
    live_parser = add_command(
        "live",
        _run_live_job,
        "run a live job on a stream of records or readings",
        "input",
        stream=True,
    )
    live_parser.add_argument("job", choices=LIVE_JOBS)
    live_parser.add_argument("--thresholds", metavar="LOCATION")
    live_parser.add_argument("--changes", metavar="LOCATION")
    run_all_parser = add_command(
        "run-all",
        _run_all,
        "load, publish and consume",
        "registry",
        "telemetry",
        "folder",
        uploads=True,
    )
    run_all_parser.add_argument("--start-from", **start_from_kwargs)
    add_command(
        "backfill",
        _backfill,
        "rebuild the dated history from the stream",
        "records",
        "thresholds",
        "store",
    )
    forward_parser = add_command(
        "forward",
        _forward,
        "pass new items or messages to an outside service",
        "store",
        "progress",
    )
    forward_parser.add_argument(
        "table", choices=[ZONE_ITEMS.name, MILESTONE_OUTBOX, TOTAL_OUTBOX, RECEIPTS]
    )
    forward_parser.add_argument(
        "--send",
        required=True,
        metavar="MODULE:FUNCTION",
        help="takes each task's texts",
    )
    query_parser = add_command(
        "query",
        _run_query,
        "run a query on a folder of input tables",
        "tables",
        result=True,
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(sorted(QUERIES))
    )
    add_command(
        "show", _show_table, "read a table of a store", "store", result=True
    ).add_argument("table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session(
        "paceline", args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    with scratch_scope(spark):
        result = args.run(spark, args)
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(truncate=False)
