"""Audit the integrity of a file archive.

DATA is the directory containing the archive's Parquet tables. STORE holds the audit history and reports.
Timestamps are ISO 8601 and default to UTC when no offset is given.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from bagwarden.operators.runs import select_run_keys
from bagwarden.plans import audit, imports, maintenance, publishing, repairs
from bagwarden.plans.summaries import log_totals
from bagwarden.queries import get_all_queries
from bagwarden.queries.defaults import GRACE_PERIOD
from bagwarden.schemas import EVENTS_SCHEMA, TABLE_SCHEMAS
from bagwarden.session import build_session, create_empty_df
from bagwarden.sources.catalog import set_up_catalog
from bagwarden.sources.stored import AppendTable
from bagwarden.sources.tables import (
    has_table,
    read_table,
    read_tables,
    stream_table,
    get_table_path,
)
from bagwarden.streaming.alerts import OverwriteAlerts, UnauditedChanges
from bagwarden.streaming.audits import EventAudits, EventFileAudits
from bagwarden.streaming.state import CurrentManifest, ObjectStates
from bagwarden.streaming.traffic import EventCounts, UploadBursts

EXIT_BAGS_FAILED = 3


def _listing_reader(spark: SparkSession, data_dir: str) -> Callable[[], DataFrame]:
    return partial(read_table, spark, data_dir, "bucket_objects")


# Job name -> (job class, streaming source tables, factories for its lookup inputs).
STREAM_JOBS = {
    job_class.name: (job_class, source_tables, lookup_factories)
    for job_class, source_tables, lookup_factories in [
        (EventAudits, ["object_events"], [_listing_reader]),
        (CurrentManifest, ["file_records"], []),
        (ObjectStates, ["object_events"], []),
        (
            OverwriteAlerts,
            ["object_events"],
            [partial(stream_table, name="file_records")],
        ),
        (UploadBursts, ["object_events"], []),
        (EventCounts, ["object_events"], []),
        (UnauditedChanges, ["object_events", "run_log"], []),
    ]
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.command is _watch
        and args.job != EventAudits.name
        and (args.manifests or args.event_files)
    ):
        parser.error("--manifests and --event-files apply only to 'watch audits'")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return args.command(build_session(), args) or 0


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("bagwarden", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in required_options:
            subparser.add_argument(f"--{option}", required=True)
        return subparser

    resume_parser = add_command("resume", _resume, "data", "store")
    resume_parser.add_argument("--cycle-start", type=instant, required=True)
    audit_parser = add_command("audit", _audit, "data", "store")
    audit_parser.add_argument(
        "--bucket", action="append", help="audit only this bucket; may be repeated"
    )
    audit_parser.add_argument(
        "--start-prefix",
        action="append",
        help="find bags from this prefix on; may be repeated",
    )
    for subparser in (
        audit_parser,
        add_command("audit-events", _audit_events, "data", "store"),
        add_command("audit-changed", _audit_changed, "data", "store"),
        add_command("audit-folder", _audit_folder, "folder", "store"),
        resume_parser,
    ):
        subparser.add_argument(
            "--run-time",
            type=instant,
            required=True,
            help="repeat it to retry an audit",
        )
        subparser.add_argument(
            "--manifests", help="root of the manifest files (default: STORE/manifests)"
        )

    add_command("publish", _publish, "data", "manifests").add_argument(
        "--rfc8493", action="store_true"
    )
    add_command("setup", _setup, "store", "database")
    add_command("import-history", _import_history, "files", "store", "batch")
    add_command("import-listing", _import_listing, "files", "data")
    add_command("import-events", _import_events, "files", "data", "batch")
    add_command("reconcile", _reconcile, "data", "store", "batch")
    backfill = add_command("backfill", _backfill, "data", "store")
    backfill.add_argument("--year", type=int, required=True)
    backfill.add_argument(
        "--grace",
        type=seconds,
        default=GRACE_PERIOD,
        help="seconds that an audit may be late",
    )
    add_command("compact", _compact, "data", "output")

    watch = add_command("watch", _watch, "data", "store")
    watch.add_argument("job", choices=STREAM_JOBS)
    watch.add_argument(
        "--every",
        type=seconds,
        help="seconds between micro-batches (default: catch up and stop)",
    )
    watch.add_argument(
        "--manifests",
        help="for audits: root of the manifest files (default: STORE/manifests)",
    )
    watch.add_argument(
        "--event-files",
        help="for audits: a folder of JSON-lines files to read the events from",
    )

    query_parsers = add_command("query", _query).add_subparsers(
        required=True, metavar="NAME"
    )
    for name, query in get_all_queries().items():
        _add_query_arguments(
            query_parsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            ),
            query,
        )
    return parser


def _add_query_arguments(parser: argparse.ArgumentParser, query: Callable) -> None:
    """Add a CLI option for each query parameter after the Spark session and data directory."""
    parameters = list(inspect.signature(query).parameters.values())[2:]
    parser.set_defaults(
        query=query, parameters=[parameter.name for parameter in parameters]
    )
    parser.add_argument("--data", required=True)
    parser.add_argument(
        "--output", help="a new Parquet folder (default: show the first rows)"
    )
    for parameter in parameters:
        converter = {datetime: instant, timedelta: seconds}.get(
            parameter.annotation, parameter.annotation
        )
        default = (
            parameter.default.total_seconds()
            if converter is seconds
            else parameter.default
        )
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=converter,
            metavar=converter.__name__.upper(),
            default=str(default),
            help="default: %(default)s",
        )


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Audit the bags in the object listing, optionally filtered by bucket and prefix."""
    listing = read_table(spark, args.data, "bucket_objects")
    if args.bucket:
        listing = listing.where(listing["bucket"].isin(args.bucket))
    if not args.start_prefix:
        return _report_runs(
            audit.audit_buckets(listing, _create_store(spark, args), args.run_time).runs
        )
    requests = (
        listing.select("bucket")
        .distinct()
        .withColumn("start_prefix", explode(lit(args.start_prefix)))
    )
    runs = audit.audit_subtrees(
        requests, listing, _create_store(spark, args), args.run_time
    ).runs
    return _report_runs(runs.drop("start_prefix").distinct())


def _audit_events(spark: SparkSession, args: argparse.Namespace) -> int:
    """Audit the bags affected by a batch of events."""
    events, listing = read_tables(spark, args.data, "object_events", "bucket_objects")
    return _report_runs(
        audit.audit_for_events(
            events, listing, _create_store(spark, args), args.run_time
        ).runs
    )


def _audit_changed(spark: SparkSession, args: argparse.Namespace) -> int:
    """Audit the bags that changed since their last run, recording invalid checksums as null."""
    events, listing = read_tables(spark, args.data, "object_events", "bucket_objects")
    runs = _read_known_runs(spark, args.data)
    return _report_runs(
        audit.audit_changed_bags(
            events, runs, listing, _create_store(spark, args), args.run_time
        ).runs
    )


def _audit_folder(spark: SparkSession, args: argparse.Namespace) -> int:
    """Audit the bags in a directory tree, computing checksums from the file contents."""
    return _report_runs(
        audit.audit_folder(args.folder, _create_store(spark, args), args.run_time).runs
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> int:
    """Resume an audit cycle by auditing the bags with no run since the cycle started."""
    listing = read_table(spark, args.data, "bucket_objects")
    runs = _read_known_runs(spark, args.data)
    return _report_runs(
        audit.resume_cycle(
            listing, runs, _create_store(spark, args), args.cycle_start, args.run_time
        )
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write bag manifests without recording a run."""
    listing = read_table(spark, args.data, "bucket_objects")
    if args.rfc8493:
        export = publishing.export_standard_manifests(listing, args.manifests)
        log_totals(f"skipped bags, listed in {export.report_path}", export.skipped)
    else:
        log_totals(
            "manifests",
            publishing.publish_manifests(listing, args.manifests),
            None,
            "files",
            "bytes",
        )


def _setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the store's history table and its two views in the catalog."""
    set_up_catalog(
        spark, args.database, audit.AuditStore(spark, args.store).history.folder.uri
    )


def _import_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append JSON Lines files to the store's history table. Idempotent per batch name."""
    quarantine = AppendTable(
        spark,
        get_table_path(args.store, "quarantined_lines"),
        imports.QUARANTINED_LINES_SCHEMA,
    )
    history = audit.AuditStore(spark, args.store).history
    log_totals(
        "lines",
        imports.import_history(args.files, history, quarantine, args.batch),
        "verdict",
    )


def _import_listing(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import CSV inventories as the object listing of a data directory that does not have one yet."""
    listing = AppendTable(
        spark,
        get_table_path(args.data, "bucket_objects"),
        imports.VALIDATED_LISTING_SCHEMA,
    )
    log_totals(
        "objects", imports.import_listing(args.files, listing, "inventory"), "verdict"
    )


def _import_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import events from JSON Lines files into a data directory, skipping duplicates."""
    events = AppendTable(
        spark,
        get_table_path(args.data, "object_events"),
        EVENTS_SCHEMA,
        sort_by=["event_id"],
    )
    quarantine = AppendTable(
        spark,
        get_table_path(args.data, "bad_event_lines"),
        imports.BAD_EVENT_LINES_SCHEMA,
    )
    log_totals(
        "lines",
        imports.import_events(args.files, events, quarantine, args.batch),
        "verdict",
    )


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile the stored manifests against the history and write the findings to the store."""
    tables = read_tables(
        spark, args.data, "stored_manifests", "file_records", "run_log"
    )
    job = repairs.ManifestReconciliation(spark, args.store)
    log_totals("files", job.run(*tables, args.batch), "finding")
    log_totals("manifests set aside", job.set_aside.read(args.batch), "reason")
    log_totals("malformed lines", job.malformed_lines.read(args.batch))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill records for a year's missed scheduled audits into a separate table in the store."""
    names = (
        "archive_buckets",
        "file_records",
        "run_log",
        "bucket_objects",
        "archived_objects",
    )
    records = repairs.Backfill(spark, args.store).run(
        *read_tables(spark, args.data, *names), args.year, args.grace
    )
    log_totals("reconstructed records", records, "source_kind")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a compacted copy of the history, dropping duplicate rows and unchanged runs."""
    compacted = maintenance.CompactedHistory(spark, args.output)
    log_totals(
        "kept records", compacted.build(read_table(spark, args.data, "file_records"))
    )
    log_totals("dropped runs", compacted.dropped_runs.read(), None, "records")


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job, resuming from the checkpoint in its store."""
    job_class, source_tables, lookup_factories = STREAM_JOBS[args.job]
    inputs = [factory(spark, args.data) for factory in lookup_factories] + (
        [_create_store(spark, args)] if job_class is EventAudits else []
    )
    if args.event_files:
        query = EventFileAudits(spark, args.store, *inputs).watch(
            args.event_files, args.every
        )
    else:
        streams = [stream_table(spark, args.data, name) for name in source_tables]
        query = job_class(spark, args.store, *inputs).start(*streams, every=args.every)
    query.awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query."""
    result_df = args.query(
        spark, args.data, **{name: getattr(args, name) for name in args.parameters}
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _create_store(spark: SparkSession, args: argparse.Namespace) -> audit.AuditStore:
    return audit.AuditStore(spark, args.store, args.manifests)


def _read_known_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read run keys from the data directory's history and run log, treating missing tables as empty."""
    records, run_log = (
        (
            read_table(spark, data_dir, name)
            if has_table(spark, data_dir, name)
            else create_empty_df(spark, TABLE_SCHEMAS[name])
        )
        for name in ("file_records", "run_log")
    )
    return select_run_keys(records, run_log)


def _report_runs(runs: DataFrame) -> int:
    metric_columns = [
        name for name in ("records", "null_checksums") if name in runs.columns
    ]
    totals = log_totals("bags", runs, "status", *metric_columns)
    return EXIT_BAGS_FAILED if any(row["status"] == "failed" for row in totals) else 0
