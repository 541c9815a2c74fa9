"""Queries that run fixity audits and generate manifests."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from bagwarden.operators import bags, records, runs
from bagwarden.plans import audit, publishing
from bagwarden.plans.summaries import log_totals
from bagwarden.queries.defaults import RUN_TIME
from bagwarden.schemas import BAG_KEY
from bagwarden.session import new_work_folder
from bagwarden.sources.tables import read_table, read_tables


def _create_audit_store(spark: SparkSession) -> audit.AuditStore:
    return audit.AuditStore(spark, new_work_folder(spark, "audit"))


def scheduled_bucket_audit(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Audit every bag in every bucket and return the appended records."""
    listing = read_table(spark, data_dir, "bucket_objects")
    return audit.audit_buckets(listing, _create_audit_store(spark), run_time).records


def subtree_audit(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Audit every bucket and every subtree with hidden bags, and return the status per request and bag."""
    listing = read_table(spark, data_dir, "bucket_objects")
    bucket_requests = listing.selectExpr("bucket", "'' AS start_prefix")
    requests = bucket_requests.union(
        bags.discover_hidden_bags(listing).select("bucket", "start_prefix")
    ).distinct()
    reports = audit.audit_subtrees(
        requests, listing, _create_audit_store(spark), run_time
    ).runs
    return reports.select(
        "bucket", "start_prefix", "bag", "status", "records", "bytes", "fixity_date"
    )


def event_triggered_audit(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run one audit for each bag that events are routed to, and return the status per bag."""
    events, listing = read_tables(spark, data_dir, "object_events", "bucket_objects")
    reports = audit.audit_for_events(
        events, listing, _create_audit_store(spark), run_time
    ).runs
    return reports.select(
        *BAG_KEY,
        "events",
        "last_event_time",
        "status",
        "records",
        "bytes",
        "fixity_date",
    )


def changed_bag_audit(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Audit the bags whose payload changed since their last run, and return the appended records."""
    events, history, listing = read_tables(
        spark, data_dir, "object_events", "file_records", "bucket_objects"
    )
    return audit.audit_changed_bags(
        events, history, listing, _create_audit_store(spark), run_time
    ).records


def resume_stopped_audit(
    spark: SparkSession,
    data_dir: str,
    cycle_start: datetime = datetime(2024, 12, 1, 8, tzinfo=UTC),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Resume the audit cycle that began at ``cycle_start``, and return the status of every bag."""
    listing, history, run_log = read_tables(
        spark, data_dir, "bucket_objects", "file_records", "run_log"
    )
    known_runs = runs.select_run_keys(history, run_log)
    return audit.resume_cycle(
        listing, known_runs, _create_audit_store(spark), cycle_start, run_time
    )


def publish_bag_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one manifest file per bag, then read each back and return its size and MD5."""
    listing = read_table(spark, data_dir, "bucket_objects")
    return publishing.publish_manifests(listing, new_work_folder(spark, "manifests"))


def export_standard_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each bag's manifest in RFC 8493 format, then read back and return the lines."""
    listing = read_table(spark, data_dir, "bucket_objects")
    export = publishing.export_standard_manifests(
        listing, new_work_folder(spark, "manifests")
    )
    log_totals(
        f"skipped bags, listed in {export.report_path}",
        export.skipped,
        None,
        "unusable_files",
    )
    return export.lines


def manifest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bag's manifest as numbered lines."""
    return records.manifest_lines(read_table(spark, data_dir, "bucket_objects"))
