"""Audit jobs that record every file of the selected bags in the history and write each bag's manifest.

The entry points differ only in how they select bags. An audit is identified by its run time and is idempotent:
rerunning it with the same run time completes only the remaining work.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, zeroifnull

from bagwarden.operators import routing
from bagwarden.operators.bags import (
    discover_bags,
    discover_requested_bags,
    with_matching_bags,
    with_discovered_bag,
)
from bagwarden.operators.coverage import find_changed_bags
from bagwarden.operators.records import (
    BAD_CHECKSUMS_SCHEMA,
    bad_checksums,
    find_bags_and_bad_checksums,
    format_manifest_line,
    to_records,
    exclude_bags,
)
from bagwarden.operators.skew import semi_join
from bagwarden.schemas import (
    BAG_KEY,
    EVENTS_SCHEMA,
    FILE_KEY,
    LONG,
    RECORDS_SCHEMA,
    RUN_KEY,
    RUN_LOG_SCHEMA,
    build_schema,
)
from bagwarden.session import materialize
from bagwarden.sources.folders import scan_folder
from bagwarden.sources.manifest_files import ManifestFolder
from bagwarden.sources.stored import AppendTable
from bagwarden.sources.tables import get_table_path

FINISHED_RUNS_SCHEMA = build_schema(
    RUN_LOG_SCHEMA, records=LONG, bytes=LONG, null_checksums=LONG
)


class AuditStore:
    """Storage for audit output: the tables under ``root`` and the manifests.

    The history and run log use the data directory layout, so ``root`` can be queried as a data directory.
    """

    def __init__(
        self, spark: SparkSession, root: str, manifest_root: str | None = None
    ) -> None:
        self.history = AppendTable(
            spark,
            get_table_path(root, "file_records"),
            RECORDS_SCHEMA,
            sort_by=FILE_KEY,
        )
        self.run_log = AppendTable(
            spark, get_table_path(root, "run_log"), FINISHED_RUNS_SCHEMA
        )
        self.bad_checksums = AppendTable(
            spark, get_table_path(root, "bad_checksums"), BAD_CHECKSUMS_SCHEMA
        )
        self.invalid_events = AppendTable(
            spark, get_table_path(root, "invalid_events"), EVENTS_SCHEMA
        )
        self.manifests = ManifestFolder(spark, manifest_root or f"{root}/manifests")


@dataclass(frozen=True)
class AuditResult:
    """The stored output of one audit."""

    records: DataFrame
    """The appended history records."""
    runs: DataFrame
    """Each bag's ``status`` (written, empty or failed), ``records``, ``bytes`` and ``null_checksums``."""
    bad_checksums: DataFrame
    """The objects whose checksums are missing or undecodable."""


def get_audit_batch_name(run_time: datetime) -> str:
    """Return the batch name for the audit at ``run_time``."""
    if run_time.tzinfo is None:
        raise ValueError("the run time needs a time zone")
    return f"audit-{run_time.astimezone(UTC):%Y%m%dT%H%M%S%f}"


def audit_buckets(
    listing: DataFrame, store: AuditStore, run_time: datetime
) -> AuditResult:
    """Audit all discovered bags. A bad checksum fails only its own bag, which keeps its existing manifest."""
    bags, bad_files = find_bags_and_bad_checksums(listing)
    return _commit_audit(
        materialize(bags), with_discovered_bag(listing), bad_files, store, run_time
    )


def audit_subtrees(
    requests: DataFrame, listing: DataFrame, store: AuditStore, run_time: datetime
) -> AuditResult:
    """Audit the bags under each ``(bucket, start_prefix)``, once per bag. An empty prefix selects the whole bucket.

    A prefix inside a payload or pseudo bag discovers the bags hidden there. ``runs`` has a row per request and bag.
    """
    requested_bags = materialize(
        discover_requested_bags(listing, materialize(requests))
    )
    audit = audit_bags(requested_bags, listing, store, run_time)
    return AuditResult(
        audit.records, requested_bags.join(audit.runs, BAG_KEY), audit.bad_checksums
    )


def audit_bags(
    bags: DataFrame,
    listing: DataFrame,
    store: AuditStore,
    run_time: datetime,
    tolerant: bool = False,
) -> AuditResult:
    """Audit the given bags, discovered or not. If ``tolerant``, bad checksums are recorded as null."""
    return _audit_selected_bags(
        materialize(bags.select(*BAG_KEY).distinct()),
        listing,
        store,
        run_time,
        tolerant,
    )


def audit_folder(root: str, store: AuditStore, run_time: datetime) -> AuditResult:
    """Audit the bags in a directory tree by hashing file contents. Each top-level directory is a bucket."""
    return audit_buckets(
        materialize(scan_folder(store.history.spark, root, hash_all=False)),
        store,
        run_time,
    )


def audit_for_events(
    events: DataFrame, listing: DataFrame, store: AuditStore, run_time: datetime
) -> AuditResult:
    """Route events to bags and audit each such bag once. ``runs`` also includes ``events`` and ``last_event_time``."""
    prepared = routing.prepare_events_for_routing(events)
    store.invalid_events.extend_series(
        routing.invalid_events(prepared), "events", ["event_id"]
    )
    discovered = materialize(routing.discover_bags_for_routing(prepared, listing))
    affected_bags = materialize(
        routing.aggregate_events_by_bag(
            routing.route_events(prepared, discovered), discovered
        )
    )
    audit = _audit_selected_bags(affected_bags, listing, store, run_time)
    return AuditResult(
        audit.records, audit.runs.join(affected_bags, BAG_KEY), audit.bad_checksums
    )


def audit_changed_bags(
    events: DataFrame,
    known_runs: DataFrame,
    listing: DataFrame,
    store: AuditStore,
    run_time: datetime,
) -> AuditResult:
    """Run a tolerant audit of the bags whose payload changed after their last run in ``known_runs`` or the store."""
    changed_bags = find_changed_bags(
        events, _get_other_runs(known_runs, store, run_time)
    )
    return audit_bags(changed_bags, listing, store, run_time, tolerant=True)


def resume_cycle(
    listing: DataFrame,
    known_runs: DataFrame,
    store: AuditStore,
    cycle_start: datetime,
    run_time: datetime,
) -> DataFrame:
    """Audit the discovered bags that have no run since ``cycle_start`` in ``known_runs`` or the store.

    Return every bag with its ``status`` (``already_done`` if skipped) and its number of new ``records``.
    """
    completed_runs = _get_other_runs(known_runs, store, run_time).where(
        col("fixity_date") >= cycle_start
    )
    bags = materialize(discover_bags(listing).select(*BAG_KEY))
    audit = audit_bags(exclude_bags(bags, completed_runs), listing, store, run_time)
    return bags.join(audit.runs, BAG_KEY, "left").selectExpr(
        *BAG_KEY,
        "coalesce(status, 'already_done') AS status",
        "coalesce(records, 0) AS records",
    )


def append_audit(
    records: DataFrame, history: AppendTable, run_time: datetime
) -> DataFrame:
    """Append the records of bags not yet written for this audit, and return all of the audit's stored records."""
    # Clustering a run's records improves compression and lets them aggregate map-side before later shuffles.
    clustered = (
        records
        if history.sort_by
        else records.hint("rebalance", *BAG_KEY).sortWithinPartitions(*FILE_KEY)
    )
    history.extend_series(clustered, get_audit_batch_name(run_time), BAG_KEY)
    return history.read_series(get_audit_batch_name(run_time))


def _get_other_runs(
    known_runs: DataFrame, store: AuditStore, run_time: datetime
) -> DataFrame:
    """Return all runs except this audit's, so that a retry selects the same bags as the first attempt.

    Runs in the store count only if they are in the run log; the others may not have a manifest yet.
    """
    runs = (
        known_runs.select(*RUN_KEY)
        .union(store.run_log.read().select(*RUN_KEY))
        .distinct()
    )
    for table in (store.history, store.run_log):
        runs = runs.join(
            table.read_series(get_audit_batch_name(run_time))
            .select(*RUN_KEY)
            .distinct(),
            RUN_KEY,
            "left_anti",
        )
    return runs


def _audit_selected_bags(
    bags: DataFrame,
    listing: DataFrame,
    store: AuditStore,
    run_time: datetime,
    tolerant: bool = False,
) -> AuditResult:
    """Materialize the files of ``bags`` and audit them. ``bags`` must already be deduplicated."""
    files = materialize(with_matching_bags(listing.drop("id"), bags))
    return _commit_audit(bags, files, bad_checksums(files), store, run_time, tolerant)


def _commit_audit(
    bags: DataFrame,
    files: DataFrame,
    bad_files: DataFrame,
    store: AuditStore,
    run_time: datetime,
    tolerant: bool = False,
) -> AuditResult:
    """Commit the audit in four steps: bad checksums, history, manifests and run log.

    Each step reads the stored output of earlier steps, so manifests stay consistent with the history even if
    the listing changes before a retry. The run log is written last and marks a bag as complete.
    """
    batch = get_audit_batch_name(run_time)
    bags = pending_bags = bags.select(*BAG_KEY)
    is_retry = store.bad_checksums.has_series(batch)
    if is_retry:
        pending_bags = materialize(exclude_bags(bags, store.run_log.read_series(batch)))
        files = semi_join(files, pending_bags)
        bad_files = semi_join(bad_files, pending_bags)

    def read_audit_rows(table: AppendTable, bag_keys: DataFrame) -> DataFrame:
        df = table.read_series(batch)
        return semi_join(df, bag_keys) if is_retry else df

    store.bad_checksums.extend_series(
        bad_files.withColumn("fixity_date", lit(run_time)), batch, BAG_KEY
    )
    bad_files = read_audit_rows(store.bad_checksums, pending_bags)
    valid_bags = exclude_bags(pending_bags, bad_files)

    append_audit(
        to_records(files if tolerant else exclude_bags(files, bad_files), run_time),
        store.history,
        run_time,
    )
    records = read_audit_rows(store.history, pending_bags)

    line = format_manifest_line("file_name", "file_md5sum").alias("line")
    valid_records = exclude_bags(records, bad_files) if tolerant else records
    entries = valid_records.select(*BAG_KEY, col("file_name").alias("name"), line)
    bags_to_publish = valid_bags
    if is_retry:
        # Resuming an older audit must not overwrite a newer audit's manifest.
        newer_runs = store.run_log.read().where(col("fixity_date") > run_time)
        entries = exclude_bags(entries, newer_runs)
        bags_to_publish = exclude_bags(valid_bags, newer_runs)
    store.manifests.publish(entries, bags_to_publish)

    store.run_log.extend_series(
        _compute_run_totals(
            pending_bags if tolerant else valid_bags, records, run_time
        ),
        batch,
        BAG_KEY,
    )

    bad_files = read_audit_rows(store.bad_checksums, bags)
    return AuditResult(
        read_audit_rows(store.history, bags),
        _with_failed_runs(read_audit_rows(store.run_log, bags), bad_files),
        bad_files,
    )


def _compute_run_totals(
    bags: DataFrame, records: DataFrame, run_time: datetime
) -> DataFrame:
    has_null_checksum = expr(
        "file_name IS NOT NULL AND (file_crc32c IS NULL OR file_md5sum IS NULL)"
    )
    return (
        records.unionByName(bags, allowMissingColumns=True)
        .groupBy(*BAG_KEY)
        .agg(
            lit(run_time).alias("fixity_date"),
            count("file_name").alias("records"),
            zeroifnull(F.sum("file_size")).alias("bytes"),
            count_if(has_null_checksum).alias("null_checksums"),
        )
    )


def _with_failed_runs(completed_runs: DataFrame, bad_files: DataFrame) -> DataFrame:
    status = expr(
        "CASE WHEN records IS NULL THEN 'failed' WHEN records = 0 THEN 'empty' ELSE 'written' END"
    )
    return (
        completed_runs.join(bad_files.select(*RUN_KEY).distinct(), RUN_KEY, "full")
        .withColumn("status", status)
        .fillna(0)
    )
