"""Queries that check file integrity, record consistency and audit coverage."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from bagwarden.operators import bags, coverage, history_checks, verification
from bagwarden.plans.repairs import Backfill, ManifestReconciliation
from bagwarden.queries.defaults import GRACE_PERIOD, YEAR
from bagwarden.session import new_work_folder
from bagwarden.sources.tables import read_table, read_tables


def listing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect differences between the live listing and the latest audit records."""
    return verification.listing_drift(
        *read_tables(spark, data_dir, "file_records", "bucket_objects")
    )


def silent_corruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose checksum changed although their modification time did not."""
    return history_checks.silent_corruption(read_table(spark, data_dir, "file_records"))


def incomplete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs with missing records, which show up as false-positive deletions."""
    return history_checks.incomplete_runs(read_table(spark, data_dir, "file_records"))


def record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files recorded more than once in a run, distinguishing harmless duplicates from conflicts."""
    return history_checks.record_conflicts(read_table(spark, data_dir, "file_records"))


def checksum_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MD5s recorded with conflicting sizes or CRCs."""
    return history_checks.checksum_disagreements(
        read_table(spark, data_dir, "file_records")
    )


def verify_stored_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute checksums from the stored bytes and compare them with those reported by the object store."""
    return verification.verify_stored_content(
        *read_tables(spark, data_dir, "object_contents", "bucket_objects")
    )


def verify_deposit_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify bags against the checksum manifests supplied by their depositors."""
    deposits, listing = read_tables(
        spark, data_dir, "deposit_manifests", "bucket_objects"
    )
    return verification.verify_deposit_manifests(deposits, listing)


def compare_mirrors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each mirror bucket with its source, file by file."""
    return verification.compare_mirrors(
        *read_tables(spark, data_dir, "archive_buckets", "bucket_objects")
    )


def mirror_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine the copy direction for each file that is missing or different in a mirror."""
    buckets, listing, records = read_tables(
        spark, data_dir, "archive_buckets", "bucket_objects", "file_records"
    )
    return verification.plan_mirror_repairs(buckets, listing, records)


def stale_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bags whose stored manifest is missing or no longer matches their payload."""
    return verification.find_stale_manifests(
        read_table(spark, data_dir, "bucket_objects")
    )


def blocked_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bags whose audits are blocked by an invalid checksum, and when they became blocked."""
    return coverage.find_blocked_bags(
        *read_tables(spark, data_dir, "bucket_objects", "file_records")
    )


def lost_events(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Find storage changes at or after ``since`` that have no matching event."""
    tables = read_tables(
        spark,
        data_dir,
        "archive_buckets",
        "bucket_objects",
        "archived_objects",
        "object_events",
    )
    return coverage.find_missing_events(*tables, since)


def unprotected_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects not covered by any scheduled audit, with the reason for each."""
    return bags.find_unaudited_objects(read_table(spark, data_dir, "bucket_objects"))


def unrecorded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file versions that were overwritten or deleted before any audit recorded them."""
    return coverage.unrecorded_versions(
        *read_tables(spark, data_dir, "archived_objects", "file_records")
    )


def missed_scheduled_audits(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Find the missed monthly audits for each bag."""
    buckets, records, run_log = read_tables(
        spark, data_dir, "archive_buckets", "file_records", "run_log"
    )
    return coverage.missed_scheduled_audits(buckets, records, run_log, year, grace)


def backfill_missed_audits(
    spark: SparkSession,
    data_dir: str,
    year: int = YEAR,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Backfill missed scheduled audits from stored object versions and return the reconstructed records."""
    table_names = (
        "archive_buckets",
        "file_records",
        "run_log",
        "bucket_objects",
        "archived_objects",
    )
    return Backfill(spark, new_work_folder(spark, "backfill")).run(
        *read_tables(spark, data_dir, *table_names), year, grace
    )


def reconcile_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between each stored manifest and the records of the run that wrote it."""
    tables = read_tables(spark, data_dir, "stored_manifests", "file_records", "run_log")
    return ManifestReconciliation(spark, new_work_folder(spark, "reconciliation")).run(
        *tables, "check"
    )


def event_audit_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between each change event and the next audit of its bag."""
    return coverage.event_audit_lag(
        *read_tables(spark, data_dir, "object_events", "file_records", "run_log")
    )


def spot_check_sample(
    spark: SparkSession, data_dir: str, campaign: str = "2025-01"
) -> DataFrame:
    """Return a deterministic 5% sample of each bag's files for content verification."""
    return coverage.spot_check_sample(
        read_table(spark, data_dir, "bucket_objects"), campaign
    )
