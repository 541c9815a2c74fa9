"""Queries over the audit history of files and runs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from bagwarden.operators import holdings, lifecycles, name_views, operations, runs
from bagwarden.queries.defaults import YEAR
from bagwarden.sources.tables import read_table, read_tables


def file_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operation for each file and run, matching states by file name and run number only."""
    return name_views.file_operations_by_name(
        read_table(spark, data_dir, "file_records")
    )


def current_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's current files, ranked by file name and run number only."""
    return name_views.current_manifest_by_name(
        read_table(spark, data_dir, "file_records")
    )


def shared_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that the two name-based views conflate or omit because the name occurs in multiple bags."""
    return name_views.find_shared_file_names(
        read_table(spark, data_dir, "file_records")
    )


def file_operations_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operation for each file and run, scoped by bucket and bag."""
    return operations.file_operations(read_table(spark, data_dir, "file_records"))


def current_manifest_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files from each bag's latest run."""
    return holdings.current_manifest(read_table(spark, data_dir, "file_records"))


def file_operations_with_empty_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file operations, including deletions that leave a bag empty."""
    return operations.file_operations(
        *read_tables(spark, data_dir, "file_records", "run_log")
    )


def current_manifest_with_empty_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current files, excluding bags whose latest run was empty."""
    return holdings.current_manifest(
        *read_tables(spark, data_dir, "file_records", "run_log")
    )


def file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's file creations, deletions and new versions."""
    return operations.get_file_changes(read_table(spark, data_dir, "file_records"))


def operation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count created, deleted, changed and unchanged files per run."""
    return operations.operation_counts(read_table(spark, data_dir, "file_records"))


def run_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each bag's runs by date and summarize their records."""
    return runs.run_versions(read_table(spark, data_dir, "file_records"))


def file_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's state at every run of its bag, including runs in which it was absent."""
    return lifecycles.file_presence(read_table(spark, data_dir, "file_records"))


def file_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize when each file was first and last seen, how often it changed, and whether it still exists."""
    return lifecycles.file_lifecycles(read_table(spark, data_dir, "file_records"))


def file_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous intervals during which each file's checksum was unchanged."""
    return lifecycles.build_file_version_intervals(
        read_table(spark, data_dir, "file_records")
    )


def file_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renames, which appear in the file operations as a deletion and a creation."""
    return lifecycles.detect_file_moves(read_table(spark, data_dir, "file_records"))


def file_move_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve rename chains of any length to each file's final name."""
    return lifecycles.resolve_file_move_chains(file_moves(spark, data_dir))


def manifest_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2024, 7, 15, tzinfo=UTC),
) -> DataFrame:
    """Return a snapshot of the archive as of ``moment``, based on the audit history."""
    return holdings.get_manifest_as_of(
        read_table(spark, data_dir, "file_records"), moment
    )


def changes_between_dates(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 4, 15, tzinfo=UTC),
    end: datetime = datetime(2024, 10, 15, tzinfo=UTC),
) -> DataFrame:
    """Return the net additions, removals and replacements between ``start`` and ``end``."""
    return holdings.get_changes_between(
        read_table(spark, data_dir, "file_records"), start, end
    )


def monthly_holdings(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Return totals of audited bags, files and bytes per bucket and month."""
    return holdings.monthly_holdings(read_table(spark, data_dir, "file_records"), year)
