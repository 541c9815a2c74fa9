"""Detect and backfill gaps in the history. Both jobs write to their own tables and never modify the history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from bagwarden.operators.coverage import missed_scheduled_audits, reconstruct_audits
from bagwarden.operators.reconciliation import (
    manifest_findings,
    match_manifests_to_runs,
    parse_manifests,
)
from bagwarden.schemas import (
    LONG,
    RECORDS_SCHEMA,
    RUN_KEY,
    STRING,
    TIMESTAMP,
    build_schema,
)
from bagwarden.session import materialize
from bagwarden.sources.stored import AppendTable
from bagwarden.sources.tables import get_table_path

SKIPPED_MANIFESTS_SCHEMA = build_schema(
    bucket=STRING, name=STRING, updated=TIMESTAMP, reason=STRING
)
MALFORMED_LINES_SCHEMA = build_schema(
    bucket=STRING, name=STRING, line_no=LONG, malformed_line=STRING
)
FINDINGS_SCHEMA = build_schema(
    bucket=STRING,
    bag=STRING,
    file_name=STRING,
    fixity_date=TIMESTAMP,
    manifest_md5sum=STRING,
    recorded_md5sum=STRING,
    finding=STRING,
)
RECONSTRUCTED_RECORDS_SCHEMA = build_schema(RECORDS_SCHEMA, source_kind=STRING)


class ManifestReconciliation:
    """Reconciles each stored manifest with its run's records to detect missing rows and altered manifests."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.findings = AppendTable(
            spark, get_table_path(root, "manifest_findings"), FINDINGS_SCHEMA
        )
        self.set_aside = AppendTable(
            spark, get_table_path(root, "set_aside_manifests"), SKIPPED_MANIFESTS_SCHEMA
        )
        self.malformed_lines = AppendTable(
            spark, get_table_path(root, "malformed_lines"), MALFORMED_LINES_SCHEMA
        )

    def run(
        self, manifests: DataFrame, records: DataFrame, run_log: DataFrame, batch: str
    ) -> DataFrame:
        """Write findings, skipped manifests and malformed lines once per ``batch`` name. Return the findings."""
        matched = materialize(match_manifests_to_runs(manifests, records, run_log))
        runs = matched.where("reason IS NULL")
        lines = materialize(parse_manifests(manifests, runs))
        self.set_aside.append(matched.where("reason IS NOT NULL"), batch)
        self.malformed_lines.append(lines.where("malformed_line IS NOT NULL"), batch)
        self.findings.append(manifest_findings(lines, runs, records), batch)
        return self.findings.read(batch)


class Backfill:
    """Reconstructs the records of missed scheduled audits from the object versions still in the store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.records = AppendTable(
            spark,
            get_table_path(root, "reconstructed_records"),
            RECONSTRUCTED_RECORDS_SCHEMA,
        )

    def run(
        self,
        buckets: DataFrame,
        records: DataFrame,
        run_log: DataFrame,
        listing: DataFrame,
        archived: DataFrame,
        year: int,
        grace_period: timedelta,
    ) -> DataFrame:
        """Backfill the missed audits of ``year`` that are not yet in the table, and return all rows for that year.

        Existing reconstructions are preserved, because the store may since have purged object versions.
        """
        missed_audits = missed_scheduled_audits(
            buckets, records, run_log, year, grace_period
        )
        self.records.extend_series(
            reconstruct_audits(missed_audits, listing, archived),
            f"year-{year:d}",
            RUN_KEY,
        )
        return self.records.read_series(f"year-{year:d}")
