"""Publish manifests without recording an audit run."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit

from bagwarden.functions.names import STANDARD_MANIFEST_NAME
from bagwarden.operators import records
from bagwarden.schemas import BAG_KEY
from bagwarden.session import materialize
from bagwarden.sources.manifest_files import ManifestFolder


@dataclass(frozen=True)
class StandardExportResult:
    """The result of :func:`export_standard_manifests`."""

    lines: DataFrame
    """The numbered lines of the exported manifests, read back from storage."""
    skipped: DataFrame
    """The skipped bags, each with its ``unusable_files`` count and first unusable file name."""
    report_path: str
    """The Parquet directory where ``skipped`` is stored."""


def publish_manifests(listing: DataFrame, root: str) -> DataFrame:
    """Overwrite the manifest of each discovered bag with valid checksums. Return metadata read back from the files."""
    discovered, failed = records.find_bags_and_bad_checksums(listing)
    entries = materialize(records.build_manifest_entries(listing, failed))
    with_empty_bags = entries.unionByName(
        records.exclude_bags(discovered, failed), allowMissingColumns=True
    )
    bags = materialize(
        with_empty_bags.groupBy(*BAG_KEY).agg(count("name").alias("files"))
    )
    folder = ManifestFolder(listing.sparkSession, root)
    folder.publish(entries, bags.where("files = 0"))
    manifest_name = concat("bag", lit("/" + folder.file_name)).alias("manifest_name")
    return folder.describe(bags.select(*BAG_KEY, manifest_name, "files"))


def export_standard_manifests(listing: DataFrame, root: str) -> StandardExportResult:
    """Write each true bag's manifest in the RFC 8493 format, which other archives' tools can validate.

    Each export writes a report of skipped bags to a new directory under ``root/_reports``.
    """
    entries = materialize(records.build_standard_manifest_entries(listing))
    folder = ManifestFolder(listing.sparkSession, root, STANDARD_MANIFEST_NAME)
    folder.publish(entries)
    skipped = (
        records.find_unexportable_files(listing)
        .groupBy(*BAG_KEY)
        .agg(count("*").alias("unusable_files"), F.min("name").alias("first_unusable"))
    )
    report_path = (
        f"{folder.root.uri}/_reports/skipped-bags-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    )
    skipped.write.parquet(report_path)
    report = listing.sparkSession.read.schema(skipped.schema).parquet(report_path)
    return StandardExportResult(
        folder.read_lines(entries.select(*BAG_KEY).distinct()), report, report_path
    )
