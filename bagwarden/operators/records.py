"""Build the history records and manifest lines that an audit writes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, length, lit, struct, substr, when

from bagwarden.functions import names
from bagwarden.functions.checksums import checksum_status, is_decodable, to_hex
from bagwarden.functions.manifest_text import escape_path
from bagwarden.operators.bags import with_discovered_bag, with_strict_bag
from bagwarden.operators.skew import lookup_join, with_row_number
from bagwarden.schemas import BAG_KEY, RUN_LOG_SCHEMA, STRING, build_schema
from bagwarden.session import materialize

BAD_CHECKSUMS_SCHEMA = build_schema(
    RUN_LOG_SCHEMA, name=STRING, crc32c=STRING, md5_hash=STRING, status=STRING
)


def to_records(files: DataFrame, run_time: datetime) -> DataFrame:
    """Convert listing rows with a ``bag`` column into one history record per distinct file."""
    return (
        files.select(*BAG_KEY, "name", "size", "updated", "crc32c", "md5_hash")
        .distinct()
        .select(
            *BAG_KEY,
            col("name").alias("file_name"),
            col("size").alias("file_size"),
            col("updated").alias("file_updated_date"),
            to_hex("crc32c").alias("file_crc32c"),
            to_hex("md5_hash").alias("file_md5sum"),
            lit(run_time).alias("fixity_date"),
        )
    )


def bad_checksums(files: DataFrame) -> DataFrame:
    """Return the distinct files with a missing or undecodable checksum. Any such file fails its bag's audit."""
    status = checksum_status("crc32c", "md5_hash").alias("status")
    return (
        files.select(*BAG_KEY, "name", "crc32c", "md5_hash", status)
        .where("status != 'ok'")
        .distinct()
    )


def exclude_bags(df: DataFrame, excluded_bags: DataFrame) -> DataFrame:
    """Drop rows whose bag appears in ``excluded_bags``."""
    return lookup_join(
        df, excluded_bags.select(*BAG_KEY).distinct(), BAG_KEY, "left_anti"
    )


def find_bags_and_bad_checksums(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the discovered bags, including empty ones, and their :func:`bad_checksums` in a single scan."""
    status = checksum_status("crc32c", "md5_hash")
    has_bad_checksum = names.is_payload_of("name", "bag") & (status != "ok")
    scan_results = materialize(
        listing.where(col("name").contains(names.PAYLOAD_DIRECTORY))
        .withColumn("bag", names.discovered_bag("name"))
        .select(
            *BAG_KEY,
            when(
                has_bad_checksum,
                struct("name", "crc32c", "md5_hash", status.alias("status")),
            ).alias("bad"),
        )
        .distinct()
    )
    return scan_results.select(*BAG_KEY).distinct(), scan_results.where(
        "bad IS NOT NULL"
    ).select(*BAG_KEY, "bad.*")


def build_audit_records(listing: DataFrame, run_time: datetime) -> DataFrame:
    """Build the records that an audit of every discovered bag would append."""
    files = with_discovered_bag(listing)
    return to_records(exclude_bags(files, bad_checksums(files)), run_time)


def format_manifest_line(name: Column | str, md5: Column | str) -> Column:
    """Format an audit manifest line as the full object name, a tab and the hex MD5, with no trailing newline."""
    return concat(name, lit("\t"), md5)


def build_manifest_entries(
    listing: DataFrame, failed_bags: DataFrame | None = None
) -> DataFrame:
    """Return the ``name`` and manifest ``line`` of each file in the discovered bags whose checksums are all valid.

    Pass ``failed_bags``, if already known, to save a scan.
    """
    files = with_discovered_bag(listing)
    failed_bags = bad_checksums(files) if failed_bags is None else failed_bags
    valid_files = (
        exclude_bags(files, failed_bags).select(*BAG_KEY, "name", "md5_hash").distinct()
    )
    return valid_files.select(
        *BAG_KEY, "name", format_manifest_line("name", to_hex("md5_hash")).alias("line")
    )


def manifest_lines(listing: DataFrame) -> DataFrame:
    """Build each manifest as numbered lines, for bags whose manifest is too large for a single string."""
    return with_row_number(
        build_manifest_entries(listing), BAG_KEY, ["name"], "line_no"
    ).select(*BAG_KEY, "line_no", "line")


def _get_export_candidates(listing: DataFrame) -> DataFrame:
    return (
        with_strict_bag(listing)
        .where(~col("name").endswith("/"))
        .select(*BAG_KEY, "name", "md5_hash")
    )


def find_unexportable_files(listing: DataFrame) -> DataFrame:
    """Find files without a valid MD5, which prevent exporting a standard manifest for their bag."""
    return (
        _get_export_candidates(listing)
        .where(~is_decodable("md5_hash").eqNullSafe(True))
        .distinct()
    )


def build_standard_manifest_entries(listing: DataFrame) -> DataFrame:
    """Return each file's ``name`` and RFC 8493 manifest ``line``, for strictly matched bags whose MD5s are all valid."""
    files = exclude_bags(
        _get_export_candidates(listing), find_unexportable_files(listing)
    ).distinct()
    path_in_bag = substr("name", length("bag") + 2)
    line = concat(to_hex("md5_hash"), lit("  "), escape_path(path_in_bag))
    return files.select(*BAG_KEY, "name", line.alias("line"))
