"""Reconcile stored manifests with the records of the runs that wrote them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    right,
    split,
)

from bagwarden.functions.names import MANIFEST_NAME
from bagwarden.operators.runs import get_distinct_runs
from bagwarden.operators.skew import lookup_join, semi_join
from bagwarden.schemas import BAG_KEY, FILE_KEY, RUN_KEY

_MD5_DIGITS = 32
_MD5_SUFFIX_PATTERN = rf"\A\t[0-9a-f]{{{_MD5_DIGITS}}}\z"


def find_bag_manifests(manifests: DataFrame) -> DataFrame:
    """Filter to files with the bag manifest name and derive ``bag`` from their path."""
    suffix = "/" + MANIFEST_NAME
    bag_manifests = manifests.where(col("name").endswith(suffix))
    return bag_manifests.withColumn("bag", left("name", length("name") - len(suffix)))


def match_manifests_to_runs(
    manifests: DataFrame, records: DataFrame, run_log: DataFrame
) -> DataFrame:
    """Match each manifest to the ``fixity_date`` of its bag's latest run at or before the upload.

    Manifests that can't be compared get a ``reason``: ``no_run``, which takes precedence, or ``unreadable``.
    """
    manifest_metadata = find_bag_manifests(manifests).selectExpr(
        *BAG_KEY, "name", "updated", "body IS NULL AS is_unreadable"
    )
    reason_sql = "CASE WHEN fixity_date IS NULL THEN 'no_run' WHEN is_unreadable THEN 'unreadable' END AS reason"
    # Each bag has one manifest, so the join produces at most one row per run.
    return (
        lookup_join(
            manifest_metadata, get_distinct_runs(records, run_log), BAG_KEY, "left"
        )
        .groupBy(*manifest_metadata.columns)
        .agg(
            expr(
                "max(fixity_date) FILTER (WHERE fixity_date <= updated) AS fixity_date"
            )
        )
        .selectExpr(*RUN_KEY, "name", "updated", reason_sql)
    )


def parse_manifests(manifests: DataFrame, runs: DataFrame) -> DataFrame:
    """Parse each non-empty manifest line for ``runs`` into ``file_name`` and ``md5``, or ``malformed_line``."""
    suffix_length = _MD5_DIGITS + 1
    is_valid = right("line", lit(suffix_length)).rlike(_MD5_SUFFIX_PATTERN) & (
        octet_length("line") > suffix_length
    )
    return (
        semi_join(find_bag_manifests(manifests), runs.select(*BAG_KEY))
        .select(
            *BAG_KEY, "name", posexplode(split("body", "\n")).alias("index", "line")
        )
        .where("line != ''")
        .withColumn("is_sound", is_valid)
        .selectExpr(
            *BAG_KEY,
            "name",
            "index + 1L AS line_no",
            f"if(is_sound, left(line, length(line) - {suffix_length}), NULL) AS file_name",
            f"if(is_sound, right(line, {_MD5_DIGITS}), NULL) AS md5",
            "if(is_sound, NULL, line) AS malformed_line",
        )
    )


def manifest_findings(
    lines: DataFrame, runs: DataFrame, records: DataFrame
) -> DataFrame:
    """Find files whose manifest ``lines`` share no MD5 with their records in the given ``runs``."""
    recorded_checksums = semi_join(records, runs.select(*RUN_KEY)).selectExpr(
        *FILE_KEY, "file_md5sum AS md5", "false AS is_line"
    )
    finding_sql = """
        CASE WHEN recorded_md5sum IS NULL THEN 'not_recorded'
             WHEN manifest_md5sum IS NULL THEN 'not_in_manifest'
             ELSE 'different' END AS finding
    """
    mismatches = (
        recorded_checksums.union(lines.selectExpr(*FILE_KEY, "md5", "true"))
        .where("file_name IS NOT NULL AND md5 IS NOT NULL")
        .groupBy(*FILE_KEY, "md5")
        .agg(
            expr("bool_or(is_line) AS is_listed"),
            expr("bool_or(NOT is_line) AS is_recorded"),
        )
        .groupBy(*FILE_KEY)
        .agg(
            expr("max(md5) FILTER (WHERE is_listed) AS manifest_md5sum"),
            expr("max(md5) FILTER (WHERE is_recorded) AS recorded_md5sum"),
            expr("bool_or(is_listed AND is_recorded) AS agree"),
        )
        .where("NOT agree")
    )
    dated_mismatches = lookup_join(mismatches, runs.select(*RUN_KEY), BAG_KEY)
    return dated_mismatches.selectExpr(
        *FILE_KEY, "fixity_date", "manifest_md5sum", "recorded_md5sum", finding_sql
    )
