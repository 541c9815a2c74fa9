"""Validate the listing against the history, stored content, depositor manifests and mirrors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    split,
    struct,
    substring,
    when,
)

from bagwarden.functions import names
from bagwarden.functions.checksums import EMPTY_FILE_MD5, to_hex
from bagwarden.functions.crc32c import crc32c_hex
from bagwarden.functions.manifest_text import extract_path, unescape_path
from bagwarden.operators.bags import with_discovered_bag
from bagwarden.operators.digests import digest_groups
from bagwarden.operators.holdings import get_current_checksums
from bagwarden.operators.listing import deduplicate_objects
from bagwarden.operators.records import (
    find_bags_and_bad_checksums,
    build_manifest_entries,
    exclude_bags,
)
from bagwarden.operators.skew import lookup_join, semi_join
from bagwarden.schemas import BAG_KEY, FILE_KEY, OBJECT_KEY
from bagwarden.session import materialize


def listing_drift(records: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the differences between the live listing and the latest records, as a preview of the next audit."""
    recorded = materialize(
        get_current_checksums(records).selectExpr(
            *FILE_KEY, "file_md5sum AS recorded_md5"
        )
    )
    # Only the few objects in nested or hidden bags need a join to check whether their bag has been recorded.
    undiscovered = listing.withColumn(
        "bag", explode(names.candidate_bags("name"))
    ).where(col("bag") != names.discovered_bag("name"))
    listed = (
        with_discovered_bag(listing)
        .unionByName(
            lookup_join(
                undiscovered, recorded.select(*BAG_KEY).distinct(), BAG_KEY, "left_semi"
            )
        )
        .select(
            *BAG_KEY,
            col("name").alias("file_name"),
            "md5_hash",
            lit(True).alias("is_listed"),
        )
    )
    drift = expr("""
        CASE WHEN is_listed IS NULL THEN 'missing'
             WHEN listed_md5 IS NULL THEN 'unverifiable'
             WHEN recorded_md5 IS NULL THEN 'new'
             WHEN recorded_md5 != listed_md5 THEN 'changed' END
    """)
    return (
        recorded.unionByName(listed, allowMissingColumns=True)
        .groupBy(*FILE_KEY)
        .agg(
            F.max("recorded_md5").alias("recorded_md5"),
            F.max(to_hex("md5_hash")).alias("listed_md5"),
            F.max("is_listed").alias("is_listed"),
        )
        .select(*FILE_KEY, "recorded_md5", "listed_md5", drift.alias("drift"))
        .where("drift IS NOT NULL")
    )


def verify_stored_content(contents: DataFrame, listing: DataFrame) -> DataFrame:
    """Compute each object's size and checksums from its content and validate the listing against them.

    Content is hashed map-side, so it is never shuffled.
    """
    actual = contents.select(
        *OBJECT_KEY,
        length("content").cast("long").alias("actual_size"),
        F.md5("content").alias("actual_md5"),
        crc32c_hex("content").alias("actual_crc32c"),
    )
    listed = deduplicate_objects(
        listing, "size", to_hex("md5_hash").alias("md5"), to_hex("crc32c").alias("crc")
    )
    verdict = expr("""
        CASE WHEN actual_size IS NULL THEN 'unreadable'
             WHEN size IS NULL THEN 'unlisted'
             WHEN size != actual_size THEN 'size_mismatch'
             WHEN md5 != actual_md5 OR crc != actual_crc32c THEN 'checksum_mismatch'
             WHEN md5 IS NULL AND crc IS NULL THEN 'unverifiable'
             ELSE 'ok' END
    """)
    return actual.join(listed, OBJECT_KEY, "left").select(
        *actual.columns, verdict.alias("verdict")
    )


def parse_deposit_lines(deposits: DataFrame) -> DataFrame:
    """Parse the non-empty lines of depositor manifests; ``name`` and ``expected_md5`` are null if malformed."""
    is_well_formed = col("path") != ""
    return (
        deposits.select(
            "deposit_id",
            *BAG_KEY,
            posexplode_outer(split("body", "\n")).alias("index", "line"),
        )
        .withColumn("line", regexp_replace("line", r"\r\z", ""))
        .where("line IS NULL OR line != ''")
        .withColumn("path", extract_path("line"))
        .select(
            "deposit_id",
            expr("coalesce(index + 1L, 0L)").alias("line_no"),
            "bucket",
            when(is_well_formed, concat("bag", lit("/"), unescape_path("path"))).alias(
                "name"
            ),
            when(is_well_formed, lower(substring("line", 1, 32))).alias("expected_md5"),
        )
    )


def verify_deposit_manifests(deposits: DataFrame, listing: DataFrame) -> DataFrame:
    """Validate depositor manifests against the listing and return a ``verdict`` for each line."""
    listed = deduplicate_objects(
        listing, to_hex("md5_hash").alias("listed_md5")
    ).withColumn("found", lit(True))
    verdict = expr("""
        CASE WHEN name IS NULL THEN 'malformed'
             WHEN found IS NULL THEN 'missing'
             WHEN listed_md5 IS NULL THEN 'unverifiable'
             WHEN listed_md5 != expected_md5 THEN 'mismatch'
             ELSE 'ok' END
    """)
    return lookup_join(
        parse_deposit_lines(deposits), listed, OBJECT_KEY, "left"
    ).select(
        "deposit_id",
        "line_no",
        "name",
        "expected_md5",
        "listed_md5",
        verdict.alias("verdict"),
    )


def compare_mirrors(buckets: DataFrame, listing: DataFrame) -> DataFrame:
    """Compare the payload files of each mirror bucket with those of its source bucket."""
    bucket_roles = buckets.where("mirror_of IS NOT NULL").selectExpr(
        "bucket AS mirror_bucket",
        "mirror_of AS source_bucket",
        "stack(2, mirror_of, true, bucket, false) AS (side_bucket, is_source)",
    )
    state = struct(
        "size", to_hex("md5_hash").alias("md5"), to_hex("crc32c").alias("crc")
    )
    verdict = """
        CASE WHEN mirror IS NULL THEN 'not_mirrored'
             WHEN source IS NULL THEN 'only_in_mirror'
             WHEN source.size != mirror.size OR source.md5 != mirror.md5 OR source.crc != mirror.crc
                 THEN 'different'
             WHEN source.md5 = mirror.md5 OR source.crc = mirror.crc THEN 'same'
             ELSE 'unverifiable' END AS verdict
    """
    comparison_key = ["mirror_bucket", "name", "source_bucket"]
    return (
        listing.where(col("name").contains(names.PAYLOAD_MARKER))
        .join(bucket_roles, expr("bucket = side_bucket"))
        .withColumn("state", state)
        .groupBy(*comparison_key)
        .agg(
            expr("max(state) FILTER (WHERE is_source)").alias("source"),
            expr("max(state) FILTER (WHERE NOT is_source)").alias("mirror"),
        )
        .selectExpr(
            *comparison_key,
            "source.md5 AS source_md5",
            "mirror.md5 AS mirror_md5",
            verdict,
        )
    )


def plan_mirror_repairs(
    buckets: DataFrame, listing: DataFrame, records: DataFrame
) -> DataFrame:
    """Choose a repair action for each missing or mismatched mirror file, without propagating corruption.

    Source and mirror are each compared with the first audited MD5 of their current upload: ``audited_md5`` and
    ``mirror_audited_md5``. The ``action`` is ``copy_to_mirror`` if an audit confirms the source, or if the mirror
    lacks the file and no audit contradicts the source. It is ``restore_source`` if the source has changed
    since its audit and the mirror still has the audited content. All other cases are marked for ``review``.
    """
    upload_key = [*OBJECT_KEY, "updated"]
    diffs = materialize(
        compare_mirrors(buckets, listing).where(
            "verdict IN ('not_mirrored', 'different')"
        )
    )
    object_keys = diffs.selectExpr(
        "explode(array(source_bucket, mirror_bucket)) AS bucket", "name"
    ).distinct()
    uploads = materialize(
        deduplicate_objects(semi_join(listing, object_keys), "updated")
    )
    md5_history = records.where(
        "fixity_date IS NOT NULL AND file_md5sum IS NOT NULL"
    ).selectExpr(
        "bucket",
        "file_name AS name",
        "file_updated_date AS updated",
        "struct(fixity_date, file_md5sum) AS sighting",
    )
    first_md5 = F.min("sighting")["file_md5sum"].alias("md5")
    audited = materialize(
        semi_join(md5_history, uploads).groupBy(*upload_key).agg(first_md5)
    )
    for bucket, md5 in (
        ("source_bucket", "audited_md5"),
        ("mirror_bucket", "mirror_audited_md5"),
    ):
        diffs = diffs.join(
            audited.selectExpr(f"bucket AS {bucket}", "name", f"md5 AS {md5}"),
            [bucket, "name"],
            "left",
        )
    action = """
        CASE WHEN source_md5 = audited_md5 THEN 'copy_to_mirror'
             WHEN source_md5 != audited_md5 AND mirror_md5 = audited_md5 THEN 'restore_source'
             WHEN verdict = 'not_mirrored' AND source_md5 IS NOT NULL AND audited_md5 IS NULL THEN 'copy_to_mirror'
             ELSE 'review' END AS action
    """
    checksum_columns = ["source_md5", "mirror_md5", "audited_md5", "mirror_audited_md5"]
    return diffs.selectExpr(
        "mirror_bucket", "name", "source_bucket", *checksum_columns, action
    )


def find_stale_manifests(listing: DataFrame) -> DataFrame:
    """Find the bags whose manifest is ``missing``, ``unverifiable`` or ``stale``, without reading any files.

    Compares each manifest's listed MD5 with the MD5 of the manifest that an audit would write now.
    Bags that would fail an audit are excluded.
    """
    discovered, failed = find_bags_and_bad_checksums(listing)
    lines = materialize(
        build_manifest_entries(listing, failed).withColumn(
            "line", concat("line", lit("\n"))
        )
    )
    digests = digest_groups(lines, BAG_KEY, "name")
    expected = (
        exclude_bags(discovered, failed)
        .join(digests, BAG_KEY, "left")
        .select(
            *BAG_KEY,
            concat("bag", lit("/" + names.MANIFEST_NAME)).alias("name"),
            coalesce("digest", lit(EMPTY_FILE_MD5)).alias("expected_md5"),
        )
    )
    manifests = listing.where(col("name").endswith(names.MANIFEST_NAME))
    stored = deduplicate_objects(
        manifests,
        to_hex("md5_hash").alias("stored_md5"),
        col("updated").alias("written_at"),
    )
    verdict = """
        CASE WHEN written_at IS NULL THEN 'missing' WHEN stored_md5 IS NULL THEN 'unverifiable' ELSE 'stale' END
    """
    return (
        expected.join(stored, OBJECT_KEY, "left")
        .where("NOT expected_md5 <=> stored_md5")
        .select(
            *BAG_KEY,
            "expected_md5",
            "stored_md5",
            "written_at",
            expr(verdict).alias("verdict"),
        )
    )
