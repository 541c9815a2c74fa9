"""Find duplicate content, unreplicated content and restore sources for lost content.

A large fraction of all objects may share the same content, so copies are always aggregated, never joined pairwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    unix_micros,
)

from bagwarden.functions.checksums import to_hex
from bagwarden.operators.bags import with_strict_bag
from bagwarden.operators.listing import deduplicate_objects
from bagwarden.operators.operations import get_file_changes
from bagwarden.operators.skew import lookup_join, semi_join
from bagwarden.schemas import BAG_KEY, FILE_KEY, OBJECT_KEY
from bagwarden.session import materialize

CONTENT_KEY = ["md5_hex", "size"]


def duplicate_content(listing: DataFrame) -> DataFrame:
    """Return duplicated content and the ``spare_bytes`` that keeping one copy per bucket would free."""
    return (
        deduplicate_objects(
            listing.where("size > 0"),
            "size",
            "updated",
            to_hex("md5_hash").alias("md5_hex"),
        )
        .groupBy(*CONTENT_KEY)
        .agg(
            count("md5_hex").alias("copies"),
            count_distinct("bucket").alias("buckets"),
            F.min("updated").alias("first_updated"),
        )
        .where("copies > 1")
        .selectExpr(
            *CONTENT_KEY,
            "copies",
            "buckets",
            "size * (copies - buckets) AS spare_bytes",
            "first_updated",
        )
    )


def single_copy_bags(listing: DataFrame) -> DataFrame:
    """Count each bag's files and bytes with no replica in another bucket, and its files with no MD5 to match on."""
    objects = listing.where("size > 0").withColumn("md5_hex", to_hex("md5_hash"))
    replication_status = objects.groupBy(*CONTENT_KEY).agg(
        expr("min(bucket) = max(bucket)").alias("single")
    )
    files = with_strict_bag(deduplicate_objects(objects, *CONTENT_KEY))
    return (
        lookup_join(files, replication_status, CONTENT_KEY, "left")
        .groupBy(*BAG_KEY)
        .agg(
            count("*").alias("files"),
            count_if("single").alias("single_files"),
            expr("sum(if(single, size, 0))").alias("single_bytes"),
            count_if(isnull("md5_hex")).alias("unknown_files"),
        )
        .where("single_files + unknown_files > 0")
    )


def restore_plan(
    records: DataFrame, listing: DataFrame, archived: DataFrame
) -> DataFrame:
    """Select the best available restore source for each deleted or overwritten file version.

    Prefer a copy with the same bucket and name, then one in the same bucket, then one in any bucket. Within a scope,
    prefer live over archived, then newer over older. Candidates are reduced to one per scope before the join.
    """
    lost_versions = materialize(
        get_file_changes(records)
        .where("old_md5sum IS NOT NULL")
        .groupBy(*FILE_KEY, "old_md5sum")
        .agg(F.max("fixity_date").alias("lost_at"))
    )
    copies = semi_join(
        _to_restore_candidates(listing, "live", rank=0).union(
            _to_restore_candidates(archived, "archived", rank=1)
        ),
        lost_versions.select("old_md5sum").distinct(),
    )
    join_key = ["old_md5sum", "distance", "scope_bucket", "scope_name"]
    best_copies = (
        copies.select("old_md5sum", "copy", _explode_match_scopes("name"))
        .groupBy(*join_key)
        .agg(F.min("copy").alias("copy"))
    )
    return (
        lookup_join(
            lost_versions.select("*", _explode_match_scopes("file_name")),
            best_copies,
            join_key,
            "left",
        )
        .groupBy(*lost_versions.columns)
        .agg(
            expr("min_by(copy, distance) FILTER (WHERE copy IS NOT NULL)").alias("copy")
        )
        .selectExpr(
            *lost_versions.columns,
            "coalesce(copy.kind, 'none') AS source_kind",
            "copy.id AS source_id",
        )
    )


def _to_restore_candidates(
    objects: DataFrame, source_kind: str, rank: int
) -> DataFrame:
    """Select each object's key and MD5, with a ``copy`` struct that sorts preferred candidates first."""
    copy = struct(
        lit(rank), -unix_micros("updated"), "id", lit(source_kind).alias("kind")
    )
    return objects.select(
        *OBJECT_KEY, to_hex("md5_hash").alias("old_md5sum"), copy.alias("copy")
    )


def _explode_match_scopes(name: str) -> Column:
    return expr(
        f"stack(3, 0, bucket, {name}, 1, bucket, '', 2, '', '') AS (distance, scope_bucket, scope_name)"
    )
