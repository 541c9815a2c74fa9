"""Queries for content replication, directory statistics and bag similarity."""

from pyspark.sql import DataFrame, SparkSession

from bagwarden.operators import copies, directories, kinship
from bagwarden.sources.tables import read_table, read_tables


def restore_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best available copy for restoring deleted or overwritten content."""
    return copies.restore_plan(
        *read_tables(
            spark, data_dir, "file_records", "bucket_objects", "archived_objects"
        )
    )


def duplicate_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate content and the space that deduplicating within each bucket would free."""
    return copies.duplicate_content(read_table(spark, data_dir, "bucket_objects"))


def single_copy_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each bag's content has no replica in another bucket."""
    return copies.single_copy_bags(read_table(spark, data_dir, "bucket_objects"))


def directory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live and archived storage usage under each directory."""
    return directories.directory_usage(
        *read_tables(spark, data_dir, "bucket_objects", "archived_objects")
    )


def directory_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one checksum per directory, covering all of its contents."""
    return directories.directory_digests(read_table(spark, data_dir, "bucket_objects"))


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that differ only in case or Unicode normalization form."""
    return directories.name_collisions(read_table(spark, data_dir, "bucket_objects"))


def bag_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bags that share content, directly or transitively."""
    return kinship.bag_families(read_table(spark, data_dir, "bucket_objects"))


def similar_bags(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of bags with near-duplicate content."""
    return kinship.find_similar_bags(
        read_table(spark, data_dir, "bucket_objects"), threshold
    )
