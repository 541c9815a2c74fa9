"""Integrity checks that use the audit history to detect corruption in the archive or in the records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    expr,
    inline,
    lag,
    size,
    struct,
    when,
    xxhash64,
)

from bagwarden.operators.runs import get_distinct_runs, with_run_sequence, timelines
from bagwarden.operators.skew import broadcast_if_small, lookup_join, semi_join
from bagwarden.schemas import BAG_KEY, FILE_KEY, RUN_KEY
from bagwarden.session import materialize

RECORD_VALUE_COLUMNS = ["file_size", "file_updated_date", "file_crc32c", "file_md5sum"]


def silent_corruption(records: DataFrame) -> DataFrame:
    """Return files whose MD5 changed between two audits although their modification time did not.

    Runs that recorded multiple MD5s for a file are inconclusive and are skipped for that file.
    """
    version_key = [*FILE_KEY, "file_updated_date"]
    version_window = Window.partitionBy(*version_key).orderBy("fixity_date")
    return (
        records.dropna(subset=[*version_key, "fixity_date", "file_md5sum"])
        .groupBy(*version_key)
        .agg(collect_set(struct("fixity_date", "file_md5sum")).alias("sightings"))
        .where("array_min(sightings.file_md5sum) != array_max(sightings.file_md5sum)")
        .select(*version_key, inline("sightings"))
        .groupBy(*version_key, "fixity_date")
        .agg(F.max("file_md5sum").alias("new_md5sum"), count("*").alias("variants"))
        .where("variants = 1")
        .select(
            *version_key,
            "fixity_date",
            lag("fixity_date").over(version_window).alias("previous_date"),
            lag("new_md5sum").over(version_window).alias("old_md5sum"),
            "new_md5sum",
        )
        .where("old_md5sum != new_md5sum")
    )


def incomplete_runs(records: DataFrame) -> DataFrame:
    """Return runs that are missing records for files that appear unchanged in the previous and next runs."""
    file_window = Window.partitionBy(*FILE_KEY).orderBy("run_no")
    run_numbers = array_distinct("sightings.run_no")
    has_gap = array_max(run_numbers) - array_min(run_numbers) >= size(run_numbers)
    version = expr(
        "if(file_md5sum IS NULL OR file_updated_date IS NULL, NULL, (file_md5sum, file_updated_date))"
    )
    absent_from_next_run = count("*").over(file_window.rangeBetween(1, 1)) == 0
    reappears_unchanged = array_contains(
        collect_list(version).over(file_window.rangeBetween(2, 2)), version
    )
    incomplete_runs = materialize(
        timelines(
            records,
            with_run_sequence(get_distinct_runs(records)),
            "file_md5sum",
            "file_updated_date",
        )
        .where(has_gap)
        .select(*FILE_KEY, inline("sightings"))
        .withColumn("skipped_next", absent_from_next_run & reappears_unchanged)
        .where("skipped_next")
        .groupBy(*BAG_KEY, col("next_date").alias("fixity_date"))
        .agg(
            count_distinct("file_name").alias("skipped_files"),
            F.min("file_name").alias("first_skipped"),
        )
    )
    return (
        lookup_join(records, broadcast_if_small(incomplete_runs), RUN_KEY)
        .groupBy(*incomplete_runs.columns)
        .agg(count_distinct("file_name").alias("recorded_files"))
    )


def record_conflicts(records: DataFrame) -> DataFrame:
    """Return files recorded more than once in a run. ``differing`` lists the columns with conflicting values.

    The first pass shuffles only a hash of each record's key. The few records with duplicate hashes are then
    compared in full.
    """
    record_key = [*FILE_KEY, "fixity_date"]
    keyed_records = records.dropna(subset=record_key).withColumn(
        "key_hash", xxhash64(*record_key)
    )
    duplicate_hashes = (
        keyed_records.groupBy("key_hash").count().where("count > 1").select("key_hash")
    )
    conflicting_cols = [
        when(
            (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1), name
        )
        for name in RECORD_VALUE_COLUMNS
    ]
    return (
        semi_join(keyed_records, materialize(duplicate_hashes))
        .groupBy(*record_key, *RECORD_VALUE_COLUMNS)
        .count()
        .groupBy(*record_key)
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("variants"),
            concat_ws(",", *conflicting_cols).alias("differing"),
        )
        .where("records > 1")
    )


def checksum_disagreements(records: DataFrame) -> DataFrame:
    """Return MD5s that were recorded with more than one size or more than one CRC.

    The first pass finds them without reading file names. Distinct counts are then computed for those MD5s only.
    """
    has_conflict = expr(
        "min(file_size) != max(file_size) OR min(file_crc32c) != max(file_crc32c)"
    )
    conflicting_md5s = (
        records.where("file_md5sum IS NOT NULL")
        .groupBy("file_md5sum")
        .agg(has_conflict.alias("disagrees"))
        .where("disagrees")
        .select("file_md5sum")
    )
    return (
        semi_join(records, materialize(conflicting_md5s))
        .groupBy("file_md5sum")
        .agg(
            count_distinct("file_size").alias("sizes"),
            count_distinct("file_crc32c").alias("crcs"),
            F.min("file_size").alias("min_size"),
            F.max("file_size").alias("max_size"),
            count_distinct("bucket", "file_name").alias("files"),
        )
    )
