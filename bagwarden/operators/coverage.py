"""Audit coverage checks: missed audits, audit lag, and bags that are due for an audit."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    row_number,
    sha2,
    struct,
    unix_micros,
)

from bagwarden.functions import messages, names
from bagwarden.functions.checksums import checksum_status, to_hex
from bagwarden.functions.times import add_duration
from bagwarden.operators.as_of import join_next
from bagwarden.operators.bags import with_discovered_bag, with_strict_bag
from bagwarden.operators.holdings import get_latest_runs
from bagwarden.operators.listing import deduplicate_objects
from bagwarden.operators.routing import (
    filter_object_changes,
    filter_payload_changes,
    filter_strict_payload_changes,
)
from bagwarden.operators.runs import (
    get_distinct_runs,
    with_run_sequence,
    filter_records_with_run_key,
)
from bagwarden.operators.skew import lookup_join, with_row_number
from bagwarden.schemas import BAG_KEY, OBJECT_KEY, RUN_KEY

SCHEDULED_HOUR = 8


def find_changed_bags(
    events: DataFrame, records: DataFrame, run_log: DataFrame | None = None
) -> DataFrame:
    """Return bags whose payload changed after their latest run, or that changed and were never audited."""
    latest_changes = (
        filter_strict_payload_changes(events)
        .groupBy(*BAG_KEY)
        .agg(F.max("event_time").alias("changed_at"))
    )
    return (
        latest_changes.join(get_latest_runs(records, run_log), BAG_KEY, "left")
        .where("fixity_date IS NULL OR changed_at > fixity_date")
        .select(*BAG_KEY)
    )


def unrecorded_versions(archived: DataFrame, records: DataFrame) -> DataFrame:
    """Return payload versions with no audit record, and the number of runs that occurred while each was live."""
    version_cols = ["id", *OBJECT_KEY, "updated", "archived_at"]
    recorded = records.selectExpr(
        "bucket", "file_name AS name", "file_updated_date AS updated"
    ).distinct()
    unrecorded = (
        archived.where(col("name").contains(names.PAYLOAD_MARKER))
        .join(recorded, [*OBJECT_KEY, "updated"], "left_anti")
        .select(*version_cols)
    )

    # Count the runs in an interval as the runs remaining at its start minus the runs remaining at its end.
    latest_first_window = Window.partitionBy(*BAG_KEY).orderBy(desc("fixity_date"))
    runs = get_distinct_runs(records).withColumn(
        "to_come", row_number().over(latest_first_window)
    )
    interval_bounds = unrecorded.withColumn(
        "bag", explode(names.candidate_bags("name"))
    ).selectExpr(
        "*",
        "stack(2, updated, 1, greatest(updated, archived_at), -1) AS (moment, sign)",
    )
    return (
        join_next(interval_bounds, runs, BAG_KEY, "moment", "fixity_date")
        .groupBy(*version_cols)
        .agg(expr("sum(sign * coalesce(to_come, 0))").alias("runs_missed"))
    )


def missed_scheduled_audits(
    buckets: DataFrame,
    records: DataFrame,
    run_log: DataFrame,
    year: int,
    grace_period: timedelta,
) -> DataFrame:
    """Return the monthly audits in ``year`` that didn't run within ``grace_period``, for bags in scheduled buckets."""
    due_times = lit(
        [datetime(year, month, 1, SCHEDULED_HOUR, tzinfo=UTC) for month in range(1, 13)]
    )
    scheduled_buckets = buckets.where("audit_schedule IS NOT NULL")
    return (
        with_run_sequence(
            get_distinct_runs(records, run_log).join(
                scheduled_buckets, "bucket", "left_semi"
            )
        )
        .withColumn("due_at", explode(due_times))
        .where("fixity_date < due_at")
        .where(
            isnull("next_date")
            | (col("next_date") >= add_duration("due_at", grace_period))
        )
        .selectExpr(
            *BAG_KEY, "due_at", "fixity_date AS last_run", "next_date AS next_run"
        )
    )


def reconstruct_audits(
    missed_audits: DataFrame, listing: DataFrame, archived: DataFrame
) -> DataFrame:
    """Reconstruct the records of each bag in ``missed_audits`` as of ``due_at``, with each version's ``source_kind``.

    If several versions of an object existed at that time, use the latest upload. Ties are broken by preferring
    a live version, then the lowest id.
    """
    version_cols = ["id", "size", "updated", "crc32c", "md5_hash"]
    due_times = missed_audits.groupBy(*BAG_KEY).agg(
        collect_set("due_at").alias("due_times")
    )
    versions = listing.unionByName(archived, allowMissingColumns=True)
    live_due_times_sql = "explode(filter(due_times, due -> updated <= due AND coalesce(due < archived_at, true)))"
    version_sort_key = struct(
        -unix_micros("updated"),
        isnotnull("archived_at").alias("is_archived"),
        *version_cols,
    )
    return (
        lookup_join(
            versions.withColumn("bag", explode(names.candidate_bags("name"))),
            due_times,
            BAG_KEY,
        )
        .withColumn("fixity_date", expr(live_due_times_sql))
        .groupBy(*BAG_KEY, "name", "fixity_date")
        .agg(F.min(version_sort_key).alias("version"))
        .select(
            *BAG_KEY,
            col("name").alias("file_name"),
            col("version.size").alias("file_size"),
            col("version.updated").alias("file_updated_date"),
            to_hex("version.crc32c").alias("file_crc32c"),
            to_hex("version.md5_hash").alias("file_md5sum"),
            "fixity_date",
            expr("if(version.is_archived, 'archived', 'live')").alias("source_kind"),
        )
    )


def event_audit_lag(
    events: DataFrame, records: DataFrame, run_log: DataFrame
) -> DataFrame:
    """Return each payload change with the next run of its bag and the lag until that run."""
    changes = filter_payload_changes(events).drop("event_type").distinct()
    return (
        join_next(
            changes,
            get_distinct_runs(records, run_log),
            BAG_KEY,
            "event_time",
            "fixity_date",
        )
        .withColumnRenamed("fixity_date", "next_run")
        .withColumn("lag_micros", unix_micros("next_run") - unix_micros("event_time"))
    )


def find_missing_events(
    buckets: DataFrame,
    listing: DataFrame,
    archived: DataFrame,
    events: DataFrame,
    since: datetime,
) -> DataFrame:
    """Return uploads and removals at or after ``since`` whose expected event was never received.

    These changes never trigger an event-driven audit. Events are matched on object generation. If an event
    with no generation could be the missing one, the verdict is ``unconfirmed`` instead of ``lost``.
    """

    def to_events(objects: DataFrame, event_type: str, time_col: str) -> DataFrame:
        return objects.select(
            "id",
            *OBJECT_KEY,
            lit(event_type).alias("event_type"),
            col(time_col).alias("happened_at"),
        )

    expected = (
        to_events(listing, messages.UPLOAD_EVENT_TYPE, "updated")
        .union(to_events(archived, messages.UPLOAD_EVENT_TYPE, "updated"))
        .union(to_events(archived, messages.REMOVAL_EVENT_TYPE, "archived_at"))
        .where(col("happened_at") >= since)
        .join(buckets.where("change_triggers"), "bucket", "left_semi")
        .withColumn("generation", messages.parse_unsigned_int(names.last_segment("id")))
    )
    event_key = [*OBJECT_KEY, "event_type"]
    generation = messages.parse_unsigned_int(col("attributes")["generation"]).alias(
        "generation"
    )
    received = filter_object_changes(events).select(*event_key, generation).distinct()
    unconfirmed = received.where("generation IS NULL").selectExpr(
        *event_key, "'unconfirmed' AS verdict"
    )
    missing = lookup_join(expected, received, received.columns, "left_anti").distinct()
    return lookup_join(missing, unconfirmed, event_key, "left").selectExpr(
        "id", *event_key, "happened_at", "coalesce(verdict, 'lost') AS verdict"
    )


def find_blocked_bags(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Return bags that will fail every strict audit, with their file and byte totals and when they became blocked.

    ``blocked_since`` is the later of ``first_bad_upload`` and ``last_hashed_run``, because a run with both
    checksums in all its records shows that the bag could still be audited at that time.
    """
    is_hashed = expr(
        "bool_and(file_crc32c IS NOT NULL AND file_md5sum IS NOT NULL) AS is_hashed"
    )
    latest_audits = (
        filter_records_with_run_key(records)
        .groupBy(*RUN_KEY)
        .agg(is_hashed)
        .groupBy(*BAG_KEY)
        .agg(
            expr("max(fixity_date) AS last_run"),
            expr("max(if(is_hashed, fixity_date, NULL)) AS last_hashed_run"),
        )
    )
    has_invalid_checksum = checksum_status("crc32c", "md5_hash") != "ok"
    return (
        with_discovered_bag(
            deduplicate_objects(
                listing, "size", "updated", has_invalid_checksum.alias("is_bad")
            )
        )
        .groupBy(*BAG_KEY)
        .agg(
            count("*").alias("files"),
            F.sum("size").alias("bytes"),
            count_if("is_bad").alias("bad_files"),
            expr("min(updated) FILTER (WHERE is_bad)").alias("first_bad_upload"),
        )
        .where("bad_files > 0")
        .join(latest_audits, BAG_KEY, "left")
        .withColumn("blocked_since", greatest("first_bad_upload", "last_hashed_run"))
    )


def spot_check_sample(
    listing: DataFrame, seed: str, sampling_interval: int = 20
) -> DataFrame:
    """Return a deterministic sample of one in ``sampling_interval`` files from each bag, rounded up.

    Files are ranked by a hash of ``seed`` and the object key, so the sample doesn't depend on partitioning
    or on other bags. Use a different seed to draw a new sample.
    """
    files = with_strict_bag(
        deduplicate_objects(listing.where(~col("name").endswith("/")), "size")
    )
    hashed_files = files.withColumn(
        "ticket", sha2(concat_ws("/", lit(seed), *OBJECT_KEY), 256)
    )
    return (
        with_row_number(hashed_files, BAG_KEY, ["ticket", "name"], "draw_no")
        .where((col("draw_no") - 1) * sampling_interval < col("group_size"))
        .selectExpr(*BAG_KEY, "name", "size", "draw_no", "group_size AS bag_size")
    )
