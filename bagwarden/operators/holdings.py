"""Current and point-in-time snapshots of the archive's holdings, derived from its audit records."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lead, lit, when, zeroifnull

from bagwarden.functions.times import utc_month
from bagwarden.operators.operations import classify_operation
from bagwarden.operators.runs import (
    bag_run_window,
    filter_records_with_run_key,
    select_run_keys,
)
from bagwarden.operators.skew import lookup_join
from bagwarden.schemas import (
    BAG_KEY,
    FILE_KEY,
    LONG,
    RUN_KEY,
    STRING,
    TIMESTAMP,
    build_schema,
)

CURRENT_FILES_SCHEMA = build_schema(
    bucket=STRING,
    bag=STRING,
    file_name=STRING,
    file_size=LONG,
    file_updated_date=TIMESTAMP,
    fixity_date=TIMESTAMP,
    file_md5sum=STRING,
)

IS_HASHED_FILE = "file_name IS NOT NULL AND file_md5sum IS NOT NULL"


def get_latest_runs(records: DataFrame, run_log: DataFrame | None = None) -> DataFrame:
    """Return each bag with the ``fixity_date`` of its latest run."""
    return (
        select_run_keys(records, run_log)
        .groupBy(*BAG_KEY)
        .agg(F.max("fixity_date").alias("fixity_date"))
    )


def get_latest_records(
    records: DataFrame, run_log: DataFrame | None = None
) -> DataFrame:
    """Return all records from each bag's latest run, unchanged."""
    return lookup_join(
        records, get_latest_runs(records, run_log), RUN_KEY, "left_semi"
    ).select(*records.columns)


def current_manifest(records: DataFrame, run_log: DataFrame | None = None) -> DataFrame:
    """Return the files in each bag's latest run. Pass ``run_log`` to exclude stale files from emptied bags."""
    return (
        get_latest_records(records, run_log)
        .where(IS_HASHED_FILE)
        .select(*CURRENT_FILES_SCHEMA.names)
        .distinct()
    )


def get_current_checksums(records: DataFrame) -> DataFrame:
    """Return one row per current file, with its maximum MD5 and its run date."""
    return (
        get_latest_records(records)
        .where(IS_HASHED_FILE)
        .groupBy(*FILE_KEY)
        .agg(
            F.max("file_md5sum").alias("file_md5sum"),
            F.max("fixity_date").alias("fixity_date"),
        )
    )


def get_manifest_as_of(records: DataFrame, as_of: datetime) -> DataFrame:
    """Return the files in each bag's latest run at or before ``as_of``."""
    return current_manifest(records.where(col("fixity_date") <= as_of))


def get_changes_between(
    records: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the net additions, removals and replacements from the snapshot at ``start`` to the one at ``end``."""
    run_date = col("fixity_date")
    records = filter_records_with_run_key(records).where(run_date <= max(start, end))
    compared_runs = (
        records.groupBy(*BAG_KEY)
        .agg(
            F.max(when(run_date <= start, run_date)).alias("old"),
            F.max(when(run_date <= end, run_date)).alias("new"),
        )
        .where("NOT old <=> new")
        .selectExpr(
            *BAG_KEY, "stack(2, old, true, new, false) AS (fixity_date, is_old)"
        )
    )
    return (
        lookup_join(records.where(IS_HASHED_FILE), compared_runs, RUN_KEY)
        .groupBy(*FILE_KEY)
        .agg(
            expr("max(file_md5sum) FILTER (WHERE is_old)").alias("old_md5sum"),
            expr("max(file_md5sum) FILTER (WHERE NOT is_old)").alias("new_md5sum"),
        )
        .where("NOT old_md5sum <=> new_md5sum")
        .withColumn("operation", classify_operation())
    )


def monthly_holdings(records: DataFrame, year: int) -> DataFrame:
    """Return each bucket's month-end totals of audited bags, files and bytes for ``year``.

    A run's totals are carried forward from its own month up to, but excluding, the month of the bag's next run.
    """
    run_totals = (
        filter_records_with_run_key(records)
        .groupBy(
            *RUN_KEY, expr(f"if({IS_HASHED_FILE}, file_name, NULL)").alias("counted")
        )
        .agg(F.max("file_size").alias("size"))
        .groupBy(*RUN_KEY)
        .agg(
            count("counted").alias("files"),
            expr("sum(if(counted IS NULL, 0, size))").alias("bytes"),
        )
    )
    period_totals = (
        run_totals.withColumn("since", utc_month("fixity_date"))
        .withColumn("until", lead("since").over(bag_run_window()))
        .groupBy("bucket", "since", "until")
        .agg(
            count("*").alias("bags"),
            F.sum("files").alias("files"),
            F.sum("bytes").alias("bytes"),
        )
    )
    is_effective = expr(
        "since <= month_start AND (until IS NULL OR month_start < until)"
    )
    sum_exprs = [
        zeroifnull(F.sum(when(is_effective, col(name)))).alias(name)
        for name in ("bags", "files", "bytes")
    ]
    months = lit([date(year, month, 1) for month in range(1, 13)])
    return (
        period_totals.withColumn("month_start", explode(months))
        .groupBy("bucket", "month_start")
        .agg(*sum_exprs)
    )
