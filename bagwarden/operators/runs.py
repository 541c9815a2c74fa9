"""Sequence each bag's runs and build per-file timelines across them.

The history is a log of snapshots: a file is absent from a run when that run has no record of it. Knowing
each run's successor is enough to detect absences, so files and runs are never cross joined.

Windows partitioned by bag cover only its distinct runs, never its files. A large bag's records are partitioned by
file, so a bag that holds much of the archive is distributed across all tasks.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    first,
    lag,
    lead,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from bagwarden.functions.times import floor_time
from bagwarden.operators.pruning import prefilter
from bagwarden.operators.skew import broadcast_if_small, lookup_join
from bagwarden.schemas import BAG_KEY, FILE_KEY, RUN_KEY
from bagwarden.session import materialize

LARGE_BAG_RECORDS = 100_000


def bag_run_window() -> WindowSpec:
    """Return a window partitioned by bag and ordered by date. Use only on tables with one row per run."""
    return Window.partitionBy(*BAG_KEY).orderBy("fixity_date")


def filter_records_with_run_key(records: DataFrame) -> DataFrame:
    """Filter to records with a complete run key: non-null bucket, bag and date."""
    return records.where(
        "bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL"
    )


def select_run_keys(records: DataFrame, run_log: DataFrame | None = None) -> DataFrame:
    """Select the run key of every record and log entry, keeping duplicates. Runs with no files appear only in the log."""
    runs = records.select(*RUN_KEY)
    return filter_records_with_run_key(
        runs if run_log is None else runs.unionByName(run_log.select(*RUN_KEY))
    )


def get_distinct_runs(
    records: DataFrame, run_log: DataFrame | None = None
) -> DataFrame:
    """Return one row per run in the history and, if given, the run log."""
    return select_run_keys(records, run_log).distinct()


def with_run_sequence(runs: DataFrame) -> DataFrame:
    """Add each run's ``run_no`` within its bag, and the ``next_date`` on which the bag was audited."""
    window = bag_run_window()
    return runs.withColumns(
        {
            "run_no": row_number().over(window),
            "next_date": lead("fixity_date").over(window),
        }
    )


def run_versions(records: DataFrame) -> DataFrame:
    """Number each bag's runs by date and count their records and files.

    Null keys are treated as values, so the null bag can accumulate dates from all bags. To avoid skew, runs are
    numbered within each day, and the per-bag window processes only one row per day.
    """
    day_key = struct(
        *BAG_KEY, floor_time("fixity_date", timedelta(days=1)).alias("start")
    )
    runs = materialize(
        records.groupBy(*RUN_KEY).agg(
            count("*").alias("records"), count_distinct("file_name").alias("files")
        )
    ).withColumn("day", day_key)
    bag_window = Window.partitionBy("day.bucket", "day.bag").orderBy("day.start")
    day_offsets = (
        runs.groupBy("day")
        .agg(count("*").alias("runs"), F.max("fixity_date").alias("last"))
        .select(
            "day",
            (F.sum("runs").over(bag_window) - col("runs")).alias("runs_before"),
            lag("last").over(bag_window).alias("last_before"),
        )
    )
    day_window = Window.partitionBy("day").orderBy("fixity_date")
    return runs.join(day_offsets, "day").select(
        *RUN_KEY,
        (col("runs_before") + row_number().over(day_window)).alias("version"),
        coalesce(lag("fixity_date").over(day_window), "last_before").alias(
            "previous_date"
        ),
        "records",
        "files",
    )


def compute_run_totals(records: DataFrame, appended_records: DataFrame) -> DataFrame:
    """Compute each run's record count, total bytes and number of rows in ``appended_records``."""
    return (
        records.selectExpr(*RUN_KEY, "file_size", "false AS is_new")
        .union(appended_records.selectExpr(*RUN_KEY, "0L", "true"))
        .groupBy(*RUN_KEY)
        .agg(
            expr("count_if(NOT is_new)").alias("records"),
            expr("count_if(is_new)").alias("appended"),
            expr("coalesce(sum(file_size), 0)").alias("bytes"),
        )
    )


def timelines(records: DataFrame, runs: DataFrame, *columns: str) -> DataFrame:
    """Build each file's ``sightings`` array: the distinct values of ``columns`` in each of the sequenced ``runs``.

    Collecting into a set deduplicates records before the shuffle, however many duplicates there are. The set has
    one entry per run of the bag, plus any conflicting records, so it doesn't grow with the archive.
    """
    file_records = records.where("file_name IS NOT NULL").select(
        *FILE_KEY, "fixity_date", *columns
    )
    return (
        lookup_join(file_records, runs, RUN_KEY)
        .groupBy(*FILE_KEY)
        .agg(_collect_observations(runs, *columns))
    )


def timelines_by_bag(records: DataFrame, runs: DataFrame, *columns: str) -> DataFrame:
    """Build :func:`timelines` with a single shuffle of the records. Both inputs must be cheap to read repeatedly.

    When the runs are too large to broadcast, a join shuffles the records by run and then again by file, which also
    hurts compression by separating identical names and checksums. Here records and runs are co-partitioned by bag, so
    one task does both steps. Only the few large bags are joined with their runs and partitioned by file.
    """
    file_records = (
        filter_records_with_run_key(records)
        .where("file_name IS NOT NULL")
        .select(*FILE_KEY, "fixity_date", *columns)
    )
    large_bags = materialize(
        file_records.groupBy(*BAG_KEY)
        .count()
        .where(col("count") > LARGE_BAG_RECORDS)
        .drop("count")
    )
    run_attributes = struct(*(name for name in runs.columns if name not in RUN_KEY))
    records_and_runs = file_records.unionByName(
        runs.select(*RUN_KEY, run_attributes.alias("_run")), allowMissingColumns=True
    )
    # Sorting on a leading numeric hash is much faster than comparing names with a common prefix.
    small_bag_timelines = (
        records_and_runs.join(broadcast(large_bags), BAG_KEY, "left_anti")
        .withColumn("_bag_hash", xxhash64(*BAG_KEY))
        .repartition("_bag_hash")
        .withColumn(
            "_run",
            first("_run", ignorenulls=True).over(
                Window.partitionBy("_bag_hash", *RUN_KEY)
            ),
        )
        .where("file_name IS NOT NULL AND _run IS NOT NULL")
        .select("*", "_run.*")
        .groupBy("_bag_hash", *FILE_KEY)
        .agg(_collect_observations(runs, *columns))
        .drop("_bag_hash")
    )
    if large_bags.isEmpty():
        return small_bag_timelines
    pruned_records = prefilter(file_records, large_bags, *BAG_KEY)
    large_bag_records, large_bag_runs = (
        df.join(broadcast(large_bags), BAG_KEY, "left_semi")
        for df in (pruned_records, runs)
    )
    return small_bag_timelines.unionByName(
        timelines(large_bag_records, broadcast_if_small(large_bag_runs), *columns)
    )


def _collect_observations(runs: DataFrame, *columns: str) -> Column:
    observation = struct(
        "fixity_date", *(name for name in runs.columns if name not in RUN_KEY), *columns
    )
    return sort_array(collect_set(observation)).alias("sightings")


def build_file_states(
    records: DataFrame, run_log: DataFrame | None = None, *columns: str
) -> DataFrame:
    """Build each file's ordered ``states``, one per run that recorded an MD5. Conflicts resolve to the greatest MD5.

    A state holds the run's ``run_no``, ``fixity_date`` and ``next_date``, plus ``file_md5sum`` and ``columns``.
    """
    runs = with_run_sequence(get_distinct_runs(records, run_log))
    return timelines(
        records.where("file_md5sum IS NOT NULL"), runs, "file_md5sum", *columns
    ).selectExpr(
        *FILE_KEY,
        "filter(sightings, (s, i) -> NOT s.run_no <=> get(sightings, i + 1).run_no) AS states",
    )


def explode_file_states(states: DataFrame) -> DataFrame:
    """Explode :func:`build_file_states` output into one row per state, with the next state (or null) in ``later``.

    ``arrived`` and ``gone`` are true when the bag's previous or next run, respectively, exists and lacks the file.
    """
    return states.selectExpr("*", "posexplode(states) AS (i, state)").selectExpr(
        *FILE_KEY,
        "state.*",
        "get(states, i + 1) AS later",
        "coalesce(get(states, i - 1).run_no, 0) < state.run_no - 1 AS arrived",
        "NOT get(states, i + 1).fixity_date <=> state.next_date AS gone",
    )
