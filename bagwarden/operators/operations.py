"""Per-file change detection between consecutive runs of a bag. Each bucket and bag is compared independently."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, try_divide

from bagwarden.operators.runs import get_distinct_runs, with_run_sequence, timelines
from bagwarden.schemas import FILE_KEY, RUN_KEY, STRING, TIMESTAMP, build_schema

# Values of the operation column.
UNCHANGED = ""
CREATED = "FILE_CREATED"
DELETED = "FILE_DELETED"
NEW_VERSION = "NEW_VERSION_UPLOADED"

OPERATION_SQL = f"""
    CASE WHEN old_md5sum IS NULL THEN '{CREATED}'
         WHEN new_md5sum IS NULL THEN '{DELETED}'
         WHEN old_md5sum != new_md5sum THEN '{NEW_VERSION}'
         ELSE '{UNCHANGED}' END"""

# Conflicting records give a file multiple observations in one run. This returns the timeline index at which
# each run starts, followed by the timeline's length.
RUN_STARTS_SQL = """
    filter(sequence(0, size(sightings)), i -> NOT get(sightings, i).run_no <=> get(sightings, i - 1).run_no)"""

# For the nth run in the timeline, which begins at index "start": its MD5s, the MD5s from the bag's previous run,
# and whether the bag's next run contains the file.
MD5S_SQL = "slice(sightings, start + 1, get(starts, n + 1) - start).file_md5sum"
OLD_MD5S_SQL = """
    if(get(sightings, start - 1).run_no = get(sightings, start).run_no - 1,
       slice(sightings, get(starts, n - 1) + 1, start - get(starts, n - 1)).file_md5sum, NULL)"""
SEEN_NEXT_SQL = (
    "get(sightings, get(starts, n + 1)).run_no <=> get(sightings, start).run_no + 1"
)

OPERATIONS_SCHEMA = build_schema(
    bucket=STRING,
    bag=STRING,
    file_name=STRING,
    fixity_date=TIMESTAMP,
    old_md5sum=STRING,
    new_md5sum=STRING,
    operation=STRING,
)


def classify_operation() -> Column:
    """Classify the change from ``old_md5sum`` to ``new_md5sum``. At least one of them must be non-null."""
    return expr(OPERATION_SQL)


def compute_run_operations(
    records: DataFrame,
    runs: DataFrame,
    own_date: str = "fixity_date",
    gather: Callable[..., DataFrame] = timelines,
) -> DataFrame:
    """Derive file operations from the records of the given sequenced runs. ``gather`` builds the file timelines.

    A file's MD5s in each run are paired with those in the previous run and dated by the run column named by
    ``own_date``. If the file is missing from the next run, a deletion dated ``next_date`` is also emitted.
    Operations with a null date are dropped.
    """
    transitions = expr(f"""inline(array(
        struct(run.{own_date} AS fixity_date, {OLD_MD5S_SQL} AS olds, md5s AS news),
        struct(if({SEEN_NEXT_SQL}, NULL, run.next_date) AS fixity_date, md5s AS olds, NULL AS news)))
    """)
    return (
        gather(records, runs, "file_md5sum")
        .selectExpr("*", f"{RUN_STARTS_SQL} AS starts")
        .selectExpr("*", "posexplode(starts) AS (n, start)")
        .selectExpr("*", "get(sightings, start) AS run", f"{MD5S_SQL} AS md5s")
        .select(*FILE_KEY, transitions)
        .where("fixity_date IS NOT NULL")
        .selectExpr("*", "explode_outer(olds) AS old_md5sum")
        .selectExpr(
            *FILE_KEY, "fixity_date", "old_md5sum", "explode_outer(news) AS new_md5sum"
        )
        .where("old_md5sum IS NOT NULL OR new_md5sum IS NOT NULL")
        .withColumn("operation", classify_operation())
    )


def file_operations(records: DataFrame, run_log: DataFrame | None = None) -> DataFrame:
    """Return the operation for each file in each run, including unchanged files.

    A run over an empty bag writes no records, so detecting the deletion of a bag's last files requires
    ``run_log``. Conflicting records for the same file and run produce the cross product of old and new MD5s.
    """
    return compute_run_operations(
        records, with_run_sequence(get_distinct_runs(records, run_log))
    )


def get_file_changes(records: DataFrame, run_log: DataFrame | None = None) -> DataFrame:
    """Return the archive's change log: creations, deletions and new versions only."""
    return file_operations(records, run_log).where(col("operation") != UNCHANGED)


def operation_counts(records: DataFrame, run_log: DataFrame | None = None) -> DataFrame:
    """Count the created, deleted, replaced and unchanged files in each run."""
    labels = {
        "created": CREATED,
        "deleted": DELETED,
        "new_versions": NEW_VERSION,
        "unchanged": UNCHANGED,
    }
    changed_count = expr("created + deleted + new_versions")
    return (
        file_operations(records, run_log)
        .unionByName(get_distinct_runs(records, run_log), allowMissingColumns=True)
        .groupBy(*RUN_KEY)
        .agg(
            *(
                count_if(col("operation") == label).alias(name)
                for name, label in labels.items()
            )
        )
        .withColumn(
            "change_share", try_divide(changed_count, changed_count + col("unchanged"))
        )
    )
