"""The two classic views of the audit history, keyed on file name alone.

They match states on file name and run number, regardless of bucket or bag. This is correct for a single bucket
without nested bags. Otherwise they conflate files with the same name, which :func:`find_shared_file_names`
lists. See the ``operations`` and ``holdings`` modules for the per-bag variants.

The views are written in Spark SQL so that DataFrames and the catalog share one definition. ``{records}`` is
the placeholder for the audit history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from bagwarden.operators.operations import (
    MD5S_SQL,
    OLD_MD5S_SQL,
    OPERATION_SQL,
    RUN_STARTS_SQL,
    SEEN_NEXT_SQL,
)
from bagwarden.operators.skew import lookup_join
from bagwarden.schemas import BAG_KEY, FILE_KEY, RUN_KEY

_BAG_RECORDS_CTE = (
    "owned AS (SELECT * FROM {records} WHERE bucket IS NOT NULL AND bag IS NOT NULL)"
)

# A record with a null fixity_date adds no file state, but its bag still counts among the name's "holders". A file
# name includes its bag's path, so it appears in at most a few bags per bucket, regardless of archive size.
_JOIN_BY_NAME_SQL = """
    FROM owned o JOIN runs r ON o.bucket = r.bucket AND o.bag = r.bag AND o.fixity_date <=> r.fixity_date
    WHERE file_name IS NOT NULL GROUP BY file_name"""

# State transitions are computed once per file name, then joined to each bag that has that name and run number.
# A run with a null fixity_date is numbered first in its bag.
FILE_OPERATIONS_VIEW = f"""
    WITH {_BAG_RECORDS_CTE},
    runs AS (
        SELECT bucket, bag, fixity_date,
               count(*) OVER (PARTITION BY bucket, bag ORDER BY fixity_date NULLS FIRST) AS run_no
        FROM owned GROUP BY bucket, bag, fixity_date),
    timelines AS (
        SELECT file_name, collect_set(struct(o.bucket, o.bag)) AS holders,
               sort_array(collect_set(if(o.fixity_date IS NULL, NULL, struct(run_no, file_md5sum)))) AS sightings
        {_JOIN_BY_NAME_SQL}),
    visits AS (
        SELECT file_name, holders, get(sightings, start).run_no AS run_no, {MD5S_SQL} AS md5s,
               {OLD_MD5S_SQL} AS olds, {SEEN_NEXT_SQL} AS seen_next
        FROM (SELECT *, {RUN_STARTS_SQL} AS starts FROM timelines)
        LATERAL VIEW posexplode(starts) AS n, start),
    steps AS (
        SELECT file_name, step.*, holder.* FROM visits
        LATERAL VIEW inline(array(
            struct(run_no, olds, md5s AS news),
            struct(if(seen_next, NULL, run_no + 1) AS run_no, md5s AS olds, NULL AS news))) step
        LATERAL VIEW inline(holders) holder)
    SELECT bucket, bag, file_name, fixity_date, old_md5sum, new_md5sum, {OPERATION_SQL} AS operation
    FROM steps JOIN runs USING (bucket, bag, run_no)
    LATERAL VIEW OUTER explode(olds) AS old_md5sum
    LATERAL VIEW OUTER explode(news) AS new_md5sum
    WHERE coalesce(old_md5sum, new_md5sum) IS NOT NULL
"""

# Among the bags containing a file name, keep those with the most runs and return the name's states at that run
# number. None of these bags has a higher run number, so only states from a bag's latest run can match.
CURRENT_MANIFEST_VIEW = f"""
    WITH {_BAG_RECORDS_CTE},
    runs AS (
        SELECT bucket, bag, fixity_date, count(*) OVER (PARTITION BY bucket, bag) AS n_runs,
               max(fixity_date) OVER (PARTITION BY bucket, bag) AS last_date
        FROM owned GROUP BY bucket, bag, fixity_date),
    claims AS (
        SELECT file_name, max(n_runs) AS most_runs, collect_set(struct(n_runs, o.bucket, o.bag, last_date)) AS holders,
               collect_set(if(o.fixity_date = last_date AND file_md5sum IS NOT NULL,
                              struct(n_runs, file_size, file_updated_date, file_md5sum), NULL)) AS states
        {_JOIN_BY_NAME_SQL})
    SELECT bucket, bag, file_name, file_size, file_updated_date, last_date AS fixity_date, file_md5sum
    FROM claims LATERAL VIEW inline(holders) holder LATERAL VIEW inline(states) state
    WHERE holder.n_runs = most_runs AND state.n_runs = most_runs
"""


def file_operations_by_name(records: DataFrame) -> DataFrame:
    """Return the operation on each file in each run of its bag, using states from all bags with that file name."""
    return records.sparkSession.sql(FILE_OPERATIONS_VIEW, records=records)


def current_manifest_by_name(records: DataFrame) -> DataFrame:
    """Return the archive's current files. A shared file name appears only for the bags with the most runs."""
    return records.sparkSession.sql(CURRENT_MANIFEST_VIEW, records=records)


def find_shared_file_names(records: DataFrame) -> DataFrame:
    """Return files whose name appears in multiple bags. ``outranked`` flags those the manifest view excludes."""
    bag_records = records.where("bucket IS NOT NULL AND bag IS NOT NULL")
    run_counts = (
        bag_records.select(*RUN_KEY)
        .distinct()
        .groupBy(*BAG_KEY)
        .agg(count("*").alias("runs"))
    )
    files = lookup_join(
        bag_records.where("file_name IS NOT NULL").select(*FILE_KEY).distinct(),
        run_counts,
        BAG_KEY,
    )
    name_window = Window.partitionBy("file_name")
    shared_names = (
        files.groupBy("file_name", "bucket")
        .agg(count("*").alias("in_bucket"), F.max("runs").alias("most_runs"))
        .withColumns(
            {
                "holders": F.sum("in_bucket").over(name_window),
                "most_runs": F.max("most_runs").over(name_window),
            }
        )
        .where("holders > 1")
    )
    return lookup_join(files, shared_names, ["file_name", "bucket"]).selectExpr(
        *FILE_KEY,
        "holders",
        "runs",
        "runs < most_runs AS outranked",
        "in_bucket > 1 AS same_bucket",
    )
