"""Detect runs whose file changes are anomalous relative to the bag's baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, inline, lag, last, lead, struct

from bagwarden.operators.runs import get_distinct_runs, with_run_sequence, timelines
from bagwarden.operators.skew import lookup_join
from bagwarden.schemas import BAG_KEY, FILE_KEY, RUN_KEY
from bagwarden.session import materialize

# Weight of the bucket-level prior as a pseudo-count of files, so bags with little history still have a baseline.
PRIOR_FILES = 50


def compute_run_impact(
    records: DataFrame, run_log: DataFrame | None = None
) -> DataFrame:
    """Count each run's changes to the files known to be in the bag before that run (``files_before``).

    A file is ``overwritten`` if its MD5 changed with a new upload, and ``tampered`` if it changed without one.
    It is not counted as ``deleted`` if the same upload reappears later: the intervening runs are treated as missing
    records, and the MD5 is compared when it reappears. Conflicting records within a run establish that the file
    existed, but leave its content unknown.
    """
    runs = with_run_sequence(get_distinct_runs(records, run_log))
    file_window = Window.partitionBy(*FILE_KEY).orderBy("run_no")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    file_states = (
        timelines(
            records.where("file_md5sum IS NOT NULL"),
            runs,
            "file_md5sum",
            "file_updated_date",
        )
        .select(*FILE_KEY, inline("sightings"))
        .groupBy(*FILE_KEY, "run_no", "fixity_date", "next_date")
        .agg(
            expr(
                "if(min(file_md5sum) = max(file_md5sum), max(file_md5sum), NULL) AS md5"
            ),
            F.max("file_updated_date").alias("updated"),
        )
        .withColumns(
            {
                "known": last(
                    expr("if(md5 IS NULL, NULL, struct(md5, updated))"),
                    ignorenulls=True,
                ).over(preceding),
                "stayed": lag("run_no").over(file_window) == col("run_no") - 1,
                "later": lead(struct("run_no", "updated")).over(file_window),
            }
        )
    )
    # Emit two outcomes per file state: one for its own run and one for the bag's next run.
    outcomes_expr = """
        stack(2,
            fixity_date,
            NOT stayed AND updated <= known.updated,
            CASE WHEN md5 != known.md5 AND updated <= known.updated THEN 'tampered'
                 WHEN md5 != known.md5 AND stayed THEN 'overwritten' END,
            next_date,
            true,
            if(later.run_no = run_no + 1 OR later.updated = updated, NULL, 'deleted')
        ) AS (fixity_date, was_held, fate)
    """
    counts = [
        count_if(col("fate") == name).alias(name)
        for name in ("deleted", "overwritten", "tampered")
    ]
    return (
        file_states.selectExpr(*BAG_KEY, outcomes_expr)
        .where("fixity_date IS NOT NULL AND (was_held OR fate IS NOT NULL)")
        .groupBy(*RUN_KEY)
        .agg(count_if("was_held").alias("files_before"), *counts)
    )


def detect_anomalous_runs(
    records: DataFrame,
    run_log: DataFrame | None = None,
    min_surprise: float = 6.0,
    min_share: float = 0.3,
    min_files: int = 3,
) -> DataFrame:
    """Flag runs with suspected ``mass_deletion``, ``mass_overwrite`` or ``tampering``, one row per ``finding``.

    ``usual_share`` is the baseline fraction of affected files, estimated from the bag's other runs with the bucket's
    rate as a prior. ``surprise`` is the binomial log-likelihood ratio of the observed fraction against the baseline;
    the probability of reaching s by chance is at most exp(-s). Mass findings must meet all three thresholds.
    Tampering is always anomalous, so a single file is enough and ``surprise`` is only used for ranking.
    """
    findings = materialize(compute_run_impact(records, run_log)).selectExpr(
        *RUN_KEY,
        "files_before",
        "stack(3, 'mass_deletion', deleted, 'mass_overwrite', overwritten, 'tampering', tampered)"
        " AS (finding, files_affected)",
    )
    bucket_rates = findings.groupBy("bucket", "finding").agg(
        expr("(sum(files_affected) + 0.5D) / (sum(files_before) + 1)").alias(
            "bucket_share"
        )
    )
    bag_window = Window.partitionBy(*BAG_KEY, "finding")
    with_other_run_totals = findings.withColumns(
        {
            "others_affected": F.sum("files_affected").over(bag_window)
            - col("files_affected"),
            "others_before": F.sum("files_before").over(bag_window)
            - col("files_before"),
        }
    )
    baseline_rate = expr(
        f"(others_affected + {PRIOR_FILES} * bucket_share) / (others_before + {PRIOR_FILES})"
    )
    log_likelihood_ratio = expr("""
        CASE WHEN share <= usual_share THEN 0
             WHEN share = 1 THEN -files_before * ln(usual_share)
             ELSE files_affected * ln(share / usual_share)
                  + (files_before - files_affected) * ln((1 - share) / (1 - usual_share)) END
    """)
    is_mass_change = (
        (col("surprise") >= min_surprise)
        & (col("share") >= min_share)
        & (col("files_affected") >= min_files)
    )
    return (
        lookup_join(
            with_other_run_totals.where("files_affected > 0"),
            bucket_rates,
            ["bucket", "finding"],
        )
        .withColumns(
            {
                "share": expr("files_affected / files_before"),
                "usual_share": baseline_rate,
            }
        )
        .withColumn("surprise", F.round(log_likelihood_ratio, 4))
        .where(is_mass_change | (col("finding") == "tampering"))
        .select(
            *RUN_KEY,
            "finding",
            "files_before",
            "files_affected",
            "share",
            "usual_share",
            "surprise",
        )
    )
