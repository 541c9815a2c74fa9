"""Streaming alerts for overwrites of audited files and for unaudited changes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

from bagwarden.functions import messages
from bagwarden.functions.checksums import to_hex
from bagwarden.functions.times import add_duration, floor_time
from bagwarden.operators.as_of import join_previous
from bagwarden.operators.pruning import prefilter
from bagwarden.operators.routing import filter_object_changes, filter_payload_changes
from bagwarden.operators.skew import lookup_join, semi_join
from bagwarden.schemas import (
    BAG_KEY,
    LONG,
    OBJECT_KEY,
    RUN_KEY,
    RUN_LOG_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from bagwarden.session import materialize
from bagwarden.sources.stored import AppendTable, KeyedTable
from bagwarden.streaming.job import StreamJob

BASELINES_SCHEMA = build_schema(
    bucket=STRING, name=STRING, recorded_at=TIMESTAMP, recorded_md5=STRING
)
OVERWRITE_ALERTS_SCHEMA = build_schema(
    event_id=LONG,
    bucket=STRING,
    name=STRING,
    event_time=TIMESTAMP,
    uploaded_md5=STRING,
    recorded_md5=STRING,
    recorded_at=TIMESTAMP,
)
UNAUDITED_CHANGES_SCHEMA = build_schema(
    event_id=LONG, bucket=STRING, bag=STRING, event_time=TIMESTAMP, deadline=TIMESTAMP
)


class Baselines(StreamJob):
    """Stores recorded MD5s sorted by object name, so lookups avoid a full scan of the history.

    Records are deduplicated per input partition (``_part``), so all copies of a record aren't shuffled to one task.
    """

    name = "baselines"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = build_schema(BASELINES_SCHEMA, _part=LONG)
        self.table = AppendTable(
            spark, f"{folder}/baselines", schema, sort_by=schema.names
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return (
            records.select("bucket", "file_name", "fixity_date", "file_md5sum")
            .toDF(*BASELINES_SCHEMA.names)
            .dropna()
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        # Deduplicate in the table's sort order, so deduplication and the write share one shuffle and one sort.
        sort_cols = self.table.sort_by
        partitioned = batch_df.withColumn(
            "_part", spark_partition_id().cast("long")
        ).repartitionByRange(*sort_cols)
        numbered = partitioned.withColumn(
            "copy_no", row_number().over(Window.partitionBy(*sort_cols).orderBy(lit(0)))
        )
        self.table.append(numbered.where("copy_no = 1"), batch_name)

    def result(self) -> DataFrame:
        return self.table.read().drop("_part")


class OverwriteAlerts(StreamJob):
    """Emits an alert for each upload whose MD5 differs from the one recorded by the object's latest prior audit."""

    name = "overwrite-alerts"

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame) -> None:
        """``history`` is a stream of audit records. New records are ingested before each micro-batch."""
        super().__init__(spark, folder)
        self.history = history
        self.baselines = Baselines(spark, folder)
        self.alerts = KeyedTable(
            spark, f"{folder}/alerts", OVERWRITE_ALERTS_SCHEMA, ["event_id"]
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return (
            filter_object_changes(
                events.where(col("event_type") == messages.UPLOAD_EVENT_TYPE)
            )
            .select(
                "event_id",
                *OBJECT_KEY,
                "event_time",
                to_hex(col("attributes")["md5Hash"]).alias("uploaded_md5"),
            )
            .where("uploaded_md5 IS NOT NULL")
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        last_uploads = materialize(
            batch_df.groupBy(*OBJECT_KEY).agg(F.max("event_time").alias("last_upload"))
        )
        uploaded_keys = last_uploads.select(*OBJECT_KEY)
        records = semi_join(
            prefilter(
                self.baselines.catch_up(self.history), uploaded_keys, *OBJECT_KEY
            ),
            uploaded_keys,
        )

        # The as-of join shuffles several times, so limit it to records that precede an upload, and their uploads.
        # Materialize before aggregating, so no task holds the sort buffers for both the join and the aggregation.
        prior_records = lookup_join(records, last_uploads, OBJECT_KEY).where(
            "recorded_at < last_upload"
        )
        prior_records = materialize(prior_records.drop("last_upload"))
        baselines = prior_records.groupBy(*OBJECT_KEY, "recorded_at").agg(
            F.max("recorded_md5").alias("recorded_md5")
        )
        uploads = semi_join(
            batch_df, materialize(prior_records.select(*OBJECT_KEY).distinct())
        )
        joined = join_previous(
            uploads.distinct(), baselines, OBJECT_KEY, "event_time", "recorded_at"
        )
        self.alerts.merge(joined.where("uploaded_md5 != recorded_md5"), batch_name)

    def result(self) -> DataFrame:
        return self.alerts.read()


class UnauditedChanges(StreamJob):
    """Uses events and the run log to track payload changes whose bag wasn't audited within ``grace_period``.

    A change is flagged on arrival unless a known run covers it, and the flag is cleared whenever such a
    run arrives. A flagged change is overdue once its ``deadline`` has passed.
    """

    name = "unaudited-changes"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grace_period: timedelta = timedelta(hours=1),
    ) -> None:
        super().__init__(spark, folder)
        self.patience = grace_period
        self.runs = KeyedTable(spark, f"{folder}/runs", RUN_LOG_SCHEMA, RUN_KEY)
        self.flagged = KeyedTable(
            spark,
            f"{folder}/flagged",
            UNAUDITED_CHANGES_SCHEMA,
            [*BAG_KEY, "event_time", "event_id"],
        )

    def prepare(self, events: DataFrame, run_log: DataFrame) -> DataFrame:
        changes = filter_payload_changes(events).withColumn(
            "deadline", add_duration("event_time", self.patience)
        )
        return changes.select(*UNAUDITED_CHANGES_SCHEMA.names).unionByName(
            run_log, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        new_runs = batch_df.where("event_id IS NULL").select(*RUN_KEY)
        new_changes = batch_df.where("event_id IS NOT NULL").select(
            *UNAUDITED_CHANGES_SCHEMA.names
        )
        self.runs.merge(new_runs.distinct(), batch_name)

        # For each bag, read only the stored rows within this batch's time range.
        start_time = col("first")
        end_time = col("last")
        change_ranges = new_changes.groupBy(*BAG_KEY).agg(
            F.min("event_time").alias("first"), F.max("deadline").alias("last")
        )
        run_ranges = new_runs.groupBy(*BAG_KEY).agg(
            F.min("fixity_date").alias("first"), F.max("fixity_date").alias("last")
        )
        known_runs = self.runs.read(change_ranges, fixity_date=(start_time, end_time))
        pending_changes = self.flagged.read(
            run_ranges, event_time=(add_duration(start_time, -self.patience), end_time)
        )
        uncovered = materialize(
            self._with_cover(new_changes.distinct(), known_runs).where("NOT covered")
        )
        self.flagged.merge(
            uncovered,
            batch_name,
            clear=materialize(
                self._with_cover(pending_changes, new_runs).where("covered")
            ),
        )

    def result(self) -> DataFrame:
        return self.flagged.read()

    def _with_cover(self, changes: DataFrame, runs: DataFrame) -> DataFrame:
        """Add a ``covered`` column: whether a run of the bag falls between the change and its deadline.

        Time is bucketed into slots as wide as the grace period, so only the last run in the change's slot and the
        first run in the next slot matter. Each change joins to at most one row, however many runs its bag has.
        """
        slot_width = max(self.patience, timedelta.resolution)
        runs_by_slot = (
            runs.withColumn("own", floor_time("fixity_date", slot_width))
            .withColumn("slot", explode(array("own", add_duration("own", -slot_width))))
            .groupBy(*BAG_KEY, "slot")
            .agg(
                expr("max(fixity_date) FILTER (WHERE slot = own)").alias(
                    "last_in_slot"
                ),
                expr("min(fixity_date) FILTER (WHERE slot != own)").alias(
                    "first_in_next"
                ),
            )
        )
        changes_with_slot = changes.withColumn(
            "slot", floor_time("event_time", slot_width)
        )
        return lookup_join(
            changes_with_slot, runs_by_slot, [*BAG_KEY, "slot"], "left"
        ).selectExpr(
            *changes.columns,
            "(last_in_slot >= event_time OR first_in_next <= deadline) IS TRUE AS covered",
        )
