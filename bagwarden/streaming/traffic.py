"""Streaming jobs that monitor event traffic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from bagwarden.functions import messages
from bagwarden.functions.names import MANIFEST_NAME
from bagwarden.functions.times import add_duration, floor_time
from bagwarden.operators.routing import filter_payload_changes
from bagwarden.operators.skew import lookup_join
from bagwarden.schemas import BAG_KEY, LONG, STRING, TIMESTAMP, build_schema
from bagwarden.session import materialize
from bagwarden.sources.stored import KeyedTable
from bagwarden.streaming.job import StreamJob

HOURLY_COUNTS_SCHEMA = build_schema(
    bucket=STRING,
    event_type=STRING,
    hour_start=TIMESTAMP,
    deliveries=LONG,
    events=LONG,
    manifest_events=LONG,
)
BURSTS_SCHEMA = build_schema(
    bucket=STRING,
    bag=STRING,
    burst_start=TIMESTAMP,
    burst_end=TIMESTAMP,
    events=LONG,
    uploads=LONG,
)

_HOURLY_KEY = ["bucket", "event_type", "hour_start"]


class EventCounts(StreamJob):
    """Count deliveries, distinct events and events caused by manifest writes per bucket, event type and hour."""

    name = "event-counts"
    output_mode = "update"

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.counts = KeyedTable(
            spark, f"{base_dir}/counts", HOURLY_COUNTS_SCHEMA, _HOURLY_KEY
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        deliveries = events.select(
            "event_id",
            "bucket",
            "event_type",
            floor_time("event_time", timedelta(hours=1)).alias("hour_start"),
            col("resource_name").contains(MANIFEST_NAME).alias("is_manifest"),
        )
        # Streaming doesn't support distinct counts, so union in a deduplicated copy and count it separately.
        first_deliveries = deliveries.dropDuplicates(["event_id"]).withColumn(
            "is_first", lit(True)
        )
        return (
            deliveries.withColumn("is_first", lit(False))
            .union(first_deliveries)
            .groupBy(*_HOURLY_KEY)
            .agg(
                expr("count_if(NOT is_first)").alias("deliveries"),
                expr("count_if(is_first)").alias("events"),
                expr("count_if(is_first AND is_manifest)").alias("manifest_events"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.counts.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class UploadBursts(StreamJob):
    """Sessionize each bag's changes into bursts separated by more than ``gap`` of inactivity.

    Spark's session windows need a watermark, which would drop late events and delay open bursts. Instead, new
    events are merged with their bag's stored bursts, so a late event can still connect two bursts. Only the
    bursts within ``gap`` of the bag's time range in the batch are read and rewritten.
    """

    name = "upload-bursts"

    def __init__(
        self, spark: SparkSession, base_dir: str, gap: timedelta = timedelta(minutes=5)
    ) -> None:
        super().__init__(spark, base_dir)
        self.gap = gap
        self.bursts = KeyedTable(
            spark,
            f"{base_dir}/bursts",
            BURSTS_SCHEMA,
            [*BAG_KEY, "burst_start", "burst_end"],
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        is_upload = (col("event_type") == messages.UPLOAD_EVENT_TYPE).cast("long")
        changes = filter_payload_changes(events).dropDuplicates(["event_id"])
        return changes.select(
            *BAG_KEY, "event_time", "event_time", expr("1L"), is_upload
        ).toDF(*BURSTS_SCHEMA.names)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        earliest = add_duration(F.min("burst_start"), -self.gap)
        latest = add_duration(F.max("burst_end"), self.gap)
        time_bounds = batch_df.groupBy(*BAG_KEY).agg(
            earliest.alias("earliest"), latest.alias("latest")
        )
        stored_bursts = self.bursts.read(
            time_bounds,
            burst_start=(None, col("latest")),
            burst_end=(col("earliest"), None),
        )
        affected_bursts = lookup_join(stored_bursts, time_bounds, BAG_KEY).where(
            "burst_start <= latest AND burst_end >= earliest"
        )
        affected_bursts = materialize(affected_bursts.select(*BURSTS_SCHEMA.names))
        self.bursts.merge(
            merge_bursts(batch_df.union(affected_bursts), self.gap),
            batch_id,
            clear=affected_bursts,
        )

    def result(self) -> DataFrame:
        return self.bursts.read()


def merge_bursts(bursts: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each bag's bursts that overlap or are at most ``gap`` apart.

    Bursts that start in the same ``gap``-wide time slot always merge, so they are pre-aggregated.
    Each bag's window partition therefore has at most one row per slot, regardless of its event count.
    """
    aggregations = [
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("events").alias("events"),
        F.sum("uploads").alias("uploads"),
    ]
    bag_window = Window.partitionBy(*BAG_KEY).orderBy("burst_start")
    max_previous_end = F.max("burst_end").over(
        bag_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.groupBy(
            *BAG_KEY,
            floor_time("burst_start", max(gap, timedelta.resolution)).alias("slot"),
        )
        .agg(*aggregations)
        .withColumn(
            "after_pause", col("burst_start") > add_duration(max_previous_end, gap)
        )
        .withColumn("burst_no", count_if("after_pause").over(bag_window))
        .groupBy(*BAG_KEY, "burst_no")
        .agg(*aggregations)
        .drop("burst_no")
    )
