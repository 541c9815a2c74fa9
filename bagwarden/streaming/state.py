"""Streaming jobs that maintain tables of the archive's latest state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from bagwarden.functions import messages
from bagwarden.operators.holdings import (
    CURRENT_FILES_SCHEMA,
    IS_HASHED_FILE,
    get_latest_records,
)
from bagwarden.operators.routing import filter_object_changes
from bagwarden.operators.runs import filter_records_with_run_key
from bagwarden.schemas import (
    BAG_KEY,
    BOOLEAN,
    LONG,
    OBJECT_KEY,
    STRING,
    TIMESTAMP,
    build_schema,
)
from bagwarden.sources.stored import KeyedTable
from bagwarden.streaming.job import StreamJob

OBJECT_STATES_SCHEMA = build_schema(
    bucket=STRING,
    name=STRING,
    generation=LONG,
    is_live=BOOLEAN,
    size=LONG,
    md5_hash=STRING,
    event_time=TIMESTAMP,
)
INVALID_EVENTS_SCHEMA = build_schema(
    event_id=LONG, bucket=STRING, name=STRING, is_live=BOOLEAN, event_time=TIMESTAMP
)


class CurrentManifest(StreamJob):
    """Maintain each bag's current files from a stream of history records that may arrive out of order.

    The table versions a bag's rows by run: a newer run replaces them, further records from the same run are
    appended without rewriting the bag, and older runs are never returned.
    """

    name = "current-manifest"

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.files = KeyedTable(
            spark,
            f"{base_dir}/files",
            CURRENT_FILES_SCHEMA,
            BAG_KEY,
            newest_by="fixity_date",
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return filter_records_with_run_key(records).select(*CURRENT_FILES_SCHEMA.names)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        # Records without a name or an MD5 are stored too, since they prove that their run took place.
        self.files.merge(get_latest_records(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.files.read().where(IS_HASHED_FILE).distinct()


class ObjectStates(StreamJob):
    """Maintain the latest known state of each changed object, using only its events.

    Arrival order and timestamps are unreliable, so the event with the highest generation is used. Within a
    generation, a removal takes precedence over an upload. Events without a generation are quarantined in
    the ``unusable`` table.
    """

    name = "object-states"
    output_mode = "update"

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.states = KeyedTable(
            spark, f"{base_dir}/states", OBJECT_STATES_SCHEMA, OBJECT_KEY
        )
        self.unusable = KeyedTable(
            spark, f"{base_dir}/unusable", INVALID_EVENTS_SCHEMA, ["event_id"]
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        attributes = col("attributes")
        state = struct(
            "generation",
            (col("event_type") == messages.REMOVAL_EVENT_TYPE).alias("is_removal"),
            "event_time",
            "event_id",
            messages.parse_unsigned_int(attributes["size"]).alias("size"),
            attributes["md5Hash"].alias("md5_hash"),
        )
        return (
            filter_object_changes(
                events.where(
                    col("event_type").isin(
                        messages.UPLOAD_EVENT_TYPE, messages.REMOVAL_EVENT_TYPE
                    )
                )
            )
            .withColumn(
                "generation", messages.parse_unsigned_int(attributes["generation"])
            )
            .groupBy(
                *OBJECT_KEY,
                expr("if(generation IS NULL, event_id, NULL)").alias("unusable_id"),
            )
            .agg(F.max(state).alias("state"))
            .selectExpr(*OBJECT_KEY, "state.*", "NOT state.is_removal AS is_live")
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.unusable.merge(batch_df.where("generation IS NULL"), batch_id)
        self.states.merge(batch_df.where("generation IS NOT NULL"), batch_id)

    def result(self) -> DataFrame:
        return self.states.read()
