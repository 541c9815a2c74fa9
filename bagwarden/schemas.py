"""Schemas and key columns for the archive's tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()

OBJECT_KEY = ["bucket", "name"]
BAG_KEY = ["bucket", "bag"]
RUN_KEY = [*BAG_KEY, "fixity_date"]
FILE_KEY = [*BAG_KEY, "file_name"]


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by ``columns`` as nullable fields."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


RECORDS_SCHEMA = build_schema(
    bucket=STRING,
    bag=STRING,
    file_name=STRING,
    file_size=LONG,
    file_updated_date=TIMESTAMP,
    file_crc32c=STRING,
    file_md5sum=STRING,
    fixity_date=TIMESTAMP,
)

LISTING_SCHEMA = build_schema(
    bucket=STRING,
    name=STRING,
    id=STRING,
    size=LONG,
    updated=TIMESTAMP,
    crc32c=STRING,
    md5_hash=STRING,
)

EVENTS_SCHEMA = build_schema(
    event_id=LONG,
    event_time=TIMESTAMP,
    bucket=STRING,
    event_type=STRING,
    resource_name=STRING,
    data=STRING,
    attributes=MapType(STRING, STRING),
)

RUN_LOG_SCHEMA = build_schema(bucket=STRING, bag=STRING, fixity_date=TIMESTAMP)

ARCHIVED_OBJECTS_SCHEMA = build_schema(
    id=STRING,
    bucket=STRING,
    name=STRING,
    size=LONG,
    updated=TIMESTAMP,
    archived_at=TIMESTAMP,
    crc32c=STRING,
    md5_hash=STRING,
)

CONTENTS_SCHEMA = build_schema(
    bucket=STRING, name=STRING, updated=TIMESTAMP, content=BinaryType()
)

DEPOSITS_SCHEMA = build_schema(
    deposit_id=LONG, bucket=STRING, bag=STRING, received_at=TIMESTAMP, body=STRING
)

STORED_MANIFESTS_SCHEMA = build_schema(
    bucket=STRING,
    name=STRING,
    size=LONG,
    updated=TIMESTAMP,
    md5_hash=STRING,
    body=STRING,
)

BUCKETS_SCHEMA = build_schema(
    bucket=STRING,
    topic=STRING,
    audit_schedule=STRING,
    change_triggers=BOOLEAN,
    mirror_of=STRING,
)

TABLE_SCHEMAS = {
    "file_records": RECORDS_SCHEMA,
    "bucket_objects": LISTING_SCHEMA,
    "object_events": EVENTS_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
    "archived_objects": ARCHIVED_OBJECTS_SCHEMA,
    "object_contents": CONTENTS_SCHEMA,
    "deposit_manifests": DEPOSITS_SCHEMA,
    "stored_manifests": STORED_MANIFESTS_SCHEMA,
    "archive_buckets": BUCKETS_SCHEMA,
}
