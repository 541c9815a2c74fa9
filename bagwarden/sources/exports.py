"""JSON Lines and CSV import and export for audit histories, events and listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    greatest,
    inline,
    instr,
    is_valid_utf8,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from bagwarden.functions.messages import STRICT_JSON_OPTIONS, is_json
from bagwarden.schemas import (
    EVENTS_SCHEMA,
    LISTING_SCHEMA,
    LONG,
    RECORDS_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from bagwarden.sources.text_files import list_hidden_files, read_lines

_EVENT_CONTEXT_SCHEMA = build_schema(
    event_id=LONG,
    event_time=TIMESTAMP,
    bucket=STRING,
    event_type=STRING,
    resource=build_schema(name=STRING),
)
_EVENT_LINE_SCHEMA = build_schema(
    event=build_schema(data=STRING, attributes=EVENTS_SCHEMA["attributes"].dataType),
    context=_EVENT_CONTEXT_SCHEMA,
)

# Compressed files and multiline CSV are not splittable, so keep output files small.
_WRITE_OPTIONS = {
    "maxRecordsPerFile": 250_000,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# RFC 4180, with whitespace preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_history_lines(
    records: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write the records as JSON Lines to a new folder at ``path``."""
    records.select(*RECORDS_SCHEMA.names).write.options(**_WRITE_OPTIONS).json(
        path, compression=compression
    )


def read_history_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per JSON line, with the record's columns, a ``readable`` flag and the raw ``line``."""
    parsed = _parse_json_lines(read_lines(spark, path), RECORDS_SCHEMA)
    return parsed.select("value.*", isnotnull("value").alias("readable"), "line")


def write_event_lines(events: DataFrame, path: str) -> None:
    """Write the events as JSON Lines with ``event`` and ``context`` fields to a new folder at ``path``."""
    resource = struct(col("resource_name").alias("name")).alias("resource")
    context = struct("event_id", "event_time", "bucket", "event_type", resource).alias(
        "context"
    )
    events.select(struct("data", "attributes").alias("event"), context).write.options(
        **_WRITE_OPTIONS
    ).json(path)


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into event columns and a nullable ``fault``. Supports batch and streaming input.

    A line is ``unreadable`` unless it is a single JSON object matching the schema, and ``incomplete`` if any
    context field is null. In both cases the event columns are null.
    """
    required_fields = [
        "event_id",
        "event_time",
        "bucket",
        "event_type",
        "resource.name",
    ]
    context_cols = [col(f"value.context.{field}") for field in required_fields]
    fault = when(isnull("value"), "unreadable").when(
        greatest(*map(isnull, context_cols)), "incomplete"
    )
    values = zip(
        [*context_cols, col("value.event.data"), col("value.event.attributes")],
        EVENTS_SCHEMA.names,
        strict=True,
    )
    columns = (when(isnull("fault"), value).alias(name) for value, name in values)
    return (
        _parse_json_lines(lines, _EVENT_LINE_SCHEMA)
        .withColumn("fault", fault)
        .select(*columns, "fault", "line")
    )


def _parse_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``line`` into ``value``, which is null unless the line is one JSON object matching ``schema``."""
    # If the only closing brace ends the line, there is no trailing content and the parse below is sufficient.
    ends_at_first_closing_brace = col("line").startswith("{") & (
        instr("line", "}") == length("line")
    )
    is_single_value = ends_at_first_closing_brace | is_json("line")
    # Wrap the line in an envelope, because the parser also accepts an array of objects at the top level.
    envelope = from_json(
        when(
            is_valid_utf8("line") & is_single_value,
            concat(lit('{"value":'), "line", lit("}")),
        ),
        build_schema(value=schema, error=STRING),
        {
            **STRICT_JSON_OPTIONS,
            "timeZone": "UTC",
            "columnNameOfCorruptRecord": "error",
        },
    )
    parsed = lines.select("line", inline(array(envelope)))
    return parsed.selectExpr("line", "if(error IS NULL, value, NULL) AS value")


def write_inventory(
    listing: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write the listing as CSV files with a header row to a new folder at ``path``."""
    listing.select(*LISTING_SCHEMA.names).write.options(
        **_CSV_OPTIONS, **_WRITE_OPTIONS
    ).csv(path, compression=compression, quoteAll=True)


def read_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Read a listing from CSV files. Empty checksums become null.

    The job fails on a header mismatch, a malformed row, or a hidden file that Spark would silently skip.
    """
    if hidden_files := list_hidden_files(spark, path):
        raise ValueError(
            f"inventory files and folders must not start with '_' or '.': {', '.join(hidden_files)}"
        )
    reader = spark.read.schema(LISTING_SCHEMA).options(
        **_CSV_OPTIONS,
        multiLine="true",
        timeZone="UTC",
        enforceSchema="false",
        mode="FAILFAST",
    )
    return reader.csv(path, recursiveFileLookup=True).fillna(
        "", ["bucket", "name", "id"]
    )
