"""Ingest exported histories, events and inventories into tables, accounting for every input row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    when,
)

from bagwarden.functions.checksums import CRC32C_BYTES, MD5_BYTES, to_hex
from bagwarden.operators.skew import lookup_join
from bagwarden.schemas import (
    EVENTS_SCHEMA,
    LISTING_SCHEMA,
    LONG,
    RECORDS_SCHEMA,
    STRING,
    build_schema,
)
from bagwarden.session import materialize
from bagwarden.sources.exports import (
    parse_event_lines,
    read_history_lines,
    read_inventory,
)
from bagwarden.sources.stored import AppendTable
from bagwarden.sources.text_files import read_lines

QUARANTINED_LINES_SCHEMA = build_schema(RECORDS_SCHEMA, verdict=STRING, line=STRING)
BAD_EVENT_LINES_SCHEMA = build_schema(verdict=STRING, line=STRING)
VALIDATED_LISTING_SCHEMA = build_schema(LISTING_SCHEMA, copies=LONG, verdict=STRING)


def import_history(
    path: str, history: AppendTable, quarantine: AppendTable, batch: str
) -> DataFrame:
    """Append the JSON lines at ``path`` to the history. Idempotent per ``batch`` name.

    Lines that cannot be parsed or have a null run or file key go to ``quarantine`` with their raw text.
    Return every stored row of the batch with its ``verdict``.
    """
    verdict = """
        CASE WHEN NOT readable THEN 'unreadable'
             WHEN bucket IS NULL THEN 'no_bucket'
             WHEN bag IS NULL THEN 'no_bag'
             WHEN file_name IS NULL THEN 'no_file_name'
             WHEN fixity_date IS NULL THEN 'no_fixity_date'
             ELSE 'accepted' END
    """
    validated = materialize(
        read_history_lines(history.spark, path)
        .withColumn("verdict", expr(verdict))
        .withColumn("line", expr("if(verdict = 'accepted', NULL, line)"))
    )
    quarantine.append(validated.where("verdict != 'accepted'"), batch)
    history.append(validated.where("verdict = 'accepted'"), batch)
    accepted = history.read(batch).withColumn("verdict", lit("accepted"))
    return accepted.unionByName(quarantine.read(batch).drop("line"))


def import_events(
    path: str, events: AppendTable, quarantine: AppendTable, batch: str
) -> DataFrame:
    """Append the JSON lines at ``path`` to ``events``, deduplicating by ``event_id`` within and across imports.

    Return every line's event with its ``verdict``. One line per event is ``accepted`` and its duplicates are
    ``redelivered``. Lines that are ``unreadable`` or ``incomplete`` go to ``quarantine`` with their raw text, once
    per ``batch`` name.
    """
    lines = materialize(
        parse_event_lines(read_lines(events.spark, path)).withColumns(
            {
                "line": expr("if(fault IS NULL, NULL, line)"),
                "line_id": monotonically_increasing_id(),
            }
        )
    )
    valid = lines.where("fault IS NULL")
    invalid = lines.where("fault IS NOT NULL").withColumnRenamed("fault", "verdict")
    first_lines = valid.groupBy("event_id").agg(F.min("line_id").alias("first_id"))
    verdict = expr("if(line_id = first_id, 'accepted', 'redelivered')").alias("verdict")
    classified = lookup_join(valid, first_lines, ["event_id"]).select(
        *EVENTS_SCHEMA.names, verdict
    )
    quarantine.append(invalid, batch)
    events.extend_series(
        classified.where("verdict = 'accepted'"), "events", ["event_id"]
    )
    return classified.union(invalid.select(*classified.columns))


def import_listing(path: str, listings: AppendTable, batch: str) -> DataFrame:
    """Deduplicate the CSV inventory at ``path`` and store it as ``batch``, adding ``copies`` and ``verdict``."""

    def is_malformed(checksum_column: str, num_bytes: int) -> Column:
        return isnotnull(checksum_column) & ~length(to_hex(checksum_column)).eqNullSafe(
            2 * num_bytes
        )

    verdict = (
        when(col("size") < 0, "bad_size")
        .when(is_malformed("crc32c", CRC32C_BYTES), "bad_crc32c")
        .when(is_malformed("md5_hash", MD5_BYTES), "bad_md5")
        .when(isnull("crc32c") | isnull("md5_hash"), "no_checksum")
        .otherwise("ok")
    )
    objects = (
        read_inventory(listings.spark, path)
        .groupBy(*LISTING_SCHEMA.names)
        .agg(count("*").alias("copies"))
    )
    listings.append(objects.withColumn("verdict", verdict), batch)
    return listings.read(batch)
