"""Route storage events and scheduler pings to the bags they affect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    map_entries,
    map_from_entries,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
)

from bagwarden.functions import messages, names
from bagwarden.operators.bags import discover_bags, with_strict_bag, with_enclosing_bag
from bagwarden.operators.pruning import prefilter
from bagwarden.operators.skew import lookup_join
from bagwarden.schemas import BAG_KEY, EVENTS_SCHEMA
from bagwarden.session import materialize

EVENT_KEY = ["event_id", "bucket", "event_time"]

_SEARCH_KEY = ["bucket", "searched"]
_PREFIX_LENGTHS_SQL = "array(0, 1, 2, 4, 8, 16, 32, 64)"
_BLOOM_FILTER_WORDS = 1 << 21
_BLOOM_BITS_PER_PREFIX = 5


def with_decoded_message(events: DataFrame) -> DataFrame:
    """Add ``payload``, ``payload_state``, ``is_manifest`` and ``starts_run`` to each delivery.

    Writing a manifest emits its own event, which must not trigger another audit. An empty message is
    a ping and always triggers an audit; an invalid message never does.
    """
    state_without_message = when(size("attributes") > 0, "filled").otherwise("empty")
    payload_state = (
        when(isnull("data"), state_without_message)
        .when(messages.is_empty_object("payload"), "empty")
        .when(messages.is_json("payload"), "filled")
        .otherwise("invalid")
    )
    starts_run = expr(
        "payload_state = 'empty' OR (payload_state = 'filled' AND NOT is_manifest)"
    )
    return (
        events.withColumn("payload", messages.decode_message_text("data"))
        .withColumn("payload_state", payload_state)
        .withColumn("is_manifest", col("resource_name").contains(names.MANIFEST_NAME))
        .withColumn("starts_run", starts_run)
    )


def decode_events(events: DataFrame) -> DataFrame:
    """Return one row per event, with its decoded message and whether it triggers an audit."""
    decoded_events = with_decoded_message(events)
    return decoded_events.select(
        *EVENT_KEY, "payload", "payload_state", "is_manifest", "starts_run"
    ).distinct()


def filter_object_changes(events: DataFrame) -> DataFrame:
    """Filter to deliveries that refer to an object in their own bucket, and add the object's ``name``."""
    return events.withColumn(
        "name", messages.extract_object_name("resource_name", "bucket")
    ).where("name IS NOT NULL")


def filter_payload_changes(events: DataFrame) -> DataFrame:
    """Filter to deliveries that trigger an audit of a single bag, and add that ``bag``. Supports streaming input."""
    name = col("name")
    return (
        filter_object_changes(events)
        .where(
            name.contains(names.PAYLOAD_MARKER) & ~name.contains(names.MANIFEST_NAME)
        )
        .select(
            "event_id",
            "bucket",
            names.innermost_bag(name).alias("bag"),
            "event_time",
            "event_type",
        )
    )


def prepare_events_for_routing(events: DataFrame) -> DataFrame:
    """Decode, deduplicate and materialize the events, keeping only the columns needed for routing.

    ``route`` and ``bag`` are preliminary values derived from the event alone. ``searched`` holds the resource name
    to search for bags if the event starts a run but has no bag in its path. ``invalid`` holds the full event if invalid.
    """
    route_sql = """
        CASE WHEN payload_state = 'invalid' THEN 'invalid'
             WHEN NOT starts_run THEN 'ignored'
             WHEN bag IS NOT NULL THEN 'path'
             ELSE 'all' END
    """
    # Map columns aren't comparable, so deduplicate on their sorted entries.
    sorted_attributes = sort_array(map_entries("attributes")).alias("attributes")
    event_columns = (
        sorted_attributes if name == "attributes" else name
        for name in EVENTS_SCHEMA.names
    )
    return materialize(
        with_decoded_message(events)
        .withColumn(
            "name", messages.extract_embedded_object_name("resource_name", "bucket")
        )
        .withColumn("bag", when(col("starts_run"), names.innermost_bag("name")))
        .withColumn("route", expr(route_sql))
        .withColumn("invalid", when(col("route") == "invalid", struct(*event_columns)))
        .selectExpr(
            *EVENT_KEY,
            "route",
            "bag",
            "if(route = 'all', resource_name, NULL) AS searched",
            "invalid",
        )
        .distinct()
    )


def invalid_events(prepared_events: DataFrame) -> DataFrame:
    """Return the distinct events whose message can't be parsed, in their original form."""
    invalid = prepared_events.where("route = 'invalid'").select("invalid.*")
    return invalid.withColumn("attributes", map_from_entries("attributes"))


def discover_bags_for_routing(
    prepared_events: DataFrame, listing: DataFrame
) -> DataFrame:
    """Discover at least the bags needed to route the events. This usually scans few buckets, or none."""
    return discover_bags(
        prefilter(
            listing,
            prepared_events.where("route = 'all'").select("bucket").distinct(),
            "bucket",
        )
    )


def route_events(prepared_events: DataFrame, bags: DataFrame) -> DataFrame:
    """Return one row per event, with its ``route`` and ``bag``.

    An event that starts a run is routed, in order of precedence, to the bag in its ``path``, the longest of the
    discovered ``bags`` that is ``contained`` in its resource name, or ``all`` bags in its bucket.
    """
    unresolved_events = prepared_events.where("route = 'all'").select(
        *EVENT_KEY, "searched"
    )
    longest_matches = (
        lookup_join(
            generate_bag_candidates(
                unresolved_events.select(*_SEARCH_KEY).distinct(), bags
            ),
            bags.select(*BAG_KEY),
            BAG_KEY,
            "left_semi",
        )
        .groupBy(*_SEARCH_KEY)
        .agg(expr("min(struct(-length(bag), bag)).bag AS bag"))
    )
    resolved_events = lookup_join(
        unresolved_events, longest_matches, _SEARCH_KEY, "left"
    ).selectExpr(*EVENT_KEY, "if(bag IS NULL, 'all', 'contained') AS route", "bag")
    return (
        prepared_events.where("route != 'all'")
        .select(*resolved_events.columns)
        .union(resolved_events)
    )


def generate_bag_candidates(resource_names: DataFrame, bags: DataFrame) -> DataFrame:
    """Generate the substrings of ``searched`` that match the prefix and length of a bag name in the same bucket.

    This turns substring search into an equi-join. Each bag uses the longest of a few fixed prefix lengths that fits
    its name, so longer names have more selective prefixes. Every substring of those lengths is hashed and checked
    map-side against a Bloom filter of the prefixes; only the matches are shuffled. The filter grows with the number
    of bags but is capped at a fixed number of 64-bit words, so it can always be broadcast.
    """

    def hash_substring(start_sql: str, length_sql: str) -> Column:
        return expr(f"xxhash64(bucket, substring(text, {start_sql}, {length_sql}))")

    word_index = shiftrightunsigned("head", 32) % _BLOOM_FILTER_WORDS
    bit_mask = expr(
        " | ".join(
            f"(1L << int((head >> {6 * n}) & 63))"
            for n in range(_BLOOM_BITS_PER_PREFIX)
        )
    )

    prefix_hashes = bags.selectExpr(
        "bucket", "binary(bag) AS text", "octet_length(bag) AS bytes"
    ).select(
        hash_substring(
            "1", f"array_max(filter({_PREFIX_LENGTHS_SQL}, width -> width <= bytes))"
        ).alias("head"),
        "bytes",
    )
    bloom_filter = prefix_hashes.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("set_bits")
    )
    candidates = (
        resource_names.selectExpr(
            *_SEARCH_KEY,
            "binary(searched) AS text",
            f"explode({_PREFIX_LENGTHS_SQL}) AS width",
        )
        .where("width <= length(text)")
        .selectExpr(
            "*",
            "explode(sequence(1, if(width = 0, 1, length(text) - width + 1))) AS start",
        )
        .select(*_SEARCH_KEY, "start", hash_substring("start", "width").alias("head"))
        .withColumn("word", word_index)
        .join(broadcast(bloom_filter), "word")
        .where(col("set_bits").bitwiseAND(bit_mask) == bit_mask)
    )
    return (
        lookup_join(candidates, prefix_hashes.distinct(), ["head"])
        .where("start + bytes - 1 <= octet_length(searched)")
        .selectExpr(
            *_SEARCH_KEY, "string(substring(binary(searched), start, bytes)) AS bag"
        )
    )


def aggregate_events_by_bag(routed_events: DataFrame, bags: DataFrame) -> DataFrame:
    """Aggregate routed events into an ``events`` count and a ``last_event_time`` for each target bag.

    Bucket-wide events are pre-aggregated per bucket before the join to avoid a cross product of events and bags.
    """
    event_counts = materialize(
        routed_events.where("route NOT IN ('invalid', 'ignored')")
        .groupBy(*BAG_KEY)
        .agg(count("*").alias("events"), F.max("event_time").alias("last_event_time"))
    )
    bucket_wide_counts = lookup_join(
        bags.select(*BAG_KEY), event_counts.where("bag IS NULL").drop("bag"), ["bucket"]
    )
    return (
        event_counts.where("bag IS NOT NULL")
        .unionByName(bucket_wide_counts)
        .groupBy(*BAG_KEY)
        .agg(
            F.sum("events").alias("events"),
            F.max("last_event_time").alias("last_event_time"),
        )
    )


def _with_preliminary_route(events: DataFrame) -> DataFrame:
    """Assign the strict routes that depend only on the event; ``route`` is null where a bag lookup is needed."""
    route = (
        when(col("event_type") == messages.PING_EVENT_TYPE, "ping")
        .when(isnotnull("bag"), "payload")
        .when(col("object_name").endswith("/" + names.MANIFEST_NAME), "manifest")
        .when(isnull("object_name"), "outside")
    )
    return (
        events.withColumn(
            "object_name", messages.extract_object_name("resource_name", "bucket")
        )
        .withColumn("bag", names.strict_bag("object_name"))
        .withColumn("route", route)
        .selectExpr(
            *EVENT_KEY,
            "object_name",
            "route",
            "if(route = 'payload', bag, NULL) AS bag",
        )
    )


def filter_strict_payload_changes(events: DataFrame) -> DataFrame:
    """Filter to deliveries that :func:`route_events_strict` labels ``payload``."""
    return _with_preliminary_route(events).where("route = 'payload'")


def route_events_strict(events: DataFrame, listing: DataFrame) -> DataFrame:
    """Return one row per event, with its bag matched strictly on directory boundaries.

    ``route`` is ``ping``, ``payload``, ``manifest``, ``tag`` (in a bag but outside its payload) or ``outside``.
    """
    routed_events = _with_preliminary_route(events)
    bags = with_strict_bag(listing).select(*BAG_KEY).distinct()
    unresolved_events = routed_events.where("route IS NULL").drop("route", "bag")
    resolved_events = with_enclosing_bag(
        unresolved_events, bags, "object_name"
    ).withColumn("route", expr("if(bag IS NULL, 'outside', 'tag')"))
    return (
        routed_events.where("route IS NOT NULL").distinct().unionByName(resolved_events)
    )
