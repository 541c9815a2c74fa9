"""Discover bags in an object listing and assign objects to them.

The prefix where a directory traversal would stop can be derived from each object name alone, so discovery is a
single scan with a map-side aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    left,
    length,
    lit,
    position,
    substr,
    substring_index,
    when,
)

from bagwarden.functions import names
from bagwarden.operators.listing import deduplicate_objects
from bagwarden.operators.pruning import prefilter, get_prefix_range
from bagwarden.operators.skew import lookup_join, semi_join
from bagwarden.schemas import BAG_KEY, OBJECT_KEY


def discover_bags(listing: DataFrame, start_prefix: str = "") -> DataFrame:
    """Return the bags covered by a scheduled audit, optionally limited to the directory ``start_prefix``.

    Discovery stops at the first directory whose name ends in ``data``. If that isn't a bag's payload
    directory, it is reported as a ``pseudo`` bag and nothing below it is discovered.
    """
    if start_prefix:
        relative_name = substr("name", lit(len(start_prefix) + 1))
        listing = listing.where(col("name").startswith(start_prefix)).withColumn(
            "name", relative_name
        )
    prefix = concat(lit(start_prefix), "stop")
    return (
        listing.where(col("name").contains(names.PAYLOAD_DIRECTORY))
        .select("bucket", names.stop_prefix("name").alias("stop"))
        .distinct()
        .select(
            "bucket",
            names.bag_from_prefix(prefix).alias("bag"),
            names.is_pseudo_payload_prefix(prefix).alias("pseudo"),
        )
    )


def discover_hidden_bags(listing: DataFrame) -> DataFrame:
    """Find nested and hidden bags by restarting discovery from each prefix where it stopped."""
    relative_name = substr("name", length("start_prefix") + 1)
    return (
        listing.select(*OBJECT_KEY, names.stop_prefix("name").alias("start_prefix"))
        .withColumn("stop", concat("start_prefix", names.stop_prefix(relative_name)))
        .where("stop IS NOT NULL")
        .distinct()
        .withColumns(
            {
                "bag": names.bag_from_prefix("stop"),
                "pseudo": names.is_pseudo_payload_prefix("stop"),
            }
        )
        .groupBy("bucket", "start_prefix", "bag", "pseudo")
        .agg(count_if(names.is_payload_of("name", "bag")).alias("files"))
    )


def discover_requested_bags(listing: DataFrame, requests: DataFrame) -> DataFrame:
    """Return every ``bag`` discovered from each requested ``(bucket, start_prefix)``.

    A prefix may end anywhere in a name, and an empty prefix covers the whole bucket. Names are first truncated to
    their last possible stop prefix and deduplicated, leaving about one row per bag to join with the requests.
    """
    prefixes = requests.select(
        "bucket", "start_prefix", names.directory_of("start_prefix").alias("directory")
    ).distinct()
    name = col("name")
    marker = names.PAYLOAD_DIRECTORY
    paths = (
        prefilter(
            listing, prefixes, "bucket", name=get_prefix_range(col("start_prefix"))
        )
        .where(name.contains(marker))
        .select(
            "bucket",
            left(name, length(name) - length(substring_index(name, marker, -1))).alias(
                "path"
            ),
        )
        .distinct()
        .withColumn("directory", explode(names.ancestor_directories("path")))
    )
    marker_pos = position(
        lit(marker), "path", greatest(length("start_prefix") - len(marker) + 2, lit(1))
    )
    return (
        lookup_join(paths, prefixes, ["bucket", "directory"])
        .where("startswith(path, start_prefix) AND path != start_prefix")
        .select(
            "bucket",
            "start_prefix",
            names.bag_from_prefix(left("path", marker_pos + len(marker) - 1)).alias(
                "bag"
            ),
        )
        .distinct()
    )


def with_strict_bag(listing: DataFrame) -> DataFrame:
    """Filter to objects under a directory named exactly ``data`` and add their outermost ``bag``."""
    return listing.withColumn("bag", names.strict_bag("name")).where("bag IS NOT NULL")


def with_discovered_bag(listing: DataFrame) -> DataFrame:
    """Filter to payload objects of discovered bags and add the ``bag`` column.

    No join is needed because the only discovered bag that can contain an object is the one on its own path.
    """
    return listing.withColumn("bag", names.discovered_bag("name")).where(
        names.is_payload_of("name", "bag")
    )


def with_matching_bags(listing: DataFrame, bags: DataFrame) -> DataFrame:
    """Filter to payload objects of ``bags``, repeating each row for every ``bag`` that contains it."""
    bags = bags.select(*BAG_KEY).dropna()
    candidates = prefilter(
        listing,
        bags,
        "bucket",
        name=get_prefix_range(concat("bag", lit(names.PAYLOAD_MARKER))),
    )
    return semi_join(
        candidates.withColumn("bag", explode(names.candidate_bags("name"))), bags
    )


def discover_bags_strict(listing: DataFrame) -> DataFrame:
    """Return the file count, total size and latest upload time of each bag found by :func:`with_strict_bag`."""
    return (
        with_strict_bag(deduplicate_objects(listing, "size", "updated"))
        .groupBy(*BAG_KEY)
        .agg(
            count("*").alias("files"),
            F.sum("size").alias("bytes"),
            F.max("updated").alias("last_updated"),
        )
    )


def bag_files(listing: DataFrame) -> DataFrame:
    """List the files in each discovered bag, with paths relative to its payload directory."""
    relative_path = substr("name", length("bag") + len(names.PAYLOAD_MARKER) + 1)
    return with_discovered_bag(
        deduplicate_objects(listing, "id", "size", "updated")
    ).select(
        *BAG_KEY, "name", relative_path.alias("relative_path"), "id", "size", "updated"
    )


def with_enclosing_bag(df: DataFrame, bags: DataFrame, name: str) -> DataFrame:
    """Deduplicate rows and add the innermost of ``bags`` containing the path in column ``name``, or null if none."""
    candidates = df.withColumn("bag", explode_outer(names.ancestors(name)))
    bag_lengths = bags.select(*BAG_KEY, length("bag").alias("_length"))
    return (
        lookup_join(candidates, bag_lengths, BAG_KEY, "left")
        .groupBy(*df.columns)
        .agg(left(name, F.max("_length")).alias("bag"))
    )


def find_unaudited_objects(listing: DataFrame) -> DataFrame:
    """Return the objects not covered by any scheduled audit, with a ``reason`` for each."""
    is_audited = names.is_payload_of("name", names.discovered_bag("name")).eqNullSafe(
        True
    )
    unaudited = listing.where(~is_audited).select(*OBJECT_KEY, "size")
    name = col("name")
    reason = (
        when(name.contains(names.PAYLOAD_MARKER), "hidden_payload")
        .when(name.endswith("/" + names.MANIFEST_NAME), "manifest")
        .when(isnotnull("bag"), "tag_file")
        .otherwise("stray")
    )
    with_bag = with_enclosing_bag(
        unaudited, discover_bags(listing).where("NOT pseudo"), "name"
    )
    return with_bag.select(*OBJECT_KEY, "size", reason.alias("reason"))
