"""Queries for bag and directory discovery and event routing."""

from pyspark.sql import DataFrame, SparkSession

from bagwarden.operators import bags, directories, listing, routing
from bagwarden.sources.tables import read_table, read_tables


def list_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every directory in every bucket, with its parent and depth."""
    return directories.list_prefixes(read_table(spark, data_dir, "bucket_objects"))


def discover_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bags discovered by the scheduled audit."""
    return bags.discover_bags(read_table(spark, data_dir, "bucket_objects"))


def discover_hidden_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nested and hidden bags that the scheduled audit does not discover."""
    return bags.discover_hidden_bags(read_table(spark, data_dir, "bucket_objects"))


def discover_bags_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover bags using strict matching and summarize their contents."""
    return bags.discover_bags_strict(read_table(spark, data_dir, "bucket_objects"))


def bag_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in each discovered bag, with their metadata."""
    return bags.bag_files(read_table(spark, data_dir, "bucket_objects"))


def decode_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each object's checksums to hex, flagging missing and malformed values."""
    return listing.decode_checksums(read_table(spark, data_dir, "bucket_objects"))


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each event's message and flag whether it triggers an audit."""
    return routing.decode_events(read_table(spark, data_dir, "object_events"))


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each event to a bag by path, falling back to a substring match on bag name, then to all bags."""
    events, objects = read_tables(spark, data_dir, "object_events", "bucket_objects")
    return routing.route_events(
        routing.prepare_events_for_routing(events), bags.discover_bags(objects)
    ).drop("event_time")


def route_events_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each event to its containing bag, matching on directory boundaries."""
    events, objects = read_tables(spark, data_dir, "object_events", "bucket_objects")
    return routing.route_events_strict(events, objects).drop("event_time")
