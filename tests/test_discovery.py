"""Tests for bag discovery, directory operations and event routing on small, hand-checkable examples."""

from bagwarden.operators import bags, directories, routing
from bagwarden.schemas import EVENTS_SCHEMA, LISTING_SCHEMA
from tests.support import (
    day,
    encoded,
    make_event,
    make_df,
    listed,
    md5_hex,
    collect_sorted_rows,
)


def make_listing_df(spark, *names):
    return make_df(spark, LISTING_SCHEMA, map(listed, names))


def test_bag_discovery_recurses_until_directory_name_ends_in_data(spark):
    listing = make_listing_df(
        spark,
        "maps/east/data/1",
        "maps/east/data/2",
        "loose/data/a",
        "maps/rawdata/x/data/3",
        "top",
    )
    assert collect_sorted_rows(bags.discover_bags(listing), "bag", "pseudo") == [
        ("loose", False),
        ("maps/east", False),
        ("maps/rawdata/", True),
    ]
    assert collect_sorted_rows(bags.discover_bags(listing, "maps/rawdata/"), "bag") == [
        ("maps/rawdata/x",)
    ]
    assert collect_sorted_rows(
        bags.find_unaudited_objects(listing), "name", "reason"
    ) == [
        ("maps/rawdata/x/data/3", "hidden_payload"),
        ("top", "stray"),
    ]


def test_list_subdirectories_excludes_objects_and_nested_directories(spark):
    listing = make_listing_df(spark, "é/f", "é/b/c/f", "é/b/g", "é//f", "éa/b/f", "top")
    assert collect_sorted_rows(directories.list_subdirectories(listing), "prefix") == [
        ("é/",),
        ("éa/",),
    ]
    assert collect_sorted_rows(
        directories.list_subdirectories(listing, "é/"), "prefix"
    ) == [("é//",), ("é/b/",)]


def test_identical_subtrees_have_equal_digests_regardless_of_path(spark):
    digests = dict(
        collect_sorted_rows(
            directories.directory_digests(make_listing_df(spark, "a/d/f", "b/c/d/f")),
            "prefix",
            "digest",
        )
    )
    leaf_digest = md5_hex(f"f\t{md5_hex(b'x')}\n".encode())
    assert digests["a/d/"] == leaf_digest
    assert digests["a/"] == digests["b/c/"] == md5_hex(f"d/\t{leaf_digest}\n".encode())


def test_digest_line_sort_includes_line_terminators(spark):
    checksum = md5_hex(b"x")
    digests = directories.directory_digests(
        make_listing_df(spark, "f", f"f\t{checksum}")
    )
    assert collect_sorted_rows(digests, "digest") == [
        (md5_hex(f"f\t{checksum}\t{checksum}\nf\t{checksum}\n".encode()),)
    ]


def test_routes_events_with_lenient_and_strict_rules(spark):
    listing = make_listing_df(spark, "map/data/f", "maps/data/f", "zoom/data/f")
    ping_fields = {
        "event_type": "topic.publish",
        "resource_name": "projects/p/topics/t",
    }
    events = [
        make_event(1, "maps/data/in/data/f", day(1)),
        make_event(2, "maps/manifest-md5sum.txt", day(1)),
        make_event(3, "maps/data/manifest-md5sum.txt", day(1)),
        make_event(4, "map/zoom-of-maps.txt", day(1)),
        make_event(5, "stray", day(1)),
        make_event(6, "", day(2), data=encoded(b"{}"), **ping_fields),
        make_event(7, "", day(3), data=encoded(b"run now"), **ping_fields),
    ]
    events = make_df(spark, EVENTS_SCHEMA, events * 2)
    discovered_bags = bags.discover_bags(listing)
    routes = routing.route_events(
        routing.prepare_events_for_routing(events), discovered_bags
    )
    assert collect_sorted_rows(routes, "event_id", "route", "bag") == [
        (1, "path", "maps/data/in"),
        (2, "ignored", None),
        (3, "ignored", None),
        (4, "contained", "maps"),
        (5, "all", None),
        (6, "all", None),
        (7, "invalid", None),
    ]
    assert collect_sorted_rows(
        routing.aggregate_events_by_bag(routes, discovered_bags),
        "bag",
        "events",
        "last_event_time",
    ) == [
        ("map", 2, day(2)),
        ("maps", 3, day(2)),
        ("maps/data/in", 1, day(1)),
        ("zoom", 2, day(2)),
    ]
    assert collect_sorted_rows(
        routing.route_events_strict(events, listing), "event_id", "route", "bag"
    ) == [
        (1, "payload", "maps"),
        (2, "manifest", None),
        (3, "payload", "maps"),
        (4, "tag", "map"),
        (5, "outside", None),
        (6, "ping", None),
        (7, "ping", None),
    ]
