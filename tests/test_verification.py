"""Tests that reconcile the object listing with other sources, using small hand-checkable datasets."""

from bagwarden.operators import coverage, verification
from bagwarden.schemas import (
    ARCHIVED_OBJECTS_SCHEMA,
    BUCKETS_SCHEMA,
    EVENTS_SCHEMA,
    LISTING_SCHEMA,
    RECORDS_SCHEMA,
)
from tests.support import (
    day,
    make_event,
    make_df,
    listed,
    md5_hex,
    record,
    collect_sorted_rows,
)

BUCKET_ROWS = [("B", "t", None, True, None), ("M", "t", None, False, "B")]


def test_corrupted_source_is_not_copied_to_mirror(spark):
    # The "rotten" content simulates silent corruption: bytes that changed without an upload.
    contents = {
        "lagging": (b"good", b"older"),
        "rotten": (b"rotten", b"good"),
        "only-rotten": (b"rotten", None),
    }
    listing = [
        listed(f"a/data/{name}", content, bucket)
        for name, replica_contents in contents.items()
        for bucket, content in zip("BM", replica_contents, strict=True)
        if content
    ]
    records = [
        record(f"a/data/{name}", md5_hex(content), run_day, file_updated_date=day(1))
        for name, (source_content, _) in contents.items()
        for run_day, content in [(2, b"good"), (3, source_content)]
    ]
    repairs_df = verification.plan_mirror_repairs(
        make_df(spark, BUCKETS_SCHEMA, BUCKET_ROWS),
        make_df(spark, LISTING_SCHEMA, listing),
        make_df(spark, RECORDS_SCHEMA, records),
    )
    assert collect_sorted_rows(repairs_df, "name", "action") == [
        ("a/data/lagging", "copy_to_mirror"),
        ("a/data/only-rotten", "review"),
        ("a/data/rotten", "restore_source"),
    ]


def test_unaudited_source_does_not_overwrite_mirror(spark):
    listing = [
        listed("a/data/both", b"unknown"),
        listed("a/data/both", b"good", "M"),
        listed("a/data/new", b"new"),
    ]
    records = [
        record("a/data/both", md5_hex(b"good"), 2, bucket="M", file_updated_date=day(1))
    ]
    repairs_df = verification.plan_mirror_repairs(
        make_df(spark, BUCKETS_SCHEMA, BUCKET_ROWS),
        make_df(spark, LISTING_SCHEMA, listing),
        make_df(spark, RECORDS_SCHEMA, records),
    )
    assert collect_sorted_rows(
        repairs_df, "name", "audited_md5", "mirror_audited_md5", "action"
    ) == [
        ("a/data/both", None, md5_hex(b"good"), "review"),
        ("a/data/new", None, None, "copy_to_mirror"),
    ]


def test_blocked_since_is_no_earlier_than_last_fully_hashed_run(spark):
    listing = [
        listed(f"{bag}/data/bad", md5_hash=None, updated=day(5))
        for bag in ("earlier", "later", "never")
    ]
    listing += [listed("later/data/fine", b"123"), listed("sound/data/f")]
    runs = [
        ("earlier", 3, "m"),
        ("later", 7, "m"),
        ("later", 9, "m"),
        ("later", 9, None),
        ("sound", 9, "m"),
    ]
    records = [
        record("f", md5, run_day, bag=bag, file_crc32c="c")
        for bag, run_day, md5 in runs
    ]
    blocked_df = coverage.find_blocked_bags(
        make_df(spark, LISTING_SCHEMA, listing * 2),
        make_df(spark, RECORDS_SCHEMA, records),
    )
    assert collect_sorted_rows(
        blocked_df,
        "bag",
        "files",
        "bytes",
        "bad_files",
        "first_bad_upload",
        "last_run",
        "blocked_since",
    ) == [
        ("earlier", 1, 1, 1, day(5), day(3), day(5)),
        ("later", 2, 4, 1, day(5), day(9), day(7)),
        ("never", 1, 1, 1, day(5), None, day(5)),
    ]


def test_finds_missing_and_stale_manifests(spark):
    listing = [
        *(listed(f"{bag}/data/f", b"now") for bag in ("current", "old", "none")),
        listed(
            "current/manifest-md5sum.txt",
            f"current/data/f\t{md5_hex(b'now')}\n".encode(),
        ),
        listed(
            "old/manifest-md5sum.txt", f"old/data/f\t{md5_hex(b'before')}\n".encode()
        ),
    ]
    stale_df = verification.find_stale_manifests(
        make_df(spark, LISTING_SCHEMA, listing)
    )
    assert collect_sorted_rows(stale_df, "bag", "verdict") == [
        ("none", "missing"),
        ("old", "stale"),
    ]


def test_change_is_confirmed_only_by_event_with_matching_generation(spark):
    listing = [
        listed("heard"),
        listed("vague"),
        listed("replaced", id="B/replaced/2"),
        listed("quiet", bucket="M"),
    ]
    events = [
        make_event(1, "heard", day(1)),
        make_event(2, "vague", day(1), attributes=None),
        make_event(3, "replaced", day(1)),
    ]
    missing_events_df = coverage.find_missing_events(
        make_df(spark, BUCKETS_SCHEMA, BUCKET_ROWS),
        make_df(spark, LISTING_SCHEMA, listing),
        make_df(
            spark, ARCHIVED_OBJECTS_SCHEMA, [listed("replaced", archived_at=day(1))]
        ),
        make_df(spark, EVENTS_SCHEMA, events),
        since=day(1),
    )
    assert collect_sorted_rows(missing_events_df, "id", "event_type", "verdict") == [
        ("B/replaced/1", "object.archive", "lost"),
        ("B/replaced/2", "object.finalize", "lost"),
        ("B/vague/1", "object.finalize", "unconfirmed"),
    ]
