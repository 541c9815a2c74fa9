"""Tests for persisted audit output, including interrupted, retried and overlapping runs."""

from contextlib import suppress
from datetime import datetime

import pytest

from bagwarden.plans import audit
from bagwarden.plans.audit import AuditStore
from bagwarden.schemas import EVENTS_SCHEMA, LISTING_SCHEMA, RUN_LOG_SCHEMA
from tests.support import (
    Stopped,
    day,
    encoded,
    make_event,
    read_files_recursively,
    make_df,
    listed,
    md5_hex,
    collect_sorted_rows,
)

OBJECTS = [
    listed("good/data/b", b"22"),
    listed("good/data/a", b"1"),
    listed("good/bagit.txt"),
    listed("bad/data/a"),
    listed("bad/data/b", md5_hash=None),
    listed("done/data/a"),
    listed("metadata/f"),
]
GOOD_MANIFEST = (
    f"good/data/a\t{md5_hex(b'1')}\ngood/data/b\t{md5_hex(b'22')}\n".encode()
)


@pytest.fixture
def store(spark, tmp_path):
    return AuditStore(spark, str(tmp_path))


@pytest.fixture
def listing(spark):
    return make_df(spark, LISTING_SCHEMA, OBJECTS * 2)


def stop(*_):
    raise Stopped


def test_bad_checksum_fails_only_affected_bag(listing, store, tmp_path):
    old_manifest = tmp_path / "manifests/B/bad/manifest-md5sum.txt"
    old_manifest.parent.mkdir(parents=True)
    old_manifest.write_text("old")
    result = audit.audit_buckets(listing, store, day(5))
    assert collect_sorted_rows(result.runs, "bag", "status", "records", "bytes") == [
        ("bad", "failed", 0, 0),
        ("done", "written", 1, 1),
        ("good", "written", 2, 3),
        ("metadata/", "empty", 0, 0),
    ]
    assert collect_sorted_rows(result.bad_checksums, "name", "status") == [
        ("bad/data/b", "missing")
    ]
    manifests = read_files_recursively(tmp_path / "manifests")
    assert manifests["B/good/manifest-md5sum.txt"] == GOOD_MANIFEST
    assert manifests["B/bad/manifest-md5sum.txt"] == b"old"
    assert sorted(manifests.values())[0] == b"" and len(manifests) == 4


@pytest.mark.parametrize(
    "step",
    ["history.extend_series", "manifests.publish", "run_log.extend_series", None],
)
def test_resumed_cycle_matches_uninterrupted_cycle(
    spark, listing, store, tmp_path, monkeypatch, step
):
    def resume():
        previous_runs = make_df(
            spark, RUN_LOG_SCHEMA, [("B", "done", day(3)), ("B", "good", day(2))]
        )
        known_runs = previous_runs.union(
            store.history.read().select(*RUN_LOG_SCHEMA.names)
        )
        return audit.resume_cycle(listing, known_runs, store, day(3), day(5))

    if step:
        component, method = step.split(".")
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(getattr(store, component), method, stop)
            resume()
    else:
        resume()

    assert collect_sorted_rows(resume(), "bag", "status", "records") == [
        ("bad", "failed", 0),
        ("done", "already_done", 0),
        ("good", "written", 2),
        ("metadata/", "empty", 0),
    ]
    assert collect_sorted_rows(store.history.read(), "file_name") == [
        ("good/data/a",),
        ("good/data/b",),
    ]
    assert collect_sorted_rows(store.run_log.read(), "bag", "fixity_date") == [
        ("good", day(5)),
        ("metadata/", day(5)),
    ]
    assert store.bad_checksums.read().count() == 1
    assert sorted(read_files_recursively(tmp_path / "manifests").values()) == [
        b"",
        GOOD_MANIFEST,
    ]


def test_manifest_uses_stored_records_when_listing_changes_before_restart(
    spark, listing, store, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(store.manifests, "publish", stop)
        audit.audit_buckets(listing, store, day(5))
    changed_listing = make_df(
        spark,
        LISTING_SCHEMA,
        [listed("good/data/a", b"changed"), listed("good/data/c", crc32c=None)],
    )
    assert collect_sorted_rows(
        audit.audit_buckets(changed_listing, store, day(5)).runs, "bag", "status"
    ) == [("good", "written")]
    assert read_files_recursively(tmp_path / "manifests") == {
        "B/good/manifest-md5sum.txt": GOOD_MANIFEST
    }


def test_separate_bucket_audits_can_share_store_and_run_time(spark, store):
    for bucket in ("B", "C"):
        result = audit.audit_buckets(
            make_df(spark, LISTING_SCHEMA, [listed("a/data/f", bucket=bucket)]),
            store,
            day(5),
        )
        assert collect_sorted_rows(result.records, "bucket") == [(bucket,)]
    assert collect_sorted_rows(store.history.read(), "bucket") == [("B",), ("C",)]


@pytest.mark.parametrize("was_stopped", [False, True])
def test_retrying_old_audit_preserves_newer_manifest(
    spark, store, tmp_path, monkeypatch, was_stopped
):
    def run_audit(content, run_day):
        audit.audit_buckets(
            make_df(spark, LISTING_SCHEMA, [listed("a/data/f", content)]),
            store,
            day(run_day),
        )

    with monkeypatch.context() as patch, suppress(Stopped):
        if was_stopped:
            patch.setattr(store.manifests, "publish", stop)
        run_audit(b"old", 1)
    run_audit(b"new", 2)
    run_audit(b"old", 1)
    assert (
        tmp_path / "manifests/B/a/manifest-md5sum.txt"
    ).read_text() == f"a/data/f\t{md5_hex(b'new')}\n"
    assert store.history.read().count() == store.run_log.read().count() == 2


def test_event_audit_covers_only_affected_bags_and_quarantines_invalid_events(
    spark, listing, store, tmp_path
):
    events = [
        make_event(1, "good/data/a", day(1)),
        make_event(2, "done/data/a", day(1), data=encoded(b"not JSON")),
    ]
    result = audit.audit_for_events(
        make_df(spark, EVENTS_SCHEMA, events * 2), listing, store, day(5)
    )
    assert collect_sorted_rows(result.runs, "bag", "events", "status") == [
        ("good", 1, "written")
    ]
    assert collect_sorted_rows(store.invalid_events.read(), "event_id", "data") == [
        (2, encoded(b"not JSON"))
    ]
    assert read_files_recursively(tmp_path / "manifests") == {
        "B/good/manifest-md5sum.txt": GOOD_MANIFEST
    }


def test_changed_bags_are_logged_even_if_empty_and_not_reaudited(spark, listing, store):
    events = make_df(
        spark,
        EVENTS_SCHEMA,
        [
            make_event(n, f"{bag}/data/a", day(2))
            for n, bag in enumerate(["bad", "gone", "done"])
        ],
    )
    known_runs = make_df(
        spark, RUN_LOG_SCHEMA, [("B", "bad", day(1)), ("B", "done", day(2))]
    )
    audit.audit_changed_bags(events, known_runs, listing, store, day(5))
    assert collect_sorted_rows(
        store.run_log.read(), "bag", "records", "null_checksums"
    ) == [("bad", 2, 1), ("gone", 0, 0)]
    assert (
        audit.audit_changed_bags(
            events, known_runs, listing, store, day(6)
        ).runs.count()
        == 0
    )


def test_folder_audit_computes_checksums_from_file_contents(store, tmp_path):
    payload_dir = tmp_path / "tree/B/good/data"
    payload_dir.mkdir(parents=True)
    (payload_dir / "_check").write_bytes(b"123456789")
    records = audit.audit_folder(str(tmp_path / "tree"), store, day(5)).records
    assert collect_sorted_rows(records, "bucket", "file_name", "file_crc32c") == [
        ("B", "good/data/_check", "e3069283")
    ]


def test_run_time_must_be_timezone_aware():
    with pytest.raises(ValueError):
        audit.get_audit_batch_name(datetime(2024, 1, 1))
