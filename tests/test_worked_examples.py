"""Query tests on small synthetic inputs with hand-computed results, covering every verdict, boundary and tie-breaker."""

import hashlib
from datetime import UTC, date, datetime, timedelta

import pytest

from bagwarden.operators.bags import discover_requested_bags
from bagwarden.plans.repairs import ManifestReconciliation
from bagwarden.queries import get_all_queries
from bagwarden.schemas import (
    LISTING_SCHEMA,
    RECORDS_SCHEMA,
    RUN_LOG_SCHEMA,
    STORED_MANIFESTS_SCHEMA,
    STRING,
    build_schema,
)
from tests.support import (
    day,
    encoded,
    make_event,
    make_df,
    listed,
    md5_hex,
    record,
    collect_sorted_rows,
    write_tables,
)

ONE_MICROSECOND = timedelta(microseconds=1)
X, Y, Z = (md5_hex(content) for content in (b"x", b"y", b"z"))


@pytest.fixture
def ask(spark, tmp_path):
    """Provide a helper that runs a query on the given tables and returns sorted rows, optionally selecting columns."""

    def run_query(query_name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        return collect_sorted_rows(
            get_all_queries()[query_name](spark, write_tables(tmp_path, tables)),
            *columns,
        )

    return run_query


def make_duplicated_listing(*names: str) -> list[dict]:
    return [listed(name) for name in names * 2]


def utc_datetime(month: int, day_of_month: int = 1, hour: int = 0) -> datetime:
    return datetime(2024, month, day_of_month, hour, tzinfo=UTC)


def make_fixity_log_row(run_time: datetime, bag: str = "x", bucket: str = "B") -> dict:
    return {"bucket": bucket, "bag": bag, "fixity_date": run_time}


def make_bucket_row(
    name: str, schedule: str | None = None, mirror_of: str | None = None
) -> dict:
    return {
        "bucket": name,
        "topic": "t",
        "audit_schedule": schedule,
        "change_triggers": True,
        "mirror_of": mirror_of,
    }


def test_manifest_lines_are_in_byte_order_and_skip_failed_bags(ask):
    listing = [
        *make_duplicated_listing(
            "a/data/𝒜", "a/data/￮", "a/data/B", "a/data/a", "b/data/f"
        ),
        listed("b/data/g", crc32c="?"),
    ]
    assert ask("manifest_lines", bucket_objects=listing) == [
        ("B", "a", line_no, f"a/data/{file}\t{X}")
        for line_no, file in enumerate("Ba￮𝒜", start=1)
    ]


def test_list_prefixes_counts_empty_segments_and_directory_markers(ask):
    assert ask(
        "list_prefixes",
        "prefix",
        "parent",
        "depth",
        bucket_objects=make_duplicated_listing("a//b", "/x", "top", "A/"),
    ) == [
        ("/", "", 1),
        ("A/", "", 1),
        ("a/", "", 1),
        ("a//", "a/", 2),
    ]


def test_hidden_bag_discovery_descends_one_nesting_level(ask):
    listing = make_duplicated_listing(
        "a/data/b/data/f",
        "a/data/b/data/c/data/g",
        "c/olddata/x/data/f",
        "a/data/data/f",
    )
    assert ask(
        "discover_hidden_bags",
        bucket_objects=listing
        + make_duplicated_listing("a/data/mydata/f", "plain/data/f"),
    ) == [
        ("B", "a/data/", "a/data", False, 1),
        ("B", "a/data/", "a/data/b", False, 2),
        ("B", "a/data/", "a/data/mydata/", True, 0),
        ("B", "c/olddata/", "c/olddata/x", False, 1),
    ]


def test_start_prefix_can_end_anywhere_in_object_name(spark):
    expected = {
        "": "a",
        "a/da": "a",
        "a/data": "a",
        "a/data/": "a/data/b",
        "a/data/b/d": "a/data/b",
    }
    prefixes = [*expected, "a/data/b/data/", "A", "a%", "a/data/c"]
    requests_df = make_df(
        spark,
        build_schema(bucket=STRING, start_prefix=STRING),
        [*(("B", p) for p in prefixes * 2), ("C", "")],
    )
    bags_df = discover_requested_bags(
        make_df(
            spark, LISTING_SCHEMA, make_duplicated_listing("a/data/b/data/f", "a/info")
        ),
        requests_df,
    )
    assert collect_sorted_rows(bags_df) == sorted(
        ("B", *pair) for pair in expected.items()
    )


def test_strict_bag_discovery_requires_directory_named_exactly_data(ask):
    listing = make_duplicated_listing(
        "c/olddata/x/data/f",
        "a/data/b/data/f",
        "data/f",
        "/data/f",
        "mydata/f",
        "a/Data/f",
    )
    assert ask(
        "discover_bags_strict",
        bucket_objects=[*listing, listed("a/data/", b"", updated=day(3))],
    ) == [
        ("B", "a", 2, 1, day(3)),
        ("B", "c/olddata/x", 1, 1, day(1)),
    ]


def test_bag_files_match_prefixes_literally(ask):
    listing = make_duplicated_listing(
        "a%/data/",
        "a%/data/b/data/_f",
        "ab/info",
        "mydata//data/f",
        "mydata/f",
        "c/olddata/x/data/f",
    )
    assert ask("bag_files", "bag", "relative_path", bucket_objects=listing) == [
        ("a%", ""),
        ("a%", "b/data/_f"),
        ("mydata/", "f"),
    ]


def test_decode_events_validates_json_regardless_of_size(ask):
    valid_payloads = [
        "[" * 2000 + "]" * 2000,
        "9" * 2000,
        '{"' + "k" * 60_000 + '":1}',
        '"' + "\\n" * 100_000 + '"',
    ]
    payloads = [
        *valid_payloads,
        "[" * 2000 + "]" * 1999,
        '"a" "b"',
        '"\\x"',
        '["a\t","b"]',
    ]
    events = [
        make_event(event_id, "f", day(1), data=encoded(payload.encode()))
        for event_id, payload in enumerate(payloads)
    ]
    states = ask("decode_events", "event_id", "payload_state", object_events=events)
    assert states == list(enumerate(["filled"] * 4 + ["invalid"] * 4))


def test_operation_counts_include_runs_without_operations(ask):
    records = [record("f", None, 1), *(record(name, "a", 2) for name in "fghi")]
    records += [
        record("f", "a", 3),
        record("g", "b", 3),
        record("j", "a", 3),
        record("k", "a", None),
    ]
    assert [row[2:] for row in ask("operation_counts", file_records=records * 2)] == [
        (day(1), 0, 0, 0, 0, None),
        (day(2), 4, 0, 0, 0, 1.0),
        (day(3), 1, 2, 1, 1, 0.8),
    ]


def test_run_versions_are_ordered_by_date_nulls_first(ask):
    records = [
        record("f", "a", 5),
        record("f", "a", 5),
        record(None, "a", 2),
        record("f", "a", None),
    ]
    records += [record("f", "a", 1, bag=None), record("f", "a", 1, bag="")]
    assert [row[1:] for row in ask("run_versions", file_records=records)] == [
        (None, day(1), 1, None, 1, 1),
        ("", day(1), 1, None, 1, 1),
        ("x", None, 1, None, 1, 1),
        ("x", day(2), 2, None, 1, 0),
        ("x", day(5), 3, day(2), 2, 1),
    ]


def test_file_presence_has_one_row_per_file_and_run(ask):
    records = [
        record("f", "a", 1),
        record("f", "b", 1),
        record("f", None, 1),
        record("g", None, 2),
    ]
    assert [row[2:] for row in ask("file_presence", file_records=records)] == [
        ("f", day(1), "present", "b"),
        ("f", day(2), "absent", None),
        ("g", day(1), "absent", None),
        ("g", day(2), "unhashed", None),
    ]


def test_file_lifecycles_count_each_disappearance(ask):
    records = [
        record("f", "a", 1),
        record("f", None, 2),
        record("f", "a", 3),
        record("f", "c", 3),
    ]
    records += [record("g", "a", 2), record("g", "a", 4), record("unhashed", None, 4)]
    assert [row[2:] for row in ask("file_lifecycles", file_records=records)] == [
        ("f", day(1), day(3), 2, 2, "c", 2, False),
        ("g", day(2), day(4), 2, 1, "a", 1, True),
    ]


def test_changes_between_dates_ignore_reverted_changes(ask):
    runs = {
        utc_datetime(4, 15): {"back": "a", "gone": "a", "edited": "a"},
        utc_datetime(6): {"back": "b"},
        utc_datetime(10, 15): {"back": "a", "new": "a", "edited": "b"},
        utc_datetime(10, 15) + ONE_MICROSECOND: {"late": "a"},
    }
    records = [
        record(name, md5, 0, fixity_date=run_time)
        for run_time, files in runs.items()
        for name, md5 in files.items()
    ]
    assert [row[2:] for row in ask("changes_between_dates", file_records=records)] == [
        ("edited", "a", "b", "NEW_VERSION_UPLOADED"),
        ("gone", "a", None, "FILE_DELETED"),
        ("new", None, "a", "FILE_CREATED"),
    ]


def test_monthly_holdings_forward_fill_latest_run_per_bag(ask):
    records = [
        record(
            "f", "a", 0, fixity_date=utc_datetime(3) - ONE_MICROSECOND, file_size=size
        )
        for size in (5, 7)
    ]
    records += [
        record("g", "a", 0, fixity_date=utc_datetime(4), file_size=None),
        record("h", None, 0, fixity_date=utc_datetime(4)),
    ]
    records += [
        record("f", "a", 0, fixity_date=utc_datetime(12, 31), bag="y", file_size=3)
    ]
    expected = [(0, 0, 0)] + [(1, 1, 7)] * 2 + [(1, 1, 0)] * 8 + [(2, 2, 3)]
    assert ask("monthly_holdings", file_records=records) == [
        ("B", date(2024, month, 1), *totals)
        for month, totals in enumerate(expected, start=1)
    ]


def test_listing_drift_returns_first_matching_verdict(ask):
    records = [
        record(f"x/data/{name}", X, 1)
        for name in ("same", "missing", "changed", "unhashed")
    ]
    listing = [
        *make_duplicated_listing("x/data/same", "x/data/new"),
        listed("x/data/changed", b"y"),
    ]
    listing += [
        listed(f"x/data/{name}", md5_hash="?") for name in ("unhashed", "unhashed-new")
    ]
    assert [
        row[2:]
        for row in ask("listing_drift", file_records=records, bucket_objects=listing)
    ] == [
        ("x/data/changed", X, Y, "changed"),
        ("x/data/missing", X, None, "missing"),
        ("x/data/new", None, X, "new"),
        ("x/data/unhashed", X, None, "unverifiable"),
        ("x/data/unhashed-new", None, None, "unverifiable"),
    ]


def test_silent_corruption_is_detected_across_gaps_and_conflicting_records(ask):
    records = [
        record("f", "a", 1),
        record("f", "a", 2),
        record("f", "z", 2),
        record("f", "b", 4),
        record("f", "b", 5),
    ]
    records += [
        record("uploaded", "a", 1),
        record("uploaded", "b", 3, file_updated_date=day(2)),
    ]
    assert ask("silent_corruption", file_records=records) == [
        ("B", "x", "f", day(0), day(4), day(1), "a", "b")
    ]


def test_incomplete_runs_require_same_upload_in_previous_and_next_run(ask):
    records = [
        record(name, "a", run_day)
        for name in ("g", "f", "kept", "unhashed")
        for run_day in (1, 3)
    ]
    records += [
        record("kept", "a", 2),
        record("unhashed", None, 2),
        record("edited", "a", 1),
        record("edited", "b", 3),
    ]
    records += [
        record("again", "a", 1),
        record("again", "a", 3, file_updated_date=day(2)),
    ]
    assert ask("incomplete_runs", file_records=records) == [
        ("B", "x", day(2), 2, "f", 2)
    ]


def test_record_conflicts_count_null_as_a_value(ask):
    records = (
        [record("repeat", None, 1)] * 2
        + [record("alone", "a", 1)]
        + [record("undated", "a", None)] * 2
    )
    records += [
        record("f", "a", 1),
        record("f", "a", 1),
        record("f", None, 1, file_size=2),
    ]
    assert ask(
        "record_conflicts",
        "file_name",
        "records",
        "variants",
        "differing",
        file_records=records,
    ) == [
        ("f", 3, 2, "file_size,file_md5sum"),
        ("repeat", 2, 1, ""),
    ]


def test_checksum_conflicts_ignore_nulls_and_are_case_sensitive(ask):
    records = [
        record("f", "sized", 1, file_size=1),
        record("f", "sized", 1, bucket="C", file_size=9),
    ]
    records += [
        record(None, "summed", None, file_size=None, file_crc32c=crc) for crc in "aA"
    ]
    records += [
        record("f", "sound", 1, file_crc32c="a"),
        record("g", "sound", 1, file_size=None),
    ]
    assert ask("checksum_disagreements", file_records=records) == [
        ("sized", 2, 0, 1, 9, 2),
        ("summed", 0, 2, None, None, 0),
    ]


def test_verify_stored_content_returns_first_matching_verdict(ask):
    check_input = b"123456789"
    listing = [
        listed("ok", check_input, md5_hash=None),
        listed("size_mismatch", b"1"),
        listed("checksum_mismatch", check_input, crc32c="AAAAAA=="),
        listed("unverifiable", check_input, crc32c="?", md5_hash=None),
    ]
    contents = dict.fromkeys(
        [*(row["name"] for row in listing), "unlisted"], check_input
    ) | {"unreadable": None}
    content_rows = [
        {"bucket": "B", "name": name, "updated": day(1), "content": content}
        for name, content in contents.items()
    ]
    assert ask(
        "verify_stored_content",
        object_contents=content_rows,
        bucket_objects=listing * 2,
    ) == [
        (
            "B",
            name,
            *((9, md5_hex(check_input), "e3069283") if contents[name] else [None] * 3),
            name,
        )
        for name in sorted(contents)
    ]


def test_verify_deposit_manifests_returns_first_matching_verdict_per_line(ask):
    lines = [
        f"{X.upper()} \tdata/%2525\r",
        "",
        f"{Y} data/f",
        f"{X} data/f ",
        f"{X}\tdata/blank",
        f"{X}data/f",
    ]
    deposit = {
        "deposit_id": 1,
        "bucket": "B",
        "bag": "a",
        "received_at": day(1),
        "body": "\n".join(lines),
    }
    listing = [
        *make_duplicated_listing("a/data/%25", "a/data/f"),
        listed("a/data/blank", md5_hash=None),
    ]
    deposits = [deposit, {**deposit, "deposit_id": 2, "body": None}]
    assert ask(
        "verify_deposit_manifests", deposit_manifests=deposits, bucket_objects=listing
    ) == [
        (1, 1, "a/data/%25", X, X, "ok"),
        (1, 3, "a/data/f", Y, X, "mismatch"),
        (1, 4, "a/data/f ", X, None, "missing"),
        (1, 5, "a/data/blank", X, None, "unverifiable"),
        (1, 6, None, None, None, "malformed"),
        (2, 0, None, None, None, "malformed"),
    ]


def test_compare_mirrors_uses_fields_present_on_both_sides(ask):
    overrides_by_name = {
        "not_mirrored": [{}, None],
        "only_in_mirror": [None, {}],
        "different": [{}, {"size": 2}],
        "different/crc": [{}, {"crc32c": "AAAAAA=="}],
        "unverifiable": [{"crc32c": None}, {"md5_hash": None}],
        "same": [{"md5_hash": "+/8=", "crc32c": None}, {"md5_hash": "-_8="}],
    }
    listing = [
        listed(f"a/data/{name}", bucket=bucket, **overrides)
        for name, replica_overrides in overrides_by_name.items()
        for bucket, overrides in zip("BM", replica_overrides, strict=True)
        if overrides is not None
    ]
    tables = {
        "bucket_objects": [*listing, listed("a/tag")],
        "archive_buckets": [make_bucket_row("M", mirror_of="B")],
    }
    assert ask("compare_mirrors", "name", "verdict", **tables) == [
        (f"a/data/{name}", name.partition("/")[0]) for name in sorted(overrides_by_name)
    ]


def test_unrecorded_versions_count_runs_from_upload_inclusive_to_removal_exclusive(ask):
    def make_version(version_id: str, start_day: float, end_day: float) -> dict:
        return listed(
            "x/data/in/data/f",
            id=version_id,
            updated=day(start_day),
            archived_at=day(end_day),
        )

    archived = [
        make_version("recorded", 0, 9),
        make_version("missed", 2, 4),
        make_version("brief", 2.1, 2.9),
    ]
    records = [record("other", "a", run_day) for run_day in (1, 2, 3, 4)]
    records += [
        record("other", "a", 3, bag="x/data/in"),
        record("x/data/in/data/f", None, None, bag=None),
    ]
    tables = {
        "archived_objects": [*archived, listed("x/tag", archived_at=day(9))],
        "file_records": records * 2,
    }
    assert ask("unrecorded_versions", "id", "runs_missed", **tables) == [
        ("brief", 0),
        ("missed", 3),
    ]


def test_scheduled_audit_must_run_in_half_open_24h_window_from_due_time(ask):
    run_times = [
        utc_datetime(8, 1, 8),
        utc_datetime(9, 1, 8),
        utc_datetime(10, 2, 8) - ONE_MICROSECOND,
        utc_datetime(11, 1, 8) - ONE_MICROSECOND,
        utc_datetime(11, 2, 8),
    ]
    tables = {
        "run_log": [
            make_fixity_log_row(run_time, bucket=bucket)
            for run_time in run_times
            for bucket in ("B", "unscheduled", "unknown")
        ],
        "archive_buckets": [
            make_bucket_row("B", schedule=""),
            make_bucket_row("unscheduled"),
        ],
    }
    assert ask("missed_scheduled_audits", **tables) == [
        ("B", "x", utc_datetime(11, 1, 8), run_times[3], run_times[4]),
        ("B", "x", utc_datetime(12, 1, 8), run_times[4], None),
    ]


def test_missed_audit_is_backfilled_from_versions_as_of_due_time(ask):
    due_at = utc_datetime(12, 1, 8)

    def make_archived(
        name: str, content: bytes, archived_at: datetime, version: str = "1"
    ) -> dict:
        return listed(
            f"x/data/{name}", content, id=f"{name}/{version}", archived_at=archived_at
        )

    tables = {
        "archive_buckets": [make_bucket_row("B", schedule="monthly")],
        "run_log": [make_fixity_log_row(utc_datetime(11, 15))],
        "bucket_objects": [
            *make_duplicated_listing("x/data/tied", "x/tag", "xy/data/f"),
            listed("x/data/fresh", updated=due_at, md5_hash="?"),
            listed("x/data/replaced", updated=due_at + ONE_MICROSECOND),
        ],
        "archived_objects": [
            make_archived("replaced", b"y", due_at + ONE_MICROSECOND),
            make_archived("removed", b"y", due_at),
            make_archived("tied", b"y", due_at + ONE_MICROSECOND),
            make_archived("fresh", b"y", due_at + ONE_MICROSECOND),
            make_archived("twins", b"y", due_at + ONE_MICROSECOND, "9"),
            make_archived("twins", b"z", due_at + ONE_MICROSECOND, "10"),
        ],
    }
    assert ask(
        "backfill_missed_audits",
        "file_name",
        "file_md5sum",
        "fixity_date",
        "source_kind",
        **tables,
    ) == [
        ("x/data/fresh", None, due_at, "live"),
        ("x/data/replaced", Y, due_at, "archived"),
        ("x/data/tied", X, due_at, "live"),
        ("x/data/twins", Z, due_at, "archived"),
    ]


def test_manifest_is_reconciled_with_latest_run_as_of_upload(spark, tmp_path):
    def make_manifest(bag: str, body: str | None) -> dict:
        return {
            "bucket": "B",
            "name": f"{bag}/manifest-md5sum.txt",
            "updated": day(2),
            "body": body,
        }

    lines = [
        f"same\t{X}",
        f"same\t{Y}",
        "",
        f"t\tab \t{X}",
        f"edited\t{Y}",
        f"\t{X}",
        f"upper\t{X.upper()}",
    ]
    manifests = [
        make_manifest("x", "\n".join(lines)),
        make_manifest("", ""),
        make_manifest("new", ""),
        make_manifest("unread", None),
    ]
    records = [record(name, X, 2) for name in ("same", "edited", "upper")] + [
        record("f", X, 1, bag="")
    ]
    records += [
        record("old", X, 1),
        record("later", X, 3),
        record("unhashed", None, 2),
        record("f", X, 3, bag="new"),
    ]
    job = ManifestReconciliation(spark, str(tmp_path))
    run_log_df = make_df(spark, RUN_LOG_SCHEMA, [make_fixity_log_row(day(1), "unread")])
    findings_df = job.run(
        make_df(spark, STORED_MANIFESTS_SCHEMA, manifests),
        make_df(spark, RECORDS_SCHEMA, records),
        run_log_df,
        "first",
    )
    assert [row[1:] for row in collect_sorted_rows(findings_df)] == [
        ("", "f", day(1), None, X, "not_in_manifest"),
        ("x", "edited", day(2), Y, X, "different"),
        ("x", "t\tab ", day(2), X, None, "not_recorded"),
        ("x", "upper", day(2), None, X, "not_in_manifest"),
    ]
    assert collect_sorted_rows(
        job.malformed_lines.read(), "line_no", "malformed_line"
    ) == [(6, lines[5]), (7, lines[6])]
    assert collect_sorted_rows(job.set_aside.read(), "name", "reason") == [
        ("new/manifest-md5sum.txt", "no_run"),
        ("unread/manifest-md5sum.txt", "unreadable"),
    ]


def test_event_audit_lag_uses_next_run_of_innermost_bag(ask):
    events = [
        make_event(1, "x/data/f", day(1)),
        make_event(2, "x/data/f", day(1) + ONE_MICROSECOND),
        make_event(3, "x/data/f", day(3)),
    ]
    events += [
        make_event(4, "x/data/in/data/f", day(1)),
        make_event(5, "x/data/manifest-md5sum.txt", day(1)),
    ]
    tables = {
        "object_events": events * 2,
        "file_records": [record("f", "a", 1)],
        "run_log": [make_fixity_log_row(day(2))],
    }
    assert ask(
        "event_audit_lag", "event_id", "bag", "next_run", "lag_micros", **tables
    ) == [
        (1, "x", day(1), 0),
        (2, "x", day(2), 86_399_999_999),
        (3, "x", None, None),
        (4, "x/data/in", None, None),
    ]


def test_spot_check_samples_five_percent_per_bag_rounded_up(ask):
    files_by_bag = {
        bag: [f"{bag}/data/{n}" for n in range(size)]
        for bag, size in [("a", 1), ("b", 20), ("c", 21)]
    }
    a, b, c = (
        sorted(names, key=lambda n: hashlib.sha256(f"2025-01/B/{n}".encode()).digest())
        for names in files_by_bag.values()
    )
    listing = make_duplicated_listing(*a, *b, *c, "b/data/", "only-marker/data/")
    assert ask(
        "spot_check_sample",
        "bag",
        "draw_no",
        "name",
        "bag_size",
        bucket_objects=listing,
    ) == [
        ("a", 1, a[0], 1),
        ("b", 1, b[0], 20),
        ("c", 1, c[0], 21),
        ("c", 2, c[1], 21),
    ]


def test_restore_plan_prefers_same_name_then_bucket_then_live_then_latest_then_min_id(
    ask,
):
    lost_files = ["name", "bucket", "live", "newest", "least", "none"]
    records = [record(name, md5_hex(name.encode()), 1) for name in lost_files] + [
        record(None, None, 2)
    ]

    def make_copy(
        content: str, version_id: str, name: str | None = None, **overrides: object
    ) -> dict:
        return listed(
            name or version_id,
            content.encode(),
            id=version_id,
            archived_at=day(9),
            **overrides,
        )

    archived = [
        make_copy("name", "a", name="name"),
        make_copy("bucket", "c"),
        make_copy("live", "e", updated=day(5)),
    ]
    listing = [
        make_copy("name", "b"),
        make_copy("bucket", "d", name="bucket", bucket="C"),
        make_copy("live", "f"),
    ]
    listing += [
        make_copy("newest", "g"),
        make_copy("newest", "h", updated=day(2)),
        make_copy("least", "10"),
        make_copy("least", "9"),
    ]
    tables = {
        "file_records": records,
        "archived_objects": archived,
        "bucket_objects": listing,
    }
    assert ask(
        "restore_plan", "file_name", "lost_at", "source_kind", "source_id", **tables
    ) == [
        ("bucket", day(2), "archived", "c"),
        ("least", day(2), "live", "10"),
        ("live", day(2), "live", "f"),
        ("name", day(2), "archived", "a"),
        ("newest", day(2), "live", "h"),
        ("none", day(2), "none", None),
    ]


def test_duplicates_match_on_md5_and_size_and_first_copy_per_bucket_is_not_redundant(
    ask,
):
    listing = [
        listed("a", size=5, md5_hash="+/8="),
        listed("b", size=5, md5_hash="-_8=", updated=day(0)),
    ]
    listing += [
        listed("a", bucket="C", size=5, md5_hash="+/8="),
        listed("longer", size=6, md5_hash="+/8="),
    ]
    listing += [
        listed("empty", b""),
        listed("empty too", b""),
        listed("u", md5_hash=None),
        listed("v", md5_hash=None),
    ]
    assert ask("duplicate_content", bucket_objects=listing * 2) == [
        ("fbff", 5, 3, 2, 5, day(0))
    ]


def test_only_cross_bucket_copies_count_as_replicas(ask):
    listing = [
        *make_duplicated_listing("a/data/safe", "safe/data/f"),
        listed("stray", bucket="C"),
        listed("a/data/empty", b""),
    ]
    listing += [
        listed("a/data/one", b"123"),
        listed("a/data/two", b"123"),
        listed("b/data/f", md5_hash="?"),
    ]
    assert ask("single_copy_bags", bucket_objects=listing) == [
        ("B", "a", 3, 2, 6, 0),
        ("B", "b", 1, 0, 0, 1),
    ]


def test_directory_usage_rolls_up_at_every_level(ask):
    archived = [
        listed("old/", b"12345", id=version_id, archived_at=day(2))
        for version_id in "12"
    ]
    assert ask(
        "directory_usage",
        bucket_objects=make_duplicated_listing("a//b", "a/c", "top"),
        archived_objects=archived,
    ) == [
        ("B", "", 3, 3, 2, 10),
        ("B", "a/", 2, 2, 0, 0),
        ("B", "a//", 1, 1, 0, 0),
        ("B", "old/", 0, 0, 2, 10),
    ]


def test_names_collide_by_unicode_normalization_or_case_within_bucket(ask):
    listing = [
        *make_duplicated_listing("é", "é", "F", "f", "f ", "g"),
        listed("G", bucket="C"),
    ]
    assert [row[1:] for row in ask("name_collisions", bucket_objects=listing)] == [
        ("F", "f", 2, "case"),
        ("é", "é", 2, "unicode"),
        ("f", "f", 2, "case"),
        ("é", "é", 2, "unicode"),
    ]


def test_bag_clustering_is_transitive_and_ignores_empty_files(ask):
    contents_by_bag = {
        ("A", "z"): [b"1"],
        ("B", "a"): [b"1", b"2"],
        ("B", "b"): [b"2", b""],
        ("B", "c"): [b""],
    }
    listing = [
        listed(f"{bag}/data/{c}", c, bucket)
        for (bucket, bag), contents in contents_by_bag.items()
        for c in contents
    ]
    assert ask("bag_families", bucket_objects=listing) == [
        ("A", "z", "A", "z", 3),
        ("B", "a", "A", "z", 3),
        ("B", "b", "A", "z", 3),
        ("B", "c", "B", "c", 1),
    ]
