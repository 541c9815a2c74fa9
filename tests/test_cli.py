"""End-to-end tests that chain CLI commands into typical operator workflows."""

import json

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from bagwarden.cli import EXIT_BAGS_FAILED, main
from bagwarden.schemas import LISTING_SCHEMA
from tests.support import (
    make_arrow_table,
    day,
    make_event,
    make_event_json,
    read_files_recursively,
    listed,
    md5_hex,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def run(spark):
    return lambda command: main(command.split())


def test_builds_change_log_from_imported_inventories(spark, run, tmp_path):
    store_dir = tmp_path / "store"
    for month, content in [(1, b"old"), (2, b"new")]:
        inventory_path = tmp_path / f"{month}.csv"
        data_dir = tmp_path / f"data-{month}"
        pyarrow.csv.write_csv(
            make_arrow_table(LISTING_SCHEMA, [listed("a/data/f", content)]),
            inventory_path,
        )
        assert run(f"import-listing --files {inventory_path} --data {data_dir}") == 0
        assert (
            run(
                f"audit --data {data_dir} --store {store_dir} --run-time 2024-0{month}-01T08:00"
            )
            == 0
        )

    run(f"query file_changes --data {store_dir} --output {tmp_path}/changes")
    assert collect_sorted_rows(pq.read_table(tmp_path / "changes"), "operation") == [
        ("FILE_CREATED",),
        ("NEW_VERSION_UPLOADED",),
    ]
    run(
        f"query manifest_as_of --data {store_dir} --moment 2024-01-15 --output {tmp_path}/january"
    )
    assert collect_sorted_rows(pq.read_table(tmp_path / "january"), "file_md5sum") == [
        (md5_hex(b"old"),)
    ]
    run(f"setup --store {store_dir} --database from_inventories")
    assert collect_sorted_rows(
        spark.table("from_inventories.current_manifest"), "file_md5sum"
    ) == [(md5_hex(b"new"),)]


def test_exit_code_reports_failed_bags(run, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", {"bucket_objects": [listed("a/data/f", crc32c=None)]}
    )
    time_args = "--cycle-start 2024-01-01 --run-time 2024-01-02"
    assert (
        run(f"resume --data {data_dir} --store {tmp_path}/store {time_args}")
        == EXIT_BAGS_FAILED
    )


def test_imported_history_can_be_streamed_and_compacted(run, tmp_path):
    records = [
        {"bucket": "B", "bag": "a", "file_name": "f", "fixity_date": day(n).isoformat()}
        for n in (1, 2, 3)
    ]
    (tmp_path / "export.json").write_text(
        "".join(json.dumps(record) + "\n" for record in records)
    )
    run(
        f"import-history --files {tmp_path}/export.json --store {tmp_path}/store --batch old"
    )
    run(f"watch current-manifest --data {tmp_path}/store --store {tmp_path}/current")
    assert collect_sorted_rows(
        pq.read_table(tmp_path / "current/files"), "fixity_date"
    ) == [(day(3),)]
    run(f"compact --data {tmp_path}/store --output {tmp_path}/small")
    assert collect_sorted_rows(
        pq.read_table(tmp_path / "small/file_records.parquet"), "fixity_date"
    ) == [(day(1),), (day(3),)]


def test_manifests_are_written_to_specified_directory(run, tmp_path):
    tables = {
        "bucket_objects": [listed("a/data/100%")],
        "object_events": [make_event(1, "a/data/100%", day(1))],
    }
    path_args = (
        f"--data {write_tables(tmp_path / 'data', tables)} --manifests {tmp_path}/out"
    )
    run(f"publish {path_args} --rfc8493")
    run(f"audit-events {path_args} --store {tmp_path}/store --run-time 2024-01-02")
    assert (
        tmp_path / "out/B/a/manifest-md5.txt"
    ).read_text() == f"{md5_hex(b'x')}  data/100%25\n"
    assert (
        tmp_path / "out/B/a/manifest-md5sum.txt"
    ).read_text() == f"a/data/100%\t{md5_hex(b'x')}\n"


def test_rfc8493_export_reports_skipped_bags(run, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", {"bucket_objects": [listed("a/data/f", md5_hash=None)]}
    )
    run(f"publish --data {data_dir} --manifests {tmp_path}/out --rfc8493")
    [report_path] = (tmp_path / "out/_reports").iterdir()
    assert collect_sorted_rows(pq.read_table(report_path)) == [
        ("B", "a", 1, "a/data/f")
    ]


def test_audit_filters_by_bucket_and_start_prefix(run, tmp_path):
    names = ["a/data/f", "a/data/inner/data/g", "rawdata/hidden/data/h"]
    data_dir = write_tables(
        tmp_path / "data",
        {"bucket_objects": [listed(n, bucket=b) for n in names for b in "BC"]},
    )
    run(
        f"audit --data {data_dir} --store {tmp_path}/one --run-time 2024-01-02 --bucket C"
    )
    assert set(
        collect_sorted_rows(
            pq.read_table(tmp_path / "one/file_records.parquet"), "bucket", "bag"
        )
    ) == {("C", "a")}
    prefix_args = "--start-prefix rawdata/ --start-prefix a/data/in"
    run(
        f"audit --data {data_dir} --store {tmp_path}/two --run-time 2024-01-02 --bucket B {prefix_args}"
    )
    manifests = sorted(read_files_recursively(tmp_path / "two/manifests"))
    assert manifests == [
        f"B/{bag}/manifest-md5sum.txt" for bag in ("a/data/inner", "rawdata/hidden")
    ]


def test_streamed_json_events_publish_each_bag_manifest_once(run, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        {"bucket_objects": [listed(f"{bag}/data/f") for bag in "abcd"]},
    )
    events_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"
    events_dir.mkdir()
    (events_dir / "_hidden.json").write_text(make_event_json(1, "a/data/f", day(1)))
    for event_id, bag in enumerate("bc", start=2):
        # The second line is intentionally malformed.
        (events_dir / f"{event_id}.json").write_text(
            make_event_json(event_id, f"{bag}/data/f", day(1)) + "\n{broken"
        )
        run(
            f"watch audits --data {data_dir} --store {store_dir} --event-files {events_dir} --manifests {tmp_path}/archive"
        )
    assert read_files_recursively(tmp_path / "archive") == {
        f"B/{bag}/manifest-md5sum.txt": f"{bag}/data/f\t{md5_hex(b'x')}\n".encode()
        for bag in "abc"
    }
    assert collect_sorted_rows(
        pq.read_table(store_dir / "file_records.parquet"), "bag"
    ) == [("a",), ("b",), ("c",)]
    assert (
        collect_sorted_rows(pq.read_table(store_dir / "bad_event_lines.parquet"))
        == [("unreadable", "{broken")] * 2
    )


def test_imported_events_can_be_streamed(run, tmp_path):
    data_dir = tmp_path / "data"
    (tmp_path / "events.json").write_text(make_event_json(1, "a/data/f", day(1)))
    run(f"import-events --files {tmp_path}/events.json --data {data_dir} --batch first")
    pq.write_table(
        make_arrow_table(LISTING_SCHEMA, [listed("a/data/f"), listed("b/data/f")]),
        data_dir / "bucket_objects.parquet",
    )
    run(
        f"watch audits --data {data_dir} --store {tmp_path}/store --manifests {tmp_path}/archive"
    )
    assert list(read_files_recursively(tmp_path / "archive")) == [
        "B/a/manifest-md5sum.txt"
    ]


def test_reconcile_and_backfill_write_separate_tables_without_duplicates(
    run, odd_dir, tmp_path
):
    run(f"reconcile --data {odd_dir} --store {tmp_path} --batch january")
    for _ in range(2):
        run(f"backfill --data {odd_dir} --store {tmp_path} --year 2024")
    tables = {
        path.stem: collect_sorted_rows(pq.read_table(path))
        for path in tmp_path.iterdir()
    }
    assert sorted(tables) == [
        "malformed_lines",
        "manifest_findings",
        "reconstructed_records",
        "set_aside_manifests",
    ]
    assert all(0 < len(rows) == len(set(rows)) for rows in tables.values())
