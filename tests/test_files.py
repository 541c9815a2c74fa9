"""Tests for manifest files, directory trees and text exports."""

import gzip
import hashlib
import json
from random import Random

import pytest
from pyspark.sql.functions import col, concat, lit, raise_error

from bagwarden.functions.crc32c import Crc32c
from bagwarden.functions.messages import is_json
from bagwarden.plans.imports import (
    BAD_EVENT_LINES_SCHEMA,
    VALIDATED_LISTING_SCHEMA,
    QUARANTINED_LINES_SCHEMA,
    import_events,
    import_history,
    import_listing,
)
from bagwarden.schemas import (
    CONTENTS_SCHEMA,
    EVENTS_SCHEMA,
    LISTING_SCHEMA,
    RECORDS_SCHEMA,
    STRING,
    build_schema,
)
from bagwarden.sources.exports import (
    read_history_lines,
    read_inventory,
    write_history_lines,
    write_inventory,
)
from bagwarden.sources.folders import scan_folder, write_folder
from bagwarden.sources.manifest_files import ManifestFolder, get_manifest_path
from bagwarden.sources.stored import AppendTable
from bagwarden.sources.tables import read_table
from bagwarden.sources.task_files import CHUNK_BYTES, TaskFolder
from tests.odd_archive import BAGS
from tests.support import (
    assert_same_rows,
    day,
    encoded,
    make_event_json,
    read_files_recursively,
    make_df,
    listed,
    md5_hex,
    collect_sorted_rows,
)

BAG_KEY_SCHEMA = build_schema(bucket=STRING, bag=STRING)
ENTRY_SCHEMA = build_schema(BAG_KEY_SCHEMA, name=STRING, line=STRING)


def test_manifest_written_by_many_tasks_is_single_sorted_file(
    spark, tmp_path, many_tasks
):
    lines = {
        "a": ["only"],
        "huge": [f"é{n:04}" + "x" * (n % 9) for n in range(900)],
        "z": ["1", "2"],
        "empty": [],
    }
    entries = [("B", bag, line, line) for bag in lines for line in lines[bag]]
    bags = make_df(spark, BAG_KEY_SCHEMA, [("B", bag) for bag in lines])
    folder = ManifestFolder(spark, f"{tmp_path}/100% sure")
    folder.publish(
        make_df(spark, ENTRY_SCHEMA, Random(0).sample(entries, len(entries))), bags
    )

    contents = {
        bag: "".join(line + "\n" for line in lines[bag]).encode() for bag in lines
    }
    assert read_files_recursively(tmp_path / "100% sure") == {
        f"B/{bag}/manifest-md5sum.txt": contents[bag] for bag in lines
    }
    assert collect_sorted_rows(folder.describe(bags)) == sorted(
        ("B", bag, len(c), md5_hex(c)) for bag, c in contents.items()
    )
    for block_bytes in (5, 1000):
        assert collect_sorted_rows(folder.read_lines(bags, block_bytes)) == sorted(
            ("B", bag, line_no, line)
            for bag in lines
            for line_no, line in enumerate(lines[bag], start=1)
        )


def test_publish_overwrites_only_affected_manifests(spark, tmp_path):
    folder = ManifestFolder(spark, str(tmp_path))
    folder.publish(
        make_df(
            spark,
            ENTRY_SCHEMA,
            [("B", "a", "1", "a long first line"), ("B", "b", "1", "stays")],
        )
    )
    folder.publish(make_df(spark, ENTRY_SCHEMA, [("B", "a", "1", "short")]))
    assert read_files_recursively(tmp_path) == {
        "B/a/manifest-md5sum.txt": b"short\n",
        "B/b/manifest-md5sum.txt": b"stays\n",
    }


def test_edge_case_bag_names_cause_no_path_collision_or_traversal(spark, tmp_path):
    bags = [
        (bucket, bag)
        for bucket in ("B", "B/a", "..", "%escaped")
        for bag in [*BAGS, "b", "../../out", "a/"]
    ]
    ManifestFolder(spark, f"{tmp_path}/root").publish(
        make_df(spark, ENTRY_SCHEMA, [(*bag, "", repr(bag)) for bag in bags])
    )
    root = TaskFolder(f"file:{tmp_path}/root")
    assert read_files_recursively(tmp_path) == {
        f"root/{get_manifest_path(root, *bag)}": f"{bag!r}\n".encode() for bag in bags
    }
    assert len(read_files_recursively(tmp_path)) == len(bags)


def test_manifest_uses_escaped_path_only_beyond_filesystem_limits(spark, tmp_path):
    longest_bag = (("d" * 199 + "/") * 21)[
        : 4094 - len(f"{tmp_path}/B//manifest-md5sum.txt")
    ] + "e"
    unescaped_bags = [longest_bag[:3190], longest_bag, "a/manifest-md5.txt/b"]
    entries = [("B", bag, "", "line") for bag in [*unescaped_bags, longest_bag + "e"]]
    ManifestFolder(spark, str(tmp_path)).publish(make_df(spark, ENTRY_SCHEMA, entries))
    [escaped_path] = read_files_recursively(tmp_path).keys() - {
        f"B/{bag}/manifest-md5sum.txt" for bag in unescaped_bags
    }
    assert (
        escaped_path.startswith("%escaped/")
        and len(read_files_recursively(tmp_path)) == 4
    )


def test_write_and_scan_folder_round_trip(spark, tmp_path):
    names = [
        "_hidden",
        ".dot/.f",
        "a:b/*[x]{y}%41",
        "new\nline",
        "f.gz",
        "𝒜/é",
        *(f"d{n}/e/f/g" for n in range(20)),
    ]
    written = {name: name.encode() * (i % 3) for i, name in enumerate(names)}
    skipped = {
        "a//b": "unfit_name",
        "../up": "unfit_name",
        "x" * 256: "unfit_name",
        "d1/e": "is_directory",
    }
    contents = {**written, **dict.fromkeys(skipped, b"x"), "unread": None}
    report = write_folder(
        make_df(
            spark, CONTENTS_SCHEMA, [("B", n, day(1), c) for n, c in contents.items()]
        ),
        str(tmp_path),
    )
    assert dict(collect_sorted_rows(report, "name", "reason")) == {
        **skipped,
        "unread": "no_content",
    }

    expected = make_df(
        spark,
        LISTING_SCHEMA,
        [listed(name, content) for name, content in written.items()],
    )
    scanned = scan_folder(spark, str(tmp_path), directories_per_task=2)
    assert_same_rows(scanned.drop("id", "updated"), expected.drop("id", "updated"))


def test_scan_hashes_all_chunks_of_large_file(spark, tmp_path):
    content = Random(0).randbytes(2 * CHUNK_BYTES + 17)
    (tmp_path / "B").mkdir()
    (tmp_path / "B/large").write_bytes(content)
    [crc] = Crc32c().checksums([content])
    assert collect_sorted_rows(
        scan_folder(spark, str(tmp_path)), "size", "crc32c", "md5_hash"
    ) == [
        (len(content), encoded(crc.to_bytes(4)), encoded(hashlib.md5(content).digest()))
    ]


def test_scan_follows_bucket_symlink(spark, tmp_path):
    for folder in ("volume", "root"):
        (tmp_path / folder).mkdir()
    (tmp_path / "volume/f").write_bytes(b"x")
    (tmp_path / "root/B").symlink_to(tmp_path / "volume")
    assert collect_sorted_rows(
        scan_folder(spark, f"{tmp_path}/root"), "bucket", "name"
    ) == [("B", "f")]


def test_task_folder_supports_non_local_filesystem():
    folder = TaskFolder("mock:///root")
    with folder.create("drafts/f") as file:
        file.write(b"content")
    folder.move("drafts/f", "B/bag/f")
    assert [list(folder.entries(directory)) for directory in ("B/", "B/bag/")] == [
        ["B/bag/"],
        ["B/bag/f"],
    ]
    assert list(folder.chunks("B/bag/f", start=3)) == [b"tent"]


def test_scan_fails_on_unreadable_file(spark, tmp_path):
    (tmp_path / "B").mkdir()
    (tmp_path / "B/broken-link").symlink_to(tmp_path / "nowhere")
    with pytest.raises(Exception, match="broken-link"):
        scan_folder(spark, str(tmp_path)).collect()


def test_history_export_round_trips_and_import_is_idempotent(spark, odd_dir, tmp_path):
    records = read_table(spark, odd_dir, "file_records")
    write_history_lines(records, f"{tmp_path}/export")
    # These lines are intentionally malformed.
    malformed = [
        "{broken",
        "",
        "null",
        "[]",
        '{"bucket":"a"}{"bucket":"b"}',
        '{"bucket":"a","file_size":"big"}',
    ]
    malformed += [
        '{"bucket":"a"},"junk":1',
        '{"bucket":"a"},"end":true} trailing',
        '{"bucket":"a"}} x',
        '[{"bag":"a"}]',
    ]
    (tmp_path / "export/more.json").write_text("\n".join(malformed) + "\n")
    history = AppendTable(spark, f"{tmp_path}/history", RECORDS_SCHEMA)
    quarantine = AppendTable(spark, f"{tmp_path}/quarantine", QUARANTINED_LINES_SCHEMA)
    for _ in range(2):
        lines = import_history(f"{tmp_path}/export", history, quarantine, "export")
    assert_same_rows(lines.where("verdict != 'unreadable'").drop("verdict"), records)
    assert_same_rows(
        history.read(),
        records.dropna(subset=["bucket", "bag", "file_name", "fixity_date"]),
    )
    unreadable = quarantine.read().where("verdict = 'unreadable'")
    assert collect_sorted_rows(unreadable, "line", "bucket") == sorted(
        (line, None) for line in malformed
    )


def test_simple_records_skip_full_json_validation(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "bagwarden.sources.exports.is_json",
        lambda line: raise_error(col(line)).cast("boolean"),
    )
    lines = [
        '{"bucket":"𝒜","file_size":1}',
        '{"bucket":""}',
        '{"bucket":""}',
        '{"bucket":null}',
        "{}",
    ]
    (tmp_path / "lines.json").write_text("\n".join(lines), encoding="utf-8")
    assert collect_sorted_rows(
        read_history_lines(spark, str(tmp_path)), "bucket", "readable"
    ) == [(bucket, True) for bucket in (None, None, "", "", "𝒜")]


def test_corrupted_record_is_readable_only_if_valid_json(spark, tmp_path):
    # Fuzz the reader with intentionally corrupted copies of a synthetic record.
    rng = Random(0)
    valid_line = '{"bucket":"b","bag":["x"],"file_size":12,"more":[1.5,null,"\\u00e9"],"file_name":"f"}'
    tokens = [*"{}[],:'0-e𝒜\\ \t\0", '"', "", "NaN", "/**/", '"error":null,', '{"a":']

    def corrupt_line(line):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(line))
            line = line[:pos] + rng.choice(tokens) + line[pos + rng.randint(0, 3) :]
        return line

    lines = [corrupt_line(valid_line) for _ in range(5000)]
    # A trailing space leaves the JSON value unchanged but forces full validation of every line.
    for name, line_ending in [("plain", "\n"), ("spaced", " \n")]:
        (tmp_path / name).write_text(
            "".join(line + line_ending for line in lines), encoding="utf-8"
        )
    plain, spaced = (
        read_history_lines(spark, f"{tmp_path}/{name}") for name in ("plain", "spaced")
    )
    assert_same_rows(plain.withColumn("line", concat("line", lit(" "))), spaced)
    assert collect_sorted_rows(
        plain.where("readable").select(is_json("line").alias("is_json")).distinct()
    ) == [(True,)]


def test_csv_inventory_round_trips_special_characters(spark, tmp_path):
    rng = Random(0)
    names = {
        "".join(rng.choices('a,"\\\n\r\t #\0﻿𝒜0', k=rng.randint(0, 5)))
        for _ in range(3000)
    }
    listing = make_df(
        spark,
        LISTING_SCHEMA,
        [listed(name, bucket=name[::-1], updated=day(1.0000001)) for name in names],
    )
    write_inventory(listing.union(listing), f"{tmp_path}/export")
    imported = import_listing(
        f"{tmp_path}/export",
        AppendTable(spark, f"{tmp_path}/table", VALIDATED_LISTING_SCHEMA),
        "export",
    )
    assert_same_rows(
        imported, listing.selectExpr("*", "2L AS copies", "'ok' AS verdict")
    )


@pytest.mark.parametrize(
    "text",
    [
        "name,bucket,id,size,updated,crc32c,md5_hash\n",
        ",".join(LISTING_SCHEMA.names) + "\nB,f\n",
    ],
)
def test_read_inventory_fails_on_malformed_csv(spark, tmp_path, text):
    (tmp_path / "inventory.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_inventory(spark, str(tmp_path)).collect()


def test_reads_hidden_files_and_skips_only_spark_internal_files(spark, tmp_path):
    data_files = [
        "a.json",
        "_b.json",
        ".c.json",
        "_d.json.gz",
        "sub/e.json",
        "_sub/f.json",
        "sub/_g=1.json",
    ]
    data_files += ["_metadata.json", "_metadata/h.json"]
    for name in [*data_files, "_SUCCESS", ".x.json.crc", "_temporary/0/part-0"]:
        content = (
            b"\xef\xbb\xbf" + f"{json.dumps({'file_name': name})}\r\n".encode() * 2
        )
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    assert collect_sorted_rows(
        read_history_lines(spark, str(tmp_path)), "file_name"
    ) == sorted((name,) for name in data_files * 2)
    assert (
        collect_sorted_rows(
            read_history_lines(spark, f"{tmp_path}/_b.json"), "file_name"
        )
        == [("_b.json",)] * 2
    )
    assert (
        collect_sorted_rows(read_history_lines(spark, f"{tmp_path}/_sub"), "file_name")
        == [("_sub/f.json",)] * 2
    )


def test_hidden_inventory_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / ".x.csv").write_text(",".join(LISTING_SCHEMA.names))
    with pytest.raises(ValueError, match=r"\.x\.csv"):
        read_inventory(spark, str(tmp_path))


def test_events_are_deduplicated_within_and_across_imports(spark, tmp_path):
    # These lines are intentionally invalid.
    bad_lines = {
        "{broken": "unreadable",
        "{} {}": "unreadable",
        "[]": "unreadable",
        "{}": "incomplete",
    }
    bad_lines[make_event_json(9, "f", day(1), event_type=None)] = "incomplete"
    first = make_event_json(1, "f", day(1), attributes={"a": None, "b": "007"})
    second = make_event_json(2, "g", day(2), data="")
    (tmp_path / "_first.json").write_text("\n".join([first, first, *bad_lines]))
    (tmp_path / "second.json").write_text("\n".join([first, second]))
    events = AppendTable(spark, f"{tmp_path}/data/object_events.parquet", EVENTS_SCHEMA)
    quarantine = AppendTable(spark, f"{tmp_path}/quarantine", BAD_EVENT_LINES_SCHEMA)

    lines = import_events(f"{tmp_path}/_first.json", events, quarantine, "first")
    rejected_rows = [(None, verdict) for verdict in sorted(bad_lines.values())]
    assert collect_sorted_rows(lines, "event_id", "verdict") == [
        *rejected_rows,
        (1, "accepted"),
        (1, "redelivered"),
    ]
    import_events(f"{tmp_path}/second.json", events, quarantine, "second")
    assert collect_sorted_rows(
        read_table(spark, f"{tmp_path}/data", "object_events"),
        "event_time",
        "data",
        "attributes",
    ) == [
        (day(1), None, [("a", None), ("b", "007")]),
        (day(2), "", [("generation", "1")]),
    ]
    assert dict(collect_sorted_rows(quarantine.read(), "line", "verdict")) == bad_lines


def test_non_payload_files_are_read_but_not_hashed(spark, tmp_path):
    (tmp_path / "B/a/data").mkdir(parents=True)
    for name in ("a/data/f", "a/notes"):
        (tmp_path / "B" / name).write_bytes(b"x")
    scanned = scan_folder(spark, str(tmp_path), hash_all=False)
    assert collect_sorted_rows(scanned, "name", "size", "crc32c") == [
        ("a/data/f", 1, listed("f")["crc32c"]),
        ("a/notes", 1, None),
    ]
    (tmp_path / "B/broken-link").symlink_to(tmp_path / "nowhere")
    with pytest.raises(Exception, match="broken-link"):
        scan_folder(spark, str(tmp_path), hash_all=False).collect()
