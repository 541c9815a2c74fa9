"""Generate a small synthetic archive in which nearly every row is an edge case.

Values are sampled from short lists to produce name collisions, tied and boundary timestamps, and
conflicting records. Malformed checksums, messages and contents are intentional.
"""

import hashlib
from datetime import UTC, datetime, timedelta
from random import Random

from tests.support import day, encoded, make_event, listed, md5_hex, record

BUCKETS = ["007", "b.x", "bax", "mirror"]
BAGS = [
    "a",
    "ab",
    "a/b",
    "A",
    "",
    "0042",
    "x",
    "topics",
    "é",
    "é",
    "𝒜/資料",
    "￮",
    "c/olddata/x",
    "mydata/",
    "a/data/b",
    "a/data",
    "a//b",
    "/lead",
    "..",
    "_hidden/.dot",
    "100%/*?[x]",
    'q"u,o\\te: ',
    "new\nline",
    "a/manifest-md5sum.txt",
    "long" * 70,
    "ΟΔΟΣ",
    "οδος",
    "İ",
    "i̇",
]
FILES = [
    "f",
    "F",
    "g.TXT",
    "h.txt",
    "",
    "sub/",
    "sub/i.tar.gz",
    "_j",
    ".k",
    "t\tab",
    "cr\r\nlf\r",
    "%25%0A",
    " pad ",
    "data/l",
    "manifest-md5sum.txt",
    "￮.x",
    "𝒜.x",
    "m.toolongext",
    "n.txt\n",
    "nul\0",
]
NON_PAYLOAD_NAMES = [
    "top",
    "data/f",
    "mydata/f",
    "a/data",
    "a/Data/f",
    "/",
    "notes/read me",
    "data//data/f",
    "",
]
CONTENTS = [b"", b"123456789", *(bytes([n]) * n for n in range(1, 120))]
BAD_CHECKSUMS = [None, "", "abc", "ab=c", "====", "AAAA\n", " AAAA", "AAA\n", "éééé"]
MESSAGES = [
    b"{}",
    b" {\r\n} ",
    b"[]",
    b"null",
    b'"text"',
    b'{"a": 1, "a": 2}',
    b"",
    b" ",
    b"{} {}",
    b"{'a': 1}",
    b"NaN",
    b"[1,]",
    b"01",
    b"\xff{}",
    b"\xef\xbb\xbf{}",
    b'{"a": "\t"}',
    b"1,2",
    b"{}]",
]
TIMESTAMPS = [
    datetime(*parts, tzinfo=UTC)
    for parts in [
        (2023, 12, 5),
        (2024, 2, 1),
        (2024, 3, 1, 8),
        (2024, 3, 2, 8),
        (2024, 4, 15),
        (2024, 6, 1),
        (2024, 6, 20),
        (2024, 7, 1),
        (2024, 7, 15),
        (2024, 10, 1),
        (2024, 10, 15),
        (2024, 11, 3, 4),
        (2024, 11, 3, 5),
        (2024, 12, 1, 8),
        (2025, 1, 1),
    ]
]
ONE_MICROSECOND = timedelta(microseconds=1)


def generate_edge_case_archive(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    bags = {
        (bucket, bag): [
            f"{bag}/data/{file}" for file in rng.sample(FILES, rng.randint(1, 6))
        ]
        for bucket in BUCKETS
        for bag in BAGS
        if rng.random() < 0.6 and (bag or bucket == "bax")
    }
    listing = _generate_listing(rng, bags)
    records = _generate_records(rng, bags)
    logged_runs = [
        (*bag, _random_timestamp(rng)) for bag in bags for _ in range(rng.randint(0, 4))
    ]
    return {
        "bucket_objects": _with_duplicates(rng, listing),
        "file_records": _with_duplicates(rng, records),
        "object_events": _with_duplicates(rng, _generate_events(rng, listing)),
        "run_log": _with_duplicates(
            rng,
            [{"bucket": b, "bag": bag, "fixity_date": t} for b, bag, t in logged_runs],
        ),
        "archived_objects": _generate_archived_rows(rng, listing),
        "object_contents": _generate_contents(rng, listing),
        "deposit_manifests": _generate_deposits(rng, bags),
        "stored_manifests": _generate_manifests(rng, bags, records),
        "archive_buckets": [
            {
                "bucket": bucket,
                "topic": "t",
                "audit_schedule": schedule,
                "change_triggers": True,
                "mirror_of": source,
            }
            for bucket, schedule, source in [
                ("007", "", None),
                ("b.x", None, "mirror"),
                ("mirror", "monthly", "007"),
                ("unused", "x", "007"),
            ]
        ],
    }


def _random_timestamp(rng: Random) -> datetime:
    return rng.choice(TIMESTAMPS) + rng.choice([-1, 0, 0, 1]) * ONE_MICROSECOND


def _default_content(name: str) -> bytes:
    return CONTENTS[hashlib.md5(name.encode()).digest()[0] % len(CONTENTS)]


def _random_content(rng: Random, name: str) -> bytes:
    return _default_content(name) if rng.random() < 0.8 else rng.choice(CONTENTS[:6])


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_object(rng: Random, bucket: str, name: str) -> dict:
    row = listed(
        name, _random_content(rng, name), bucket, updated=day(rng.randint(0, 2))
    )
    if rng.random() < 0.3:
        row["md5_hash"] = row["md5_hash"].replace("+", "-").replace("/", "_")
    for column in ("crc32c", "md5_hash"):
        if rng.random() < 0.04:
            row[column] = rng.choice([*BAD_CHECKSUMS, "-_8=", "AB=="])
    if rng.random() < 0.03:
        row["size"] = rng.choice([-1, 1 << 40])
    return row


def _generate_listing(rng: Random, bags: dict) -> list[dict]:
    object_keys = {
        (bucket, name)
        for bucket in BUCKETS
        for name in rng.sample(NON_PAYLOAD_NAMES, 5)
    }
    for (bucket, bag), files in bags.items():
        tag_files = [
            f"{bag}/bagit.txt",
            f"{bag}/manifest-md5sum.txt",
            f"{bag}/metadata/m",
        ]
        object_keys |= {
            (bucket, name)
            for name in [*files, rng.choice(tag_files)]
            if rng.random() < 0.85
        }
    return [_generate_object(rng, bucket, name) for bucket, name in sorted(object_keys)]


def _generate_records(rng: Random, bags: dict) -> list[dict]:
    rows = []
    for (bucket, bag), files in bags.items():
        for run_time in sorted(
            {_random_timestamp(rng) for _ in range(rng.randint(1, 9))}
        ):
            moved_file = (f"{bag}/data/moved-{rng.randint(1, 3)}", b"wanderer")
            audited_files = [
                (name, _random_content(rng, name))
                for name in files
                for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
            ]
            for name, content in [*audited_files, moved_file]:
                row = record(
                    name,
                    md5_hex(content),
                    None,
                    bucket=bucket,
                    bag=bag,
                    fixity_date=run_time,
                )
                row["file_size"] = len(content) + (rng.random() < 0.02)
                row["file_crc32c"] = rng.choice(["0000000a"] * 30 + ["0000000A"])
                row["file_updated_date"] = day(rng.choice([0, 0, 0, 1]))
                rows.append(
                    {
                        column: None if rng.random() < 0.03 else value
                        for column, value in row.items()
                    }
                )
    return rows


def _generate_events(rng: Random, listing: list[dict]) -> list[dict]:
    hot_objects = rng.sample(listing, 12)
    rows = []
    for event_id in range(700):
        target = rng.choice(rng.choice([hot_objects, listing]))
        bucket = target["bucket"]
        name = rng.choice([target["name"]] * 6 + ["ghost/data/f", rng.choice(BAGS)])
        event_time = (
            rng.choice(TIMESTAMPS[-5:])
            + rng.randint(-13, 3) * timedelta(minutes=5)
            + rng.randint(0, 1) * ONE_MICROSECOND
        )
        attributes = {
            "generation": rng.choice(
                ["9", "10", "010", "10", "9" * 18, "9" * 19, "-1", "", "1\n", "٣"]
            ),
            "size": rng.choice(["5", "007", "5.0", None]),
            "md5Hash": _generate_object(rng, bucket, name)["md5_hash"],
        }
        row = make_event(
            event_id,
            name,
            event_time,
            bucket,
            attributes=rng.choice([attributes] * 8 + [None, {}]),
        )
        row["event_type"] = rng.choice(
            ["object.finalize"] * 4 + ["object.archive"] * 2 + ["Object.finalize"]
        )
        if rng.random() < 0.12:
            row["data"] = rng.choice([*map(encoded, MESSAGES), "e30", "e30=\n", "-_8="])
        if rng.random() < 0.08:
            row["event_type"] = "topic.publish"
        if rng.random() < 0.15:
            resource_name = row["resource_name"]
            row["resource_name"] = rng.choice(
                [
                    "p/topics/t",
                    "ping",
                    "",
                    "//h/" + resource_name,
                    resource_name.replace(bucket, "z"),
                ]
            )
        rows.append(row)
    return rows


def _generate_archived_rows(rng: Random, listing: list[dict]) -> list[dict]:
    rows = []
    for index, live_object in enumerate(rng.choices(listing, k=150)):
        row = {
            **_generate_object(rng, live_object["bucket"], live_object["name"]),
            "id": f"v{index}",
            "archived_at": _random_timestamp(rng),
        }
        rows.append(
            {**row, "updated": rng.choice([row["updated"], _random_timestamp(rng)])}
        )
    return rows


def _generate_contents(rng: Random, listing: list[dict]) -> list[dict]:
    object_keys = [(row["bucket"], row["name"]) for row in listing] + [
        ("007", "left/data/over")
    ]
    return [
        {
            "bucket": b,
            "name": n,
            "updated": day(1),
            "content": _random_content(rng, n) if rng.random() < 0.95 else None,
        }
        for b, n in object_keys
    ]


def _generate_deposits(rng: Random, bags: dict) -> list[dict]:
    rows = []
    for deposit_id, ((bucket, bag), files) in enumerate(bags.items()):
        lines = rng.sample(
            [
                "",
                "\r",
                "# note",
                "0" * 32 + " \t",
                "0" * 31 + " data/f",
                "0" * 32 + " %0a\r\r",
            ],
            3,
        )
        for name in files:
            md5 = rng.choice([str.lower, str.upper])(
                md5_hex(_random_content(rng, name))
            )
            path = (
                name[len(bag) + 1 :]
                .replace("%", "%25")
                .replace("\n", "%0A")
                .replace("\r", "%0D")
            )
            lines.append(md5 + rng.choice([" ", "  ", "\t", " \t "]) + path)
        rng.shuffle(lines)
        body = (
            rng.choice(["\n", "\r\n"]).join(lines)
            if rng.random() < 0.9
            else rng.choice([None, ""])
        )
        rows.append(
            {
                "deposit_id": deposit_id,
                "bucket": bucket,
                "bag": bag,
                "received_at": day(1),
                "body": body,
            }
        )
    return rows


def _generate_manifests(rng: Random, bags: dict, records: list[dict]) -> list[dict]:
    rows = []
    for (bucket, bag), files in bags.items():
        run_times = [
            row["fixity_date"]
            for row in records
            if (row["bucket"], row["bag"]) == (bucket, bag)
        ]
        updated = (rng.choice([*run_times, None]) or TIMESTAMPS[0]) + rng.choice(
            [-1, 0, 1]
        ) * ONE_MICROSECOND
        lines = [
            f"{name}\t{md5_hex(_random_content(rng, name))}"
            for name in rng.choices(files, k=len(files) + 1)
        ]
        lines += rng.sample(
            [
                "",
                "\t" + "0" * 32,
                "f\t" + "A" * 32,
                "f\t" + "0" * 32 + "\r",
                "\t\t" + "0" * 32,
            ],
            2,
        )
        body = "\n".join(lines) if rng.random() < 0.85 else rng.choice([None, ""])
        name = bag + rng.choice(["/manifest-md5sum.txt"] * 9 + ["manifest-md5sum.txt"])
        rows.append(
            {
                "bucket": bucket,
                "name": name,
                "size": 0,
                "updated": updated,
                "md5_hash": None,
                "body": body,
            }
        )
    return list({(row["bucket"], row["name"]): row for row in rows}.values())
