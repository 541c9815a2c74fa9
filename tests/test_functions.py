"""Tests for column expressions, using hand-picked and random inputs."""

import itertools
import json
from datetime import UTC, date, datetime, timedelta
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column

from bagwarden.functions import messages, names
from bagwarden.functions.checksums import checksum_status, to_hex
from bagwarden.functions.columns import set_fingerprint
from bagwarden.functions.crc32c import Crc32c, crc32c_hex
from bagwarden.functions.manifest_text import escape_path, unescape_path
from bagwarden.functions.times import floor_time, utc_month
from bagwarden.schemas import CONTENTS_SCHEMA, LONG, STRING, TIMESTAMP, build_schema
from tests.support import bitwise_crc32c, make_df, collect_sorted_rows


def evaluate(spark, inputs, *expressions: Column) -> dict:
    """Evaluate the expressions with ``inputs`` as column ``x`` and map each input to its result(s)."""
    rows = (
        make_df(spark, build_schema(x=STRING), [(text,) for text in inputs])
        .select("x", *expressions)
        .collect()
    )
    return {row[0]: row[1] if len(expressions) == 1 else row[1:] for row in rows}


def test_extracts_discovered_strict_and_innermost_bag_from_name(spark):
    expected = {
        "a/data/f": ("a", "a", "a"),
        "a/b/data/x/y": ("a/b", "a/b", "a/b"),
        "a/data/": ("a", "a", "a"),
        "a/data/b/data/f": ("a", "a", "a/data/b"),
        "a/data/data/f": ("a", "a", "a/data"),
        "/data/f": ("", None, ""),
        "/data/data/f": ("", "/data", "/data"),
        "data/f": ("data/", None, None),
        "mydata//data/f": ("mydata/", "mydata/", "mydata/"),
        "c/olddata/x/data/f": ("c/olddata/", "c/olddata/x", "c/olddata/x"),
        "𝒜\n/data/é": ("𝒜\n", "𝒜\n", "𝒜\n"),
        "a/data": (None, None, None),
        "a/Data/f": (None, None, None),
    }
    expressions = (
        names.discovered_bag("x"),
        names.strict_bag("x"),
        names.innermost_bag("x"),
    )
    assert evaluate(spark, expected, *expressions) == expected


def test_ancestors_candidate_bags_and_depth_for_all_short_paths(spark):
    paths = [
        "/".join(parts)
        for n in range(1, 6)
        for parts in itertools.product(["", "é", "data"], repeat=n)
    ]
    actual = evaluate(
        spark,
        paths,
        names.ancestor_directories("x"),
        names.candidate_bags("x"),
        names.path_depth("x"),
    )
    for path in paths:
        assert actual[path] == (
            ["", *(path[: i + 1] for i in range(len(path)) if path[i] == "/")],
            [path[:i] for i in range(len(path)) if path.startswith("/data/", i)],
            path.count("/"),
        )


def test_to_hex_decodes_standard_and_url_safe_base64(spark):
    expected = {
        "XUFAKrxLKna5cZ2REBfFkg==": "5d41402abc4b2a76b9719d911017c592",
        "-_8=": "fbff",
        "+/8=": "fbff",
        "AAAAAA==": "00000000",
        "AB==": "00",
        **dict.fromkeys(
            [None, "", "AAA", "A===", "AA=A", "AAA\n", " AAA", "AAAA\n", "éé"]
        ),
    }
    assert evaluate(spark, expected, to_hex("x")) == expected


def test_undecodable_checksum_takes_precedence_over_missing(spark):
    valid = "AAAA"
    cases = [
        (None, "!", "undecodable"),
        (None, valid, "missing"),
        ("!", valid, "undecodable"),
        (valid, valid, "ok"),
    ]
    pairs = make_df(
        spark, build_schema(a=STRING, b=STRING), [case[:2] for case in cases]
    )
    assert (
        collect_sorted_rows(pairs.withColumn("status", checksum_status("a", "b")))
        == cases
    )


def test_crc32c_check_values(spark):
    contents = make_df(
        spark,
        CONTENTS_SCHEMA,
        [{"content": value} for value in (b"123456789", b"", bytes(32), None)],
    )
    assert collect_sorted_rows(contents.select(crc32c_hex("content"))) == [
        (None,),
        ("00000000",),
        ("8a9136aa",),
        ("e3069283",),
    ]


@given(
    st.lists(st.tuples(st.binary(max_size=40), st.integers(0, 60)), max_size=6),
    st.integers(0, 300),
)
@settings(deadline=None, database=None)
def test_one_shot_and_chunked_crc32c_match_bitwise_reference(patterns, split_at):
    crc = Crc32c()
    contents = [pattern * repeats for pattern, repeats in patterns]
    expected = [bitwise_crc32c(content) for content in contents]
    assert crc.checksums(contents) == expected
    assert (
        crc.checksums(
            [c[split_at:] for c in contents],
            crc.checksums([c[:split_at] for c in contents]),
        )
        == expected
    )


def test_is_json_matches_strict_parser(spark):
    def is_strict_json(text: str) -> bool:
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    tokens = [
        *"{}[],:\" \t\n\\'/\0",
        '"a"',
        '"end"',
        '"a":',
        "1",
        "01",
        "-",
        ".5",
        "e3",
        "true",
        "null",
        "NaN",
        "{}",
    ]
    rng = Random(0)
    inputs = {"".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(20_000)}
    inputs |= {
        '{"a":1,"a":2}',
        '1,"end":true}',
        '1],"end":true}',
        '[1],"end":true,"x":[2]',
        '"\\u12"',
        '"\\u00e9"',
    }
    expected = {text: is_strict_json(text) for text in inputs}
    assert sum(expected.values()) > 50
    assert evaluate(spark, inputs, messages.is_json("x")) == expected


def test_path_escaping_round_trips(spark):
    paths = [
        "".join(parts)
        for parts in itertools.product(["%", "25", "0A", "0D", "\n", "\r"], repeat=3)
    ]
    assert evaluate(spark, paths, unescape_path(escape_path("x"))) == {
        path: path for path in paths
    }
    assert evaluate(spark, ["%250A%0a%20%0D"], unescape_path("x")) == {
        "%250A%0a%20%0D": "%0A%0a%20\r"
    }


def test_pre_epoch_timestamps_round_down_in_utc(spark):
    timestamps = make_df(
        spark,
        build_schema(t=TIMESTAMP),
        [(datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),)],
    )
    rounded = timestamps.select(floor_time("t", timedelta(hours=1)), utc_month("t"))
    assert collect_sorted_rows(rounded) == [
        (datetime(1969, 12, 31, 23, tzinfo=UTC), date(1969, 12, 1))
    ]


def test_set_fingerprint_distinguishes_null_positions(spark):
    rows = [
        (1, "v", None),
        (2, None, "v"),
        (3, "v", None),
        (3, "w", "w"),
        (4, "w", "w"),
        (4, "v", None),
    ]
    groups = (
        make_df(spark, build_schema(g=LONG, a=STRING, b=STRING), rows)
        .groupBy("g")
        .agg(set_fingerprint("a", "b"))
    )
    fingerprints = dict(groups.collect())
    assert fingerprints[3] == fingerprints[4]
    assert len(set(fingerprints.values())) == 3
