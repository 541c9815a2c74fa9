"""Tests that force the code paths for large or skewed data to run on small inputs."""

from bisect import bisect_left
from datetime import timedelta
from random import Random

import pytest

from bagwarden.operators import (
    directories,
    holdings,
    lifecycles,
    name_views,
    operations,
)
from bagwarden.operators.as_of import join_next, join_previous
from bagwarden.operators.bags import discover_bags, with_matching_bags
from bagwarden.operators.components import connected_components
from bagwarden.operators.kinship import find_similar_bags
from bagwarden.operators.routing import (
    discover_bags_for_routing,
    generate_bag_candidates,
    prepare_events_for_routing,
)
from bagwarden.operators.runs import (
    LARGE_BAG_RECORDS,
    get_distinct_runs,
    with_run_sequence,
    timelines,
    timelines_by_bag,
)
from bagwarden.operators.skew import (
    broadcast_if_small,
    lookup_join,
    with_row_number,
    with_running_total,
)
from bagwarden.queries.definitions import load_sql_definition
from bagwarden.schemas import (
    EVENTS_SCHEMA,
    LISTING_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from bagwarden.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    day,
    make_event,
    executed_plan,
    make_df,
    listed,
    collect_sorted_rows,
    run_sql,
    session_settings,
    write_tables,
)


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and lower the AQE skewed partition threshold to a few kilobytes."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    with session_settings(spark, settings):
        yield


def test_lookup_join_splits_skewed_key_when_joining_aggregate(spark, as_if_large):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value"
    )
    key_counts = df.groupBy("key").count()
    assert "skew=true" not in executed_plan(df.join(key_counts, "key"))
    assert "skew=true" in executed_plan(lookup_join(df, key_counts, ["key"]))


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        lookup_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize(
    "view",
    [
        operations.file_operations,
        holdings.current_manifest,
        name_views.file_operations_by_name,
        name_views.current_manifest_by_name,
    ],
)
def test_skewed_bag_triggers_skew_join(spark, as_if_large, view):
    history = spark.range(15_000, numPartitions=8).selectExpr(
        "string(id % 1) AS bucket",
        "string(if(id % 3 = 0, 0, id % 1000)) AS bag",
        "md5(string(id)) AS file_name",
        "id AS file_size",
        "timestamp_seconds(id) AS file_updated_date",
        "md5(string(-id)) AS file_md5sum",
        "timestamp_seconds(id % 1) AS fixity_date",
    )
    assert "skew=true" in executed_plan(view(history))


def test_scales_to_many_duplicates_and_long_histories(spark):
    n_runs = 50_000
    history = spark.range(20 * n_runs, numPartitions=8).selectExpr(
        "'B' AS bucket",
        "'x' AS bag",
        "'f' AS file_name",
        f"timestamp_seconds(if(id < {n_runs}, id, 0)) AS fixity_date",
        f"string(if(id < {n_runs}, id DIV 10, 0)) AS file_md5sum",
    )
    assert operations.get_file_changes(history).count() == n_runs // 10
    assert (
        lifecycles.build_file_version_intervals(history).where("runs = 10").count()
        == n_runs // 10
    )
    conflicting_history = history.union(
        history.withColumn("file_md5sum", history["bag"])
    )
    assert operations.file_operations(conflicting_history).count() == 2 + 4 * (
        n_runs - 1
    )


def test_filter_on_scoped_views_is_pushed_down_to_every_scan(spark, sample_dir):
    for view in (operations.file_operations, holdings.current_manifest):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            plan = executed_plan(
                view(read_table(spark, sample_dir, "file_records")).where(
                    "bucket = '0071'"
                )
            )
        scans = [line for line in plan.splitlines() if "FileScan" in line]
        assert scans and all(
            "EqualTo(bucket,0071)" in scan and "file_crc32c" not in scan
            for scan in scans
        )


def test_single_bag_event_scans_only_its_listing_range(spark, sample_dir):
    listing = read_table(spark, sample_dir, "bucket_objects")
    events = make_df(spark, EVENTS_SCHEMA, [make_event(1, "a/data/f", day(1))])
    assert "FileScan" not in executed_plan(
        discover_bags_for_routing(prepare_events_for_routing(events), listing)
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        files = with_matching_bags(
            listing, discover_bags(listing).where("bag = 'periodicals/morning-lantern'")
        )
        plan = executed_plan(files)
    assert "GreaterThanOrEqual(name,periodicals/morning-lantern/data/)" in plan
    assert "LessThanOrEqual(name,periodicals/morning-lantern/data0)" in plan


@pytest.mark.parametrize("n_bags", [2_000, 200_000])
def test_candidate_count_does_not_grow_with_bag_count(spark, n_bags):
    bags = spark.range(n_bags).selectExpr(
        "'B' AS bucket", "left(sha2(string(id), 256), int(12 + id % 50)) AS bag"
    )
    resource_names = bags.limit(500).selectExpr(
        "bucket", "concat('projects/_/buckets/B/objects/', bag, '/info') AS searched"
    )
    assert 500 <= generate_bag_candidates(resource_names, bags).count() < 550


@pytest.mark.parametrize(
    ("limit_bytes", "strategy"), [(1000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_keys_are_broadcast_only_within_size_limit(
    spark, as_if_large, limit_bytes, strategy
):
    joined = lookup_join(
        spark.range(10), broadcast_if_small(spark.range(4), limit_bytes), ["id"]
    )
    assert strategy in executed_plan(joined)
    assert collect_sorted_rows(joined) == [(n,) for n in range(4)]


def test_row_numbers_are_consecutive_across_range_partitions(spark, many_tasks):
    sizes = {"a": 3, "hot": 500, "z": 1}
    rows = [(group, 7 * n) for group, size in sizes.items() for n in range(size)]
    shuffled = make_df(
        spark, build_schema(g=STRING, v=LONG), Random(0).sample(rows, len(rows))
    )
    assert collect_sorted_rows(with_row_number(shuffled, ["g"], ["v"], "n")) == [
        (g, v, v // 7 + 1, sizes[g]) for g, v in rows
    ]


def test_as_of_joins_match_binary_search(spark, many_tasks):
    rng = Random(0)

    def sample_timestamp():
        return (
            day(1)
            + rng.randint(-60, 60) * timedelta(minutes=20)
            + timedelta(microseconds=rng.randint(-1, 1))
        )

    timestamps = {
        "busy": sorted({sample_timestamp() for _ in range(80)}),
        "quiet": [sample_timestamp()],
        "none": [],
    }
    probes = sorted((key, sample_timestamp()) for key in timestamps for _ in range(300))
    left_df = make_df(spark, build_schema(key=STRING, at=TIMESTAMP), probes)
    right_df = make_df(
        spark,
        build_schema(key=STRING, found=TIMESTAMP),
        [(key, ts) for key in timestamps for ts in timestamps[key]],
    )
    insertion_points = [
        (key, ts, bisect_left(timestamps[key], ts)) for key, ts in probes
    ]
    assert collect_sorted_rows(
        join_next(left_df, right_df, ["key"], "at", "found")
    ) == [
        (key, ts, [*timestamps[key], None][index])
        for key, ts, index in insertion_points
    ]
    assert collect_sorted_rows(
        join_previous(left_df, right_df, ["key"], "at", "found")
    ) == [
        (key, ts, [None, *timestamps[key]][index])
        for key, ts, index in insertion_points
    ]


def test_as_of_join_distributes_skewed_hour_across_partitions(spark, many_tasks):
    timestamps = spark.range(200_000).selectExpr("'bag' AS key", "id * 10000 AS micros")
    left_df = timestamps.selectExpr("key", "timestamp_micros(micros - 7) AS at")
    joined = join_next(
        left_df,
        timestamps.selectExpr("key", "timestamp_micros(micros) AS found"),
        ["key"],
        "at",
        "found",
    )
    correct_matches = joined.selectExpr("*", "spark_partition_id() AS task").where(
        "unix_micros(found) - unix_micros(at) = 7"
    )
    assert (
        "BroadcastHashJoin"
        not in correct_matches._jdf.queryExecution().executedPlan().toString()
    )
    rows_per_task = [
        count
        for _, count in collect_sorted_rows(correct_matches.groupBy("task").count())
    ]
    assert sum(rows_per_task) == 200_000
    assert max(rows_per_task) < 100_000


@pytest.mark.parametrize("large_bag_records", [0, 20, LARGE_BAG_RECORDS])
def test_timelines_are_independent_of_large_bag_threshold(
    spark, odd_dir, monkeypatch, large_bag_records
):
    monkeypatch.setattr("bagwarden.operators.runs.LARGE_BAG_RECORDS", large_bag_records)
    records = read_table(spark, odd_dir, "file_records")
    selected_runs = with_run_sequence(get_distinct_runs(records)).where("run_no != 2")
    results = (
        build_timelines(records, selected_runs, "file_md5sum")
        for build_timelines in (timelines_by_bag, timelines)
    )
    assert_same_rows(
        *(
            df.selectExpr("* EXCEPT (sightings)", "to_json(sightings) AS sightings")
            for df in results
        )
    )


def test_running_totals_span_range_partitions_and_group_null_keys(spark, many_tasks):
    rows = [
        (group, n)
        for group, size in [(None, 40), ("hot", 300), ("z", 1)]
        for n in range(size)
    ]
    shuffled = make_df(
        spark, build_schema(g=STRING, v=LONG), Random(0).sample(rows, len(rows))
    )
    totals = with_running_total(shuffled, ["g"], ["v"], shuffled["v"], "before")
    assert collect_sorted_rows(totals) == [
        (group, n, n * (n - 1) // 2) for group, n in rows
    ]


@pytest.mark.parametrize("max_edges", [0, 10_000])
def test_connected_components_handles_long_chains_and_large_stars(spark, max_edges):
    nodes = Random(0).sample(range(1 << 40), 700)
    chain = nodes[:400]
    star = nodes[400:699]
    self_loop = nodes[699:]
    edges = [
        *zip(chain[1:], chain[:-1], strict=True),
        *((star[0], node) for node in star),
        (*self_loop, *self_loop),
    ]
    components = {}
    for node, component in collect_sorted_rows(
        connected_components(
            make_df(spark, build_schema(a=LONG, b=LONG), edges), max_edges
        )
    ):
        components.setdefault(component, []).append(node)
    assert sorted(components.values()) == sorted(map(sorted, [chain, star, self_loop]))


def test_digests_match_sql_for_directories_above_in_memory_limit(
    spark, tmp_path, many_tasks
):
    names = (
        [f"flat/{n}é" for n in range(200)]
        + [f"wide/{n}/f" for n in range(30)]
        + ["small/f"]
    )
    data_dir = write_tables(
        tmp_path, {"bucket_objects": [listed(name, name.encode()) for name in names]}
    )
    digests = directories.directory_digests(
        read_table(spark, data_dir, "bucket_objects"), max_lines=7
    )
    assert_same_rows(
        digests, run_sql(data_dir, load_sql_definition("directory_digests"))
    )


@pytest.mark.parametrize(("depth", "max_lines"), [(100, 1000), (13, 1)])
def test_deep_tree_digests_match_sql_in_single_or_multiple_passes(
    spark, tmp_path, depth, max_lines
):
    names = [
        "d/" * depth + "f",
        "d/" * 12 + "𝒜",
        "d/" * 12 + "￮//",
        "d/" * 11 + "e/g",
        "d/h",
    ]
    data_dir = write_tables(
        tmp_path, {"bucket_objects": [listed(name, name.encode()) for name in names]}
    )
    digests = directories.directory_digests(
        read_table(spark, data_dir, "bucket_objects"), max_lines
    )
    assert_same_rows(
        digests, run_sql(data_dir, load_sql_definition("directory_digests"))
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_prefix_filtering_finds_all_similar_pairs(spark, threshold):
    rng = Random(0)
    base_sets = [{0, *rng.sample(range(60), rng.randint(1, 25))} for _ in range(12)]
    contents = {
        f"bag{n:03}": rng.choice(base_sets) ^ set(rng.sample(range(1, 70), n % 4))
        for n in range(120)
    }
    listing = make_df(
        spark,
        LISTING_SCHEMA,
        [
            listed(f"{bag}/data/{m}", bytes([m]))
            for bag in contents
            for m in contents[bag]
        ],
    )
    pairs = [
        (a, b, len(contents[a] & contents[b]) / len(contents[a] | contents[b]))
        for a in contents
        for b in contents
        if a < b
    ]
    expected = [pair for pair in pairs if pair[2] >= threshold]
    assert any(pair[2] == threshold for pair in expected)
    assert (
        collect_sorted_rows(
            find_similar_bags(listing, threshold), "bag_a", "bag_b", "similarity"
        )
        == expected
    )
