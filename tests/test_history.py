"""Tests for the history views, covering small hand-checkable examples and invariants."""

from itertools import groupby

from bagwarden.operators import holdings, lifecycles, name_views, operations
from bagwarden.operators.operations import CREATED, DELETED, NEW_VERSION, UNCHANGED
from bagwarden.schemas import FILE_KEY, RECORDS_SCHEMA, RUN_LOG_SCHEMA
from bagwarden.sources.tables import read_table
from tests.support import assert_same_rows, day, make_df, record, collect_sorted_rows


def make_history_df(spark, *rows):
    return make_df(
        spark,
        RECORDS_SCHEMA,
        [row if isinstance(row, dict) else record(*row) for row in rows],
    )


def steps(operations_df, key_column="file_name"):
    rows = collect_sorted_rows(
        operations_df,
        key_column,
        "fixity_date",
        "old_md5sum",
        "new_md5sum",
        "operation",
    )
    return [(key, fixity_date.day, *rest) for key, fixity_date, *rest in rows]


def test_reappearing_file_is_reported_as_deleted_then_created(spark):
    history = make_history_df(
        spark,
        ("f", "a", 1),
        ("g", "b", 1),
        ("f", "a", 2),
        ("g", "c", 2),
        ("g", "c", 3),
        ("f", "a", 4),
        ("g", None, 4),
    )
    expected = [
        ("f", 1, None, "a", CREATED),
        ("f", 2, "a", "a", UNCHANGED),
        ("f", 3, "a", None, DELETED),
        ("f", 4, None, "a", CREATED),
        ("g", 1, None, "b", CREATED),
        ("g", 2, "b", "c", NEW_VERSION),
        ("g", 3, "c", "c", UNCHANGED),
        ("g", 4, "c", None, DELETED),
    ]
    assert steps(operations.file_operations(history)) == expected
    assert steps(name_views.file_operations_by_name(history)) == expected
    for view in (holdings.current_manifest, name_views.current_manifest_by_name):
        assert collect_sorted_rows(
            view(history), "file_name", "file_md5sum", "fixity_date"
        ) == [("f", "a", day(4))]


def test_file_names_collide_across_buckets_only_in_name_views(spark):
    history = make_history_df(
        spark, ("f", "a", 1), ("f", "a", 2), record("f", "z", 1, bucket="C")
    )
    assert steps(name_views.file_operations_by_name(history), "bucket") == [
        ("B", 1, None, "a", CREATED),
        ("B", 1, None, "z", CREATED),
        ("B", 2, "a", "a", UNCHANGED),
        ("B", 2, "z", "a", NEW_VERSION),
        ("C", 1, None, "a", CREATED),
        ("C", 1, None, "z", CREATED),
    ]
    assert steps(operations.file_operations(history), "bucket") == [
        ("B", 1, None, "a", CREATED),
        ("B", 2, "a", "a", UNCHANGED),
        ("C", 1, None, "z", CREATED),
    ]
    assert collect_sorted_rows(
        name_views.current_manifest_by_name(history), "bucket"
    ) == [("B",)]
    assert collect_sorted_rows(holdings.current_manifest(history), "bucket") == [
        ("B",),
        ("C",),
    ]
    assert collect_sorted_rows(
        name_views.find_shared_file_names(history), "bucket", "outranked"
    ) == [("B", False), ("C", True)]


def test_conflicting_records_yield_cross_product_of_old_and_new_md5s(spark):
    history = make_history_df(
        spark,
        ("f", "a", 1),
        ("f", "a", 1),
        ("f", "b", 1),
        ("f", "a", 2),
        ("f", None, 2),
    )
    assert steps(operations.file_operations(history)) == [
        ("f", 1, None, "a", CREATED),
        ("f", 1, None, "b", CREATED),
        ("f", 2, "a", None, DELETED),
        ("f", 2, "a", "a", UNCHANGED),
        ("f", 2, "b", None, DELETED),
        ("f", 2, "b", "a", NEW_VERSION),
    ]


def test_emptied_bag_is_detected_only_with_run_log(spark):
    history = make_history_df(spark, ("f", "a", 1))
    run_log = make_df(spark, RUN_LOG_SCHEMA, [("B", "x", day(2)), ("B", "x", day(3))])
    assert steps(operations.file_operations(history)) == [("f", 1, None, "a", CREATED)]
    assert steps(operations.file_operations(history, run_log))[1:] == [
        ("f", 2, "a", None, DELETED)
    ]
    assert holdings.current_manifest(history).count() == 1
    assert holdings.current_manifest(history, run_log).count() == 0


def test_resolves_long_rename_chain_with_reused_names(spark):
    history = make_history_df(
        spark, *[(f"name-{run % 3}", "a", run) for run in range(1, 21)]
    )
    chains = lifecycles.resolve_file_move_chains(lifecycles.detect_file_moves(history))
    assert collect_sorted_rows(
        chains, "fixity_date", "final_name", "final_date", "moves"
    ) == [(day(run), "name-2", day(20), 21 - run) for run in range(2, 21)]


def test_replaying_changes_reproduces_current_manifest(spark, sample_dir):
    deduplicated = (
        read_table(spark, sample_dir, "file_records")
        .dropDuplicates([*FILE_KEY, "fixity_date"])
        .toArrow()
    )
    history = spark.createDataFrame(deduplicated)
    changes = collect_sorted_rows(
        operations.get_file_changes(history),
        *FILE_KEY,
        "fixity_date",
        "old_md5sum",
        "new_md5sum",
    )
    replayed = []
    for file_key, file_changes in groupby(changes, lambda change: change[:3]):
        md5 = None
        for *_, old_md5, new_md5 in file_changes:
            assert old_md5 == md5
            md5 = new_md5
        if md5:
            replayed.append((*file_key, md5))
    assert replayed == collect_sorted_rows(
        holdings.current_manifest(history), *FILE_KEY, "file_md5sum"
    )


def test_operations_are_unaffected_by_duplicates_and_partitioning(
    spark, odd_dir, many_tasks
):
    history = read_table(spark, odd_dir, "file_records")
    for view in (operations.file_operations, name_views.file_operations_by_name):
        assert_same_rows(view(history.union(history).repartition(5)), view(history))
