"""Tests for atomic, idempotent batch writes and their visibility in the catalog."""

from pathlib import Path

import pytest

from bagwarden.schemas import LONG, RECORDS_SCHEMA, STRING, build_schema
from bagwarden.session import CHECKPOINT_SETTING, new_work_folder
from bagwarden.sources.catalog import set_up_catalog
from bagwarden.sources.paths import SharedPath
from bagwarden.sources.stored import AppendTable, KeyedTable
from bagwarden.sources.tables import read_table
from tests.support import (
    Stopped,
    read_files_recursively,
    make_df,
    record,
    collect_sorted_rows,
    session_settings,
)

KEY_VALUE_SCHEMA = build_schema(key=STRING, value=LONG)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, KEY_VALUE_SCHEMA, rows)


def test_append_is_idempotent_per_batch(spark, tmp_path, pairs):
    table = AppendTable(spark, f"{tmp_path}/with space", KEY_VALUE_SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    assert table.append(pairs(("007", 1), ("", 2), (None, 3)), "first")
    assert not table.append(pairs(("other", 4)), "first")
    assert collect_sorted_rows(table.read()) == [(None, 3), ("", 2), ("007", 1)]


def test_append_is_atomic_when_a_row_fails(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    df = spark.range(8, numPartitions=4).selectExpr(
        "if(id = 7, raise_error('bad row'), 'k') AS key", "id AS value"
    )
    with pytest.raises(Exception, match="bad row"):
        table.append(df, "first")
    assert collect_sorted_rows(table.read()) == []
    assert table.append(df.where("value < 7"), "first")


@pytest.mark.parametrize("moved_files", [0, 2, 4])
def test_partial_rename_is_not_visible_and_completes_on_retry(
    spark, tmp_path, monkeypatch, moved_files
):
    original_rename = SharedPath.rename_to

    def fail_mid_rename(source, target):
        if source.is_file():
            return original_rename(source, target)
        names = sorted(source.file_sizes())
        for name in names[:moved_files]:
            original_rename(source / name, target / name)
        for name in names[moved_files:][:1]:
            target.make_folder()
            Path(f"{target.uri.removeprefix('file:')}/{name}").write_bytes(
                b"PAR1 and no more"
            )
        raise Stopped

    history = AppendTable(spark, f"{tmp_path}/file_records.parquet", RECORDS_SCHEMA)
    history.append(make_df(spark, RECORDS_SCHEMA, [record("old", "a", 1)]), "first")
    second_df = make_df(
        spark, RECORDS_SCHEMA, [record(f"f{n % 10}", "a", 2) for n in range(20)]
    ).repartition(4)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(SharedPath, "rename_to", fail_mid_rename)
        history.append(second_df, "second")
    assert (
        history.read().count()
        == read_table(spark, str(tmp_path), "file_records").count()
        == 1
    )

    for _ in range(2):
        assert not history.append(second_df.limit(3), "second")
    assert collect_sorted_rows(history.read("second")) == collect_sorted_rows(second_df)
    assert (
        spark.read.parquet(history.folder.uri, recursiveFileLookup=True).count() == 21
    )


def test_extend_series_commits_interrupted_part_before_appending(
    spark, tmp_path, pairs, monkeypatch
):
    def simulate_crash(_):
        raise Stopped

    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(SharedPath, "make_empty_file", simulate_crash)
        table.extend_series(pairs(("a", 1)), "s", ["key"])
    table.extend_series(pairs(("a", 2), ("b", 3)), "s", ["key"])
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 3)]


def test_append_rejects_path_traversal_in_batch_name(spark, tmp_path, pairs):
    with pytest.raises(ValueError):
        AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(pairs(), "x/../../y")


def test_extend_series_skips_keys_already_in_series(spark, tmp_path, pairs):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.extend_series(pairs(("a", 1), ("a", 2)), "s", ["key"])
    table.extend_series(pairs(("a", 3), ("b", 4)), "s", ["key"])
    table.extend_series(pairs(("a", 5)), "s2", ["key"])
    assert collect_sorted_rows(table.read_series("s")) == [("a", 1), ("a", 2), ("b", 4)]


@pytest.mark.parametrize("max_batches", [2, 32])
def test_merge_replaces_all_rows_for_key_across_generations(
    spark, tmp_path, pairs, max_batches
):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_batches=max_batches
    )
    table.merge(pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4)), "1")
    committed_files = read_files_recursively(tmp_path)
    initial_df = table.read()
    table.merge(pairs(("a", 5)), "2", clear=pairs(("a", 0), ("b", 0)))
    table.merge(pairs(("d", 6)), "3")
    table.merge(pairs(("c", 7)), "4")
    assert not table.merge(pairs(("a", 1)), "1")
    assert collect_sorted_rows(table.read()) == [("a", 5), ("c", 7), ("d", 6)]
    assert collect_sorted_rows(table.read(pairs(("a", 0), ("b", 0)).select("key"))) == [
        ("a", 5)
    ]
    assert initial_df.count() == 4
    assert committed_files.items() <= read_files_recursively(tmp_path).items()


def test_small_batches_are_compacted_without_rewriting_large_table(
    spark, tmp_path, pairs
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_batches=2)
    table.merge(
        spark.range(50_000).selectExpr(
            "string(id) AS key", "xxhash64(id) | 1024 AS value"
        ),
        "load",
    )
    for i in range(5):
        table.merge(pairs(("7", i), (f"new{i}", 0)), str(i), clear=pairs((str(i), 0)))
    assert len(list(tmp_path.glob("generation-*/batch-_snapshot"))) == 1
    assert table.read().count() == 50_000
    assert collect_sorted_rows(
        table.read(pairs(("7", 0), ("2", 0), ("new1", 0)).select("key"))
    ) == [("7", 4), ("new1", 0)]


def test_newest_by_column_determines_latest_rows(spark, tmp_path, pairs):
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        newest_by="value",
        max_batches=2,
    )
    for batch_id, value in enumerate([2, 1, 2]):
        table.merge(pairs(("a", value)), str(batch_id))
    assert collect_sorted_rows(table.read()) == [("a", 2), ("a", 2)]


def test_persisted_value_is_not_overwritten(spark, tmp_path):
    folder = SharedPath(spark, str(tmp_path))
    assert [folder.remember("time", value) for value in ("first", "second")] == [
        "first",
        "first",
    ]


def test_work_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {CHECKPOINT_SETTING: str(tmp_path)}):
            assert new_work_folder(spark, "x").startswith(f"{tmp_path}/x-")


def test_partitioned_input_keeps_its_partition_column(spark, tmp_path):
    history_df = make_df(spark, RECORDS_SCHEMA, [record("f", "a", 1, bucket="007")])
    history_df.write.parquet(f"{tmp_path}/file_records.parquet", partitionBy="bucket")
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path), "file_records")
    ) == collect_sorted_rows(history_df)


def test_catalog_views_include_rows_appended_after_first_read(spark, tmp_path):
    history = set_up_catalog(spark, "fresh_archive", str(tmp_path), table="audit_rows")
    assert spark.table("fresh_archive.current_manifest").count() == 0
    assert spark.catalog.getDatabase("fresh_archive").locationUri.startswith(
        history.folder.uri
    )
    history.append(make_df(spark, RECORDS_SCHEMA, [record("f", "a", 1)]), "first")
    assert collect_sorted_rows(
        spark.table("fresh_archive.current_manifest"), "file_md5sum"
    ) == [("a",)]

    history = set_up_catalog(spark, "fresh_archive", str(tmp_path), table="audit_rows")
    history.append(make_df(spark, RECORDS_SCHEMA, [record("f", "b", 2)]), "second")
    assert spark.table("fresh_archive.audit_rows").schema == RECORDS_SCHEMA
    operations_df = spark.newSession().table("fresh_archive.file_operations")
    assert collect_sorted_rows(operations_df, "old_md5sum", "new_md5sum") == [
        (None, "a"),
        ("a", "b"),
    ]
