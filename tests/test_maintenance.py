"""Tests that derived tables stay consistent with a full recomputation."""

from random import Random

import pytest

from bagwarden.operators.holdings import current_manifest
from bagwarden.operators.operations import file_operations
from bagwarden.plans.maintenance import (
    CompactedHistory,
    CurrentFilesTable,
    MaterializedOperations,
)
from bagwarden.schemas import FILE_KEY, RECORDS_SCHEMA
from bagwarden.sources.tables import read_table
from tests.odd_archive import generate_edge_case_archive
from tests.support import (
    Stopped,
    assert_same_rows,
    day,
    read_files_recursively,
    make_df,
    record,
    collect_sorted_rows,
)


def test_merge_replaces_audited_bags_and_is_idempotent(spark, tmp_path):
    current_files = CurrentFilesTable(spark, str(tmp_path))
    current_files.load(
        make_df(
            spark,
            RECORDS_SCHEMA,
            [*(record(name, "a", 1) for name in "fgh"), record("f", "a", 1, bag="y")],
        )
    )
    audit = make_df(
        spark,
        RECORDS_SCHEMA,
        [record("f", "a", 2), record("g", "b", 2), record("i", "c", 2)],
    )
    assert collect_sorted_rows(
        current_files.merge(audit, "second"),
        "bag",
        "file_name",
        "file_md5sum",
        "action",
    ) == [
        ("x", "f", "a", "confirmed"),
        ("x", "g", "b", "updated"),
        ("x", "h", None, "deleted"),
        ("x", "i", "c", "inserted"),
        ("y", "f", "a", "untouched"),
    ]
    snapshot = read_files_recursively(tmp_path)
    current_files.merge(audit, "second")
    assert read_files_recursively(tmp_path) == snapshot


def test_late_arriving_run_corrects_only_the_next_run(spark, tmp_path, monkeypatch):
    def simulate_crash(*_, **__):
        raise Stopped

    materialized = MaterializedOperations(spark, str(tmp_path))
    on_time_batch = make_df(
        spark,
        RECORDS_SCHEMA,
        [record("f", "a", 1), record("f", "b", 3), record("f", "b", 4)],
    )
    late_batch = make_df(spark, RECORDS_SCHEMA, [record("f", "b", 2)])
    materialized.apply(on_time_batch, 1)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(materialized.operations, "merge", simulate_crash)
        materialized.apply(late_batch, 2)
    assert collect_sorted_rows(
        materialized.apply_all([on_time_batch, late_batch]),
        "fixity_date",
        "old_md5sum",
        "new_md5sum",
        "delivery",
    ) == [
        (day(1), None, "a", 1),
        (day(2), "a", "b", 2),
        (day(3), "b", "b", 2),
        (day(4), "b", "b", 1),
    ]
    assert materialized.history.read().count() == 4


def test_materialized_operations_match_recomputation_when_runs_span_batches(
    spark, tmp_path
):
    rng = Random(0)
    rows = generate_edge_case_archive(seed=2)["file_records"]
    batch_ids = [rng.randint(1, 3) for _ in rows]
    materialized = MaterializedOperations(spark, str(tmp_path))
    for batch_id in (1, 2, 3):
        materialized.apply(
            make_df(
                spark,
                RECORDS_SCHEMA,
                [r for r, n in zip(rows, batch_ids, strict=True) if n == batch_id],
            ),
            batch_id,
        )
        assert_same_rows(
            materialized.operations.read().drop("delivery"),
            file_operations(materialized.history.read()),
        )


def test_handles_nulls_duplicates_and_empty_batches_in_large_bag(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("bagwarden.operators.runs.LARGE_BAG_RECORDS", 2)
    null_key_rows = [
        record("f", "z", None),
        record("f", "z", 2, bag=None),
        record("f", "z", 2, bucket=None),
    ]
    first_batch = [
        record("f", "a", 1),
        record("f", "a", 1),
        record("f", "a", 3),
        record("", "e", 1, bag=""),
        *null_key_rows,
    ]
    late_batch = [
        record(None, "n", 2),
        record("f", "a", 1),
        record("g", None, 3),
        record("", None, 2, bag=""),
        *null_key_rows,
    ]
    materialized = MaterializedOperations(spark, str(tmp_path))
    operations = materialized.apply_all(
        make_df(spark, RECORDS_SCHEMA, rows) for rows in (first_batch, [], late_batch)
    )
    assert collect_sorted_rows(
        operations,
        "bag",
        "file_name",
        "fixity_date",
        "old_md5sum",
        "new_md5sum",
        "delivery",
    ) == [
        ("", "", day(1), None, "e", 1),
        ("", "", day(2), "e", None, 3),
        ("x", "f", day(1), None, "a", 1),
        ("x", "f", day(2), "a", None, 3),
        ("x", "f", day(3), None, "a", 3),
    ]
    assert_same_rows(
        materialized.history.read(),
        make_df(spark, RECORDS_SCHEMA, first_batch + late_batch),
    )


def test_compaction_is_lossless_and_idempotent(spark, sample_dir, tmp_path):
    records = read_table(spark, sample_dir, "file_records")
    valid_records = records.dropna(subset=[*FILE_KEY, "fixity_date"])
    job = CompactedHistory(spark, f"{tmp_path}/once")
    compacted = job.build(records)
    assert compacted.count() < valid_records.distinct().count()
    assert_same_rows(job.quarantine.read(), records.exceptAll(valid_records))
    assert_same_rows(current_manifest(compacted), current_manifest(valid_records))

    retained_records = compacted.withColumnRenamed("fixity_date", "same_as")
    restored = (
        job.dropped_runs.read()
        .join(retained_records, ["bucket", "bag", "same_as"])
        .select(*RECORDS_SCHEMA.names)
    )
    assert_same_rows(compacted.union(restored), valid_records.distinct())
    assert_same_rows(
        CompactedHistory(spark, f"{tmp_path}/twice").build(compacted), compacted
    )
