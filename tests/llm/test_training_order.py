import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from bagwarden.llm import queries
from bagwarden.llm.training_order import (
    iterate_sequences,
    permute,
    read_layout,
    read_training_set,
    write_training_set,
)
from bagwarden.sources.stored import AppendTable
from tests.llm.corpus import with_colliding_columns
from tests.support import Stopped

_SCHEMA = pa.schema(
    {"sequence_id": pa.int64(), "doc_ids": pa.list_(pa.int64()), "ids": pa.binary()}
)


def make_sequences_df(spark, rows):
    serialized_rows = [
        (
            sequence_id,
            [sequence_id],
            None if ids is None else np.array(ids, "<u4").tobytes(),
        )
        for sequence_id, ids in rows
    ]
    arrow_table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row, strict=True)) for row in serialized_rows], _SCHEMA
    )
    return with_colliding_columns(
        spark.createDataFrame(arrow_table)
        .repartition(3)
        .sortWithinPartitions("sequence_id", "ids")
    )


def make_sequence_rows(vocabulary_size: int) -> list[tuple]:
    rng = random.Random(0)
    rows = [
        (sequence_id, rng.choices(range(vocabulary_size), k=rng.randint(1, 8)))
        for sequence_id in range(100)
    ]
    return [
        *rows,
        rows[0],
        (None, [vocabulary_size - 1] * 8),
        (200, []),
        (201, None),
        (202, [0, 0]),
    ]


def write(spark, rows, output_dir, key="key", vocabulary_size=1 << 16):
    return write_training_set(
        make_sequences_df(spark, rows),
        str(output_dir),
        key,
        vocabulary_size,
        8,
        shard_sequences=16,
        waves=2,
    )


def read_shard_files(output_dir) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(output_dir.glob("shard-*"))}


@given(st.integers(1, 3000), st.text(max_size=5))
def test_permutation_is_valid_for_any_count_and_key(count, key):
    assert np.array_equal(
        np.sort(permute(np.arange(count), count, key)), np.arange(count)
    )


def test_permutation_is_pseudorandom_and_depends_on_key():
    positions = np.arange(20_000)
    permuted_a = permute(positions, 20_000, "a")
    permuted_b = permute(positions, 20_000, "b")
    assert (
        np.abs(
            np.corrcoef([positions, permuted_a, permuted_b, np.roll(permuted_a, 1)])
            - np.eye(4)
        ).max()
        < 0.03
    )
    assert len(set(permute(positions, 10**15, "a") // 10**13)) == 100


@pytest.mark.parametrize(("vocabulary_size", "stride"), [(1 << 16, 20), (100_000, 36)])
def test_round_trip_from_any_slot(spark, tmp_path, vocabulary_size, stride):
    rows = make_sequence_rows(vocabulary_size)
    index = (
        write(spark, rows, tmp_path, vocabulary_size=vocabulary_size)
        .orderBy("slot")
        .collect()
    )
    assert [row[:3] for row in index] == [
        (slot, slot // 16, slot % 16 * stride) for slot in range(105)
    ]
    assert Counter(row.sequence_id for row in index) == Counter(
        sequence_id for sequence_id, _ in rows
    )
    assert [len(content) for content in read_shard_files(tmp_path).values()] == [
        16 * stride
    ] * 6 + [9 * stride]

    expected = [dict(rows)[row.sequence_id] or [] for row in index]
    for first_slot in (0, 16, 37, 104, 105, 500):
        assert [
            ids.tolist() for ids in iterate_sequences(f"file:{tmp_path}", first_slot)
        ] == expected[first_slot:]
    result_rows = read_training_set(spark, str(tmp_path), 37).orderBy("slot").collect()
    assert [
        (slot, np.frombuffer(ids, "<u4").tolist()) for slot, ids in result_rows
    ] == list(enumerate(expected))[37:]


def test_interrupted_write_resumes_on_restart(spark, tmp_path, monkeypatch):
    rows = make_sequence_rows(1000)
    original_append = AppendTable.append

    def fail_before_second_wave(table, wave_df, name):
        if name != "from-shard-0":
            raise Stopped
        return original_append(table, wave_df, name)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(AppendTable, "append", fail_before_second_wave)
        write(spark, rows, tmp_path / "stopped")
    with pytest.raises(FileNotFoundError):
        read_layout(f"file:{tmp_path}/stopped")
    with pytest.raises(FileExistsError):
        write(spark, rows, tmp_path / "stopped", key="another")

    assert sorted(write(spark, rows, tmp_path / "stopped").collect()) == sorted(
        write(spark, rows, tmp_path).collect()
    )
    assert read_shard_files(tmp_path / "stopped") == read_shard_files(tmp_path)


@pytest.mark.parametrize("ids", [[1] * 9, [1 << 16]])
def test_rejects_oversized_sequence_or_out_of_range_token_id(spark, tmp_path, ids):
    with pytest.raises(PythonException, match="a sequence has over"):
        write(spark, [(1, ids)], tmp_path)


def test_empty_input_writes_empty_training_set(spark, tmp_path):
    assert (
        write(spark, [], tmp_path).count()
        == read_training_set(spark, str(tmp_path)).count()
        == 0
    )
    assert list(iterate_sequences(f"file:{tmp_path}")) == []


def test_query_stores_every_token_of_every_document(spark, sample_dir):
    slots = queries.training_shards(spark, sample_dir).collect()
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert sorted(row.slot for row in slots) == list(range(len(slots)))
    assert sum(row.n_tokens for row in slots) == sum(piece.length for piece in pieces)
    assert {doc_id for row in slots for doc_id in row.doc_ids} == {
        piece.doc_id for piece in pieces
    }
    assert {piece.ids_crc32 for piece in pieces if piece.length == 1024} <= {
        row.ids_crc32 for row in slots
    }
