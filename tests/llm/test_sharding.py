import random
from collections import Counter, defaultdict

import pytest
import xxhash

from bagwarden.llm import queries, sharding
from bagwarden.llm.sharding import (
    build_directory,
    lookup_shard,
    with_shard,
    write_shards,
)
from tests.llm import corpus
from tests.llm.corpus import collect_multiset, create_documents_df, generate_text


def row_size_bytes(text: str | None) -> int:
    return len((text or "").encode()) + 8


def hash_bits(doc_id: int) -> str:
    return f"{xxhash.xxh64_intdigest(doc_id.to_bytes(8, 'little', signed=True), seed=42):064b}"


def reference_shard_assignments(
    rows: list[tuple], limit: int, prefix: str = ""
) -> dict[int, str]:
    if sum(row_size_bytes(text) for _, text in rows) <= limit or len(rows) == 1:
        return {doc_id: f"b{prefix}" for doc_id, _ in rows}
    shards = {}
    for child_prefix in (prefix + "0", prefix + "1"):
        shards |= reference_shard_assignments(
            [row for row in rows if hash_bits(row[0]).startswith(child_prefix)],
            limit,
            child_prefix,
        )
    return shards


def assign_shards(spark, rows: list[tuple], limit: int) -> dict[int, str]:
    documents_df = create_documents_df(spark, rows)
    return dict(
        with_shard(documents_df, build_directory(documents_df, limit))
        .select("doc_id", "shard")
        .collect()
    )


def make_skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(0)
    return [
        (doc_id, generate_text(rng, rng.choice([2, 5, 10, 10, 150])))
        for doc_id in range(count)
    ]


@pytest.mark.parametrize(
    ("limit", "bits_per_pass"), [(600, 10), (5000, 3), (10**9, 10)]
)
def test_only_oversized_buckets_split(spark, monkeypatch, limit, bits_per_pass):
    monkeypatch.setattr(sharding, "_BITS_PER_PASS", bits_per_pass)
    rows = make_skewed_rows(800)
    assert assign_shards(spark, rows, limit) == reference_shard_assignments(rows, limit)


def test_bucket_exactly_at_size_limit_is_not_split(spark):
    rows = [(1, "ab"), (2, "é")]
    assert set(assign_shards(spark, rows, 20).values()) == {"b"}
    assert len(set(assign_shards(spark, rows, 19).values())) == 2


def test_directory_covers_unseen_documents(spark):
    directory = build_directory(create_documents_df(spark, make_skewed_rows(60)), 600)
    unseen_df = with_shard(
        create_documents_df(spark, [(doc_id, "") for doc_id in range(1000, 3000)]),
        directory,
    )
    assert sorted(row.doc_id for row in unseen_df.collect()) == list(range(1000, 3000))


def test_written_shards_preserve_edge_case_rows_and_respect_size_limit(
    spark, tmp_path, many_tasks
):
    rng = random.Random(1)
    hot_key_rows = [(7, "the same row")] * 500 + [
        (None, generate_text(rng, rng.choice([5, 50, 300]))) for _ in range(60)
    ]
    rows = [*make_skewed_rows(200), *corpus.make_edge_case_rows(), *hot_key_rows]
    sharded_df = write_shards(
        corpus.with_colliding_columns(create_documents_df(spark, rows)),
        str(tmp_path),
        3000,
    )
    assert collect_multiset(sharded_df, "doc_id", "text") == Counter(rows)
    assert corpus.preserves_colliding_columns(sharded_df)

    sizes_by_shard = defaultdict(list)
    buckets_by_doc = defaultdict(set)
    for row in sharded_df.collect():
        sizes_by_shard[row.shard].append(row_size_bytes(row.text))
        buckets_by_doc[row.doc_id].add(row.shard.partition("-")[0])
    assert all(
        sum(row_sizes) <= 3000 or len(row_sizes) == 1
        for row_sizes in sizes_by_shard.values()
    )
    assert len(list(tmp_path.glob("documents/shard=*/*.parquet"))) == len(
        sizes_by_shard
    )
    assert all(
        buckets_by_doc[doc_id] == {lookup_shard(spark, str(tmp_path), doc_id)}
        for doc_id in (0, 7, 199, None)
    )


@pytest.mark.parametrize("ids", [range(4000), [7] * 2000], ids=["distinct", "repeated"])
def test_write_task_count_scales_with_shard_count(spark, tmp_path, ids):
    write_shards(
        create_documents_df(spark, [(doc_id, "twelve bytes") for doc_id in ids]),
        str(tmp_path),
        2600,
    )
    shards_by_task = Counter(
        path.name.split("-")[1] for path in tmp_path.glob("documents/shard=*/*.parquet")
    )
    assert len(shards_by_task) > 30
    assert set(shards_by_task.values()) == {1}


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_shards(create_documents_df(spark, []), str(tmp_path)).count() == 0


def test_query_reads_back_every_document(spark, sample_dir):
    expected_df = queries.read_corpus_table(spark, sample_dir, "documents").selectExpr(
        "doc_id", "sha2(text, 256)"
    )
    assert collect_multiset(
        queries.document_shards(spark, sample_dir), "doc_id", "text_sha256"
    ) == collect_multiset(expected_df)
