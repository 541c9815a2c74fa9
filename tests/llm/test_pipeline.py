import random

from pyspark.sql.functions import expr

import corpus_pipeline
from bagwarden.session import write_work_table
from tests.llm import corpus
from tests.llm.corpus import collect_multiset, create_documents_df, generate_text


def write_corpus(spark, corpus_dir, rows, labels) -> str:
    corpus.with_colliding_columns(create_documents_df(spark, rows)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [
        (doc_id, generate_text(rng, 200), "a" if doc_id < 40 else "b")
        for doc_id in range(200)
    ]
    near_duplicates = [
        (1000 + doc_id, corpus.apply_random_edits(rng, text, 1), None)
        for doc_id, text, _ in clean_rows[:30]
    ]
    # Synthetic texts, deliberately corrupted for this test.
    low_quality_rows = [
        (2000 + i, generate_text(rng, 200).replace(" ", "### "), "b") for i in range(40)
    ]
    edge_case_rows = [(*row, "odd") for row in corpus.make_edge_case_rows()]
    labels = [(row[0], 1) for row in clean_rows[::2]] + [
        (row[0], 0) for row in low_quality_rows[::2]
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        clean_rows + near_duplicates + low_quality_rows + edge_case_rows,
        labels,
    )

    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(write_work_table(stage(spark, stage_dfs[-1], corpus_dir)))
    raw_df, filtered_df, deduplicated_df, mixed_df, packed_df = stage_dfs

    def collect_non_edge_case_ids(df) -> list[int]:
        return sorted(row.doc_id for row in df.where("NOT source <=> 'odd'").collect())

    assert (
        raw_df.schema == filtered_df.schema == deduplicated_df.schema == mixed_df.schema
    )
    assert collect_non_edge_case_ids(filtered_df) == [
        row[0] for row in clean_rows + near_duplicates
    ]
    assert collect_non_edge_case_ids(deduplicated_df) == [row[0] for row in clean_rows]
    assert collect_non_edge_case_ids(mixed_df.where("source = 'a'")) == sorted(
        [*range(40)] * 3
    )
    assert 0 < mixed_df.where("source = 'b'").count() < 160
    assert collect_multiset(packed_df.where("start = 0"), "doc_id") == collect_multiset(
        mixed_df, "doc_id"
    )
    assert packed_df.agg(
        expr("sum(length) = sum(if(start = 0, doc_tokens, 0))")
    ).first()[0]
    assert collect_multiset(
        corpus_pipeline.run(spark, corpus_dir).where("start = 0"), "doc_id"
    ) == collect_multiset(mixed_df, "doc_id")


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
