import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, struct, when

from bagwarden.llm import queries
from bagwarden.llm.quality import (
    fit_quality_model,
    keep_good_documents,
    with_quality_score,
)
from bagwarden.llm.rule_ensemble import fit_rule_ensemble
from bagwarden.llm.text_statistics import STATISTICS, text_statistics
from tests.llm import corpus
from tests.llm.corpus import collect_multiset, create_documents_df, generate_text
from tests.support import executed_plan


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def labelled_texts(count: int) -> list[tuple[str, int]]:
    """Generate synthetic texts that are either clean (label 1) or corrupted in one of three ways (label 0)."""
    rng = random.Random(0)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " ## "),
        lambda text: " ".join(text.split()[:4] * 30),
    ]
    texts = (generate_text(rng, rng.randint(30, 200)) for _ in range(count))
    return [
        (rng.choice(corruptions)(text), 0) if rng.random() < 0.3 else (text, 1)
        for text in texts
    ]


def test_statistics_match_hand_computed_values(spark):
    documents_df = create_documents_df(
        spark, [(1, "Go go go NOW.\n\nx=1 ok\nx=1 ok"), (2, "ok"), (3, " \n")], 1
    )
    multiline_stats, single_word_stats, blank_stats = (
        row[0]
        for row in documents_df.orderBy("doc_id")
        .select(text_statistics(col("text")))
        .collect()
    )
    assert multiline_stats.asDict() == pytest.approx(
        {
            "words": 8,
            "mean_word_length": 20 / 8,
            "words_per_line": 8 / 3,
            "plain_word_share": 6 / 8,
            "short_word_share": 7 / 8,
            "upper_word_share": 1 / 8,
            "title_word_share": 1 / 8,
            "sentence_end_share": 1 / 8,
            "symbol_share": 2 / 20,
            "digit_share": 2 / 20,
            "repeated_word_share": 3 / 8,
            "stutter_share": 1 / 8,
            "repeated_trigram_share": 0,
            "repeated_line_share": 1 / 3,
        }
    )
    assert single_word_stats.stutter_share == 0
    assert blank_stats == (0,) * len(STATISTICS)


def test_sparse_ensemble_recovers_conjunction_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = (features["a"] > 0.4) & (features["b"] <= 0.7)
    noisy_labels = true_labels ^ (rng.random(6000) < 0.05)
    model = fit_rule_ensemble(
        {name: values[:4000] for name, values in features.items()},
        noisy_labels[:4000] * 1.0,
        penalty=5e-3,
    )
    held_out_df = spark.createDataFrame(
        pd.DataFrame({**features, "truth": true_labels})[4000:]
    )
    is_correct = (model.probability(struct(*features)) > 0.5) == col("truth")
    assert held_out_df.where(is_correct).count() > 0.99 * 2000
    assert len(model.rules) <= 10
    assert "a > 0." in str(model)


def test_filters_held_out_documents_by_quality_in_single_pass(spark):
    examples = labelled_texts(600)
    documents_df = corpus.with_colliding_columns(
        create_documents_df(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    )
    model = fit_quality_model(
        documents_df,
        labels(spark, [(n, examples[n][1]) for n in range(400)]),
        max_rows=250,
    )
    filtered_df = keep_good_documents(documents_df, model)
    assert {row.doc_id for row in filtered_df.collect() if row.doc_id >= 400} == {
        n for n in range(400, 600) if examples[n][1]
    }
    assert filtered_df.columns == documents_df.columns
    assert corpus.preserves_colliding_columns(filtered_df)
    assert executed_plan(filtered_df).count("measure(") == 1


def test_model_ignores_invalid_labels_and_duplicates_and_scores_edge_case_rows(spark):
    examples = labelled_texts(80)
    rows = [(n, text) for n, (text, _) in enumerate(examples)]
    label_rows = [(n, examples[n][1]) for n in range(70)]
    model = fit_quality_model(
        create_documents_df(spark, rows), labels(spark, label_rows)
    )
    invalid_labels = [(70, None), (71, 0), (71, 1), (72, 5), (None, 1), (999, 0)]
    assert (
        fit_quality_model(
            create_documents_df(spark, rows[::-1] + rows, 5),
            labels(spark, label_rows * 2 + invalid_labels),
        )
        == model
    )

    scored_rows = with_quality_score(
        create_documents_df(spark, corpus.make_edge_case_rows()), model
    ).collect()
    assert Counter((row.doc_id, row.text) for row in scored_rows) == Counter(
        corpus.make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert len({row.score for row in scored_rows if not row.text}) == 1


@pytest.mark.parametrize(
    ("given", "score"), [([], 0.75), ([(1, 1)], 0.875), ([(1, 0)], 0.375)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, given, score):
    documents_df = create_documents_df(spark, [(1, "a"), (2, None)])
    model = fit_quality_model(documents_df, labels(spark, given))
    assert [
        row.score for row in with_quality_score(documents_df, model).collect()
    ] == pytest.approx([score] * 2)


def test_uninformative_features_produce_intercept_only_model():
    model = fit_rule_ensemble({"a": np.ones(8)}, np.array([1.0, 1, 1, 0] * 2))
    assert (model.intercept, model.rules) == (pytest.approx(np.log(3), abs=1e-3), {})


def test_empty_input_returns_no_rows(spark):
    documents_df = create_documents_df(spark, [])
    assert (
        keep_good_documents(
            documents_df,
            fit_quality_model(documents_df, labels(spark, [(1, 1), (2, 0)])),
        ).count()
        == 0
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores_df = queries.quality_scores(spark, sample_dir)
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores_df.collect()
    )
    evaluation_df = scores_df.where("held_out").join(labels_df, "doc_id")
    assert evaluation_df.agg(expr("avg(int(predicted = quality))")).first()[0] > 0.97

    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_multiset(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_multiset(scores_df)
