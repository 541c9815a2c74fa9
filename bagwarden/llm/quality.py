"""Document quality classifier: a sparse, interpretable rule ensemble over text statistics."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from bagwarden.llm.frames import (
    select_id_and_text,
    set_default_arrow_batch_size,
    sanitize_text,
    unique_column_name,
)
from bagwarden.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from bagwarden.llm.text_statistics import STATISTICS, text_statistics

MAX_TRAINING_ROWS = 50_000
MIN_SCORE = 0.7

# Default score when there are no labels. It exceeds MIN_SCORE so that an untrained model filters nothing out.
_PRIOR = 0.75


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> RuleEnsemble:
    """Train on at most ``max_rows`` documents labelled 0 or 1 in ``labels_df`` (``doc_id, quality``).

    Rows are sampled by a seeded hash of the id; features come from the text only. Null, conflicting and unmatched
    labels are ignored, and rows are deduplicated. If fewer than two classes remain, the model predicts a constant
    score, which is 0.75 when there are no labels.
    """
    sample_hash = xxhash64(lit(seed), "doc_id")
    valid_labels_df = (
        labels_df.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(avg("quality").alias("label"))
        .where("label IN (0, 1)")
    )
    sampled_labels_df = (
        valid_labels_df.where(
            pmod(sample_hash, lit(max(valid_labels_df.count(), 1))) < max_rows
        )
        .orderBy(sample_hash)
        .limit(max_rows)
    )
    training_data = (
        select_id_and_text(docs_df)
        .join(broadcast(sampled_labels_df), "doc_id")
        .select(
            sample_hash.alias("draw"),
            "label",
            text_statistics(col("text")).alias("statistics"),
        )
        .select("draw", "label", "statistics.*")
        .distinct()
        .orderBy("draw", *STATISTICS)
        .limit(max_rows)
        .toArrow()
    )
    labels = training_data["label"].to_numpy()
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    if not n_positive or not n_negative:
        return RuleEnsemble(
            math.log((n_positive + _PRIOR) / (n_negative + 1 - _PRIOR)), {}
        )
    return fit_rule_ensemble(
        {name: training_data[name].to_numpy() for name in STATISTICS}, labels, seed=seed
    )


def with_quality_score(
    docs_df: DataFrame, model: RuleEnsemble, name: str = "score"
) -> DataFrame:
    """Add or replace the column ``name`` with the probability (0 to 1) that the full text is high quality.

    Rows are scored independently, so identical texts get the same score. Other columns are preserved, and null
    text is treated as empty.
    """
    set_default_arrow_batch_size(docs_df.sparkSession)
    features_col = unique_column_name(docs_df, f"statistics_for_{name}")
    features_df = docs_df.withColumn(features_col, text_statistics(sanitize_text()))
    return features_df.withColumn(name, model.probability(col(features_col))).drop(
        features_col
    )


def keep_good_documents(
    docs_df: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows with a quality score of at least ``min_score``, with their columns unchanged."""
    score_col = unique_column_name(docs_df, "score")
    return (
        with_quality_score(docs_df, model, score_col)
        .where(col(score_col) >= min_score)
        .drop(score_col)
    )
