"""Predict which bags are likely to change, so that they can be audited more often."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    max_by,
    unix_micros,
    when,
)

from bagwarden.functions.times import to_micros
from bagwarden.operators.operations import operation_counts
from bagwarden.operators.runs import with_run_sequence
from bagwarden.schemas import BAG_KEY, RUN_KEY
from bagwarden.session import materialize

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ["change_rate", "recent_changes", "run_rate", "quiet_share", "size"]


@dataclass(frozen=True)
class BacktestResult:
    """A model's predictions and metrics for a holdout period."""

    predictions: DataFrame
    """Each bag's ``past_changes``, predicted change ``probability`` and actual ``changed`` label."""
    area_under_roc: float
    baseline_area_under_roc: float
    """The ROC AUC of a baseline that ranks bags by ``past_changes`` alone."""


def compute_run_activity(records: DataFrame) -> DataFrame:
    """Return each run's ``files`` count and ``changing`` flag, which is always false for a bag's first run."""
    return with_run_sequence(operation_counts(records)).selectExpr(
        *RUN_KEY,
        "run_no > 1 AND created + deleted + new_versions > 0 AS changing",
        "created + new_versions + unchanged AS files",
    )


def build_bag_features(
    activity: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build each bag's features from runs before ``cutoff``, and its ``changed`` label from the next ``horizon``.

    Counts are normalized to rates, so a model trained at an earlier cutoff on shorter histories still applies.
    """
    date = col("fixity_date")
    before_cutoff = date < cutoff
    has_changes = col("changing")

    def horizons_since(timestamp: Column) -> Column:
        return (unix_micros(lit(cutoff)) - unix_micros(timestamp)) / to_micros(horizon)

    return (
        activity.where(date < cutoff + horizon)
        .groupBy(*BAG_KEY)
        .agg(
            count_if(before_cutoff).alias("runs"),
            count_if(before_cutoff & has_changes).alias("past_changes"),
            count_if(before_cutoff & has_changes & (date >= cutoff - horizon)).alias(
                "recent"
            ),
            max_by("files", when(before_cutoff, date)).alias("files"),
            horizons_since(F.min(date)).alias("age"),
            horizons_since(F.max(when(before_cutoff & has_changes, date))).alias(
                "quiet"
            ),
            bool_or(~before_cutoff & has_changes).alias("changed"),
        )
        .where("runs > 0")
        .selectExpr(
            *BAG_KEY,
            "past_changes",
            "changed",
            "ln((past_changes + 0.5) / (age + 1)) AS change_rate",
            "log1p(recent) AS recent_changes",
            "ln(runs / (age + 1)) AS run_rate",
            "coalesce(quiet / age, 1) AS quiet_share",
            "log1p(files) AS size",
        )
    )


def train_model(
    activity: DataFrame, cutoff: datetime, horizon: timedelta
) -> PipelineModel:
    """Fit a logistic regression that predicts changes in the last ``horizon`` before ``cutoff`` from earlier runs."""
    examples = build_bag_features(activity, cutoff - horizon, horizon).selectExpr(
        *FEATURE_COLUMNS, "double(changed) AS label"
    )
    # Four balanced examples act as a weak prior, keeping the fit well defined with little data or a single class.
    prior = activity.sparkSession.range(4, numPartitions=1).selectExpr(
        *(f"double(id DIV 2) AS {name}" for name in FEATURE_COLUMNS),
        "double(id % 2) AS label",
    )
    stages = [
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial", regParam=0.01, tol=1e-4, predictionCol="probability"
        ),
    ]
    return Pipeline(stages=stages).fit(materialize(examples.union(prior)))


def score_bags(
    model: PipelineModel, activity: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Predict each bag's ``probability`` of changing within ``horizon`` after ``cutoff``."""
    scored = model.transform(build_bag_features(activity, cutoff, horizon))
    return scored.select(
        *BAG_KEY,
        "past_changes",
        "changed",
        F.round("probability", 6).alias("probability"),
    )


def backtest(
    records: DataFrame, cutoff: datetime, end: datetime, model_path: str
) -> BacktestResult:
    """Train on records before ``cutoff``, save the model to a new path, and evaluate it from ``cutoff`` to ``end``.

    Evaluation metrics are written as JSON to the ``quality`` directory under ``model_path``.
    """
    activity = materialize(compute_run_activity(records))
    model = train_model(activity, cutoff, end - cutoff)
    model.save(model_path)
    predictions = materialize(score_bags(model, activity, cutoff, end - cutoff))

    def compute_auc(score_column: str) -> float:
        scores_and_labels = predictions.selectExpr(
            f"double({score_column}) AS rawPrediction", "double(changed) AS label"
        )
        return BinaryClassificationEvaluator().evaluate(scores_and_labels)

    result = BacktestResult(
        predictions, compute_auc("probability"), compute_auc("past_changes")
    )
    metrics = predictions.agg(
        lit(cutoff).alias("cut"),
        lit(end).alias("end"),
        count("*").alias("bags"),
        count_if("changed").alias("changed_bags"),
        lit(result.area_under_roc).alias("area_under_roc"),
        lit(result.baseline_area_under_roc).alias("baseline_area_under_roc"),
    )
    metrics.write.option("timeZone", "UTC").json(f"{model_path}/quality")
    log.info(
        "area under ROC: %.3f, past changes alone: %.3f",
        result.area_under_roc,
        result.baseline_area_under_roc,
    )
    return result
