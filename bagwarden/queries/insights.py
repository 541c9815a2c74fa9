"""Queries for approximate statistics, forecasting, change prediction and anomaly detection."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from bagwarden.operators import anomalies, profiles
from bagwarden.plans import change_model
from bagwarden.queries.defaults import YEAR
from bagwarden.session import new_work_folder
from bagwarden.sources.tables import read_table, read_tables


def approx_distinct_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of audited file names and contents, per bucket and month and in total."""
    return profiles.approx_distinct_content(read_table(spark, data_dir, "file_records"))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, total size and approximate size quantiles per file format."""
    return profiles.approx_size_quantiles(read_table(spark, data_dir, "bucket_objects"))


def forecast_bucket_growth(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Forecast each bucket's audited volume for the six months after ``year`` by extrapolating its trend."""
    return profiles.forecast_bucket_growth(
        read_table(spark, data_dir, "file_records"), year
    )


def predict_bag_changes(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = datetime(2024, 10, 1, tzinfo=UTC),
    end: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Return each bag's predicted probability of changing between ``cut`` and ``end``, and the actual outcome."""
    records = read_table(spark, data_dir, "file_records")
    return change_model.backtest(
        records, cut, end, new_work_folder(spark, "change-model")
    ).predictions


def unusual_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs that suggest mass deletion, mass overwriting or tampering, relative to the bag's other runs."""
    return anomalies.detect_anomalous_runs(
        *read_tables(spark, data_dir, "file_records", "run_log")
    )
