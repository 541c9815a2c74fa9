"""Tests that check estimates against exact values, and models against held-out data and injected anomalies."""

import re
from bisect import bisect_left, bisect_right
from datetime import UTC, datetime

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from bagwarden.operators.anomalies import detect_anomalous_runs
from bagwarden.operators.profiles import forecast_bucket_growth
from bagwarden.plans import change_model
from bagwarden.queries import insights
from bagwarden.queries.definitions import load_sql_definition
from bagwarden.schemas import RECORDS_SCHEMA, RUN_LOG_SCHEMA
from bagwarden.session import materialize
from bagwarden.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    record,
    collect_sorted_rows,
    run_sql,
)

CUT = datetime(2024, 10, 1, tzinfo=UTC)
END = datetime(2025, 1, 1, tzinfo=UTC)


@pytest.fixture(params=["large", "odd_dir", "empty_dir"])
def any_dir(request, sample_root):
    return (
        str(sample_root / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def area_under_roc(scores_and_labels: list[tuple[float, bool]]) -> float:
    negatives = sorted(score for score, label in scores_and_labels if not label)
    doubled_ranks = [
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score, label in scores_and_labels
        if label
    ]
    return sum(doubled_ranks) / 2 / len(doubled_ranks) / len(negatives)


def test_distinct_estimates_are_within_five_percent(spark, any_dir):
    exact = collect_sorted_rows(
        run_sql(any_dir, load_sql_definition("exact_distinct_content"))
    )
    estimated = collect_sorted_rows(insights.approx_distinct_content(spark, any_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, any_dir):
    sizes = {}
    for size, _, name in collect_sorted_rows(
        run_sql(any_dir, "SELECT DISTINCT size, bucket, name FROM bucket_objects")
    ):
        if "/data/" in name and not name.endswith("/"):
            extension = re.search(r"\.([A-Za-z0-9]{1,8})\Z", name)
            sizes.setdefault(extension[1].lower() if extension else "", []).append(size)
    profile = collect_sorted_rows(insights.approx_size_quantiles(spark, any_dir))
    assert [row[:3] for row in profile] == sorted(
        (ext, len(ext_sizes), sum(ext_sizes)) for ext, ext_sizes in sizes.items()
    )
    for extension, file_count, _, *quantiles in profile:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in sizes[extension]
            assert (
                bisect_right(sizes[extension], value) / file_count
                >= probability - 0.005
            )
            assert (
                bisect_left(sizes[extension], value) / file_count <= probability + 0.005
            )


def test_forecast_keeps_precision_for_small_trend_in_large_bucket(spark):
    rows = [
        record("f", "a", 30 * month - 15, file_size=10**17 + month)
        for month in range(1, 13)
    ]
    rows += [
        record("f", "a", 100, bucket="constant", file_size=10**17 + 1),
        record("f", "a", 330, bucket="young"),
    ]
    forecast = forecast_bucket_growth(
        make_df(spark, RECORDS_SCHEMA, rows), 2024, months_ahead=1
    )
    assert collect_sorted_rows(
        forecast, "bucket", "months_used", "bytes_per_month"
    ) == [("B", 12, 1.0), ("constant", 9, 0.0)]


def test_predicts_valid_probability_for_every_bag(spark, data_dir):
    predictions = insights.predict_bag_changes(spark, data_dir)
    assert_same_rows(
        predictions.drop("probability"),
        run_sql(data_dir, load_sql_definition("bag_change_outcomes")),
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted_rows(predictions, "probability")
    )


def test_model_beats_baseline_on_held_out_quarter_without_leakage(
    spark, sample_root, tmp_path
):
    records = read_table(spark, str(sample_root / "sf0.1"), "file_records")
    backtest = change_model.backtest(records, CUT, END, f"{tmp_path}/model")
    auc = area_under_roc(
        collect_sorted_rows(backtest.predictions, "probability", "changed")
    )
    assert auc > area_under_roc(
        collect_sorted_rows(backtest.predictions, "past_changes", "changed")
    )
    assert backtest.area_under_roc == pytest.approx(auc, abs=0.005)
    assert (
        spark.read.json(f"{tmp_path}/model/quality").first()["area_under_roc"]
        == backtest.area_under_roc
    )

    pre_cutoff_activity = materialize(
        change_model.compute_run_activity(records.where(col("fixity_date") < CUT))
    )
    for model in (
        PipelineModel.load(f"{tmp_path}/model"),
        change_model.train_model(pre_cutoff_activity, CUT, END - CUT),
    ):
        predictions = change_model.score_bags(
            model, pre_cutoff_activity, CUT, END - CUT
        )
        assert_same_rows(
            predictions.drop("changed"), backtest.predictions.drop("changed")
        )


def test_flags_injected_anomalies_but_not_routine_changes(spark):
    def get_file_state(bag: str, file_no: int, run: int) -> tuple[str, int] | None:
        """Return a file's MD5 and upload day, or None if it is absent. All anomalies are synthetic and occur at run 6."""
        if bag == "busy" and file_no < 15:
            return f"v{run}", run
        if bag == "encrypted" and run >= 6:
            return "garbled", 6
        if bag == "rotting" and run >= 6 and file_no == 0:
            return "flipped", 0
        is_missing = {
            "purged": run >= 6 and file_no < 12,
            "emptied": run >= 6,
            "glitch": run == 6 and file_no < 12,
        }
        return None if is_missing.get(bag) else ("first", 0)

    bags = ["quiet", "busy", "encrypted", "rotting", "purged", "emptied", "glitch"]
    rows = [
        record(f"f{file_no}", state[0], run, bag=bag, file_updated_date=day(state[1]))
        for bag in bags
        for file_no in range(20)
        for run in range(1, 9)
        if (state := get_file_state(bag, file_no, run))
    ]
    findings = detect_anomalous_runs(
        make_df(spark, RECORDS_SCHEMA, rows),
        make_df(spark, RUN_LOG_SCHEMA, [("B", "emptied", day(6))]),
    )
    assert collect_sorted_rows(
        findings, "bag", "fixity_date", "finding", "files_affected"
    ) == [
        ("emptied", day(6), "mass_deletion", 20),
        ("encrypted", day(6), "mass_overwrite", 20),
        ("purged", day(6), "mass_deletion", 12),
        ("rotting", day(6), "tampering", 1),
    ]


def test_conflicting_records_are_not_flagged_as_tampering_or_deletion(spark):
    rows = [
        record(f"f{file_no}", "m", run) for file_no in range(20) for run in range(1, 9)
    ]
    rows += [record(f"f{file_no}", "z", 4) for file_no in range(20)]
    rows += [
        record("f", md5, run, bag="y")
        for run, md5 in [(1, "a"), (2, "a"), (2, "b"), (3, "b")]
    ]
    assert collect_sorted_rows(
        detect_anomalous_runs(make_df(spark, RECORDS_SCHEMA, rows)),
        "bag",
        "fixity_date",
        "finding",
    ) == [("y", day(3), "tampering")]


def test_flags_tampering_when_files_reappear_with_different_checksums(spark):
    rows = [
        record(f"f{file_no}", "flipped" if file_no and run > 4 else "first", run)
        for file_no in range(20)
        for run in range(1, 9)
        if not (file_no and run == 4)
    ]
    findings = detect_anomalous_runs(make_df(spark, RECORDS_SCHEMA, rows))
    assert collect_sorted_rows(
        findings, "fixity_date", "finding", "files_before", "files_affected"
    ) == [(day(5), "tampering", 20, 19)]
