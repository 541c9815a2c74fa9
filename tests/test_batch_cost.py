"""Use Spark task metrics to verify that small batches read only a fraction of the stored data."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, input_file_name, lit, md5

from bagwarden.operators import pruning, skew
from bagwarden.plans import audit, publishing
from bagwarden.plans.maintenance import MaterializedOperations
from bagwarden.schemas import (
    EVENTS_SCHEMA,
    LONG,
    RECORDS_SCHEMA,
    RUN_KEY,
    RUN_LOG_SCHEMA,
    STRING,
    build_schema,
)
from bagwarden.session import materialize
from bagwarden.sources.stored import KeyedTable
from bagwarden.sources.tables import read_table, stream_table
from bagwarden.streaming.alerts import Baselines, OverwriteAlerts, UnauditedChanges
from bagwarden.streaming.traffic import UploadBursts
from tests.support import (
    assert_same_rows,
    day,
    make_event,
    make_df,
    record,
    collect_sorted_rows,
    session_settings,
)

NUM_STORED_RECORDS = 600_000
NUM_BAGS = 2000


def collect_stage_metrics(spark, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics of its Spark stages."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setJobGroup(job_group := uuid.uuid4().hex, "")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = (
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    )
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]


def rows_scanned(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows read from files, including checkpoints."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def bytes_shuffled(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle bytes written."""
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )


def rows_shuffled(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records written."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


@contextmanager
def too_many_keys_to_broadcast(spark) -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        patch.setattr(skew, "_ROW_OVERHEAD_BYTES", skew.BROADCAST_LIMIT_BYTES + 1)
        yield


@pytest.fixture(scope="module")
def history(spark) -> DataFrame:
    """Build a history of 30 files per bag, recorded on each of the year's first ten days, in arrival order."""
    return spark.range(NUM_STORED_RECORDS).selectExpr(
        "'B' AS bucket",
        f"format_string('bag%04d', id DIV 30 % {NUM_BAGS}) AS bag",
        "concat(bag, '/data/', string(id % 30)) AS file_name",
        "1L AS file_size",
        "timestamp_seconds(0) AS file_updated_date",
        "'c' AS file_crc32c",
        "'old' AS file_md5sum",
        f"timestamp_seconds({day(1).timestamp():.0f} + id DIV {30 * NUM_BAGS} * 86400) AS fixity_date",
    )


def make_events_from_history(history: DataFrame) -> DataFrame:
    """Build one upload event per record, within twelve hours after its audit run."""
    return history.selectExpr(
        "xxhash64(file_name, fixity_date) AS event_id",
        "fixity_date + (1 + int(substring_index(file_name, '/', -1))) * INTERVAL 20 MINUTES AS event_time",
        "bucket",
        "'object.finalize' AS event_type",
        "concat('projects/_/buckets/B/objects/', file_name) AS resource_name",
    )


@pytest.fixture
def new_events(spark) -> DataFrame:
    """Build 1,000 uploads across 40 random bags, each with the timestamp of its bag's last stored upload."""
    names = [
        f"bag{bag:04}/data/{file}"
        for bag in Random(0).sample(range(NUM_BAGS), 40)
        for file in range(25)
    ]
    event_time = day(10) + timedelta(hours=10)
    return make_df(
        spark,
        EVENTS_SCHEMA,
        [
            make_event(n, name, event_time, attributes={"md5Hash": "AAAA"})
            for n, name in enumerate(names)
        ],
    )


def test_single_row_delivery_avoids_full_scan(spark, tmp_path, history):
    view = MaterializedOperations(spark, str(tmp_path))
    view.apply(history, 1)
    delivery = make_df(
        spark, RECORDS_SCHEMA, [record("bag0777/data/0", "new", 5.5, bag="bag0777")]
    )
    assert (
        0
        < rows_scanned(spark, lambda: view.apply(delivery, 2))
        < NUM_STORED_RECORDS / 30
    )
    assert view.operations.read().where("delivery = 2").count() == 60


def test_delivery_is_evaluated_once(spark, tmp_path):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    records = make_df(
        spark, RECORDS_SCHEMA, [record("f", "a", run_day) for run_day in range(1, 6)]
    )
    MaterializedOperations(spark, str(tmp_path)).apply(
        records.mapInArrow(count_rows, RECORDS_SCHEMA), 1
    )
    assert rows_evaluated.value == 5


def test_new_run_for_all_bags_scans_history_once_and_skips_stored_operations(
    spark, tmp_path, history
):
    records = history.where("bag < 'bag0100'")
    is_new = col("fixity_date") == day(10)
    view = MaterializedOperations(spark, str(tmp_path))
    view.apply(records.where(~is_new), 1)
    delivery = materialize(records.where(is_new))
    assert rows_scanned(spark, lambda: view.apply(delivery, 2)) < 1.5 * records.count()
    assert collect_sorted_rows(view.operations.read().groupBy("delivery").count()) == [
        (1, 27_000),
        (2, 3000),
    ]


def test_delivery_shuffle_size_is_stable_when_runs_exceed_broadcast_limit(
    spark, tmp_path, history
):
    records = history.where("bag < 'bag0100'").withColumn(
        "file_md5sum", md5("file_name")
    )
    broadcast_view, fallback_view = (
        MaterializedOperations(spark, f"{tmp_path}/{name}") for name in ("few", "many")
    )
    baseline_bytes = bytes_shuffled(spark, lambda: broadcast_view.apply(records, 1))
    with too_many_keys_to_broadcast(spark):
        assert (
            bytes_shuffled(spark, lambda: fallback_view.apply(records, 1))
            < 1.1 * baseline_bytes
        )
    assert_same_rows(fallback_view.operations.read(), broadcast_view.operations.read())


def test_keyed_table_read_shuffles_only_requested_or_replaced_keys(spark, tmp_path):
    df = spark.range(40_000).selectExpr(
        "nullif(id DIV 100, 399) AS key", "md5(string(id)) AS value"
    )
    table = KeyedTable(
        spark, str(tmp_path), build_schema(key=LONG, value=STRING), ["key"]
    )
    replacements = spark.range(5).selectExpr("id AS key", "'new' AS value")
    full_shuffle_bytes = bytes_shuffled(spark, lambda: table.merge(df, "first"))
    table.merge(replacements, "second", clear=spark.range(10).toDF("key"))
    expected = df.where("key >= 10 OR key IS NULL").union(replacements)
    requested_keys = spark.range(0, 399, 2).toDF("key")
    with too_many_keys_to_broadcast(spark):
        assert (
            bytes_shuffled(spark, lambda: table.read().toArrow())
            < 0.15 * full_shuffle_bytes
        )
        assert (
            bytes_shuffled(
                spark,
                lambda: skew.semi_join(df, requested_keys.where("key < 20")).toArrow(),
            )
            < 0.15 * full_shuffle_bytes
        )
        assert_same_rows(table.read(), expected)
        assert_same_rows(table.read(requested_keys), expected.where("key % 2 = 0"))


def test_overwrite_alerts_micro_batch_avoids_full_scan(
    spark, tmp_path, history, new_events
):
    history.write.parquet(f"{tmp_path}/file_records.parquet")
    job = OverwriteAlerts(
        spark, f"{tmp_path}/job", stream_table(spark, str(tmp_path), "file_records")
    )
    job.baselines.catch_up(job.history)
    assert (
        rows_scanned(spark, lambda: job.apply(job.prepare(new_events), "new"))
        < NUM_STORED_RECORDS / 10
    )
    assert job.baselines.table.count_batches() == 1
    assert collect_sorted_rows(job.result().groupBy("recorded_at").count()) == [
        (day(10), 1000)
    ]


def test_baselines_are_sorted_and_deduplicated_in_one_shuffle(spark, tmp_path, history):
    job = Baselines(spark, str(tmp_path))
    baselines = materialize(job.prepare(history.where("bag < 'bag0010'")))
    duplicated_baselines = baselines.withColumn("copy", explode(lit([1, 2]))).drop(
        "copy"
    )
    assert rows_shuffled(spark, lambda: job.apply(baselines, "once")) == 3000
    job.apply(duplicated_baselines, "twice")
    assert_same_rows(job.result(), duplicated_baselines)


@pytest.mark.parametrize("recorded_at", ["id", "0"])
def test_skewed_baselines_are_distributed_across_tasks(
    spark, tmp_path, many_tasks, recorded_at
):
    baselines = spark.range(8000, numPartitions=8).selectExpr(
        "'B' AS bucket",
        "'f' AS name",
        f"timestamp_seconds({recorded_at}) AS recorded_at",
        "'a' AS recorded_md5",
    )
    job = Baselines(spark, str(tmp_path))
    job.apply(materialize(baselines), "hot")
    assert job.table.read().select(input_file_name()).distinct().count() >= 4


def test_unmatchable_records_and_uploads_are_pruned_before_as_of_join(
    spark, tmp_path, history
):
    records = history.where("bag < 'bag0010'")
    records.write.parquet(f"{tmp_path}/file_records.parquet")
    job = OverwriteAlerts(
        spark, f"{tmp_path}/job", stream_table(spark, str(tmp_path), "file_records")
    )
    job.baselines.catch_up(job.history)
    names = [f"bag{bag:04}/data/{file}" for bag in range(10) for file in range(30)]
    events = [
        make_event(n, name, day(0 if n else 11), attributes={"md5Hash": "AAAA"})
        for n, name in enumerate(names)
    ]
    uploads = materialize(job.prepare(make_df(spark, EVENTS_SCHEMA, events)))
    assert (
        rows_shuffled(spark, lambda: job.apply(uploads, "new")) < 1.5 * records.count()
    )
    assert collect_sorted_rows(job.result(), "event_id", "recorded_at") == [
        (0, day(10))
    ]


def test_overwrite_alerts_join_and_aggregate_in_separate_plans(
    spark, tmp_path, new_events, monkeypatch
):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(
        "bagwarden.streaming.alerts.materialize", capture_plan_and_materialize
    )
    make_df(spark, RECORDS_SCHEMA, [record("f", "a", 1)]).write.parquet(
        f"{tmp_path}/file_records.parquet"
    )
    job = OverwriteAlerts(
        spark, f"{tmp_path}/job", stream_table(spark, str(tmp_path), "file_records")
    )
    job.apply(job.prepare(new_events), "new")
    [join_plan] = (plan for plan in plans if "Join" in plan)
    assert "SortAggregate" not in join_plan


def test_upload_bursts_micro_batch_avoids_full_scan(
    spark, tmp_path, history, new_events
):
    job = UploadBursts(spark, str(tmp_path))
    job.apply(materialize(job.prepare(make_events_from_history(history))), "old")
    assert (
        rows_scanned(spark, lambda: job.apply(job.prepare(new_events), "new"))
        < NUM_STORED_RECORDS / 10
    )
    assert collect_sorted_rows(job.result().groupBy("events").count()) == [
        (1, NUM_STORED_RECORDS - 40),
        (26, 40),
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/bursts/generation-0/batch-new").count()
        == 2 * 40
    )


def test_unaudited_changes_micro_batch_avoids_full_scan(
    spark, tmp_path, history, new_events
):
    job = UnauditedChanges(spark, str(tmp_path))
    job.apply(
        materialize(
            job.prepare(
                make_events_from_history(history), history.select(*RUN_KEY).distinct()
            )
        ),
        "old",
    )
    runs = make_df(
        spark,
        RUN_LOG_SCHEMA,
        [
            ("B", f"bag{bag:04}", day(10) + timedelta(hours=10))
            for bag in range(0, NUM_BAGS, 50)
        ],
    )
    assert (
        rows_scanned(spark, lambda: job.apply(job.prepare(new_events, runs), "new"))
        < NUM_STORED_RECORDS / 10
    )
    assert (
        job.result().where("event_id NOT BETWEEN 0 AND 999").count()
        == NUM_STORED_RECORDS - 40 * 4
    )


def test_audits_scan_listing_at_most_twice(spark, tmp_path):
    spark.range(NUM_STORED_RECORDS).selectExpr(
        "'B' AS bucket",
        "concat(string(id % 100), if(id < 100, '/data/', '/tag/'), string(id)) AS name",
        "'AAAA' AS crc32c",
        "'AAAA' AS md5_hash",
    ).write.parquet(f"{tmp_path}/bucket_objects.parquet")
    listing = read_table(spark, str(tmp_path), "bucket_objects")
    store = audit.AuditStore(spark, f"{tmp_path}/store")
    ping = make_df(
        spark, EVENTS_SCHEMA, [make_event(1, "", day(1), resource_name="topic")]
    )
    for job in (
        lambda: audit.audit_buckets(listing, store, day(1)),
        lambda: audit.audit_for_events(ping, listing, store, day(2)),
        lambda: publishing.publish_manifests(listing, f"{tmp_path}/manifests"),
    ):
        assert NUM_STORED_RECORDS < rows_scanned(spark, job) < 2.1 * NUM_STORED_RECORDS


@pytest.mark.parametrize("n_keys", [3, 400, 6000])
def test_prefilter_keeps_all_matches_and_limits_false_positives(spark, n_keys):
    rng = Random(0)
    folders = ["", "é", "퟿", "\U0010ffff", "'\\", *(f"{n}" for n in range(95))]
    rows = [(f"{folder}/{n}", n) for folder in folders for n in range(700)]
    keys = rng.sample(rows[:7000], n_keys)
    df, requested_keys = (
        make_df(spark, build_schema(name=STRING, number=LONG), data)
        for data in (rows, [*keys, (None, 1)])
    )
    filtered_rows = set(
        collect_sorted_rows(pruning.prefilter(df, requested_keys, "name", "number"))
    )
    assert set(keys) <= filtered_rows and len(filtered_rows) < len(rows) * 0.6
    assert n_keys > pruning.MAX_RANGES or len(filtered_rows) == n_keys


@pytest.mark.parametrize("prefix", ["", "a", "a퟿", "\U0010ffff", "a￿"])
def test_prefix_range_keeps_all_strings_with_prefix(spark, prefix):
    rows = [(prefix + suffix,) for suffix in ("", "z", "\U0010ffff" * 2)]
    df = make_df(spark, build_schema(name=STRING), rows)
    prefixes = make_df(spark, build_schema(prefix=STRING), [(prefix,)])
    assert (
        collect_sorted_rows(
            pruning.prefilter(
                df, prefixes, name=pruning.get_prefix_range(col("prefix"))
            )
        )
        == rows
    )
