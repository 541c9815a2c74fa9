"""Tests that streaming jobs match their batch queries regardless of micro-batch boundaries and restarts."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bagwarden.cli import STREAM_JOBS
from bagwarden.queries import streams
from bagwarden.queries.definitions import load_sql_definition
from bagwarden.schemas import BAG_KEY, EVENTS_SCHEMA, RUN_KEY
from bagwarden.sources.tables import stream_table
from bagwarden.streaming.state import ObjectStates
from bagwarden.streaming.traffic import UploadBursts
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_same_rows,
    day,
    make_event,
    record,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

NUM_BATCHES = 3


def write_input_batch(input_dir: Path, table: str, batch_id: int, arrow_table) -> None:
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, table_dir / "_incoming")
    (table_dir / "_incoming").rename(table_dir / f"{batch_id}.parquet")


def run_batches_with_restarts(spark, name: str, data_dir: str, work_dir: Path):
    """Restart the job for each of three input batches, failing once after a batch is written to force a replay."""
    job_class, source_tables, lookups = STREAM_JOBS[name]

    class FailingJob(job_class):
        def apply(self, batch_df, batch):
            super().apply(batch_df, batch)
            raise Stopped

    def run_job(cls):
        job = cls(
            spark, f"{work_dir}/store", *(lookup(spark, data_dir) for lookup in lookups)
        )
        job.catch_up(
            *(
                stream_table(spark, f"{work_dir}/inbox", table)
                for table in source_tables
            )
        )
        return job

    for batch_id in range(NUM_BATCHES):
        for table in source_tables:
            rows = pq.read_table(f"{data_dir}/{table}.parquet")
            write_input_batch(
                work_dir / "inbox",
                table,
                batch_id,
                rows.take(list(range(batch_id, len(rows), NUM_BATCHES))),
            )
        if batch_id == 1:
            with pytest.raises(StreamingQueryException, match="Stopped"):
                run_job(FailingJob)
        else:
            job = run_job(job_class)
    return job


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("current-manifest", "stream_current_manifest"),
        ("object-states", "stream_object_state"),
        ("overwrite-alerts", "stream_overwrite_alerts"),
        ("upload-bursts", "stream_upload_bursts"),
        ("event-counts", "stream_event_counts"),
        ("unaudited-changes", "stream_unaudited_changes"),
    ],
)
def test_stream_matches_batch_query_across_restarts(
    spark, odd_dir, tmp_path, name, statement
):
    job = run_batches_with_restarts(spark, name, odd_dir, tmp_path)
    assert_same_rows(job.result(), run_sql(odd_dir, load_sql_definition(statement)))


def test_audit_replay_preserves_run_time_and_adds_no_duplicates(
    spark, odd_dir, tmp_path
):
    job = run_batches_with_restarts(spark, "audits", odd_dir, tmp_path)
    assert_same_rows(
        job.result().drop("fixity_date"),
        run_sql(odd_dir, load_sql_definition("records_of_reached_bags")),
    )
    history_df = job.store.history.read()
    assert history_df.select("fixity_date").distinct().count() == NUM_BATCHES
    assert history_df.count() == history_df.distinct().count()
    expected_invalid = run_sql(
        odd_dir,
        f"SELECT event_id FROM ({load_sql_definition('route_events')}) WHERE route = 'invalid'",
    )
    assert_same_rows(
        job.store.invalid_events.read().select("event_id"), expected_invalid
    )


def test_audit_stream_assigns_one_run_time_per_affected_bag(spark, sample_dir):
    records_df = streams.stream_event_audit(spark, sample_dir)
    assert_same_rows(
        records_df.drop("fixity_date"),
        run_sql(sample_dir, load_sql_definition("records_of_reached_bags")),
    )
    assert (
        records_df.select(*RUN_KEY).dropna().distinct().count()
        == records_df.select(*BAG_KEY).distinct().count()
    )


def test_late_event_merges_two_bursts_in_running_stream(spark, tmp_path):
    def at_minute(minute):
        return day(1) + timedelta(minutes=minute)

    def write_events_at(*minutes):
        events = [
            make_event(minute, "a/data/f", at_minute(minute)) for minute in minutes
        ]
        write_input_batch(
            tmp_path,
            "object_events",
            minutes[0],
            make_arrow_table(EVENTS_SCHEMA, events),
        )

    write_events_at(0, 10)
    job = UploadBursts(spark, f"{tmp_path}/store")
    query = job.start(
        stream_table(spark, str(tmp_path), "object_events"),
        every=timedelta(milliseconds=100),
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.result(), "burst_start", "events") == [
            (at_minute(0), 1),
            (at_minute(10), 1),
        ]
        write_events_at(5, 10)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "burst_start", "burst_end", "events") == [
        (at_minute(0), at_minute(10), 3)
    ]


def test_overwrite_alerts_handle_nulls_duplicates_and_ties(spark, tmp_path):
    def make_upload(event_id, name, event_time):
        return make_event(event_id, name, event_time, attributes={"md5Hash": "AAAA"})

    # The checksums are dummy values; base64 "AAAA" decodes to hex 000000.
    records = [
        record("f", "a", 1),
        record("f", "b", 1),
        record("f", None, 2),
        record("f", "000000", 3),
    ]
    records += [
        record("f", "z", None),
        record(None, "z", 1),
        record("g", "z", 1, bucket=None),
        record("h", "z", 5),
    ]
    records += [record("", "e", 1, bag=None)]
    events = [
        make_upload(1, "f", day(1)),
        make_upload(2, "f", day(3)),
        make_upload(3, "f", day(4)),
        make_upload(4, "f", None),
    ]
    events += [
        make_upload(5, "g", day(2)),
        make_upload(6, "h", day(5)),
        make_upload(7, "", day(2)),
    ]
    data_dir = write_tables(
        tmp_path, {"file_records": records * 2, "object_events": events * 2}
    )
    alerts_df = streams.stream_overwrite_alerts(spark, data_dir)
    assert collect_sorted_rows(
        alerts_df, "event_id", "recorded_md5", "recorded_at"
    ) == [(2, "b", day(1)), (7, "e", day(1))]


def test_events_without_valid_generation_are_quarantined_once(spark, tmp_path):
    events = [
        make_event(1, "f", day(1)),
        make_event(2, "f", day(2), attributes={"generation": "new"}),
    ]
    write_input_batch(
        tmp_path, "object_events", 0, make_arrow_table(EVENTS_SCHEMA, events * 2)
    )
    job = ObjectStates(spark, f"{tmp_path}/store")
    assert collect_sorted_rows(
        job.catch_up(stream_table(spark, str(tmp_path), "object_events")), "event_time"
    ) == [(day(1),)]
    assert collect_sorted_rows(job.unusable.read(), "event_id") == [(2,)]
