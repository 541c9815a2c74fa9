"""Queries that run the streaming jobs until all available input is processed."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bagwarden.session import new_work_folder
from bagwarden.sources.tables import read_table, stream_table
from bagwarden.streaming.alerts import OverwriteAlerts, UnauditedChanges
from bagwarden.streaming.audits import EventAudits
from bagwarden.streaming.state import CurrentManifest, ObjectStates
from bagwarden.streaming.traffic import EventCounts, UploadBursts


def stream_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit bags as their events arrive, and return the records of each bag's latest run."""
    read_listing = partial(read_table, spark, data_dir, "bucket_objects")
    job = EventAudits(spark, new_work_folder(spark, "event-audits"), read_listing)
    return job.catch_up(stream_table(spark, data_dir, "object_events"))


def stream_current_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bag's current files, updated incrementally as history records arrive."""
    job = CurrentManifest(spark, new_work_folder(spark, "current-manifest"))
    return job.catch_up(stream_table(spark, data_dir, "file_records"))


def stream_overwrite_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect uploads that overwrite an audited file with different content."""
    history = stream_table(spark, data_dir, "file_records")
    job = OverwriteAlerts(spark, new_work_folder(spark, "overwrite-alerts"), history)
    return job.catch_up(stream_table(spark, data_dir, "object_events"))


def stream_object_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known state of each changed object, derived from events only."""
    job = ObjectStates(spark, new_work_folder(spark, "object-states"))
    return job.catch_up(stream_table(spark, data_dir, "object_events"))


def stream_upload_bursts(
    spark: SparkSession, data_dir: str, gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Sessionize each bag's change events into bursts, using ``gap`` as the inactivity timeout."""
    job = UploadBursts(spark, new_work_folder(spark, "upload-bursts"), gap)
    return job.catch_up(stream_table(spark, data_dir, "object_events"))


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event counts per bucket and event type."""
    job = EventCounts(spark, new_work_folder(spark, "event-counts"))
    return job.catch_up(stream_table(spark, data_dir, "object_events"))


def stream_unaudited_changes(
    spark: SparkSession, data_dir: str, patience: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Detect changes that were not audited within the ``patience`` timeout."""
    job = UnauditedChanges(spark, new_work_folder(spark, "unaudited-changes"), patience)
    return job.catch_up(
        stream_table(spark, data_dir, "object_events"),
        stream_table(spark, data_dir, "run_log"),
    )
