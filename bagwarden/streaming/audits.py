"""Streaming jobs that audit bags as their change events arrive."""

import hashlib
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.streaming import StreamingQuery

from bagwarden.operators.holdings import get_latest_records
from bagwarden.plans.audit import AuditResult, AuditStore, audit_for_events
from bagwarden.plans.imports import BAD_EVENT_LINES_SCHEMA
from bagwarden.schemas import BAG_KEY, EVENTS_SCHEMA, STRING, TIMESTAMP, build_schema
from bagwarden.session import materialize
from bagwarden.sources.exports import parse_event_lines
from bagwarden.sources.paths import SharedPath
from bagwarden.sources.stored import AppendTable, KeyedTable
from bagwarden.sources.tables import FILE_STREAM_OPTIONS
from bagwarden.sources.text_files import list_hidden_files, read_named_files
from bagwarden.streaming.job import StreamJob

PUBLISHED_BAGS_SCHEMA = build_schema(
    bucket=STRING, bag=STRING, last_event_time=TIMESTAMP
)


class EventAudits(StreamJob):
    """Audits the bags affected by each micro-batch of events. Events in the same micro-batch share one run."""

    name = "audits"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_listing: Callable[[], DataFrame],
        store: AuditStore | None = None,
    ) -> None:
        """``read_listing`` is called for each micro-batch, so audits pick up changes to the listing."""
        super().__init__(spark, folder)
        self.read_listing = read_listing
        self.store = store or AuditStore(spark, folder)

    def prepare(self, events: DataFrame) -> DataFrame:
        return events

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        self.audit(batch_df, batch_name)

    def audit(self, events: DataFrame, batch_name: str) -> AuditResult:
        """Run the audit for one micro-batch. The run time is persisted first, so a replay resumes the same audit."""
        run_time = (self.progress / "run-times").remember(
            batch_name, datetime.now(UTC).isoformat()
        )
        return audit_for_events(
            events, self.read_listing(), self.store, datetime.fromisoformat(run_time)
        )

    def result(self) -> DataFrame:
        """Return the records from each bag's latest run."""
        return get_latest_records(self.store.history.read(), self.store.run_log.read())


class EventFileAudits(EventAudits):
    """Like :class:`EventAudits`, for events that arrive as JSON Lines files. Invalid lines don't trigger audits."""

    name = "file-audits"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_listing: Callable[[], DataFrame],
        store: AuditStore | None = None,
    ) -> None:
        super().__init__(spark, folder, read_listing, store)
        self.bad_lines = AppendTable(
            spark, f"{folder}/bad_event_lines.parquet", BAD_EVENT_LINES_SCHEMA
        )
        self.published = KeyedTable(
            spark,
            f"{folder}/published",
            PUBLISHED_BAGS_SCHEMA,
            BAG_KEY,
            newest_by="last_event_time",
        )

    def watch(
        self, path: str, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start a streaming query over the files under ``path``, using :meth:`start`.

        File streams skip names that start with ``_`` or ``.``, treating them as in-progress writes. To avoid losing
        files that are never renamed, they are read on each start, unless their paths and sizes are unchanged.
        """
        if hidden_files := list_hidden_files(self.spark, path):
            file_sizes = [
                (uri, SharedPath(self.spark, uri).total_bytes()) for uri in hidden_files
            ]
            batch_name = (
                f"hidden-{hashlib.sha256(repr(file_sizes).encode()).hexdigest()}"
            )
            self.apply(
                materialize(self.prepare(read_named_files(self.spark, hidden_files))),
                batch_name,
            )
        lines = self.spark.readStream.options(**FILE_STREAM_OPTIONS).text(
            path, recursiveFileLookup=True
        )
        return self.start(lines.toDF("line"), every=trigger_interval)

    def prepare(self, lines: DataFrame) -> DataFrame:
        return parse_event_lines(lines)

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        if self.published.has(batch_name):
            return
        invalid_lines = batch_df.where("fault IS NOT NULL").withColumnRenamed(
            "fault", "verdict"
        )
        if not invalid_lines.isEmpty():
            self.bad_lines.append(invalid_lines, batch_name)
        runs = self.audit(
            batch_df.where("fault IS NULL").select(*EVENTS_SCHEMA.names), batch_name
        ).runs
        self.published.merge(runs.where("status != 'failed'"), batch_name)

    def result(self) -> DataFrame:
        """Read back each published manifest and return its size, its MD5 and its bag's latest event time."""
        manifest_name = concat("bag", lit("/" + self.store.manifests.file_name)).alias(
            "manifest_name"
        )
        manifest_stats = self.store.manifests.describe(self.published.read().distinct())
        return manifest_stats.select(
            *BAG_KEY, manifest_name, "bytes", "manifest_md5", "last_event_time"
        )
