"""Parquet tables written in named batches, each committed atomically and at most once.

The commit protocol doesn't require atomic directory renames, so it also works on object storage:

1. The rows are written to a hidden staging directory.
2. A small pointer file records that directory as the batch's content. After this step, a retry writes no rows.
3. The staged files are moved into place. A retry moves only those that are still missing.
4. A success marker is written last. Only batches with a marker are read.

Published files are never modified or deleted, and all come from the one recorded staging directory. So even a
reader that ignores markers, such as a file stream, never sees a row twice.
"""

import logging
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import StructType

from bagwarden.operators.pruning import ValueRange, prefilter
from bagwarden.operators.skew import (
    is_broadcastable,
    lookup_join,
    semi_join,
    split_by_bloom_filter,
)
from bagwarden.schemas import BOOLEAN, LONG, build_schema
from bagwarden.session import materialize, create_empty_df
from bagwarden.sources.paths import SharedPath

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
PAGE_ROWS = 512

_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
_SNAPSHOT = "_snapshot"
_CHANGES = "_changes"
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
# A page is the smallest unit a filtered scan reads, and long names need long min/max values for page pruning.
_PAGE_INDEX_OPTIONS = {
    "parquet.page.row.count.limit": PAGE_ROWS,
    "parquet.columnindex.truncate.length": 256,
}


def list_committed_batches(table: SharedPath, pattern: str = "*") -> list[str]:
    """List the directories of the batches that have a success marker and whose name matches the glob ``pattern``."""
    return [
        marker.removesuffix(f"/{SUCCESS_MARKER}")
        for marker in (table / f"batch-{pattern}/{SUCCESS_MARKER}").matches()
    ]


class AppendTable:
    """An append-only table with one subdirectory per batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        catalog_name: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        """If ``catalog_name`` is set, that catalog table is refreshed after each append. If ``sort_by`` is set, each
        batch is globally sorted with a fine-grained page index, so filters on those columns skip most unrelated data.
        """
        self.spark = spark
        self.folder = SharedPath(spark, path)
        self.schema = schema
        self.catalog_name = catalog_name
        self.sort_by = list(sort_by)

    def count_batches(self, pattern: str = "*") -> int:
        """Count the committed batches whose name matches the glob ``pattern``."""
        return (self.folder / f"batch-{pattern}/{SUCCESS_MARKER}").count_matches()

    def read(self, pattern: str = "*") -> DataFrame:
        """Read the committed batches, optionally only those whose name matches the glob ``pattern``."""
        batch_dirs = list_committed_batches(self.folder, pattern)
        if not batch_dirs:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *batch_dirs, recursiveFileLookup=True
        )

    def append(self, df: DataFrame, batch_name: str) -> bool:
        """Atomically append ``df`` as the batch ``batch_name``.

        Return False if an earlier attempt already claimed the batch. If it was interrupted, its commit is completed.
        """
        if not _BATCH_NAME_PATTERN.fullmatch(batch_name):
            raise ValueError(
                f"a batch name may hold only letters, digits, '_', '.' and '-': {batch_name!r}"
            )
        if self.finish(batch_name):
            log.info("%s already holds the batch %s", self.folder.uri, batch_name)
            return False
        staging_dir = self._drafts(batch_name) / uuid.uuid4().hex
        df = df.select(*self.schema.names).to(self.schema)
        writer = (
            df.orderBy(*self.sort_by).write.options(**_PAGE_INDEX_OPTIONS)
            if self.sort_by
            else df.write
        )
        writer.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(staging_dir.uri)
        pointer = f"{staging_dir.name} {sum(staging_dir.file_sizes().values())}"
        claimed_batch = self._drafts(batch_name).remember("chosen", pointer) == pointer
        self.finish(batch_name)
        return claimed_batch

    def finish(self, batch_name: str) -> bool:
        """Commit the batch from its staged files, if an attempt has claimed it. Return whether it is committed."""
        target = self.folder / f"batch-{batch_name}"
        if (target / SUCCESS_MARKER).exists():
            return True
        pointer = self._drafts(batch_name).recall("chosen")
        if pointer is None:
            return False
        staging_name, expected_bytes = pointer.split()
        self._move_into_place(self._drafts(batch_name) / staging_name, target)
        if sum(target.file_sizes().values()) != int(expected_bytes):
            raise OSError(
                f"{target.uri} doesn't hold the files that were written for it"
            )
        (target / SUCCESS_MARKER).make_empty_file()
        if self.catalog_name:
            self.spark.catalog.refreshTable(self.catalog_name)
        return True

    def has_series(self, series: str) -> bool:
        """Return whether :meth:`extend_series` has been called for ``series``."""
        return self.finish(f"{series}.part0")

    def read_series(self, series: str) -> DataFrame:
        """Read the rows that :meth:`extend_series` has appended to ``series``."""
        return self.read(f"{series}.part*")

    def extend_series(self, df: DataFrame, series: str, key: Sequence[str]) -> None:
        """Append the rows whose ``key`` is not already in an earlier part of ``series``.

        This is idempotent, and jobs with disjoint or overlapping keys each add only the missing ones.
        """
        num_parts = self.count_batches(f"{series}.part*")
        num_parts += self.finish(f"{series}.part{num_parts}")
        if num_parts:
            df = materialize(df)
            if df.isEmpty():
                return
            existing_df = prefilter(
                self.read_series(series), df.select(*key).distinct(), *key
            )
            df = materialize(
                lookup_join(df, existing_df.select(*key).distinct(), key, "left_anti")
            )
            if df.isEmpty():
                return
        if not self.append(df, f"{series}.part{num_parts}"):
            raise FileExistsError(
                f"another job extended {series} in {self.folder.uri} at the same time"
            )

    def _drafts(self, batch_name: str) -> SharedPath:
        return self.folder / f"_drafts/batch-{batch_name}"

    def _move_into_place(self, staging_dir: SharedPath, target: SharedPath) -> None:
        if not target.exists():
            staging_dir.rename_to(target)
            return
        target_sizes = target.file_sizes()
        for name, size in staging_dir.file_sizes().items():
            if name not in target_sizes:
                (staging_dir / name).rename_to(target / name)
            elif target_sizes[name] != size:
                (staging_dir / name).copy_to(target / name)


class KeyedTable:
    """A single-writer, merge-on-read table in which each batch replaces all rows for the keys it contains.

    A merge writes only its own rows, sorted by key, so the cost of merges and key lookups doesn't grow with the
    table. Reads keep the latest rows for each key. After ``max_batches`` merges, the batches are compacted into the
    first batch of a new generation directory. The last snapshot is rewritten only once the changes reach a quarter
    of its size. Generations before that snapshot are only used to detect replayed batches and can be expired externally.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        newest_by: str = "_merge_no",
        max_batches: int = 32,
    ):
        """``newest_by`` is the version column: each key keeps its highest version, regardless of arrival order."""
        self.spark = spark
        self.folder = SharedPath(spark, path)
        self.schema = schema
        self.key = list(key)
        self.newest_by = newest_by
        self.max_batches = max_batches

    def has(self, batch_name: str) -> bool:
        """Return whether the batch has been merged."""
        return (
            self.folder / f"generation-*/batch-{batch_name}/{SUCCESS_MARKER}"
        ).count_matches() > 0

    def read(
        self, keys: DataFrame | None = None, **value_ranges: ValueRange
    ) -> DataFrame:
        """Read the current rows, optionally only those that match ``keys`` on the key columns it contains.

        ``value_ranges`` bound additional key columns, using expressions over the columns of ``keys``. They are only
        pruning hints: rows outside the ranges may still be returned.
        """
        generation_no = self._latest_with(_SNAPSHOT, _CHANGES)
        snapshot_no = self._latest_with(_SNAPSHOT)
        generation = self._generation(generation_no)
        df = generation.read()
        num_batches = generation.count_batches()
        if snapshot_no != generation_no:
            df = df.union(self._generation(snapshot_no).read(_SNAPSHOT))
            num_batches = num_batches + 1
        if num_batches and keys is not None:
            join_keys = [name for name in self.key if name in keys.columns]
            df = semi_join(
                prefilter(df, keys, *join_keys, **value_ranges), keys.select(*join_keys)
            )
        if num_batches > 1:
            df = self._without_outdated(df)
        return df.where("NOT _cleared").select(*self.schema.names)

    def merge(
        self, df: DataFrame, batch_name: str, clear: DataFrame | None = None
    ) -> bool:
        """Upsert ``df`` and delete existing rows for keys in ``clear``. Return False if the batch was already merged."""
        if self.has(batch_name):
            return False
        generation_no = self._latest_with(_SNAPSHOT, _CHANGES)
        generation = self._generation(generation_no)
        if generation.count_batches() >= self.max_batches:
            generation = self._fold(generation_no)
        df = df.withColumn("_cleared", lit(False))
        if clear is not None:
            df = df.unionByName(
                clear.selectExpr(*self.key, "true AS _cleared"),
                allowMissingColumns=True,
            )
        merge_no = generation.count_batches() + generation.count_batches(_CHANGES)
        return generation.append(df.withColumn("_merge_no", lit(merge_no)), batch_name)

    def _fold(self, generation_no: int) -> AppendTable:
        """Compact into the next generation, writing either a new snapshot or the net changes since the last one."""
        generation = self._generation(generation_no)
        next_generation = self._generation(generation_no + 1)
        snapshot_no = self._latest_with(_SNAPSHOT)
        snapshot_bytes = (
            self._generation(snapshot_no).folder / f"batch-{_SNAPSHOT}"
        ).total_bytes()
        changed_bytes = generation.folder.total_bytes() - (
            snapshot_bytes if snapshot_no == generation_no else 0
        )
        if 4 * changed_bytes >= snapshot_bytes:
            next_generation.append(
                self.read().selectExpr("*", "0L AS _merge_no", "false AS _cleared"),
                _SNAPSHOT,
            )
        else:
            net_changes = self._without_outdated(
                generation.read().where("_merge_no > 0")
            )
            next_generation.append(
                net_changes.withColumn("_merge_no", lit(1)), _CHANGES
            )
        return next_generation

    def _without_outdated(self, df: DataFrame) -> DataFrame:
        # The first batch holds most of the table. When versioning by merge order it supersedes nothing,
        # so it is only scanned, not aggregated.
        updates = df.where("_merge_no > 0") if self.newest_by == "_merge_no" else df
        latest_versions = materialize(
            updates.groupBy(*self.key).agg(F.max(self.newest_by).alias("_newest"))
        )
        is_latest = f"_newest IS NULL OR {self.newest_by} = _newest"
        if is_broadcastable(latest_versions):
            return lookup_join(df, broadcast(latest_versions), self.key, "left").where(
                is_latest
            )

        # Keys with a single version have no superseded rows, so their rows can skip the shuffle.
        versions = lookup_join(
            df.select(*self.key, self.newest_by).distinct(), latest_versions, self.key
        )
        updated_keys = materialize(
            versions.where(f"NOT {self.newest_by} <=> _newest")
            .select(*latest_versions.columns)
            .distinct()
        )
        candidates, unchanged = split_by_bloom_filter(
            df, updated_keys.select(*self.key)
        )
        return (
            lookup_join(candidates, updated_keys, self.key, "left")
            .where(is_latest)
            .drop("_newest")
            .unionByName(unchanged)
        )

    def _latest_with(self, *first_batches: str) -> int:
        """Return the number of the latest generation that starts with one of ``first_batches``, or 0 if none does."""
        batch_dirs = list_committed_batches(
            self.folder / "generation-*", "{" + ",".join(first_batches) + "}"
        )
        return max(
            (
                int(batch_dir.split("/")[-2].removeprefix("generation-"))
                for batch_dir in batch_dirs
            ),
            default=0,
        )

    def _generation(self, generation_no: int) -> AppendTable:
        schema = build_schema(self.schema, _merge_no=LONG, _cleared=BOOLEAN)
        # Sort by one extra column so that a skewed key can span multiple files.
        sort_cols = [
            *self.key,
            *(name for name in self.schema.names if name not in self.key),
        ][: len(self.key) + 1]
        return AppendTable(
            self.spark,
            f"{self.folder.uri}/generation-{generation_no}",
            schema,
            sort_by=sort_cols,
        )
