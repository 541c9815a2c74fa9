"""Distributed reads and writes of manifest files, one file per bag.

Lines are range-partitioned, so a large bag is sorted and written by many tasks. Only the first and last bag of
a partition can span partitions; their fragments are concatenated in a second stage. A manifest is always
renamed into place, so readers see either the old or the new version, never a partial file.
"""

import hashlib
import itertools
import uuid
from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, posexplode, split

from bagwarden.functions.names import MANIFEST_NAME, MAX_SEGMENT_BYTES
from bagwarden.schemas import BAG_KEY, LONG, STRING, build_schema
from bagwarden.session import materialize, repartition_across_cores
from bagwarden.sources.paths import SharedPath
from bagwarden.sources.task_files import TaskFolder
from bagwarden.tasks import (
    Batches,
    to_arrow_batches,
    iter_rows,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

ESCAPE_FOLDER = "%escaped"
BLOCK_BYTES = 16 << 20

_FRAGMENTS_SCHEMA = build_schema(path=STRING, range_no=LONG, piece=STRING)
_BLOCKS_SCHEMA = build_schema(bucket=STRING, bag=STRING, start=LONG)


def get_manifest_path(
    root: TaskFolder, bucket: str, bag: str, file_name: str = MANIFEST_NAME
) -> str:
    """Return a bag's manifest path relative to ``root``: ``bucket/bag/file_name``.

    Falls back to a hashed path if the name is invalid on the file system or could collide with another bag's.
    """
    segments = [bucket, *bag.split("/")]
    path = "/".join([*segments, file_name])
    if (
        all(
            s not in ("", ".", "..", file_name) and len(s.encode()) <= MAX_SEGMENT_BYTES
            for s in segments
        )
        and bucket != ESCAPE_FOLDER
        and "/" not in bucket
        and "\0" not in path
        and len(path.encode()) <= root.path_room
    ):
        return path
    key_hash = hashlib.sha256(f"{len(bucket)}:{bucket}{bag}".encode()).hexdigest()
    return f"{ESCAPE_FOLDER}/{key_hash[:2]}/{key_hash}/{file_name}"


class ManifestFolder:
    """Reads and writes manifests named ``file_name`` under ``root``, which must be accessible to all executors."""

    def __init__(
        self, spark: SparkSession, root: str, file_name: str = MANIFEST_NAME
    ) -> None:
        self.root = SharedPath(spark, root)
        self.file_name = file_name

    def publish(self, entries: DataFrame, bags: DataFrame | None = None) -> None:
        """Write or overwrite the manifest of each bag in ``entries``, with its ``line`` values sorted by ``name``.

        Any bag in ``bags`` without entries gets an empty manifest. All other manifests are left unchanged.
        """
        lines = entries.select(
            *BAG_KEY, "name", concat("line", lit("\n")).alias("text")
        )
        if bags is not None:
            lines = lines.union(bags.selectExpr(*BAG_KEY, "''", "''"))
        with self.root.staging_folder() as staging:
            task_kwargs = {"root": self.root.uri, "staging": staging.name}
            boundary_fragments = (
                lines.repartitionByRange(*BAG_KEY, "name")
                .sortWithinPartitions(*BAG_KEY, "name")
                .drop("name")
                .mapInArrow(
                    partial(_write_range, file_name=self.file_name, **task_kwargs),
                    _FRAGMENTS_SCHEMA,
                )
            )
            merged_paths = (
                repartition_across_cores(boundary_fragments, "path")
                .sortWithinPartitions("path", "range_no")
                .mapInArrow(partial(_merge_fragments, **task_kwargs), "path string")
            )
            merged_paths.write.format("noop").mode("append").save()

    def describe(self, bags: DataFrame) -> DataFrame:
        """Read each bag's manifest and add its size (``bytes``) and checksum (``manifest_md5``) as columns."""
        describe_fn = partial(
            _describe_manifests, root=self.root.uri, file_name=self.file_name
        )
        return repartition_across_cores(bags, *BAG_KEY).mapInArrow(
            describe_fn, build_schema(bags.schema, bytes=LONG, manifest_md5=STRING)
        )

    def read_lines(self, bags: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return the manifest lines of ``bags`` with line numbers. Large manifests are read in parallel blocks."""
        task_kwargs = {
            "root": self.root.uri,
            "file_name": self.file_name,
            "block_bytes": block_bytes,
        }
        offsets = repartition_across_cores(bags.select(*BAG_KEY), *BAG_KEY).mapInArrow(
            partial(_list_block_offsets, **task_kwargs), _BLOCKS_SCHEMA
        )
        blocks = materialize(
            repartition_across_cores(offsets, *_BLOCKS_SCHEMA.names).mapInArrow(
                partial(_read_blocks, **task_kwargs),
                build_schema(_BLOCKS_SCHEMA, lines=LONG, text=STRING),
            )
        )
        line_offset = F.sum("lines").over(
            Window.partitionBy(*BAG_KEY).orderBy("start")
        ) - col("lines")
        return (
            blocks.join(
                blocks.select(*_BLOCKS_SCHEMA.names, line_offset.alias("before")),
                _BLOCKS_SCHEMA.names,
            )
            .select(
                *BAG_KEY,
                "before",
                posexplode(split("text", "\n")).alias("index", "line"),
            )
            .selectExpr(*BAG_KEY, "before + index + 1 AS line_no", "line")
        )


def _iter_bag_texts(
    batch: pa.RecordBatch,
) -> Iterator[tuple[tuple[str, str], pa.Buffer]]:
    """Return each bag's key and concatenated text from a sorted batch. Vectorized to avoid a per-row Python loop."""
    buckets, bags, texts = batch.columns
    group_ends = np.union1d(
        pc.run_end_encode(buckets).run_ends, pc.run_end_encode(bags).run_ends
    )
    bag_texts = pc.binary_join(
        pa.ListArray.from_arrays([0, *group_ends], texts), pa.scalar("", texts.type)
    )
    keys = zip(
        buckets.take(group_ends - 1).to_pylist(),
        bags.take(group_ends - 1).to_pylist(),
        strict=True,
    )
    return zip(keys, (text.as_buffer() for text in bag_texts), strict=True)


def _write_range(batches: Batches, root: str, staging: str, file_name: str) -> Batches:
    """Publish the interior bags of a range partition and yield the staged fragments of its first and last bag."""
    folder = TaskFolder(root)
    partition_id = TaskContext.get().partitionId()
    attempt_dir = f"{staging}/{uuid.uuid4().hex}"
    texts = (text for batch in batches for text in _iter_bag_texts(batch))
    boundary_fragments: list[dict] = []
    for fragment_no, (bag_key, chunks) in enumerate(
        itertools.groupby(texts, itemgetter(0))
    ):
        if len(boundary_fragments) == 2:
            interior_fragment = boundary_fragments.pop()
            folder.move(interior_fragment["piece"], interior_fragment["path"])
        path = get_manifest_path(folder, *bag_key, file_name)
        boundary_fragments.append(
            {
                "path": path,
                "range_no": partition_id,
                "piece": f"{attempt_dir}/{fragment_no}",
            }
        )
        with folder.create(boundary_fragments[-1]["piece"]) as file:
            for _, text in chunks:
                file.write(text)
    if boundary_fragments:
        yield pa.RecordBatch.from_pylist(boundary_fragments)


def _merge_fragments(batches: Batches, root: str, staging: str) -> Batches:
    """Publish the bags at partition boundaries. Fragments are copied, not moved, so a task retry can reread them."""
    folder = TaskFolder(root)
    for path, fragments in itertools.groupby(iter_rows(batches), itemgetter("path")):
        staged_path = f"{staging}/{uuid.uuid4().hex}"
        with folder.create(staged_path) as file:
            for fragment in fragments:
                file.writelines(folder.chunks(fragment["piece"]))
        folder.move(staged_path, path)
        yield pa.RecordBatch.from_pydict({"path": [path]})


def _describe_manifests(batches: Batches, root: str, file_name: str) -> Batches:
    folder = TaskFolder(root)
    for batch in batches:
        sizes, digests = [], []
        for row in batch.select(BAG_KEY).to_pylist():
            md5, size = hashlib.md5(usedforsecurity=False), 0
            for chunk in folder.chunks(
                get_manifest_path(folder, **row, file_name=file_name)
            ):
                md5.update(chunk)
                size += len(chunk)
            sizes.append(size)
            digests.append(md5.hexdigest())
        yield batch.append_column("bytes", pa.array(sizes)).append_column(
            "manifest_md5", pa.array(digests)
        )


def _list_block_offsets(
    batches: Batches, root: str, file_name: str, block_bytes: int
) -> Batches:
    folder = TaskFolder(root)

    def get_offsets(bag: dict) -> range:
        info = folder.info(get_manifest_path(folder, **bag, file_name=file_name))
        if not info.is_file:
            raise FileNotFoundError(info.path)
        return range(0, info.size, block_bytes)

    return to_arrow_batches(
        {**bag, "start": start}
        for bag in iter_rows(batches)
        for start in get_offsets(bag)
    )


def _read_blocks(
    batches: Batches, root: str, file_name: str, block_bytes: int
) -> Batches:
    folder = TaskFolder(root)

    def iter_blocks() -> Iterator[dict]:
        for block in iter_rows(batches):
            path = get_manifest_path(folder, block["bucket"], block["bag"], file_name)
            if text := _read_lines_in_range(folder, path, block["start"], block_bytes):
                yield {
                    **block,
                    "lines": text.count("\n"),
                    "text": text.removesuffix("\n"),
                }

    return to_arrow_batches(iter_blocks())


def _read_lines_in_range(folder: TaskFolder, path: str, start: int, length: int) -> str:
    """Return the complete lines that start within the given byte range of the file."""
    # Read from one byte earlier to check whether the range starts on a line boundary.
    data = bytearray(b"" if start else b"\n")
    for chunk in folder.chunks(path, max(start - 1, 0)):
        data += chunk
        if (end := data.find(b"\n", length)) >= 0:
            del data[end + 1 :]
            break
    return data.partition(b"\n")[2].decode()
