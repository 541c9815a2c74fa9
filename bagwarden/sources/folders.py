"""File system archives, where each top-level folder is a bucket and checksums must be computed from content."""

import hashlib
import uuid
from collections import deque
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, explode, expr, isnull, lit, when

from bagwarden.functions import names
from bagwarden.functions.crc32c import Crc32c
from bagwarden.operators.skew import broadcast_if_small
from bagwarden.schemas import OBJECT_KEY
from bagwarden.session import materialize, repartition_across_cores
from bagwarden.sources.paths import SharedPath
from bagwarden.sources.task_files import CHUNK_BYTES, TaskFolder
from bagwarden.tasks import (
    Batches,
    to_arrow_batches,
    iter_rows,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

DIRECTORIES_PER_TASK = 2000
FILES_PER_TASK = 10_000


def scan_folder(
    spark: SparkSession,
    root: str,
    directories_per_task: int = DIRECTORIES_PER_TASK,
    hash_all: bool = True,
) -> DataFrame:
    """Recursively list all files in the top-level folders of ``root`` and compute their checksums.

    Hidden files are included. An unreadable file or folder fails the job, because an audit must not omit it. If
    ``hash_all`` is false, files outside a discovered bag's payload are still read, but their checksums are null.
    """
    uri = SharedPath(spark, root).uri
    name = expr("substr(path, instr(path, '/') + 1)")
    should_hash = lit(hash_all) | names.is_payload_of(
        name, names.discovered_bag(name)
    ).eqNullSafe(True)
    paths = _list_files(spark, uri, directories_per_task).where("contains(path, '/')")
    hashed_files = (
        repartition_across_cores(
            paths, "path", min_tasks=paths.count() // FILES_PER_TASK
        )
        .withColumn("is_hashed", should_hash)
        .mapInArrow(
            partial(_hash_files, root=uri),
            "path string, size long, modified long, md5 string, crc long",
        )
    )
    return hashed_files.selectExpr(
        "substring_index(path, '/', 1) AS bucket",
        "substr(path, instr(path, '/') + 1) AS name",
        "concat(path, '/', string(modified)) AS id",
        "size",
        "timestamp_micros(modified) AS updated",
        "if(md5 = '', NULL, base64(unhex(lpad(hex(crc), 8, '0')))) AS crc32c",
        "if(md5 = '', NULL, base64(unhex(md5))) AS md5_hash",
    )


def _list_files(spark: SparkSession, uri: str, directories_per_task: int) -> DataFrame:
    """Walk the tree iteratively, repartitioning unvisited directories after each pass to avoid task skew."""
    unvisited = spark.range(1, numPartitions=1).selectExpr("'' AS path")
    budget = 1
    file_dfs = []
    while True:
        entries = materialize(
            unvisited.mapInArrow(
                partial(_walk_directories, root=uri, budget=budget), "path string"
            )
        )
        file_dfs.append(entries.where("NOT endswith(path, '/')"))
        directories = entries.where("endswith(path, '/')")
        if directories.isEmpty():
            return reduce(DataFrame.union, file_dfs)
        unvisited = repartition_across_cores(directories, "path")
        budget = directories_per_task * len(file_dfs)


def _walk_directories(batches: Batches, root: str, budget: int) -> Batches:
    """List up to ``budget`` directories and return the files found and any unvisited directories."""
    folder = TaskFolder(root)

    def iter_paths() -> Iterator[str]:
        remaining = budget
        for row in iter_rows(batches):
            listings = deque([iter([row["path"]])])
            while listings:
                for path in listings.popleft():
                    if remaining and (path == "" or path.endswith("/")):
                        remaining -= 1
                        listings.append(folder.entries(path))
                    else:
                        yield path

    return to_arrow_batches({"path": path} for path in iter_paths())


def _hash_files(batches: Batches, root: str) -> Batches:
    """Hash the files, buffering their last chunks to compute CRCs in batches. Most files have only one chunk."""
    folder, crc = TaskFolder(root), Crc32c()

    def finalize_batch(pending: list[tuple[dict, bytes]]) -> pa.RecordBatch:
        files, last_chunks = zip(*pending, strict=True)
        checksums = crc.checksums(last_chunks, [file["crc"] for file in files])
        return pa.RecordBatch.from_pylist(
            [
                {**file, "crc": checksum}
                for file, checksum in zip(files, checksums, strict=True)
            ]
        )

    pending, buffered_bytes = [], 0
    for row in iter_rows(batches):
        file, last_chunk = _read_file(
            folder, row["path"], crc if row["is_hashed"] else None
        )
        pending.append((file, last_chunk))
        buffered_bytes += len(last_chunk) + len(row["path"])
        if buffered_bytes >= CHUNK_BYTES:
            yield finalize_batch(pending)
            pending, buffered_bytes = [], 0
    if pending:
        yield finalize_batch(pending)


def _read_file(folder: TaskFolder, path: str, crc: Crc32c | None) -> tuple[dict, bytes]:
    """Read a file in one chunked pass and return its metadata row and last chunk.

    The row's CRC excludes the last chunk. If ``crc`` is None, hashing is skipped and the row's MD5 is empty.
    """
    md5 = hashlib.md5(usedforsecurity=False)
    size = 0
    running_crc = 0
    last_chunk = b""
    for chunk in folder.chunks(path):
        size += len(chunk)
        if crc is not None:
            if last_chunk:
                [running_crc] = crc.checksums([last_chunk], [running_crc])
            md5.update(chunk)
            last_chunk = chunk
    modified = folder.info(path).mtime_ns // 1000
    digest = "" if crc is None else md5.hexdigest()
    return {
        "path": path,
        "size": size,
        "modified": modified,
        "md5": digest,
        "crc": running_crc,
    }, last_chunk


def write_folder(contents: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` to ``root/bucket/name``. Return the skipped rows with their ``reason``."""
    skip_reason = when(isnull("content"), "no_content").when(
        ~names.is_safe_relative_path("path"), "unfit_name"
    )
    rows = contents.withColumn("path", concat_ws("/", *OBJECT_KEY)).withColumn(
        "reason", skip_reason
    )
    valid_rows = rows.where("reason IS NULL")
    directories = valid_rows.select(
        explode(names.ancestors("path")).alias("path")
    ).distinct()
    directory_conflicts = materialize(
        valid_rows.select(*OBJECT_KEY, "path").join(directories, "path", "left_semi")
    )

    folder = SharedPath(contents.sparkSession, root)
    with folder.staging_folder() as staging:
        files = valid_rows.select("path", "content").join(
            broadcast_if_small(directory_conflicts), "path", "left_anti"
        )
        write_partition = partial(_write_files, root=folder.uri, staging=staging.name)
        files.mapInArrow(write_partition, "files long").write.format("noop").mode(
            "append"
        ).save()
    skipped_rows = rows.where("reason IS NOT NULL").select(*OBJECT_KEY, "reason")
    return skipped_rows.union(
        directory_conflicts.select(*OBJECT_KEY, lit("is_directory"))
    )


def _write_files(batches: Batches, root: str, staging: str) -> Batches:
    folder = TaskFolder(root)
    temp_path = f"{staging}/{uuid.uuid4().hex}"
    for batch in batches:
        for path, content in zip(*batch.columns, strict=True):
            with folder.create(temp_path) as file:
                file.write(content.as_buffer())
            folder.move(temp_path, path.as_py())
        yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})
