"""Read lines from all files under a path, including hidden files that Spark's readers silently skip."""

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bagwarden.schemas import STRING, build_schema
from bagwarden.session import create_empty_df
from bagwarden.sources.paths import SharedPath
from bagwarden.sources.task_files import TaskFolder
from bagwarden.tasks import Batches, iter_rows, register_pickle_by_value

register_pickle_by_value(__name__)

# Spark skips names that start with a dot or an underscore, unless they look like partition or metadata directories.
_HIDDEN_PATH_PATTERN = re.compile(
    r"(?:\A|/)(?:\.|_[^/=]*\Z|_(?!metadata|common_metadata)[^/=]*/)"
)
# Non-data files that Spark and Hadoop write alongside their output: markers, checksums and uncommitted task files.
_METADATA_PATH_PATTERN = re.compile(
    r"(?:\A|/)(?:_SUCCESS\Z|\.[^/]*\.crc\Z|(?:_temporary|_spark_metadata|\.spark-staging-[^/]*)(?:/|\Z))"
)


def list_hidden_files(spark: SparkSession, path: str) -> list[str]:
    """List data files at or under ``path`` that Spark skips due to a ``_`` or ``.`` file or directory prefix."""
    hidden_uris = []
    for root_uri in SharedPath(spark, path).matches():
        level_glob = SharedPath(spark, root_uri)
        prefix_len = (
            len(root_uri) - len(level_glob.name)
            if level_glob.is_file()
            else len(root_uri)
        )
        while entries := level_glob.matches():
            hidden_uris += [
                uri
                for uri in entries
                if _HIDDEN_PATH_PATTERN.search(uri[prefix_len:])
                and not _METADATA_PATH_PATTERN.search(uri[prefix_len:])
            ]
            level_glob /= "*"
    return sorted(uri for uri in hidden_uris if SharedPath(spark, uri).is_file())


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory tree or glob pattern into a ``line`` column, decompressing files as needed."""
    visible_lines = spark.read.text(path, recursiveFileLookup=True).toDF("line")
    return visible_lines.union(read_named_files(spark, list_hidden_files(spark, path)))


def read_named_files(spark: SparkSession, uris: list[str]) -> DataFrame:
    """Read the given files into a ``line`` column regardless of their names, using one task per file."""
    if not uris:
        return create_empty_df(spark, build_schema(line=STRING))
    file_indices = spark.range(len(uris), numPartitions=len(uris))
    return file_indices.mapInArrow(
        partial(_read_lines, uris), "line binary"
    ).selectExpr("string(line) AS line")


def _read_lines(uris: list[str], batches: Batches) -> Batches:
    for row in iter_rows(batches):
        parent_dir, _, file_name = uris[row["id"]].rpartition("/")
        for lines in TaskFolder(parent_dir).lines(file_name):
            yield pa.record_batch({"line": pa.array(lines, pa.binary())})
