"""Readers that load the archive's tables with their declared schemas.

In a data directory, the table ``name`` is stored as ``name.parquet``: a single Parquet file, a directory of
Parquet files, or an append table written by one of this library's jobs.
"""

from pyspark.sql import DataFrame, SparkSession

from bagwarden.schemas import TABLE_SCHEMAS
from bagwarden.session import create_empty_df
from bagwarden.sources.paths import SharedPath
from bagwarden.sources.stored import list_committed_batches

# By default, a file stream ignores new files modified more than a week before the latest file it has seen.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": 16 << 30, "maxFileAge": "100000d"}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the table's path in the data directory."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data directory."""
    return SharedPath(spark, get_table_path(data_dir, name)).exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table's current rows, excluding uncommitted batches."""
    path = get_table_path(data_dir, name)
    schema = TABLE_SCHEMAS[name]
    input_paths = _list_readable_paths(SharedPath(spark, path))
    if not input_paths:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .options(**_infer_read_options(spark, path))
        .parquet(*input_paths)
        .select(*schema.names)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same data directory, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a stream. If it is a directory, files added later are picked up as new rows."""
    path = get_table_path(data_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        **_infer_read_options(spark, path)
    )
    if SharedPath(spark, path).is_file():
        # A file stream requires a directory or a glob pattern, so use a brace glob that matches only this file.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return reader.options(**FILE_STREAM_OPTIONS).parquet(path)


def _list_readable_paths(table: SharedPath) -> list[str]:
    if not (table / "batch-*/*").count_matches():
        return [table.uri]
    non_batch_paths = (
        uri
        for uri in (table / "*").matches()
        if not uri.rpartition("/")[2].startswith(("batch-", "_", "."))
    )
    return [*list_committed_batches(table), *non_batch_paths]


def _infer_read_options(spark: SparkSession, path: str) -> dict[str, bool]:
    """Enable recursive file lookup only for unpartitioned tables, because it disables partition discovery."""
    return {"recursiveFileLookup": not SharedPath(spark, f"{path}/*=*").count_matches()}
