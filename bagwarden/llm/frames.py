"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit, make_valid_utf8

from bagwarden.operators.skew import broadcast_if_small
from bagwarden.session import releasing_shuffles, get_shared_folder
from bagwarden.sources.paths import SharedPath

Materializer = Callable[[DataFrame], DataFrame]

ARROW_BATCH_BYTES = 8 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes for the rest of the session, unless a limit is already configured.

    A task holds several copies of a batch, in both the JVM and Python. The batch size does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def sanitize_text(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other columns are pruned and cannot collide with temporary ones."""
    return documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap ``value`` so that filters on it are not pushed below its projection, which would evaluate it again."""
    return explode(array(value))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it differs from every column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def filter_by_ids(
    documents: DataFrame, ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the documents whose ``doc_id`` is in ``ids``, or exclude them with ``left_anti``. The join is null-safe."""
    join_key = unique_column_name(documents, "listed_id")
    lookup_df = broadcast_if_small(ids.select(col("doc_id").alias(join_key)))
    return documents.join(lookup_df, col("doc_id").eqNullSafe(col(join_key)), how)


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame in the shared folder, where it survives executor loss.

    Each step's shuffle files are released as soon as its table is written. The tables are deleted on exit.
    """
    with SharedPath(
        spark, get_shared_folder(spark)
    ).staging_folder() as folder, releasing_shuffles(spark):

        def materialize(df: DataFrame) -> DataFrame:
            path = f"{folder.uri}/table-{uuid.uuid4().hex}"
            df.write.parquet(path, compression="zstd")
            return spark.read.schema(df.schema).parquet(path)

        yield materialize
