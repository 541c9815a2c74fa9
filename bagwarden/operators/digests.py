"""MD5 digests of each group's sorted lines, for groups of any size."""

import hashlib
import itertools
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
)

from bagwarden.operators.skew import lookup_join
from bagwarden.schemas import LONG, STRING, build_schema
from bagwarden.session import materialize
from bagwarden.tasks import Batches, iter_rows, register_pickle_by_value

register_pickle_by_value(__name__)

MAX_LINES_IN_MEMORY = 20_000


def digest_small_groups(
    lines: DataFrame, group: Sequence[str], order_col: str
) -> DataFrame:
    """Compute the same result as :func:`digest_groups` for groups that are known to fit in memory."""
    return lines.groupBy(*group).agg(
        count("*").alias("entries"),
        F.md5(_concat_sorted_lines(order_col)).alias("digest"),
    )


def digest_groups(
    lines: DataFrame,
    group: Sequence[str],
    order_col: str,
    max_lines: int = MAX_LINES_IN_MEMORY,
) -> DataFrame:
    """Return each group's line count (``entries``) and the MD5 ``digest`` of its lines, sorted by ``order_col``.

    Each ``line`` value must include its own line terminator.

    MD5 is sequential, so only the steps before hashing can be parallelized. Groups with more than
    ``max_lines`` lines are sorted and concatenated into chunks across many tasks, and the chunks are then
    streamed through a single hash in constant memory.
    """
    large_groups = materialize(
        lines.groupBy(*group).count().where(col("count") > max_lines).select(*group)
    )
    if large_groups.isEmpty():
        return digest_small_groups(lines, group, order_col)
    chunks = (
        lookup_join(lines, large_groups, group, "left_semi")
        .repartitionByRange(*group, order_col)
        .sortWithinPartitions(*group, order_col)
        .withColumn("chunk", expr(f"monotonically_increasing_id() DIV {max_lines}"))
        .groupBy(*group, "chunk")
        .agg(
            count("*").alias("entries"),
            _concat_sorted_lines(order_col).cast("binary").alias("text"),
        )
    )
    output_schema = build_schema(
        lines.select(*group).schema, entries=LONG, digest=STRING
    )
    large_digests = (
        chunks.repartition(*group)
        .sortWithinPartitions(*group, "chunk")
        .mapInArrow(partial(_hash_chunks, group=group), output_schema)
    )
    return digest_small_groups(
        lookup_join(lines, large_groups, group, "left_anti"), group, order_col
    ).unionByName(large_digests)


def _concat_sorted_lines(order_col: str) -> Column:
    if order_col == "line":
        return array_join(sort_array(collect_list("line")), "")
    return array_join(sort_array(collect_list(struct(order_col, "line")))["line"], "")


def _hash_chunks(batches: Batches, group: Sequence[str]) -> Batches:
    for key, chunks in itertools.groupby(
        iter_rows(batches), lambda row: {name: row[name] for name in group}
    ):
        md5 = hashlib.md5(usedforsecurity=False)
        entry_count = 0
        for chunk in chunks:
            md5.update(chunk["text"])
            entry_count += chunk["entries"]
        yield pa.RecordBatch.from_pylist(
            [{**key, "entries": entry_count, "digest": md5.hexdigest()}]
        )
