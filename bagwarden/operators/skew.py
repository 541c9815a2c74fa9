"""Joins, row numbering and running aggregates that stay parallel on skewed data."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    last,
    lead,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from bagwarden.session import materialize

BROADCAST_LIMIT_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 64
_BLOOM_FILTER_WORDS = 1 << 20
_BLOOM_BITS_PER_KEY = 4


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose hot keys adaptive query execution (AQE) can split across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A side that was just
    aggregated by the join key keeps its partitioning instead, and the hot key stays in one task. Adding the
    key's hash to the join keys matches the same rows, but forces both sides to shuffle for the join.
    A small ``lookup`` is still broadcast automatically.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup.dtypes)
    if any(left_types[name] != right_types[name] for name in on):
        raise TypeError(
            f"the keys {list(on)} need the same types on both sides, or their hashes would differ"
        )
    key_hash = F.hash(*on)
    left = df.withColumn("_key_hash", key_hash)
    right = lookup.withColumn("_key_hash", key_hash)
    return left.join(right, [*on, "_key_hash"], how).drop("_key_hash")


def is_broadcastable(
    lookup: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> bool:
    """Scan ``lookup`` and return whether its estimated size is within the broadcast limit."""
    row_bytes = octet_length(concat_ws("", *lookup.columns)) + _ROW_OVERHEAD_BYTES
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= limit_bytes


def broadcast_if_small(
    lookup: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if it is within the size limit. It must be cheap to compute twice.

    AQE would also switch to a broadcast join, but only after shuffling the large side.
    """
    return broadcast(lookup) if is_broadcastable(lookup, limit_bytes) else lookup


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that definitely don't.

    The Bloom filter is capped at a fixed number of words, so it is broadcast regardless of the number of
    keys. The key columns must have the same types on both sides.
    """
    key_hash = xxhash64(*keys.columns)
    word_index = shiftrightunsigned("_hash", 32) % _BLOOM_FILTER_WORDS
    bit_mask = expr(
        " | ".join(
            f"(1L << int((_hash >> {6 * n}) & 63))" for n in range(_BLOOM_BITS_PER_KEY)
        )
    )
    bloom_filter = (
        keys.select(key_hash.alias("_hash"))
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bit_mask).alias("_bits"))
    )
    joined_df = df.withColumn("_hash", key_hash).join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    might_match = col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return joined_df.where(might_match).select(*df.columns), joined_df.where(
        ~might_match
    ).select(*df.columns)


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join ``df`` to the distinct ``keys`` on all columns of ``keys``.

    A small key set is broadcast and costs only a scan. Otherwise a Bloom filter drops most non-matches before the shuffle.
    """
    if is_broadcastable(keys):
        return lookup_join(df, broadcast(keys), keys.columns, "left_semi")
    candidates, _ = split_by_bloom_filter(df, keys)
    return lookup_join(candidates, keys, keys.columns, "left_semi")


def with_row_number(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name``, the 1-based row number within each group sorted by ``order_by``, and ``group_size``.

    A window partitioned by group would sort a huge group in one task. Instead, rows are range partitioned into
    similar sizes, numbered within each partition, and offset by the group's row count in earlier partitions.
    """
    # Range boundaries are sampled, so materialize the partitions to keep them stable across both reads.
    partitioned_df = materialize(
        df.repartitionByRange(*group, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_key = [*group, "_range"]
    group_window = Window.partitionBy(*group)
    offsets = (
        partitioned_df.groupBy(*partition_key)
        .count()
        .select(
            *partition_key,
            (F.sum("count").over(group_window.orderBy("_range")) - col("count")).alias(
                "_offset"
            ),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    local_row_number = row_number().over(
        Window.partitionBy(*partition_key).orderBy(*order_by)
    )
    numbered_df = partitioned_df.withColumn(name, local_row_number).join(
        offsets, partition_key
    )
    return numbered_df.select(
        *df.columns, (col(name) + col("_offset")).alias(name), "group_size"
    )


def with_running_total(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name``, the running sum of ``value`` per group sorted by ``order_by``, excluding the current row.

    Uses range partitioning like :func:`with_row_number`. Tied rows share a partition and are ordered arbitrarily.
    An empty ``group`` treats all rows as one group, and null keys are treated like any other value.
    """
    partial_sums = _aggregate_preceding_rows(df, group, order_by, value, F.sum)
    return partial_sums.select(
        "row.*",
        (zeroifnull("in_earlier_ranges") + zeroifnull("in_own_range")).alias(name),
    )


def last_before(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Like :func:`with_running_total`, but add the last non-null ``value`` from the preceding rows."""
    last_values = _aggregate_preceding_rows(
        df, group, order_by, value, partial(last, ignorenulls=True)
    )
    return last_values.select(
        "row.*", coalesce("in_own_range", "in_earlier_ranges").alias(name)
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    aggregate: Callable[[str], Column],
) -> DataFrame:
    """For each ``row``, aggregate its group's preceding rows into ``in_own_range`` and ``in_earlier_ranges``.

    Only one value per range partition and group is exchanged between partitions.
    """
    keyed_df = df.select(
        struct("*").alias("row"),
        struct(lit(0), *group).alias("group"),
        struct(*order_by).alias("place"),
        value.alias("value"),
    )
    partitioned_df = materialize(
        keyed_df.repartitionByRange("group", "place").withColumn(
            "range", spark_partition_id()
        )
    )
    partition_key = ["group", "range"]
    partition_window = Window.partitionBy(*partition_key).orderBy("place")

    def aggregate_up_to(window: WindowSpec, frame_end: int) -> Column:
        return aggregate("value").over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    prefix_aggregates = (
        partitioned_df.select(
            *partition_key,
            aggregate_up_to(partition_window, 0).alias("value"),
            lead("range").over(partition_window).alias("following"),
        )
        .where("following IS NULL")
        .select(
            *partition_key,
            aggregate_up_to(Window.partitionBy("group").orderBy("range"), -1).alias(
                "in_earlier_ranges"
            ),
        )
    )
    # Force a sort-merge join: on a low size estimate Spark would broadcast the rows, leaving each group in one task.
    return partitioned_df.withColumn(
        "in_own_range", aggregate_up_to(partition_window, -1)
    ).join(prefix_aggregates.hint("merge"), partition_key)
