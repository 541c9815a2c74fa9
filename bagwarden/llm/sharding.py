"""Size-bounded sharding with extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A document's address is a hash of its id. A bucket holds the addresses that share a bit prefix, and only oversized
buckets are split on the next bit. Few shards change as the corpus grows, and a document can be located by its id.

A bucket's id is its prefix with a leading 1 bit: the root is 1, and the children of ``b`` are ``2b`` and ``2b + 1``.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    rpad,
    sequence,
    shiftrightunsigned,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from bagwarden.llm.frames import unique_column_name
from bagwarden.operators.skew import broadcast_if_small, semi_join, with_running_total
from bagwarden.session import write_work_table

SHARD_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 8

_ADDRESS_BITS = 60
_BITS_PER_PASS = 10


@dataclass(frozen=True)
class ShardDirectory:
    """The ``buckets`` (``bucket, depth, bytes, n_rows``) that cover the address space, each within ``limit_bytes``.

    A bucket can exceed the limit only if all its rows have the same address, since splitting cannot separate them.
    """

    buckets: DataFrame
    limit_bytes: int


def document_bytes() -> Column:
    """Return the row size counted towards the shard limit: the text's UTF-8 bytes (0 if null) plus 8 for the id."""
    return (
        coalesce(octet_length(col("text").cast("string")), lit(0)).cast("long")
        + ROW_OVERHEAD_BYTES
    )


def build_directory(
    docs_df: DataFrame, limit_bytes: int = SHARD_BYTES
) -> ShardDirectory:
    """Build the shard directory by splitting buckets from the root until each is at or below ``limit_bytes``.

    Each pass aggregates the rows of oversized buckets by their next ten address bits, resolving ten levels of splits.
    """
    if limit_bytes < 2:
        raise ValueError("the limit must be at least two bytes")
    sizes_df = write_work_table(
        docs_df.select(
            _hash_address().alias("address"), document_bytes().alias("bytes")
        )
    )
    oversized_df = docs_df.sparkSession.range(1, 2).toDF("bucket")
    final_bucket_dfs = []
    for depth in range(0, _ADDRESS_BITS, _BITS_PER_PASS):
        pending_df = semi_join(
            sizes_df.withColumn("bucket", _bucket_at_depth(col("address"), lit(depth))),
            oversized_df,
        )
        split_df = write_work_table(
            _split_buckets(pending_df, oversized_df, depth, limit_bytes)
        )
        final_bucket_dfs.append(split_df.where("is_final").drop("is_final"))
        oversized_df = split_df.where("NOT is_final").select("bucket")
        if oversized_df.isEmpty():
            break
    return ShardDirectory(reduce(DataFrame.union, final_bucket_dfs), limit_bytes)


def with_shard(
    docs_df: DataFrame, directory: ShardDirectory, name: str = "shard"
) -> DataFrame:
    """Add or replace the column ``name`` with the shard name: ``b`` plus the bucket's bit prefix, e.g. ``b0110``.

    Each row is assigned exactly one shard, and other columns are preserved. Rows with the same id (including null)
    share an address; if they exceed the limit, they are distributed across overflow pages such as ``b0110-2``.
    A shard exceeds the limit only when it consists of a single oversized document.
    """
    entry_col = unique_column_name(docs_df, f"bucket_of_{name}")
    offset_col = unique_column_name(docs_df, f"bytes_before_{name}")
    bucket = col(entry_col).bucket
    is_oversized = col(entry_col).bytes > directory.limit_bytes
    n_buckets, max_depth, n_overflowing = directory.buckets.agg(
        count("*"),
        F.max("depth"),
        count_if((col("bytes") > directory.limit_bytes) & (col("n_rows") > 1)),
    ).first()
    global_depth = min(max_depth, n_buckets.bit_length() + 1)
    slots_df = broadcast_if_small(
        _build_directory_slots(directory.buckets, global_depth)
    )
    slot_matches = (
        _bucket_at_depth(_hash_address(), lit(global_depth)) == col(entry_col).slot
    )
    bucket_matches = _bucket_at_depth(_hash_address(), col(entry_col).depth) == bucket
    bucketed_df = docs_df.join(
        slots_df.select(struct("*").alias(entry_col)), slot_matches & bucket_matches
    )
    shard_name = concat(lit("b"), substr(F.bin(bucket), lit(2)))
    if not n_overflowing:
        return bucketed_df.withColumn(name, shard_name).drop(entry_col)

    # Assign overflow pages by starting byte offset, in ranges of half the limit. Rows larger than half the limit
    # sort first and get one page each.
    half_limit = directory.limit_bytes // 2
    needs_overflow = is_oversized & (col(entry_col).n_rows > 1)
    sort_col = unique_column_name(docs_df, f"size_for_{name}")
    sort_key = struct(
        -document_bytes(), xxhash64("text"), monotonically_increasing_id()
    )
    overflow_df = write_work_table(
        bucketed_df.where(needs_overflow).withColumn(sort_col, sort_key)
    )
    overflow_df = with_running_total(
        overflow_df,
        [entry_col],
        [sort_col],
        least(document_bytes(), lit(half_limit)),
        offset_col,
    )
    paged_df = overflow_df.withColumn(
        name, concat_ws("-", shard_name, expr(f"`{offset_col}` DIV {half_limit}"))
    ).drop(offset_col, sort_col)
    return (
        bucketed_df.where(~needs_overflow)
        .withColumn(name, shard_name)
        .union(write_work_table(paged_df))
        .drop(entry_col)
    )


def write_shards(
    docs_df: DataFrame, folder: str, limit_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard under ``folder/documents``, and the bucket metadata to ``folder/directory``.

    Returns the documents read back from storage, with their ``shard`` column. The folder must be new. Empty input
    produces no shards.
    """
    directory = build_directory(docs_df, limit_bytes)
    sharded_df = with_shard(docs_df, directory)
    _repartition_by_shard(sharded_df, directory).write.parquet(
        f"{folder}/documents", partitionBy="shard", compression="zstd"
    )
    directory.buckets.write.parquet(f"{folder}/directory")
    return docs_df.sparkSession.read.schema(sharded_df.schema).parquet(
        f"{folder}/documents"
    )


def lookup_shard(spark: SparkSession, folder: str, doc_id: int | None) -> str:
    """Return the shard in ``folder`` that ``doc_id`` maps to, without any page suffix. The id need not exist."""
    address = (
        spark.range(1)
        .select(lit(doc_id).alias("doc_id"))
        .select(_hash_address())
        .first()[0]
    )
    ancestors = [address >> shift for shift in range(_ADDRESS_BITS + 1)]
    bucket = (
        spark.read.parquet(f"{folder}/directory")
        .where(col("bucket").isin(ancestors))
        .first()
        .bucket
    )
    return "b" + f"{bucket:b}"[1:]


def _repartition_by_shard(
    sharded_df: DataFrame, directory: ShardDirectory
) -> DataFrame:
    """Repartition rows by bucket prefix, assigning a bucket's overflow pages to consecutive partitions.

    Each partition holds about one shard, regardless of corpus size or the session's shuffle partition count.
    """
    is_oversized = col("bytes") > directory.limit_bytes
    max_pages = least("n_rows", ceil(col("bytes") / (directory.limit_bytes // 2)))
    max_shards = directory.buckets.agg(
        F.sum(when(is_oversized, max_pages).otherwise(1))
    ).first()[0]
    n_bits = max((max_shards - 1).bit_length(), 1)
    prefix, page = (
        regexp_extract("shard", r"b([01]*)-?(\d*)", group) for group in (1, 2)
    )
    partition_id = conv(rpad(prefix, n_bits, "0"), 2, 10).cast("int") + zeroifnull(
        page.try_cast("int")
    )
    return sharded_df.repartitionById(1 << n_bits, partition_id)


def _hash_address() -> Column:
    """Hash ``doc_id`` to an address, which is the row's bucket id at the maximum depth."""
    return shiftrightunsigned(
        xxhash64(col("doc_id").cast("long")), 64 - _ADDRESS_BITS
    ) + (1 << _ADDRESS_BITS)


def _bucket_at_depth(address: Column, depth: Column) -> Column:
    return call_function("shiftright", address, _ADDRESS_BITS - depth)


def _split_buckets(
    sizes_df: DataFrame, oversized_df: DataFrame, depth: int, limit_bytes: int
) -> DataFrame:
    """Run one split pass on the oversized buckets at ``depth``. Returns the resulting buckets, including empty ones."""
    max_depth = depth + _BITS_PER_PASS
    agg_exprs = [
        expr(sql)
        for sql in (
            "sum(bytes) bytes",
            "sum(n_rows) n_rows",
            "min(low) low",
            "max(high) high",
        )
    ]
    leaf_stats_df = sizes_df.selectExpr(
        "bytes", "1L AS n_rows", "address AS low", "address AS high"
    )
    leaf_stats_df = leaf_stats_df.groupBy(
        _bucket_at_depth(col("low"), lit(max_depth))
    ).agg(*agg_exprs)
    node_stats_df = (
        leaf_stats_df.withColumn("depth", explode(sequence(lit(depth), lit(max_depth))))
        .groupBy(_bucket_at_depth(col("low"), col("depth")).alias("bucket"), "depth")
        .agg(*agg_exprs)
        .withColumn(
            "is_final", (col("bytes") <= limit_bytes) | (col("low") == col("high"))
        )
    )
    children_df = node_stats_df.where(
        f"NOT is_final AND depth < {max_depth}"
    ).selectExpr(
        "explode(array(2 * bucket, 2 * bucket + 1)) AS bucket", "depth + 1 AS depth"
    )
    candidates_df = (
        oversized_df.withColumn("depth", lit(depth))
        .union(children_df)
        .join(node_stats_df, ["bucket", "depth"], "left")
    )
    buckets_df = candidates_df.drop("low", "high").fillna(
        {"bytes": 0, "n_rows": 0, "is_final": True}
    )
    return buckets_df.where(f"is_final OR depth = {max_depth}")


def _build_directory_slots(buckets_df: DataFrame, global_depth: int) -> DataFrame:
    """Explode each bucket into one directory slot per ``global_depth``-bit prefix that it covers.

    The few buckets deeper than ``global_depth`` share slots, so a single deep bucket doesn't double the directory size.
    """
    right_shift = f"greatest(depth - {global_depth}, 0)"
    left_shift = f"greatest({global_depth} - depth, 0)"
    first_slot = f"shiftleft(shiftright(bucket, {right_shift}), {left_shift})"
    last_slot = f"shiftleft(shiftright(bucket, {right_shift}) + 1, {left_shift}) - 1"
    return buckets_df.selectExpr(
        "*", f"explode(sequence({first_slot}, {last_slot})) AS slot"
    )
