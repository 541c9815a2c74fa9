"""Shared helpers for column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, col, count, isnull, lit, struct, xxhash64

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def set_fingerprint(*columns: str) -> Column:
    """Aggregate a group of distinct rows into a row count and an order-independent 128-bit hash.

    This allows groups of any size to be compared without collecting their rows.
    """
    # xxhash64 skips nulls, so also hash a null flag for each column.
    hash_inputs = [*columns, *(isnull(column) for column in columns)]
    return struct(
        count("*").alias("rows"),
        bit_xor(xxhash64(lit(1), *hash_inputs)).alias("high"),
        bit_xor(xxhash64(lit(2), *hash_inputs)).alias("low"),
    )
