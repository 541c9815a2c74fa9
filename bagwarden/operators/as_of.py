"""As-of joins: match each left row to the previous or next right row in time with the same join key.

Both sides are unioned and sorted in equal-sized range partitions, then right-side values are forward-filled. No
candidate pairs are generated, so the cost is that of a sort no matter how many rows share a key or timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, unix_micros, xxhash64

from bagwarden.operators.skew import last_before


def join_next(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Join each left row to the earliest right row at or after its timestamp. Unmatched rows get nulls.

    Join keys and timestamps must not be null, and ``right`` must be unique by key and timestamp.
    """
    return _join_as_of(
        left, right, on, -unix_micros(left_time), -unix_micros(right_time)
    )


def join_previous(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    inclusive: bool = False,
) -> DataFrame:
    """Like :func:`join_next`, but match the latest earlier right row. Equal timestamps match only if ``inclusive``."""
    return _join_as_of(
        left,
        right,
        on,
        unix_micros(left_time) - int(not inclusive),
        unix_micros(right_time),
    )


def _join_as_of(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_order: Column,
    right_order: Column,
) -> DataFrame:
    values = struct(*(column for column in right.columns if column not in on))
    right_rows = right.select(
        *on,
        right_order.alias("_at"),
        lit(False).alias("_is_row"),
        values.alias("_offer")
    )
    # Spread rows with equal timestamps by content hash, which unlike a row number is stable across task retries.
    content_hash = xxhash64(
        *(name for name, dtype in left.dtypes if "map<" not in dtype)
    )
    left_rows = left.withColumns(
        {"_at": left_order, "_is_row": lit(True), "_content": content_hash}
    )
    combined = left_rows.unionByName(right_rows, allowMissingColumns=True)
    matched = last_before(
        combined, on, ["_at", "_is_row", "_content"], col("_offer"), "_match"
    )
    return matched.where("_is_row").select(*left.columns, "_match.*")
