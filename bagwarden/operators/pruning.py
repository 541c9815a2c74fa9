"""Literal predicates for skipping data outside a batch. Unlike a join, they are pushed down to the file reader."""

import os
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    concat,
    explode,
    expr,
    lit,
    substring,
    unix_micros,
)

MAX_RANGES = 128
MAX_COLLECTED_KEYS = 4096

# Inclusive lower and upper bounds for a column; None leaves that side unbounded.
ValueRange = tuple[Column | None, Column | None]

_PREFIX_LENGTHS = [0, 2, 4, 8, 12, 16, 24, 32, 48, 64, 96]

_Bound = tuple[str, str]
_BoundingBox = tuple[bytes | int, ...]


def get_prefix_range(prefix: Column) -> ValueRange:
    """Return the range of strings starting with ``prefix``. The upper bound appends 0xFF, which UTF-8 never uses."""
    return prefix, concat(prefix.cast("binary"), lit(b"\xff"))


def prefilter(
    df: DataFrame, keys: DataFrame, *equality_columns: str, **column_ranges: ValueRange
) -> DataFrame:
    """Return a superset of the rows that match a row of ``keys`` on ``equality_columns`` and ``column_ranges``.

    The keys are reduced to at most ``MAX_RANGES`` ranges by merging the closest neighbours. If the table is
    sorted by these columns, the scan can skip data outside those ranges. String, integer and timestamp columns
    are supported; a key containing a null matches nothing.
    """
    column_ranges = {
        **{name: (col(name), col(name)) for name in equality_columns},
        **column_ranges,
    }
    timestamp_columns, string_columns = (
        {name for name, dtype in df.dtypes if dtype == target_type}
        for target_type in ("timestamp", "string")
    )
    bounds = {
        (name, comparison): (
            unix_micros(value)
            if name in timestamp_columns
            else value.cast("binary" if name in string_columns else "long")
        )
        for name, value_range in column_ranges.items()
        for comparison, value in zip((">=", "<="), value_range, strict=True)
        if value is not None
    }
    boxes = keys.select(
        *(value.alias(f"bound_{n}") for n, value in enumerate(bounds.values()))
    ).dropna()
    merged_boxes = _merge_adjacent_boxes(
        _collect_boxes(boxes, list(bounds)), list(bounds)
    )
    return df.where(
        _build_binary_search_predicate(merged_boxes, list(bounds), timestamp_columns)
        if merged_boxes
        else "false"
    )


def _collect_boxes(boxes: DataFrame, bounds: Sequence[_Bound]) -> list[_BoundingBox]:
    """Collect sorted, distinct boxes. If there are too many, merge by the longest string prefix that leaves few enough."""
    collected_rows = boxes.take(MAX_COLLECTED_KEYS + 1)
    if len(collected_rows) > MAX_COLLECTED_KEYS:
        comparisons = {
            name: comparison
            for name, (_, comparison) in zip(boxes.columns, bounds, strict=True)
        }
        string_key = concat(
            lit(b""),
            *(
                name
                for name, dtype in boxes.dtypes
                if (dtype, comparisons[name]) == ("binary", ">=")
            ),
        )
        prefix_counts = (
            boxes.withColumn("length", explode(lit(_PREFIX_LENGTHS)))
            .groupBy("length")
            .agg(approx_count_distinct(substring(string_key, 1, col("length")), 0.2))
            .collect()
        )
        prefix_length = max(
            length for length, count in prefix_counts if count <= MAX_COLLECTED_KEYS
        )
        bound_aggregates = [
            (F.min if comparison == ">=" else F.max)(name)
            for name, comparison in comparisons.items()
        ]
        collected_rows = (
            boxes.groupBy(substring(string_key, 1, prefix_length).alias("start"))
            .agg(*bound_aggregates)
            .drop("start")
            .collect()
        )
    return sorted(set(map(tuple, collected_rows)))


def _get_enclosing_box(
    boxes: Sequence[_BoundingBox], bounds: Sequence[_Bound]
) -> _BoundingBox:
    columns = zip(*boxes, strict=True)
    return tuple(
        (min if comparison == ">=" else max)(values)
        for values, (_, comparison) in zip(columns, bounds, strict=True)
    )


def _merge_adjacent_boxes(
    boxes: list[_BoundingBox], bounds: Sequence[_Bound]
) -> list[_BoundingBox]:
    def score_similarity(box_index: int) -> tuple[int, int]:
        """Return the index of the first bound that differs from the previous box, and how close the two values are."""
        for bound_index, (left, right) in enumerate(
            zip(boxes[box_index - 1], boxes[box_index], strict=True)
        ):
            if left != right:
                return bound_index, (
                    len(os.path.commonprefix([left, right]))
                    if isinstance(left, bytes)
                    else left - right
                )
        return len(bounds), 0

    split_points = sorted(
        sorted(range(1, len(boxes)), key=score_similarity)[: MAX_RANGES - 1]
    )
    return [
        _get_enclosing_box(boxes[start:end], bounds)
        for start, end in pairwise([0, *split_points, len(boxes)])
        if start < end
    ]


def _build_binary_search_predicate(
    boxes: list[_BoundingBox],
    bounds: Sequence[_Bound],
    timestamp_columns: set[str],
    parent_box: _BoundingBox | None = None,
) -> Column:
    """Build a predicate that recursively bisects the boxes, so each row is compared with only a few of them.

    Levels are combined as Column expressions because the SQL parser takes seconds on deeply nested parentheses.
    """
    enclosing_box = _get_enclosing_box(boxes, bounds)
    conditions = [
        _build_comparison_sql(name, comparison, value, name in timestamp_columns)
        for bound_index, ((name, comparison), value) in enumerate(
            zip(bounds, enclosing_box, strict=True)
        )
        if parent_box is None or value != parent_box[bound_index]
    ]
    is_in_bounds = expr(" AND ".join(conditions) or "true")
    if len(boxes) == 1:
        return is_in_bounds
    middle = len(boxes) // 2
    left_predicate, right_predicate = (
        _build_binary_search_predicate(half, bounds, timestamp_columns, enclosing_box)
        for half in (boxes[:middle], boxes[middle:])
    )
    return is_in_bounds & (left_predicate | right_predicate)


def _build_comparison_sql(
    name: str, comparison: str, value: bytes | int, is_timestamp: bool
) -> str:
    if isinstance(value, int):
        return f"`{name}` {comparison} " + (
            f"timestamp_micros({value:d})" if is_timestamp else f"{value:d}"
        )
    if value.endswith(b"\xff"):
        # File readers need valid UTF-8, so use the first string that sorts after all strings with this prefix.
        prefix = value[:-1].decode().rstrip("\ud7ff\U0010ffff")
        if not prefix:
            return "true"
        value = (prefix[:-1] + chr(ord(prefix[-1]) + 1)).encode()
    return f"`{name}` {comparison} CAST(X'{value.hex()}' AS string)"
