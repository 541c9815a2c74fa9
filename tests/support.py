"""Helpers for building small test tables and comparing results."""

import base64
import hashlib
import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bagwarden.schemas import TABLE_SCHEMAS


class Stopped(Exception):
    """Raised to simulate a job failure at a chosen point."""


def day(day_number: float) -> datetime:
    """Return the UTC timestamp for a day number, where day 1 is 2024-01-01."""
    return datetime(2023, 12, 31, tzinfo=UTC) + timedelta(days=day_number)


def md5_hex(content: bytes) -> str:
    return hashlib.md5(content).hexdigest()


def bitwise_crc32c(content: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in content:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def encoded(raw: bytes) -> str:
    return base64.b64encode(raw).decode()


def listed(
    name: str, content: bytes = b"x", bucket: str = "B", **changes: object
) -> dict:
    """Build a listing row for an object with the given content."""
    return {
        "bucket": bucket,
        "name": name,
        "id": f"{bucket}/{name}/1",
        "size": len(content),
        "updated": day(1),
        "crc32c": encoded(bitwise_crc32c(content).to_bytes(4)),
        "md5_hash": encoded(hashlib.md5(content).digest()),
        **changes,
    }


def record(
    name: str | None, md5: str | None, run_day: float | None, **changes: object
) -> dict:
    """Build a history row for a file in bag ``x`` of bucket ``B``, audited on day ``run_day``."""
    return {
        "bucket": "B",
        "bag": "x",
        "file_name": name,
        "file_size": 1,
        "file_updated_date": day(0),
        "file_crc32c": None,
        "file_md5sum": md5,
        "fixity_date": None if run_day is None else day(run_day),
        **changes,
    }


def make_event(
    event_id: int, name: str, timestamp: datetime, bucket: str = "B", **changes: object
) -> dict:
    """Build an upload event row."""
    return {
        "event_id": event_id,
        "event_time": timestamp,
        "bucket": bucket,
        "event_type": "object.finalize",
        "resource_name": f"projects/_/buckets/{bucket}/objects/{name}",
        "data": None,
        "attributes": {"generation": "1"},
        **changes,
    }


def make_event_json(
    event_id: int, name: str, timestamp: datetime, **changes: object
) -> str:
    """Build an upload event serialized as a JSON line."""
    context = make_event(event_id, name, timestamp, **changes)
    body = {field: context.pop(field) for field in ("data", "attributes")}
    context["resource"] = {"name": context.pop("resource_name")}
    return json.dumps({"event": body, "context": context}, default=datetime.isoformat)


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict | tuple]
) -> DataFrame:
    row_dicts = (
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    )
    return spark.createDataFrame(make_arrow_table(schema, row_dicts), schema)


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in (table.select(columns) if columns else table).columns
    ]
    return sorted(
        zip(*column_values, strict=True),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match, including duplicates. Floats are compared with a tolerance."""
    assert actual.columns == expected.schema.names
    actual_rows, expected_rows = collect_sorted_rows(actual), collect_sorted_rows(
        expected
    )
    if "double" in dict(actual.dtypes).values():
        expected_rows = [
            tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if type(v) is float else v
                for v in r
            )
            for r in expected_rows
        ]
        assert (
            actual_rows == expected_rows
        ), f"{actual_rows[:3]} against {expected_rows[:3]}"
    else:
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        assert (
            not extra and not missing
        ), f"unexpected: {list(extra)[:3]}; missing: {list(missing)[:3]}"


def read_files_recursively(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
