"""Helpers for the few steps that run Python code inside Spark tasks."""

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

Batches = Iterator[pa.RecordBatch]

_BATCH_CHARACTERS = 1 << 20


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so executors don't need to import it.

    The functions must import helpers by name: referencing a module also serializes everything it imports.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows from Arrow batches, holding one batch in memory at a time."""
    for batch in batches:
        yield from batch.to_pylist()


def to_arrow_batches(rows: Iterable[dict]) -> Batches:
    """Group rows into Arrow batches of about 1 MB of text. Rows must not contain nulls."""
    buffer, n_chars = [], 0
    for row in rows:
        buffer.append(row)
        n_chars += sum(len(value) for value in row.values() if isinstance(value, str))
        if n_chars >= _BATCH_CHARACTERS:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, n_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


register_pickle_by_value(__name__)
