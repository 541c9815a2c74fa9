"""Vectorised CRC-32C, the checksum used by object stores. Spark's built-in ``crc32`` uses a different polynomial.

A CRC is linear: each block of a message can be checksummed independently and then advanced by the number of
bytes that follow it. This lets NumPy process all blocks of all messages in a batch at once.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from bagwarden.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# The Castagnoli polynomial, bit-reversed (RFC 3720).
_POLYNOMIAL = np.uint32(0x82F63B78)
_BLOCK_BYTES = 128
_LENGTH_BITS = 32


class Crc32c:
    """Computes CRC-32C checksums for batches of byte strings."""

    def __init__(self) -> None:
        # Lookup table k maps each of a register's four bytes to its contribution after 2**k zero bytes.
        table = (
            np.arange(256, dtype=np.uint32)
            << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        )
        for _ in range(8):
            table = (table >> 1) ^ ((table & 1) * _POLYNOMIAL)
        self._tables = [table]
        for power in range(_LENGTH_BITS - 1):
            self._tables.append(self._advance(self._tables[power], power))

    def checksums(
        self, messages: Sequence[bytes], initial_crcs: Sequence[int] | int = 0
    ) -> list[int]:
        """Return each message's checksum. For chunked input, pass the running checksums as ``initial_crcs``."""
        if not messages:
            return []
        lengths = np.array([len(message) for message in messages])
        block_counts = lengths // _BLOCK_BYTES + 1
        block_ends = np.cumsum(block_counts)
        # Left-pad the messages, since leading zeros do not change a zero-initialised register.
        padded = b"".join(
            m.rjust(n * _BLOCK_BYTES, b"\0")
            for m, n in zip(messages, block_counts, strict=True)
        )
        block_crcs = np.zeros(block_ends[-1], dtype=np.uint32)
        for words in np.frombuffer(padded, dtype="<u4").reshape(len(block_crcs), -1).T:
            block_crcs = self._advance(block_crcs ^ words, 2)
        trailing_bytes = (
            np.repeat(block_ends, block_counts) - 1 - np.arange(len(block_crcs))
        ) * _BLOCK_BYTES
        data_terms = np.bitwise_xor.reduceat(
            self._advance_by(block_crcs, trailing_bytes), block_ends - block_counts
        )
        initial_terms = self._advance_by(
            ~np.full(len(messages), initial_crcs, dtype=np.uint32), lengths
        )
        return (~(data_terms ^ initial_terms)).tolist()

    def _advance(self, registers: np.ndarray, power: int) -> np.ndarray:
        byte0_table, byte1_table, byte2_table, byte3_table = self._tables[power]
        return (
            byte0_table.take(registers & 0xFF)
            ^ byte1_table.take((registers >> 8) & 0xFF)
            ^ byte2_table.take((registers >> 16) & 0xFF)
            ^ byte3_table.take(registers >> 24)
        )

    def _advance_by(
        self, registers: np.ndarray, zero_byte_counts: np.ndarray
    ) -> np.ndarray:
        for power in range(int(zero_byte_counts.max()).bit_length()):
            indices = np.flatnonzero((zero_byte_counts >> power) & 1)
            registers[indices] = self._advance(registers[indices], power)
        return registers


def _compute_hex_checksums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    crc = Crc32c()
    for batch in batches:
        checksums = crc.checksums(batch.fill_null(b"").to_pylist())
        null_mask = batch.is_null().to_numpy(zero_copy_only=False)
        yield pa.array(
            [f"{checksum:08x}" for checksum in checksums], pa.string(), mask=null_mask
        )


def crc32c_hex(content: Column | str) -> Column:
    """Compute the CRC-32C of a binary column as eight lowercase hex digits."""
    return arrow_udf(_compute_hex_checksums, "string")(content)
