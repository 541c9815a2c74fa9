"""Read and write shuffled token shards. A keyed permutation assigns each sequence a slot, which fixes its file position.

A training set is a directory containing ``layout.json``, ``shard-NNNNNN.bin`` files and the Parquet table ``index``.
Each shard stores consecutive slots as fixed-size, little-endian records: the token count followed by the
zero-padded token ids. A trainer only needs its next slot to resume.
"""

import hashlib
import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from bagwarden.llm.arrays import mix64
from bagwarden.llm.frames import prevent_filter_pushdown, work_tables
from bagwarden.llm.packing import ID_BYTES, SEQUENCE_TOKENS
from bagwarden.operators.skew import broadcast_if_small, with_running_total
from bagwarden.schemas import LONG, build_schema
from bagwarden.sources.paths import SharedPath
from bagwarden.sources.stored import AppendTable
from bagwarden.sources.task_files import TaskFolder
from bagwarden.tasks import Batches

SHARD_SEQUENCES = 16_384
WAVES = 4

_FEISTEL_ROUNDS = 8
_LAYOUT_FILE = "layout.json"
# monotonically_increasing_id() stores the zero-based row number in this many low bits and the partition id above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class Layout:
    """Metadata needed to locate a slot in the shard files."""

    n_sequences: int
    sequence_tokens: int
    id_bytes: int
    shard_sequences: int

    @property
    def n_shards(self) -> int:
        """The number of shard files. Only the last shard may be partial."""
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def record(self) -> np.dtype:
        """The structured dtype of one record. Its ``itemsize`` is the stride."""
        return np.dtype(
            [
                ("n_tokens", "<u4"),
                ("ids", f"<u{self.id_bytes}", (self.sequence_tokens,)),
            ]
        )


def shard_file_name(shard: int) -> str:
    """Return the file name for a shard number."""
    return f"shard-{shard:06d}.bin"


def permute(positions: np.ndarray, count: int, key: str) -> np.ndarray:
    """Map ``positions`` to slots using the permutation of ``range(count)`` determined by ``key``.

    Uses a Feistel network with the bit width rounded up to an even number. Out-of-range results are re-encrypted
    until they are in range (cycle walking), which averages fewer than four steps and keeps the mapping bijective.
    """
    half_bits = max(math.ceil((count - 1).bit_length() / 2), 1)
    mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(
        hashlib.shake_256(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    slots = positions.astype(np.uint64)
    pending = np.arange(len(positions))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= count]
    return slots.astype(np.int64)


def write_training_set(
    sequences: DataFrame,
    folder: str,
    key: str,
    vocabulary_size: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
    waves: int = WAVES,
) -> DataFrame:
    """Write packed ``sequences`` (``sequence_id``, ``doc_ids``, ``ids``) to shards in the order determined by ``key``.

    Returns the index: ``slot``, ``shard``, ``byte_offset``, ``sequence_id`` and ``doc_ids``. The order is
    deterministic for a given key and input partitions. Shards are written in up to ``waves`` passes, each shuffling
    only its own tokens. A restarted job skips completed waves, and fails if the directory was initialized with
    different input or settings. ``layout.json`` is written last.

    Every row gets a unique slot, even if its id is duplicated or null. Null ``ids`` become an empty sequence, extra
    columns are ignored, and empty input produces no shards. Nothing is truncated: an oversized sequence or an
    out-of-vocabulary token id raises an error.
    """
    spark = sequences.sparkSession
    root = SharedPath(spark, folder)
    index = _open_index_table(spark, root.uri)
    with work_tables(spark) as materialize:
        ids = coalesce(col("ids").cast("binary"), lit(b"")).alias("ids")
        columns = (
            col("sequence_id").cast("long"),
            col("doc_ids").cast("array<long>"),
            ids,
        )
        numbered = sequences.select(
            *columns, monotonically_increasing_id().alias("place")
        )
        staged = materialize(
            numbered.withColumns(
                {"part": shiftright("place", _ROW_BITS), "hash": xxhash64("*")}
            )
        )
        count, content_hash = staged.agg(F.count("*"), bit_xor("hash")).first()
        layout = Layout(
            count,
            sequence_tokens,
            2 if vocabulary_size <= 1 << 16 else 4,
            shard_sequences,
        )
        job_fingerprint = hashlib.sha256(
            repr((layout, key, waves, content_hash)).encode()
        ).hexdigest()
        if root.remember("_job", job_fingerprint) != job_fingerprint:
            raise FileExistsError(
                f"{root.uri} holds a training set of other sequences or settings"
            )

        with_slots = _with_slots(
            staged, materialize(_compute_partition_offsets(staged)), count, key
        )
        wave_size = max(math.ceil(layout.n_shards / waves), 1)
        for first_shard in range(0, layout.n_shards, wave_size):
            partition_id = expr(f"int(slot DIV {shard_sequences} - {first_shard})")
            wave = with_slots.where(
                partition_id.between(0, wave_size - 1)
            ).repartitionById(wave_size, partition_id)
            write = partial(_write_shard, root.uri, layout, vocabulary_size)
            index.append(
                wave.sortWithinPartitions("slot").mapInArrow(write, index.schema),
                f"from-shard-{first_shard}",
            )

    files = TaskFolder(root.uri)
    temp_path = f"_drafts/{uuid.uuid4().hex}"
    with files.create(temp_path) as file:
        file.write(json.dumps(asdict(layout)).encode())
    files.move(temp_path, _LAYOUT_FILE)
    return index.read()


def read_layout(folder_uri: str) -> Layout:
    """Read the layout of a completed training set. The URI must include a scheme, e.g. ``file:/data/tokens``."""
    return Layout(**json.loads(b"".join(TaskFolder(folder_uri).chunks(_LAYOUT_FILE))))


def iterate_sequences(folder_uri: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield each sequence's unpadded token ids, starting at ``first_slot``. Trainers can use this without Spark."""
    layout = read_layout(folder_uri)
    for shard in range(first_slot // layout.shard_sequences, layout.n_shards):
        for _, records in _read_shard(folder_uri, layout, shard, first_slot):
            yield from (ids[:n_tokens] for n_tokens, ids in records)


def read_training_set(
    spark: SparkSession, folder: str, first_slot: int = 0
) -> DataFrame:
    """Read each sequence's ``slot`` and ``ids`` from the shard files, starting at ``first_slot``."""
    uri = SharedPath(spark, folder).uri
    layout = read_layout(uri)

    def read_shards(batches: Batches) -> Batches:
        for shard in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
            for slot, records in _read_shard(uri, layout, shard, first_slot):
                unpadded = pa.array(
                    [
                        ids[:n_tokens].astype("<u4").tobytes()
                        for n_tokens, ids in records
                    ],
                    pa.binary(),
                )
                yield pa.record_batch(
                    {"slot": slot + np.arange(len(records)), "ids": unpadded}
                )

    shards = spark.range(
        first_slot // layout.shard_sequences,
        layout.n_shards,
        numPartitions=max(layout.n_shards, 1),
    )
    # Hint a sort-merge join, or Spark would estimate the size from the few shard numbers and broadcast the whole set.
    return shards.mapInArrow(read_shards, "slot long, ids binary").hint("merge")


def _open_index_table(spark: SparkSession, folder: str) -> AppendTable:
    schema = build_schema(
        slot=LONG,
        shard=LONG,
        byte_offset=LONG,
        sequence_id=LONG,
        doc_ids=ArrayType(LONG),
    )
    return AppendTable(spark, f"{folder}/index", schema)


def _compute_partition_offsets(df: DataFrame) -> DataFrame:
    return with_running_total(
        df.groupBy("part").count(), [], ["part"], col("count"), "offset"
    ).drop("count")


def _with_slots(df: DataFrame, offsets: DataFrame, count: int, key: str) -> DataFrame:
    def compute_slots(positions: pa.Array) -> pa.Array:
        return pa.array(permute(positions.to_numpy(), count, key))

    slot = prevent_filter_pushdown(
        arrow_udf(compute_slots, "long")(
            col("offset") + col("place") % (1 << _ROW_BITS)
        )
    )
    return df.join(broadcast_if_small(offsets), "part").select(
        slot.alias("slot"), "sequence_id", "doc_ids", "ids"
    )


def _write_shard(
    folder_uri: str, layout: Layout, vocabulary_size: int, batches: Batches
) -> Batches:
    """Write one shard to a per-attempt temporary file, then rename it. All task attempts write identical bytes."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    files = TaskFolder(folder_uri)
    temp_path = f"_drafts/{uuid.uuid4().hex}"
    with files.create(temp_path) as file:
        for batch in chain([first_batch], batches):
            file.write(_build_records(batch["ids"], layout, vocabulary_size).tobytes())
            shard, record_index = np.divmod(
                batch["slot"].to_numpy(), layout.shard_sequences
            )
            locations = {
                "slot": batch["slot"],
                "shard": shard,
                "byte_offset": record_index * layout.record.itemsize,
            }
            yield pa.record_batch(
                locations | {name: batch[name] for name in ("sequence_id", "doc_ids")}
            )
    files.move(
        temp_path,
        shard_file_name(first_batch["slot"][0].as_py() // layout.shard_sequences),
    )


def _build_records(
    sequences: pa.Array, layout: Layout, vocabulary_size: int
) -> np.ndarray:
    records = np.zeros(len(sequences), layout.record)
    for record, raw in zip(records, sequences, strict=True):
        ids = np.frombuffer(raw.as_buffer(), f"<u{ID_BYTES}")
        if len(ids) > layout.sequence_tokens or ids.max(initial=0) >= vocabulary_size:
            raise ValueError(
                f"a sequence has over {layout.sequence_tokens} tokens or an id from {vocabulary_size} on"
            )
        record["n_tokens"], record["ids"][: len(ids)] = len(ids), ids
    return records


def _read_shard(
    folder_uri: str, layout: Layout, shard: int, first_slot: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield a shard's records as ``(starting slot, records)`` batches, skipping slots before ``first_slot``."""
    files = TaskFolder(folder_uri)
    stride = layout.record.itemsize
    start = shard * layout.shard_sequences
    if (
        files.info(shard_file_name(shard)).size
        != min(layout.shard_sequences, layout.n_sequences - start) * stride
    ):
        raise OSError(
            f"{shard_file_name(shard)} in {folder_uri} is missing or has the wrong size"
        )
    slot, buffer = max(start, first_slot), b""
    for chunk in files.chunks(shard_file_name(shard), (slot - start) * stride):
        buffer += chunk
        records = np.frombuffer(buffer, layout.record, len(buffer) // stride)
        yield slot, records
        slot = slot + len(records)
        buffer = buffer[records.nbytes :]
