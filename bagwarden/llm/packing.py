"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

Tokenization and packing run in the same task, on pools of a few thousand documents, so tokens are never shuffled.
Each pool wastes only a few context windows.
"""

import heapq
from bisect import insort
from collections.abc import Container, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    inline,
    monotonically_increasing_id,
    substring,
    transform,
)

from bagwarden.llm.arrays import Lists
from bagwarden.llm.frames import select_id_and_text, set_default_arrow_batch_size
from bagwarden.llm.token_ids import TextEncoder
from bagwarden.tasks import Batches

SEQUENCE_TOKENS = 1024
ID_BYTES = 4
POOL_BYTES = 8 << 20

_DOCUMENT_OVERHEAD_BYTES = 256
_PIECE_FIELDS = ["doc_id", "start", "length", "doc_tokens", "offset"]


class Piece(NamedTuple):
    """A contiguous slice of one document's token IDs."""

    length: int
    document: int
    start: int


class PackedWindow(NamedTuple):
    """The pieces packed into one context window, with their total token count (``load``)."""

    load: int
    pieces: tuple[Piece, ...]


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    tolerated_padding: float = 1.0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and pack into sequences of at most ``capacity`` tokens.

    Returns one row per sequence: ``sequence_id`` (unique, not consecutive), ``n_tokens``, ``ids`` (little-endian
    uint32, unpadded) and the ordered ``pieces``. Each piece has ``doc_id``, ``start`` in its document, ``length``,
    ``doc_tokens`` and ``offset`` in the sequence. Every token belongs to exactly one piece. A document that fits in
    one sequence is split only if its pool's padding fraction would otherwise exceed ``tolerated_padding``, which
    never happens with the default.

    Null or empty text is encoded as just ``end_id``. All rows are packed, including duplicates and rows with a null
    ID. Ties in length are broken by ID and text, so the same input partitions produce the same sequences, even on
    task retry. Other columns are ignored. Empty input yields an empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = TextEncoder(tokenizer_path)
    set_default_arrow_batch_size(documents.sparkSession)

    def pack_partition(batches: Batches) -> Batches:
        for pool in _rebatch_into_pools(batches):
            ids = encoder.encode(pool["text"])
            ids_with_eos = Lists.of_sizes(
                np.insert(ids.values, ids.bounds[1:], end_id), ids.sizes + 1
            )
            yield _build_sequence_batch(
                pool["doc_id"],
                ids_with_eos,
                pack_windows(ids_with_eos.sizes.tolist(), capacity, tolerated_padding),
            )

    piece_schema = ", ".join(f"{name} long" for name in _PIECE_FIELDS)
    return (
        select_id_and_text(documents)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            pack_partition,
            f"n_tokens long, ids binary, pieces array<struct<{piece_schema}>>",
        )
        .select(monotonically_increasing_id().alias("sequence_id"), "*")
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and its slice of ``ids``."""
    pieces_with_ids = transform(
        "pieces",
        lambda piece: piece.withField(
            "ids",
            substring(
                "ids",
                (piece.offset * ID_BYTES + 1).cast("int"),
                (piece.length * ID_BYTES).cast("int"),
            ),
        ),
    )
    return sequences.select("sequence_id", inline(pieces_with_ids))


def pack_windows(
    lengths: Sequence[int], capacity: int, tolerated_padding: float = 1.0
) -> list[PackedWindow]:
    """Bin-pack documents of the given lengths into context windows.

    Long documents fill whole windows first. The remaining pieces are balanced across the minimum number of windows
    that could hold them, and that number grows until none overflows. Before each retry, an overflowing window splits
    its excess off a document that already exceeds ``capacity``. These short pieces help differencing balance the loads.

    Some length distributions pack poorly, such as many documents just over half a window long. If the padding
    fraction exceeds ``tolerated_padding``, packing is repeated with every document splittable, and the result with
    fewer windows is used.
    """
    full_windows, pieces = [], []
    for doc_index, length in enumerate(lengths):
        remainder = length % capacity
        full_windows += [
            PackedWindow(capacity, (Piece(capacity, doc_index, start),))
            for start in range(0, length - remainder, capacity)
        ]
        pieces += [Piece(remainder, doc_index, length - remainder)] if remainder else []
    oversized_docs = {
        doc_index for doc_index, length in enumerate(lengths) if length > capacity
    }
    windows = _balance_until_fitting(pieces, capacity, oversized_docs)
    if sum(lengths) < (1 - tolerated_padding) * capacity * (
        len(full_windows) + len(windows)
    ):
        windows = min(
            windows,
            _balance_until_fitting(pieces, capacity, range(len(lengths))),
            key=len,
        )
    return full_windows + windows


def balance_pieces(pieces: Sequence[Piece], n_windows: int) -> list[PackedWindow]:
    """Partition pieces into at most ``n_windows`` windows of near-equal load, sorted by ascending load.

    Each piece starts as its own partial partition. The two most imbalanced partitions are merged repeatedly, pairing
    the fullest windows of one with the emptiest of the other. Empty windows are not stored.
    """
    # Use plain tuples until the end, because NamedTuple construction would add significant overhead to the loop.
    partitions = [
        (-piece.length, tiebreaker, [(piece.length, (piece,))])
        for tiebreaker, piece in enumerate(pieces)
    ]
    heapq.heapify(partitions)
    _, tiebreaker, current = heapq.heappop(partitions)
    while partitions:
        _, _, other = heapq.heappop(partitions)
        smaller, merged = (
            (current, other) if len(current) < len(other) else (other, current)
        )
        n_to_merge = len(smaller) + len(merged) - n_windows
        while n_to_merge > 0:
            n_to_merge -= 1
            (load, window_pieces), (added_load, added_pieces) = (
                merged.pop(0),
                smaller[n_to_merge],
            )
            smaller[n_to_merge] = load + added_load, window_pieces + added_pieces
        for window in smaller:
            insort(merged, window)
        imbalance = merged[-1][0] - (merged[0][0] if len(merged) == n_windows else 0)
        _, tiebreaker, current = heapq.heappushpop(
            partitions, (-imbalance, tiebreaker, merged)
        )
    return list(map(PackedWindow._make, current))


def _rebatch_into_pools(batches: Batches) -> Batches:
    """Rebatch rows into pools of about ``POOL_BYTES``, regardless of the session's Arrow batch size."""
    pending, remaining_bytes = [], POOL_BYTES
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + _DOCUMENT_OVERHEAD_BYTES
            )
            n_rows = min(
                np.searchsorted(cumulative_bytes, remaining_bytes) + 1, len(batch)
            )
            pending.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], POOL_BYTES
    if pending:
        yield pa.concat_batches(pending)


def _balance_until_fitting(
    pieces: Sequence[Piece], capacity: int, splittable_docs: Container[int]
) -> list[PackedWindow]:
    min_windows = n_windows = -(-sum(piece.length for piece in pieces) // capacity)
    while pieces:
        windows = balance_pieces(pieces, n_windows)
        if windows[-1].load <= capacity:
            return windows
        n_windows += 1 + (n_windows - min_windows) // 4
        pieces = [
            piece
            for window in windows
            for piece in _trim_overflow(window, capacity, splittable_docs)
        ]
    return []


def _trim_overflow(
    window: PackedWindow, capacity: int, splittable_docs: Container[int]
) -> Sequence[Piece]:
    excess = window.load - capacity
    for piece in window.pieces:
        if 0 < excess < piece.length and piece.document in splittable_docs:
            head = piece._replace(length=piece.length - excess)
            tail = Piece(excess, piece.document, piece.start + head.length)
            return [
                head,
                tail,
                *(other for other in window.pieces if other is not piece),
            ]
    return window.pieces


def _build_sequence_batch(
    doc_ids: pa.Array, ids: Lists, windows: list[PackedWindow]
) -> pa.RecordBatch:
    lengths, doc_indices, starts = np.array(
        [piece for window in windows for piece in window.pieces]
    ).T
    layout = Lists.of_sizes(
        lengths, np.array([len(window.pieces) for window in windows])
    )
    offsets = np.cumsum(lengths) - lengths
    fields = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        ids.sizes[doc_indices],
        offsets - offsets[layout.bounds[layout.rows]],
    ]
    pieces = pa.ListArray.from_arrays(
        layout.bounds.astype(np.int32),
        pa.StructArray.from_arrays(fields, _PIECE_FIELDS),
    )
    ids_by_doc = list(ids.each())
    sequence_bytes = (
        b"".join(
            ids_by_doc[p.document][p.start : p.start + p.length] for p in window.pieces
        )
        for window in windows
    )
    packed_ids = pa.array(sequence_bytes, pa.binary(), size=len(windows))
    return pa.record_batch(
        {"n_tokens": layout.total(lengths), "ids": packed_ids, "pieces": pieces}
    )
