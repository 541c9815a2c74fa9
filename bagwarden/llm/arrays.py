"""Words, hashes and sets of a batch of texts, as flat arrays for use inside tasks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20


class Lists(NamedTuple):
    """One list per row, laid end to end: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of_sizes(values: np.ndarray, sizes: np.ndarray) -> "Lists":
        """The ``values`` cut into rows of the given ``sizes``."""
        return Lists(
            values, np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)
        )

    @staticmethod
    def joined(parts: Sequence["Lists"]) -> "Lists":
        """The rows of all ``parts``, one after the other."""
        return Lists.of_sizes(
            np.concatenate([p.values for p in parts]),
            np.concatenate([p.sizes for p in parts]),
        )

    @staticmethod
    def from_arrow(column: pa.Array | pa.ChunkedArray) -> "Lists":
        """The lists of an Arrow column of numbers; null lists are empty."""
        return Lists.of_sizes(
            pc.list_flatten(column).to_numpy(),
            pc.list_value_length(column).fill_null(0).to_numpy(),
        )

    def to_arrow(self) -> pa.ListArray:
        """The lists of 64-bit values as an Arrow column of signed ones."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row's list."""
        return self.bounds[1:] - self.bounds[:-1]

    @property
    def rows(self) -> np.ndarray:
        """For each value, the row that it belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def each(self) -> Iterator[np.ndarray]:
        """The rows' lists, as views."""
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def total(self, amounts: np.ndarray) -> np.ndarray:
        """Per row, the sum of the integer ``amounts``, of which there is one for each value."""
        return np.diff(
            np.cumulative_sum(amounts, dtype=np.int64, include_initial=True)[
                self.bounds
            ]
        )

    def where(self, keep: np.ndarray) -> "Lists":
        """The same rows with only the values marked in ``keep``."""
        kept = np.flatnonzero(keep)
        return Lists(self.values[kept], np.searchsorted(kept, self.bounds))

    def take(self, rows: np.ndarray) -> "Lists":
        """The given rows, in that order."""
        sizes = self.sizes[rows]
        return Lists.of_sizes(
            self.values[concat_ranges(self.bounds[rows], sizes)], sizes
        )

    def distinct(self) -> "Lists":
        """Each row's distinct values in ascending order."""
        ordered = Lists(self.values.copy(), self.bounds)
        for row in ordered.each():
            row.sort()
        is_new = np.ones(len(self.values) + 1, bool)
        is_new[1:-1] = ordered.values[1:] != ordered.values[:-1]
        is_new[self.bounds] = True
        return ordered.where(is_new[:-1])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The runs ``start, start + 1, ...`` of the given sizes, end to end."""
    runs = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    runs += np.arange(len(runs))
    return runs


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values: the finaliser of SplitMix64, with its published constants."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string's bytes."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Runs of whole texts of about ``slice_bytes`` in all, which bound a task's working memory."""
    sizes = pc.binary_length(texts).to_numpy()
    part = (np.cumsum(sizes) - sizes) // slice_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(cuts))


def map_text_slices(
    compute: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    slice_bytes: int = SLICE_BYTES,
) -> pa.Array:
    """Apply ``compute``, which gives one value per text, to each of the :func:`text_slices`."""
    return pa.concat_arrays(
        [compute(texts[rows]) for rows in iter_text_slices(texts, slice_bytes)]
    )


def dictionary_encode(strings: pa.ListArray) -> tuple[Lists, pa.Array]:
    """Lists of strings as positions in their distinct strings, so that work on a string is done only once."""
    encoded = strings.flatten().dictionary_encode()
    return (
        Lists.of_sizes(encoded.indices.to_numpy(), strings.value_lengths().to_numpy()),
        encoded.dictionary,
    )


def split_words(texts: pa.Array) -> tuple[Lists, pa.Array]:
    """Each text's words as positions in the distinct words, and those words."""
    words, vocabulary = dictionary_encode(pc.ascii_split_whitespace(texts))
    return (
        words.where(pc.binary_length(vocabulary).to_numpy()[words.values] > 0),
        vocabulary,
    )


def distinct_ngrams(hashes: Lists, width: int) -> Lists:
    """Per row, the sorted hashes of its distinct runs of ``width`` values. A shorter row is a single run."""
    sizes = hashes.sizes
    starts = hashes.bounds[:-1] + np.arange(len(sizes)) * (width - 1)
    length = len(hashes.values) + len(sizes) * (width - 1)
    padded = np.zeros(length + width, np.uint64)
    padded[concat_ranges(starts, sizes)] = hashes.values
    sums = np.zeros(length, np.uint64)
    for place, factor in enumerate(mix64(np.arange(width)) | 1):
        sums += padded[place : place + length] * factor
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    return Lists.of_sizes(mix64(sums[concat_ranges(starts, counts)]), counts).distinct()
