"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from bagwarden.llm.arrays import Lists, iter_text_slices, dictionary_encode

_ENCODE_BATCH_BYTES = 16 << 10
_MERGE_BATCH_WORDS = 64
_MAX_KNOWN_WORD_BYTES = 8 << 20

# Two-byte Latin, Greek and Cyrillic characters classified as letters in every Unicode version a tokenizer may use.
_LETTER_RANGES = [
    (0xC0, 0xD6),
    (0xD8, 0xF6),
    (0xF8, 0x2AF),
    (0x391, 0x3A1),
    (0x3A3, 0x3F5),
    (0x400, 0x481),
]
_LETTERS = "".join(
    chr(code) for first, last in _LETTER_RANGES for code in range(first, last + 1)
)
_SINGLE_PRE_TOKEN_PATTERN = f"^ [A-Za-z{_LETTERS}]+$"


def resolve_tokenizer_path(name: str) -> str:
    """Return the path to a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"pass the path of a tokenizer, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Tokenizer wrapper that is serialized with its JSON definition, so executors don't need the file.

    Special tokens are not added, and any truncation or padding configured in the file is disabled.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        definition = json.loads(self._definition)
        self._token_bytes = _token_bytes_if_words_are_independent(definition)
        self._only_merges_letters = not (
            definition["model"].get("ignore_merges")
            or any(t["content"].isalpha() for t in definition["added_tokens"])
        )
        self.vocabulary_size: int = Tokenizer.from_str(
            self._definition
        ).get_vocab_size()
        self._tokenizer: Tokenizer | None = None
        self._forget_words()

    def encode(self, texts: pa.Array) -> Lists:
        """Return the token ids of each text, caching them per word when the tokenizer allows it."""
        if self._token_bytes is None:
            ids = [self._ids(text) for text in texts.to_pylist()]
            return Lists.of_sizes(
                np.fromiter(chain.from_iterable(ids), "<u4"),
                np.fromiter(map(len, ids), np.int64),
            )
        return Lists.joined(
            [
                self._encode_by_words(texts[row_slice])
                for row_slice in iter_text_slices(texts)
            ]
        )

    def _encode_by_words(self, texts: pa.Array) -> Lists:
        if self._words.nbytes > _MAX_KNOWN_WORD_BYTES:
            self._forget_words()
        word_indices, vocabulary = dictionary_encode(_split_into_words(texts))
        vocab_indices = pc.index_in(self._words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        is_simple = pc.match_substring_regex(
            vocabulary.take(misses), _SINGLE_PRE_TOKEN_PATTERN
        ).to_numpy(zero_copy_only=False)
        simple_misses = misses[is_simple]
        other_misses = misses[~is_simple]
        cache_indices[np.concatenate([simple_misses, other_misses])] = len(
            self._words
        ) + np.arange(len(misses))
        self._learn_words(vocabulary.take(simple_misses), vocabulary.take(other_misses))
        token_ids = self._word_ids.take(cache_indices).take(word_indices.values)
        return Lists(token_ids.values, token_ids.bounds[word_indices.bounds])

    def _learn_words(self, simple_words: pa.Array, other_words: pa.Array) -> None:
        self._word_ids = Lists.joined(
            [
                self._word_ids,
                self._merge(simple_words),
                self._split_and_merge(other_words),
            ]
        )
        self._words = pa.concat_arrays([self._words, simple_words, other_words])

    def _merge(self, words: pa.Array) -> Lists:
        """Encode single-pre-token words with the BPE model directly, in under half the full tokenizer's time.

        Words are concatenated into batches. If a token spans two words, this falls back to the full tokenizer.
        """
        if not self._only_merges_letters:
            return self._split_and_merge(words)
        raw, offsets = _to_byte_lists(words)
        byte_text = _to_byte_alphabet(raw)
        model = self._loaded().model
        batch_offsets = [*offsets[:-1:_MERGE_BATCH_WORDS].tolist(), len(raw)]
        tokens = chain.from_iterable(
            model.tokenize(byte_text[start:end])
            for start, end in pairwise(batch_offsets)
        )
        ids = np.fromiter(map(attrgetter("id"), tokens), "<u4")
        token_ends = np.cumulative_sum(self._token_bytes[ids], include_initial=True)
        starts = np.searchsorted(token_ends, offsets)
        return (
            Lists(ids, starts)
            if np.array_equal(token_ends[starts], offsets)
            else self._split_and_merge(words)
        )

    def _split_and_merge(self, words: pa.Array) -> Lists:
        batches = (
            _join_words(words[row_slice])
            for row_slice in iter_text_slices(words, _ENCODE_BATCH_BYTES)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), "<u4")
        token_ends = np.cumulative_sum(self._token_bytes[ids], include_initial=True)
        return Lists(ids, np.searchsorted(token_ends, _to_byte_lists(words).bounds))

    def _forget_words(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._word_ids = Lists(np.zeros(0, "<u4"), np.zeros(1, np.int64))

    def _ids(self, text_or_words: str | list[str]) -> list[int]:
        is_pretokenized = isinstance(text_or_words, list)
        return (
            self._loaded()
            .encode_batch_fast(
                [text_or_words], is_pretokenized, add_special_tokens=False
            )[0]
            .ids
        )

    def _loaded(self) -> Tokenizer:
        if self._tokenizer is None:
            # Disable tokenizer parallelism by default, since Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer


def _token_bytes_if_words_are_independent(definition: dict) -> np.ndarray | None:
    """Return byte lengths by token id for a byte-level BPE that encodes each word independently, otherwise None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    is_plain_bpe = (
        definition["normalizer"] is None
        and {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        <= pre_tokenizer.items()
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            set(" \n.,") & set(token["content"]) or token["lstrip"] or token["rstrip"]
            for token in added
        )
    )
    if not is_plain_bpe:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _to_byte_lists(strings: pa.Array) -> Lists:
    strings = strings.cast(pa.large_string())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return Lists(
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_byte_alphabet(raw: np.ndarray) -> str:
    """Map bytes to the byte-level BPE alphabet: visible Latin-1 is unchanged and other bytes start at U+0100."""
    code_points = np.arange(256, dtype="<u2")
    non_printable = np.r_[:0x21, 0x7F:0xA1, 0xAD]
    code_points[non_printable] = 256 + np.arange(len(non_printable))
    return code_points[raw].tobytes().decode("utf-16-le")


def _find_safe_boundaries(raw: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(raw) + 1`` marking offsets that start a pre-token regardless of context.

    A boundary is safe at a space or newline after a visible ASCII character, at a period or comma after a lowercase
    ASCII letter, and at any of those four after one of the two-byte ``_LETTERS``.
    """
    before, after = raw[:-1], raw[1:]
    is_space = (after == ord(" ")) | (after == ord("\n"))
    is_punct = (after == ord(".")) | (after == ord(","))
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[1:-1] = is_space & (before >= ord("!")) & (before <= ord("~"))
    is_boundary[1:-1] |= is_punct & (before >= ord("a")) & (before <= ord("z"))
    multibyte_ends = np.flatnonzero((is_space | is_punct) & (before >= 0x80)) + 1
    byte_pairs = (
        raw[multibyte_ends - 2].astype(np.uint16) << 8 | raw[multibyte_ends - 1]
    )
    is_boundary[multibyte_ends] = np.isin(
        byte_pairs, np.frombuffer(_LETTERS.encode(), ">u2")
    )
    return is_boundary


def _split_at_offsets(raw: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(raw)
    )


def _split_into_words(texts: pa.Array) -> pa.ListArray:
    raw, bounds = _to_byte_lists(texts)
    is_boundary = _find_safe_boundaries(raw)
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        np.searchsorted(offsets, bounds).astype(np.int32),
        _split_at_offsets(raw, offsets),
    )


def _join_words(words: pa.Array) -> list[str]:
    """Concatenate adjacent words that the tokenizer will split again, to reduce its high per-string overhead."""
    raw, offsets = _to_byte_lists(words)
    return (
        _split_at_offsets(raw, offsets[~_find_safe_boundaries(raw)[offsets]])
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
