"""Text statistics that distinguish prose from low-quality text in any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StructField, StructType

from bagwarden.llm.arrays import (
    Lists,
    distinct_ngrams,
    mix64,
    map_text_slices,
    split_words,
    dictionary_encode,
)

STATISTICS = (
    "words",
    "mean_word_length",
    "words_per_line",
    "plain_word_share",
    "short_word_share",
    "upper_word_share",
    "title_word_share",
    "sentence_end_share",
    "symbol_share",
    "digit_share",
    "repeated_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

# Punctuation that normally surrounds words in prose. All other ASCII punctuation characters count as symbols.
_PUNCTUATION = ".,;:!?'\"()-“”‘’«»„¿¡…"
_SYMBOLS = "".join(char for char in string.punctuation if char not in _PUNCTUATION)


def text_statistics(text: Column) -> Column:
    """Compute a struct of ``STATISTICS`` over the full text, which must be non-null. All are 0 if it has no words."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        return map_text_slices(_compute_statistics, texts)

    return arrow_udf(
        compute_batch,
        StructType([StructField(name, DoubleType()) for name in STATISTICS]),
    )(text)


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words, vocabulary = split_words(texts)
    trimmed_vocabulary = pc.utf8_trim(vocabulary, _PUNCTUATION)
    lines, distinct_lines = dictionary_encode(pc.split_pattern(texts, "\n"))
    lines = lines.where(
        pc.binary_length(pc.ascii_trim_whitespace(distinct_lines)).to_numpy()[
            lines.values
        ]
        > 0
    )
    trigrams = distinct_ngrams(Lists(mix64(words.values), words.bounds), 3)
    n_words = words.sizes
    n_trigrams = np.maximum(n_words - 2, np.minimum(n_words, 1))
    is_consecutive_repeat = (np.diff(words.values, prepend=-1) == 0) & (
        np.diff(words.rows, prepend=-1) == 0
    )

    def sum_per_text(vocabulary_values: pa.Array | np.ndarray) -> np.ndarray:
        return words.total(np.asarray(vocabulary_values)[words.values])

    n_characters = sum_per_text(pc.utf8_length(vocabulary))
    ratios = {
        "words": (n_words, 1),
        "mean_word_length": (n_characters, n_words),
        "words_per_line": (n_words, lines.sizes),
        "plain_word_share": (
            sum_per_text(pc.utf8_is_alpha(trimmed_vocabulary)),
            n_words,
        ),
        "short_word_share": (
            sum_per_text(pc.less_equal(pc.utf8_length(vocabulary), 3)),
            n_words,
        ),
        "upper_word_share": (
            sum_per_text(pc.utf8_is_upper(trimmed_vocabulary)),
            n_words,
        ),
        "title_word_share": (
            sum_per_text(pc.utf8_is_title(trimmed_vocabulary)),
            n_words,
        ),
        "sentence_end_share": (
            sum_per_text(pc.not_equal(pc.utf8_rtrim(vocabulary, ".!?"), vocabulary)),
            n_words,
        ),
        "symbol_share": (
            sum_per_text(_count_characters(vocabulary, _SYMBOLS)),
            n_characters,
        ),
        "digit_share": (
            sum_per_text(_count_characters(vocabulary, string.digits)),
            n_characters,
        ),
        "repeated_word_share": (n_words - words.distinct().sizes, n_words),
        "stutter_share": (words.total(is_consecutive_repeat), n_words),
        "repeated_trigram_share": (n_trigrams - trigrams.sizes, n_trigrams),
        "repeated_line_share": (lines.sizes - lines.distinct().sizes, lines.sizes),
    }
    values = [
        numerator / np.maximum(denominator, 1)
        for numerator, denominator in map(ratios.__getitem__, STATISTICS)
    ]
    return pa.StructArray.from_arrays(values, STATISTICS)


def _count_characters(strings: pa.Array, ascii_characters: str) -> np.ndarray:
    raw_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    byte_lists = Lists.of_sizes(
        np.frombuffer(b"".join(raw_bytes), np.uint8),
        pc.binary_length(strings).to_numpy(),
    )
    return byte_lists.total(
        np.isin(np.arange(256), list(ascii_characters.encode()))[byte_lists.values]
    )
