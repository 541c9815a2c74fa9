"""I-Match fingerprints over randomised lexicons (Chowdhury et al., 2002; Kolcz, Chowdhury and Alspector, 2004).

A text is reduced to its distinct terms that are neither very common nor very rare. Those are sorted and hashed,
once for the whole lexicon and once for each of its random subsets. An edit changes only the signatures of the
subsets that contain an edited term. The subsets shrink by a constant factor until they are unlikely to contain any
term of the text, so there are informative subsets for every text length and amount of change.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    sha2,
    size,
    split,
    when,
    zip_with,
)

from bagwarden.llm.arrays import (
    Lists,
    hash_strings,
    mix64,
    map_text_slices,
    split_words,
    iter_text_slices,
)
from bagwarden.llm.frames import (
    set_default_arrow_batch_size,
    sanitize_text,
    unique_column_name,
)
from bagwarden.operators.skew import BROADCAST_LIMIT_BYTES, lookup_join
from bagwarden.session import releasing_shuffles, write_work_table
from bagwarden.tasks import Batches

# IDF bounds (natural log): keep terms that occur in at most 1 in 7 documents and at least 1 in 8,103.
IDF_BAND = (2.0, 9.0)
SUBSET_DECAY = 0.89
# Expected number of a text's terms in its last subset. All smaller subsets would add under 0.01 to a similarity.
LAST_SUBSET_TERMS = 0.01
MIN_TERMS = 5

_SEPARATOR = ":"


@dataclass(frozen=True)
class Lexicon:
    """A table of term hashes (column ``term``), plus a sorted broadcast copy if it is small enough."""

    terms: DataFrame
    shipped: Broadcast | None


def build_lexicon(
    documents: DataFrame,
    idf_band: tuple[float, float] = IDF_BAND,
    broadcast_bytes: int = BROADCAST_LIMIT_BYTES,
) -> Lexicon:
    """Build a lexicon of the terms that occur in at least two documents and have an IDF in ``idf_band`` (inclusive).

    IDF is ``ln(rows / rows with the term)``. A term is a lowercased word, stripped of everything but letters, marks
    and digits. All rows count, including duplicates and null texts. The band limits the lexicon to
    ``exp(upper bound)`` times the distinct terms of an average document, regardless of corpus size. A lexicon larger
    than ``broadcast_bytes`` is joined instead of broadcast.

    A large group of exact or near duplicates makes all its terms common, which would leave none to fingerprint it
    with. The lexicon therefore also includes terms that are too common only because of such groups, regardless of
    their document frequency.
    """

    def count_terms(batches: Batches) -> Batches:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                term_counts = np.unique(
                    _distinct_terms(batch["text"][rows]).values, return_counts=True
                )
                yield pa.record_batch(list(term_counts), ["term", "n_rows"])

    spark = documents.sparkSession
    n_rows = documents.count()
    set_default_arrow_batch_size(spark)
    max_doc_freq, min_doc_freq = (n_rows / math.exp(idf) for idf in idf_band)
    counts = documents.select(sanitize_text().alias("text")).mapInArrow(
        count_terms, "term long, n_rows long"
    )
    doc_freqs = counts.groupBy("term").agg(F.sum("n_rows").alias("n_rows"))
    with releasing_shuffles(spark):
        candidates = write_work_table(
            doc_freqs.where(col("n_rows") >= max(min_doc_freq, 2))
        )
    inflated_terms = _find_terms_common_only_in_duplicates(
        documents, candidates.where(col("n_rows") > max_doc_freq), idf_band[0]
    )
    terms = (
        candidates.where(col("n_rows") <= max_doc_freq)
        .select("term")
        .union(inflated_terms)
    )
    if terms.count() * 8 > broadcast_bytes:
        return Lexicon(terms, None)
    return Lexicon(terms, _broadcast_terms(terms))


def with_fingerprint(
    df: DataFrame,
    lexicon: Lexicon,
    text_column: str = "text",
    name: str = "fingerprint",
    seed: int = 0,
) -> DataFrame:
    """Add or replace the column ``name`` with the colon-separated signatures of the full text in ``text_column``.

    The first signature has 128 bits and covers the whole lexicon, so it can serve as a deduplication key. A subset
    with none of the text's terms has an empty signature. The signature count grows logarithmically with the term
    count: 81 for a hundred terms, 160 for a million. A text with fewer than ``MIN_TERMS`` terms in the lexicon is
    fingerprinted from all its terms, to avoid false matches between unrelated short texts. Identical texts have the
    same fingerprint; null texts, empty texts and texts without terms all share one. Every input row is returned
    once, with its other columns.
    """
    if lexicon.shipped is None:
        return _with_joined_fingerprint(df, lexicon.terms, text_column, name, seed)
    lexicon_broadcast = lexicon.shipped

    def fingerprint_slice(texts: pa.Array) -> pa.Array:
        terms = _distinct_terms(texts)
        in_lexicon = _isin_sorted(terms.values, lexicon_broadcast.value)
        return _compute_signatures(
            terms.where(in_lexicon | (terms.total(in_lexicon) < MIN_TERMS)[terms.rows]),
            seed,
        )

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return map_text_slices(fingerprint_slice, texts)

    return df.withColumn(
        name, arrow_udf(compute_fingerprints, "string")(sanitize_text(text_column))
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two term sets from their fingerprints. Equal fingerprints give 1.

    Each matching non-empty signature multiplies the expected fraction of differing terms by ``SUBSET_DECAY``.
    """
    matches = zip_with(
        split(left, _SEPARATOR),
        split(right, _SEPARATOR),
        lambda a, b: (a == b) & (a != ""),
    )
    return when(left == right, 1.0).otherwise(
        1 - F.pow(SUBSET_DECAY, array_size(F.filter(matches, lambda x: x)))
    )


def _find_terms_common_only_in_duplicates(
    documents: DataFrame, common_terms: DataFrame, min_idf: float
) -> DataFrame:
    """Return the ``common_terms`` that reach ``min_idf`` after excluding rows that consist mostly of common terms.

    The excluded rows cover every duplicate group large enough to make its own terms common. There are at most
    ``exp(min_idf)`` times as many common terms as an average document has, so they are safe to broadcast.
    """
    common_broadcast = _broadcast_terms(common_terms)

    def count_in_retained_rows(batches: Batches) -> Batches:
        hashes = common_broadcast.value
        counts = np.zeros(len(hashes), np.int64)
        n_retained = 0
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                terms = _distinct_terms(batch["text"][rows])
                matched = terms.where(_isin_sorted(terms.values, hashes))
                is_retained = 2 * matched.sizes <= terms.sizes
                counts += np.bincount(
                    np.searchsorted(hashes, matched.values[is_retained[matched.rows]]),
                    minlength=len(hashes),
                )
                n_retained += int(is_retained.sum())
        yield pa.record_batch(
            [hashes, counts, np.full_like(counts, n_retained)],
            ["term", "n_rows", "n_others"],
        )

    texts = documents.select(sanitize_text().alias("text"))
    counts = texts.mapInArrow(
        count_in_retained_rows, "term long, n_rows long, n_others long"
    )
    doc_freqs = counts.groupBy("term").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_others").alias("n_others")
    )
    return write_work_table(
        doc_freqs.where(col("n_rows") <= col("n_others") / math.exp(min_idf)).select(
            "term"
        )
    )


def _broadcast_terms(terms: DataFrame) -> Broadcast:
    return terms.sparkSession.sparkContext.broadcast(
        np.sort(terms.select("term").toArrow()["term"].to_numpy())
    )


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``values`` that occur in ``sorted_keys``."""
    nearest = (
        sorted_keys.take(np.searchsorted(sorted_keys, values), mode="clip")
        if len(sorted_keys)
        else ~values
    )
    return nearest == values


def _with_joined_fingerprint(
    df: DataFrame, lexicon_df: DataFrame, text_column: str, name: str, seed: int
) -> DataFrame:
    def extract_terms(texts: pa.Array) -> pa.Array:
        return map_text_slices(
            lambda text_slice: _distinct_terms(text_slice).to_arrow(), texts
        )

    def compute_fingerprints(terms: pa.Array) -> pa.Array:
        return _compute_signatures(Lists.from_arrow(terms).distinct(), seed)

    digest = sha2(sanitize_text(text_column), 256)
    join_key = unique_column_name(df, f"text_of_{name}")
    terms = arrow_udf(extract_terms, "array<long>")(sanitize_text(text_column))
    texts = write_work_table(
        df.select(digest.alias(join_key), terms.alias("terms")).dropDuplicates(
            [join_key]
        )
    )
    matched = lookup_join(
        texts.select(join_key, explode("terms").alias("term")),
        lexicon_df,
        ["term"],
        "left_semi",
    )
    eligible = (
        matched.groupBy(join_key)
        .agg(collect_list("term").alias("known"))
        .where(size("known") >= MIN_TERMS)
    )
    fingerprint = arrow_udf(compute_fingerprints, "string")(coalesce("known", "terms"))
    fingerprints_df = texts.join(eligible, join_key, "left").select(
        join_key, fingerprint.alias(name)
    )
    return lookup_join(
        df.withColumn(join_key, digest).drop(name), fingerprints_df, [join_key]
    ).drop(join_key)


def _distinct_terms(texts: pa.Array) -> Lists:
    words, vocabulary = split_words(texts)
    terms = pc.utf8_lower(vocabulary)
    needs_cleanup = pc.invert(pc.ascii_is_alnum(terms))
    stripped = pc.replace_substring_regex(
        terms.filter(needs_cleanup), r"[^\pL\pM\pN]+", ""
    )
    terms = pc.replace_with_mask(terms, needs_cleanup, stripped)
    words = words.where(pc.binary_length(terms).to_numpy()[words.values] > 0)
    return Lists(
        hash_strings(terms).view(np.int64)[words.values], words.bounds
    ).distinct()


def _compute_signatures(terms: Lists, seed: int) -> pa.Array:
    """Hash each row's sorted terms per subset. A term is in subset ``k`` with probability ``SUBSET_DECAY ** k``."""
    last_subset = np.log(LAST_SUBSET_TERMS / np.maximum(terms.sizes, 1)) / math.log(
        SUBSET_DECAY
    )
    n_subsets = np.ceil(last_subset).astype(np.int64) + 1
    multipliers = (
        mix64(
            mix64(np.array([seed]))
            + np.arange(n_subsets.max(initial=1), dtype=np.uint64)
        )
        | 1
    )
    signatures = []
    for k, multiplier in enumerate(multipliers):
        subset = terms.where(
            terms.values.view(np.uint64) * multiplier
            <= int(SUBSET_DECAY**k * 2**64) - 1
        )
        buffer = subset.values.astype("<i8").tobytes()
        hash_fn = xxhash.xxh32_hexdigest if k else xxhash.xxh128_hexdigest
        signatures.append(
            [
                hash_fn(buffer[a:b]) if a < b else ""
                for a, b in pairwise((8 * subset.bounds).tolist())
            ]
        )
    by_row = zip(zip(*signatures, strict=True), n_subsets.tolist(), strict=True)
    return pa.array(
        (_SEPARATOR.join(row_signatures[:count]) for row_signatures, count in by_row),
        pa.string(),
    )
