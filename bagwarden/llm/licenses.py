"""License detection using the Dice coefficient over word bigrams, as a single native Spark expression per row.

A notice is a small part of its document, so each sentence, line and paragraph is compared as well as the full text.
Contiguous *spans* of segments that resemble the templates are also compared, which reassembles line-wrapped notices
and multi-paragraph licenses. Notices embedded in a longer sentence are found with a *sliding window* that has the
same word count as the template.

Three exact filters prune the candidates. A passage can reach the threshold only if it is close to the template in
size; it contains one of the template's *anchor words*, which cover so many of its bigrams that every match needs one;
and its document shares enough bigrams with the template. As a result, few documents are ever split into passages.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_remove,
    array_union,
    btrim,
    concat,
    concat_ws,
    exists,
    flatten,
    from_json,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from bagwarden.llm.frames import sanitize_text
from bagwarden.llm.license_templates import TEMPLATES, Template

MIN_DICE = 0.8

_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
# A raw word plus trailing separators. A dotted capital I ends a word because its lowercase ends in a combining mark.
_RAW_WORD_PATTERN = r"(?:[\p{L}\p{N}]*?\u0130|[\p{L}\p{N}]+)[^\p{L}\p{N}]*"
_LINE_BREAK_PATTERN = r"\n"
_SENTENCE_BREAK_PATTERN = r"\n|(?<=[.!?])[ \t]"
# A line with no words (blank, or just a comment marker) ends a paragraph.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
# Zero-width versions of the same breaks, so concatenating adjacent segments restores the original text.
_SPLIT_PATTERNS = (f"(?={_PARAGRAPH_BREAK_PATTERN})", r"(?<=\n|[.!?][ \t])")
# A Unicode noncharacter, used as a placeholder for the segments between two spans.
_GAP_MARKER = "\uffff"
_MATCHES_TYPE = "array<struct<rank double, license string, start int, words int, passage string, common array<string>>>"
_PREPARED_TYPE = "array<struct<license string, bigrams array<string>, words int, fewest long, most long>>"


class _PreparedTemplate(NamedTuple):
    """A template's bigrams, word count (``words``) and bounds on a match's bigram count (``fewest``, ``most``)."""

    license: str
    bigrams: list[str]
    words: int
    fewest: int
    most: int


def with_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_dice: float = MIN_DICE,
    name: str = "licenses",
) -> DataFrame:
    """Add or replace column ``name`` with the ``license``, ``dice`` and ``passage`` of each detected license.

    Text is normalized to lowercase alphanumeric words, with "licence" spelled "license". A passage matches only its
    most similar template, provided their bigram sets have a Dice coefficient of at least ``min_dice``. Sliding windows
    are matched the same way against templates of equal length. Each license is listed once with its best passage or
    window, by descending score. Ties are broken by license, then passage; windows sort after passages, in text order.
    A match is dropped if its matching bigrams are a subset of an earlier match's, so that a partial notice is not
    reported as another version of the same license.

    Null or empty text yields an empty array. Rows are scanned independently, without a shuffle, and other columns are
    preserved. The templates are embedded in the query plan, so they should number hundreds rather than millions.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("the least Dice coefficient must be above 0 and up to 1")
    threshold = Fraction(min_dice).limit_denominator(1_000_000)
    # If two sets meet the threshold, the smaller set and their intersection are at least this fraction of the larger.
    min_ratio = threshold / (2 - threshold)
    prepared = [
        _PreparedTemplate(
            license,
            bigrams,
            n_words,
            math.ceil(len(bigrams) * min_ratio),
            math.floor(len(bigrams) / min_ratio),
        )
        for license, bigrams, n_words in _compute_template_bigrams(
            documents.sparkSession, templates
        )
    ]
    anchors = _select_anchor_words(prepared)
    vocabulary = sorted(
        {
            term
            for template in prepared
            for bigram in template.bigrams
            for term in (bigram, *bigram.split())
        }
    )
    templates_col = from_json(
        lit(json.dumps([template._asdict() for template in prepared])), _PREPARED_TYPE
    )

    def is_anchor(word: Column) -> Column:
        return word.isin(anchors)

    def has_anchor(text: Column) -> Column:
        return exists(_words(text), is_anchor)

    def filter_to_vocabulary(terms: Column) -> Column:
        return F.filter(terms, lambda term: term.isin(vocabulary))

    def is_candidate_document(words: Column) -> Column:
        def has_min_overlap(bigrams: Column) -> Column:
            candidate_templates = F.filter(
                templates_col, lambda t: t.fewest <= size(bigrams)
            )
            return exists(
                candidate_templates,
                lambda t: size(array_intersect(bigrams, t.bigrams)) >= t.fewest,
            )

        return exists(words, is_anchor) & _let(
            array_distinct(filter_to_vocabulary(_adjacent_word_pairs(words))),
            has_min_overlap,
        )

    def has_enough_known_terms(terms: Column) -> Column:
        # A segment with a smaller fraction of known bigrams would lower the Dice score of any match that included it.
        return 2 * size(filter_to_vocabulary(terms)) >= min_dice * size(terms)

    def find_spans(text: Column) -> Column:
        return F.filter(
            _find_contiguous_passages(
                text,
                lambda segment: _let(_bigrams_or_word(segment), has_enough_known_terms),
            ),
            has_anchor,
        )

    def find_best_match(passage: Column, bigrams: Column) -> Column:
        candidate_templates = F.filter(
            templates_col, lambda t: size(bigrams).between(t.fewest, t.most)
        )
        return array_min(
            transform(
                candidate_templates,
                lambda t: _match_template(t, bigrams, lit(0), passage),
            )
        )

    def find_window_matches(words: Column) -> Column:
        def match_all_templates(text_index: Column) -> Column:
            def is_candidate_template(t: Column) -> Column:
                return (t.words <= size(words)) & (
                    size(array_intersect(text_index.worded, t.bigrams)) >= t.fewest
                )

            def match_template_windows(t: Column) -> Column:
                def get_window_starts(anchor_pos: Column) -> Column:
                    last_start = size(words) - t.words + 1
                    return sequence(
                        greatest(anchor_pos - t.words + 1, lit(1)),
                        least(anchor_pos, last_start),
                    )

                def match_at(start: Column) -> Column:
                    bigrams = array_distinct(
                        F.slice(text_index.pairs, start, t.words - 1)
                    )
                    return _let(
                        bigrams,
                        lambda window_bigrams: _match_template(
                            t, window_bigrams, start, lit("")
                        ),
                    )

                starts = array_distinct(
                    flatten(transform(text_index.anchored, get_window_starts))
                )
                return F.filter(transform(starts, match_at), meets_threshold)

            return flatten(
                transform(
                    F.filter(templates_col, is_candidate_template),
                    match_template_windows,
                )
            )

        def build_text_index(bigrams: Column) -> Column:
            anchor_positions = array_compact(
                transform(words, lambda word, index: when(is_anchor(word), index + 1))
            )
            return _struct(
                pairs=bigrams,
                worded=array_distinct(filter_to_vocabulary(bigrams)),
                anchored=anchor_positions,
            )

        return _let(
            _let(_adjacent_word_pairs(words), build_text_index), match_all_templates
        )

    def meets_threshold(match: Column) -> Column:
        return -match.rank >= min_dice

    def extract_passages(text: Column) -> Column:
        passages = array(text)
        for separator in (
            _PARAGRAPH_BREAK_PATTERN,
            _LINE_BREAK_PATTERN,
            _SENTENCE_BREAK_PATTERN,
        ):
            passages = _expand_passages(passages, separator, has_anchor)
        return array_union(passages, find_spans(text))

    def detect_licenses(text: Column) -> Column:
        def format_match(match: Column) -> Column:
            passage = when(
                match.start > 0, _extract_raw_passage(text, match.start, match.words)
            ).otherwise(match.passage)
            return _struct(license=match.license, dice=-match.rank, passage=passage)

        passage_matches = transform(
            extract_passages(text),
            lambda passage: _let(
                _bigrams(passage), lambda bigrams: find_best_match(passage, bigrams)
            ),
        )
        window_matches = _let(array_remove(_words(text), ""), find_window_matches)
        matches = sort_array(
            concat(F.filter(passage_matches, meets_threshold), window_matches)
        )
        deduplicated = _deduplicate_matches(
            matches,
            lambda match, earlier: size(array_except(match.common, earlier.common))
            == 0,
        )
        return transform(
            _deduplicate_matches(
                deduplicated, lambda match, earlier: match.license == earlier.license
            ),
            format_match,
        )

    candidate_texts = F.filter(
        array(sanitize_text()), lambda text: _let(_words(text), is_candidate_document)
    )
    return documents.withColumn(
        name, flatten(transform(candidate_texts, detect_licenses))
    )


def _match_template(
    template: Column, bigrams: Column, start: Column, passage: Column
) -> Column:
    """Score a template against a whole ``passage`` (``start`` is 0) or the window beginning at word ``start``."""

    def build_match(common_bigrams: Column) -> Column:
        dice = 2 * size(common_bigrams) / (size(bigrams) + size(template.bigrams))
        n_words = when(start > 0, template.words).otherwise(0)
        return _struct(
            rank=-dice,
            license=template.license,
            start=start,
            words=n_words,
            passage=passage,
            common=common_bigrams,
        )

    return _let(array_intersect(bigrams, template.bigrams), build_match)


def _deduplicate_matches(
    matches: Column, is_duplicate: Callable[[Column, Column], Column]
) -> Column:
    """Drop each match that duplicates an earlier retained match, preserving order."""

    def add_if_new(acc: Column, match: Column) -> Column:
        return when(
            exists(acc, lambda earlier: is_duplicate(match, earlier)), acc
        ).otherwise(array_append(acc, match))

    return aggregate(matches, array().cast(_MATCHES_TYPE), add_if_new)


def _extract_raw_passage(text: Column, start: Column, n_words: Column) -> Column:
    """Extract ``n_words`` words beginning at word ``start`` (1-based), keeping the original separators."""
    raw_words = F.slice(
        regexp_extract_all(text, lit(_RAW_WORD_PATTERN), 0), start, n_words
    )
    return regexp_extract(array_join(raw_words, ""), r"(?s)^.*[\p{L}\p{N}]", 0)


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def _words(text: Column) -> Column:
    """Split text into normalized words. The first and last elements may be empty strings."""
    return split(replace(lower(text), lit("licenc"), lit("licens")), _NON_WORD_PATTERN)


def _adjacent_word_pairs(words: Column) -> Column:
    """Return the word bigrams in order, including duplicates."""

    def build_bigrams(tokens: Column) -> Column:
        n_bigrams = greatest(size(tokens) - 1, lit(0))
        return zip_with(
            F.slice(tokens, 1, n_bigrams),
            F.slice(tokens, 2, n_bigrams),
            lambda a, b: concat_ws(" ", a, b),
        )

    return _let(array_remove(words, ""), build_bigrams)


def _bigrams(text: Column) -> Column:
    return array_distinct(_adjacent_word_pairs(_words(text)))


def _bigrams_or_word(text: Column) -> Column:
    """Return the text's bigrams, falling back to the word itself for single-word text."""
    words = array_remove(_words(text), "")
    return _let(
        _bigrams(text),
        lambda bigrams: when(size(bigrams) > 0, bigrams).otherwise(words),
    )


def _find_contiguous_passages(
    text: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Return the maximal spans of paragraphs that all satisfy ``predicate``, and likewise of lines and sentences."""

    def merge_segments(segments: Column) -> Column:
        masked_text = array_join(
            transform(
                segments,
                lambda segment: when(predicate(segment), segment).otherwise(
                    _GAP_MARKER
                ),
            ),
            "",
        )
        return transform(
            split(masked_text, f"{_GAP_MARKER}+"),
            lambda span: btrim(span, lit(" \t\r\n")),
        )

    return flatten(
        transform(
            array(*(split(text, pattern) for pattern in _SPLIT_PATTERNS)),
            merge_segments,
        )
    )


def _expand_passages(
    passages: Column, separator: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return ``passages`` plus their ``separator``-delimited parts that satisfy ``predicate``, deduplicated."""

    def expand_passage(passage: Column) -> Column:
        parts = F.filter(
            split(passage, separator), lambda part: (part != passage) & predicate(part)
        )
        return array_append(parts, passage)

    return array_distinct(flatten(transform(passages, expand_passage)))


def _compute_template_bigrams(
    spark: SparkSession, templates: Sequence[Template]
) -> list[tuple[str, list[str], int]]:
    """Return each template's license, bigrams and word count, using the same normalization as for documents.

    Templates with fewer than two words can never match and are skipped.
    """
    texts = from_json(lit(json.dumps([text for _, text in templates])), "array<string>")
    bigram_lists = (
        spark.range(1)
        .select(transform(texts, lambda text: _adjacent_word_pairs(_words(text))))
        .first()[0]
    )
    templates_with_bigrams = zip(templates, bigram_lists, strict=True)
    return [
        (license, list(dict.fromkeys(bigrams)), len(bigrams) + 1)
        for (license, _), bigrams in templates_with_bigrams
        if bigrams
    ]


def _select_anchor_words(templates: Sequence[_PreparedTemplate]) -> list[str]:
    """Select anchor words such that any passage matching a template must contain at least one.

    Selection is greedy and favors long words, which tend to be rare, and words that occur in many bigrams.
    """
    anchors: set[str] = set()
    for _, bigrams, _, min_overlap, _ in sorted(
        templates, key=lambda template: template.fewest
    ):
        while (
            len(
                uncovered := [
                    bigram
                    for bigram in map(str.split, bigrams)
                    if anchors.isdisjoint(bigram)
                ]
            )
            >= min_overlap
        ):
            word_counts = Counter(word for bigram in uncovered for word in bigram)
            anchors.add(
                max(
                    (count * len(word) ** 2, word)
                    for word, count in word_counts.items()
                )[1]
            )
    return sorted(anchors)
