import random
import textwrap
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise

import pytest
import regex

from bagwarden.llm import queries
from bagwarden.llm.license_templates import TEMPLATES, Template
from bagwarden.llm.licenses import with_licenses
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import executed_plan


def words(text: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}]+", text.lower().replace("licenc", "licens"))


def bigrams(text: str) -> set[tuple[str, str]]:
    return set(pairwise(words(text)))


_TEMPLATE_BIGRAMS = [(license, bigrams(text)) for license, text in TEMPLATES]
_TEMPLATE_TERMS = {
    term for _, text in TEMPLATES for term in (*words(text), *bigrams(text))
}


def find_candidate_passages(text: str, min_dice: float) -> set[str]:
    def has_enough_template_terms(segment: str) -> bool:
        terms = bigrams(segment) or set(words(segment))
        return 2 * len(terms & _TEMPLATE_TERMS) >= min_dice * len(terms)

    split_patterns = r"(?=\n[^\p{L}\p{N}\n]*\n)", r"(?<=\n|[.!?][ \t])"
    runs = (
        run
        for pattern in split_patterns
        for is_candidate, run in groupby(
            regex.split(pattern, text), has_enough_template_terms
        )
        if is_candidate
    )
    return {"".join(run).strip(" \t\r\n") for run in runs}


def find_window_matches(text: str, min_dice: float) -> Iterator[tuple]:
    text_bigrams = list(pairwise(words(text)))
    spans = [word.span() for word in regex.finditer(r"[\p{L}\p{N}]+", text)]
    if _TEMPLATE_TERMS.isdisjoint(text_bigrams):
        return
    for name, template in TEMPLATES:
        length = len(words(template))
        template_bigrams = bigrams(template)
        for start in range(len(spans) - length + 1):
            window_bigrams = set(text_bigrams[start : start + length - 1])
            if (
                dice := 2
                * len(window_bigrams & template_bigrams)
                / (len(window_bigrams) + len(template_bigrams))
            ) >= min_dice:
                yield -dice, name, start + 1, length, text[
                    spans[start][0] : spans[start + length - 1][1]
                ], window_bigrams & template_bigrams


def match_brute_force(text: str | None, min_dice: float) -> list[tuple]:
    """Match every passage and window against every template, without pruning."""
    passages = {text or ""}
    for separator in (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"\n|(?<=[.!?])[ \t]"):
        passages |= {
            part for passage in passages for part in regex.split(separator, passage)
        }
    matches = []
    for passage in passages | find_candidate_passages(text or "", min_dice):
        passage_bigrams = bigrams(passage)
        scored = (
            (
                -2 * len(passage_bigrams & t) / (len(passage_bigrams) + len(t)),
                name,
                passage,
                passage_bigrams & t,
            )
            for name, t in _TEMPLATE_BIGRAMS
        )
        neg_dice, name, _, overlap = min(scored)
        matches.append((neg_dice, name, 0, 0, passage, overlap))
    best_matches, accepted_overlaps = {}, []
    for neg_dice, name, _, _, passage, overlap in sorted(
        [*matches, *find_window_matches(text or "", min_dice)]
    ):
        if -neg_dice >= min_dice and not any(
            overlap <= accepted for accepted in accepted_overlaps
        ):
            best_matches.setdefault(name, (name, -neg_dice, passage))
            accepted_overlaps.append(overlap)
    return list(best_matches.values())


def collect_license_names(spark, texts: list[str], **options) -> list[list[str]]:
    scanned_df = with_licenses(
        create_documents_df(spark, enumerate(texts)), **options
    ).orderBy("doc_id")
    return [[match.license for match in row.licenses] for row in scanned_df.collect()]


@pytest.mark.parametrize("min_dice", [0.8, 0.55])
def test_pruned_search_matches_brute_force(spark, min_dice):
    rng, texts = random.Random(0), []
    for _, template in [*TEMPLATES, *TEMPLATES[:16] * 3]:
        notice = corpus.apply_random_edits(
            rng, template, rng.randint(0, 2 + len(template) // 60)
        )
        separator = rng.choice(["\n", "\n\n", ". ", " "])
        texts.append(
            separator.join(
                [generate_text(rng, rng.randint(0, 12)), notice, generate_text(rng, 3)]
            )
        )
    rows = [*enumerate(texts), *corpus.make_edge_case_rows()]
    scanned_df = with_licenses(
        corpus.with_colliding_columns(create_documents_df(spark, rows)),
        min_dice=min_dice,
    )
    result_rows = scanned_df.collect()
    assert Counter((row.doc_id, row.text) for row in result_rows) == Counter(rows)
    assert [row.licenses for row in result_rows] == [
        match_brute_force(row.text, min_dice) for row in result_rows
    ]
    assert len(texts) / 3 < sum(bool(row.licenses) for row in result_rows) < len(texts)
    assert corpus.preserves_colliding_columns(scanned_df)


def test_detects_common_notice_formats(spark):
    # Synthetic documents containing real license notices.
    mit_text = next(text for license, text in TEMPLATES if license == "MIT")
    header = (
        "/*\n * Copyright 2020 Nobody\n *\n * "
        + mit_text.replace("\n", "\r\n * ")
        + "\n */\n"
    )
    body = generate_text(random.Random(1), 30_000)
    expected_by_text = {
        header + body: ["MIT"],
        f"{body}\nRELEASED under the MIT licence!": ["MIT"],
        f"(c) 2020 Nobody. All rights reserved. {body}": [
            "LicenseRef-All-Rights-Reserved"
        ],
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.": [
            "CC-BY-4.0",
            "CC-BY-NC-4.0",
        ],
        "# SPDX-License-Identifier: GPL-2.0\nimport this": ["GPL-2.0"],
        "She studied at MIT and lost her driving license. Not all rights are equal.": [],
    }
    assert collect_license_names(spark, list(expected_by_text)) == list(
        expected_by_text.values()
    )


def test_detects_notice_regardless_of_line_wrapping(spark):
    # Synthetic prose containing real license notices.
    rng = random.Random(2)
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Distributed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": (
            "CC-BY-SA-4.0"
        ),
    }
    expected_by_text = {
        textwrap.fill(
            f"{generate_text(rng, 60)}. {notice} {generate_text(rng, 60)}",
            width,
            subsequent_indent="# ",
        ): [license]
        for notice, license in notices.items()
        for width in range(30, 90, 3)
    }
    assert collect_license_names(spark, list(expected_by_text)) == list(
        expected_by_text.values()
    )


def test_detects_notice_within_longer_sentence(spark):
    # The license notices are real; the surrounding sentences and copyright holders are synthetic.
    notices = [
        ("This project is {}.", "licensed under the MIT License", "MIT"),
        (
            "Copyright 2020 Acme, {}.",
            "all rights reserved",
            "LicenseRef-All-Rights-Reserved",
        ),
        (
            "(İzmir 𝒳𝒳 maps) are {} 😀 as they come",
            "Released under\n# the ISC licence",
            "ISC",
        ),
    ]
    texts = [sentence.format(notice) for sentence, notice, _ in notices]
    result_rows = (
        with_licenses(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in result_rows] == [
        [(license, 1.0, notice)] for _, notice, license in notices
    ]


def test_embedded_template_matches_only_its_own_license(spark):
    # Synthetic sentences containing real license notices.
    texts = [
        f"As we said before, the atlas is {text.rstrip('.')} for all to see and keep"
        for _, text in TEMPLATES
    ]
    assert collect_license_names(spark, texts) == [
        [license] for license, _ in TEMPLATES
    ]


def test_window_does_not_extend_past_end_of_text(spark):
    assert collect_license_names(
        spark, ["(As we said before, this work is licensed under the)"]
    ) == [[]]


def test_first_line_of_wrapped_notice_is_not_matched_separately(spark):
    wrapped_notice = "Licensed under the GNU General Public License,\nversion 3."
    both_versions = (
        f"{wrapped_notice}\n\nOlder parts:\n\n{wrapped_notice.replace('3', '2')}"
    )
    assert collect_license_names(spark, [wrapped_notice, both_versions]) == [
        ["GPL-3.0"],
        ["GPL-2.0", "GPL-3.0"],
    ]


def test_detects_multi_paragraph_license_in_long_text(spark):
    # The license texts are real; the surrounding document and copyright holder are synthetic.
    body = generate_text(random.Random(3), 3000)
    expected_by_text = {}
    for license in ("BSD-2-Clause", "BSD-3-Clause"):
        full_text = max(
            (" ".join(text.split()) for name, text in TEMPLATES if name == license),
            key=len,
        )
        text_with_holder = full_text.replace(
            "THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "N. O. BODY, LTD."
        )
        paragraphs = regex.split(r" (?=\d\. |THIS SOFTWARE IS)", text_with_holder)
        expected_by_text["\n\n".join([body, *map(textwrap.fill, paragraphs), body])] = [
            license
        ]
    assert collect_license_names(spark, list(expected_by_text)) == list(
        expected_by_text.values()
    )


def test_threshold_is_inclusive_and_ties_break_by_license_name(spark):
    templates = [
        Template("Z", "a b c d e f"),
        Template("Y", "a b c d e g"),
        Template("X", "word"),
    ]
    texts = ["a b c d e h", "a b c d h i", "a b c d e f", "word"]
    assert collect_license_names(spark, texts, templates=templates) == [
        ["Y"],
        [],
        ["Z"],
        [],
    ]
    assert collect_license_names(spark, texts, templates=[]) == [[]] * 4


def test_empty_input_returns_no_rows(spark):
    assert collect_license_names(spark, []) == []


def test_query_detects_notices_without_python_udfs_or_shuffle(spark, sample_dir):
    result_df = queries.license_scan(spark, sample_dir)
    assert not regex.search("Python|Arrow|Pandas|Exchange", executed_plan(result_df))
    documents = queries.read_corpus_table(spark, sample_dir, "documents").collect()
    expected_ids = {
        row.doc_id
        for row in documents
        if regex.search("icensed under|Released under|rights reserved", row.text)
    }
    assert {row.doc_id for row in result_df.collect() if row.license} == expected_ids
