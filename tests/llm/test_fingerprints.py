import math
import random
from collections import Counter
from itertools import count

import pytest
import regex
import xxhash
from pyspark.sql.functions import avg, col

from bagwarden.llm.fingerprints import (
    IDF_BAND,
    LAST_SUBSET_TERMS,
    MIN_TERMS,
    SUBSET_DECAY,
    build_lexicon,
    estimate_similarity,
    with_fingerprint,
)
from tests.llm import corpus
from tests.llm.corpus import collect_multiset, create_documents_df, generate_text


def get_term_hashes(text: str | None) -> set[int]:
    terms = {
        regex.sub(r"[^\pL\pM\pN]", "", word.lower()) for word in corpus.tokenize(text)
    } - {""}
    return {
        int.from_bytes(xxhash.xxh3_64_digest(term.encode()), signed=True)
        for term in terms
    }


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    return [
        *enumerate(generate_text(rng, rng.randint(150, 400)) for _ in range(300)),
        *corpus.make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def lexicon(spark, rows):
    return build_lexicon(create_documents_df(spark, rows))


def test_lexicon_and_first_signature_match_brute_force(spark, rows, lexicon):
    doc_frequencies = Counter(
        term for _, text in rows for term in get_term_hashes(text)
    )
    band_terms = {
        t
        for t, n in doc_frequencies.items()
        if n > 1 and IDF_BAND[0] <= math.log(len(rows) / n) <= IDF_BAND[1]
    }
    assert {row.term for row in lexicon.terms.collect()} == band_terms

    result = with_fingerprint(
        corpus.with_colliding_columns(create_documents_df(spark, rows)), lexicon
    )
    assert corpus.preserves_colliding_columns(result)
    assert collect_multiset(result, "doc_id", "text") == Counter(rows)
    for row in result.collect():
        terms = get_term_hashes(row.text)
        signature_terms = sorted(
            terms & band_terms if len(terms & band_terms) >= MIN_TERMS else terms
        )
        term_bytes = b"".join(
            term.to_bytes(8, "little", signed=True) for term in signature_terms
        )
        assert row.fingerprint.split(":")[0] == (
            xxhash.xxh128_hexdigest(term_bytes) if term_bytes else ""
        )
        last_subset_index = next(
            k
            for k in count()
            if max(len(signature_terms), 1) * SUBSET_DECAY**k <= LAST_SUBSET_TERMS
        )
        assert row.fingerprint.count(":") == last_subset_index


def test_joined_and_broadcast_lexicons_produce_same_fingerprints(spark, rows, lexicon):
    docs = corpus.with_colliding_columns(create_documents_df(spark, rows))
    joined_lexicon = build_lexicon(docs, broadcast_bytes=0)
    assert joined_lexicon.shipped is None
    assert collect_multiset(with_fingerprint(docs, joined_lexicon)) == collect_multiset(
        with_fingerprint(docs, lexicon)
    )


def compute_mean_similarity(spark, lexicon, pairs: list[tuple[str, str]]) -> float:
    pairs_df = create_documents_df(spark, [(0, left, right) for left, right in pairs])
    fingerprinted_df = with_fingerprint(
        with_fingerprint(pairs_df, lexicon), lexicon, "source", "other"
    )
    return fingerprinted_df.agg(
        avg(estimate_similarity(col("fingerprint"), col("other")))
    ).first()[0]


def test_similarity_ignores_word_order_case_and_terms_outside_idf_band(
    spark, rows, lexicon
):
    pairs = [
        (text, " ".join(reversed(text.upper().split())) + " ka, unheardofword")
        for _, text in rows[:50]
    ]
    assert compute_mean_similarity(spark, lexicon, pairs) == 1


def test_similarity_decreases_with_more_edits(spark, rows, lexicon):
    rng = random.Random(1)
    texts = [text for _, text in rows[:101]]
    unrelated_pairs = list(zip(texts, texts[1:], strict=False))
    small_edit_similarity = compute_mean_similarity(
        spark,
        lexicon,
        [(text, corpus.apply_random_edits(rng, text, 5)) for text in texts],
    )
    half_overlap_similarity = compute_mean_similarity(
        spark,
        lexicon,
        [(a, a[: len(a) // 2] + b[: len(a) // 2]) for a, b in unrelated_pairs],
    )
    assert small_edit_similarity > 0.9
    assert 0.25 < half_overlap_similarity < 0.45
    assert compute_mean_similarity(spark, lexicon, unrelated_pairs) < 0.06


@pytest.mark.parametrize(("copies", "edits"), [(150, 0), (150, 6), (1200, 0)])
def test_near_duplicates_stay_similar_when_cluster_is_at_least_a_third_of_corpus(
    spark, rows, copies, edits
):
    rng = random.Random(2)
    unrelated_texts = [text for _, text in rows[:300]]
    text = generate_text(rng, 600)
    near_duplicates = [
        corpus.apply_random_edits(rng, text, edits) for _ in range(copies)
    ]
    lexicon = build_lexicon(
        create_documents_df(spark, enumerate(unrelated_texts + near_duplicates))
    )
    assert (
        compute_mean_similarity(
            spark,
            lexicon,
            [(text, f"{text} {generate_text(rng, 40)}") for _ in range(50)],
        )
        > 0.85
    )
    half_overlap_pairs = [
        (text, f"{text[: len(text) // 2]} {generate_text(rng, 300)}") for _ in range(50)
    ]
    assert 0.15 < compute_mean_similarity(spark, lexicon, half_overlap_pairs) < 0.55
    assert (
        compute_mean_similarity(
            spark, lexicon, [(text, other) for other in unrelated_texts]
        )
        < 0.06
    )


@pytest.mark.parametrize("n_terms", [200, 60_000])
def test_similarity_approximates_jaccard_at_any_length(spark, lexicon, n_terms):
    def make_text(pair_id: int, start: int) -> str:
        return " ".join(f"p{pair_id}t{term}" for term in range(start, start + n_terms))

    pairs = [
        (make_text(pair_id, 0), make_text(pair_id, n_terms // 4))
        for pair_id in range(20)
    ]
    assert compute_mean_similarity(spark, lexicon, pairs) == pytest.approx(0.6, abs=0.1)


def test_fingerprints_texts_with_lexicon_from_empty_input(spark):
    lexicon = build_lexicon(create_documents_df(spark, []))
    assert with_fingerprint(create_documents_df(spark, []), lexicon).count() == 0
    fingerprinted_df = with_fingerprint(
        create_documents_df(
            spark, [(1, "a b"), (2, "B, a"), (3, "a c"), (4, None), (5, "")]
        ),
        lexicon,
    )
    assert sorted(collect_multiset(fingerprinted_df, "fingerprint").values()) == [
        1,
        2,
        2,
    ]
