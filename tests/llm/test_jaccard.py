import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string

from bagwarden.llm import linking, queries
from bagwarden.llm.definitions import JACCARD_CLUSTERS_SQL
from bagwarden.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from bagwarden.llm.segments import Segmentation
from tests.llm import corpus
from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def cluster_brute_force(rows: list[tuple], width: int, similarity: float) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words = corpus.tokenize(text and text.translate(_ASCII_LOWERCASE_TABLE))
        shingle_sets.append(
            {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
            - {()}
        )
    threshold = Fraction(str(similarity))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if (n := len(a & b)) and n >= threshold * (len(a) + len(b) - n)
    ]
    ids = [doc_id for doc_id, _ in rows]
    return Counter(
        (i, len(s), *node_stats)
        for i, s, node_stats in zip(
            ids, shingle_sets, corpus.find_connected_components(ids, edges), strict=True
        )
    )


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate texts of varying length, with variants above and below each threshold and transitive edit chains."""
    rng, texts = random.Random(seed), []
    shared_passage = generate_text(rng, 60)
    for n_words in [*range(1, 30, 2), *range(30, 400, 9)]:
        base = generate_text(rng, n_words) + rng.choice(["", "", f" {shared_passage}"])
        texts += [
            base,
            base.upper(),
            " ".join(corpus.tokenize(base)[: n_words * 9 // 10 + 1]),
        ]
        for _ in range(6):
            texts.append(
                apply_random_edits(
                    rng,
                    rng.choice([base, texts[-1]]),
                    rng.randint(1, 1 + n_words // 25),
                )
            )
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("width", "similarity"), [(3, 0.9), (5, 0.8), (1, 0.5), (2, 1.0)]
)
def test_clusters_and_links_match_brute_force(spark, width, similarity):
    rows = generate_near_duplicates(width) + corpus.make_edge_case_rows()
    result = cluster_by_jaccard(
        corpus.with_colliding_columns(create_documents_df(spark, rows)),
        width,
        similarity,
    )
    assert collect_multiset(result) == cluster_brute_force(rows, width, similarity)


@pytest.mark.parametrize("crowd_nodes", [20, 10_000])
def test_large_cluster_matches_brute_force_across_tiles_and_cliques(
    spark, many_tasks, monkeypatch, crowd_nodes
):
    for name, value in {
        "MAX_BLOCK_ROWS": 40,
        "COMPARED_AT_ONCE": 16,
        "CROWD_NODES": crowd_nodes,
    }.items():
        monkeypatch.setattr(linking, name, value)
    rng = random.Random(1)
    base = generate_text(rng, 150)
    rows = list(
        enumerate(
            [apply_random_edits(rng, base, rng.randint(0, 6)) for _ in range(400)]
            + [base] * 200
        )
    )
    assert collect_multiset(
        cluster_by_jaccard(create_documents_df(spark, rows), 3, 0.9)
    ) == cluster_brute_force(rows, 3, 0.9)


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark):
    text = format_string(generate_text(random.Random(1), 60) + " page%d", "id").alias(
        "text"
    )
    result = cluster_by_jaccard(
        spark.range(100_000).select(col("id").alias("doc_id"), text)
    )
    assert result.groupBy("component_id", "n_links").count().collect() == [
        (0, 99_999, 100_000)
    ]


def test_links_pairs_at_threshold_but_not_below(spark):
    def make_text(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 90)),
        (3, make_text("b", 100)),
        (4, make_text("b", 89)),
    ]
    result = cluster_by_jaccard(create_documents_df(spark, rows), 1, 0.9)
    assert sorted(result.select("doc_id", "component_id").collect()) == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


@given(
    st.integers(1, 100_000),
    st.floats(0, 1),
    st.sampled_from(["1/2", "4/5", "9/10", "99/100", "1"]),
)
def test_compatible_set_sizes_share_a_band_with_enough_steps(
    smaller, gap_fraction, similarity
):
    threshold = Fraction(similarity)
    larger = smaller + int(gap_fraction * (smaller // threshold - smaller))
    assignments = Segmentation(threshold, 0.75).place(np.array([smaller, larger]))
    in_band = assignments.where(assignments.band == assignments.band[0])
    min_overlap = -((smaller + larger) * -threshold // (1 + threshold))
    assert sorted(in_band.row) == [0, 1]
    assert (in_band.steps > smaller + larger - 2 * min_overlap).all()
    assert (in_band.steps <= 2 * in_band.segments).all()


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rng = random.Random(2)
    first, second, third = (generate_text(rng, 300) for _ in range(3))
    rows = [
        (5, first),
        (3, apply_random_edits(rng, first, 2)),
        (9, first),
        (7, second),
        (7, second),
        (None, third),
    ]
    rows += [(1, None), (2, ""), (4, "")]
    deduplicated_df = drop_near_duplicates(
        corpus.with_colliding_columns(create_documents_df(spark, rows))
    )
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        [(3,), (7,), (None,), (1,), (2,), (4,)]
    )
    assert corpus.preserves_colliding_columns(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.jaccard_join(spark, sample_dir),
        corpus.run_corpus_sql(sample_dir, JACCARD_CLUSTERS_SQL),
    )
