import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from bagwarden.llm import linking, queries
from bagwarden.llm.embeddings import cluster_embeddings
from bagwarden.llm.quantisation import fit_quantiser
from tests.llm.corpus import (
    collect_multiset,
    find_connected_components,
    with_colliding_columns,
)


def create_embeddings_df(spark, rows, element_type=None):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(element_type or pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def cluster_brute_force(vectors: np.ndarray) -> list[tuple]:
    normalized = l2_normalize(vectors.astype(np.float64))
    return find_connected_components(
        range(len(vectors)),
        np.argwhere(np.triu(normalized @ normalized.T >= 0.95, 1)).tolist(),
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            3 * rotate_vectors(rng, base_vectors, rng.uniform(0.94, 0.96, 2000)),
        ]
    ).astype(np.float32)
    result = cluster_embeddings(
        create_embeddings_df(spark, list(enumerate(vectors))),
        sample_vectors=1000,
        list_vectors=16,
    )
    link_counts = np.array([row.n_links for row in result.orderBy("vec_id").collect()])
    expected = np.array([n_links for _, n_links in cluster_brute_force(vectors)])
    assert (link_counts <= expected).all()
    assert link_counts.sum() >= 0.97 * expected.sum() > 1000


@pytest.mark.parametrize("crowd_nodes", [20, 10_000])
def test_large_cluster_matches_brute_force_across_tiles_and_cliques(
    spark, many_tasks, monkeypatch, crowd_nodes
):
    for name, value in {
        "MAX_BLOCK_ROWS": 50,
        "COMPARED_AT_ONCE": 32,
        "CROWD_NODES": crowd_nodes,
    }.items():
        monkeypatch.setattr(linking, name, value)
    rng = np.random.default_rng(1)
    centre = np.repeat(l2_normalize(rng.normal(size=(1, 30))), 400, axis=0)
    cluster = rotate_vectors(rng, centre, rng.uniform(0.93, 1, 400))
    vectors = np.vstack([rng.normal(size=(300, 30)), cluster, centre[:100]]).astype(
        np.float32
    )
    result = cluster_embeddings(
        create_embeddings_df(spark, list(enumerate(vectors))),
        recall=1,
        list_vectors=200,
    )
    assert result.orderBy("vec_id").select(
        "component_id", "n_links"
    ).collect() == cluster_brute_force(vectors)


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark):
    embedding_expr = "transform(sequence(1, 32), i -> float(sin(i) * int(id % 3 = 0) + hash(id, i) / 4e10)) AS embedding"
    result = cluster_embeddings(
        spark.range(150_000).selectExpr("id AS vec_id", embedding_expr)
    ).where("n_links > 0")
    assert result.groupBy("component_id", "n_links").count().collect() == [
        (0, 49_999, 50_000)
    ]


def test_lookup_table_filter_has_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.normal(size=(3000, 64))).astype(np.float32)
    quantiser = fit_quantiser(vectors[:2000], 16, seed=0)
    held_out = vectors[2000:]
    list_ids = quantiser.nearest_lists(held_out, 1)[:, 0]
    codes, min_scores = quantiser.encode(held_out, list_ids, math.sqrt(0.1))
    neighbours = rotate_vectors(rng, held_out, np.full(1000, 0.95)).astype(np.float32)
    is_candidate = (
        quantiser.closeness(codes, list_ids, neighbours) >= min_scores[:, None]
    )
    assert is_candidate.diagonal().all()
    assert is_candidate.sum() < 1100


def test_nearest_lists_match_exhaustive_search():
    vectors = l2_normalize(np.random.default_rng(3).normal(size=(500, 8))).astype(
        np.float32
    )
    quantiser = fit_quantiser(vectors, 49, seed=0)
    distances = np.linalg.norm(
        vectors[:, None] - quantiser.centres(np.arange(49)), axis=2
    )
    nearest_distances = np.take_along_axis(
        distances, quantiser.nearest_lists(vectors, 10), 1
    )
    assert nearest_distances == pytest.approx(np.sort(distances)[:, :10], abs=1e-5)


def test_handles_edge_case_vectors_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 0],
        [1, math.nan, 0],
        [math.inf, 0, 0],
    ]
    rows = [
        *enumerate(invalid_vectors + invalid_vectors),
        (20, [1, 0, 0]),
        (21, [1e300, 1e299, 0]),
        (22, [1e-300, 0, -0.0]),
    ]
    rows += [
        (23, [1, 0]),
        (24, [1, 0, 0, 0, 0, 9]),
        (25, [1, 0, 0, 0, 0, 8]),
        (26, [1, 0, 0, 0, 0, -9]),
    ]
    rows += [(30, [0, 1, 0]), (30, [0, 1, 0]), (None, [0, 2, 0]), (None, [0, 0, 1])]
    result = cluster_embeddings(
        with_colliding_columns(create_embeddings_df(spark, rows, pa.float64()))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 23, 26, None]]
    linked = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (24, 1, 24, True),
        (25, 1, 24, False),
    ]
    assert collect_multiset(result) == Counter(
        [
            *singletons,
            *linked,
            (30, 2, 30, True),
            (30, 2, 30, True),
            (None, 2, 30, False),
        ]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])]])
def test_handles_tables_too_small_to_index(spark, rows):
    assert cluster_embeddings(create_embeddings_df(spark, rows)).collect() == [
        (1, 0, 1, True)
    ] * len(rows)


def test_query_covers_every_vector(spark, sample_dir):
    result = queries.embedding_duplicates(spark, sample_dir)
    assert collect_multiset(result, "vec_id") == collect_multiset(
        queries.read_corpus_table(spark, sample_dir, "embeddings"), "vec_id"
    )
