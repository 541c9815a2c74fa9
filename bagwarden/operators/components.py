"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from bagwarden.operators.skew import lookup_join
from bagwarden.session import materialize, write_work_table
from bagwarden.tasks import Batches, register_pickle_by_value

register_pickle_by_value(__name__)

MAX_EDGES_IN_MEMORY = 250_000


def connected_components(
    edges: DataFrame, max_edges: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return ``(node, component)`` labels for an edge list ``(a, b)`` of integer node ids.

    Each iteration contracts the graph by merging nodes into pseudorandomly chosen neighbours. This removes a
    constant fraction of the nodes, so even a long chain takes only O(log n) iterations. Once at most
    ``max_edges`` edges remain, a single task labels the remaining graph in memory.
    """
    edges = materialize(edges.distinct())
    node_mappings: list[DataFrame] = []
    while not node_mappings or edges.count() > max_edges:
        node_mappings.append(
            materialize(_find_min_hash_neighbours(edges, seed=len(node_mappings)))
        )
        edges = write_work_table(_contract_edges(edges, node_mappings[-1]))

    labels = edges.coalesce(1).mapInArrow(
        _label_components_in_memory, "node long, component long"
    )
    for node_mapping in reversed(node_mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = lookup_join(
            node_mapping, final_labels, ["component"], "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels


def find_min_reachable_nodes(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node id reachable from each node. Ids start at 0, and each column of ``edges`` is an edge.

    Repeatedly links each edge's larger root to its smaller root and compresses paths, until no edge spans two trees.
    """
    root = np.arange(n_nodes, dtype=edges.dtype)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return root


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    rank_a = xxhash64(lit(seed), "a")
    rank_b = xxhash64(lit(seed), "b")
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            when(rank_a < rank_b, col("a")).otherwise(col("b")).alias("candidate"),
            least(rank_a, rank_b).alias("rank"),
        )
        .groupBy("node")
        .agg(min_by("candidate", "rank").alias("component"))
    )


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    for end in ("a", "b"):
        edges = lookup_join(
            edges,
            node_mapping.selectExpr(f"node AS {end}", f"component AS new_{end}"),
            [end],
        )
    return (
        edges.where("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def _label_components_in_memory(batches: Batches) -> Batches:
    edge_batches = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_batches:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_batches, axis=1), return_inverse=True
    )
    root = find_min_reachable_nodes(len(nodes), endpoints.reshape(2, -1))
    yield pa.RecordBatch.from_pydict({"node": nodes, "component": nodes[root]})
