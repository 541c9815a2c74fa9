"""Shared similarity join stages: exact deduplication, tiled pairwise comparison and clustering.

Identical rows are merged into one *node*, keyed by a 128-bit digest stored in two columns. Nodes are compared within
tasks and pairs are never shuffled: a tile emits only each node's linked row count and minimum reachable node.

A large group of near-duplicates would still take quadratic time. However, by the triangle inequality, nodes within
half the distance threshold of a common centre all link to each other. They form a *clique*, whose links are counted
without pairwise comparison.
"""

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from bagwarden.llm.frames import Materializer
from bagwarden.operators.components import (
    connected_components,
    find_min_reachable_nodes,
)
from bagwarden.operators.skew import broadcast_if_small, lookup_join

DIGEST_COLUMNS = ["digest_high", "digest_low"]
TILE_COLUMNS = ["group", "left_block", "right_block"]
LINKS_SCHEMA = "node long, links long, root long"

# Groups are split into small blocks for parallelism. Beyond a few blocks per side, they are split only as needed
# to fit in memory, because each additional block replicates the other side.
SMALL_BLOCK_ROWS = 256
FEW_BLOCKS = 8
MAX_BLOCK_ROWS = 8192
MAX_BLOCK_VALUES = 1 << 20
COMPARED_AT_ONCE = 1536
CROWD_NODES = 2048

_CENTRE_SAMPLE = 64
_SIDES = ("left", "right")


def merge_exact_duplicates(df: DataFrame, *same: str) -> DataFrame:
    """Return one row per digest with a new ``node`` ID, minimum ``id``, ``copies`` count and the ``same`` columns.

    Node IDs are nondeterministic, so the result must be materialized before use.
    """
    merged = df.groupBy(*DIGEST_COLUMNS, *same).agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    return merged.withColumn("node", monotonically_increasing_id())


def find_large_cliques(nodes: DataFrame) -> DataFrame:
    """Return each ``clique`` that is large enough to justify computing a centre, with its node ``count``."""
    return nodes.groupBy("clique").count().where(col("count") > CROWD_NODES)


def is_in_centre_sample() -> Column:
    """Return whether a node is among the few dozen sampled to compute its centre. Any centre gives exact results."""
    return pmod(xxhash64("node"), col("count")) < _CENTRE_SAMPLE


def build_clique_links(nodes: DataFrame) -> DataFrame:
    """Return ``LINKS_SCHEMA`` rows for the links within each ``clique``."""
    members = nodes.where("clique IS NOT NULL").select("clique", "node", "copies")
    totals = members.groupBy("clique").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    links = lookup_join(members, totals, ["clique"]).selectExpr(
        "node", "total - copies AS links", "root"
    )
    return links.where("links > 0")


def assign_tiles(members: DataFrame, store: Materializer) -> DataFrame:
    """Split groups into bounded-size tiles (``TILE_COLUMNS``) so every left-right pair shares one tile or a clique.

    ``members`` has one row per ``group`` and ``node``, with a nullable ``clique``, the ``left`` and ``right`` flags,
    and the value count in ``size``. In the result, the flags give the row's side within that tile. On each side, the
    group's main clique fills the *inner* blocks, which follow the *outer* blocks and are never paired with each other.
    """
    block_counts = store(_count_large_group_blocks(members))
    members_with_counts = lookup_join(
        members, broadcast_if_small(block_counts), ["group"], "left"
    )
    is_inner = coalesce(col("clique") == col("main_clique"), lit(False))
    n_outer = {side: coalesce(f"{side}_outer", lit(1)) for side in _SIDES}
    n_inner = {side: coalesce(f"{side}_inner", lit(0)) for side in _SIDES}

    def assign_block(side: str) -> Column:
        n_blocks = when(is_inner, greatest(n_inner[side], lit(1))).otherwise(
            n_outer[side]
        )
        return when(is_inner, n_outer[side]).otherwise(0) + pmod(
            F.hash("node"), n_blocks
        )

    def build_tile_key(left_block: Column, right_block: Column) -> Column:
        return struct(left_block.alias("left_block"), right_block.alias("right_block"))

    def get_opposite_blocks(side: str, other_side: str) -> Column:
        n_blocks = n_outer[other_side] + when(is_inner, 0).otherwise(
            n_inner[other_side]
        )
        return when(col(side), sequence(lit(0), n_blocks - 1)).otherwise(array())

    tiles = array_union(
        transform(
            get_opposite_blocks("left", "right"),
            lambda block: build_tile_key(col("own_left"), block),
        ),
        transform(
            get_opposite_blocks("right", "left"),
            lambda block: build_tile_key(block, col("own_right")),
        ),
    )
    return (
        members_with_counts.withColumns(
            {f"own_{side}": assign_block(side) for side in _SIDES}
        )
        .select("*", inline(tiles))
        .withColumns(
            {
                side: col(side) & (col(f"own_{side}") == col(f"{side}_block"))
                for side in _SIDES
            }
        )
        .select(*members.columns, "left_block", "right_block")
    )


def _count_large_group_blocks(members: DataFrame) -> DataFrame:
    def count_blocks(n_rows: Column, n_values: Column, min_blocks: int) -> Column:
        for_parallelism = least(ceil(n_rows / SMALL_BLOCK_ROWS), lit(FEW_BLOCKS))
        for_memory = ceil(n_rows / MAX_BLOCK_ROWS), ceil(n_values / MAX_BLOCK_VALUES)
        return greatest(lit(min_blocks), for_parallelism, *for_memory).cast("int")

    size_exprs = {f"{side}_rows": col(side).cast("long") for side in _SIDES}
    size_exprs |= {
        f"{side}_values": col(side).cast("long") * col("size") for side in _SIDES
    }
    n_pairs = when(
        isnotnull("clique"), col("left_rows").cast("double") * col("right_rows")
    )
    group_stats = (
        members.groupBy("group", "clique")
        .agg(*(F.sum(expr).alias(name) for name, expr in size_exprs.items()))
        .groupBy("group")
        .agg(
            max_by(struct("clique", *size_exprs), n_pairs).alias("main"),
            *(F.sum(name).alias(name) for name in size_exprs),
        )
    )
    count_exprs = {}
    for side in _SIDES:
        main_clique_sizes = {
            name: zeroifnull(f"main.{name}")
            for name in (f"{side}_rows", f"{side}_values")
        }
        count_exprs[f"{side}_outer"] = count_blocks(
            *(col(name) - size for name, size in main_clique_sizes.items()),
            min_blocks=1,
        )
        count_exprs[f"{side}_inner"] = count_blocks(
            *main_clique_sizes.values(), min_blocks=0
        )
    block_counts = group_stats.withColumns(count_exprs).select(
        "group", col("main.clique").alias("main_clique"), *count_exprs
    )
    return block_counts.where(sum(map(col, count_exprs)) > len(_SIDES))


def iter_tile_chunks(
    tile: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of left and right row indices, with a mask of the pairs that need to be compared."""
    # Clique and node IDs both start at 0, so nodes without a clique get a negative placeholder to avoid collisions.
    cliques = pc.coalesce(tile["clique"], pc.bit_wise_not(tile["node"])).to_numpy()
    side_indices = (np.flatnonzero(tile[side].to_numpy()) for side in _SIDES)
    chunks = (
        [
            indices[i : i + COMPARED_AT_ONCE]
            for i in range(0, len(indices), COMPARED_AT_ONCE)
        ]
        for indices in side_indices
    )
    for left, right in product(*chunks):
        yield left, right, cliques[left, None] != cliques[right]


def summarize_links(
    tile: pa.Table, are_linked: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> pa.Table:
    """Return one ``LINKS_SCHEMA`` row per linked node. ``are_linked`` computes the left-by-right adjacency matrix."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    root = np.arange(len(nodes))
    for left, right, candidate_mask in iter_tile_chunks(tile):
        adjacency = candidate_mask & are_linked(left, right)
        link_counts[left] += np.einsum("ij,j->i", adjacency, copies[right])
        link_counts[right] += np.einsum("ij,i->j", adjacency, copies[left])
        # Each pass merges every row's component with an adjacent one, at least halving the number left to merge.
        while (adjacency := adjacency & (root[left, None] != root[right])).any():
            left_edges = np.stack([left, right[adjacency.argmax(axis=1)]])[
                :, adjacency.any(axis=1)
            ]
            right_edges = np.stack([right, left[adjacency.argmax(axis=0)]])[
                :, adjacency.any(axis=0)
            ]
            root = find_min_reachable_nodes(
                len(nodes), root[np.hstack([left_edges, right_edges])]
            )[root]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, root, nodes)
    return pa.table(
        {"node": nodes, "links": link_counts, "root": min_nodes[root]}
    ).filter(link_counts > 0)


def with_clusters(df: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` (the minimum ID in the connected component) to ``df``.

    ``nodes`` is derived from ``df``, and ``links`` must count each node pair once. Rows without a node have no links.
    """
    forest = links.where("node != root").selectExpr("node AS a", "root AS b")
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = (
        connected_components(forest)
        .join(degrees, "node")
        .join(nodes.select("node", "id"), "node")
    )
    min_ids = linked_nodes.groupBy("component").agg(F.min("id").alias("least_id"))
    node_components = lookup_join(linked_nodes.drop("id"), min_ids, ["component"])
    clusters = (
        nodes.join(node_components, "node", "left")
        .where("copies > 1 OR links > 0")
        .selectExpr(
            *DIGEST_COLUMNS,
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(least_id, id) AS component_id",
        )
    )
    return lookup_join(df, clusters, DIGEST_COLUMNS, "left").withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("component_id", "id"),
        }
    )
