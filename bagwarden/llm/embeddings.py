"""Near-duplicate detection for embeddings, using the inverted index of :mod:`bagwarden.llm.quantisation`.

1. Identical vectors are merged into one node.
2. Each full vector is shuffled only to its home list. Its quantised code, a sixteenth of the size, is sent to every
   list it probes, where table lookups compare it with the vectors assigned to that list.
3. Only shortlisted candidates have their full vectors shuffled to the probed list, to be reranked by exact cosine.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from bagwarden.llm import linking
from bagwarden.llm.arrays import Lists, concat_ranges
from bagwarden.llm.frames import Materializer, prevent_filter_pushdown, work_tables
from bagwarden.llm.linking import (
    DIGEST_COLUMNS,
    LINKS_SCHEMA,
    TILE_COLUMNS,
    iter_tile_chunks,
    summarize_links,
)
from bagwarden.llm.quantisation import (
    Quantiser,
    fit_quantiser,
    indexed_width,
    estimate_probe_count,
)
from bagwarden.operators.skew import broadcast_if_small, lookup_join
from bagwarden.session import write_work_table
from bagwarden.tasks import Batches

MIN_COSINE = 0.95
RECALL_AT_THRESHOLD = 0.99
SAMPLE_VECTORS = 32_768
VECTORS_PER_LIST = 128

_ENCODE_BATCH_SIZE = 2048
_ROUNDING_MARGIN = 1e-9


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL_AT_THRESHOLD,
    sample_vectors: int = SAMPLE_VECTORS,
    list_vectors: int = VECTORS_PER_LIST,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows (``vec_id, embedding``) by linking pairs found to have a cosine of at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the minimum id in the connected component) and ``kept`` (whether that is the row's own id).
    Cosines are computed in double precision, and no link is below the threshold. The index is fitted on at most
    ``sample_vectors`` distinct vectors, stores all vectors in inverted lists of about ``list_vectors`` each, and
    uses enough probes to reach the target ``recall`` for pairs exactly at the threshold.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked; neither are pairs
    of different dimensions. Identical vectors always link, including duplicate rows. ``component_id`` is null only
    if every id in the component is null. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < min_cosine <= 1 or sample_vectors < 2:
        raise ValueError(
            "the least cosine must be above 0 and up to 1, and the sample at least two vectors"
        )
    vector = col("embedding")
    if embeddings.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    is_valid = expr(
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    rows = embeddings.select(
        col("vec_id").cast("long").alias("id"), vector.alias("vector")
    ).withColumns(
        {name: when(is_valid, xxhash64(lit(name), "vector")) for name in DIGEST_COLUMNS}
    )
    spark = embeddings.sparkSession
    with work_tables(spark) as materialize:
        nodes = materialize(
            linking.merge_exact_duplicates(rows.where(is_valid), "vector")
        )
        links = spark.createDataFrame([], LINKS_SCHEMA)
        if (n_nodes := nodes.count()) > 1:
            sample = _sample_vectors(nodes, n_nodes, sample_vectors, seed)
            # Training vectors lie closer to their centroids than others do, and would underestimate the probe count.
            holdout, training = np.split(sample, [math.ceil(len(sample) / 8)])
            quantiser = fit_quantiser(training, n_nodes / list_vectors, seed)
            probes = estimate_probe_count(quantiser, holdout, min_cosine, recall, seed)
            index = materialize(_build_index(nodes, quantiser, probes, min_cosine))
            links = materialize(
                _search_index(index, quantiser, min_cosine, materialize)
            )
        clusters = linking.with_clusters(rows.drop("vector"), nodes, links)
        result = clusters.selectExpr(
            "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
        )
        return write_work_table(result)


def _sample_vectors(nodes: DataFrame, n_nodes: int, size: int, seed: int) -> np.ndarray:
    """Sample vectors by hash and return them as unit vectors, at the index width for their most common dimension."""
    sample_hash = xxhash64(lit(seed), *DIGEST_COLUMNS)
    oversampled = nodes.where(pmod(sample_hash, lit(n_nodes)) < 2 * size + 100)
    vectors = Lists.from_arrow(
        oversampled.orderBy(sample_hash)
        .limit(size)
        .select("vector")
        .toArrow()["vector"]
    )
    dims, counts = np.unique(vectors.sizes, return_counts=True)
    return _to_unit_matrix(vectors, indexed_width(dims[counts.argmax()])).astype(
        np.float32
    )


def _normalize_vectors(vectors: Lists) -> np.ndarray:
    """Return the flattened values of the vectors scaled to unit L2 norm, in double precision and without overflow."""
    rows = vectors.rows
    values = vectors.values.astype(np.float64)
    values /= np.maximum.reduceat(np.abs(values), vectors.bounds[:-1])[rows]
    return values / np.sqrt(np.bincount(rows, values**2))[rows]


def _to_unit_matrix(vectors: Lists, width: int) -> np.ndarray:
    """Return the unit vectors, zero-padded or truncated to ``width``. Truncation never increases a distance."""
    columns = concat_ranges(0, vectors.sizes)
    in_bounds = columns < width
    matrix = np.zeros((len(vectors.sizes), width))
    matrix[vectors.rows[in_bounds], columns[in_bounds]] = _normalize_vectors(vectors)[
        in_bounds
    ]
    return matrix


def _build_index(
    nodes: DataFrame, quantiser: Quantiser, probes: int, min_cosine: float
) -> DataFrame:
    node_vectors = nodes.select("node", "copies", "vector")
    schema = f"{node_vectors.schema.toDDL()}, home long, probed array<long>, code binary, floor float"
    return node_vectors.mapInArrow(
        partial(_encode_batches, quantiser, probes, math.sqrt(2 - 2 * min_cosine)),
        schema,
    )


def _encode_batches(
    quantiser: Quantiser, probes: int, radius: float, batches: Batches
) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _ENCODE_BATCH_SIZE):
            rows = batch.slice(start, _ENCODE_BATCH_SIZE)
            vectors = _to_unit_matrix(
                Lists.from_arrow(rows["vector"]), quantiser.width
            ).astype(np.float32)
            lists = quantiser.nearest_lists(vectors, probes)
            codes, floors = quantiser.encode(vectors, lists[:, 0], radius)
            probed = Lists.of_sizes(
                lists.ravel(), np.full(len(lists), probes)
            ).to_arrow()
            index_columns = {
                "home": lists[:, 0],
                "probed": probed,
                "code": [code.tobytes() for code in codes],
                "floor": floors,
            }
            yield pa.record_batch(
                {name: rows[name] for name in rows.schema.names} | index_columns
            )


def _search_index(
    index: DataFrame, quantiser: Quantiser, min_cosine: float, materialize: Materializer
) -> DataFrame:
    def find_links(nodes: DataFrame) -> DataFrame:
        return _rerank(
            materialize(_shortlist_candidates(nodes, quantiser, materialize)),
            min_cosine,
            materialize,
        )

    large_cliques = materialize(
        linking.find_large_cliques(index.withColumnRenamed("home", "clique"))
    )
    if large_cliques.isEmpty():
        return find_links(index.withColumn("clique", lit(None).cast("long")))
    cliques = materialize(
        _find_nodes_near_centre(index, broadcast_if_small(large_cliques), min_cosine)
    )
    return find_links(
        materialize(index.join(cliques.drop("copies"), "node", "left"))
    ).union(linking.build_clique_links(cliques))


def _find_nodes_near_centre(
    index: DataFrame, large_cliques: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the nodes within half the maximum link angle of the median of the largest list they probe."""

    def compute_centre(sample: pa.Table) -> pa.Table:
        vectors = Lists.from_arrow(sample["vector"])
        centre = np.median(
            _to_unit_matrix(vectors, int(np.median(vectors.sizes))), axis=0
        )
        return pa.table({"clique": sample["clique"][:1], "centre": [centre]}).filter(
            [bool(centre.any())]
        )

    def compute_cosines(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        left = Lists.from_arrow(vectors)
        right = Lists.from_arrow(centres)
        return pa.array(
            np.bincount(left.rows, _normalize_vectors(left) * _normalize_vectors(right))
        )

    members = lookup_join(
        index.withColumnRenamed("home", "clique"), large_cliques, ["clique"]
    )
    samples = members.where(linking.is_in_centre_sample()).groupBy("clique")
    centres = samples.applyInArrow(compute_centre, "clique long, centre array<double>")
    probed_cliques = lookup_join(
        index.select("node", explode("probed").alias("clique")),
        large_cliques,
        ["clique"],
    )
    assignments = probed_cliques.groupBy("node").agg(
        F.max(struct("count", "clique")).clique.alias("clique")
    )
    return (
        lookup_join(index.join(assignments, "node"), centres, ["clique"])
        .where("size(vector) = size(centre)")
        .withColumn(
            "cosine",
            prevent_filter_pushdown(
                arrow_udf(compute_cosines, "double")("vector", "centre")
            ),
        )
        .where(col("cosine") > math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN)
        .select("node", "copies", "clique")
    )


def _shortlist_candidates(
    index: DataFrame, quantiser: Quantiser, materialize: Materializer
) -> DataFrame:
    """Return the nodes that have a candidate match, with their ``home`` list and the ``lists`` where they have one."""
    probe_rows = index.select("*", explode("probed").alias("group")).selectExpr(
        "group",
        "node",
        "clique",
        "home",
        "code",
        "floor",
        "if(group = home, vector, NULL) AS vector",
        "if(group = home, size(vector), length(code) DIV 4) AS size",
        "true AS left",
        "group = home AS right",
    )
    tiles = (
        linking.assign_tiles(probe_rows, materialize)
        .drop("size")
        .groupBy(*TILE_COLUMNS)
    )
    hits = tiles.applyInArrow(
        lambda tile: _scan_tile(tile, quantiser), "node long, group long"
    )
    candidate_lists = hits.groupBy("node").agg(collect_set("group").alias("lists"))
    return index.select("node", "copies", "clique", "vector", "home").join(
        candidate_lists, "node"
    )


def _scan_tile(tile: pa.Table, quantiser: Quantiser) -> pa.Table:
    """Return the probing nodes and list members whose asymmetric distance makes them a candidate pair."""
    vectors = Lists.from_arrow(tile["vector"])
    home_lists = tile["home"].to_numpy()
    floors = tile["floor"].to_numpy()
    codes = np.frombuffer(b"".join(tile["code"].to_numpy()), np.uint8).reshape(
        len(tile), -1
    )
    has_candidate = np.zeros(len(tile), bool)
    for left, right, is_eligible in iter_tile_chunks(tile):
        queries = _to_unit_matrix(vectors.take(right), quantiser.width).astype(
            np.float32
        )
        is_close = is_eligible & (
            quantiser.closeness(codes[left], home_lists[left], queries)
            >= floors[left, None]
        )
        has_candidate[left] |= is_close.any(axis=1)
        has_candidate[right] |= is_close.any(axis=0)
    return tile.select(["node", "group"]).filter(has_candidate)


def _rerank(
    candidates: DataFrame, min_cosine: float, materialize: Materializer
) -> DataFrame:
    members = candidates.select("*", explode("lists").alias("group")).selectExpr(
        "*", "size(vector) AS size", "true AS left", "group = home AS right"
    )
    tiles = linking.assign_tiles(members, materialize).groupBy(*TILE_COLUMNS)
    return tiles.applyInArrow(lambda tile: _verify_tile(tile, min_cosine), LINKS_SCHEMA)


def _verify_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Link a tile's vectors by exact cosine similarity.

    If two nodes are shortlisted in each other's home lists, the pair counts only where the smaller node id probes.
    """
    nodes = tile["node"].to_numpy()
    home_lists = tile["home"].to_numpy()
    vectors = Lists.from_arrow(tile["vector"])
    shortlists = Lists.from_arrow(tile["lists"])

    def are_linked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        right_lists = shortlists.take(right)
        list_ids = np.union1d(home_lists[left], right_lists.values)
        is_probed = np.zeros((len(list_ids), len(right)), bool)
        is_probed[np.searchsorted(list_ids, right_lists.values), right_lists.rows] = (
            True
        )
        is_canonical = (nodes[left, None] < nodes[right]) | ~is_probed[
            np.searchsorted(list_ids, home_lists[left])
        ]

        is_similar = np.zeros_like(is_canonical)
        for dim in np.intersect1d(vectors.sizes[left], vectors.sizes[right]):
            left_mask, right_mask = (
                vectors.sizes[left] == dim,
                vectors.sizes[right] == dim,
            )
            lhs, rhs = (
                _to_unit_matrix(vectors.take(rows), dim)
                for rows in (left[left_mask], right[right_mask])
            )
            is_similar[np.ix_(left_mask, right_mask)] = lhs @ rhs.T >= min_cosine
        return is_canonical & is_similar

    return summarize_links(tile, are_linked)
