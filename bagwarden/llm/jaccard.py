"""An exact Jaccard self-join over word shingles, using the pigeonhole signatures of :mod:`bagwarden.llm.segments`.

1. Documents with identical shingle sets are merged into one node.
2. A set that shares too few segment subsets with other sets has a zero-cost probe allocation, so it cannot have a
   match. This prunes most of a corpus using the subsets alone.
3. The remaining sets index their subsets and the subsets' one-deletion neighbourhoods. Each set allocates its probe
   steps to the segments with the shortest inverted lists.
4. The probed lists are verified exactly. Lists probed by the same sets are verified together, so that a set is
   shuffled about once instead of once per candidate.

Shingles are compared by 64-bit hashes. Texts are never shuffled as long as the ids of step 3 can be broadcast.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_union,
    bool_or,
    col,
    collect_list,
    collect_set,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    shiftright,
    size,
    when,
)

from bagwarden.llm import linking
from bagwarden.llm.arrays import (
    Lists,
    distinct_ngrams,
    hash_strings,
    concat_ranges,
    split_words,
    iter_text_slices,
)
from bagwarden.llm.frames import (
    Materializer,
    prevent_filter_pushdown,
    filter_by_ids,
    select_id_and_text,
    set_default_arrow_batch_size,
    work_tables,
)
from bagwarden.llm.linking import (
    DIGEST_COLUMNS,
    LINKS_SCHEMA,
    TILE_COLUMNS,
    summarize_links,
)
from bagwarden.llm.memory import release_freed_memory
from bagwarden.llm.segments import Segmentation, compute_segment_signatures
from bagwarden.operators.skew import broadcast_if_small, lookup_join
from bagwarden.session import write_work_table
from bagwarden.tasks import Batches

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Pruning a set requires a separate segment for every probe step; with deletions, one segment can cover two steps.
_SCREEN_SEGMENTS_PER_STEP = 1.15
_INDEX_SEGMENTS_PER_STEP = 0.75
_SIGNATURE_BATCH_SIZE = 1 << 20
_SIGNATURES_PER_BUCKET = 1 << 17
_COLUMN_BATCH_SIZE = 2048
_LARGE_TILE_BYTES = 1 << 20
_KNOWN_SHARED = 0


def cluster_by_jaccard(
    documents: DataFrame, width: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Cluster documents by linking all pairs whose shingle sets have at least the given Jaccard ``similarity``.

    A shingle is ``width`` consecutive words, with A-Z lowercased; a shorter text is a single shingle. The result
    has one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected
    component) and ``n_links`` (the number of other rows linked directly).

    The threshold is inclusive. Null texts and texts without words are never linked. Ids need not be unique:
    repeated rows link with each other like any other duplicates. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored, and empty input gives empty output.
    """
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need at least one word, and a similarity above 0 and up to 1"
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    screen = Segmentation(threshold, _SCREEN_SEGMENTS_PER_STEP)
    texts = select_id_and_text(documents)
    set_default_arrow_batch_size(documents.sparkSession)
    with work_tables(documents.sparkSession) as materialize:
        summary_schema = "id long, digest_high long, digest_low long, size long, spare long, guest_spare long"
        summaries = materialize(
            texts.mapInArrow(partial(_summarize_sets, width, screen), summary_schema)
        )
        nodes = materialize(
            linking.merge_exact_duplicates(
                summaries.where("size > 0"), "size", "spare", "guest_spare"
            )
        )
        candidates = materialize(_find_candidate_sets(texts, nodes, width, screen))
        sets = materialize(_with_shingles(candidates, texts, width))
        matches = materialize(
            _find_matching_entries(
                sets, Segmentation(threshold, _INDEX_SEGMENTS_PER_STEP)
            )
        )
        groups = materialize(
            _build_candidate_groups(matches, materialize(_allocate_probes(matches)))
        )
        links = materialize(_verify_candidates(groups, sets, threshold, materialize))
        clusters = linking.with_clusters(summaries, nodes, links)
        return write_work_table(
            clusters.selectExpr(
                "id AS doc_id", "size AS n_shingles", "component_id", "n_links"
            )
        )


def drop_near_duplicates(
    documents: DataFrame, width: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Keep the document with the minimum id in each cluster from :func:`cluster_by_jaccard`, with all its columns.

    All unlinked documents are kept, including null texts and texts without words. Rows that share an id are kept or
    dropped together: if the id is the minimum in any of their clusters, one row per distinct text is kept.
    """
    by_id = cluster_by_jaccard(documents, width, similarity).groupBy("doc_id")
    id_stats = by_id.agg(
        bool_or(expr("doc_id <=> component_id")).alias("stays"),
        F.count("*").alias("n_rows"),
    )
    affected_ids = write_work_table(id_stats.where("NOT stays OR n_rows > 1"))
    unaffected_docs = filter_by_ids(documents, affected_ids, "left_anti")
    repeated_ids = affected_ids.where("stays")
    if repeated_ids.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        filter_by_ids(documents, repeated_ids).dropDuplicates(["doc_id", "text"])
    )


def _shingle_batches(
    width: int, batches: Batches
) -> Iterator[tuple[pa.Array, Lists, np.ndarray]]:
    """Yield ids, shingle sets and the two halves of each set's digest, for a few megabytes of text at a time."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            words, vocabulary = split_words(pc.ascii_lower(batch["text"][rows]))
            sets = distinct_ngrams(
                Lists(hash_strings(vocabulary)[words.values], words.bounds), width
            )
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, sets.each())), "<i8"
            )
            yield batch["doc_id"][rows], sets, digests.reshape(-1, 2).T
        release_freed_memory()


def _summarize_sets(width: int, screen: Segmentation, batches: Batches) -> Batches:
    """Yield the digest and size of each document's set, and how many subsets it can share and still be pruned."""
    for ids, sets, digests in _shingle_batches(width, batches):
        placement = screen.place(sets.sizes)
        slack = np.zeros((2, len(ids)), np.int64)
        slack[placement.is_guest.astype(int), placement.row] = (
            placement.segments - placement.steps
        )
        yield pa.record_batch(
            [ids, *digests, sets.sizes, *slack],
            ["id", *DIGEST_COLUMNS, "size", "spare", "guest_spare"],
        )


def _find_candidate_sets(
    texts: DataFrame, nodes: DataFrame, width: int, screen: Segmentation
) -> DataFrame:
    """Return the nodes that may have a match in their own size band (``at_home``) or the one below (``as_guest``)."""
    n_shingles, n_nodes = nodes.agg(F.sum("size"), F.count("*")).first()
    estimated_signatures = 2 * (
        (n_shingles or 0) * (1 / screen.threshold - 1) + n_nodes
    )
    n_buckets = max(math.ceil(estimated_signatures / _SIGNATURES_PER_BUCKET), 1)
    # Sort so that a retried task produces the same blocks, regardless of the input order.
    shared_counts = (
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(_build_signature_blocks, width, screen, n_buckets),
            "bucket long, marks binary, owners binary",
        )
        .groupBy("bucket")
        .applyInArrow(_count_shared_signatures, "owner long, shared long")
        .groupBy(shiftright("owner", 1).alias("key"))
        .agg(
            *(
                expr(f"sum(if((owner & 1) = {bit}, shared, 0))").alias(f"shared_{bit}")
                for bit in (0, 1)
            )
        )
    )
    return (
        nodes.join(shared_counts, shiftright("digest_high", 1) == col("key"))
        .withColumns(
            {
                "at_home": expr("shared_0 > spare"),
                "as_guest": expr("shared_1 > guest_spare"),
            }
        )
        .where("at_home OR as_guest")
        .select(
            *DIGEST_COLUMNS,
            "node",
            col("id").alias("doc_id"),
            "copies",
            "size",
            "at_home",
            "as_guest",
        )
    )


def _build_signature_blocks(
    width: int, screen: Segmentation, n_buckets: int, batches: Batches
) -> Batches:
    """Yield the subset signatures of all texts. An owner key is 63 bits of the set's digest plus ``is_guest``."""
    pending, n_pending = [], 0
    for _, sets, digests in _shingle_batches(width, batches):
        placement = screen.place(sets.sizes)
        signatures, _, _ = compute_segment_signatures(sets, placement)
        owners = np.repeat(
            digests[0][placement.row] & ~1 | placement.is_guest, placement.segments
        )
        pending.append(np.stack([signatures.values, owners.view(np.uint64)]))
        n_pending += len(owners)
        if n_pending >= _SIGNATURE_BATCH_SIZE:
            yield _bucket_signatures(*np.concatenate(pending, axis=1), n_buckets)
            pending, n_pending = [], 0
    if n_pending:
        yield _bucket_signatures(*np.concatenate(pending, axis=1), n_buckets)


def _bucket_signatures(
    signatures: np.ndarray, owners: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack signatures, truncated to 32 bits, into one row per bucket. A collision can only leave a set unpruned.

    Two owners are enough to show that a signature is shared, so only two are sent to its bucket. Any others are
    bucketed by their owner hash instead, which prevents skew from hot signatures.
    """
    order = np.argsort(signatures)
    signatures, owners = signatures[order], owners[order]
    is_new = np.r_[
        True, (signatures[1:] != signatures[:-1]) | (owners[1:] != owners[:-1])
    ]
    signatures, owners = signatures[is_new], owners[is_new]
    is_extra_owner = np.zeros(len(owners), bool)
    is_extra_owner[2:] = signatures[2:] == signatures[:-2]
    bucket = ((np.where(is_extra_owner, owners, signatures) >> 32) % n_buckets).astype(
        np.int64
    )
    short_hashes = np.where(is_extra_owner, _KNOWN_SHARED, signatures).astype(np.uint32)
    order = np.argsort(bucket)
    buckets, starts = np.unique(bucket[order], return_index=True)
    blocks = (
        [block.tobytes() for block in np.split(column[order], starts[1:])]
        for column in (short_hashes, owners)
    )
    return pa.record_batch([buckets, *blocks], ["bucket", "marks", "owners"])


def _count_shared_signatures(bucket: pa.Table) -> pa.Table:
    """Return, per owner, an upper bound on how many of its signatures in the bucket are shared with another owner."""
    short_hashes = np.frombuffer(b"".join(bucket["marks"].to_numpy()), np.uint32)
    order = np.argsort(short_hashes)
    short_hashes = short_hashes[order]
    owners = np.frombuffer(b"".join(bucket["owners"].to_numpy()), np.int64)[order]
    starts = np.flatnonzero(np.r_[True, short_hashes[1:] != short_hashes[:-1]])
    is_multi_owner = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(
        owners, starts
    )
    is_shared = np.repeat(is_multi_owner, np.diff(starts, append=len(short_hashes))) | (
        short_hashes == _KNOWN_SHARED
    )
    return pa.table(
        list(np.unique(owners[is_shared], return_counts=True)), ["owner", "shared"]
    )


def _with_shingles(candidates: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    def compute_shingles(batches: Batches) -> Batches:
        for _, sets, digests in _shingle_batches(width, batches):
            yield pa.record_batch(
                [*digests, sets.to_arrow()], [*DIGEST_COLUMNS, "shingles"]
            )

    sets = filter_by_ids(texts, candidates).mapInArrow(
        compute_shingles, "digest_high long, digest_low long, shingles array<long>"
    )
    return (
        sets.dropDuplicates(DIGEST_COLUMNS)
        .join(candidates, DIGEST_COLUMNS)
        .drop(*DIGEST_COLUMNS, "doc_id")
    )


def _find_matching_entries(sets: DataFrame, index: Segmentation) -> DataFrame:
    """Return the index entries that match another, with each signature's minimum node and two inverted list lengths.

    One list holds whole subsets, the other their one-deletion variants. Two deletion entries don't match each other.
    """
    schema = (
        "node long, band int, spare int, segment int, whole boolean, signature long"
    )
    subsets = sets.mapInArrow(partial(_build_index_entries, index, False), schema)
    entries = sets.mapInArrow(partial(_build_index_entries, index, True), schema)
    subset_matches = lookup_join(
        entries, subsets.select("signature").distinct(), ["signature"], "left_semi"
    )
    list_stats = subset_matches.groupBy("signature").agg(
        expr("count_if(whole) AS wholes"),
        expr("count_if(NOT whole) AS deletions"),
        expr("min(node) AS least_node"),
    )
    return lookup_join(
        entries, list_stats.where("wholes + deletions > 1"), ["signature"]
    )


def _build_index_entries(
    index: Segmentation, with_deletions: bool, batches: Batches
) -> Batches:
    """Yield a row per segment subset and, if ``with_deletions`` is set, per one-deletion variant.

    ``spare`` is the number of probe steps a set may skip.
    """
    for batch in batches:
        chunk_ids = np.cumsum(batch["size"].to_numpy()) // (_SIGNATURE_BATCH_SIZE // 4)
        for start, count in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)[1:],
            strict=True,
        ):
            rows = pa.table(batch.slice(start, count))
            shingles = Lists.from_arrow(rows["shingles"])
            placement = index.place(shingles.sizes)
            in_lower_band, in_own_band = (
                rows[flag].to_numpy()[placement.row] for flag in ("as_guest", "at_home")
            )
            placement = placement.where(
                np.where(placement.is_guest, in_lower_band, in_own_band)
            )
            subsets, elements, element_subset_idx = compute_segment_signatures(
                Lists(shingles.values.view(np.uint64), shingles.bounds), placement
            )
            subset_idx = np.arange(len(subsets.values))
            signatures = subsets.values
            if with_deletions:
                subset_idx = np.concatenate([subset_idx, element_subset_idx])
                signatures = np.concatenate(
                    [signatures, signatures[element_subset_idx] - elements.values]
                )
            placement_idx = subsets.rows[subset_idx]
            yield pa.record_batch(
                {
                    "node": rows["node"].to_numpy()[placement.row][placement_idx],
                    "band": placement.band.astype(np.int32)[placement_idx],
                    "spare": (2 * placement.segments - placement.steps).astype(
                        np.int32
                    )[placement_idx],
                    "segment": concat_ranges(0, placement.segments).astype(np.int32)[
                        subset_idx
                    ],
                    "whole": np.arange(len(subset_idx)) < len(subsets.values),
                    "signature": signatures.view(np.int64),
                }
            )
        release_freed_memory()


def _allocate_probes(matches: DataFrame) -> DataFrame:
    """Return the lists ``(signature, whole)`` that each node probes after skipping its ``spare`` most expensive steps.

    A segment's first step reads the list of equal subsets. Its second reads the lists of subsets with one element
    added or removed, and never ranks as cheaper than the first. Steps with no matching entries have zero cost.
    ``group`` is the minimum node that shares one of the node's probed signatures.
    """
    whole_probe = expr(
        "struct(if(whole, 1, 2) AS step, true AS whole, wholes - int(whole) AS cost)"
    )
    deletion_probe = expr("struct(2 AS step, false AS whole, deletions AS cost)")
    probe_options = when(col("whole"), array(whole_probe, deletion_probe)).otherwise(
        array(whole_probe)
    )
    segment_window = Window.partitionBy("node", "band", "segment")
    first_cost, second_cost = (
        F.sum(expr(f"if(step = {step}, cost, 0)")).over(segment_window)
        for step in (1, 2)
    )
    rank_window = Window.partitionBy("node", "band").orderBy(
        desc("step_cost"), "segment", desc("step")
    )
    return (
        matches.repartition("node")
        .select(
            "node",
            "band",
            "spare",
            "segment",
            "signature",
            "least_node",
            inline(probe_options),
        )
        .withColumn(
            "step_cost",
            when(col("step") == 1, first_cost).otherwise(
                greatest(first_cost, second_cost)
            ),
        )
        .withColumn("rank", dense_rank().over(rank_window))
        .where("rank > spare AND cost > 0")
        .select(
            "node",
            "signature",
            "whole",
            F.min("least_node").over(Window.partitionBy("node")).alias("group"),
        )
    )


def _build_candidate_groups(matches: DataFrame, probes: DataFrame) -> DataFrame:
    """Return, per node, the groups that it ``probes`` and the groups that it is ``listed`` in.

    A matching pair is found from both sides, so a node with no probes has no match, whichever lists contain it.
    """
    list_keys = ["signature", "whole"]
    probed_lists = probes.groupBy(*list_keys).agg(F.min("group").alias("group"))

    def collect_groups(entries: DataFrame, name: str) -> DataFrame:
        with_group = lookup_join(
            entries.select("node", *list_keys), probed_lists, list_keys
        )
        return with_group.groupBy("node").agg(collect_set("group").alias(name))

    return collect_groups(probes, "probes").join(
        collect_groups(matches, "listed"), "node"
    )


def _verify_candidates(
    groups: DataFrame, sets: DataFrame, threshold: Fraction, materialize: Materializer
) -> DataFrame:
    nodes = groups.join(sets.select("node", "copies", "size", "shingles"), "node")
    first_group = array_min("probes")
    large_cliques = materialize(
        linking.find_large_cliques(groups.withColumn("clique", first_group))
    )
    if large_cliques.isEmpty():
        return _compare_sets(
            nodes.withColumn("clique", lit(None).cast("long")), threshold, materialize
        )
    clique_nodes = lookup_join(
        nodes.withColumn("clique", first_group),
        broadcast_if_small(large_cliques),
        ["clique"],
    )
    cliques = materialize(_find_nodes_near_centre(clique_nodes, threshold))
    pairwise_links = _compare_sets(
        nodes.join(cliques.drop("copies"), "node", "left"), threshold, materialize
    )
    return pairwise_links.union(linking.build_clique_links(cliques))


def _find_nodes_near_centre(clique_nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the nodes within half a link's maximum Jaccard distance of their clique's majority shingle set."""
    centres = (
        clique_nodes.where(linking.is_in_centre_sample())
        .select("clique", explode("shingles").alias("shingle"))
        .groupBy("clique", "shingle")
        .count()
        .withColumn("most", F.max("count").over(Window.partitionBy("clique")))
        .where("2 * count > most")
        .groupBy("clique")
        .agg(collect_list("shingle").alias("centre"))
    )
    min_similarity = (1 + threshold) / 2
    return (
        lookup_join(clique_nodes, centres, ["clique"])
        .withColumn(
            "common",
            prevent_filter_pushdown(
                size(array_intersect("shingles", "centre")).cast("long")
            ),
        )
        .where(
            f"{min_similarity.denominator} * common >= {min_similarity.numerator} * (size + size(centre) - common)"
        )
        .select("node", "copies", "clique")
    )


def _compare_sets(
    nodes: DataFrame, threshold: Fraction, materialize: Materializer
) -> DataFrame:
    members = nodes.withColumn(
        "group", explode(array_union("probes", "listed"))
    ).selectExpr(
        "*",
        "array_contains(probes, group) AS left",
        "array_contains(listed, group) AS right",
    )
    tiles = linking.assign_tiles(members, materialize).groupBy(*TILE_COLUMNS)
    return tiles.applyInArrow(lambda tile: _verify_tile(tile, threshold), LINKS_SCHEMA)


def _verify_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link a tile's sets. Each pair is counted only in the lowest group where its larger node id probes the other."""
    nodes = tile["node"].to_numpy()
    group = tile["group"][0].as_py()
    sets, probes, listed = (
        Lists.from_arrow(tile[name]) for name in ("shingles", "probes", "listed")
    )
    earlier_probes = probes.where(probes.values < group)
    earlier_lists = listed.where(listed.values < group)
    numerator = threshold.numerator
    denominator = threshold.denominator

    def are_linked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_canonical = nodes[left, None] > nodes[right]
        is_canonical &= (
            _intersection_sizes(earlier_probes.take(left), earlier_lists.take(right))
            == 0
        )
        if not is_canonical.any():
            return is_canonical
        margin = np.multiply(
            _intersection_sizes(sets.take(left), sets.take(right)),
            numerator + denominator,
            dtype=np.int64,
        )
        margin -= numerator * sets.sizes[left, None]
        return is_canonical & (margin >= numerator * sets.sizes[right])

    links = summarize_links(tile, are_linked)
    if tile.nbytes > _LARGE_TILE_BYTES:
        release_freed_memory()
    return links


def _intersection_sizes(left: Lists, right: Lists) -> np.ndarray:
    """Compute the intersection size of each left set with each right set by multiplying 0/1 matrices."""
    counts = np.zeros((len(left.sizes), len(right.sizes)), np.int32)
    if not len(left.values) or not len(right.values):
        return counts
    distinct, value_ids = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    ids_by_side = np.split(value_ids, [len(left.values)])
    is_shared = np.logical_and(
        *(np.bincount(side_ids, minlength=len(distinct)) for side_ids in ids_by_side)
    )
    column_idx = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    coords = [
        (sets.rows, column_idx[side_ids])
        for sets, side_ids in zip((left, right), ids_by_side, strict=True)
    ]
    n_columns = is_shared.sum()
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        end = min(start + _COLUMN_BATCH_SIZE, n_columns)
        matrices = [
            np.zeros((n_rows, end - start), np.float32) for n_rows in counts.shape
        ]
        for matrix, (rows, columns) in zip(matrices, coords, strict=True):
            in_batch = (columns >= start) & (columns < end)
            matrix[rows[in_batch], columns[in_batch] - start] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int32)
    return counts
