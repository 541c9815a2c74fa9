"""Content-based clustering and similarity search for bags."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    struct,
    when,
)

from bagwarden.functions.checksums import to_hex
from bagwarden.functions.columns import set_fingerprint
from bagwarden.operators.bags import with_strict_bag
from bagwarden.operators.components import connected_components
from bagwarden.operators.skew import lookup_join
from bagwarden.schemas import BAG_KEY
from bagwarden.session import materialize


def _get_distinct_bag_md5s(listing: DataFrame) -> DataFrame:
    """Return the distinct MD5s in each bag. Empty files and files without a valid MD5 appear as null."""
    md5 = when(col("size") > 0, to_hex("md5_hash"))
    return materialize(
        with_strict_bag(listing).select(*BAG_KEY, md5.alias("md5")).distinct()
    )


def bag_families(listing: DataFrame) -> DataFrame:
    """Return each bag with the minimum bag key and the size of its cluster.

    A cluster (``family``) is a connected component of bags linked by shared content. Bags that share an MD5 are
    linked to a single hub, which gives the same components as linking every pair.
    """
    bag_md5s = _get_distinct_bag_md5s(listing)
    nodes = materialize(
        bag_md5s.select(*BAG_KEY)
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )
    node_md5s = lookup_join(bag_md5s.where("md5 IS NOT NULL"), nodes, BAG_KEY).select(
        "md5", "node"
    )
    hubs = (
        node_md5s.groupBy("md5")
        .agg(F.min("node").alias("hub"), count("*").alias("n"))
        .where("n > 1")
    )
    labels = connected_components(
        lookup_join(node_md5s, hubs, ["md5"]).selectExpr("hub AS a", "node AS b")
    )

    members = materialize(
        nodes.join(labels, "node", "left").selectExpr(
            *BAG_KEY, "coalesce(component, node) AS family"
        )
    )
    clusters = members.groupBy("family").agg(
        F.min(struct(*BAG_KEY)).alias("head"), count("*").alias("size")
    )
    return lookup_join(members, clusters, ["family"]).selectExpr(
        *BAG_KEY,
        "head.bucket AS family_bucket",
        "head.bag AS family_bag",
        "size AS family_size",
    )


def find_similar_bags(listing: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return all pairs of bags whose MD5 sets have an exact Jaccard ``similarity`` of at least ``threshold``.

    Identical sets are deduplicated before the search, which uses prefix filtering (Xiao, Wang, Lin and Yu,
    WWW 2008): similar sets must share one of their rarest members, so a file found in every bag, such as
    a licence, generates no candidate pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    bag_md5s = _get_distinct_bag_md5s(listing).where("md5 IS NOT NULL")
    fingerprints = materialize(
        bag_md5s.groupBy(*BAG_KEY).agg(set_fingerprint("md5").alias("set"))
    )
    set_members = (
        lookup_join(bag_md5s, fingerprints, BAG_KEY).select("set", "md5").distinct()
    )

    identical_pairs = (
        fingerprints.groupBy("set")
        .count()
        .where("count > 1")
        .selectExpr("set AS set_a", "set AS set_b", "1D")
    )
    pairs = _find_similar_sets(
        set_members, Fraction(threshold).limit_denominator(10_000)
    ).union(identical_pairs)
    for side in ("a", "b"):
        bags_by_set = fingerprints.select(
            col("set").alias(f"set_{side}"), struct(*BAG_KEY).alias(side)
        )
        pairs = lookup_join(pairs, bags_by_set, [f"set_{side}"])
    return (
        pairs.where("set_a != set_b OR a < b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "similarity")
        .select("a.*", "b.*", "similarity")
        .toDF("bucket_a", "bag_a", "bucket_b", "bag_b", "similarity")
    )


def _find_similar_sets(set_members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs ``set_a < set_b`` that meet the threshold. Fingerprints sort by set size (``rows``) first."""
    md5_frequencies = (
        set_members.groupBy("md5").agg(count("*").alias("holders")).where("holders > 1")
    )
    shared_members = materialize(lookup_join(set_members, md5_frequencies, ["md5"]))

    # "reach" is an upper bound on the overlap of two sets whose rarest shared member has this frequency.
    frequency_window = Window.partitionBy("set").orderBy(desc("holders"))
    prefix_bounds = (
        shared_members.groupBy("set", "holders")
        .count()
        .select("set", "holders", F.sum("count").over(frequency_window).alias("reach"))
        .where(_meets_ratio_threshold("reach", threshold, "set.rows"))
    )
    probe_prefixes = lookup_join(shared_members, prefix_bounds, ["set", "holders"])
    min_overlap_ratio = threshold / (1 + threshold)
    index_prefixes = probe_prefixes.where(
        _meets_ratio_threshold("reach", 2 * min_overlap_ratio, "set.rows")
    )
    candidates = (
        index_prefixes.selectExpr("md5", "set AS set_a", "reach AS reach_a")
        .join(
            probe_prefixes.selectExpr("md5", "set AS set_b", "reach AS reach_b"), "md5"
        )
        .where("set_a < set_b")
        .where(
            _meets_ratio_threshold(
                "least(reach_a, reach_b)", min_overlap_ratio, "set_a.rows + set_b.rows"
            )
        )
        .select("set_a", "set_b")
        .distinct()
    )
    return (
        lookup_join(
            candidates, shared_members.selectExpr("set AS set_a", "md5"), ["set_a"]
        )
        .join(
            shared_members.selectExpr("set AS set_b", "md5"),
            ["set_b", "md5"],
            "left_semi",
        )
        .groupBy("set_a", "set_b")
        .agg(count("*").alias("common"))
        .where(
            _meets_ratio_threshold(
                "common", min_overlap_ratio, "set_a.rows + set_b.rows"
            )
        )
        .selectExpr(
            "set_a",
            "set_b",
            "common / (set_a.rows + set_b.rows - common) AS similarity",
        )
    )


def _meets_ratio_threshold(
    count_sql: str, min_ratio: Fraction, total_sql: str
) -> Column:
    """Check ``count_sql >= min_ratio * total_sql`` in integers, so rounding can't drop pairs at the threshold."""
    return expr(
        f"({count_sql}) * {min_ratio.denominator} >= ({total_sql}) * {min_ratio.numerator}"
    )
