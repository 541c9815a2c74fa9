"""Operations on the directory tree derived from flat object names.

Objects are first aggregated by their immediate directory, so only directories are exploded into ancestors.
"""

import hashlib
from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    left,
    length,
    lit,
    locate,
    posexplode,
    substr,
    substring_index,
)

from bagwarden.functions import names
from bagwarden.functions.checksums import to_hex
from bagwarden.functions.unicode import normal_forms
from bagwarden.operators.digests import (
    MAX_LINES_IN_MEMORY,
    digest_groups,
    digest_small_groups,
)
from bagwarden.operators.listing import deduplicate_objects
from bagwarden.operators.skew import lookup_join
from bagwarden.schemas import OBJECT_KEY
from bagwarden.session import materialize, write_work_table
from bagwarden.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

DIRECTORY_KEY = ["bucket", "prefix"]
DEEP_SUBTREE_DEPTH = 12


def list_prefixes(listing: DataFrame) -> DataFrame:
    """Return every directory in each bucket, with its ``parent`` and ``depth``."""
    return (
        listing.select("bucket", names.directory_of("name").alias("directory"))
        .distinct()
        .select(
            "bucket",
            posexplode(names.ancestor_directories("directory")).alias(
                "depth", "prefix"
            ),
        )
        .where("depth > 0")
        .distinct()
        .select(
            *DIRECTORY_KEY,
            names.parent_directory("prefix").alias("parent"),
            col("depth").cast("long"),
        )
    )


def list_subdirectories(listing: DataFrame, prefix: str = "") -> DataFrame:
    """Return the directories that listing ``prefix`` with the delimiter ``/`` would show in each bucket."""
    delimiter_pos = locate("/", "name", len(prefix) + 1)
    nested_objects = listing.where(col("name").startswith(prefix) & (delimiter_pos > 0))
    return nested_objects.select(
        "bucket", left("name", delimiter_pos).alias("prefix")
    ).distinct()


def directory_usage(listing: DataFrame, archived: DataFrame) -> DataFrame:
    """Return recursive totals of live and archived objects and bytes for each directory."""
    metric_cols = ["live_objects", "live_bytes", "archived_versions", "archived_bytes"]
    sum_exprs = [F.sum(name).alias(name) for name in metric_cols]
    live = deduplicate_objects(listing, "size").selectExpr(
        *OBJECT_KEY, "1L", "size", "0L", "0L"
    )
    return (
        live.union(archived.selectExpr(*OBJECT_KEY, "0L", "0L", "1L", "size"))
        .toDF(*OBJECT_KEY, *metric_cols)
        .groupBy("bucket", names.directory_of("name").alias("directory"))
        .agg(*sum_exprs)
        .withColumn("prefix", explode(names.ancestor_directories("directory")))
        .groupBy(*DIRECTORY_KEY)
        .agg(*sum_exprs)
    )


def directory_digests(
    listing: DataFrame, max_lines: int = MAX_LINES_IN_MEMORY
) -> DataFrame:
    """Build a Merkle tree: each directory's digest covers its objects' MD5s and its subdirectories' digests.

    Levels are computed bottom-up. Objects are first written out by depth, so each is read only once.
    Because every level needs a separate step, subtrees rooted at ``DEEP_SUBTREE_DEPTH`` are instead hashed
    in a single pass, provided that none has more than ``max_lines`` objects.
    """
    checksum = coalesce(to_hex("md5_hash"), lit("-"))
    object_lines = deduplicate_objects(listing, "md5_hash").select(
        "bucket",
        names.directory_of("name").alias("prefix"),
        _format_entry_line(names.last_segment("name"), checksum).alias("line"),
        names.path_depth("name").alias("depth"),
    )
    object_lines = write_work_table(object_lines, "depth")

    parent = names.parent_directory("prefix")
    subdirectory_line = _format_entry_line(
        substr("prefix", length(parent) + 1), col("digest")
    )
    level_digests: list[DataFrame] = []
    max_entries_by_depth = _get_max_entries_by_depth(object_lines)
    if max_entries_by_depth[0][0] > DEEP_SUBTREE_DEPTH:
        subtree_root = substring_index("prefix", "/", DEEP_SUBTREE_DEPTH)
        subtrees = object_lines.where(col("depth") >= DEEP_SUBTREE_DEPTH).groupBy(
            "bucket", subtree_root
        )
        if subtrees.count().where(col("count") > max_lines).isEmpty():
            schema = "bucket string, prefix string, entries long, digest string"
            level_digests.append(
                materialize(subtrees.applyInArrow(_digest_subtree, schema))
            )
            max_entries_by_depth = max_entries_by_depth[-DEEP_SUBTREE_DEPTH:]
    for depth, max_entries in max_entries_by_depth:
        lines = object_lines.where(f"depth = {depth}").drop("depth")
        if level_digests:
            children = level_digests[-1].where(names.path_depth("prefix") == depth + 1)
            lines = lines.union(children.select("bucket", parent, subdirectory_line))
        if max_entries <= max_lines:
            level_digests.append(
                materialize(digest_small_groups(lines, DIRECTORY_KEY, "line"))
            )
        else:
            level_digests.append(
                materialize(digest_groups(lines, DIRECTORY_KEY, "line", max_lines))
            )
    return reduce(DataFrame.union, level_digests)


def _format_entry_line(name: Column, checksum: Column) -> Column:
    return concat(name, lit("\t"), checksum, lit("\n"))


def _digest_subtree(objects: pa.Table) -> pa.Table:
    """Compute the digests of one directory at ``DEEP_SUBTREE_DEPTH`` and all its descendants."""
    lines_by_depth = defaultdict(lambda: defaultdict(list))
    for row in objects.to_pylist():
        lines_by_depth[row["depth"]][row["prefix"]].append(row["line"])
    bucket = objects["bucket"][0].as_py()
    digest_rows = []
    for depth in range(max(lines_by_depth), DEEP_SUBTREE_DEPTH - 1, -1):
        for prefix, lines in lines_by_depth[depth].items():
            digest = hashlib.md5(
                "".join(sorted(lines)).encode(), usedforsecurity=False
            ).hexdigest()
            parent, _, name = prefix[:-1].rpartition("/")
            lines_by_depth[depth - 1][f"{parent}/"].append(f"{name}/\t{digest}\n")
            digest_rows.append(
                {
                    "bucket": bucket,
                    "prefix": prefix,
                    "entries": len(lines),
                    "digest": digest,
                }
            )
    return pa.Table.from_pylist(digest_rows)


def _get_max_entries_by_depth(object_lines: DataFrame) -> list[tuple[int, int]]:
    """Return each depth with the entry count of its largest directory, from the maximum depth down to 0."""
    parents = list_prefixes(object_lines.selectExpr("bucket", "prefix AS name")).select(
        "bucket", "parent"
    )
    entry_counts = (
        object_lines.select(*DIRECTORY_KEY)
        .union(parents)
        .groupBy(*DIRECTORY_KEY)
        .count()
    )
    max_entries_by_depth = (
        entry_counts.groupBy(names.path_depth("prefix")).max("count").collect()
    )
    return sorted(map(tuple, max_entries_by_depth), reverse=True) or [(0, 0)]


def name_collisions(listing: DataFrame) -> DataFrame:
    """Return object names that would collide on a file system that ignores case or Unicode normalization form."""
    objects = deduplicate_objects(listing)
    # ASCII names are already normalized, so they skip the Python UDF and stay in the JVM.
    is_ascii = expr("length(name) = octet_length(name)")
    normalized = materialize(
        objects.where(is_ascii)
        .selectExpr(*OBJECT_KEY, "name AS composed", "lower(name) AS folded_name")
        .union(
            objects.where(~is_ascii)
            .withColumn("forms", normal_forms("name"))
            .select(*OBJECT_KEY, "forms.*")
        )
    )
    group_key = ["bucket", "folded_name"]
    cause = expr("if(min(composed) = max(composed), 'unicode', 'case')")
    collisions = (
        normalized.groupBy(*group_key)
        .agg(count("*").alias("names"), cause.alias("cause"))
        .where("names > 1")
    )
    return lookup_join(normalized, collisions, group_key).select(
        *OBJECT_KEY, "folded_name", "names", "cause"
    )
