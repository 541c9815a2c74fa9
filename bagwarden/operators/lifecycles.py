"""File lifecycles across a bag's audit runs: presence, versions and renames."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, desc, expr, inline

from bagwarden.functions.checksums import EMPTY_FILE_MD5
from bagwarden.operators.runs import (
    get_distinct_runs,
    build_file_states,
    filter_records_with_run_key,
    explode_file_states,
)
from bagwarden.operators.skew import lookup_join
from bagwarden.schemas import BAG_KEY, FILE_KEY, RUN_KEY
from bagwarden.session import materialize, write_work_table

_CONTENT_KEY = [*BAG_KEY, "file_md5sum"]


def file_presence(records: DataFrame) -> DataFrame:
    """Classify each file as ``present``, ``unhashed`` or ``absent`` in each run of its bag."""
    file_records = filter_records_with_run_key(records).where("file_name IS NOT NULL")
    recorded_states = (
        file_records.groupBy(*FILE_KEY, "fixity_date")
        .agg(F.max("file_md5sum").alias("file_md5sum"))
        .withColumn("state", expr("if(file_md5sum IS NULL, 'unhashed', 'present')"))
    )
    return (
        lookup_join(
            file_records.select(*FILE_KEY).distinct(),
            get_distinct_runs(records),
            BAG_KEY,
        )
        .join(recorded_states, [*FILE_KEY, "fixity_date"], "left")
        .selectExpr(
            *FILE_KEY,
            "fixity_date",
            "coalesce(state, 'absent') AS state",
            "file_md5sum",
        )
    )


def file_lifecycles(records: DataFrame) -> DataFrame:
    """Summarize every file ever audited: first and last seen dates, change counts, and whether it is current."""
    return build_file_states(records).selectExpr(
        *FILE_KEY,
        "states[0].fixity_date AS first_seen",
        "element_at(states, -1).fixity_date AS last_seen",
        "bigint(size(states)) AS runs_seen",
        "bigint(size(array_distinct(states.file_md5sum))) AS contents",
        "element_at(states, -1).file_md5sum AS last_md5sum",
        "bigint(size(filter(states, (s, i) -> NOT s.next_date <=> get(states, i + 1).fixity_date))) AS disappearances",
        "element_at(states, -1).next_date IS NULL AS is_current",
    )


def build_file_version_intervals(records: DataFrame) -> DataFrame:
    """Return one row per span of consecutive runs in which a file kept its MD5. ``valid_to`` is null if current."""

    def filter_boundary_states(offset: int) -> Column:
        neighbour_sql = f"get(states, i + {offset})"
        same_interval_sql = f"{neighbour_sql}.run_no <=> s.run_no + {offset} AND {neighbour_sql}.file_md5sum = s.file_md5sum"
        return expr(f"filter(states, (s, i) -> NOT ({same_interval_sql}))")

    intervals = arrays_zip(
        filter_boundary_states(-1).alias("first"),
        filter_boundary_states(1).alias("last"),
    )
    return (
        build_file_states(records)
        .select(*FILE_KEY, inline(intervals))
        .selectExpr(
            *FILE_KEY,
            "first.fixity_date AS valid_from",
            "first.file_md5sum",
            "last.fixity_date AS last_confirmed",
            "last.next_date AS valid_to",
            "last.run_no - first.run_no + 1L AS runs",
        )
    )


def detect_file_moves(records: DataFrame) -> DataFrame:
    """Detect renames: an MD5 removed from exactly one file name and added under exactly one other in the same run."""
    move_endpoints = expr("""stack(2,
        if(gone, next_date, NULL), file_name, NULL,
        if(arrived, fixity_date, NULL), NULL, file_name) AS (move_date, old_name, new_name)
    """)
    return (
        explode_file_states(build_file_states(records))
        .where(expr("gone OR arrived") & (col("file_md5sum") != EMPTY_FILE_MD5))
        .select(*_CONTENT_KEY, move_endpoints)
        .where("move_date IS NOT NULL")
        .groupBy(*BAG_KEY, col("move_date").alias("fixity_date"), "file_md5sum")
        .agg(
            F.max("old_name").alias("old_name"),
            F.max("new_name").alias("new_name"),
            expr("count(old_name) = 1 AND count(new_name) = 1").alias("unambiguous"),
        )
        .where("unambiguous")
        .drop("unambiguous")
    )


def resolve_file_move_chains(moves: DataFrame) -> DataFrame:
    """Resolve each move to the final name and date of its rename chain.

    Uses pointer jumping: each move points to the next move it hasn't followed yet, and each iteration doubles
    the distance covered, so a chain of n moves takes about log2(n) iterations.
    """
    chains = materialize(_init_move_chains(moves))
    while not chains.where("onward IS NOT NULL").isEmpty():
        chains = write_work_table(_extend_chains(chains))
    return chains.select(
        *RUN_KEY, "file_md5sum", "old_name", "final_name", "final_date", "moves"
    )


def _init_move_chains(moves: DataFrame) -> DataFrame:
    """Create a chain of length one per move, with ``onward`` set to the date of the next move from its new name."""
    latest_first_window = Window.partitionBy(*_CONTENT_KEY, "name").orderBy(
        desc("fixity_date")
    )
    return (
        moves.selectExpr(
            "*", "stack(2, old_name, true, new_name, false) AS (name, leaves)"
        )
        .withColumn(
            "onward",
            F.min(expr("if(leaves, fixity_date, NULL)")).over(latest_first_window),
        )
        .where("NOT leaves")
        .withColumns({"final_name": col("new_name"), "final_date": col("fixity_date")})
        .selectExpr(
            *_CONTENT_KEY,
            "fixity_date",
            "old_name",
            "final_name",
            "final_date",
            "1L AS moves",
            "onward",
        )
    )


def _extend_chains(chains: DataFrame) -> DataFrame:
    """Extend each unresolved chain with the chain that its ``onward`` date points to."""
    successors = chains.selectExpr(
        *_CONTENT_KEY,
        "fixity_date AS onward",
        "struct(final_name, final_date, moves, onward) AS rest",
    )
    extended = chains.join(successors, [*_CONTENT_KEY, "onward"]).selectExpr(
        *_CONTENT_KEY,
        "fixity_date",
        "old_name",
        "rest.final_name",
        "rest.final_date",
        "moves + rest.moves AS moves",
        "rest.onward",
    )
    return chains.where("onward IS NULL").unionByName(extended)
