"""Mix data sources to target weights with capped water-filling, using only DataFrame functions.

A mix plan has one row per source, so applying it never shuffles document text unless there are too many sources
to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from bagwarden.llm.frames import unique_column_name
from bagwarden.operators.skew import broadcast_if_small, with_running_total
from bagwarden.session import write_work_table

MAX_EPOCHS = 3
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_word_counts(documents: DataFrame) -> DataFrame:
    """Materialize the ``doc_id``, ``source`` and word count (``size``) of every row. Null text counts as 0 words."""
    word_count = coalesce(
        regexp_count(col("text").cast("string"), lit(_WORD_PATTERN)), lit(0)
    ).cast("long")
    columns = (
        col("doc_id").cast("long"),
        col("source").cast("string"),
        word_count.alias("size"),
    )
    return write_work_table(documents.select(*columns))


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = sizes.select("source", isnull("source").alias("is_null")).distinct()
    ranked = with_running_total(sources, [], ["is_null", "source"], lit(1), "rank")
    weights = array(*(lit(float(weight)) for weight in cycle))
    return ranked.select(
        "source", weights[(col("rank") % len(cycle)).cast("int")].alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Build a plan that samples ``share`` times the total of ``sizes`` (``doc_id, source, size``) by ``weights``.

    Each source's ``target`` is capped at ``max_epochs`` times its ``source_size``, and the excess is redistributed to
    the other sources by weight. If all are capped, the mix is smaller than requested. Every document is included
    ``whole_epochs`` times. To fill the remainder, documents are sampled in seeded order while they fit (up to
    ``last_draw``), followed by the one that best fills the gap (``closing_draw``). Documents are never truncated.

    Null is treated as a separate source, sources without a positive weight get a zero target, and null sizes count as
    0. Duplicate rows are all counted; rows in a source with the same ID, including null, are sampled together. Ties go
    to the earlier draw. The result depends only on the input rows and the seed. Empty input yields an empty plan.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "the share must not be negative, and at least one epoch must be allowed"
        )
    sizes = sizes.select(
        "source",
        _sampling_hash(lit(seed)).alias("draw"),
        coalesce("size", lit(0)).alias("size"),
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = _join_on_source(
        totals, weights.groupBy("source").agg(F.max("weight").alias("weight")), "given"
    )
    weight = greatest(col("given.weight").cast("double"), lit(0.0)).alias("weight")
    sources = write_work_table(weighted.select("source", "source_size", weight))

    size_cap = (col("source_size") * max_epochs).cast("double")
    targets = (
        sources.withColumn(
            "target",
            least(
                size_cap,
                col("weight") * _solve_size_per_weight(sources, size_cap, share),
            ),
        )
        .withColumn(
            "whole_epochs",
            coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int"),
        )
        .withColumn("rest", expr("target - whole_epochs * source_size"))
    )
    plan = _join_on_source(
        targets,
        _find_remainder_cutoffs(
            sizes, targets.where("rest > 0").select("source", "rest")
        ),
        "drawn",
    )
    plan_columns = (
        "source",
        "source_size",
        "weight",
        "target",
        "whole_epochs",
        "drawn.last_draw",
        "drawn.closing_draw",
    )
    return write_work_table(
        plan.select(*plan_columns, lit(seed).cast("long").alias("seed"))
    )


def with_repetitions(df: DataFrame, plan: DataFrame, name: str = "mix") -> DataFrame:
    """Add or replace struct column ``name`` with the row's ``repetitions`` and its source's ``source_size`` and
    ``target``. ``df`` must have ``doc_id`` and ``source``. Sources missing from the plan get 0 repetitions.
    """
    plan_col = unique_column_name(df, f"planned_{name}")
    source_plan = col(plan_col)
    draw = _sampling_hash(source_plan.seed)
    extra_repetition = when(
        (draw <= source_plan.last_draw) | (draw == source_plan.closing_draw), 1
    ).otherwise(0)
    repetitions = coalesce(source_plan.whole_epochs + extra_repetition, lit(0)).alias(
        "repetitions"
    )
    mix = struct(
        repetitions,
        source_plan.source_size.alias("source_size"),
        source_plan.target.alias("target"),
    )
    return (
        _join_on_source(df, broadcast_if_small(plan), plan_col)
        .withColumn(name, mix)
        .drop(plan_col)
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each document as many times as the plan specifies, with all columns unchanged."""
    mix_col = unique_column_name(documents, "mix")
    copy_col = unique_column_name(documents, "copy")
    copies = explode(array_repeat(lit(0), col(mix_col).repetitions))
    return (
        with_repetitions(documents, plan, mix_col)
        .withColumn(copy_col, copies)
        .drop(mix_col, copy_col)
    )


def _sampling_hash(seed: Column) -> Column:
    return xxhash64(seed.cast("long"), col("doc_id").cast("long"))


def _join_on_source(
    df: DataFrame, lookup_df: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Null-safe join on ``source``, adding the matching ``lookup_df`` row as struct column ``name``."""
    struct_df = lookup_df.select(struct(*lookup_df.columns).alias(name))
    return df.join(struct_df, col("source").eqNullSafe(col(name).source), how)


def _solve_size_per_weight(sources: DataFrame, size_cap: Column, share: float) -> float:
    """Find the size per unit of weight that allocates the full budget, with each source capped at ``size_cap``.

    Each iteration caps the saturated sources and redistributes the remaining budget, so the value never decreases.
    """
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight >= size_cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, size_cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_estimate = (
            (share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate


def _find_remainder_cutoffs(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find each source's ``last_draw`` that fits in ``rest`` and the later ``closing_draw`` that best fills the gap."""
    draws = sizes.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    candidates = with_running_total(draws, ["source"], ["draw"], col("size"), "before")
    candidates = write_work_table(
        _join_on_source(
            candidates, broadcast_if_small(remainders), "wanted", "inner"
        ).selectExpr("source", "draw", "size", "wanted.rest - before AS room")
    )
    cutoffs = candidates.groupBy("source").agg(
        expr("max(draw) FILTER (WHERE size <= room) AS last_draw"),
        expr("max(room) FILTER (WHERE size > room) AS gap"),
    )
    error_key = struct(F.abs(col("size") - col("fit.gap")), "draw")
    reduces_error = expr("size > room AND size > 0 AND size < 2 * fit.gap")
    return (
        _join_on_source(
            candidates, broadcast_if_small(write_work_table(cutoffs)), "fit"
        )
        .groupBy("source", col("fit.last_draw").alias("last_draw"))
        .agg(F.min(when(reduces_error, error_key)).draw.alias("closing_draw"))
    )
