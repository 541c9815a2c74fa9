import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from bagwarden.llm import queries
from bagwarden.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    plan_mix,
    compute_word_counts,
)
from tests.llm import corpus
from tests.llm.corpus import collect_multiset, create_documents_df, generate_text
from tests.support import executed_plan


def compute_water_filling_targets(
    sizes: dict, weights: dict, max_epochs: int = 3
) -> dict:
    targets, budget = {}, Fraction(sum(sizes.values()))
    while remaining_weight := sum(
        weights[source] for source in sizes if source not in targets
    ):
        shares = {
            source: budget * weights[source] / remaining_weight
            for source in sizes
            if source not in targets
        }
        clamped = {
            source: max_epochs * sizes[source]
            for source in shares
            if shares[source] > max_epochs * sizes[source]
        }
        targets |= clamped or shares
        budget -= sum(clamped.values())
    return {source: float(target) for source, target in targets.items()}


def in_turn(sources) -> dict:
    return dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )


def skewed_rows() -> list[tuple]:
    rng = random.Random(0)
    counts = {
        "": 1,
        "A": 3,
        "B": 600,
        "a": 40,
        "b": 45,
        "é": 100,
        "￿": 80,
        "😀": 10,
        None: 30,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 60)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        *((*row, "B") for row in corpus.make_edge_case_rows()),
        (20_000, None, "wordless"),
    ]


def plan_and_apply_mix(documents_df, **options):
    sizes_df = compute_word_counts(documents_df)
    plan_df = plan_mix(sizes_df, assign_cyclic_weights(sizes_df, [5, 2, 1]), **options)
    return plan_df, apply_mix(documents_df, plan_df)


def test_targets_match_brute_force_and_mix_is_within_tolerance(spark, many_tasks):
    rows = skewed_rows()
    sizes = defaultdict(int)
    sampled_words = Counter()
    for _, text, source in rows:
        sizes[source] += len(corpus.tokenize(text))
    documents_df = corpus.with_colliding_columns(create_documents_df(spark, rows))
    plan_df, mixed_df = plan_and_apply_mix(documents_df)
    targets = compute_water_filling_targets(sizes, in_turn(sizes))
    assert dict(plan_df.select("source", "target").collect()) == pytest.approx(targets)
    assert (
        3
        < sum(targets[source] == 3 * size for source, size in sizes.items())
        < len(sizes)
    )

    output_counts = collect_multiset(mixed_df, "doc_id", "text", "source")
    for row, input_count in Counter(rows).items():
        epochs = int(targets[row[2]] // max(sizes[row[2]], 1))
        assert output_counts[row] in (
            input_count * epochs,
            input_count * min(epochs + 1, 3),
        )
        sampled_words[row[2]] += output_counts[row] * len(corpus.tokenize(row[1]))
    max_doc_words = {
        source: max(len(corpus.tokenize(row[1])) for row in rows if row[2] == source)
        for source in sizes
    }
    assert all(
        abs(sampled_words[source] - target) <= max_doc_words[source] / 2
        for source, target in targets.items()
    )
    assert mixed_df.columns == documents_df.columns
    assert corpus.preserves_colliding_columns(mixed_df)


def test_sample_depends_on_seed_not_row_order_or_partitioning(spark):
    rows = skewed_rows()
    baseline = collect_multiset(
        plan_and_apply_mix(create_documents_df(spark, rows, 1))[1]
    )
    assert (
        collect_multiset(
            plan_and_apply_mix(create_documents_df(spark, rows[::-1], 7))[1]
        )
        == baseline
    )
    assert (
        collect_multiset(
            plan_and_apply_mix(create_documents_df(spark, rows, 1), seed=1)[1]
        )
        != baseline
    )


def test_excess_budget_caps_weighted_sources_at_max_epochs(spark):
    documents_df = create_documents_df(
        spark, [(1, "a b", "x"), (2, "c", "y"), (3, "d", "zero"), (4, "e", "unlisted")]
    )
    weights_df = spark.sql(
        "VALUES ('x', 1.0), ('y', 0.1), ('zero', 0.0), ('absent', 9.0) AS given (source, weight)"
    )
    plan_df = plan_mix(
        compute_word_counts(documents_df), weights_df, share=100, max_epochs=2
    )
    assert collect_multiset(apply_mix(documents_df, plan_df), "doc_id") == {
        (1,): 2,
        (2,): 2,
    }


def test_empty_input_returns_no_rows(spark):
    plan_df, mixed_df = plan_and_apply_mix(create_documents_df(spark, []))
    assert plan_df.count() == mixed_df.count() == 0


def test_query_meets_targets_without_python_udfs(spark, sample_dir):
    result_df = queries.source_mix(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", executed_plan(result_df))
    source_totals = (
        result_df.groupBy("source", "source_size", "target")
        .sum("size", "taken")
        .collect()
    )
    sizes = {source: size for source, _, _, size, _ in source_totals}
    targets = compute_water_filling_targets(sizes, in_turn(sizes))
    for source, source_size, target, size, sampled_words in source_totals:
        assert (source_size, target) == (size, pytest.approx(targets[source]))
        assert sampled_words == pytest.approx(target, rel=0.1)
