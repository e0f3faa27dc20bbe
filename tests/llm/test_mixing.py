import math
import random

import pytest
from pyspark.sql import functions as F

from reelrank.llm import jobs, recipe
from reelrank.llm.mixing import solve_mix, allocate_budget, word_count
from reelrank.sources.tables import constant_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_tuples

SIZES = "doc_id long, source string, size long"
TARGETS = "source string, target double"


def compute_capped_allocations(
    sizes: list[int], weights: list[float], epochs: float = 1.5
) -> list[float]:
    """Allocate by weight, capping each source at twice its size and redistributing the excess."""
    capped = {}
    while True:
        remaining_budget = epochs * sum(sizes) - sum(capped.values())
        uncapped_weight = (
            sum(weight for n, weight in enumerate(weights) if n not in capped)
            or math.inf
        )
        targets = [
            capped.get(n, remaining_budget * weight / uncapped_weight)
            for n, weight in enumerate(weights)
        ]
        if not (
            newly_capped := {
                n: 2 * size for n, size in enumerate(sizes) if targets[n] > 2 * size
            }
        ):
            return targets
        capped |= newly_capped


@pytest.mark.parametrize("epochs", [0.2, 1.5, 1.95, 3])
def test_redistributes_excess_budget_from_capped_sources(spark, epochs):
    sizes = [1000, 10, 0, 300, 300, 77, 5000, 9]
    weights = [3, 1, 2, 3, 3, 0, 1, 2]
    rows = [(n, *source) for n, source in enumerate(zip(sizes, weights))]
    sources_df = constant_table(spark, rows, "n int, source_size long, weight int")
    targets = [
        row[-1] for row in collect_tuples(allocate_budget(sources_df, epochs, 2))
    ]
    assert targets == pytest.approx(compute_capped_allocations(sizes, weights, epochs))


def test_assigns_weights_to_many_sources_in_code_point_order_nulls_last(spark):
    rng = random.Random(5)
    names = [
        *sorted(["", "Z", "é", "\uff5e", "😀", *(f"site{n}" for n in range(3000))]),
        None,
    ]
    sizes = [int(rng.lognormvariate(5, 1.5)) for _ in names]
    sizes_df = constant_table(
        spark, list(zip(range(len(names)), names, sizes)), SIZES
    ).repartition(5)
    assigned_df = (
        recipe.solve_weighted_mix(sizes_df).assign(sizes_df).select("doc_id", "target")
    )
    expected = compute_capped_allocations(
        sizes, [(3, 1, 2)[n % 3] for n in range(len(names))]
    )
    assert [target for _, target in collect_tuples(assigned_df)] == pytest.approx(
        expected
    )


def test_sampling_rates_are_exponentially_tilted_and_copies_meet_targets(spark):
    rng = random.Random(7)
    factors = {
        "tiny": 0.01,
        "less": 0.6,
        "same": 1,
        None: 1.7,
        "most": 2.99,
        "over": 9,
        "none": 0,
    }
    sources = rng.choices(list(factors), k=7000)
    rows = [
        (n, source, int(rng.lognormvariate(4, 1.3))) for n, source in enumerate(sources)
    ]
    source_totals = {
        key: sum(size for _, source, size in rows if source == key) for key in factors
    }
    target_rows = [
        (key, float(source_totals[key] * factor)) for key, factor in factors.items()
    ]
    sizes_df = constant_table(spark, rows, SIZES)
    targets_df = constant_table(spark, target_rows, TARGETS)
    assignments = solve_mix(sizes_df, targets_df, 3).assign(sizes_df).collect()

    for source, factor in factors.items():
        source_rows = [row for row in assignments if row.source == source]
        target = min(factor, 3) * source_totals[source]
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-4
        )
        unclipped_rows = [
            row for row in source_rows if 1e-300 < row.rate < 3 and row.size
        ]
        tilts = [math.log(row.rate) / row.size for row in unclipped_rows]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate)
            for row in source_rows
        )
        tolerance = (
            max((row.size for row in unclipped_rows), default=0) / 2 + 1e-4 * target
        )
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target) <= tolerance
        )

    repartitioned_df = sizes_df.repartition(7)
    repartitioned_assignments = (
        solve_mix(repartitioned_df, targets_df, 3).assign(repartitioned_df).collect()
    )
    assert sorted(repartitioned_assignments) == sorted(assignments)


def test_apply_preserves_columns_and_drops_sources_without_target(spark):
    rows = [
        (n, text, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 200_000])
    ]
    rows += [rows[3], (None, "no id", None, None)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (99, "unwanted", None, "other")])
    )
    sizes_df = docs_df.withColumn("size", word_count("text"))
    mix = solve_mix(sizes_df, constant_table(spark, [(None, 1e9)], TARGETS), 2)
    non_blank_rows = [row for row in rows if (row[1] or "").encode().split()]
    expected_df = with_conflicting_columns(
        make_documents_df(spark, rows + non_blank_rows)
    )
    assert collect_tuples(mix.apply(docs_df, word_count("text"))) == collect_tuples(
        expected_df
    )


def test_job_assigns_weights_round_robin_and_meets_targets_within_tolerance(
    spark, sample_dir
):
    mixed_df = jobs.source_mix(spark, sample_dir)
    totals_df = mixed_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.max("size")
    )
    _, sizes, targets, sampled_sizes, max_doc_sizes = zip(*collect_tuples(totals_df))
    assert targets == pytest.approx(
        compute_capped_allocations(sizes, [(3, 1, 2)[n % 3] for n in range(len(sizes))])
    )
    assert all(
        abs(sampled - target) <= size / 2
        for sampled, target, size in zip(sampled_sizes, targets, max_doc_sizes)
    )
    assert mixed_df.where("taken > 2 * size").isEmpty()
