"""Tests for source mixing: weighted targets and balanced, unbiased, deterministic sampling."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    prose,
    split_words,
    add_conflicting_columns,
)
from tests.support.frames import collect_dicts, tuples
from tillwise.llm import cube
from tillwise.llm.mixing import MixRecipe, mix_documents, plan_mix

RECIPE = MixRecipe((3, 1, 2), total=1.5, max_epochs=2)


def compute_expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        uncapped = [name for name in names if name not in capped]
        budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            name: budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        newly_capped = {
            name: 2 * sizes[name] for name in uncapped if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_targets_match_iterative_redistribution():
    rng = random.Random(0)
    for _ in range(200):
        names = rng.sample(
            [None, "", "B", "a", "src10", "src2", "é", "😀", "\uffff"], 6
        )
        sizes = {name: rng.choice([0, 5, 40, 300, 9000]) for name in names}
        actual = {name: float(target) for name, target in RECIPE.targets(sizes).items()}
        assert actual == pytest.approx(compute_expected_targets(sizes))
    assert MixRecipe({"a": 1}).targets({"a": 10, "b": 90}) == {"a": 10, "b": 0}


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    sizes = np.random.default_rng(0).lognormal(5, 1, 30).round()
    outcomes = []
    for seed in range(1500):
        probabilities = np.full(30, 0.3)
        rng = np.random.default_rng(seed)
        cube.run_flight_in_triples(probabilities, sizes, 8, rng)
        cube.run_flight_largest_first(probabilities, sizes, rng)
        assert len(cube.find_fractional_indices(probabilities)) <= 2
        assert (probabilities.sum(), probabilities @ sizes) == pytest.approx(
            (9, 0.3 * sizes.sum())
        )
        outcomes.append(probabilities)
    assert np.mean(outcomes, axis=0) == pytest.approx(0.3, abs=0.05)


@pytest.mark.parametrize("block", [32, 8192])
def test_sources_meet_targets_regardless_of_partitioning(spark, block):
    rng = random.Random(1)
    sources = rng.choices(["hot", "b", "c", None], [6, 1, 1, 2], k=3000)
    rows = [
        (n, "w " * rng.randrange(200), None, source) for n, source in enumerate(sources)
    ]
    runs = (
        plan_mix(make_df(spark, rows, num_partitions), RECIPE, block=block)
        for num_partitions in (1, 7)
    )
    plan, repartitioned_plan = (collect_dicts(run, "doc_id") for run in runs)
    assert plan == repartitioned_plan
    assert [row["size"] for row in plan] == [len(split_words(row[1])) for row in rows]
    sizes = {
        name: sum(r["size"] for r in plan if r["source"] == name)
        for name in set(sources)
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = [row for row in plan if row["source"] == source]
        assert (
            source_rows[0]["source_size"],
            source_rows[0]["target"],
        ) == pytest.approx((sizes[source], target))
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 100
        assert (
            abs(
                sum(row["copies"] for row in source_rows)
                - len(source_rows) * target / sizes[source]
            )
            < 2
        )
        assert all(
            abs(row["copies"] - target / sizes[source]) < 1 for row in source_rows
        )


def test_mix_output_matches_plan(spark):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(30)), prose(0, 50_000)]
    rows = [(n, text, "en", [None, "", "a"][n % 3]) for n, text in enumerate(texts)]
    rows += (
        [rows[10]] * 5
        + [(None, "no id", None, None)] * 3
        + [(500, None, None, "empty")]
    )
    docs = add_conflicting_columns(make_df(spark, rows), "key copies size drawn target")
    planned_counts = Counter()
    for row in collect_dicts(plan_mix(docs, RECIPE)):
        planned_counts[row["doc_id"]] += row["copies"]
    mixed_rows = tuples(mix_documents(docs, RECIPE))
    assert (
        Counter(row[0] for row in mixed_rows) == +planned_counts
        and planned_counts[500] == 0
    )
    assert set(mixed_rows) <= set(tuples(docs))


def test_custom_size_column_ties_and_empty_input(spark):
    half_recipe = MixRecipe({"web": 1}, total=0.5)
    plan = collect_dicts(
        plan_mix(make_documents_df(spark, [None] * 100), half_recipe, size=lit(7))
    )
    assert sum(row["taken"] for row in plan) == 350
    assert mix_documents(make_documents_df(spark, []), RECIPE).isEmpty()
