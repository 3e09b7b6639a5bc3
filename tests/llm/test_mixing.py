import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import SCHEMA, make_edge_case_documents, edge_case_rows
from tests.support import assert_same_rows, collect_by_key, rows_of
from twoarm.frames import create_local_df
from twoarm.llm.mixing import MixSettings, assign_cyclic_weights, mix_sources, plan_mix


def corpus(spark, sizes):
    """Build a documents DataFrame from a mapping of source to per-document word counts."""
    texts = [
        (source, "w " * num_words)
        for source, counts in sizes.items()
        for num_words in counts
    ]
    return create_local_df(
        spark, [(n, text, "aa", s) for n, (s, text) in enumerate(texts)], SCHEMA
    )


def make_weights(spark, weights):
    return create_local_df(spark, weights.items(), "source string, weight double")


def test_weights_cycle_in_code_point_order_with_nulls_last(strained_spark):
    sorted_sources = ["", "B", "a", "a10", "a2", "\uffff", "🍂", None]
    documents = corpus(strained_spark, dict.fromkeys(sorted_sources[::-1], [1, 1]))
    weights = dict(assign_cyclic_weights(documents, (1, 2, 3)).collect())
    assert [weights[source] for source in sorted_sources] == [1, 2, 3, 1, 2, 3, 1, 2]


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    documents = corpus(
        spark, {"a": [10], "b": [10] * 9, "c": [10] * 40, "d": [10] * 50, "e": [0]}
    )
    plan = plan_mix(documents, make_weights(spark, dict.fromkeys("abcde", 1.0)))
    targets = dict(plan.select("source", "target").collect())
    assert targets == pytest.approx({"a": 30, "b": 270, "c": 350, "d": 350, "e": 0})
    assert dict(plan.groupBy("source").sum("taken").collect()) == pytest.approx(targets)


def reference_targets(totals, weights):
    capped = set()
    while True:
        remaining = sum(totals.values()) - sum(3 * totals[source] for source in capped)
        scale = remaining / sum(weights[source] for source in totals.keys() - capped)
        over_cap = {
            s for s in totals.keys() - capped if weights[s] * scale > 3 * totals[s]
        }
        if not over_cap:
            return {
                s: 3 * totals[s] if s in capped else weights[s] * scale for s in totals
            }
        capped |= over_cap


def reference_copy_counts(sizes, target):
    """Return the number of copies of each document.

    Take full epochs, then greedily add each document that fits, in sampling order. Finally, add
    the smallest remaining document if that brings the total closer to the target.
    """
    epochs, remaining = divmod(target, sum(sizes))
    copies = [int(epochs)] * len(sizes)
    for i, size in enumerate(sizes):
        if size <= remaining:
            copies[i], remaining = copies[i] + 1, remaining - size
    size, i = min((size, i) for i, size in enumerate(sizes) if copies[i] == epochs)
    copies[i] += size < 2 * remaining
    return copies


def test_plan_matches_sequential_greedy_reference(strained_spark):
    rng = random.Random(0)
    counts = {"tiny": 3, "a": 300, "b": 500, "c": 900, None: 400}
    sizes = {
        s: rng.choices([1, 2, 9, 3000], [40, 40, 19, 1], k=n) for s, n in counts.items()
    }
    weights = dict(zip(counts, [2.0, 1.3, 3.1, 1.0, 0.7]))
    documents = corpus(strained_spark, sizes)
    plan_by_id = collect_by_key(
        plan_mix(documents, make_weights(strained_spark, weights)), "doc_id"
    )

    sampling_order = rows_of(
        documents, "shiftrightunsigned(xxhash64(0, doc_id, text), 1)", "doc_id"
    )
    targets = reference_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}, weights
    )
    for source, target in targets.items():
        rows = [
            plan_by_id[id_]
            for _, id_ in sampling_order
            if plan_by_id[id_].source == source
        ]
        assert rows[0].target == pytest.approx(target)
        assert [row.copies for row in rows] == reference_copy_counts(
            [row.size for row in rows], target
        )


def test_skewed_source_meets_target_regardless_of_partitioning(spark, strained_spark):
    def build_plan(session, num_partitions, seed=0):
        documents = session.range(0, 200_000, 1, num_partitions).selectExpr(
            "id AS doc_id",
            "repeat('w ', id % 7) AS text",
            "if(id % 10 = 0, 'a', NULL) AS source",
        )
        return plan_mix(
            documents, make_weights(session, {"a": 1, None: 3}), MixSettings(seed=seed)
        )

    plan = build_plan(spark, 3)
    for row in plan.groupBy("source", "target").sum("taken").collect():
        assert abs(row["sum(taken)"] - row.target) <= 3
    assert rows_of(plan.select("source", "copies").distinct()) == [
        (None, 0),
        (None, 1),
        ("a", 2),
        ("a", 3),
    ]
    checksum_expr = "bit_xor(xxhash64(doc_id, copies))"
    assert rows_of(build_plan(strained_spark, 7), checksum_expr) == rows_of(
        plan, checksum_expr
    )
    assert rows_of(build_plan(spark, 3, seed=1), checksum_expr) != rows_of(
        plan, checksum_expr
    )


def test_short_documents_fill_budget_when_long_document_would_exceed_it(spark):
    documents = corpus(spark, dict.fromkeys("abcdefgh", [1000] + [10] * 30))
    weights = make_weights(spark, dict.fromkeys("abcdefgh", 1.0))
    for budget, expected_total in ((0.21, 270), (0.19, 250)):
        plan = plan_mix(documents, weights, MixSettings(budget=budget))
        assert set(dict(plan.groupBy("source").sum("taken").collect()).values()) == {
            expected_total
        }


def test_edge_case_rows_are_sized_and_replicated_as_planned(spark):
    documents = make_edge_case_documents(spark)
    weights = assign_cyclic_weights(documents, (1, 2, 3))
    plan = plan_mix(documents, weights)
    mixed_df = mix_sources(documents, weights)

    sizes = [
        (id_, len(re.findall("[^ \t-\r]+", text or "")))
        for id_, text, _, _ in edge_case_rows()
    ]
    assert_same_rows(rows_of(plan, "doc_id", "size"), sizes)
    assert plan.filter("taken > 3 * size").isEmpty()
    planned_copies = Counter(
        id_ for id_, n in rows_of(plan, "doc_id", "copies") for _ in range(n)
    )
    assert Counter(id_ for (id_,) in rows_of(mixed_df, "doc_id")) == planned_copies
    assert mixed_df.dtypes == documents.dtypes
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_sources_without_valid_weight_are_excluded_and_infeasible_budget_is_capped(
    spark,
):
    documents = corpus(spark, dict.fromkeys("abcd", [1] * 4))
    weights = make_weights(spark, {"a": 1.0, "b": float("nan"), "c": -1.0})
    plan = plan_mix(documents, weights, MixSettings(max_epochs=1.5))
    assert rows_of(plan.groupBy("source").sum("taken")) == [
        ("a", 6),
        ("b", 0),
        ("c", 0),
        ("d", 0),
    ]


def test_empty_input_returns_empty_plan(spark):
    empty_df = corpus(spark, {})
    assert plan_mix(empty_df, assign_cyclic_weights(empty_df, (1, 2))).isEmpty()
