"""Test targets against hand-computed shares and positions against the schedule's integral."""

from collections import Counter

import pytest

from chainloom.llm.curriculum import (
    apply_training_order,
    plan_curriculum,
    assign_schedules_round_robin,
    explode_plan,
    stored_order_key,
)
from chainloom.workspace import stage
from tests.llm.corpus import (
    assert_columns_preserved,
    make_edge_case_documents,
    generate_text,
    make_documents_df,
)
from tests.support.results import settings, values


def make_schedules_df(spark, **weights):
    return spark.createDataFrame(
        list(weights.items()), "source string, weights array<double>"
    )


def make_equal_length_documents(**counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, generate_text(doc_id, 10), source)
        for doc_id, source in enumerate(sources)
    ]


def test_schedules_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = make_documents_df(
        spark, [(1, "", name) for name in ("é", None, "a", "B", "", "a")]
    )
    schedules_df = assign_schedules_round_robin(docs, [(5,), (2,), (1,)])
    assert dict(schedules_df.collect()) == {
        "": [5],
        "B": [2],
        "a": [1],
        "é": [5],
        None: [2],
    }


def test_excess_budget_of_capped_sources_is_redistributed(spark, no_broadcasts):
    docs = make_documents_df(
        spark, make_equal_length_documents(a=2, b=10, c=60, d=120, unweighted=8)
    )
    plan = plan_curriculum(
        docs, make_schedules_df(spark, a=[50.0], b=[4.0], c=[3.0, 1.0], d=[0.0, 4.0])
    )
    targets = {"a": 60, "b": 300, "c": 820, "d": 820, "unweighted": 0}
    assert dict(values(plan, "source.name", "target")) == pytest.approx(targets)
    doc_counts = Counter(values(explode_plan(plan), "source.name", "identity.doc_id"))
    source_counts = Counter(source for source, _ in doc_counts.elements())
    assert {source: 10 * source_counts[source] for source in targets} == targets
    repeats = {(source, count) for (source, _), count in doc_counts.items()}
    assert repeats == {("a", 3), ("b", 3), ("c", 1), ("c", 2), ("d", 1)}


def test_positions_follow_inverse_cdf_of_schedule(spark):
    docs = make_documents_df(
        spark, make_equal_length_documents(rising=40, falling=40, late=40)
    )
    weights = {"rising": [0.0, 2.0], "falling": [2.0, 0.0], "late": [0.0, 0.0, 4.0]}
    plan = plan_curriculum(docs, make_schedules_df(spark, **weights))
    source_positions = values(explode_plan(plan), "source.name", "position")
    quantiles = [(rank + 0.5) / 40 for rank in range(40)]
    expected = [
        *(1 - (1 - quantile) ** 0.5 for quantile in quantiles),
        *(0.5 + quantile**0.5 / 2 for quantile in quantiles),
        *(quantile**0.5 for quantile in quantiles),
    ]
    assert [position for _, position in source_positions] == pytest.approx(expected)


def test_edge_case_plan_is_deterministic_and_output_is_ordered(spark):
    regular_rows = make_equal_length_documents(x=30)
    edge_case_rows = [(*row, None) for row in make_edge_case_documents() if row[0] != 6]
    docs = make_documents_df(
        spark, edge_case_rows + [(100 + id_, *rest) for id_, *rest in regular_rows]
    )
    weights = assign_schedules_round_robin(docs, [(1, 0), (2, 3)])
    plan = plan_curriculum(docs, weights, budget=2)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_plan = plan_curriculum(docs.repartition(4), weights, budget=2)
    assert sorted(map(str, repartitioned_plan.collect())) == sorted(
        map(str, plan.collect())
    )
    assert sum(values(plan, "copies")) == len(edge_case_rows) + len(regular_rows)
    assert not any(values(plan.filter("size = 0"), "positions"))

    mixed_df = stage(apply_training_order(docs, plan)).rows
    planned_rows = values(
        plan.selectExpr("explode(positions)", "identity.doc_id", "copies")
    )
    stored_rows = (
        mixed_df.select("doc_id", stored_order_key().alias("place"))
        .orderBy("place")
        .collect()
    )
    assert [row.doc_id for row in stored_rows] == [
        id_ for _, id_, n in planned_rows for _ in range(n)
    ]
    assert_columns_preserved(mixed_df, docs)


def test_long_document_is_never_split(spark):
    docs = make_documents_df(
        spark, [(1, generate_text(1, 30_000), "a"), (2, generate_text(2, 100), "b")]
    )
    plan = plan_curriculum(docs, make_schedules_df(spark, a=[1.0], b=[1.0]))
    assert values(plan.selectExpr("size", "target", "size(positions)")) == [
        (100, 300, 3),
        (30_000, 29_800, 1),
    ]


def test_input_without_words_yields_no_training_positions(spark):
    for rows in ([], [(1, None, "a")]):
        docs = make_documents_df(spark, rows)
        plan = plan_curriculum(docs, assign_schedules_round_robin(docs, [(1,)]))
        assert values(plan, "target", "positions") == [(0, [])] * len(rows)
