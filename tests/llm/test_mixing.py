"""Test per-source mixture targets and that rounding is balanced, unbiased and deterministic."""

from collections import Counter

import pandas as pd
import pytest

from ordermart.llm import mixing, queries
from ordermart.operators.frames import create_small_df
from tests.llm.support import assert_matches_sql, documents
from tests.support import collect_rows, collect_tuples


def assert_near_targets(plan: pd.DataFrame) -> None:
    assert plan.copies.between(0, 3).all()
    for _, source in plan.groupby("source", dropna=False):
        deviation = (source["size"] * source.copies).sum() - source.target.iloc[0]
        assert abs(deviation) <= source["size"].max() / 2 + 1e-6


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # In code point order, the weights are Z 1, a 2, b 3, é 1 and null 2. Of 1,000 words, b is capped at 30 and
    # é at 0. Redistribution gives a 388, which pushes it over its cap; Z and null split the remainder.
    sizes = {"Z": 500, "a": 120, "b": 10, "é": 0, None: 370}
    rows = [(0, None, "en", "é"), (1, " ", "en", "é")]
    for source, size in sizes.items():
        rows += [(len(rows) + i, "w\t" * 10, "en", source) for i in range(size // 10)]
    plan = queries.build_mixture_plan(documents(spark, rows))
    targets = dict(collect_tuples(plan, "source", "target"))
    assert targets == pytest.approx(
        {"Z": 610 / 3, "a": 360, "b": 30, "é": 0, None: 1220 / 3}
    )
    assert_near_targets(plan.toPandas())


def test_rounding_is_balanced_unbiased_by_size_and_deterministic(spark):
    sizes = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "if(id % 10 < 8, 'large', string(id % 10)) AS source",
        "bigint(pow(10, id % 3)) AS size",
        "xxhash64(id) AS key",
    )
    weights = create_small_df(
        spark,
        [("large", 3.0), ("8", 2.0), ("gone", 5.0)],
        "source string, weight double",
    )
    targets = mixing.compute_source_targets(sizes, weights, budget_share=0.4)
    plan = mixing.plan_mixture(sizes, targets)
    plan_pdf = plan.toPandas()
    assert_near_targets(plan_pdf)
    for source, expected in {"large": 0.3, "8": 1.6, "9": 0}.items():
        source_pdf = plan_pdf[plan_pdf.source == source]
        assert (source_pdf.copies - expected).abs().max() < 1
        assert list(source_pdf.groupby("size").copies.mean()) == pytest.approx(
            [expected] * 3, abs=0.05
        )

    assert collect_tuples(
        mixing.plan_mixture(sizes.repartition(7), targets)
    ) == collect_tuples(plan)
    assert collect_tuples(
        mixing.plan_mixture(sizes, targets, seed=1)
    ) != collect_tuples(plan)


def test_edge_case_rows_are_replicated_unchanged_according_to_plan(spark):
    rows = [(1, "w " * 300_000, "en", "a"), (2, None, None, None), (3, "", "en", "b")]
    rows += [
        (None, "no id", "en", "b"),
        (4, "twice", "en", "b"),
        (4, "twice", "en", "b"),
    ]
    docs = documents(spark, rows)
    plan = queries.build_mixture_plan(docs)
    copies = {1: 1, 2: 0, 3: 0, None: 3, 4: 3}
    assert (plan.count(), dict(collect_tuples(plan, "doc_id", "copies"))) == (
        len(rows),
        copies,
    )
    expected = [row for row in collect_tuples(docs) for _ in range(copies[row[0]])]
    assert Counter(collect_tuples(mixing.apply_mixture(docs, plan))) == Counter(
        expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_empty_corpus_produces_empty_mixture(spark, rows):
    docs = documents(spark, rows)
    plan = queries.build_mixture_plan(docs)
    assert collect_tuples(plan, "target", "copies") == [(0, 0)] * len(rows)
    assert collect_rows(mixing.apply_mixture(docs, plan)) == []


def test_query_matches_reference_sql_and_meets_targets(spark, data_dirs):
    mixture = queries.source_mixture(spark, data_dirs["sf0.001"])
    assert_matches_sql(mixture, "mixture_targets", data_dirs["sf0.001"])
    assert_near_targets(mixture.toPandas())
