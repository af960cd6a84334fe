"""Tests for aggregating a forest's split gains, using synthetic gains of widely varying magnitude."""

import math

import pytest

from staycast.models.forests import Forests, _deterministic_sum
from staycast.models.layout import Layout
from staycast.models.params import ForestParams, ForestSpec


@pytest.mark.parametrize("highest", [10, 33])
def test_gain_sum_is_order_independent(spark, highest):
    gains_df = spark.range(2_000).selectExpr(f"pow(10, id % {highest}) / 7 AS gain")
    sums = {
        gains_df.repartition(num_partitions, "gain")
        .selectExpr(_deterministic_sum("gain"))
        .first()[0]
        for num_partitions in (1, 7)
    }
    assert list(sums) == [
        pytest.approx(math.fsum(row.gain for row in gains_df.collect()), rel=1e-12)
    ]


def test_gains_are_cast_to_decimal_only_after_aggregation(spark):
    node_exprs = (
        "array(0) AS trees",
        "array(int(id % 2 + 1) * 256 + 1) AS cuts",
        "array((id % 2 * 2 + 1) * 1e8) AS gains",
    )
    spec = ForestSpec(Layout.of_numbers(["a", "b"]), ForestParams())
    importances_df = Forests(
        {"m": spec}, {}, {}, spark.range(10).selectExpr("'m' AS model", *node_exprs)
    ).importances()
    assert sorted(importances_df.collect()) == [("m", "a", 0.25), ("m", "b", 0.75)]
    pre_aggregation_plan = (
        importances_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .rpartition("HashAggregate")[2]
    )
    assert "inline" in pre_aggregation_plan
    assert "decimal" not in pre_aggregation_plan
