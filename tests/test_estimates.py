"""Check that approximate distinct counts and quantiles stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from staycast.definitions import load_sql_definition
from staycast.operators.profiling import approx_quantiles, estimate_distinct
from staycast.plans.capacity import approx_stay_length_quantiles
from staycast.plans.medications import approx_medication_delay_quantiles
from staycast.plans.quality import approx_distinct_profile
from tests.support import group_rows_by, run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = group_rows_by(
        run_sql(load_sql_definition("exact_distinct_profile"), data_dir),
        "table_name",
        "column_name",
    )
    estimates = approx_distinct_profile(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        [expected] = exact[row.table_name, row.column_name]
        assert row.non_null_rows == expected["non_null_rows"]
        assert row.approx_distinct == pytest.approx(
            expected["distinct_values"], rel=0.03
        )


@pytest.mark.parametrize(
    ("job", "statement", "levels"),
    [
        (approx_stay_length_quantiles, "sorted_stay_hours", (0.5, 0.9, 0.99)),
        (approx_medication_delay_quantiles, "sorted_delay_minutes", (0.05, 0.5, 0.95)),
    ],
    ids=["stays", "delays"],
)
def test_approx_quantiles_are_within_rank_tolerance(
    spark, data_dir, job, statement, levels
):
    groups = {
        row["name"]: row["sorted"]
        for row in run_sql(load_sql_definition(statement), data_dir)
    }
    rows = job(spark, data_dir).collect()
    assert {name: count for name, count, *_ in rows} == {
        name: len(values) for name, values in groups.items()
    }
    for name, count, *estimates in rows:
        for level, estimate in zip(levels, estimates, strict=True):
            assert estimate in groups[name]
            assert bisect_left(groups[name], estimate) <= (level + 0.002) * count + 1
            assert bisect_right(groups[name], estimate) >= (level - 0.002) * count - 1


def test_sketches_stay_accurate_when_merged_across_partitions(spark):
    numbers_df = spark.range(0, 500_000, 1, 50).selectExpr(
        "'all' AS part", "double(id * 7919 % 500000) AS value"
    )
    _, _, *estimates = approx_quantiles(
        numbers_df, "part", "value", (5, 50, 99), "n"
    ).first()
    assert estimates == pytest.approx([25_000, 250_000, 495_000], abs=1_000)
    assert estimate_distinct(
        numbers_df.select("value")
    ).first().approx_distinct == pytest.approx(500_000, rel=0.03)
