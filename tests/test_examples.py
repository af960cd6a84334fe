"""Tests for the Spark configuration used to build feature arrays."""

from types import SimpleNamespace

import pytest

from staycast.models import cohort_forests
from staycast.models.dataset import EXAMPLE_COLUMNS
from staycast.operators.cohorts import LABEL
from tests.support import new_session_with_conf

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.mark.parametrize(
    ("chosen", "used"), [({}, "8000"), ({HUGE_METHOD_LIMIT_KEY: "20000"}, "20000")]
)
def test_examples_use_temporary_huge_method_limit_unless_configured(
    spark, monkeypatch, chosen, used
):
    session = new_session_with_conf(spark, chosen)
    observed_limits = []
    column_names = ("cohort", "admission_id", "split", LABEL, *EXAMPLE_COLUMNS)
    examples_df = session.range(1).selectExpr(
        *(f"'train' AS {name}" for name in column_names)
    )
    monkeypatch.setattr(
        cohort_forests,
        "checkpoint",
        lambda _: observed_limits.append(session.conf.get(HUGE_METHOD_LIMIT_KEY)),
    )
    cohort_forests.CohortExamples.of(
        SimpleNamespace(examples=lambda _: examples_df, encoding=None), {}
    )
    assert observed_limits == [used]
    assert session.conf.get(HUGE_METHOD_LIMIT_KEY, None) == chosen.get(
        HUGE_METHOD_LIMIT_KEY
    )
