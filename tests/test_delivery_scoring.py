"""Tests for step concurrency when scoring a delivery."""

from threading import Barrier

import pytest

from staycast.operators.delivery import Delivery
from staycast.plans import forecasts, steps


class BothStepsStarted(Exception):
    """Raised to abort the job once both steps have started."""


def test_delivery_parsing_runs_concurrently_with_training(
    spark, empty_dir, monkeypatch
):
    barrier = Barrier(2, timeout=30)

    def wait_and_abort(*_):
        barrier.wait()
        raise BothStepsStarted

    monkeypatch.setattr(steps, "model_data", wait_and_abort)
    monkeypatch.setattr(Delivery, "parse", wait_and_abort)
    with pytest.raises(BothStepsStarted):
        forecasts.score_delivered_stays(spark, empty_dir)
