"""How the rows of several forests are divided among a cluster's cores."""

from types import SimpleNamespace

import pytest

from staycast.models.forests import _assign_block_tasks
from staycast.settings import FOREST_TASK_ROWS

CORES = 12


@pytest.mark.parametrize(("scale", "tasks"), [(1, 12), (10, 12), (60, 24), (600, 156)])
def test_blocks_are_few_and_even_and_leave_no_core_idle(scale, tasks):
    cluster = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(defaultParallelism=CORES)
    )
    rows = {
        model: size * scale
        for model, size in zip("abcd", (31_000, 17_000, 18_000, 35_000), strict=True)
    }
    blocks = _assign_block_tasks(cluster, rows)
    assert [task for own in blocks.values() for task in own] == list(range(tasks))
    largest = max(rows[model] / len(own) for model, own in blocks.items())
    assert largest <= min(
        4 * FOREST_TASK_ROWS.default, 1.1 * sum(rows.values()) / tasks
    )
