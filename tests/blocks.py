"""Synthetic blocks of binned rows for testing random forest training tasks without a SparkSession."""

from collections.abc import Sequence

import numpy as np

from staycast.models import pages
from staycast.models.pages import Block, TrainingConfig


def make_synthetic_block(
    rows: int,
    indicators: Sequence[int] = (4, 7),
    bins: Sequence[int] = (256, 5, 2, 1, 90),
    **overrides,
) -> tuple[Block, TrainingConfig]:
    """Return a random block and a two-tree training config.

    ``indicators`` gives the indicator count per categorical feature, and ``bins`` the bin count per numeric feature.
    """
    rng = np.random.default_rng(rows)
    cardinalities = [1, *(count + 1 for count in indicators), *bins]
    entries = np.repeat(
        np.arange(len(cardinalities)), [1, *indicators, *(1 for _ in bins)]
    )
    layout = (
        entries,
        entries.searchsorted(range(len(cardinalities))),
        tuple((n - 1).bit_length() for n in cardinalities),
    )
    config = TrainingConfig(
        2, 2, 60, 2, 1, len(entries) - 1, 1.0, 42, *layout
    )._replace(**overrides)
    codes = np.array(
        [rng.integers(n, size=rows) for n in cardinalities],
        pages.get_code_dtype(config),
    )
    targets = (
        np.rint(
            (codes.T / cardinalities).sum(axis=1) * 3 + rng.normal(-6, 2, rows)
        ).astype(np.int64)
        * 10_000
    )
    return (
        Block(rng.integers(2**63, size=rows).astype(np.uint64), targets, codes),
        config,
    )


def make_sampled_branch(block: Block, config: TrainingConfig) -> tuple:
    """Return the trees' bootstrap samples as one branch: ``(frontier, codes, weights, targets, config)``."""
    frontier = pages.build_root_frontier(block, 0, config, drawn_only=True)
    weights = pages.draws(
        block.seeds[frontier.row], frontier.trees[frontier.node], config.sample_share
    )
    sample = (
        block.codes.take(frontier.row, axis=1),
        weights,
        block.targets[frontier.row],
        config,
    )
    return frontier._replace(row=np.arange(len(weights))), *sample
