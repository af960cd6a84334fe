"""Random forest hyperparameters."""

import math
from dataclasses import dataclass
from typing import Literal

from staycast.models.layout import Layout
from staycast.operators.splitting import SEED

FeatureSubsetStrategy = Literal["all", "sqrt"]

UNLIMITED = 0

# Each tree level requires a pass over the data, so even "unlimited" depth is capped.
MAX_TREE_DEPTH = 60


@dataclass(frozen=True)
class ForestParams:
    """Hyperparameters for training a random forest.

    A split requires at least ``min_split`` rows in the node and ``min_leaf`` in each child, counting each row once
    regardless of its bootstrap weight. ``max_features`` controls how many features are considered per split.
    ``sample_share`` is each tree's bootstrap sampling fraction; training cost scales in proportion.
    """

    trees: int = 100
    max_depth: int = UNLIMITED
    min_split: int = 2
    min_leaf: int = 1
    max_features: FeatureSubsetStrategy = "all"
    sample_share: float = 1.0
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            self.trees < 1
            or self.min_split < 2
            or self.min_leaf < 1
            or not 0 <= self.max_depth <= MAX_TREE_DEPTH
        ):
            raise ValueError(f"impossible forest: {self}")
        if not 0 < self.sample_share <= 1:
            raise ValueError(
                f"sample_share must be above 0 and at most 1, not {self.sample_share}"
            )
        if self.max_features not in ("all", "sqrt"):
            raise ValueError(
                f"max_features must be 'all' or 'sqrt', not {self.max_features!r}"
            )

    @property
    def depth_limit(self) -> int:
        return self.max_depth or MAX_TREE_DEPTH

    def offered(self, feature_count: int) -> int:
        """Return the number of features considered at each split."""
        return (
            feature_count if self.max_features == "all" else math.isqrt(feature_count)
        )


@dataclass(frozen=True)
class ForestSpec:
    """A forest's feature layout and hyperparameters."""

    layout: Layout
    params: ForestParams

    @property
    def features(self) -> tuple[str, ...]:
        return self.layout.names


DEFAULT_PARAMS = ForestParams()

# Best hyperparameters from a grid search on a real hospital's base cohort, used when no search is run.
TUNED_PARAMS = ForestParams(trees=300, max_depth=20, min_split=10, min_leaf=1)
