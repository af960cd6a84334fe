"""Random forest hyperparameter tuning by cross-validated grid search."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staycast.functions.sql import derive_columns, literal
from staycast.models.forests import Forests
from staycast.models.layout import Layout
from staycast.models.params import DEFAULT_PARAMS, UNLIMITED, ForestParams, ForestSpec
from staycast.models.votes import Pruning
from staycast.operators.metrics import MEAN_SQUARED_ERROR
from staycast.operators.splitting import assign_fold
from staycast.sources.scratch import checkpoint
from staycast.sources.small import materialize_bounded, create_local_df

SEARCH_PARAMS = ("trees", "max_depth", "min_split", "min_leaf")

# The study's parameter grid: tree count, maximum depth, minimum rows per split and minimum rows per leaf.
PARAM_GRID = tuple(
    ForestParams(*values, max_features="sqrt")
    for values in product((100, 300), (UNLIMITED, 20), (2, 10), (1, 4))
)

_TRIAL_SCHEMA = "model string, pruning int, fold int, trees int, max_depth int, min_split int, min_leaf int"


def grid_search(
    examples_df: DataFrame,
    layout: Layout,
    grid: Sequence[ForestParams] = PARAM_GRID,
    folds: int = 3,
) -> DataFrame:
    """Cross-validate every candidate on the same folds. See ``rank_candidates`` for the output columns.

    Candidates that differ only in tree count, depth and ``min_split`` can be evaluated by pruning one forest. Only the
    largest forest per group is trained, once per fold and all in the same jobs: 6 instead of 48 for the default grid.
    """
    if (
        len(
            {
                (candidate.max_features, candidate.sample_share, candidate.seed)
                for candidate in grid
            }
        )
        != 1
    ):
        raise ValueError(f"candidates may differ only in {', '.join(SEARCH_PARAMS)}")
    candidates_by_min_leaf = {}
    for candidate in grid:
        candidates_by_min_leaf.setdefault(candidate.min_leaf, []).append(candidate)
    prunings = list(dict.fromkeys(map(_as_pruning, grid)))

    specs, model_folds, trials = {}, [], []
    for (min_leaf, candidates), fold in product(
        candidates_by_min_leaf.items(), range(folds)
    ):
        model = f"leaves of {min_leaf}, fold {fold}"
        specs[model] = ForestSpec(layout, _get_covering_params(candidates))
        model_folds.append(f"{literal(model)}, {fold}")
        for candidate in candidates:
            values = (getattr(candidate, name) for name in SEARCH_PARAMS)
            trials.append(
                (model, prunings.index(_as_pruning(candidate)), fold, *values)
            )

    folds_df = checkpoint(
        examples_df.select(
            "id", "label", "features", assign_fold("id", folds).alias("fold")
        )
    )
    replicated_df = folds_df.selectExpr(
        "*", f"stack({len(model_folds)}, {', '.join(model_folds)}) AS (model, held_out)"
    )
    forests = Forests.fit(replicated_df.filter("fold != held_out"), specs)
    predictions_df = forests.predict_pruned(
        replicated_df.filter("fold = held_out"), prunings
    )
    errors_df = predictions_df.groupBy("model", "pruning").agg(
        expr(f"{MEAN_SQUARED_ERROR} AS mse")
    )
    trials_df = create_local_df(examples_df.sparkSession, trials, _TRIAL_SCHEMA).join(
        errors_df, ["model", "pruning"], "left"
    )
    return materialize_bounded(
        rank_candidates(trials_df.coalesce(1)), len(grid), "candidates"
    ).coalesce(1)


def rank_candidates(
    fold_errors_df: DataFrame, default: ForestParams = DEFAULT_PARAMS
) -> DataFrame:
    """Aggregate each candidate's per-fold ``mse`` into ``fold_mse``, ``mean_mse`` and its square root ``cv_rmse``.

    ``is_best`` flags the candidate with the lowest error, preferring the simpler model on a tie. ``is_default`` flags
    the one that matches ``default``.
    """
    # Sum in fold order so that candidates with identical errors tie exactly despite floating-point rounding.
    fold_mse = expr("array_sort(collect_list(struct(fold, mse))).mse AS fold_mse")
    non_null_mse = "array_compact(fold_mse)"
    mean_mse = f"try_divide(aggregate({non_null_mse}, 0D, (sum, mse) -> sum + mse), size({non_null_mse})) AS mean_mse"
    order_by = (
        "mean_mse NULLS LAST, trees, max_depth DESC, min_split DESC, min_leaf DESC"
    )
    return derive_columns(
        fold_errors_df.groupBy(*SEARCH_PARAMS).agg(fold_mse).selectExpr("*", mean_mse),
        cv_rmse="sqrt(mean_mse)",
        is_best=f"row_number() OVER (ORDER BY {order_by}) = 1",
        is_default=" AND ".join(
            f"{name} = {getattr(default, name)}" for name in SEARCH_PARAMS
        ),
    )


def best_params(results_df: DataFrame) -> ForestParams:
    """Return the best hyperparameters for the final fits, which consider all features at each split."""
    return ForestParams(
        **results_df.filter("is_best").select(*SEARCH_PARAMS).first().asDict()
    )


def _as_pruning(candidate: ForestParams) -> Pruning:
    return Pruning(candidate.trees, candidate.depth_limit, candidate.min_split)


def _get_covering_params(candidates: Sequence[ForestParams]) -> ForestParams:
    return replace(
        candidates[0],
        trees=max(candidate.trees for candidate in candidates),
        max_depth=max(candidate.depth_limit for candidate in candidates),
        min_split=min(candidate.min_split for candidate in candidates),
    )
