"""Model evaluation metrics. Inputs have the columns ``label`` and ``prediction``, both in hours."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from staycast.functions.sql import derive_columns, exprs

IMPORTANCE_THRESHOLD = 0.01

MEAN_SQUARED_ERROR = "avg((prediction - label) * (prediction - label))"


def stddev_pop_sql(value: str) -> str:
    """Return SQL for the population standard deviation, exactly zero for constant input despite rounding error."""
    as_double = f"double({value})"
    return f"if(min({as_double}) = max({as_double}), 0, stddev_pop({as_double}))"


def with_skill_scores(metrics: DataFrame) -> DataFrame:
    """Add ``r2`` and ``gain``, which compare ``rmse`` with ``baseline_rmse``. Both are null for a zero baseline."""
    ratio = "try_divide(rmse, baseline_rmse)"
    return derive_columns(metrics, r2=f"1 - pow({ratio}, 2)", gain=f"1 - {ratio}")


def regression_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``row_count``, ``label_mean``, ``baseline_rmse``, ``rmse``, ``r2`` and ``gain`` per group.

    The baseline always predicts the group's mean label. Rows with a null prediction are excluded.
    """
    agg_exprs = exprs(
        "count(*) AS row_count",
        "avg(label) AS label_mean",
        f"{stddev_pop_sql('label')} AS baseline_rmse",
        f"sqrt({MEAN_SQUARED_ERROR}) AS rmse",
    )
    return with_skill_scores(
        scored.filter("prediction IS NOT NULL").groupBy(*by).agg(*agg_exprs)
    )


def split_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute metrics per ``split``, treating the training rows' ``oob_prediction`` as an extra ``oob`` split."""
    stack_expr = (
        "stack(2, split, prediction, 'oob', oob_prediction) AS (split, prediction)"
    )
    return regression_metrics(
        scored.selectExpr(*by, "label", stack_expr), [*by, "split"]
    )


def actual_vs_predicted(scored: DataFrame) -> DataFrame:
    """Build scatter plot data: stays binned by actual and predicted whole days, plus the maximum label."""
    agg_exprs = exprs(
        "count(*) AS stays",
        "avg(label) AS mean_actual_hours",
        "avg(prediction) AS mean_predicted_hours",
        "max(max(label)) OVER () AS max_actual_hours",
    )
    day_bins = _whole_days("label", "actual_day"), _whole_days(
        "prediction", "predicted_day"
    )
    return scored.groupBy(*day_bins).agg(*agg_exprs)


def summarize_error_direction(scored: DataFrame) -> DataFrame:
    """Summarize over- and under-prediction by actual length of stay in whole days."""
    agg_exprs = exprs(
        "count(*) AS stays",
        "count_if(prediction > label) AS over_predicted",
        "count_if(prediction < label) AS under_predicted",
        "avg(prediction - label) AS mean_error",
        "avg(abs(prediction - label)) AS mean_abs_error",
        f"sqrt({MEAN_SQUARED_ERROR}) AS rmse",
    )
    return scored.groupBy(_whole_days("label", "actual_day")).agg(*agg_exprs)


def with_prediction_intervals(
    scored: DataFrame, calibration: DataFrame, coverage: float
) -> DataFrame:
    """Add ``low`` and ``high`` bounds that contain the label with probability approximately ``coverage``.

    ``calibration`` holds out-of-sample predictions. Errors grow with length of stay, so the bounds are the
    prediction scaled by the central quantiles of label / prediction in ``calibration``.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"coverage must lie between 0 and 1, not {coverage}")
    quantiles = f"array({(1 - coverage) / 2}D, {(1 + coverage) / 2}D)"
    ratios = calibration.selectExpr(
        f"percentile_approx(try_divide(label, prediction), {quantiles})"
    ).scalar()
    bounds = {
        "low": "prediction * get(_ratios, 0)",
        "high": "prediction * get(_ratios, 1)",
    }
    return derive_columns(scored.withColumn("_ratios", ratios), **bounds).drop(
        "_ratios"
    )


def rank_features(
    importances: DataFrame, by: Sequence[str], threshold: float = IMPORTANCE_THRESHOLD
) -> DataFrame:
    """Add each feature's ``importance_rank`` in its model (ties broken by name) and an ``is_important`` flag."""
    rank = f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY importance DESC, feature)"
    return derive_columns(
        importances, importance_rank=rank, is_important=f"importance > {threshold}"
    )


def top_features(ranked: DataFrame, count: int = 5) -> DataFrame:
    """Return each model's ``count`` most important features."""
    return ranked.filter(f"importance_rank <= {count:d}")


def _whole_days(hours: str, name: str) -> Column:
    return expr(f"int(floor({hours} / 24)) AS {name}")
