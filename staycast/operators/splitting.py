"""Deterministic train/test splits and fold assignment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from staycast.functions.draws import uniform_draw

SEED = 42


def train_test_split(
    key: str, train: float | Column, test: float | Column, seed: int = SEED
) -> Column:
    """Label rows ``train``, ``test`` or ``unused`` by the given fractions. Rows with the same key share a label.

    The test fraction is allocated first, so tables with different training fractions have the same test keys.
    """
    draw = uniform_draw(key, seed)
    return (
        when(draw < test, "test").when(draw < test + train, "train").otherwise("unused")
    )


def assign_fold(key: str, num_folds: int, seed: int = SEED) -> Column:
    """Assign a fold from 0 to ``num_folds - 1``, independently of the train/test split."""
    return (uniform_draw(key, f"{seed}:fold") * num_folds).cast("int")


def time_split(stays: DataFrame, test: float) -> Column:
    """Split ``stays`` at the latest cutoff date that puts at least the ``test`` fraction in the test set.

    Stays admitted on or after the cutoff are ``test``, and those discharged before it are ``train``. Stays in
    progress at the cutoff are ``open``, because their length is not yet known.
    """
    daily_counts = stays.groupBy(expr("date(admission_time) AS day")).count()
    remaining_shares = daily_counts.selectExpr(
        "day", "sum(count) OVER (ORDER BY day DESC) / sum(count) OVER () AS share"
    )
    cutoff_date = (
        remaining_shares.filter(f"share >= {test}").agg(F.max("day")).first()[0]
    )
    admission_date, discharge_date = (
        col(name).cast("date") for name in ("admission_time", "discharge_time")
    )
    return (
        when(admission_date >= cutoff_date, "test")
        .when(discharge_date < cutoff_date, "train")
        .otherwise("open")
    )
