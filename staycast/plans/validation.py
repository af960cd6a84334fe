"""Validate the base cohort's random forest: error analysis and comparison of splits, models and feature sets."""

from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, when

from staycast.clinical import ADMISSION_TYPE_GROUPS
from staycast.functions.sql import derive_columns, is_in, literal
from staycast.models.cohort_forests import SCORED_SPLITS, predict_splits
from staycast.models.compact import CompactForest
from staycast.models.dataset import ModelData, cohort_split
from staycast.models.forests import Forests
from staycast.models.layout import Layout
from staycast.models.params import TUNED_PARAMS, ForestSpec
from staycast.operators import metrics
from staycast.operators.cleaning import get_completed_stays
from staycast.operators.cohorts import BASE, LABEL
from staycast.operators.occupancy import CONGESTION_COLUMNS, congestion_at_admission
from staycast.operators.profiling import combine_reports
from staycast.operators.regimens import (
    REGIMEN_FEATURES,
    get_administered_medications,
    with_regimen_features,
)
from staycast.operators.splitting import time_split, train_test_split
from staycast.plans import steps
from staycast.session import run_together
from staycast.sources.records import read_table
from staycast.sources.schemas import ADMISSION, EMAR
from staycast.sources.scratch import checkpoint, stage
from staycast.sources.small import create_local_df
from staycast.sources.store import TableStore

# Feature sets to compare, each mapped to the array columns it appends to the base features.
_FEATURE_SETS = {
    "base": (),
    "regimens": ("regimen",),
    "congestion": ("congestion",),
    "both": ("regimen", "congestion"),
}


def prediction_error_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the test error by actual length of stay, in whole days.

    Overprediction wastes a bed and underprediction overbooks it, so each row counts both and reports the
    mean signed error.
    """
    layout, examples_df = steps.prepare_base_examples(spark, data_dir)
    forest = CompactForest.fit(examples_df.filter("split = 'train'"), layout)
    return metrics.summarize_error_direction(
        forest.predict(examples_df.filter("split = 'test'"))
    )


def patient_holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the forest on held-out patients to check for patient-level leakage.

    Holds out 20% of the patients with all of their stays. Returns every model-ready base stay with its
    split and prediction.
    """
    layout, examples_df = steps.prepare_base_examples(spark, data_dir)
    examples_df = examples_df.withColumn(
        "split", train_test_split("patient_id", train=0.8, test=0.2)
    )
    forest = CompactForest.fit(examples_df.filter("split = 'train'"), layout)
    scored_df = forest.predict(examples_df, "predicted_hours")
    return scored_df.select(
        "admission_id", "patient_id", "split", LABEL, "predicted_hours"
    )


def temporal_holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the forest on a temporal holdout to check that it generalizes to later stays.

    The latest 20% of stays form the ``test`` split. The vocabulary, outlier statistics and forest are fitted only on
    stays that ended before the test period, which are labeled ``train``, or ``outlier`` if excluded. Stays in progress
    at the cutoff are labeled ``open``. Returns every complete base stay with its split and prediction.
    """
    clean_df = steps.stage_for_models(
        steps.clean_cohorts(spark, data_dir, steps.VOCABULARY_COHORTS)
    )
    base_df = clean_df.filter(BASE.owns_row)
    period = time_split(base_df, steps.TIME_SPLIT_TEST_FRACTION)
    train_data = ModelData.fit(clean_df.filter(period == "train"))
    split = when((period == "train") & col("is_outlier"), "outlier").otherwise(period)
    stays_df = train_data.screen.flag_rows(base_df).withColumn("split", split)
    scored_df = steps.fit_scorer(
        stays_df.filter("split = 'train'"),
        train_data.features(BASE),
        train_data.encoding,
    ).score(stays_df)
    return scored_df.select(
        "admission_id",
        "admission_time",
        "discharge_time",
        "split",
        LABEL,
        "predicted_hours",
    )


def admission_time_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of forests trained on the ``at_admission`` and ``whole_stay`` feature sets.

    Counts, scores and medication times accumulate until discharge, so using them introduces look-ahead bias. So does
    excluding outliers, as the ``train`` and ``test`` splits do. The ``held_out`` split contains every complete stay
    assigned to testing, so its at-admission error is what a planner can expect in practice.
    """
    model_data = steps.model_data(spark, data_dir, steps.VOCABULARY_COHORTS)
    splits = array("split", when(cohort_split() == "test", "held_out"))
    stays_df = model_data.stays.filter(BASE.owns_row).withColumn(
        "split", explode(splits)
    )
    evaluation_df = stays_df.filter(is_in("split", [*SCORED_SPLITS, "held_out"]))

    def evaluate_features(features: tuple[str, ...]) -> DataFrame:
        scored_df = steps.fit_base_scorer(model_data, features).score(evaluation_df)
        predictions_df = derive_columns(
            scored_df, label=f"double({LABEL})", prediction="predicted_hours"
        )
        return metrics.regression_metrics(predictions_df, ["split"])

    feature_sets = {
        "at_admission": model_data.features_at_admission(),
        "whole_stay": model_data.features(BASE),
    }
    reports = run_together(
        spark,
        {
            name: partial(evaluate_features, features)
            for name, features in feature_sets.items()
        },
    )
    return combine_reports("feature_set", reports)


def forests_by_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare separate forests for urgent, observation and planned stays with a pooled forest.

    Each of these stays gets two predictions: ``type_hours`` from the forest for its admission type, and
    ``pooled_hours`` from a forest trained on all three types.
    """
    layout, examples_df = steps.prepare_base_examples(spark, data_dir)
    type_groups = {name: [name] for name in ADMISSION_TYPE_GROUPS} | {
        "pooled": list(ADMISSION_TYPE_GROUPS)
    }
    group_dfs = {
        name: examples_df.filter(is_in("admission_type", types))
        for name, types in type_groups.items()
    }
    train_dfs = {name: df.filter("split = 'train'") for name, df in group_dfs.items()}
    forests = run_together(
        spark,
        {
            name: partial(CompactForest.fit, train_dfs[name], layout)
            for name in type_groups
        },
    )

    scored_by_type = (
        forests[name].predict(group_dfs[name], "type_hours")
        for name in ADMISSION_TYPE_GROUPS
    )
    scored_df = forests["pooled"].predict(
        reduce(DataFrame.union, scored_by_type), "pooled_hours"
    )
    return scored_df.select(
        "admission_id", "admission_type", "split", LABEL, "type_hours", "pooled_hours"
    )


def reduce_features_until_stable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run recursive feature elimination on the base forest.

    Dropping features shifts importance among the rest, so the 1% threshold is reapplied until it drops no features
    or all of them. Returns the importances from every round and saves the final forest as the serving model.
    """
    model_data = steps.model_data(spark, data_dir, steps.VOCABULARY_COHORTS)
    features, history = model_data.features(BASE), []
    for round_no in count(1):
        scorer = steps.fit_base_scorer(model_data, features)
        importances = scorer.forest.importances()
        selected_features = tuple(
            name
            for name in features
            if importances[name] > metrics.IMPORTANCE_THRESHOLD
        )
        is_final = len(selected_features) in (0, len(features))
        history += [
            (round_no, name, importances[name], name in selected_features, is_final)
            for name in features
        ]
        if is_final:
            break
        features = selected_features
    TableStore(spark, output_dir).publish(steps.STAY_MODEL, scorer.save)
    schema = "round_no int, feature string, importance double, kept boolean, is_final boolean"
    return create_local_df(spark, history, schema)


def forest_with_regimens_and_congestion(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Measure how much medication regimen and congestion features reduce the base forest's error.

    Trains four forests with the tuned hyperparameters on the same stays and samples: on the ``base`` features alone,
    and with ``regimens``, ``congestion`` or ``both`` added. Medication effects are estimated on training stays only.
    ``rmse_reduction`` is the RMSE improvement over ``base`` on the same split, in hours.
    """
    layout, examples_df = steps.prepare_base_examples(spark, data_dir)
    stays_df = examples_df.filter("split != 'unused'")
    labels_df = stays_df.selectExpr(
        "admission_id", f"if(split = 'train', {LABEL}, NULL) AS hours"
    )
    medications_df = stage(
        get_administered_medications(labels_df, read_table(spark, data_dir, EMAR))
    )
    congestion_df = congestion_at_admission(
        get_completed_stays(read_table(spark, data_dir, ADMISSION))
    ).selectExpr(
        "admission_id",
        f"cast(array({', '.join(CONGESTION_COLUMNS)}) AS array<float>) AS congestion",
    )

    extra_layouts = {
        "regimen": Layout.of_numbers(REGIMEN_FEATURES),
        "congestion": Layout.of_numbers(CONGESTION_COLUMNS),
    }
    specs, stack_args = {}, []
    for model_name, extra_columns in _FEATURE_SETS.items():
        specs[model_name] = ForestSpec(
            sum((extra_layouts[column] for column in extra_columns), start=layout),
            TUNED_PARAMS,
        )
        stack_args.append(
            f"{literal(model_name)}, concat({', '.join(['features', *extra_columns])})"
        )
    variants_df = checkpoint(
        with_regimen_features(stays_df, medications_df).join(
            congestion_df, "admission_id"
        )
    ).selectExpr(
        "id",
        "split",
        "label",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (model, features)",
    )
    scored_df = predict_splits(
        Forests.fit(variants_df.filter("split = 'train'"), specs), variants_df
    )

    annotated_df = derive_columns(
        scored_df, feature_set="model", feature_count="size(features)"
    )
    base_rmse = "max(if(feature_set = 'base', rmse, NULL)) OVER (PARTITION BY split)"
    metrics_df = metrics.split_metrics(annotated_df, ["feature_set", "feature_count"])
    return derive_columns(metrics_df, rmse_reduction=f"{base_rmse} - rmse")
