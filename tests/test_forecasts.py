"""Tests for scoring and validation on the base cohort."""

import math
from collections import Counter
from datetime import date, timedelta
from functools import partial
from hashlib import md5
from statistics import correlation, fmean, pstdev

import pyarrow.parquet as pq
import pytest

from staycast.definitions import load_sql_definition
from staycast.jobs import JOBS
from staycast.models.compact import CompactForest, StayScorer
from staycast.models.layout import Layout
from staycast.operators.cohorts import BASE, LABEL
from staycast.plans import forecasts, steps, validation
from staycast.sources.records import STAY_TABLES
from staycast.sources.small import create_local_df
from staycast.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    column,
    group_rows_by,
    get_labels,
    select_columns,
    rmse,
    collect_dicts,
    run_jobs,
    run_sql,
    write_input,
)

FORECAST_JOBS = {
    name: job
    for name, job in JOBS.items()
    if job.__module__ in (forecasts.__name__, validation.__name__)
    and job is not forecasts.score_stays
}


@pytest.fixture(scope="module")
def reduction_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("reduction"))


@pytest.fixture(scope="module")
def results(spark, sample_dir, reduction_dir) -> dict[str, list[dict]]:
    jobs = {
        name: partial(job, spark, sample_dir) for name, job in FORECAST_JOBS.items()
    }
    jobs["reduce_features_until_stable"] = partial(
        jobs["reduce_features_until_stable"], reduction_dir
    )
    return run_jobs(spark, jobs)


@pytest.fixture(scope="module")
def stays(sample_dir) -> list[dict]:
    return run_sql(load_sql_definition("scored_stays"), sample_dir)


@pytest.fixture(scope="module")
def inliers(stays) -> list[dict]:
    return [stay for stay in stays if stay["split"] != "outlier"]


def compute_split_value(stay: dict) -> float:
    """Hash the admission ID to a value in [0, 1) that determines the split: [0, 0.2) is test, [0.2, 0.5) is train."""
    return int(md5(f"42:{stay['admission_id']}".encode()).hexdigest()[:8], 16) / 2**32


def assert_beats_mean_baseline(
    rows: list[dict], prediction_col: str = "predicted_hours"
) -> None:
    splits = group_rows_by(rows, "split")
    assert all(
        min(get_labels(splits["train"]))
        <= row[prediction_col]
        <= max(get_labels(splits["train"]))
        for row in rows
    )
    assert rmse(splits["test"], prediction_col) < pstdev(get_labels(splits["test"]))


def test_saved_model_scores_every_complete_stay(results, stays):
    shared_cols = ("admission_id", "split", LABEL)
    assert_same_rows(
        select_columns(results["score_with_saved_model"], *shared_cols),
        select_columns(stays, *shared_cols),
    )
    assert_beats_mean_baseline(results["score_with_saved_model"])


def test_loaded_model_matches_original_on_unlabelled_data(spark, awkward_dir, tmp_path):
    data = steps.model_data(spark, awkward_dir, steps.VOCABULARY_COHORTS)
    original_scorer = steps.fit_base_scorer(data, data.features(BASE))
    original_scorer.save(str(tmp_path / "model"))
    unlabelled_df = (
        data.clean.filter(BASE.owns_row)
        .drop(LABEL)
        .replace("Medicare", "never seen", "insurance")
    )
    scored_df = StayScorer.load(spark, str(tmp_path / "model")).score(unlabelled_df)
    assert_same_rows(scored_df, original_scorer.score(unlabelled_df), tolerance=0)
    assert None not in column(scored_df, "predicted_hours")


@pytest.mark.parametrize("hours", [[0.0], [50.0, 52.0], [0.0, 1_000.0]])
def test_predictions_exclude_trees_with_empty_bootstrap_samples(spark, hours):
    rows = [(str(label), label, [label, 1.0]) for label in hours]
    examples_df = create_local_df(
        spark, rows, "id string, label double, features array<float>"
    )
    forest = CompactForest.fit(examples_df, Layout.of_numbers(["a", "b"]), trees=200)
    predictions = column(forest.predict(examples_df), "prediction")
    assert forest.voting_share == pytest.approx(1 - math.exp(-len(hours)), abs=0.1)
    assert all(min(hours) <= prediction <= max(hours) for prediction in predictions)
    assert fmean(predictions) == pytest.approx(
        fmean(hours), abs=0.06 * (max(hours) - min(hours))
    )


def test_short_stays_are_overestimated_and_long_ones_underestimated(results):
    test_rows = group_rows_by(results["score_with_saved_model"], "split")["test"]
    days = sorted(
        results["prediction_error_direction"], key=lambda day: day["actual_day"]
    )
    assert {day["actual_day"]: day["stays"] for day in days} == Counter(
        int(hours // 24) for hours in get_labels(test_rows)
    )
    assert sum(day["stays"] * day["rmse"] ** 2 for day in days) / len(
        test_rows
    ) == pytest.approx(rmse(test_rows) ** 2)
    assert days[0]["mean_error"] > 0 > days[-1]["mean_error"]


def test_patient_holdout_assigns_each_patient_to_one_split(results, inliers):
    rows = results["patient_holdout_validation"]
    shared_cols = ("admission_id", "patient_id", LABEL)
    assert_same_rows(
        select_columns(rows, *shared_cols), select_columns(inliers, *shared_cols)
    )
    assignments = list(group_rows_by(rows, "patient_id", "split"))
    assert len(assignments) == len(group_rows_by(rows, "patient_id"))
    assert fmean(split == "test" for _, split in assignments) == pytest.approx(
        0.2, abs=0.06
    )
    assert_beats_mean_baseline(rows)


def test_training_period_precedes_temporal_holdout(results, stays):
    rows = results["temporal_holdout_validation"]
    splits = group_rows_by(rows, "split")
    assert len(rows) == len(stays) and set(splits) - {"open"} == {
        "train",
        "outlier",
        "test",
    }
    assert 0.2 <= len(splits["test"]) / len(rows) < 0.21
    pre_cutoff_rows = splits["train"] + splits["outlier"]
    assert max(row["discharge_time"] for row in pre_cutoff_rows) < min(
        row["admission_time"] for row in splits["test"]
    )
    assert_beats_mean_baseline(rows)


def test_future_stays_do_not_leak_into_training(spark, results, sample_dir, tmp_path):
    future_ids = {
        row["admission_id"]
        for row in results["temporal_holdout_validation"]
        if row["split"] in ("test", "open")
    }
    tables = {
        table.name: pq.read_table(f"{sample_dir}/{table.name}.parquet").to_pylist()
        for table in STAY_TABLES
    }
    for stay in tables["admission"]:
        if stay["admission_id"] in future_ids:
            stay |= {
                "admission_location": "A NEW WARD",
                "discharge_time": stay["discharge_time"] + timedelta(days=20),
            }
    changed_dir = write_input(tmp_path, tables)
    job_names = ("temporal_holdout_validation", "forecast_remaining_stay")
    for name, rows in run_jobs(
        spark, {name: partial(JOBS[name], spark, changed_dir) for name in job_names}
    ).items():
        assert_same_rows(
            *(
                [row for row in output if row["admission_id"] not in future_ids]
                for output in (rows, results[name])
            )
        )


def test_remaining_hours_are_forecast_for_each_midnight_snapshot_of_complete_stays(
    results,
):
    rows = results["forecast_remaining_stay"]
    shared_cols = ("admission_id", "snapshot_time", "remaining_hours")
    split_by_id = {
        row["admission_id"]: row["split"]
        for row in results["temporal_holdout_validation"]
    }
    snapshots = [
        row
        for row in results["stay_day_snapshots"]
        if row["admission_id"] in split_by_id
    ]
    assert_same_rows(
        select_columns(rows, *shared_cols), select_columns(snapshots, *shared_cols)
    )
    assert all(
        row["split"] == split_by_id[row["admission_id"]].replace("outlier", "train")
        for row in rows
    )

    def get_actual_and_predicted(split: str) -> list[list[float]]:
        return [
            [row[name] for row in group_rows_by(rows, "split")[split]]
            for name in ("remaining_hours", "predicted_hours")
        ]

    actual, predicted = get_actual_and_predicted("train")
    assert all(min(actual) <= row["predicted_hours"] <= max(actual) for row in rows)
    assert math.dist(actual, predicted) / math.sqrt(len(actual)) < pstdev(actual)
    assert correlation(*get_actual_and_predicted("test")) > 0.1


def test_post_admission_features_and_outlier_removal_understate_rmse(results, stays):
    metrics = {
        (row["feature_set"], row["split"]): row
        for row in results["admission_time_errors"]
    }
    held_out_count = sum(compute_split_value(stay) < 0.2 for stay in stays)
    assert len(metrics) == 6
    assert (
        metrics["at_admission", "held_out"]["row_count"]
        == held_out_count
        > metrics["at_admission", "test"]["row_count"]
    )
    expected_rmse_order = [
        ("whole_stay", "test"),
        ("at_admission", "test"),
        ("at_admission", "held_out"),
    ]
    assert (
        sorted(expected_rmse_order, key=lambda key: metrics[key]["rmse"])
        == expected_rmse_order
    )


def test_fits_separate_forest_per_admission_type(results, inliers):
    rows = results["forests_by_admission_type"]
    shared_cols = ("admission_id", "admission_type", "split")
    expected = [
        stay
        for stay in inliers
        if stay["admission_type"] in ("Urgent", "Observation", "Planned")
    ]
    assert_same_rows(
        select_columns(rows, *shared_cols), select_columns(expected, *shared_cols)
    )
    assert_beats_mean_baseline(rows, "pooled_hours")
    assert_beats_mean_baseline(rows, "type_hours")
    for type_rows in group_rows_by(rows, "admission_type").values():
        train_labels = get_labels(group_rows_by(type_rows, "split")["train"])
        assert all(
            min(train_labels) <= row["type_hours"] <= max(train_labels)
            for row in type_rows
        )


def test_forests_beat_mean_baseline_per_admission_type_on_larger_dataset(
    spark, data_root
):
    rows_by_type = group_rows_by(
        collect_dicts(
            validation.forests_by_admission_type(spark, f"{data_root}/sf0.1")
        ),
        "admission_type",
    )
    assert len(rows_by_type) == 3
    for type_rows in rows_by_type.values():
        test_rows = group_rows_by(type_rows, "split")["test"]
        assert max(
            rmse(test_rows, "type_hours"), rmse(test_rows, "pooled_hours")
        ) < pstdev(get_labels(test_rows))


def test_feature_reduction_stops_when_all_importances_exceed_threshold(
    spark, results, reduction_dir
):
    rounds = group_rows_by(results["reduce_features_until_stable"], "round_no")
    assert sorted(rounds) == list(range(1, len(rounds) + 1)) and len(rounds) > 1
    for round_no, rows in rounds.items():
        selected_features, is_last = {
            row["feature"] for row in rows if row["kept"]
        }, round_no == len(rounds)
        assert sum(row["importance"] for row in rows) == pytest.approx(1)
        assert all(
            row["kept"] == (row["importance"] > 0.01) and row["is_final"] == is_last
            for row in rows
        )
        assert (len(selected_features) == len(rows)) == is_last
        assert is_last or selected_features == {
            row["feature"] for row in rounds[round_no + 1]
        }
    saved_forest = StayScorer.load(
        spark, TableStore(spark, reduction_dir).location(steps.STAY_MODEL)
    ).forest
    assert saved_forest.importances() == pytest.approx(
        {row["feature"]: row["importance"] for row in rounds[len(rounds)]}
    )


def test_added_features_are_compared_on_the_same_stays(results, inliers):
    splits = group_rows_by(results["forest_with_regimens_and_congestion"], "split")
    test_metrics = {row["feature_set"]: row for row in splits["test"]}
    added_counts = {
        name: row["feature_count"] - test_metrics["base"]["feature_count"]
        for name, row in test_metrics.items()
    }
    assert added_counts == {"base": 0, "congestion": 2, "regimens": 7, "both": 9}
    for row in test_metrics.values():
        assert row["row_count"] == len(group_rows_by(inliers, "split")["test"])
        assert row["rmse_reduction"] == pytest.approx(
            test_metrics["base"]["rmse"] - row["rmse"]
        )
        assert row["rmse"] < row["baseline_rmse"]


def test_prediction_interval_coverage_is_near_nominal(results, inliers):
    rows = results["stay_length_intervals"]
    assert_same_rows(
        select_columns(rows, "admission_id"),
        select_columns(group_rows_by(inliers, "split")["test"], "admission_id"),
    )
    assert all(
        0 < row["low_hours"] < row["predicted_hours"] < row["high_hours"]
        for row in rows
    )
    assert fmean(row["is_covered"] for row in rows) == pytest.approx(0.8, abs=0.1)


def test_bed_forecast_reports_actual_occupancy_and_error(results, stays):
    held_out = [stay for stay in stays if not 0.2 <= compute_split_value(stay) < 0.5]

    def count_occupied_beds(day: date) -> int:
        return sum(
            stay["admission_time"].date() <= day < stay["discharge_time"].date()
            for stay in held_out
        )

    days = results["forecast_bed_occupancy"]
    assert all(
        day["occupied_beds"] == count_occupied_beds(day["census_date"]) for day in days
    )
    assert all(
        day["forecast_error"] == day["forecast_beds"] - day["occupied_beds"]
        for day in days
    )


def test_bed_forecast_is_unbiased_on_larger_dataset(spark, data_root):
    forecast_df = forecasts.forecast_bed_occupancy(spark, f"{data_root}/sf0.1")
    assert forecast_df.selectExpr("sum(forecast_beds) / sum(occupied_beds)").first()[
        0
    ] == pytest.approx(1, abs=0.04)


def test_empty_input_produces_no_forecasts(spark, empty_dir):
    results = run_jobs(
        spark,
        {name: partial(job, spark, empty_dir) for name, job in FORECAST_JOBS.items()},
    )
    assert {name for name, rows in results.items() if rows} == {
        "reduce_features_until_stable"
    }
