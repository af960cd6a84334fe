"""Tests that study jobs are mutually consistent, cover the expected stays and beat the mean baseline on held-out data."""

import math
from collections import Counter
from dataclasses import replace
from functools import partial
from statistics import correlation, fmean, pstdev

import pytest

from staycast.definitions import load_sql_definition
from staycast.jobs import JOBS
from staycast.models.cohort_forests import CohortScorer
from staycast.models.dataset import ModelData
from staycast.models.forests import Forests
from staycast.models.params import TUNED_PARAMS
from staycast.models.search import PARAM_GRID, SEARCH_PARAMS, best_params
from staycast.operators.cohorts import COHORTS
from staycast.operators.outliers import OutlierScreen
from staycast.plans import steps, study
from staycast.plans.forecasts import score_delivered_stays, score_stays
from staycast.sources.scratch import stage
from staycast.sources.store import TableStore
from tests.deliveries import read_delivery_rows, upsert_delivery
from tests.support import (
    assert_same_rows,
    group_rows_by,
    get_labels,
    select_columns,
    rmse,
    collect_dicts,
    run_jobs,
    run_sql,
    count_table_versions,
    write_input,
)

STUDY_JOBS = {
    name: job for name, job in JOBS.items() if job.__module__ == study.__name__
}
PERSISTING_JOBS = (
    "length_of_stay_study",
    "tune_forest_grid",
    "train_cohort_forests",
    "reduce_and_refit",
)
STAY_COLUMNS = ("cohort", "admission_id", "duration_hours", "split")


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("study")


def build_study_calls(spark, data_dir: str) -> dict[str, partial]:
    """Bind each study job to the raw tables, except `model_from_cohort_files`, which reads cohorts exported from them."""

    def run_on_exported_cohorts(output_dir: str | None = None):
        steps.export_cohorts(export_store := TableStore(spark), data_dir)
        return study.model_from_cohort_files(spark, export_store.root.path, output_dir)

    calls = {name: partial(job, spark, data_dir) for name, job in STUDY_JOBS.items()}
    return calls | {"model_from_cohort_files": partial(run_on_exported_cohorts)}


@pytest.fixture(scope="module")
def results(spark, sample_dir, output) -> dict[str, list[dict]]:
    calls = build_study_calls(spark, sample_dir)
    persisting_calls = {
        name: partial(calls[name], str(output / name))
        for name in (*PERSISTING_JOBS, "model_from_cohort_files")
    }
    return run_jobs(spark, calls | persisting_calls)


@pytest.fixture(scope="module")
def stores(spark, results, output) -> dict[str, TableStore]:
    return {
        job_dir.name: TableStore(spark, str(job_dir)) for job_dir in output.iterdir()
    }


@pytest.fixture(scope="module")
def stays(results) -> dict[tuple[str, str], list[dict]]:
    return group_rows_by(results["train_cohort_forests"], "cohort", "split")


def test_predictions_cover_train_and_test_splits(results, stays, sample_dir):
    expected_splits = run_sql(load_sql_definition("split_train_test"), sample_dir)
    assert_same_rows(
        select_columns(results["train_cohort_forests"], *STAY_COLUMNS), expected_splits
    )
    assert {row["predicted_hours"] for row in stays["base", "unused"]} == {None}
    for cohort in COHORTS:
        train_rows, test_rows = stays[cohort.name, "train"], stays[cohort.name, "test"]
        assert all(
            min(get_labels(train_rows))
            <= row["predicted_hours"]
            <= max(get_labels(train_rows))
            for row in train_rows + test_rows
        )
        assert rmse(test_rows) < pstdev(get_labels(test_rows))


def test_forests_are_saved_with_features_and_params(spark, results, stores):
    forests = Forests.load(spark, stores["train_cohort_forests"].location("forests"))
    for cohort, rows in group_rows_by(results["feature_importances"], "cohort").items():
        assert forests.specs[cohort].features == tuple(
            sorted(row["feature"] for row in rows)
        )
        assert forests.specs[cohort].params == TUNED_PARAMS
    assert (
        forests.pages.filter("path = ''").selectExpr("explode(trees)").count()
        == len(COHORTS) * TUNED_PARAMS.trees
    )


@pytest.mark.parametrize("cohort", ["base", "vitals"])
def test_saved_forest_reproduces_original_predictions(
    spark, sample_dir, stores, stays, cohort
):
    scored_df = score_stays(
        spark, sample_dir, stores["train_cohort_forests"].root.path, cohort=cohort
    )
    predictions = dict(scored_df.select("admission_id", "predicted_hours").collect())
    assert None not in predictions.values()
    assert all(
        predictions[row["admission_id"]] == row["predicted_hours"]
        for row in stays[cohort, "test"]
    )


def test_delivery_predictions_match_scoring_upserted_tables(
    spark, awkward_tables, awkward_dir, stores, tmp_path
):
    delivery_rows = read_delivery_rows(awkward_dir)
    model_dir = stores["train_cohort_forests"].root.path
    upserted_dir = write_input(
        tmp_path / "changed", upsert_delivery(awkward_tables, delivery_rows)
    )
    clean_df = stage(steps.clean_cohorts(spark, upserted_dir))
    expected_df = CohortScorer.load(
        spark, stores["train_cohort_forests"].location("forests")
    ).score(clean_df)
    expected_df = expected_df.filter(
        expected_df.admission_id.isin(
            [row["admission_id"] for row in delivery_rows["admission"]]
        )
    )
    for _ in range(2):
        scored_df = score_delivered_stays(
            spark, awkward_dir, str(tmp_path / "output"), model_dir
        )
    assert_same_rows(scored_df, expected_df.select(*scored_df.columns))
    assert scored_df.dropna().select("cohort").distinct().count() == len(COHORTS)
    assert (
        not TableStore(spark, str(tmp_path / "output")).read("rejected_lines").isEmpty()
    )


def test_model_from_cohort_files_trains_with_caller_settings(spark, results, stores):
    rows = results["model_from_cohort_files"]
    store = stores["model_from_cohort_files"]
    assert_same_rows(store.read("predictions"), rows)
    scorer = CohortScorer.load(spark, store.location("forests"))
    assert {spec.params for spec in scorer.forests.specs.values()} == {
        replace(TUNED_PARAMS, max_features="sqrt")
    }
    assert {name for row in rows for name in row["indicators"]} <= {
        indicator.name for indicator in scorer.encoding.indicators
    }
    assert all(
        (row["predicted_hours"] is None) == (row["split"] == "unused") for row in rows
    )
    rmse_by_split = {
        (row.cohort, row.split): row.rmse for row in store.read("metrics").collect()
    }
    for cohort in COHORTS:
        test_rows = group_rows_by(rows, "cohort", "split")[cohort.name, "test"]
        assert rmse_by_split[cohort.name, "test"] == pytest.approx(
            rmse(test_rows)
        ) and rmse(test_rows) < pstdev(get_labels(test_rows))
        assert rmse_by_split[cohort.name, "train"] < rmse_by_split[cohort.name, "oob"]


def test_oob_rmse_is_between_train_and_baseline_rmse(results, stays):
    for cohort, rows in group_rows_by(
        results["out_of_bag_predictions"], "cohort"
    ).items():
        common_columns = ("admission_id", "predicted_hours")
        assert_same_rows(
            select_columns(rows, *common_columns),
            select_columns(stays[cohort, "train"], *common_columns),
        )
        assert fmean(row["oob_trees"] for row in rows) == pytest.approx(
            300 / math.e, abs=3
        )
        assert rmse(rows) < rmse(rows, "oob_hours") < pstdev(get_labels(rows))


def test_compare_models_metrics_match_predictions(results, stays):
    oob_by_cohort = group_rows_by(results["out_of_bag_predictions"], "cohort")
    best_cohort = min(COHORTS, key=lambda cohort: rmse(stays[cohort.name, "test"])).name
    assert len(results["compare_models"]) == 3 * len(COHORTS)
    for row in results["compare_models"]:
        is_oob = row["split"] == "oob"
        rows = (
            oob_by_cohort[row["cohort"]]
            if is_oob
            else stays[row["cohort"], row["split"]]
        )
        model_rmse = rmse(rows, "oob_hours" if is_oob else "predicted_hours")
        baseline_rmse = pstdev(get_labels(rows))
        expected = [
            len(rows),
            fmean(get_labels(rows)),
            baseline_rmse,
            model_rmse,
            1 - (model_rmse / baseline_rmse) ** 2,
            1 - model_rmse / baseline_rmse,
        ]
        assert list(row.values())[2:-1] == pytest.approx(expected)
        assert row["is_best"] == (row["cohort"] == best_cohort)


def test_actual_vs_predicted_covers_all_vitals_test_stays(results, stays):
    test_rows = stays["vitals", "test"]
    day_pairs = [
        (int(row["duration_hours"] // 24), int(row["predicted_hours"] // 24))
        for row in test_rows
    ]
    cells = results["actual_vs_predicted"]
    predictions = [row["predicted_hours"] for row in test_rows]
    assert {
        (cell["actual_day"], cell["predicted_day"]): cell["stays"] for cell in cells
    } == Counter(day_pairs)
    assert {cell["max_actual_hours"] for cell in cells} == {max(get_labels(test_rows))}
    for mean_column, hours in [
        ("mean_actual_hours", get_labels(test_rows)),
        ("mean_predicted_hours", predictions),
    ]:
        assert sum(
            cell["stays"] * cell[mean_column] for cell in cells
        ) == pytest.approx(sum(hours))
    assert correlation(*zip(*day_pairs, strict=True)) > 0.3


def test_importances_rank_all_features(results, sample_dir):
    by_cohort = group_rows_by(results["feature_importances"], "cohort")
    for shape in run_sql(load_sql_definition("cohort_shapes"), sample_dir):
        rows = sorted(
            by_cohort[shape["cohort"]],
            key=lambda row: (-row["importance"], row["feature"]),
        )
        assert [row["importance_rank"] for row in rows] == list(
            range(1, shape["feature_count"] + 1)
        )
        assert sum(row["importance"] for row in rows) == pytest.approx(1)
        assert all(row["is_important"] == (row["importance"] > 0.01) for row in rows)


def test_grid_search_evaluates_all_param_combinations(results, stays, stores):
    rows = results["tune_forest_grid"]
    assert_same_rows(
        select_columns(rows, *SEARCH_PARAMS),
        select_columns(map(vars, PARAM_GRID), *SEARCH_PARAMS),
    )
    assert all(len(row["fold_mse"]) == 3 for row in rows)
    assert all(
        row["cv_rmse"] ** 2 == pytest.approx(fmean(row["fold_mse"])) for row in rows
    )
    [best], [default] = (
        group_rows_by(rows, "is_best")[True],
        group_rows_by(rows, "is_default")[True],
    )
    assert (
        best["cv_rmse"]
        == min(row["cv_rmse"] for row in rows)
        < pstdev(get_labels(stays["base", "train"]))
    )
    assert [default[name] for name in SEARCH_PARAMS] == [100, 0, 2, 1]
    assert_same_rows(
        stores["tune_forest_grid"].read("best_params"),
        select_columns([best], *SEARCH_PARAMS),
    )


def test_feature_selection_keeps_important_features(results):
    importances = group_rows_by(results["feature_importances"], "cohort")
    by_feature_set = group_rows_by(results["reduce_and_refit"], "feature_set")
    common_columns = ("cohort", "split", "row_count", "baseline_rmse", "rmse", "r2")
    assert_same_rows(
        select_columns(by_feature_set["initial"], *common_columns),
        select_columns(results["compare_models"], *common_columns),
    )
    assert len(by_feature_set["reduced"]) == len(by_feature_set["initial"])
    for row in by_feature_set["reduced"]:
        assert row["features"] == sorted(
            entry["feature"]
            for entry in importances[row["cohort"]]
            if entry["is_important"]
        )
        assert row["rmse"] < row["baseline_rmse"]


def test_reduced_forests_are_saved_with_features_and_search_results(
    spark, results, stores
):
    store = stores["reduce_and_refit"]
    selected_features = {
        row["cohort"]: row["features"]
        for row in results["reduce_and_refit"]
        if row["feature_set"] == "reduced"
    }
    specs = CohortScorer.load(spark, store.location("reduced_forests")).forests.specs
    assert dict(store.read("kept_features").collect()) == selected_features
    assert {
        name: list(spec.features) for name, spec in specs.items()
    } == selected_features
    assert store.read("reduced_search_results").count() == len(PARAM_GRID)
    assert {spec.params for spec in specs.values()} == {
        best_params(store.read("reduced_search_results"))
    }


def test_top_features_returns_five_most_important_per_cohort(results):
    by_feature_set = group_rows_by(results["top_features"], "feature_set")
    common_columns = ("cohort", "feature", "importance")
    top_ranked = (
        row for row in results["feature_importances"] if row["importance_rank"] <= 5
    )
    assert_same_rows(
        select_columns(by_feature_set["initial"], *common_columns),
        select_columns(top_ranked, *common_columns),
    )
    selected_features = {
        (row["cohort"], row["feature"])
        for row in results["feature_importances"]
        if row["is_important"]
    }
    assert len(
        selected_features
        & set(group_rows_by(by_feature_set["reduced"], "cohort", "feature"))
    ) == 5 * len(COHORTS)


def test_study_uses_best_grid_search_params(results):
    [best_params] = select_columns(
        group_rows_by(results["tune_forest_grid"], "is_best")[True], *SEARCH_PARAMS
    )
    rows = results["length_of_stay_study"]
    assert select_columns(rows, *SEARCH_PARAMS) == [best_params] * 3 * len(COHORTS)
    assert all(
        row["rmse"] < row["baseline_rmse"] and row["meets_target"] == (row["rmse"] <= 5)
        for row in rows
    )


def test_study_skips_completed_stages_on_resume(
    spark, sample_dir, results, output, monkeypatch
):
    fit_steps = [
        (study, "fit_vocabulary"),
        (OutlierScreen, "fit"),
        (ModelData, "inliers"),
        (Forests, "fit"),
    ]
    for target, attribute in fit_steps:
        monkeypatch.delattr(target, attribute)
    study_dir = output / "length_of_stay_study"
    initial_versions = count_table_versions(study_dir)
    rerun_versions = dict.fromkeys(["predictions", "metrics"], 2)
    assert {
        "search_results",
        "forests",
        "feature_importances",
        "bp_cohort",
        "bp_model_ready",
    } <= set(initial_versions)
    for name in rerun_versions:
        (study_dir / name / "v000001" / "_FINISHED").unlink()
    assert_same_rows(
        study.length_of_stay_study(spark, sample_dir, str(study_dir)),
        results["length_of_stay_study"],
    )
    assert count_table_versions(study_dir) == initial_versions | rerun_versions

    monkeypatch.delattr(Forests, "load")
    assert_same_rows(
        study.length_of_stay_study(spark, sample_dir, str(study_dir)),
        results["length_of_stay_study"],
    )


def test_changing_sample_share_refits_models_and_reuses_cohorts(
    spark, sample_dir, results, output
):
    study_dir = output / "length_of_stay_study"
    initial_versions = count_table_versions(study_dir)
    sampled_metrics = collect_dicts(
        study.length_of_stay_study(spark, sample_dir, str(study_dir), sample_share=0.3)
    )
    rewritten_tables = {
        name
        for name, count in count_table_versions(study_dir).items()
        if count > initial_versions[name]
    }
    assert rewritten_tables == {
        "search_results",
        "forests",
        "predictions",
        "feature_importances",
        "metrics",
    }
    assert len(sampled_metrics) == len(results["length_of_stay_study"])
    assert all(row["rmse"] < row["baseline_rmse"] for row in sampled_metrics)


def test_study_jobs_handle_empty_input(spark, empty_dir):
    results = run_jobs(spark, build_study_calls(spark, empty_dir))
    non_empty_jobs = {"tune_forest_grid", "feature_importances", "top_features"}
    assert {name for name, rows in results.items() if rows} == non_empty_jobs
    assert {row["cv_rmse"] for row in results["tune_forest_grid"]} == {None}
    assert {row["importance"] for row in results["feature_importances"]} == {0}
