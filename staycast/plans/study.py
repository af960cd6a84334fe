"""Study whether a random forest can predict length of stay to within five hours, and which features matter."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.sql import case_when, derive_columns, is_in
from staycast.models.cohort_forests import SCORED_SPLITS, CohortExamples, CohortForests
from staycast.models.dataset import Features, ModelData, fit_vocabulary
from staycast.models.forests import Forests
from staycast.models.params import TUNED_PARAMS, FeatureSubsetStrategy, ForestParams
from staycast.models.search import SEARCH_PARAMS, best_params
from staycast.operators import cohorts, metrics
from staycast.operators.cohorts import BASE, COHORTS, LABEL, PROCEDURES, VITALS, Cohort
from staycast.operators.outliers import OutlierScreen
from staycast.operators.profiling import combine_reports
from staycast.plans import steps
from staycast.session import run_together
from staycast.sources.scratch import checkpoint, stage
from staycast.sources.small import create_local_df
from staycast.sources.store import TableStore

TARGET_RMSE_HOURS = 5


def length_of_stay_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample_share: float = 1.0,
) -> DataFrame:
    """Run the full pipeline: build and preprocess the cohorts, then tune, train and evaluate four forests.

    Returns metrics per cohort on training, test and out-of-bag stays, and whether they meet the RMSE target.
    Every stage is persisted. A rerun on the same output directory skips completed stages, unless
    the input changed.

    On cohorts of many millions of stays, a ``sample_share`` below 1 gives each tree a smaller bootstrap
    sample.
    """
    cohort_store = steps.open_cohort_store(spark, data_dir, output_dir)
    store = TableStore(
        spark, cohort_store.root.path, f"{cohort_store.source}-{sample_share:g}"
    )
    if store.has("metrics"):
        return store.read("metrics")

    examples = _ensure_prepared(cohort_store, data_dir)
    search_df = store.ensure(
        "search_results", partial(examples.tune_on_base, sample_share)
    )
    params = replace(best_params(search_df), sample_share=sample_share)
    if not store.has(steps.COHORT_FORESTS):
        store.publish(steps.COHORT_FORESTS, CohortForests.fit(examples, params).save)
    fitted = CohortForests(
        examples, Forests.load(spark, store.location(steps.COHORT_FORESTS))
    )

    table_builders = {
        "predictions": fitted.predictions,
        "feature_importances": lambda: fitted.importances.coalesce(1),
    }
    metrics_df = metrics.split_metrics(
        store.ensure_all(table_builders)["predictions"], ["cohort"]
    ).selectExpr(
        "cohort",
        "split",
        *(f"{getattr(params, name)} AS {name}" for name in SEARCH_PARAMS),
        "row_count",
        "label_mean",
        "baseline_rmse",
        "rmse",
        "r2",
        f"rmse <= {TARGET_RMSE_HOURS} AS meets_target",
    )
    return store.ensure("metrics", metrics_df)


def tune_forest_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a grid search to check whether other forest hyperparameters outperform the defaults.

    Sixteen candidates are cross-validated on three folds of the base training stays. Returns each candidate's
    metrics, and writes the best hyperparameters to ``best_params``.
    """
    data = steps.model_data(spark, data_dir, steps.VOCABULARY_COHORTS)
    search_df = CohortExamples.of(data, data.all_features([BASE])).tune_on_base()
    tables = {
        "search_results": search_df,
        "best_params": search_df.filter("is_best").select(*SEARCH_PARAMS),
    }
    return TableStore(spark, output_dir).write_all(tables)["search_results"]


def train_cohort_forests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample_share: float = 1.0,
) -> DataFrame:
    """Fit a forest per cohort with the tuned hyperparameters, and save the forests with their encoding.

    Returns every model-ready stay with its prediction, which is null for ``unused`` stays. ``sample_share``
    is the size of each tree's bootstrap sample, as a fraction of the training set.
    """
    data = steps.model_data(spark, data_dir)
    fitted = _fit_tuned_forests(
        data, params=replace(TUNED_PARAMS, sample_share=sample_share)
    )
    TableStore(spark, output_dir).publish(steps.COHORT_FORESTS, fitted.save)
    output_columns = ("cohort", "admission_id", "split", LABEL)
    unused_df = data.inliers.filter("split = 'unused'").selectExpr(
        *output_columns, "NULL AS predicted_hours"
    )
    return (
        fitted.predictions()
        .selectExpr(*output_columns, "prediction AS predicted_hours")
        .union(unused_df)
    )


def model_from_cohort_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = TUNED_PARAMS.trees,
    max_depth: int = TUNED_PARAMS.max_depth,
    min_split: int = TUNED_PARAMS.min_split,
    min_leaf: int = TUNED_PARAMS.min_leaf,
    max_features: FeatureSubsetStrategy = "sqrt",
    seed: int = TUNED_PARAMS.seed,
) -> DataFrame:
    """Preprocess four prebuilt cohorts and train forests on them with custom hyperparameters.

    The input directory must contain the output of ``build_all_cohorts`` or ``export_cohorts_csv``, or
    ``<name>_cohort.csv`` files. No raw table is read. A ``max_depth`` of 0 is unlimited. Saves the forests with their
    encoding, and writes their evaluation results to ``metrics``. Writes and returns every model-ready stay with its
    indicators and its prediction, which is null for ``unused`` stays.
    """
    store = TableStore(spark, output_dir)
    params = ForestParams(
        trees, max_depth, min_split, min_leaf, max_features, seed=seed
    )
    data = ModelData.fit(
        steps.stage_for_models(steps.load_clean_cohorts_from_files(spark, data_dir))
    )
    fitted = _fit_tuned_forests(data, params=params)
    store.publish(steps.COHORT_FORESTS, fitted.save)

    scored_df = stage(fitted.predictions())
    indicators_sql = case_when(
        (cohort.owns_row, data.encoding.active_names(cohort.columns))
        for cohort in COHORTS
    )
    stays_df = data.inliers.selectExpr(
        "cohort", "admission_id", LABEL, f"{indicators_sql} AS indicators", "split"
    )
    predicted_hours_df = scored_df.selectExpr(
        "cohort", "admission_id", "prediction AS predicted_hours"
    )
    predictions_df = stays_df.join(
        predicted_hours_df, ["cohort", "admission_id"], "left"
    )
    tables = {
        "predictions": predictions_df,
        "metrics": metrics.split_metrics(scored_df, ["cohort"]),
    }
    return store.write_all(tables)["predictions"]


def out_of_bag_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an out-of-bag prediction for every training stay.

    Each stay is out of bag for about a third of the trees. Their mean prediction, ``oob_hours``, has an error
    comparable to that on unseen data, while ``predicted_hours`` uses all trees and understates the error.
    """
    train_df = _fit_tuned_forests(steps.model_data(spark, data_dir)).predictions(
        ["train"]
    )
    renamed_df = train_df.withColumnsRenamed(
        {"oob_prediction": "oob_hours", "prediction": "predicted_hours"}
    )
    return renamed_df.select(
        "cohort", "admission_id", LABEL, "oob_trees", "oob_hours", "predicted_hours"
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cohort models to see which additional features reduce the error.

    Returns one row per cohort and split (training, test and out-of-bag), with the forest's error and its ``gain``
    over the mean baseline. ``is_best`` marks the cohort with the lowest test error.
    """
    best_cohort_sql = (
        "(min(if(split = 'test', struct(rmse, cohort), NULL)) OVER ()).cohort"
    )
    metrics_df = _fit_tuned_forests(steps.model_data(spark, data_dir)).metrics()
    return derive_columns(metrics_df, is_best=f"cohort <=> {best_cohort_sql}")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of each cohort's forest, measured by reduction in squared error.

    Importances sum to 1 per cohort. Feature selection keeps the features above one percent.
    """
    return _fit_tuned_forests(steps.model_data(spark, data_dir)).importances


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the vitals forest's test predictions by actual and predicted whole days, for plotting.

    Returns one row per non-empty grid cell. A perfect model would fill only the diagonal.
    """
    fitted = _fit_tuned_forests(
        steps.model_data(spark, data_dir, [VITALS, PROCEDURES]), [VITALS]
    )
    return metrics.actual_vs_predicted(fitted.predictions(["test"]))


def reduce_and_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test whether the features above one percent importance perform as well as the full feature set.

    Reruns the grid search and refits the four forests on the selected features. Returns metrics for both feature
    sets, and saves the reduced forests with their feature lists and the results of the second search.
    """
    store = TableStore(spark, output_dir)
    models, search_df = _fit_initial_and_reduced_forests(
        steps.model_data(spark, data_dir)
    )
    selected_features_df = _build_feature_list_df(
        spark, models["reduced"].examples.features
    )
    report_tasks = {
        feature_set: partial(_get_errors_with_features, fitted)
        for feature_set, fitted in models.items()
    }
    tasks = {
        "tables": partial(
            store.write_all,
            {
                "kept_features": selected_features_df,
                "reduced_search_results": search_df,
            },
        ),
        "forests": partial(store.publish, "reduced_forests", models["reduced"].save),
        "errors": partial(run_together, spark, report_tasks),
    }
    columns = (
        "cohort",
        "feature_set",
        "split",
        "features",
        "row_count",
        "baseline_rmse",
        "rmse",
        "r2",
    )
    return combine_reports("feature_set", run_together(spark, tasks)["errors"]).select(
        *columns
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most important features of each forest.

    Rankings that agree between the ``initial`` and the ``reduced`` forests are more reliable.
    """
    models, _ = _fit_initial_and_reduced_forests(steps.model_data(spark, data_dir))
    importances_df = combine_reports(
        "feature_set", {name: fitted.importances for name, fitted in models.items()}
    )
    top_features_df = metrics.top_features(importances_df)
    return top_features_df.select(
        "cohort", "feature_set", "importance_rank", "feature", "importance"
    )


def _ensure_prepared(store: TableStore, data_dir: str) -> CohortExamples:
    """Run and persist any incomplete preprocessing stages, then load the examples from the final stage."""
    spark = store.spark
    steps.ensure_cohorts(store, data_dir)
    clean_df = store.ensure(
        "clean_cohorts", partial(steps.clean_cohorts, spark, data_dir)
    )
    artifacts = store.ensure_all(
        {
            "vocabulary": lambda: fit_vocabulary(clean_df).coalesce(1),
            "outlier_statistics": lambda: OutlierScreen.fit(clean_df)
            .statistics(spark)
            .coalesce(1),
        }
    )
    data = ModelData(
        clean_df,
        artifacts["vocabulary"],
        OutlierScreen.from_statistics(artifacts["outlier_statistics"]),
    )
    model_ready_dfs = store.ensure_all(
        {
            f"{cohort.name}_model_ready": partial(data.training_table, cohort)
            for cohort in COHORTS
        }
    )
    stays_df = cohorts.union_cohorts(
        dict(zip(COHORTS, model_ready_dfs.values(), strict=True))
    ).filter(is_in("split", SCORED_SPLITS))
    projected_df = stays_df.select("cohort", "admission_id", "split", LABEL, "features")
    examples_df = derive_columns(
        projected_df, model="cohort", id="admission_id", label=f"double({LABEL})"
    )
    return CohortExamples(examples_df, data.all_features(), data.encoding)


def _fit_tuned_forests(
    data: ModelData,
    selected_cohorts: Sequence[Cohort] = COHORTS,
    params: ForestParams = TUNED_PARAMS,
) -> CohortForests:
    return CohortForests.fit(
        CohortExamples.of(data, data.all_features(selected_cohorts)), params
    )


def _fit_initial_and_reduced_forests(
    data: ModelData,
) -> tuple[dict[str, CohortForests], DataFrame]:
    """Fit forests on the full and reduced feature sets, and return them with the reduced set's search results."""
    initial_forests = _fit_tuned_forests(data)
    reduced_examples = CohortExamples.of(data, initial_forests.important_features())
    search_df = reduced_examples.tune_on_base()
    return {
        "initial": initial_forests,
        "reduced": CohortForests.fit(reduced_examples, best_params(search_df)),
    }, search_df


def _get_errors_with_features(fitted: CohortForests) -> DataFrame:
    metrics_df = checkpoint(fitted.metrics())
    return metrics_df.join(
        _build_feature_list_df(metrics_df.sparkSession, fitted.examples.features),
        "cohort",
    )


def _build_feature_list_df(spark: SparkSession, features: Features) -> DataFrame:
    rows = [(cohort.name, list(names)) for cohort, names in features.items()]
    return create_local_df(
        spark, rows, "cohort string, features array<string>"
    ).coalesce(1)
