"""Forecasting jobs: batch scoring, prediction intervals, remaining length of stay and daily bed demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staycast.functions.sql import derive_columns
from staycast.models.cohort_forests import CohortExamples, CohortForests, CohortScorer
from staycast.models.compact import StayScorer
from staycast.models.dataset import cohort_split
from staycast.models.params import TUNED_PARAMS
from staycast.operators import cleaning, cohorts, metrics, refresh
from staycast.operators.cohorts import BASE, COHORTS, LABEL, CohortName
from staycast.operators.delivery import Delivery, apply_rows
from staycast.operators.encoding import OneHotEncoding, fit_one_hot, recode_categories
from staycast.operators.occupancy import daily_census
from staycast.operators.skew import find_hot_keys, salted_join
from staycast.operators.snapshots import SNAPSHOT_COUNTS, build_daily_snapshots
from staycast.operators.splitting import time_split
from staycast.plans import steps
from staycast.session import run_together
from staycast.sources.records import (
    STAY_TABLES,
    compute_input_fingerprint,
    read_stay_records,
    read_table,
)
from staycast.sources.schemas import ADMISSION, IMPORT_LINE, RAW_TABLES, VITAL
from staycast.sources.scratch import checkpoint, stage
from staycast.sources.store import TableStore

# Admission-time features that the remaining-stay model uses in addition to the snapshot features.
_ADMISSION_NUMERIC_FEATURES = ("age", "readmission_status")
_ADMISSION_CATEGORICAL_FEATURES = ("gender", "admission_type", "admission_location")


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the serving model, then reload it and score every complete stay.

    Outliers and stays with unseen categories are also scored, as they would be in production. The predictions
    are written with each stay's ``split``.
    """
    store = TableStore(spark, output_dir)
    data = steps.model_data(spark, data_dir, steps.VOCABULARY_COHORTS)
    scorer = StayScorer.load(spark, steps.train_stay_model(store, data))
    predictions = scorer.score(data.stays.filter(BASE.owns_row))
    return store.write(
        "predictions",
        predictions.select("admission_id", "split", LABEL, "predicted_hours"),
    )


def score_stays(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    cohort: CohortName | None = None,
) -> DataFrame:
    """Score every complete stay with a model previously saved in ``model_dir`` and write the predictions.

    Uses the serving model by default. If ``cohort`` is set, scores that cohort's stays with its deep random forest.
    """
    model_store = TableStore(spark, model_dir)
    if cohort is None:
        scorer = StayScorer.load(spark, model_store.location(steps.STAY_MODEL))
        stays = steps.clean_cohorts(spark, data_dir, [BASE])
    else:
        scorer = CohortScorer.load(spark, model_store.location(steps.COHORT_FORESTS))
        stays = stage(steps.clean_cohorts(spark, data_dir, [cohorts.named(cohort)]))
    predictions = scorer.score(stays).select(
        "admission_id", "patient_id", LABEL, "predicted_hours"
    )
    return TableStore(spark, output_dir).write("predictions", predictions)


def score_delivered_stays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the stays that a delivery inserts or updates, once per cohort in which they are complete.

    The forests and their encoding are loaded from ``model_dir``. If it is omitted, they are trained on the raw tables
    only and saved in the output directory, unless a previous run already did so. The delivery never affects them.

    Features are computed only for the affected patients, from their combined raw and delivered records. Invalid lines
    are written to ``rejected_lines``. A rerun overwrites ``delivered_predictions``, so no stay is counted twice.
    """
    store = TableStore(
        spark, output_dir, compute_input_fingerprint(spark, data_dir, RAW_TABLES)
    )

    def load_or_train_scorer() -> CohortScorer:
        if model_dir is None and not store.has(steps.COHORT_FORESTS):
            data = steps.model_data(spark, data_dir)
            forests = CohortForests.fit(
                CohortExamples.of(data, data.all_features()), TUNED_PARAMS
            )
            store.publish(steps.COHORT_FORESTS, forests.save)
        return CohortScorer.load(
            spark,
            TableStore(spark, model_dir or store.root.path).location(
                steps.COHORT_FORESTS
            ),
        )

    def load_delivery_and_stays() -> tuple[Delivery, DataFrame]:
        parsed_delivery = Delivery.parse(read_table(spark, data_dir, IMPORT_LINE))
        return parsed_delivery, stage(
            _load_delivered_stays(spark, data_dir, parsed_delivery)
        )

    scorer, (delivery, stays) = run_together(
        spark, {"scorer": load_or_train_scorer, "stays": load_delivery_and_stays}
    ).values()
    output_cols = (
        "cohort",
        "admission_id",
        "patient_id",
        "readmission_status",
        LABEL,
        "indicators",
        "predicted_hours",
    )
    predictions = scorer.score(stays).select(*output_cols)
    tables = {
        "delivered_predictions": predictions,
        "rejected_lines": delivery.rejected(),
    }
    return store.write_all(tables)["delivered_predictions"]


def stay_length_intervals(
    spark: SparkSession, data_dir: str, coverage: float = 0.8
) -> DataFrame:
    """Compute a length-of-stay prediction interval, in hours, for each test stay at the given ``coverage``.

    The intervals are calibrated on out-of-bag errors, so no separate calibration set is needed.
    """
    data = steps.model_data(spark, data_dir, steps.VOCABULARY_COHORTS)
    forests = CohortForests.fit(
        CohortExamples.of(data, data.all_features([BASE])), TUNED_PARAMS
    )
    predictions = checkpoint(forests.predictions())
    oob_predictions = predictions.selectExpr("label", "oob_prediction AS prediction")
    return metrics.with_prediction_intervals(
        predictions.filter("split = 'test'"), oob_predictions, coverage
    ).selectExpr(
        "admission_id",
        LABEL,
        "prediction AS predicted_hours",
        "low AS low_hours",
        "high AS high_hours",
        "label BETWEEN low AND high AS is_covered",
    )


def stay_day_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a point-in-time feature table with a snapshot of each valid stay at every midnight it spans.

    Each row has the elapsed hours, the medication events and procedures recorded before that midnight, and the service
    at that time. The label is the remaining length of stay in hours.
    """
    return TableStore(spark, output_dir).write(
        "stay_day_snapshots", _load_snapshots(spark, data_dir)
    )


def forecast_remaining_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each complete stay's remaining hours at every midnight, using point-in-time features.

    The forest and its encoding are fitted on all snapshots of stays that ended before the latest 20% of stays began,
    including very long stays. Returns every snapshot with its stay's ``split`` and the actual and predicted hours.
    """
    base = stage(steps.clean_cohorts(spark, data_dir, [BASE]))
    split = time_split(base, steps.TIME_SPLIT_TEST_FRACTION).alias("split")
    stays = base.select(
        "admission_id",
        *_ADMISSION_NUMERIC_FEATURES,
        *_ADMISSION_CATEGORICAL_FEATURES,
        split
    )
    snapshots = stage(_load_snapshots(spark, data_dir).join(stays, "admission_id"))

    train_df = snapshots.filter("split = 'train'")
    categorical_cols = (*_ADMISSION_CATEGORICAL_FEATURES, "current_service")
    encoding = OneHotEncoding.from_vocabulary(
        fit_one_hot(recode_categories(train_df), categorical_cols), categorical_cols
    )
    features = (
        "elapsed_hours",
        *SNAPSHOT_COUNTS,
        *_ADMISSION_NUMERIC_FEATURES,
        *(indicator.name for indicator in encoding.indicators),
    )
    scorer = steps.fit_scorer(
        train_df,
        features,
        encoding,
        "remaining_hours",
        "struct(admission_id, snapshot_time)",
    )
    predictions = scorer.score(snapshots)
    return predictions.select(
        "admission_id", "snapshot_time", "split", "remaining_hours", "predicted_hours"
    )


def forecast_bed_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily bed occupancy from admission-time predictions and compare it with actual occupancy.

    The longest stays contribute heavily to occupancy, so outliers are kept for both training and forecasting. The
    forecast covers all complete stays outside the training set.
    """
    data = steps.model_data(spark, data_dir, steps.VOCABULARY_COHORTS)
    base = data.clean.filter(BASE.owns_row)
    is_training = cohort_split() == "train"
    scorer = steps.fit_scorer(
        base.filter(is_training), data.features_at_admission(), data.encoding
    )
    expected_end = expr(
        "admission_time + predicted_hours * INTERVAL '1' HOUR AS expected_end"
    )
    predictions = scorer.score(base.filter(~is_training))
    stays = checkpoint(
        predictions.select("admission_time", "discharge_time", expected_end).dropna()
    )

    actual = daily_census(stays).selectExpr(
        "census_date", "occupied_at_end AS occupied_beds"
    )
    forecast = daily_census(derive_columns(stays, discharge_time="expected_end"))
    daily_occupancy = actual.join(
        forecast.selectExpr("census_date", "occupied_at_end AS forecast_beds"),
        "census_date",
        "full",
    )
    return derive_columns(
        daily_occupancy.fillna(0), forecast_error="forecast_beds - occupied_beds"
    )


def _load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_stay_records(spark, data_dir)
    stays = cleaning.get_valid_stays(records.admission, records.service)
    return build_daily_snapshots(
        stays, records.emar, records.procedures_icd, records.service
    )


def _load_delivered_stays(
    spark: SparkSession, data_dir: str, delivery: Delivery
) -> DataFrame:
    """Apply the full delivery and return the union of cleaned cohort rows for stays with a valid admission line."""
    delivered_admissions = stage(
        delivery.rows(ADMISSION).select("admission_id", "patient_id")
    )
    patient_ids = delivered_admissions.select("patient_id").distinct()
    records = refresh.apply_delivery_lines(
        read_stay_records(spark, data_dir), delivery.valid_lines(STAY_TABLES)
    )
    vital = apply_rows(read_table(spark, data_dir, VITAL), delivery.rows(VITAL), VITAL)
    hot_keys = find_hot_keys(vital, "patient_id")
    readings = stage(
        salted_join(vital, patient_ids, "patient_id", hot_keys, spread_by="chartdate")
    )
    clean_df = cohorts.clean_cohorts(
        refresh.restrict_to_patients(records, patient_ids), readings, COHORTS
    )
    return clean_df.join(delivered_admissions, "admission_id", "left_semi")
