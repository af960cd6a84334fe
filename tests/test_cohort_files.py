"""Tests for using prebuilt cohort files in place of raw tables, and for cohort job options."""

from functools import partial

import pytest
from pyspark.sql.functions import expr, lit

from staycast.clinical import BLOOD_PRESSURE, BMI, HEIGHT, WEIGHT
from staycast.definitions import expand_ctes, load_sql_definition
from staycast.models.cohort_forests import CohortScorer
from staycast.operators.cohorts import (
    BP,
    COHORTS,
    PROCEDURES,
    VITALS,
    UnparseableReadingsError,
)
from staycast.plans import cohorts, forecasts, preparation, steps, study
from staycast.sources.csv_files import write_csv
from staycast.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    at,
    column,
    group_rows_by,
    rmse,
    collect_dicts,
    run_jobs,
    run_sql,
    count_table_versions,
    write_input,
)

UNPARSEABLE_PREDICATE = """coalesce(measured AND CASE
    WHEN result_name = 'Blood Pressure' THEN systolic IS NULL OR diastolic IS NULL
    WHEN result_name IN ('BMI (kg/m2)', 'Weight (Lbs)', 'Height (Inches)') THEN number IS NULL
END, false)"""
READING_COLUMNS = "patient_id, chartdate, seq_num, result_name, result_value"


def make_single_stay_tables() -> dict[str, list[dict]]:
    """Build tables for one synthetic stay with two visits; the second has "refused" as weight and blood pressure."""
    ids = {"admission_id": "s", "patient_id": "p"}
    first_visit = at("2016-01-01")
    second_visit = at("2016-01-02")
    readings = [
        (first_visit, WEIGHT, "99.5"),
        (first_visit, WEIGHT, "101"),
        (first_visit, BLOOD_PRESSURE, "120/80"),
    ]
    readings += [(second_visit, name, "refused") for name in (WEIGHT, BLOOD_PRESSURE)]
    readings += [
        (time, name, "60")
        for time in (first_visit, second_visit)
        for name in (BMI, HEIGHT)
    ]
    return {
        "admission": [
            ids | {"admission_time": first_visit, "discharge_time": second_visit}
        ],
        "patient": [ids],
        "service": [ids],
        "procedures_icd": [
            ids | {"seq_num": "1", "icd_version": "9", "icd_code": "0512"}
        ],
        "vital": [
            ids | {"chartdate": time, "result_name": name, "result_value": text}
            for time, name, text in readings
        ],
    }


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory) -> TableStore:
    store = TableStore(spark, str(tmp_path_factory.mktemp("cohorts")))
    cohorts.build_all_cohorts(spark, awkward_dir, store.root.path)
    return store


def test_stored_cohorts_match_schema_and_are_prepared_like_raw_tables(
    spark, built, awkward_dir, tmp_path
):
    assert all(
        built.read(cohort.table_name).schema == cohort.schema for cohort in COHORTS
    )
    prepared_df = preparation.model_ready_cohorts(spark, built.root.path, str(tmp_path))
    assert_same_rows(
        prepared_df, run_sql(load_sql_definition("model_ready_cohorts"), awkward_dir)
    )

    store = TableStore(spark, str(tmp_path))
    stats_select = "SELECT cohort, feature, avg(feature_value) AS mean, stddev_pop(feature_value) AS std"
    assert_same_rows(
        store.read("vocabulary"),
        run_sql(load_sql_definition("fit_one_hot"), awkward_dir),
    )
    expected_stats = run_sql(
        expand_ctes(f"{stats_select} FROM $flag_outliers GROUP BY ALL"), awkward_dir
    )
    assert_same_rows(store.read("outlier_statistics"), expected_stats)


def test_shuffled_csv_cohorts_round_trip_except_for_empty_strings(
    spark, built, tmp_path
):
    expected_store = TableStore(spark)
    for cohort in COHORTS:
        write_csv(
            built.read(cohort.table_name).repartition(3),
            str(tmp_path / f"{cohort.table_name}.csv"),
        )
        expected_store.write(
            cohort.table_name, built.read(cohort.table_name).replace("", None)
        )
    assert_same_rows(
        steps.clean_cohorts(spark, str(tmp_path)),
        steps.clean_cohorts(spark, expected_store.root.path),
    )


def test_raises_when_raw_tables_and_cohorts_are_missing(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="neither raw tables nor the base cohort"
    ):
        steps.clean_cohorts(spark, str(tmp_path))


def test_models_find_predictive_category_in_high_cardinality_column(
    spark, built, tmp_path
):
    # Synthetic copies of one stay: one in five has an insurer that predicts a long stay.
    stay = built.read(PROCEDURES.table_name).dropna().first()
    columns = {
        field.name: lit(stay[field.name]).cast(field.dataType)
        for field in PROCEDURES.schema
    }
    columns |= {
        "admission_id": expr("string(id)"),
        "insurance": expr("if(id % 5 = 0, 'telling', 'dirty ' || id)"),
        "duration_hours": expr("cast(if(id % 5 = 0, 100, 10) AS decimal(18, 4))"),
    }
    stays_df = spark.range(25_000).withColumns(columns)
    store = TableStore(spark)
    for cohort in COHORTS:
        df = (
            built.read(cohort.table_name).limit(0)
            if cohort in (VITALS, BP)
            else stays_df.select(*cohort.columns)
        )
        store.write(cohort.table_name, df)

    deep_job = partial(
        study.model_from_cohort_files,
        output_dir=str(tmp_path),
        trees=3,
        max_depth=2,
        max_features="all",
    )
    jobs = {"deep": deep_job, "compact": forecasts.score_with_saved_model}
    results = run_jobs(
        spark,
        {name: partial(job, spark, store.root.path) for name, job in jobs.items()},
    )
    saved_scorer = CohortScorer.load(
        spark, TableStore(spark, str(tmp_path)).location("forests")
    )
    assert len(saved_scorer.encoding.indicators) == 20_000
    assert rmse(group_rows_by(results["deep"], "split")["test"]) == 0
    assert rmse(group_rows_by(results["compact"], "split")["test"]) < 30


def test_strict_build_fails_until_unparseable_values_are_quarantined(
    spark, awkward_tables, awkward_dir, tmp_path
):
    def query_first_row(query: str, data_dir: str = awkward_dir) -> list:
        return list(run_sql(expand_ctes(query), data_dir)[0].values())

    valid_rows = run_sql(
        expand_ctes(
            f"SELECT {READING_COLUMNS} FROM $parsed_readings WHERE NOT {UNPARSEABLE_PREDICATE}"
        ),
        awkward_dir,
    )
    valid_dir = write_input(
        tmp_path / "readable", awkward_tables | {"vital": valid_rows}
    )
    [invalid_vitals_count] = query_first_row(
        """SELECT 4 * count(*) - count(max_bmi) - count(min_bmi) - count(weight) - count(height)
        FROM (SELECT DISTINCT patient_id, chartdate, max_bmi, min_bmi, weight, height FROM $vitals_cohort)"""
    )
    bp_predicate = f"result_name = '{BLOOD_PRESSURE}'"
    [invalid_bp_count] = query_first_row(
        f"SELECT count(*) FROM $parsed_readings WHERE {bp_predicate} AND {UNPARSEABLE_PREDICATE}"
    )
    totals_query = "SELECT count(*), count(DISTINCT admission_id), sum(cohort.{}) FROM ${}_cohort cohort"
    expected = [
        (1, "bp", invalid_bp_count, "failed", None, None, None),
        (1, "vitals", invalid_vitals_count, "failed", None, None, None),
        (
            2,
            "bp",
            0,
            "built",
            *query_first_row(totals_query.format("map", "bp"), valid_dir),
        ),
        (
            2,
            "vitals",
            0,
            "built",
            *query_first_row(totals_query.format("max_bmi", "vitals"), valid_dir),
        ),
    ]
    outcomes_df = cohorts.build_reading_cohorts_strictly(
        spark, awkward_dir, str(tmp_path / "output")
    )
    assert sorted(map(tuple, outcomes_df.collect())) == [
        pytest.approx(row) for row in expected
    ]
    quarantined = run_sql(
        expand_ctes(
            f"SELECT {READING_COLUMNS} FROM $parsed_readings WHERE {UNPARSEABLE_PREDICATE}"
        ),
        awkward_dir,
    )
    assert_same_rows(
        TableStore(spark, str(tmp_path / "output")).read("quarantined_readings"),
        quarantined,
    )


@pytest.mark.parametrize(
    ("job", "report", "counts"),
    [
        (cohorts.vitals_cohort, "vitals_parse_report", (2, 0, 0, 1, 0)),
        (cohorts.bp_cohort, "bp_parse_report", (2, 1)),
    ],
)
def test_unparseable_value_is_reported_by_default_and_raises_in_error_mode(
    spark, tmp_path, job, report, counts
):
    data_dir = write_input(tmp_path, make_single_stay_tables())
    output_dir = tmp_path / "output"
    assert job(spark, data_dir, str(output_dir)).count() == 2
    assert TableStore(spark, str(output_dir)).read(report).collect() == [counts]
    versions_before = count_table_versions(output_dir)
    with pytest.raises(
        UnparseableReadingsError,
        match="1 values that are not numbers, such as 'refused'",
    ):
        job(spark, data_dir, str(output_dir), on_bad="error")
    assert count_table_versions(output_dir) == versions_before


def test_changed_options_rebuild_cohorts(spark, tmp_path):
    data_dir = write_input(tmp_path, make_single_stay_tables())
    store = TableStore(spark)
    actual = []
    for options in ({}, {"compare": "numeric", "match": "prefix"}):
        cohorts.build_all_cohorts(spark, data_dir, store.root.path, **options)
        weights = column(
            store.read(VITALS.table_name).filter("weight IS NOT NULL"), "weight"
        )
        actual.append(
            (
                *weights,
                collect_dicts(store.read(PROCEDURES.table_name))[0][
                    "procedure_category"
                ],
            )
        )
    assert actual == [(99.5, 18), (101, 1)]
