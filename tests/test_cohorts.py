import csv
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

from staycast.definitions import load_sql_definition
from staycast.operators import cohorts
from staycast.operators.cohorts import BASE_COLUMNS, BP, COHORTS
from staycast.plans import cohorts as jobs
from staycast.plans import steps
from staycast.sources.records import read_stay_records
from staycast.sources.store import TableStore
from tests.support import (
    Stopped,
    assert_same_rows,
    column,
    group_rows_by,
    collect_dicts,
    run_sql,
    fail_before_commit,
    count_table_versions,
    write_input,
)


@pytest.fixture(scope="module")
def base_rows(awkward_dir) -> list[dict]:
    return run_sql(load_sql_definition("base_cohort"), awkward_dir)


def test_cleaning_full_cohorts_matches_direct_build(spark, awkward_dir):
    full_cohorts = steps.load_all_cohorts(spark, awkward_dir)
    cleaned_df = cohorts.union_cohorts(
        {cohort: cohorts.clean_cohort(df) for cohort, df in full_cohorts.items()}
    )
    assert_same_rows(cleaned_df, steps.clean_cohorts(spark, awkward_dir))


def test_prefix_matching_leaves_fewer_procedures_uncategorized(spark, awkward_dir):
    records = read_stay_records(spark, awkward_dir)
    cohort_dfs = (
        cohorts.build_procedures_cohort(records.admission, records.procedures_icd, mode)
        for mode in ("text", "prefix")
    )
    text_counts, prefix_counts = (
        Counter(column(df, "procedure_category")) for df in cohort_dfs
    )
    assert text_counts.total() == prefix_counts.total()
    assert prefix_counts[18] < text_counts[18]


def test_lookup_stay_filters_by_admission_id(spark, awkward_dir, base_rows):
    readmission_id = next(
        row["admission_id"] for row in base_rows if row["readmission_status"]
    )
    assert_same_rows(
        jobs.lookup_stay(spark, awkward_dir, readmission_id),
        group_rows_by(base_rows, "admission_id")[readmission_id],
    )
    assert jobs.lookup_stay(spark, awkward_dir, "no such stay").isEmpty()


def test_csv_export_is_sorted_and_complete(spark, awkward_dir, tmp_path):
    totals = group_rows_by(
        collect_dicts(jobs.export_cohorts_csv(spark, awkward_dir, str(tmp_path))),
        "cohort",
    )
    for cohort in COHORTS:
        expected = run_sql(load_sql_definition(cohort.table_name), awkward_dir)
        export_dir = Path(
            urlparse(
                TableStore(spark, str(tmp_path)).location(f"{cohort.table_name}_csv")
            ).path
        )
        exported = []
        for path in sorted(export_dir.glob("*.csv")):
            with path.open(encoding="utf-8", newline="") as csv_file:
                exported += csv.DictReader(csv_file)
        assert [row["patient_id"] for row in exported] == sorted(
            row["patient_id"] for row in expected
        )
        for name in ("race", "insurance", "primary_language", "marital_status"):
            assert Counter(row[name] for row in exported) == Counter(
                row[name] or "" for row in expected
            )

        assert [total["column_name"] for total in totals[cohort.name]] == list(
            expected[0]
        )
        for total in totals[cohort.name]:
            values = [
                row[total["column_name"]]
                for row in expected
                if row[total["column_name"]] not in (None, "")
            ]
            assert (total["row_count"], total["null_count"]) == (
                len(expected),
                len(expected) - len(values),
            )
            is_numeric = hasattr(values[0], "real")
            assert total["value_sum"] == (
                pytest.approx(float(sum(values))) if is_numeric else None
            )


class TestBuild:
    def test_interrupted_build_resumes_after_last_committed_table(
        self, spark, awkward_dir, tmp_path
    ):
        with fail_before_commit(BP.table_name), pytest.raises(Stopped):
            jobs.build_all_cohorts(spark, awkward_dir, str(tmp_path))
        assert not TableStore(spark, str(tmp_path)).has(BP.table_name)

        summary_df = jobs.build_all_cohorts(spark, awkward_dir, str(tmp_path))
        assert_same_rows(
            summary_df, run_sql(load_sql_definition("build_all_cohorts"), awkward_dir)
        )
        single_build_versions = dict.fromkeys(
            ["clean_admissions", *(cohort.table_name for cohort in COHORTS)], 1
        )
        assert count_table_versions(tmp_path) == single_build_versions | {
            BP.table_name: 2
        }

    def test_changed_input_triggers_rebuild(
        self, spark, awkward_tables, base_rows, tmp_path
    ):
        output_dir = str(tmp_path / "output")
        for tables in ({}, awkward_tables):
            jobs.build_all_cohorts(
                spark, write_input(tmp_path / "input", tables), output_dir
            )
        assert_same_rows(
            TableStore(spark, output_dir).read("base_cohort").select(*BASE_COLUMNS),
            base_rows,
        )

    @pytest.mark.parametrize(
        ("ids", "rule"), [(["1", "1"], "unique"), (["1", None], "not_null")]
    )
    def test_primary_key_violation_fails_before_writing(
        self, spark, tmp_path, ids, rule
    ):
        data_dir = write_input(
            tmp_path / "input", {"admission": [{"admission_id": key} for key in ids]}
        )
        with pytest.raises(
            steps.PrimaryKeyError, match=f"admission.admission_id breaks {rule}"
        ):
            jobs.build_all_cohorts(spark, data_dir, str(tmp_path / "output"))
        assert not (tmp_path / "output").exists()
