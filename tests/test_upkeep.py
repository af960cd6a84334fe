"""Tests that table maintenance jobs are idempotent and recover from interrupted runs."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from staycast.definitions import load_sql_definition
from staycast.operators.cohorts import BASE, VITALS
from staycast.operators.events import MEDICATION_COUNTS
from staycast.plans import loading, steps, upkeep
from staycast.settings import BROADCAST_STAYS
from staycast.sources.schemas import IMPORT_LINE
from staycast.sources.store import TableStore
from tests.deliveries import read_delivery_rows, upsert_delivery
from tests.support import (
    Stopped,
    to_arrow_table,
    assert_same_rows,
    collect_dicts,
    run_sql,
    new_session_with_conf,
    fail_before_commit,
    write_input,
)


@pytest.fixture(scope="module")
def refreshed_rows(awkward_tables, awkward_dir, tmp_path_factory) -> list[dict]:
    """The base cohort built from scratch after applying the whole delivery."""
    tables = upsert_delivery(awkward_tables, read_delivery_rows(awkward_dir))
    return run_sql(
        load_sql_definition("base_cohort"),
        write_input(tmp_path_factory.mktemp("refreshed"), tables),
    )


def test_load_delivery_is_idempotent_and_stores_rejected_lines(
    spark, awkward_dir, awkward_tables, tmp_path
):
    for _ in range(2):
        verdicts_df = loading.load_delivery(spark, awkward_dir, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    for name, expected in read_delivery_rows(awkward_dir).items():
        assert_same_rows(store.read(name).drop("line_id"), expected)

    reasons = {
        row.line_id: row.verdict
        for row in verdicts_df.collect()
        if row.verdict not in ("loaded", "header")
    }
    lines = (
        line for line in awkward_tables["import_line"] if line["line_id"] in reasons
    )
    assert_same_rows(
        store.read("rejected_lines"),
        [line | {"verdict": reasons[line["line_id"]]} for line in lines],
    )
    assert set(reasons.values()) == {
        "unknown_table",
        "bad_shape",
        "bad_value",
        "too_wide",
        "null_key",
        "superseded",
    }


def test_upsert_admissions_is_idempotent(spark, awkward_dir, tmp_path):
    first_df, second_df = (
        loading.upsert_admissions(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_df.drop("outcome"), first_df.drop("outcome"))
    assert second_df.filter("outcome = 'inserted'").isEmpty()


def test_merge_drg_scores_is_idempotent(spark, awkward_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    snapshots = []
    for _ in range(2):
        upkeep.merge_drg_scores(spark, awkward_dir, str(tmp_path))
        snapshots.append(store.read("stays"))
    assert_same_rows(*snapshots)


def test_backfill_restores_medication_counts_and_preserves_other_columns(
    spark, awkward_dir, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    cohort_dfs = steps.load_all_cohorts(spark, awkward_dir)
    zero_counts = dict.fromkeys(MEDICATION_COUNTS, lit(0).cast("long"))
    store.write_all(
        {
            cohort.table_name: df.withColumns(zero_counts)
            for cohort, df in cohort_dfs.items()
        }
    )

    with fail_before_commit(VITALS.table_name), pytest.raises(Stopped):
        upkeep.backfill_medication_counts(spark, awkward_dir, str(tmp_path))
    assert store.read(VITALS.table_name).filter("medications_ordered > 0").isEmpty()

    upkeep.backfill_medication_counts(spark, awkward_dir, str(tmp_path))
    for cohort, df in cohort_dfs.items():
        assert_same_rows(store.read(cohort.table_name), df)


class TestRefresh:
    def test_matches_full_rebuild_and_is_idempotent(
        self, cluster_like, awkward_dir, refreshed_rows, tmp_path
    ):
        for _ in range(2):
            assert_same_rows(
                upkeep.refresh_base_cohort(cluster_like, awkward_dir, str(tmp_path)),
                refreshed_rows,
            )

    @pytest.mark.parametrize("table", [BASE.table_name, upkeep.APPLIED_LINES])
    def test_deliveries_accumulate_after_failed_commit(
        self, spark, awkward_tables, refreshed_rows, tmp_path, table
    ):
        session = new_session_with_conf(spark, {BROADCAST_STAYS.setting: 0})
        output_dir = str(tmp_path / "output")
        lines = awkward_tables["import_line"]
        data_dir = write_input(tmp_path, awkward_tables | {"import_line": lines[:40]})
        upkeep.refresh_base_cohort(session, data_dir, output_dir)

        pq.write_table(
            to_arrow_table(IMPORT_LINE, lines[30:]), tmp_path / "import_line.parquet"
        )
        with fail_before_commit(table), pytest.raises(Stopped):
            upkeep.refresh_base_cohort(session, data_dir, output_dir)
        assert_same_rows(
            upkeep.refresh_base_cohort(session, data_dir, output_dir), refreshed_rows
        )

    def test_rejects_reused_line_id_and_accumulates_rejected_lines(
        self, spark, tmp_path
    ):
        # Synthetic input; the second line of each delivery is deliberately truncated.
        deliveries = [
            ["p,F,50,,,", "first"],
            ["p,M,60,,,", "second"],
            ["p,M,60,,,", "second"],
        ]
        stay = {"admission_id": "s", "patient_id": "p"}
        data_dir = write_input(tmp_path, {"admission": [stay], "service": [stay]})
        output_dir = str(tmp_path / "output")
        for line_texts in deliveries:
            base_line = {"target_table": "patient", "line_no": 2}
            lines = [
                base_line | {"line_id": line_id, "line_text": text}
                for line_id, text in enumerate(line_texts)
            ]
            pq.write_table(
                to_arrow_table(IMPORT_LINE, lines), tmp_path / "import_line.parquet"
            )
            refreshed_df = upkeep.refresh_base_cohort(spark, data_dir, output_dir)
        assert refreshed_df.select("gender", "age").collect() == [("F", 50)]
        rejected_df = (
            TableStore(spark, output_dir)
            .read(upkeep.REJECTED_LINES)
            .select("line_text", "verdict")
        )
        expected = [
            ("first", "bad_shape"),
            ("p,M,60,,,", "reused_id"),
            ("second", "bad_shape"),
        ]
        assert sorted(rejected_df.collect()) == expected

    def test_raises_when_raw_tables_change(
        self, spark, empty_dir, awkward_dir, tmp_path
    ):
        assert upkeep.refresh_base_cohort(spark, empty_dir, str(tmp_path)).isEmpty()
        with pytest.raises(ValueError, match="other raw tables"):
            upkeep.refresh_base_cohort(spark, awkward_dir, str(tmp_path))

    def test_reassigning_stay_updates_readmission_status_for_both_patients(
        self, spark, tmp_path
    ):
        stay_specs = {"moved": ("p", 1), "left": ("p", 5), "joined": ("q", 5)}
        stays = [
            {"admission_id": admission_id, "patient_id": patient_id}
            | {
                "admission_time": datetime(2016, 1, day),
                "discharge_time": datetime(2016, 1, day + 1),
            }
            for admission_id, (patient_id, day) in stay_specs.items()
        ]
        correction = {"line_id": 1, "target_table": "admission", "line_no": 2}
        tables = {
            "admission": stays,
            "patient": [{"patient_id": "p"}, {"patient_id": "q"}],
            "service": [{"admission_id": admission_id} for admission_id in stay_specs],
            "import_line": [
                correction | {"line_text": "moved,q,2016-01-01,2016-01-02" + "," * 12}
            ],
        }
        refreshed = collect_dicts(
            upkeep.refresh_base_cohort(spark, write_input(tmp_path, tables))
        )
        statuses = {row["admission_id"]: row["readmission_status"] for row in refreshed}
        assert (len(refreshed), statuses) == (3, {"moved": 0, "left": 0, "joined": 1})
