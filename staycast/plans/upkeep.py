"""Maintenance jobs that apply late-arriving and corrected records to stored tables. Every job is idempotent."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import cohorts, events, refresh
from staycast.operators.cohorts import BASE, COHORTS, LABEL
from staycast.operators.delivery import Delivery, find_reused_ids
from staycast.session import run_together
from staycast.sources.records import (
    STAY_TABLES,
    compute_input_fingerprint,
    read_stay_records,
    read_table,
)
from staycast.sources.schemas import ADMISSION, DRG_CODE, EMAR, IMPORT_LINE
from staycast.sources.scratch import stage
from staycast.sources.store import TableStore

APPLIED_LINES = "applied_lines"
REJECTED_LINES = "rejected_lines"


def backfill_medication_counts(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite both medication counts in the four cohorts stored in ``output_dir``.

    Backfills cohorts that were built before the medication events were complete, using one aggregation
    instead of a full rebuild. Other columns, and stays without events, are unchanged.
    """
    store = TableStore(spark, output_dir)
    totals_df = events.aggregate_medication_totals(read_table(spark, data_dir, EMAR))
    counts_df = stage(totals_df.select("admission_id", *events.MEDICATION_COUNTS))

    def backfill_table(table_name: str) -> DataFrame:
        updated_df = store.write(
            table_name,
            events.refresh_medication_counts(store.read(table_name), counts_df),
        )
        return updated_df.select(
            "admission_id", "first_service", LABEL, *events.MEDICATION_COUNTS
        )

    tasks = {cohort: partial(backfill_table, cohort.table_name) for cohort in COHORTS}
    return cohorts.union_cohorts(run_together(spark, tasks))


def merge_drg_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge DRG severity and mortality into the stored ``stays`` table, which is initialized from the admissions.

    Billing happens after discharge, so this job is rerun as records arrive. Both scores come from a stay's
    most severe record; ``defaulted`` flags stays where a missing score was set to zero.
    """
    store = TableStore(spark, output_dir)
    stays_df = store.ensure("stays", read_table(spark, data_dir, ADMISSION))
    merged_df = store.write(
        "stays", events.attach_drg(stays_df, read_table(spark, data_dir, DRG_CODE))
    )
    return merged_df.select("admission_id", "drg_rows", *events.DRG_SCORES, "defaulted")


def refresh_base_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally apply a delivery to the stored base cohort, rebuilding only the affected patients.

    The raw tables are not modified. ``applied_lines`` accumulates the valid lines of all deliveries, so
    redelivered lines are ignored. It is written last: an interrupted run can be retried with the
    same result, because affected patients are rebuilt rather than updated in place.

    ``rejected_lines`` accumulates the invalid lines of all deliveries. A line that reuses an applied line's id with
    different content is rejected as ``reused_id``.

    New raw tables may or may not already contain the applied lines, so they need a new output directory.
    """
    store = TableStore(
        spark, output_dir, compute_input_fingerprint(spark, data_dir, STAY_TABLES)
    )
    if store.is_outdated(APPLIED_LINES):
        raise ValueError(
            f"the deliveries in {output_dir} were applied to other raw tables"
        )
    raw_records = read_stay_records(spark, data_dir)
    delivered_df = read_table(spark, data_dir, IMPORT_LINE)
    input_tasks = {
        "cohort": partial(
            store.ensure, BASE.table_name, partial(cohorts.base_cohort, raw_records)
        ),
        "delivery": partial(Delivery.parse, delivered_df),
    }
    cohort_df, delivery = run_together(spark, input_tasks).values()

    all_lines_df = new_lines_df = delivery.valid_lines(STAY_TABLES)
    rejected_df = delivery.rejected()
    if store.has(APPLIED_LINES):
        applied_df = store.read(APPLIED_LINES)
        rejected_df = rejected_df.unionByName(
            find_reused_ids(delivered_df, new_lines_df, applied_df)
        )
        new_lines_df = new_lines_df.join(applied_df, "line_id", "left_anti")
        all_lines_df = applied_df.unionByName(new_lines_df)
    if store.has(REJECTED_LINES):
        rejected_df = store.read(REJECTED_LINES).unionByName(rejected_df).distinct()

    refreshed_df = refresh.refresh_cohort(
        cohort_df, raw_records, all_lines_df, new_lines_df
    )
    stored_dfs = store.write_all(
        {BASE.table_name: refreshed_df, REJECTED_LINES: rejected_df}
    )
    store.write(APPLIED_LINES, all_lines_df)
    return stored_dfs[BASE.table_name]
