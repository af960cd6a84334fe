"""Streaming readmission tracking and length-of-stay scoring for incoming admissions.

Per-stay summaries of the other tables are precomputed and stored by bucket. Each batch reads only the buckets for its
stays and patients, in both the summaries and the output table. Summaries are rebuilt when their source files change.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staycast.functions.sql import all_not_null
from staycast.models.compact import StayScorer
from staycast.operators import cleaning, cohorts
from staycast.operators.cohorts import BASE, BASE_COLUMNS, LABEL
from staycast.operators.readmissions import (
    GAP_COLUMNS,
    TIMELINE_COLUMNS,
    with_readmission,
)
from staycast.operators.skew import find_hot_keys, lookup_join
from staycast.plans import steps
from staycast.sources.records import (
    STAY_EVENT_TABLES,
    read_stay_records,
    read_table,
    read_table_stream,
)
from staycast.sources.schemas import ADMISSION, PATIENT, SERVICE
from staycast.sources.scratch import stage
from staycast.sources.store import TableStore
from staycast.streaming.keyed import Lookup, build_persisted_lookup
from staycast.streaming.sinks import stateful_upsert_stream

_STAY, _PATIENT = ["admission_id"], ["patient_id"]

_LINKED_STAYS_SCHEMA = """admission_id string, patient_id string, admission_time timestamp_ntz,
    discharge_time timestamp_ntz, previous_admission_id string, gap_hours double, readmission_status int"""


def stream_readmissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally maintain ``readmission_gaps`` from admissions that may arrive out of order.

    A late-arriving stay is inserted into the patient's timeline and the following stay is updated. The stored table
    is the only state, so a patient's history does not have to fit in one task.
    """
    store = TableStore(spark, output_dir)
    usable_ids_df = cleaning.get_usable_services(
        read_table(spark, data_dir, SERVICE)
    ).select(*_STAY)
    update_fn = partial(
        _update_readmission_links,
        build_persisted_lookup(
            store, "usable_stays", usable_ids_df, _STAY, data_dir, [SERVICE]
        ),
    )
    admission_stream = read_table_stream(
        spark, data_dir, ADMISSION, files_per_batch
    ).select(*TIMELINE_COLUMNS)
    return stateful_upsert_stream(
        admission_stream,
        store,
        "readmissions",
        _STAY,
        _LINKED_STAYS_SCHEMA,
        _PATIENT,
        update_fn,
    ).select(*GAP_COLUMNS)


def stream_score_admissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score each complete stay when its admission record arrives.

    The first run trains and saves the serving model, and later runs reuse it. A late-arriving stay may change the
    readmission status of the following stay. An updated prediction is then appended for that stay, so the latest row
    for each stay matches batch scoring.
    """
    store = TableStore(spark, output_dir)
    if not store.has(steps.STAY_MODEL):
        steps.train_stay_model(
            store, steps.model_data(spark, data_dir, steps.VOCABULARY_COHORTS)
        )
    records = read_stay_records(spark, data_dir)
    summaries_df = cohorts.with_event_features(
        cleaning.get_usable_services(records.service), records
    )
    patients_df = records.patient.select(*_PATIENT, "age", "gender")
    update_fn = partial(
        _update_predictions,
        StayScorer.load(spark, store.location(steps.STAY_MODEL)),
        build_persisted_lookup(
            store, "stay_summaries", summaries_df, _STAY, data_dir, STAY_EVENT_TABLES
        ),
        build_persisted_lookup(
            store, "people", patients_df, _PATIENT, data_dir, [PATIENT]
        ),
    )
    admission_stream = read_table_stream(
        spark, data_dir, ADMISSION, files_per_batch
    ).select(*cleaning.STAY_COLUMNS)
    schema = StructType(list(BASE.schema)).add("predicted_hours", "double")
    stays_df = stateful_upsert_stream(
        admission_stream,
        store,
        "admission_predictions",
        _STAY,
        schema,
        _PATIENT,
        update_fn,
    )
    return stays_df.filter(all_not_null(BASE_COLUMNS)).select(
        "admission_id", "patient_id", LABEL, "predicted_hours"
    )


def _update_readmission_links(
    usable: Lookup, admission: DataFrame, known: Lookup
) -> DataFrame:
    """Return the batch's valid stays, plus any stored stays whose previous admission changed."""
    new_stays_df = stage(
        usable(admission).join(cleaning.drop_negative_stays(admission), _STAY)
    )
    return _recompute_readmissions(new_stays_df, known, "previous_admission_id")


def _update_predictions(
    scorer: StayScorer,
    summaries: Lookup,
    people: Lookup,
    admission: DataFrame,
    known: Lookup,
) -> DataFrame:
    """Score the batch's valid stays, plus any stored stays whose readmission status changed.

    Incomplete stays are not scored, but are kept because they are part of the patient's history.
    """
    valid_df = summaries(admission).join(cleaning.drop_negative_stays(admission), _STAY)
    enriched_df = cohorts.with_durations(
        lookup_join(valid_df, people(admission), "patient_id", "inner")
    )
    new_stays_df = stage(
        enriched_df.select(
            *(name for name in BASE_COLUMNS if name != "readmission_status")
        )
    )
    changes_df = stage(
        _recompute_readmissions(new_stays_df, known, "readmission_status").select(
            *BASE_COLUMNS
        )
    )
    scored_df = scorer.score(changes_df.filter(all_not_null(BASE_COLUMNS)))
    return scored_df.unionByName(
        changes_df.filter(f"NOT ({all_not_null(BASE_COLUMNS)})"),
        allowMissingColumns=True,
    )


def _recompute_readmissions(
    new_stays_df: DataFrame, known: Lookup, tracked_column: str
) -> DataFrame:
    """Recompute readmission columns and return the new stays plus stored stays whose ``tracked_column`` changed."""
    history_df = known(new_stays_df).selectExpr(
        *new_stays_df.columns, f"struct({tracked_column}) AS stored"
    )
    stays_df = new_stays_df.unionByName(history_df, allowMissingColumns=True)
    return with_readmission(stays_df, find_hot_keys(stays_df, "patient_id")).filter(
        f"stored IS DISTINCT FROM struct({tracked_column})"
    )
