"""Pipeline steps shared by multiple jobs."""

from collections.abc import Sequence
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staycast.functions.sql import derive_columns
from staycast.models.compact import CompactForest, StayScorer
from staycast.models.dataset import EXAMPLE_COLUMNS, ModelData
from staycast.models.layout import Layout, build_feature_array_sql
from staycast.operators import cleaning, cohorts, profiling
from staycast.operators.cohorts import (
    BASE,
    BP,
    COHORTS,
    DEFAULT_RULES,
    LABEL,
    PROCEDURES,
    VITALS,
    Cohort,
    CohortRules,
)
from staycast.operators.encoding import OneHotEncoding, recode_categories
from staycast.operators.readmissions import TIMELINE_COLUMNS
from staycast.session import run_together
from staycast.sources.csv_files import read_csv_with_schema, write_csv
from staycast.sources.records import (
    table_exists,
    compute_input_fingerprint,
    read_stay_records,
    read_table,
    validate_schemas,
)
from staycast.sources.schemas import ADMISSION, RAW_TABLES, VITAL
from staycast.sources.scratch import checkpoint, stage
from staycast.sources.store import TableStore

# The vocabulary is fitted on the procedures cohort, so jobs that only use the base cohort still need it.
VOCABULARY_COHORTS = (BASE, PROCEDURES)

STAY_MODEL = "stay_model"
COHORT_FORESTS = "forests"

# Fraction of stays held out for testing in a time-based split, taken from the most recent.
TIME_SPLIT_TEST_FRACTION = 0.2

_UNUSED_BY_MODELS = (
    "duration_seconds",
    "medication_delays_seconds",
    "medication_duration_seconds",
)


class PrimaryKeyError(ValueError):
    """Raised when a primary key is null or duplicated."""


def validate_primary_keys(spark: SparkSession, data_dir: str) -> None:
    """Raise ``PrimaryKeyError`` unless every raw table's primary key is non-null and unique."""
    reports = {
        table.name: profiling.check_constraints(
            read_table(spark, data_dir, table), table, widths=False
        )
        for table in RAW_TABLES
        if table.key
    }
    violations = (
        profiling.combine_reports("table_name", reports)
        .filter("violations > 0")
        .collect()
    )
    messages = [
        f"{row.table_name}.{row.column_name} breaks {row.rule_name}"
        for row in violations
    ]
    if messages:
        raise PrimaryKeyError("; ".join(messages))


def open_cohort_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    rules: CohortRules = DEFAULT_RULES,
) -> TableStore:
    """Open the output store. Only tables built with the same input fingerprint and rules count as complete."""
    return TableStore(
        spark,
        output_dir,
        "-".join(
            [compute_input_fingerprint(spark, data_dir, RAW_TABLES), *astuple(rules)]
        ),
    )


def ensure_cohorts(
    store: TableStore, data_dir: str, rules: CohortRules = DEFAULT_RULES
) -> dict[Cohort, DataFrame]:
    """Validate the raw tables, then write the clean admissions and cohorts, skipping completed tables."""
    spark = store.spark
    if all(
        store.has(name)
        for name in ("clean_admissions", *(cohort.table_name for cohort in COHORTS))
    ):
        return {
            cohort: store.read(cohort.table_name, cohort.schema) for cohort in COHORTS
        }
    validate_schemas(spark, data_dir, RAW_TABLES)
    validate_primary_keys(spark, data_dir)
    records = read_stay_records(spark, data_dir)
    stored_dfs = store.ensure_all(
        {
            "clean_admissions": partial(
                cleaning.clean_admissions, records.admission, records.service
            ),
            BASE.table_name: partial(cohorts.base_cohort, records),
        }
    )
    vital_df = read_table(spark, data_dir, VITAL)
    cohort_dfs = cohorts.all_cohorts(
        stored_dfs[BASE.table_name], vital_df, records.procedures_icd, rules
    )
    stored_dfs |= store.ensure_all(
        {cohort.table_name: df for cohort, df in cohort_dfs.items() if cohort != BASE}
    )
    return {cohort: stored_dfs[cohort.table_name] for cohort in COHORTS}


def load_all_cohorts(
    spark: SparkSession, data_dir: str, rules: CohortRules = DEFAULT_RULES
) -> dict[Cohort, DataFrame]:
    """Build the four cohorts from an input directory. The base cohort is computed once and reused."""
    records = read_stay_records(spark, data_dir)
    base_df = stage(cohorts.base_cohort(records))
    return cohorts.all_cohorts(
        base_df, read_table(spark, data_dir, VITAL), records.procedures_icd, rules
    )


def export_cohorts(
    store: TableStore, data_dir: str, rules: CohortRules = DEFAULT_RULES
) -> dict[Cohort, str]:
    """Write the four cohorts as CSV, sorted by patient, and return their output paths."""

    def export_cohort(cohort: Cohort, df: DataFrame) -> str:
        # A global sort reads its input twice, first to sample it, so materialize the joins beforehand.
        staged_df = df if cohort == BASE else stage(df)
        return store.publish(
            _csv_name(cohort), partial(write_csv, cohorts.sort_stays(staged_df))
        )

    cohort_dfs = load_all_cohorts(store.spark, data_dir, rules)
    return run_together(
        store.spark,
        {
            cohort: partial(export_cohort, cohort, df)
            for cohort, df in cohort_dfs.items()
        },
    )


def read_cohort(store: TableStore, cohort: Cohort) -> DataFrame:
    """Read a cohort from its stored table, falling back to its CSV export and then to ``<table>.csv``."""
    if store.has(cohort.table_name):
        return store.read(cohort.table_name, cohort.schema)
    if store.has(_csv_name(cohort)):
        return read_csv_with_schema(
            store.spark, store.location(_csv_name(cohort)), cohort.schema
        )
    if store.root.holds(filename := f"{cohort.table_name}.csv"):
        return read_csv_with_schema(
            store.spark, store.root.child(filename).path, cohort.schema
        )
    raise FileNotFoundError(
        f"neither raw tables nor the {cohort.name} cohort in {store.root.path}"
    )


def clean_cohorts(
    spark: SparkSession, data_dir: str, wanted: Sequence[Cohort] = COHORTS
) -> DataFrame:
    """Return the union of the clean cohorts, built from raw tables if present and otherwise from cohort files."""
    if not table_exists(spark, data_dir, ADMISSION):
        return load_clean_cohorts_from_files(spark, data_dir, wanted)
    vital_df = (
        read_table(spark, data_dir, VITAL) if VITALS in wanted or BP in wanted else None
    )
    return cohorts.clean_cohorts(read_stay_records(spark, data_dir), vital_df, wanted)


def load_clean_cohorts_from_files(
    spark: SparkSession, cohort_dir: str, wanted: Sequence[Cohort] = COHORTS
) -> DataFrame:
    """Load, clean and union stored or exported cohorts without reading the raw tables."""
    store = TableStore(spark, cohort_dir)
    return cohorts.union_cohorts(
        {cohort: cohorts.clean_cohort(read_cohort(store, cohort)) for cohort in wanted}
    )


def stage_for_models(clean: DataFrame) -> DataFrame:
    """Stage the unioned clean cohorts, partitioned by cohort to allow partition pruning."""
    return stage(clean.drop(*_UNUSED_BY_MODELS), partition_by=["cohort"])


def model_data(
    spark: SparkSession, data_dir: str, wanted: Sequence[Cohort] = COHORTS
) -> ModelData:
    """Stage an input directory's clean cohorts for reuse, and fit their encoding and outlier rules."""
    return ModelData.fit(stage_for_models(clean_cohorts(spark, data_dir, wanted)))


def prepare_base_examples(
    spark: SparkSession, data_dir: str
) -> tuple[Layout, DataFrame]:
    """Return the base cohort's feature layout and its model-ready stays as checkpointed examples."""
    data = model_data(spark, data_dir, VOCABULARY_COHORTS)
    features = data.features(BASE)
    context_columns = (*TIMELINE_COLUMNS, "admission_type", "split", LABEL)
    return data.layout(features), checkpoint(
        data.examples({BASE: features}).selectExpr(*context_columns, *EXAMPLE_COLUMNS)
    )


def fit_scorer(
    train_df: DataFrame,
    features: Sequence[str],
    encoding: OneHotEncoding,
    label: str = LABEL,
    key: str = "admission_id",
) -> StayScorer:
    """Fit a compact forest scorer on the given features. ``key`` uniquely identifies each training row."""
    columns = {
        "id": key,
        "label": f"double({label})",
        "features": build_feature_array_sql(features, encoding),
    }
    examples_df = checkpoint(
        derive_columns(recode_categories(train_df), **columns).select(*columns)
    )
    return StayScorer(
        CompactForest.fit(examples_df, Layout.of(features, encoding)), encoding
    )


def fit_base_scorer(data: ModelData, features: Sequence[str]) -> StayScorer:
    """Fit a compact forest scorer on the given features of the base cohort's training split."""
    return fit_scorer(
        data.stays.filter(f"{BASE.owns_row} AND split = 'train'"),
        features,
        data.encoding,
    )


def train_stay_model(store: TableStore, data: ModelData) -> str:
    """Fit the serving model on all of the base cohort's features, save it and return its path."""
    return store.publish(STAY_MODEL, fit_base_scorer(data, data.features(BASE)).save)


def _csv_name(cohort: Cohort) -> str:
    return f"{cohort.table_name}_csv"
