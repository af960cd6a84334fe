"""The four *cohorts*: per-stay feature tables for predicting length of stay.

``base`` covers every valid stay. ``vitals``, ``bp`` and ``procedures`` extend it and cover only the
stays that have such data. A stay has one row in a cohort per first service, panel and primary procedure.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast
from pyspark.sql.types import StructType

from staycast.clinical import BLOOD_PRESSURE
from staycast.functions.categories import CodeMatch, procedure_category
from staycast.functions.durations import STAY_TIMES, duration_hours, seconds_between
from staycast.functions.readings import ParseErrorMode
from staycast.functions.sql import all_not_null, derive_columns, exprs, is_in, literal
from staycast.operators import cleaning, events, readings
from staycast.operators.bands import (
    range_join_readings,
    find_hot_patients,
    aggregate_stay_windows,
)
from staycast.operators.duplicates import dedup_keep_first
from staycast.operators.readmissions import TIMELINE_COLUMNS, with_readmission
from staycast.operators.skew import find_hot_keys, salted_join, lookup_join
from staycast.settings import BROADCAST_STAYS
from staycast.sources.records import STAY_EVENT_TABLES, StayRecords
from staycast.sources.schemas import SERVICE
from staycast.sources.small import collect_bounded

LABEL = "duration_hours"

BASE_COLUMNS = (
    *cleaning.STAY_COLUMNS,
    "procedure_count",
    "diagnoses_count",
    "first_service",
    *events.MEDICATION_COUNTS,
    "readmission_status",
    "duration_seconds",
    "age",
    "gender",
    LABEL,
    *events.DRG_SCORES,
    *events.MEDICATION_TIMES,
)

# Sort keys that determine a stay's first row. Each cohort uses the ones present in its schema.
ROW_ORDER = ("chartdate", "first_service", "procedure_category")

# Data types of the non-string cohort columns.
_COLUMN_TYPES = {
    **dict.fromkeys((*STAY_TIMES, "chartdate"), "timestamp_ntz"),
    **dict.fromkeys(
        ("procedure_count", "diagnoses_count", *events.MEDICATION_COUNTS), "long"
    ),
    **dict.fromkeys(
        ("readmission_status", "age", *events.DRG_SCORES, "procedure_category"), "int"
    ),
    **dict.fromkeys(("duration_seconds", *events.MEDICATION_TIMES), "double"),
    **dict.fromkeys((*readings.BODY_COLUMNS, *readings.PRESSURE_COLUMNS), "double"),
    LABEL: "decimal(18, 4)",
}


class UnparseableReadingsError(ValueError):
    """Raised when a cohort depends on ``count`` values that cannot be parsed as numbers."""

    def __init__(self, cohort: str, count: int, example: str):
        super().__init__(
            f"the {cohort} cohort depends on {count} values that are not numbers, such as {example!r}"
        )
        self.count = count


@dataclass(frozen=True)
class CohortRules:
    """Options for selecting panel values, matching procedure codes to categories, and handling parse errors."""

    compare: readings.Comparison = "text"
    match: CodeMatch = "text"
    on_bad: ParseErrorMode = "null"

    def __post_init__(self) -> None:
        if self.on_bad not in ("null", "error"):
            raise ValueError(f"on_bad must be 'null' or 'error', not {self.on_bad!r}")


DEFAULT_RULES = CohortRules()


@dataclass(frozen=True)
class Cohort:
    """A cohort definition: its name, the columns it adds to the base cohort, and its train/test split."""

    name: str
    extra_columns: tuple[str, ...] = ()
    train_share: float = 0.8
    test_share: float = 0.2

    @property
    def columns(self) -> tuple[str, ...]:
        """The column names, excluding ``chartdate``, which is only used to sort a stay's panels."""
        return BASE_COLUMNS + self.extra_columns

    @property
    def schema(self) -> StructType:
        """The schema of the full cohort table, including ``chartdate`` where applicable."""
        sort_columns = ("chartdate",) if self in (VITALS, BP) else ()
        names = (*BASE_COLUMNS, *sort_columns, *self.extra_columns)
        return StructType.fromDDL(
            ", ".join(f"{name} {_COLUMN_TYPES.get(name, 'string')}" for name in names)
        )

    @property
    def table_name(self) -> str:
        return f"{self.name}_cohort"

    @property
    def owns_row(self) -> str:
        """The SQL predicate that selects this cohort's rows from a union of cohorts."""
        return f"cohort = {literal(self.name)}"


BASE = Cohort("base", train_share=0.3)
VITALS = Cohort("vitals", readings.BODY_COLUMNS)
BP = Cohort("bp", readings.PRESSURE_COLUMNS)
PROCEDURES = Cohort("procedures", ("procedure_category",))
COHORTS = (BASE, VITALS, BP, PROCEDURES)

CohortName = Literal["base", "vitals", "bp", "procedures"]


def named(name: CohortName) -> Cohort:
    return {cohort.name: cohort for cohort in COHORTS}[name]


def build_stay_features(
    records: StayRecords, hot: Sequence[str], missing_drg: events.MissingScores = "zero"
) -> DataFrame:
    """Build one row of base features per stay, with its minimum first service and their count, ``first_rows``.

    Readmission is computed over all valid stays, including those later dropped for a missing first service
    or DRG scores. Only ids and times are shuffled by patient; the wide rows are shuffled once for all joins
    on the stay id. ``hot`` lists the skewed keys: patients with too many stays for one task.
    """
    timeline = cleaning.get_valid_stays(
        records.admission.selectExpr(*TIMELINE_COLUMNS), records.service
    )
    demographics = records.patient.selectExpr("patient_id", "age", "gender")
    history = (
        with_readmission(
            salted_join(
                timeline, demographics, "patient_id", hot, spread_by="admission_id"
            ),
            hot,
        )
        .filter("first_rows > 0")
        .selectExpr(
            "admission_id",
            "first_rows",
            "first_service",
            "readmission_status",
            "age",
            "gender",
        )
    )
    stays = with_event_features(
        records.admission.join(history, "admission_id"), records, missing_drg
    )
    return with_durations(stays).selectExpr(*BASE_COLUMNS, "first_rows")


def with_event_features(
    stays: DataFrame, records: StayRecords, missing_drg: events.MissingScores = "zero"
) -> DataFrame:
    """Add the per-stay event features: event counts, medication times and DRG scores."""
    with_totals = events.attach_event_totals(
        stays, records.procedures_icd, records.diagnoses_icd, records.emar
    )
    return events.attach_drg(with_totals, records.drg_code, missing_drg)


def with_durations(stays: DataFrame) -> DataFrame:
    """Add the length of each stay in seconds and in hours (the label)."""
    return stays.withColumns(
        {
            "duration_seconds": seconds_between(*STAY_TIMES),
            LABEL: duration_hours(*STAY_TIMES),
        }
    )


def base_cohort(
    records: StayRecords, missing_drg: events.MissingScores = "zero"
) -> DataFrame:
    """Build the base cohort: one row per valid stay and first service, for known patients only."""
    stays = build_stay_features(
        records, find_hot_keys(records.admission, "patient_id"), missing_drg
    )
    services = cleaning.get_first_services(records.service)
    joined = lookup_join(services, stays.drop("first_service"), "admission_id", "inner")
    return joined.selectExpr(*BASE_COLUMNS)


def build_panel_cohort(base: DataFrame, panels: DataFrame) -> DataFrame:
    """Range join base rows to the panels in their time window, producing the vitals or bp cohort."""
    return range_join_readings(base, panels.drop("readings"))


def build_reading_cohort(
    cohort: Cohort,
    base: DataFrame,
    vital: DataFrame,
    rules: CohortRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the vitals or bp cohort. With ``on_bad="error"``, raise if a value cannot be parsed as a number.

    For vitals, only values selected for panels matching a base row are checked; for bp, all pressure readings.
    """
    if rules.on_bad == "error":
        unparseable = _find_unparseable_values(cohort, base, vital, rules.compare)
        count, example = unparseable.selectExpr("count(*)", "max(result_value)").first()
        if count:
            raise UnparseableReadingsError(cohort.name, count, example)
    panels = (
        readings.pivot_vitals(vital, rules.compare)
        if cohort == VITALS
        else readings.pivot_blood_pressure(vital)
    )
    return build_panel_cohort(base, panels)


def build_procedures_cohort(
    base: DataFrame, procedures: DataFrame, match: CodeMatch = "text"
) -> DataFrame:
    """Build the procedures cohort: one row per base row and primary ICD-9 procedure of its stay."""
    categorized = base.join(
        _get_procedure_categories(procedures, match), "admission_id"
    )
    return categorized.selectExpr(*base.columns, "procedure_category")


def all_cohorts(
    base: DataFrame,
    vital: DataFrame,
    procedures: DataFrame,
    rules: CohortRules = DEFAULT_RULES,
) -> dict[Cohort, DataFrame]:
    """Return the base cohort and the three derived from it. Each reads ``base``, so it should be materialized."""
    return {
        BASE: base,
        VITALS: build_reading_cohort(VITALS, base, vital, rules),
        BP: build_reading_cohort(BP, base, vital, rules),
        PROCEDURES: build_procedures_cohort(base, procedures, rules.match),
    }


def restrict_to_stays(records: StayRecords, admission: DataFrame) -> StayRecords:
    """Restrict the records to these admissions. If the ids are few enough to broadcast, filter the events too."""
    filtered = {}
    if admission.count() <= BROADCAST_STAYS.of(admission.sparkSession):
        ids = broadcast(admission.select("admission_id"))
        filtered = {
            table.name: records[table].join(ids, "admission_id", "left_semi")
            for table in STAY_EVENT_TABLES
        }
    return replace(records, admission=admission, **filtered)


def build_base_rows_for_stays(
    records: StayRecords, admission_ids: Sequence[str]
) -> DataFrame:
    """Build base cohort rows for a few stays, processing only their events and their patients' stays."""
    stay_filter = is_in("admission_id", admission_ids)
    patients = records.admission.filter(stay_filter).select("patient_id").dropna()
    patient_filter = is_in(
        "patient_id",
        (
            row.patient_id
            for row in collect_bounded(patients, len(admission_ids), "stays")
        ),
    )
    # Service records determine which of the patients' other stays are valid, so they are needed as well.
    stay_events = {
        table.name: records[table].filter(stay_filter)
        for table in STAY_EVENT_TABLES
        if table != SERVICE
    }
    histories = restrict_to_stays(records, records.admission.filter(patient_filter))
    return base_cohort(
        replace(
            histories, patient=records.patient.filter(patient_filter), **stay_events
        )
    ).filter(stay_filter)


def get_patient_sort_keys(cohort: DataFrame) -> list[Column]:
    """Return the sort keys for displaying a cohort: patient and stay id (as strings), then ``ROW_ORDER``."""
    return [
        asc_nulls_last(name)
        for name in ("patient_id", "admission_id", *_get_row_sort_keys(cohort))
    ]


def sort_stays(cohort: DataFrame) -> DataFrame:
    """Sort a cohort by patient. The secondary sort keys let one patient's rows span several partitions."""
    return cohort.orderBy(*get_patient_sort_keys(cohort))


def clean_cohort(cohort: DataFrame) -> DataFrame:
    """Deduplicate to each stay's first row and drop it if incomplete, even if a later row was complete."""
    first_rows = dedup_keep_first(cohort, ["admission_id"], _get_row_sort_keys(cohort))
    return cleaning.drop_incomplete(first_rows.drop("chartdate"))


def union_cohorts(tables: Mapping[Cohort, DataFrame]) -> DataFrame:
    """Union several cohorts, labelled by a ``cohort`` column. Missing columns are filled with nulls."""
    labelled = (
        df.selectExpr(f"{literal(cohort.name)} AS cohort", "*")
        for cohort, df in tables.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def build_first_rows(
    records: StayRecords,
    vital: DataFrame | None,
    cohorts: Sequence[Cohort],
    counted: bool = False,
) -> DataFrame:
    """Build the union of every stay's first row in each cohort, directly from the raw tables.

    Selecting a stay's first panel and procedure directly keeps the cost linear, even for a patient whose
    stays and readings would cause a join explosion. If ``counted``, ``stay_rows`` holds the stay's row count
    in the full cohort. ``vital`` is required only for the vitals and bp cohorts.
    """
    panel_cohorts = [cohort.name for cohort in (VITALS, BP) if cohort in cohorts]
    hot = (
        find_hot_patients(records.admission, vital)
        if panel_cohorts
        else find_hot_keys(records.admission, "patient_id")
    )

    # Each cohort's extra columns are held in a struct named after it, and its match count in <cohort>_matches.
    stays = derive_columns(
        build_stay_features(records, hot), base="true", base_matches="1"
    )
    if PROCEDURES in cohorts:
        stays = stays.join(
            _get_first_procedures(records.procedures_icd), "admission_id", "left"
        )
    if panel_cohorts:
        match_flags = {
            f"{name}_matches": f"int({name} IS NOT NULL)"
            for name in panel_cohorts
            if counted
        }
        panels = derive_columns(readings.pivot_all_readings(vital), **match_flags)
        first_panels = aggregate_stay_windows(
            records.admission,
            panels,
            hot,
            sums=list(match_flags),
            earliest=panel_cohorts,
        )
        stays = stays.join(first_panels, "admission_id", "left")

    stack_args, extra_exprs = [], []
    for cohort in cohorts:
        row_count = f"first_rows * {cohort.name}_matches" if counted else "1"
        stack_args.append(
            f"{literal(cohort.name)}, if({cohort.name} IS NULL, 0, {row_count})"
        )
        extra_exprs += (
            f"if({cohort.owns_row}, {cohort.name}.{name}, NULL) AS {name}"
            for name in cohort.extra_columns
        )
    return (
        stays.selectExpr(
            "*",
            f"stack({len(cohorts)}, {', '.join(stack_args)}) AS (cohort, stay_rows)",
        )
        .filter("stay_rows > 0")
        .selectExpr(
            "cohort", *BASE_COLUMNS, *extra_exprs, *(["stay_rows"] if counted else [])
        )
    )


def clean_cohorts(
    records: StayRecords, vital: DataFrame | None, cohorts: Sequence[Cohort]
) -> DataFrame:
    """Return the union of each cohort's ``clean_cohort`` result, without building the full cohorts."""
    return build_first_rows(records, vital, cohorts).filter(is_complete(cohorts))


def is_complete(cohorts: Sequence[Cohort]) -> str:
    """Return a SQL predicate for rows of the unioned cohorts that have no nulls in their own cohort's columns."""
    extras_not_null = (
        f"({cohort.owns_row} AND {all_not_null(cohort.extra_columns)})"
        for cohort in cohorts
    )
    return f"{all_not_null(BASE_COLUMNS)} AND ({' OR '.join(extras_not_null)})"


def _find_unparseable_values(
    cohort: Cohort, base: DataFrame, vital: DataFrame, compare: readings.Comparison
) -> DataFrame:
    if cohort == BP:
        return vital.filter(readings.is_measure(BLOOD_PRESSURE)).filter(
            readings.is_unparseable()
        )
    matched = range_join_readings(
        base.select("patient_id", *STAY_TIMES),
        readings.find_unparseable_panel_values(vital, compare),
    )
    return (
        matched.select(*readings.PANEL_KEY, "values")
        .distinct()
        .selectExpr("explode(values) AS result_value")
    )


def _get_row_sort_keys(cohort: DataFrame) -> list[str]:
    return [name for name in ROW_ORDER if name in cohort.columns]


def _get_procedure_categories(
    procedures: DataFrame, match: CodeMatch = "text"
) -> DataFrame:
    category = procedure_category("icd_code", match).alias("procedure_category")
    return events.filter_primary_procedures(procedures).select("admission_id", category)


def _get_first_procedures(procedures: DataFrame) -> DataFrame:
    first_procedure = (
        "struct(min(procedure_category) AS procedure_category) AS procedures"
    )
    by_stay = _get_procedure_categories(procedures).groupBy("admission_id")
    return by_stay.agg(*exprs(first_procedure, "count(*) AS procedures_matches"))
