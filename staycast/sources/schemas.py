"""Schema definitions for the hospital tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = IntegerType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the declared length in characters; ``unused`` columns are dropped on load."""

    name: str
    type: DataType = TEXT
    width: int | None = None
    unused: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition, with fields in storage order and an optional primary key."""

    name: str
    fields: tuple[Field, ...]
    key: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def used_columns(self) -> list[str]:
        return [field.name for field in self.fields if not field.unused]


_PATIENT_ID = Field("patient_id", width=8)
_ADMISSION_ID = Field("admission_id", width=8)

ADMISSION = Table(
    "admission",
    (
        _ADMISSION_ID,
        _PATIENT_ID,
        Field("admission_time", TIMESTAMP),
        Field("discharge_time", TIMESTAMP),
        Field("death_time", unused=True),
        Field("admission_type", width=40),
        Field("admission_provider_id", unused=True),
        Field("admission_location", width=40),
        Field("discharge_location", width=40, unused=True),
        Field("insurance", width=10),
        Field("primary_language", width=30),
        Field("marital_status", width=15),
        Field("race", width=50),
        Field("edregtime", unused=True),
        Field("edouttime", unused=True),
        Field("hospital_expire_flag", unused=True),
    ),
    key="admission_id",
)

PATIENT = Table(
    "patient",
    (
        _PATIENT_ID,
        Field("gender", width=1),
        Field("age", INTEGER),
        Field("anchor_year", unused=True),
        Field("anchor_year_group", unused=True),
        Field("dod", unused=True),
    ),
    key="patient_id",
)

SERVICE = Table(
    "service",
    (
        _PATIENT_ID,
        _ADMISSION_ID,
        Field("transfertime", unused=True),
        Field("previous_service", width=8),
        Field("current_service", width=8),
    ),
)

DIAGNOSES = Table(
    "diagnoses_icd",
    (
        _PATIENT_ID,
        _ADMISSION_ID,
        Field("seq_num", unused=True),
        Field("icd_code", unused=True),
        Field("icd_version", unused=True),
    ),
)

PROCEDURES = Table(
    "procedures_icd",
    (
        _PATIENT_ID,
        _ADMISSION_ID,
        Field("seq_num"),
        Field("chartdate", unused=True),
        Field("icd_code"),
        Field("icd_version"),
    ),
)

EMAR = Table(
    "emar",
    (
        _PATIENT_ID,
        _ADMISSION_ID,
        Field("emar_id", unused=True),
        Field("emar_seq", unused=True),
        Field("poe_id", unused=True),
        Field("pharmacy_id", unused=True),
        Field("enter_provider_id", unused=True),
        Field("chart_time", TIMESTAMP),
        Field("medication", unused=True),
        Field("event_txt", width=50),
        Field("scheduletime", TIMESTAMP),
        Field("storetime", TIMESTAMP),
    ),
)

DRG_CODE = Table(
    "drg_code",
    (
        _PATIENT_ID,
        _ADMISSION_ID,
        Field("drg_type", width=8),
        Field("drg_code"),
        Field("description"),
        Field("drg_severity", INTEGER),
        Field("drg_mortality", INTEGER),
    ),
)

VITAL = Table(
    "vital",
    (
        _PATIENT_ID,
        Field("chartdate", TIMESTAMP),
        Field("seq_num", INTEGER),
        Field("result_name", width=50),
        Field("result_value", width=20),
    ),
)

RAW_TABLES = (ADMISSION, PATIENT, SERVICE, DIAGNOSES, PROCEDURES, EMAR, DRG_CODE, VITAL)

# CSV lines to ingest into the raw tables. line_id increases in delivery order.
IMPORT_LINE = Table(
    "import_line",
    (
        Field("line_id", LongType()),
        Field("target_table"),
        Field("file_name"),
        Field("line_no", INTEGER),
        Field("line_text"),
    ),
    key="line_id",
)
