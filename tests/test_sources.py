from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError

from staycast.plans.loading import load_raw_tables
from staycast.settings import CSV_SPLIT_THRESHOLD_BYTES
from staycast.sources import scratch
from staycast.sources.csv_files import read_inferred, read_csv_with_schema, write_csv
from staycast.sources.records import (
    SchemaMismatch,
    compute_input_fingerprint,
    read_table,
    validate_schemas,
)
from staycast.sources.schemas import PATIENT, RAW_TABLES
from staycast.sources.small import collect_bounded
from staycast.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    column,
    collect_dicts,
    new_session_with_conf,
    write_input,
)

PATIENT_HEADER = ",".join(PATIENT.columns)
SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "20k"}


class TestTableStore:
    def test_table_can_be_overwritten_from_itself(self, spark, tmp_path):
        store = TableStore(spark, str(tmp_path))
        store.write("numbers", spark.range(3))
        store.write("numbers", store.read("numbers").selectExpr("id + 10 AS id"))
        assert sorted(column(store.read("numbers"), "id")) == [10, 11, 12]

    def test_interrupted_write_is_not_visible(self, spark, tmp_path):
        def write_then_interrupt(path: str) -> None:
            spark.range(100).write.parquet(path)
            raise KeyboardInterrupt

        store = TableStore(spark, str(tmp_path))
        store.write("old", spark.range(3))
        for name in ("old", "new"):
            with pytest.raises(KeyboardInterrupt):
                store.publish(name, write_then_interrupt)
        assert store.read("old").count() == 3
        assert not store.has("new")
        assert store.write("new", spark.range(5)).count() == 5

    def test_ensure_reuses_table_only_when_source_matches(self, spark, tmp_path):
        row_counts = [
            TableStore(spark, str(tmp_path), source)
            .ensure("numbers", spark.range(num_rows))
            .count()
            for source, num_rows in [("monday", 1), ("monday", 2), ("tuesday", 3)]
        ]
        assert row_counts == [1, 1, 3]

    def test_missing_table_error_includes_table_name(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError, match="absent"):
            TableStore(spark, str(tmp_path)).read("absent")


class TestCsv:
    @pytest.mark.parametrize("whole_bytes", [CSV_SPLIT_THRESHOLD_BYTES.default, 100])
    def test_round_trip_preserves_data_except_empty_strings_and_unused_columns(
        self, spark, awkward_dir, tmp_path, whole_bytes
    ):
        session = new_session_with_conf(
            spark,
            {CSV_SPLIT_THRESHOLD_BYTES.setting: whole_bytes, **SMALL_PARTITION_CONF},
        )
        for table in RAW_TABLES:
            write_csv(
                read_table(spark, awkward_dir, table),
                str(tmp_path / f"{table.name}.csv"),
            )
        load_raw_tables(session, str(tmp_path), str(tmp_path / "loaded"))
        for table in RAW_TABLES:
            source_rows = collect_dicts(
                read_table(spark, awkward_dir, table).select(*table.used_columns)
            )
            expected = [
                {name: None if value == "" else value for name, value in row.items()}
                for row in source_rows
            ]
            assert_same_rows(
                TableStore(spark, str(tmp_path / "loaded")).read(table.name), expected
            )

    @pytest.mark.parametrize("line_end", ["\n", "\r\n"])
    def test_large_file_without_multiline_records_is_split_into_partitions(
        self, spark, tmp_path, line_end
    ):
        session = new_session_with_conf(
            spark, {CSV_SPLIT_THRESHOLD_BYTES.setting: 100, **SMALL_PARTITION_CONF}
        )
        lines = [
            PATIENT_HEADER,
            *(f'{number},F,50,"a ""b"",\rc",, d ' for number in range(3_000)),
        ]
        (tmp_path / "patient.csv").write_bytes(line_end.join(lines).encode())
        patients_df = read_csv_with_schema(
            session, str(tmp_path / "patient.csv"), PATIENT.schema
        )
        assert patients_df.collect() == [
            (str(number), "F", 50, 'a "b",\rc', None, " d ") for number in range(3_000)
        ]
        assert patients_df.rdd.getNumPartitions() > 1

    @pytest.mark.parametrize("line_end", ["\n", "\r\n"])
    def test_detects_line_separator_and_preserves_quoted_newlines(
        self, spark, tmp_path, line_end
    ):
        (tmp_path / "patient.csv").write_bytes(
            line_end.join([PATIENT_HEADER, '1,F,50,"a\r\nb\nc",,d', ""]).encode()
        )
        assert read_csv_with_schema(spark, str(tmp_path), PATIENT.schema).collect() == [
            ("1", "F", 50, "a\r\nb\nc", None, "d")
        ]

    # Synthetic, deliberately malformed CSV files.
    @pytest.mark.parametrize(
        "content",
        [
            f"{PATIENT_HEADER}\n1,F,old,,,\n",
            f"{PATIENT_HEADER}\n1,F,50\n",
            "id,sex,age,a,b,c\n1,F,50,,,\n",
        ],
        ids=["type", "shape", "header"],
    )
    def test_read_fails_on_schema_mismatch(self, spark, tmp_path, content):
        (tmp_path / "patient.csv").write_text(content)
        with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
            read_csv_with_schema(
                spark, str(tmp_path / "patient.csv"), PATIENT.schema
            ).select(*PATIENT.used_columns).collect()

    def test_schema_inference_uses_all_rows(self, spark, tmp_path):
        (tmp_path / "table.csv").write_text("a,b,c\n" + "1,1,1\n" * 2_000 + "2,0.5,x\n")
        assert read_inferred(spark, str(tmp_path)).dtypes == [
            ("a", "int"),
            ("b", "double"),
            ("c", "string"),
        ]


class TestInput:
    def test_schema_validation_reports_mismatched_columns(self, spark, tmp_path):
        spark.sql("SELECT 1 AS patient_id, 'x' AS extra").write.parquet(
            str(tmp_path / "patient.parquet")
        )
        with pytest.raises(
            SchemaMismatch,
            match="patient_id is int, declared string.*age is missing.*extra is",
        ):
            validate_schemas(spark, str(tmp_path), [PATIENT])

    def test_fingerprint_changes_when_input_files_change(self, spark, tmp_path):
        data_dir = write_input(tmp_path, {})
        original_fingerprint = compute_input_fingerprint(spark, data_dir, RAW_TABLES)
        assert (
            compute_input_fingerprint(spark, data_dir, RAW_TABLES)
            == original_fingerprint
        )
        write_input(tmp_path, {"patient": [{"patient_id": "p"}]})
        assert (
            compute_input_fingerprint(spark, data_dir, RAW_TABLES)
            != original_fingerprint
        )


class TestScratch:
    def test_stage_writes_under_checkpoint_dir(self, spark):
        files = scratch.stage(spark.range(3)).inputFiles()
        checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
        assert files and all(
            Path(urlparse(file).path).is_relative_to(checkpoint_dir) for file in files
        )

    def test_checkpoint_dir_is_required_on_cluster(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
            scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="at most 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")
