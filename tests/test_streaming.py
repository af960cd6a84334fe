"""Tests that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import os
import random
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from staycast.definitions import load_sql_definition
from staycast.jobs import JOBS
from staycast.plans.forecasts import score_stays
from staycast.sources.schemas import ADMISSION, EMAR, IMPORT_LINE, VITAL, Table
from staycast.sources.small import create_local_df
from staycast.sources.store import TableStore
from staycast.streaming.keyed import KeyedTable
from staycast.streaming.medications import stream_load_medication_lines
from tests.awkward import HOT_STAY
from tests.support import ALL_TABLES, Stopped, to_arrow_table, assert_same_rows, run_sql

UPSERT_JOB_SOURCES = {
    "stream_medication_totals": EMAR,
    "stream_daily_medication_delays": EMAR,
    "stream_vitals_panels": VITAL,
    "stream_stay_blood_pressure": VITAL,
    "stream_readmissions": ADMISSION,
}


class IncrementalFileSource:
    """An input directory that receives one table's rows in random order, split evenly across four files."""

    def __init__(
        self, root_dir: Path, tables: dict[str, list[dict]], streamed_table: Table
    ):
        self.data_dir = str(root_dir)
        self.output_dir = str(root_dir / "output")
        for table in set(ALL_TABLES) - {streamed_table}:
            pq.write_table(
                to_arrow_table(table, tables[table.name]),
                root_dir / f"{table.name}.parquet",
            )
        rows = random.Random(7).sample(
            tables[streamed_table.name], len(tables[streamed_table.name])
        )
        self._files = [
            to_arrow_table(streamed_table, rows[part::4]) for part in range(4)
        ]
        self._folder = root_dir / f"{streamed_table.name}.parquet"
        self._folder.mkdir()

    def deliver(self, num_files: int) -> None:
        for _ in range(num_files):
            pq.write_table(
                self._files.pop(), self._folder / f"part-{len(self._files)}.parquet"
            )


def run_with_replay(spark, job_name: str, source: IncrementalFileSource) -> DataFrame:
    """Fail the stream during its second micro-batch, restart it with the remaining files and return its output."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail_second_batch(
        table: KeyedTable, changes, batch_id: int
    ) -> None:
        original_upsert(table, changes, batch_id)
        if batch_id == 1:
            raise Stopped

    source.deliver(2)
    with patch.object(KeyedTable, "upsert", upsert_then_fail_second_batch):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            JOBS[job_name](spark, source.data_dir, source.output_dir, files_per_batch=1)
    source.deliver(2)
    return JOBS[job_name](spark, source.data_dir, source.output_dir)


@pytest.mark.parametrize("name", UPSERT_JOB_SOURCES)
def test_batch_replay_is_idempotent(spark, awkward_tables, awkward_dir, tmp_path, name):
    result_df = run_with_replay(
        spark,
        name,
        IncrementalFileSource(tmp_path, awkward_tables, UPSERT_JOB_SOURCES[name]),
    )
    assert_same_rows(result_df, run_sql(load_sql_definition(name), awkward_dir))


def test_every_line_is_loaded_or_rejected_exactly_once(
    spark, awkward_tables, awkward_dir, tmp_path
):
    source = IncrementalFileSource(tmp_path, awkward_tables, IMPORT_LINE)
    for num_files in (2, 2, 0):
        source.deliver(num_files)
        loaded_df = stream_load_medication_lines(
            spark, source.data_dir, source.output_dir, files_per_batch=1
        )
    assert_same_rows(
        loaded_df,
        run_sql(load_sql_definition("stream_load_medication_lines"), awkward_dir),
    )

    expected = [
        {"line_id": line["line_id"], "verdict": line["verdict"]}
        for line in run_sql(load_sql_definition("load_delivery"), awkward_dir)
        if line["target_table"] == EMAR.name
        and line["verdict"] not in ("loaded", "header")
    ]
    assert_same_rows(
        spark.read.parquet(f"{source.output_dir}/rejected_lines").select(
            "line_id", "verdict"
        ),
        expected,
    )


def test_streaming_predictions_match_batch_for_out_of_order_stays(
    spark, awkward_tables, awkward_dir, tmp_path
):
    source = IncrementalFileSource(tmp_path, awkward_tables, ADMISSION)
    streamed_df = run_with_replay(spark, "stream_score_admissions", source)
    assert (
        streamed_df.filter("predicted_hours IS NOT NULL").count()
        == streamed_df.count()
        > 100
    )
    assert_same_rows(
        streamed_df, score_stays(spark, awkward_dir, model_dir=source.output_dir)
    )

    changes_df = spark.read.parquet(
        f"{source.output_dir}/admission_predictions/*/*/changed/bucket=*"
    ).dropna()
    assert (
        changes_df.select("admission_id", "predicted_hours").distinct().count()
        > streamed_df.count()
    )


@pytest.mark.parametrize(
    ("name", "streamed", "lookups"),
    [
        ("stream_readmissions", ADMISSION, 2),
        ("stream_score_admissions", ADMISSION, 3),
        ("stream_stay_blood_pressure", VITAL, 2),
    ],
)
def test_single_row_batch_reads_one_bucket_per_lookup_and_no_static_tables(
    spark, awkward_tables, tmp_path, monkeypatch, name, streamed, lookups
):
    rows = list(awkward_tables[streamed.name])
    last_row = next(
        row
        for row in rows
        if row.get("admission_id") == HOT_STAY or row.get("result_value") == "120/70"
    )
    rows.remove(last_row)
    source = IncrementalFileSource(
        tmp_path, awkward_tables | {streamed.name: rows}, streamed
    )
    source.deliver(4)
    JOBS[name](spark, source.data_dir, source.output_dir)

    # Corrupt the static tables so any read fails, preserving their file sizes and timestamps.
    for static_file in filter(Path.is_file, tmp_path.glob("*.parquet")):
        original_stat = static_file.stat()
        static_file.write_bytes(bytes(original_stat.st_size))
        os.utime(static_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    pq.write_table(
        to_arrow_table(streamed, [last_row]),
        tmp_path / f"{streamed.name}.parquet" / "last.parquet",
    )
    original_look_up = KeyedTable.look_up
    lookup_results = []

    def spy_look_up(table: KeyedTable, keys_df: DataFrame, before: int) -> DataFrame:
        lookup_results.append(original_look_up(table, keys_df, before))
        return lookup_results[-1]

    monkeypatch.setattr(KeyedTable, "look_up", spy_look_up)
    JOBS[name](spark, source.data_dir, source.output_dir)
    buckets_per_lookup = [
        {Path(file).parent for file in df.inputFiles() if "bucket=" in file}
        for df in lookup_results
    ]
    assert list(map(len, buckets_per_lookup)) == [1] * lookups


def test_keyed_table_compacts_only_buckets_over_part_limit(spark, tmp_path):
    schema = StructType.fromDDL("key int, batch int")
    table = KeyedTable(
        TableStore(spark, str(tmp_path)), ["key"], schema, ["key"], most_parts=2
    )
    expected = {}
    assert table.read().isEmpty()
    for batch_id, keys in enumerate([range(100), [1], [], [1], [1]]):
        table.upsert(
            create_local_df(spark, [(key, batch_id) for key in keys], schema), batch_id
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert sorted(table.read().collect()) == sorted(expected.items())
    file_counts = Counter(
        (int(Path(file).parts[-5][-1]), Path(file).parts[-3])
        for file in table.read().inputFiles()
    )
    assert file_counts.pop((0, "changed")) > 10
    assert file_counts == {(3, "merged"): 1, (4, "changed"): 1}
