import inspect

import pytest

from staycast.cli import CLI, main
from staycast.jobs import JOBS
from staycast.sources.store import TableStore


def test_job_accepts_options_and_writes_result(spark, awkward_dir, tmp_path, capsys):
    main(
        [
            "preview_cohort",
            awkward_dir,
            "--rows",
            "3",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3
    assert "row_no" in capsys.readouterr().out


def test_job_writes_tables_to_output_dir(spark, awkward_dir, tmp_path):
    main(
        [
            "reading_value_audit",
            awkward_dir,
            "--output-dir",
            str(tmp_path),
            "--result",
            str(tmp_path / "result"),
        ]
    )
    unparseable_count = (
        spark.read.parquet(str(tmp_path / "result"))
        .agg({"unreadable_values": "sum"})
        .first()[0]
    )
    assert (
        TableStore(spark, str(tmp_path)).read("unreadable_readings").count()
        == unparseable_count
        > 0
    )


@pytest.mark.parametrize(
    "arguments",
    [["score_stays", "in"], ["backfill_medication_counts", "in"], ["nonsense", "in"]],
)
def test_parser_rejects_invalid_commands(arguments):
    with pytest.raises(SystemExit):
        CLI.parser().parse_args(arguments)


def test_all_jobs_have_common_signature_and_docstring():
    for job in JOBS.values():
        assert list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
        assert inspect.getdoc(job).splitlines()[0].endswith(".")
