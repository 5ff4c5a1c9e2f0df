"""Tests for the CLI, run in the shared test Spark session."""

from chartlake import cli
from chartlake.jobs import discover_jobs
from chartlake.sources.table import Table
from tests.support import cda
from tests.support.compare import assert_same_rows, rows
from tests.support.expected import expected_rows


def test_refresh_builds_lake_and_rerun_is_noop(spark, tmp_path, capsys):
    text = cda.document(cda.section(cda.medication()), cda.section(cda.procedure()))
    cda.write_landing_file(tmp_path / "landing", "north/a.xml", text, cda.at())
    spark.sql("CREATE DATABASE clinic")
    command = [
        "refresh",
        "--input",
        f"{tmp_path}/landing",
        "--output",
        f"{tmp_path}/lake",
    ]
    cli.main(command)
    assert "observations: published" in capsys.readouterr().out
    cli.main(command)
    assert capsys.readouterr().out == ""
    cli.main([*command, "--full", "--compact", "--database", "clinic"])
    assert spark.sql("SELECT proc_name FROM clinic.procedures").collect() == [
        ("Repair",)
    ]


def test_run_writes_job_result(spark, awkward_dir, tmp_path):
    for job_name in ("top_procedures", "stream_delivery_sessions"):
        cli.main(
            [
                "run",
                job_name,
                "--data",
                awkward_dir,
                "--output",
                str(tmp_path / job_name),
            ]
        )
        result_df = Table(spark, tmp_path / job_name / "result").read()
        assert_same_rows(rows(result_df), expected_rows(job_name, awkward_dir))


def test_jobs_lists_all_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys()
