"""Tests for the CLI commands, run in the shared test SparkSession."""

from dataclasses import replace

import pytest

from airstrata import cli
from tests.rows import make_json_line, write_files


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        options = cli.build_parser().parse_args([str(arg) for arg in args])
        options.command(spark, options)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def production(tmp_path) -> list[str]:
    catalog = ["code,type,area,customer", *(f"a,wall,area-{n:02},x" for n in range(25))]
    files = {
        "prd/catalog/devices.csv": catalog,
        "prd/landing/received=2024-04-01/a.json": [
            make_json_line(co2=1600),
            make_json_line(None),
        ],
    }
    return ["--env", "PRD", "--base", write_files(tmp_path, files)]


def test_full_load_shows_twenty_rows(run, production):
    assert run("full-load", *production).count("1,600.000") == 20


def test_validate_then_ingest(run, production, tmp_path):
    assert "no_device" in run("validate", *production)
    output = run("ingest", *production, "--archive", tmp_path / "archive", "--compact")
    assert output == "Loaded 1 files\nArchived 1 files\n"


def test_full_load_after_archiving_preserves_history(run, production, tmp_path):
    run("ingest", *production, "--archive", tmp_path / "archive", "--refresh")
    write_files(
        tmp_path / "prd/landing",
        {"received=2024-04-02/a.json": [make_json_line(co2=400)]},
    )
    assert "1,000.000" in run("full-load", *production)
    run("ingest", *production, "--archive", tmp_path / "archive")
    assert "1,000.000" in run("full-load", *production)
    with pytest.raises(ValueError, match="ingested"):
        run("full-load", *production, "--validate")


def test_full_load_drops_invalid_lines_only_with_validate_flag(
    run, production, tmp_path
):
    invalid_line = make_json_line(co2=400, humidity="damp")
    write_files(
        tmp_path / "prd/landing", {"received=2024-04-02/a.json": [invalid_line]}
    )
    assert "1,600.000" in run("full-load", *production, "--validate")
    assert "1,000.000" in run("full-load", *production)


@pytest.mark.parametrize("job", cli.STREAMS)
def test_streaming_job_processes_landing_files(run, production, job):
    if job in cli.FEED_STREAMS:
        run("stream", "feed", *production)
    output = run("stream", job, *production).replace(" ", "")
    assert "|a|" in output or "|area-" in output


def test_query_writes_result_to_output_path(spark, run, odd_fleet, tmp_path):
    output = run(
        "query", "device_catalog_audit", odd_fleet, "--output", tmp_path / "out"
    )
    assert "no_code" in output
    assert "problem" in spark.read.parquet(f"{tmp_path}/out").columns


def test_query_does_not_overwrite_existing_directory(run, odd_fleet, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        run("query", "device_catalog_audit", odd_fleet, "--output", tmp_path)


def test_list_prints_one_line_per_query(capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.get_table_queries())
