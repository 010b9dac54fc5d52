"""Tests for the full load job: end-to-end runs on files, environments and failure recovery."""

from collections import Counter
from dataclasses import astuple, replace

import pytest

from airstrata.config import ENVIRONMENTS, JobPaths, resolve_job_paths
from tests.rows import collect_multiset, make_json_line, write_files

EXPECTED_GOLD = Counter([("Home", 4, "1,250.000", 2), ("01", 5, "700.000", 1)])


@pytest.fixture
def paths(tmp_path) -> JobPaths:
    may_reading = make_json_line("b", "2024-05-01 00:00", 700)
    files = {
        "catalog/devices.csv": [
            "code,type,area,customer",
            "a,wall,Home,x",
            "b,wall,01,x",
        ],
        "landing/received=2024-04-01/a.json": [
            make_json_line(),
            make_json_line(co2=2000),
        ],
        "landing/received=2024-05-01/a.json": [make_json_line(), may_reading],
    }
    return JobPaths.under(write_files(tmp_path, files))


def collect_gold_metrics(gold_df) -> Counter:
    return collect_multiset(gold_df, "area", "month", "avg_CO2_level", "readings")


def test_paths_are_unique_across_environments():
    paths = [
        path
        for name in ENVIRONMENTS
        for path in astuple(resolve_job_paths(name, "/lake"))
    ]
    assert len(set(paths)) == 15


@pytest.mark.parametrize("name", ["prd", "QA", ""])
def test_unknown_environment_defaults_to_dev(name):
    assert resolve_job_paths(name, "/lake") == resolve_job_paths("DEV", "/lake")


def test_config_file_overrides_paths(tmp_path):
    lines = [
        "[STG]",
        "output_path_gold = /reports/100%/",
        "[PRD]",
        "output_gold = /typo",
    ]
    config_path = f"{write_files(tmp_path, {'paths.ini': lines})}/paths.ini"
    default_paths = resolve_job_paths("STG", "/lake")
    assert resolve_job_paths("STG", "/lake", config_path) == replace(
        default_paths, gold="/reports/100%"
    )
    with pytest.raises(ValueError, match="output_gold"):
        resolve_job_paths("PRD", "/lake", config_path)
