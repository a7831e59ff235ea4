"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from lossrun.cli import JOBS, main, parse_filter
from lossrun.measures import Between
from tests.builders import collect_by_key, claim, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_list_command_prints_all_jobs(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    assert all(name in listing for name in JOBS) and "Total Claims" in listing


def test_measure_command_accepts_string_filters(spark, tmp_path):
    claims = [claim(1), claim(2, region_key=4), claim(3, loss_date="2024-03-10")]
    folder = write_tables(tmp_path, fact_claims=claims)
    output_path = str(tmp_path / "result")
    args = [
        "Total Claims",
        "claims_py",
        "--by",
        "region",
        "--where",
        "calendar_year=2025",
    ]
    assert main(["measure", *args, "--tables", folder, "--save", output_path]) == 0
    expected = {"All": (2, 1), "Aldermark": (1, 1), "Sörvane": (1, 0)}
    assert (
        collect_by_key(spark.read.parquet(output_path), "region", "claims", "claims_py")
        == expected
    )


def test_exits_nonzero_on_failed_check_or_missing_upstream_stage(
    awkward_folder, tmp_path, capsys
):
    path_args = ["--tables", awkward_folder, "--out", str(tmp_path)]
    assert main(["check", *path_args]) == 1
    assert "Verdict: FAIL" in capsys.readouterr().out
    assert main(["refresh", *path_args, "--stage", "metrics"]) == 1
    assert "needs the current outputs of stage star" in capsys.readouterr().err


def test_parse_filter_supports_lists_and_ranges():
    assert parse_filter("region=North Quill,Fennmoor") == (
        "region",
        ["North Quill", "Fennmoor"],
    )
    assert parse_filter("year_month=2024-11..2025-02") == (
        "year_month",
        Between("2024-11", "2025-02"),
    )
