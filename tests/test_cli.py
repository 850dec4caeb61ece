"""Tests for the command-line interface."""

import pytest

from landfall.cli import main
from landfall.jobs import JOBS
from landfall.reports.origins import top_origins_per_state
from tests.compare import assert_rows, to_sorted_tuples


def test_list_shows_every_job_with_description(capsys):
    assert main(["list"]) == 0
    listed_jobs = dict(
        line.split(None, 1) for line in capsys.readouterr().out.split("\n  ")[1:]
    )
    assert listed_jobs.keys() == JOBS.keys()


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert "--save" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, small_dir, tmp_path):
    assert (
        main(
            [
                "top_origins_per_state",
                small_dir,
                "--top",
                "2",
                "--save",
                f"{tmp_path}/x",
            ]
        )
        == 0
    )
    expected_df = top_origins_per_state(spark, small_dir, top=2)
    assert_rows(spark.read.parquet(f"{tmp_path}/x"), to_sorted_tuples(expected_df))
