"""Test the command-line interface."""

from datetime import datetime
from pathlib import Path

from bounceback.cli import build_parser, main
from bounceback.plans.catalog import JOBS
from bounceback.plans.cohort import label_readmissions
from bounceback.sources.reports import read_published
from tests.support import assert_same_table


def test_job_runs_with_options_and_publishes_result(spark, small_dir, tmp_path):
    output_args = ["--result-dir", str(tmp_path), "--result-format", "csv"]
    main(["label_readmissions", small_dir, "--window", "7", *output_args])
    published_df = read_published(spark, str(tmp_path))["label_readmissions"]
    assert_same_table(published_df, label_readmissions(spark, small_dir, window=7))


def test_prints_result_when_result_dir_is_omitted(spark, small_dir, capsys):
    main(["readmission_rate", small_dir])
    assert "index_admissions" in capsys.readouterr().out


def test_parses_datetime_and_list_options():
    parse_args = build_parser().parse_args
    assert parse_args(["temporal_backtest", "in", "--years", "2019", "2020"]).years == [
        2019,
        2020,
    ]
    options = parse_args(["follow_up_labels", "in", "--data-end", "2024-06-01"])
    assert options.data_end == datetime(2024, 6, 1)


def test_help_and_readme_list_every_job():
    help_text = build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for job in JOBS:
        assert job.__name__ in help_text and f"`{job.__name__}`" in readme
