"""Tests for the CLI that runs corpus jobs by name."""

import pytest

from shelfwatch.llm.__main__ import JOBS, main
from tests.support import load


def test_job_saves_result(spark, odd_dir, tmp_path):
    main(["quality_report", "--input", odd_dir, "--save", f"{tmp_path}/report.parquet"])
    assert len(load(tmp_path, "report")) == len(load(odd_dir, "documents"))


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
