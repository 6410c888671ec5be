"""Tests for the corpus report CLI."""

import pytest
from pyspark.errors import AnalysisException

from thermopeak.llm import cli


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    assert cli.REPORTS.keys() <= set(capsys.readouterr().out.split())


def test_saves_report_and_fails_if_output_exists(spark, small_dir, tmp_path):
    arguments = ["quality", "--data-dir", small_dir, "--save", f"{tmp_path}/report"]
    cli.main(arguments)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(arguments)
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert spark.read.parquet(f"{tmp_path}/report").count() == documents.count()
