"""Tests for running a corpus job by name from the command line."""

from sensorloom.llm.__main__ import main
from sensorloom.llm.warc import read_warc
from tests.tables import load, read_saved_table


def test_job_writes_archive_and_result_to_output_dir(spark, sample_dir, tmp_path):
    main(["archive_pages", sample_dir, "--out", str(tmp_path)])
    n_pages = len(load(sample_dir, "pages"))
    assert read_saved_table(spark, tmp_path / "archive_pages").count() == n_pages
    assert read_warc(spark, str(tmp_path / "warc")).count() == n_pages
