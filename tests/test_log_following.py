"""Tests for tailing logs that are appended to, rewritten or deleted. All log lines are synthetic."""

import gzip

import pytest
from resultframe.streaming.log_reports import LogFolderReport
from tests.support.made_up import mark, make_record_line
from tests.support.tables import write_files


def log(*tickets, code="MTH", grade="A", **fields):
    return "".join(
        make_record_line(str(ticket), mark(code, grade), **fields) + "\n"
        for ticket in tickets
    ).encode()


def test_report_is_absent_when_logs_contain_no_records(spark, tmp_path):
    write_files(tmp_path / "logs", {"a": b"\n" + log(2, 1)})
    job = LogFolderReport(spark, tmp_path / "logs", tmp_path / "out")
    job.poll()
    assert sorted(row[:4] for row in job.results().collect()) == [
        ("a", 0, 1, "2"),
        ("a", 1, 0, "1"),
    ]
    write_files(tmp_path / "logs", {"a": b""})
    job.poll()
    assert not job.live.report.exists() and job.results().collect() == []
