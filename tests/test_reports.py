"""Tests for stored reports, using a synthetic log small enough to verify by hand."""

import json

import pyarrow.parquet as pq
import pytest
from resultframe.reports import changes, expected_sql, headers, queries, single
from resultframe.reports.single import Report
from resultframe.reports.stored import StoredReport
from resultframe.sources import logs
from tests.support.made_up import mark, make_record, make_record_line
from tests.support.tables import assert_same_rows, make_df, write_tables

PLACEHOLDER_LINE = '{"student": {"hallticket": "11"}, "marks": [], "result": null, "status": "NO_RESULT"}'
LOG_LINES = [
    make_record_line(
        "10",
        mark("MTH", "A"),
        mark("ENG", "B"),
        mark("CSLAB", "O"),
        mark("MTH", "F", subject="Retake"),
    ),
    PLACEHOLDER_LINE,
    "",
    '{"student": {"hallticket": "12"',
    make_record_line(
        "9",
        mark("MTH", "C"),
        mark("ENG", None),
        mark("ENG", "A"),
        mark("ART", "B"),
        result="PROMOTED",
    ),
    make_record_line(
        "100",
        mark("MTH", "B"),
        {"code": "ART", "grade": "A", "note": "x"},
        result=None,
        SGPA=8.5,
        remark="y",
    ),
]
STUDENT_AND_PARENT_NAMES = ["TEST STUDENT", "TEST PARENT"]


@pytest.fixture
def lines(spark):
    return make_df(
        spark,
        "log_lines",
        [
            {"log_id": 1, "line_no": line_no, "line": line}
            for line_no, line in enumerate(LOG_LINES, 1)
        ],
    )


def to_header_and_rows(table):
    return [table.column_names, *(list(row.values()) for row in table.to_pylist())]


def read_stored_table(store, name):
    """Read the header and rows directly from the Parquet files, as an external tool would."""
    return to_header_and_rows(pq.read_table(store.path_of(name)))


def test_colliding_column_names_are_escaped_independently_of_order():
    names = ["mth", "", "Result", "MTH", "mth~2", "EL.1"]
    expected = {
        "": "~2",
        "EL.1": "EL.1",
        "MTH": "MTH",
        "Result": "Result~2",
        "mth": "mth~2",
        "mth~2": "mth~2~2",
    }
    assert (
        headers.escape_column_names(names, ["result"])
        == headers.escape_column_names(names[::-1], ["result"])
        == expected
    )


def test_sanitized_column_names_are_unique_and_need_no_quoting(spark):
    wide_df = (
        spark.range(1)
        .select(*["id"] * 5)
        .toDF("student.name", "EL.1", "EL-1", "924", "~2")
    )
    assert headers.sanitize_column_names(wide_df).columns == [
        "student_name",
        "EL_1_2",
        "EL_1",
        "_924",
        "_2",
    ]


@pytest.fixture(scope="module")
def very_wide(tmp_path_factory):
    codes = [
        f"LAB{number}" if number % 7 == 0 else f"C{number}" for number in range(6_000)
    ]
    records = [
        make_record(
            seq, str(seq % 5), *(mark(code, "AB"[seq % 2]) for code in codes[seq::9])
        )
        for seq in range(12)
    ]
    bodies = [
        make_record_line("1", **dict.fromkeys(codes, "x")),
        make_record_line("2", mark("MTH", "A")),
    ]
    files = [{"file_id": file_id, "body": body} for file_id, body in enumerate(bodies)]
    return write_tables(
        tmp_path_factory.mktemp("wide"), exam_records=records, result_files=files
    )


def test_report_leaves_session_conf_unchanged(spark, awkward):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")
    original_conf = session.conf.getAll
    queries.results_compact(session, awkward.path)
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("name", ["results_detailed", "grades_table", "write_report"])
def test_column_groups_are_read_back_as_one_table(
    spark, awkward, monkeypatch, tmp_path, name
):
    monkeypatch.setattr(single, "COLUMNS_PER_GROUP", 7)
    expected = awkward.sql(getattr(expected_sql, name.upper()))
    assert_same_rows(getattr(queries, name)(spark, awkward.path, tmp_path), expected)
    assert list(tmp_path.rglob("*_2"))


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_report_with_400_codes_round_trips_all_columns(spark, tmp_path, file_format):
    codes = ["row_key", "a.`b", *(f"C{number}" for number in range(398))]
    rows = [
        make_record(
            seq, str(seq % 5), *(mark(code, "AB"[seq % 2]) for code in codes[seq::9])
        )
        for seq in range(12)
    ]
    report = Report(make_df(spark, "exam_records", rows), ["seq"], headers.DETAILED)
    store = report.publish(
        StoredReport(spark, tmp_path), file_format, tables=["results"]
    )
    expected_table = report.results().toArrow()
    assert len(store.read("results").columns) == 1_208
    assert to_header_and_rows(
        store.in_order("results").toArrow()
    ) == to_header_and_rows(expected_table)

    for columns, expected_groups in [
        (["student.hallticket", "hallticket"], {"results_2"}),
        (["hallticket"], {"results"}),
        (["student.hallticket", "grade_a.`b", "result"], {"results", "results_2"}),
    ]:
        projected_df = store.in_order("results", columns)
        assert {
            path.split("/")[-2] for path in projected_df.inputFiles()
        } == expected_groups
        assert to_header_and_rows(projected_df.toArrow()) == to_header_and_rows(
            expected_table.select(columns)
        )


def test_diff_versions_compares_stored_reports_by_ticket_and_field(spark, tmp_path):
    def publish_version(name, *rows):
        report = Report(make_df(spark, "exam_records", rows), ["seq"])
        return changes.read_report_version(
            report.publish(StoredReport(spark, tmp_path / name), tables=["results"])
        )

    unchanged_record = make_record(1, "5", mark("ART", "C"))
    old_version = publish_version(
        "old", unchanged_record, make_record(2, "12000001", mark("MTH", "F"))
    )
    new_version = publish_version(
        "new",
        unchanged_record,
        make_record(2, "12000001", mark("MTH", "B"), mark("AAA", "")),
    )
    expected_changes = [{"field": "grade_MTH", "old_value": "F", "new_value": "B"}]
    assert to_header_and_rows(
        changes.diff_versions(old_version, new_version).toArrow()
    )[1:] == [["12000001", 1, "12", "CHANGED", expected_changes]]
