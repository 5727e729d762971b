"""Helpers for writing, reading and comparing small test tables."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from resultframe.schemas import MARK_FIELDS, STUDENT_FIELDS

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
ARROW_SCHEMAS = {
    name: pa.schema(columns)
    for name, columns in {
        "exams": dict(
            exam_id=_LONG,
            url=_TEXT,
            title=_TEXT,
            term_no=pa.int32(),
            kind=_TEXT,
            published_at=_TIME,
        ),
        "grade_scale": dict(grade=_TEXT, points=pa.int32(), is_pass=pa.bool_()),
        "scrape_runs": dict(
            run_id=_LONG,
            exam_id=_LONG,
            start_ticket=_LONG,
            end_ticket=_LONG,
            started_at=_TIME,
        ),
        "responses": dict(
            response_id=_LONG,
            run_id=_LONG,
            exam_id=_LONG,
            hallticket=_TEXT,
            fetched_at=_TIME,
            http_status=pa.int32(),
            html=_TEXT,
            error=_TEXT,
        ),
        "log_lines": dict(log_id=_LONG, line_no=_LONG, line=_TEXT),
        "result_files": dict(file_id=_LONG, file_name=_TEXT, body=_TEXT),
        "exam_records": dict(
            seq=_LONG,
            exam_id=_LONG,
            fetched_at=_TIME,
            student=pa.struct(dict.fromkeys(STUDENT_FIELDS, _TEXT)),
            marks=pa.list_(pa.struct(dict.fromkeys(MARK_FIELDS, _TEXT))),
            result=_TEXT,
            status=_TEXT,
        ),
    }.items()
}


class DataFolder:
    def __init__(self, path: Path):
        self.path = str(path)

    @cache
    def rows(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{table}.parquet").to_pylist()

    def sql(self, query: str) -> list[dict]:
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for table in ARROW_SCHEMAS:
                connection.read_parquet(f"{self.path}/{table}.parquet").create_view(
                    table
                )
            return pa.table(connection.sql(query).arrow()).to_pylist()


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, ARROW_SCHEMAS[table]), path)


def write_tables(folder: Path, **tables: list[dict]) -> DataFolder:
    """Write all input tables as Parquet and return the data folder. Omitted tables are written empty."""
    for table in ARROW_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return DataFolder(folder)


def write_files(folder: Path, contents: dict[str, bytes]) -> None:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def make_df(spark, table: str, rows: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(rows, ARROW_SCHEMAS[table]))


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected: list[dict], tolerance: float = 1e-9) -> None:
    """Assert that rows match, ignoring row order. Column order must match, and floats are compared with a tolerance."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)

    def sort_key(row: dict) -> str:
        return repr(
            [str(value) for value in row.values() if not isinstance(value, float)]
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        within_tolerance = {
            name: value
            for name, value in expected_row.items()
            if isinstance(value, float)
            and isinstance(actual_row[name], float)
            and math.isclose(
                actual_row[name], value, rel_tol=tolerance, abs_tol=tolerance
            )
        }
        assert {
            **actual_row,
            **within_tolerance,
        } == expected_row, f"\n got {actual_row}\nwant {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
