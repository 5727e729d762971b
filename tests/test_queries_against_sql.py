"""Tests that each query returns the same rows as its reference DuckDB SQL, where one is defined."""

import importlib
import importlib.util

import pytest

from resultframe import catalog
from resultframe.analytics import grading
from tests.support.tables import assert_same_rows


def _generate_cases():
    for area in catalog.AREAS:
        module_name = f"resultframe.{area}.expected_sql"
        sql_by_name = (
            vars(importlib.import_module(module_name))
            if importlib.util.find_spec(module_name)
            else {}
        )
        for name, query in catalog.get_area_queries(area).items():
            if name.upper() in sql_by_name:
                yield pytest.param(query, sql_by_name[name.upper()], id=name)


@pytest.mark.parametrize(
    "name", ["grade_point_averages", "validate_records", "grade_changes"]
)
def test_grade_scale_too_large_to_inline_falls_back_to_join(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr(grading, "INLINE_GRADES", 2)
    query, reference_sql = next(
        case.values for case in _generate_cases() if case.id == name
    )
    assert_same_rows(query(spark, awkward.path), awkward.sql(reference_sql))
