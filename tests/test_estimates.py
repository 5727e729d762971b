"""Test sketches, models and name search against exact counts, holdout rows or brute-force results."""

import numpy as np
import pandas as pd
import pytest
from resultframe.analytics.expected_sql import GRADE_POINT_AVERAGES
from resultframe.models import queries as models
from resultframe.reports.expected_sql import EXPLODE_MARKS, PROMOTE_KEY
from tests.support.made_up import GRADE_SCALE, mark, make_record
from tests.support.tables import assert_same_rows, collect_rows, write_tables

HOLDOUT_CONDITION = "right(hallticket, 1) IN ('0', '5')"
SPLIT_EXPR = f"CASE WHEN label IS NULL THEN 'unlabelled' WHEN {HOLDOUT_CONDITION} THEN 'test' ELSE 'train' END AS split"
MIN_ROWS = 200


def drop_column(rows, column):
    return [
        {name: value for name, value in row.items() if name != column} for row in rows
    ]


def split_train_test(rows):
    return (
        pd.DataFrame([row for row in rows if row["split"] == split])
        for split in ("train", "test")
    )


def make_exam_attempt(seq, ticket, exam_id, grade, result="PASSED"):
    return make_record(
        seq,
        ticket,
        mark("MTH", grade),
        mark("CSLAB", grade),
        exam_id=exam_id,
        result=result,
    )


@pytest.mark.parametrize(
    "records",
    [
        pytest.param([make_exam_attempt(1, "10", 1, "A")], id="nothing to train on"),
        pytest.param(
            [make_exam_attempt(1, "11", 1, "A"), make_exam_attempt(2, "11", 3, "A")],
            id="one label",
        ),
        pytest.param(
            [
                make_exam_attempt(1, "11", 1, "A"),
                make_exam_attempt(2, "11", 3, "A"),
                make_exam_attempt(3, "12", 1, "A"),
                make_exam_attempt(4, "12", 3, "F"),
            ],
            id="equal features",
        ),
        pytest.param(
            [
                make_exam_attempt(1, "11", 1, "O"),
                make_exam_attempt(2, "11", 3, "A"),
                make_exam_attempt(3, "12", 1, "F"),
                make_exam_attempt(4, "12", 3, "F"),
            ],
            id="separable",
        ),
    ],
)
def test_models_handle_degenerate_training_data(spark, awkward, tmp_path, records):
    path = write_tables(
        tmp_path,
        exam_records=records,
        exams=awkward.rows("exams"),
        grade_scale=GRADE_SCALE,
    ).path
    can_train = records[0]["student"]["hallticket"] != "10"
    assert {
        row.predicted for row in models.predict_missing_result(spark, path).collect()
    } == {"PASSED" if can_train else None}
    assert all(
        0 <= row.risk <= 1
        for row in models.predict_next_term_failure(spark, path).collect()
    )
    assert all(
        0 <= row.estimate <= 10
        for row in models.estimate_missing_grades(spark, path).collect()
    )
    assert all(
        0 <= row.cluster_no < 5
        for row in models.cluster_students(spark, path).collect()
    )


def test_holdout_grades_and_future_terms_do_not_leak_into_predictions(
    spark, awkward, tmp_path
):
    def collect_predictions(holdout_grade):
        holdout_records = [
            make_exam_attempt(9001, "770", 1, "B"),
            make_record(9002, "770", mark("ART", holdout_grade), exam_id=3),
        ]
        tables = {
            "exams": awkward.rows("exams"),
            "exam_records": awkward.rows("exam_records") + holdout_records,
        }
        path = write_tables(
            tmp_path / holdout_grade, grade_scale=GRADE_SCALE, **tables
        ).path
        risk_df = (
            models.predict_next_term_failure(spark, path)
            .where("term_no = 1")
            .select("hallticket", "risk")
        )
        return collect_rows(
            models.estimate_missing_grades(spark, path).drop("points")
        ) + collect_rows(risk_df)

    assert_same_rows(collect_predictions("F"), collect_predictions("O"))
