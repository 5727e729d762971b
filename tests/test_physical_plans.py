"""Tests for the scans, shuffles and Python UDF calls in physical plans."""

import re

import pytest

from resultframe import catalog
from resultframe.analytics.grading import GradeScale
from resultframe.analytics.students import compute_gpas
from resultframe.reports.headers import build_report_headers
from resultframe.reports.marks import group_marks_by_ticket, first_marks
from resultframe.scraping import outcomes, pages
from resultframe.sources import logs
from resultframe.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def table(spark, awkward):
    return lambda name: read_table(spark, awkward.path, name)


def find_plan_nodes(plan, operator):
    return re.findall(rf"^\(\d+\) {operator}\b.*?\n\n", plan, re.MULTILINE | re.DOTALL)


def test_page_filters_are_pushed_down_and_pages_are_parsed_once(table, plan_of):
    plan = plan_of(pages.get_accepted_pages(table("responses")))
    (scan,) = find_plan_nodes(plan, "Scan parquet")
    assert "StringContains(html,Personal Details)" in scan and "IsNull(error)" in scan
    assert len(find_plan_nodes(plan, "ArrowEvalPython")) == 1


def test_expanded_ranges_are_never_broadcast(table, plan_of):
    logged_df = outcomes.classify_requests(
        table("scrape_runs"), table("responses")
    ).filter(pages.is_logged())
    assert not find_plan_nodes(plan_of(logged_df), "BroadcastExchange")


def test_logs_are_read_without_a_shuffle(table, plan_of):
    plan = plan_of(logs.filter_accepted_lines(logs.parse_lines(table("log_lines"))))
    assert not find_plan_nodes(plan, "Exchange")
    assert len(find_plan_nodes(plan, "ArrowEvalPython")) == plan.count("from_json") == 1


def test_compute_gpas_prunes_nested_fields_and_uses_hash_aggregation(table, plan_of):
    plan = plan_of(
        compute_gpas(table("exam_records"), GradeScale(table("grade_scale")))
    )
    (scan,) = find_plan_nodes(plan, "Scan parquet")
    assert "student:struct<hallticket:string>" in scan and "subject" not in scan
    assert "partial_min_by" in plan and not find_plan_nodes(plan, "Sort")


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("column_name_collisions", "grade"),
        ("result_rollup", "marks"),
        ("identity_conflicts", "marks"),
    ],
)
def test_unused_fields_are_pruned_from_read_schema(
    spark, awkward, plan_of, name, unread
):
    schemas = re.findall(
        "ReadSchema: .*",
        plan_of(catalog.get_named_queries()[name](spark, awkward.path)),
    )
    assert schemas and not any(unread in schema for schema in schemas)


@pytest.fixture
def plans_run_by(spark, awkward, plan_of, monkeypatch):
    """Return a function that runs a query and concatenates the physical plans of its checkpoints and result."""

    def capture_plans(query_name):
        checkpointed_dfs = []
        original_checkpoint = type(spark.range(1)).checkpoint
        monkeypatch.setattr(
            type(spark.range(1)),
            "checkpoint",
            lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
        )
        result_df = catalog.get_named_queries()[query_name](spark, awkward.path)
        return "".join(map(plan_of, [*checkpointed_dfs, result_df]))

    return capture_plans


def test_order_by_band_prunes_grades_and_avoids_collect_list(plans_run_by):
    plans = plans_run_by("order_by_band")
    schemas = re.findall("ReadSchema: .*", plans)
    assert (
        schemas
        and not any("grade" in schema for schema in schemas)
        and "collect_list" not in plans
    )


def test_similar_student_names_uses_no_window_functions(plans_run_by):
    assert not find_plan_nodes(plans_run_by("similar_student_names"), "Window")


def test_report_scans_records_twice_and_joins_once_excluding_ticket_sampling(
    plans_run_by,
):
    plans = plans_run_by("join_pivots")
    assert (
        len(find_plan_nodes(plans, "Scan parquet")) == 2
        and len(find_plan_nodes(plans, r"\w+Join")) == 1
    )
    assert not find_plan_nodes(plans_run_by("results_detailed"), "SortMergeJoin")


@pytest.mark.parametrize("name", ["pivot_grades", "pivot_measures"])
def test_pivot_shuffles_records_once_without_explode_or_sort(plans_run_by, name):
    plans = plans_run_by(name)
    assert (
        len(find_plan_nodes(plans, "Exchange")) <= 2
        and len(find_plan_nodes(plans, "ShuffleQueryStage")) == 1
    )
    assert not find_plan_nodes(plans, "(?:Generate|Sort|SortAggregate)")


def test_small_table_needs_one_shuffle_for_first_marks_and_one_scan_for_headers(
    table, plan_of
):
    records_df = table("exam_records")
    ticket_marks_df = group_marks_by_ticket(
        first_marks(records_df, ["seq"], ["grade"]), ["grade"]
    )
    assert len(find_plan_nodes(plan_of(ticket_marks_df), "Exchange")) == 1
    assert (
        len(
            find_plan_nodes(
                plan_of(build_report_headers(ticket_marks_df, records_df)),
                "Scan parquet",
            )
        )
        == 1
    )


def test_flatten_lines_uses_python_udf_only_for_irregular_lines(table, plan_of):
    (udf_node,) = find_plan_nodes(
        plan_of(logs.flatten_lines(table("log_lines"))), "ArrowEvalPython"
    )
    assert "each_distinct(CASE WHEN" in udf_node
