"""Tests that rows are partitioned into enough tasks for their in-memory size, regardless of compression ratio."""

import re

import pyarrow.parquet as pq
import pytest

from resultframe import catalog
from resultframe.operators import sizing
from resultframe.plans import scrape
from resultframe.session import setting
from tests.support import made_up
from tests.support.tables import write_tables

N_RECORDS, N_CODES = 200, 10


@pytest.fixture
def query(spark, tmp_path, monkeypatch):
    """Return a function that runs a named query on synthetic records and pages sized for about ten tasks."""
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 25_000)
    marks = [made_up.mark(f"C{i}", "A") for i in range(N_CODES)]
    dataset = write_tables(
        tmp_path / "in",
        exam_records=[made_up.make_record(n, str(n), *marks) for n in range(N_RECORDS)],
        responses=[
            made_up.make_response(n, str(n), made_up.page(str(n), *marks))
            for n in range(N_RECORDS)
        ],
        scrape_runs=[made_up.run(1, 0, N_RECORDS - 1)],
        grade_scale=[{"grade": "A", "points": 8, "is_pass": True}],
    )
    return lambda name, **options: catalog.get_named_queries()[name](
        spark, dataset.path, **options
    )


@pytest.fixture
def stored_plans(spark, monkeypatch, capsys):
    """Return a function that reads the captured plans of all checkpointed DataFrames as one string."""
    df_class = type(spark.range(1))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    return lambda: capsys.readouterr().out


@pytest.fixture
def tiny_tasks(spark):
    """Lower AQE's minimum partition size so partitions under 1 MB can stay uncoalesced."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"):
        yield


def max_log_file_fraction(log_dir):
    """Return the largest fraction of a log's lines in any one file (see ``max_file_fraction``)."""
    line_counts = [
        path.read_bytes().count(b"\n") for path in log_dir.glob("data/*/*.txt")
    ]
    return max(line_counts) / sum(line_counts)


def max_file_fraction(report_dir, table):
    """Return the largest fraction of a table's rows stored in one file, and therefore sorted by one task."""
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in report_dir.glob(f"data/*/{table}/**/*.parquet")
    ]
    return max(row_counts) / sum(row_counts)


def test_log_is_sorted_once_for_both_layouts(query, stored_plans, tmp_path):
    rows = query("write_report", out=tmp_path / "out").collect()
    assert (
        sorted(row.n_rows for row in rows)
        == [N_RECORDS] * 6 + [N_RECORDS * N_CODES] * 2
    )
    assert len(re.findall(r"rangepartitioning\(seq", stored_plans())) == 1
    for table in ("results", "grades", "marks", "raw"):
        assert max_file_fraction(tmp_path / "out/detailed", table) <= 0.2


def test_mark_row_numbers_are_assigned_in_small_partitions(query):
    rows = (
        query("marks_table")
        .selectExpr("seq", "mark_pos", "row_pos", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row[:3] for row in rows) == [
        (*divmod(n, N_CODES), n) for n in range(N_RECORDS * N_CODES)
    ]
    partition_ids = [row.task for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) <= len(rows) / 8


def test_change_row_numbers_are_assigned_without_cells_column(query, stored_plans):
    rows = query("report_changes").collect()
    assert [(row.change, len(row.cells)) for row in rows] == [
        ("ADDED", N_CODES + 3)
    ] * N_RECORDS
    plans = stored_plans()
    assert (
        "rangepartitioning" in plans
        and "cells" not in plans
        and "posexplode" not in plans
    )


def test_scrape_results_are_sorted_in_small_partitions(query, tmp_path):
    rows = query("scrape_to_report", out=tmp_path / "out").collect()
    assert sorted((row.row_pos, row.hallticket) for row in rows) == [
        (n, str(n)) for n in range(N_RECORDS)
    ]
    assert max_file_fraction(tmp_path / "out/report", "results") <= 0.2


def test_scrape_log_is_sorted_in_small_partitions(query, tiny_tasks, tmp_path):
    assert query("scrape_to_report", out=tmp_path / "out").count() == N_RECORDS
    assert max_log_file_fraction(tmp_path / "out/log") <= 0.15
    assert max_file_fraction(tmp_path / "out/report", "raw") <= 0.2


@pytest.mark.parametrize("name", ["scrape_to_report", "report_per_run"])
def test_requests_are_joined_to_responses_in_small_partitions(
    query, tiny_tasks, monkeypatch, name
):
    original_staged, staged_dfs = scrape.staged, []
    monkeypatch.setattr(
        scrape,
        "staged",
        lambda df: staged_dfs.append(original_staged(df)) or staged_dfs[-1],
    )
    assert query(name).count() == N_RECORDS
    assert (
        max(
            n_rows
            for _, n_rows in staged_dfs[0]
            .groupBy("_metadata.file_name")
            .count()
            .collect()
        )
        <= N_RECORDS * 0.2
    )


def test_sized_tasks_never_reduces_shuffle_partitions_and_restores_config(spark):
    conf_key = "spark.sql.shuffle.partitions"
    with setting(spark, conf_key, "50"):
        original_conf = spark.conf.getAll
        for n_tasks, expected_partitions in [(1, "50"), (20, "50"), (90, "90")]:
            with sizing.sized_tasks(spark, n_tasks * sizing.BYTES_PER_TASK):
                assert spark.conf.get(conf_key) == expected_partitions
            assert spark.conf.getAll == original_conf


def test_live_scrape_final_results_are_sorted_in_small_partitions(query, tmp_path):
    rows = query("stream_finalize", out=tmp_path / "out", refresh=False).collect()
    assert sorted((row.row_pos, row.hallticket) for row in rows) == [
        (n, str(n)) for n in range(N_RECORDS)
    ]
    assert max_file_fraction(tmp_path / "out/report", "results") <= 0.2


def test_marks_are_repartitioned_before_aggregation(query, stored_plans, monkeypatch):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 50_000)
    rows = query("subject_difficulty").collect()
    assert [(row.n_marks, row.adjusted_points) for row in rows] == [
        (N_RECORDS, pytest.approx(8))
    ] * N_CODES
    assert re.search(
        r"partial_min_by.*\n.*Exchange hashpartitioning\(hallticket.*, 8\)",
        stored_plans(),
    )


def test_live_scrape_sorts_in_small_partitions_and_never_broadcasts_first_marks(
    query, tiny_tasks, tmp_path, monkeypatch, capsys
):
    original_add = scrape.MergeTable.add

    def explain_and_add(table, load, df, *args):
        if "first_marks" in df.columns:
            df.explain()
        original_add(table, load, df, *args)

    monkeypatch.setattr(scrape.MergeTable, "add", explain_and_add)
    rows = query("stream_finalize", out=tmp_path / "out").collect()
    assert sorted((row.row_pos, row.hallticket) for row in rows) == [
        (n, str(n)) for n in range(N_RECORDS)
    ]
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
    marks_per_file = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("out/attempts/**/marks/**/*.parquet")
    ]
    assert max(marks_per_file) <= N_RECORDS * N_CODES * 0.15
    assert max_log_file_fraction(tmp_path / "out/log") <= 0.15
