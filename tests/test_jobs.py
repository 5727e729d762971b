"""Tests for batch job outputs, idempotency, out-of-order loads and recovery from interrupted commits."""

import random

import pytest

from resultframe import cli
from resultframe.plans import archive, scrape
from resultframe.plans import queries as plans
from resultframe.plans.expected_sql import UPSERT_LATEST_RECORDS
from resultframe.quality import queries as quality
from resultframe.quality.expected_sql import RECORD_HISTORY, UNFETCHED_RESULTS
from resultframe.quality.versions import ResultHistory
from resultframe.scraping import queries as scraping
from resultframe.scraping.runs import expand_requested_tickets
from resultframe.sources.saved_pages import import_saved_pages
from resultframe.storage.table_set import TableSet
from resultframe.streaming.ingest import PageIngest
from tests.support.made_up import (
    at,
    mark,
    page,
    make_record,
    make_record_line,
    make_response,
    run,
)
from tests.support.stops import stopped_at_commit
from tests.support.tables import (
    assert_same_rows,
    make_df,
    collect_rows,
    write_table,
    write_tables,
)

RUNS = [run(1, 9, 12), run(2, 5, 3), run(3, None, 3)]
RESPONSES = [
    make_response(1, "10", page("10", mark("MTH", "A"))),
    make_response(2, "9", "<p>Too busy", status=503),
    make_response(3, "11", None, error="timed out"),
]


def collect_sorted_tuples(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def make_overlapping_batches(spark, dataset, table_name):
    rows = random.Random(4).sample(
        dataset.rows(table_name), len(dataset.rows(table_name))
    )
    third = len(rows) // 3
    return [
        make_df(spark, table_name, batch)
        for batch in (rows[:third], rows[third - 2 : 2 * third], rows[2 * third - 2 :])
    ]


def test_scrape_reports_errors_and_overwrites_previous_output(spark, tmp_path):
    runs_df = make_df(spark, "scrape_runs", RUNS)
    previous_responses = [make_response(1, "12", page("12", mark("OLD", "F")))]
    scrape.ScrapeOutput(spark, tmp_path).run(
        runs_df, make_df(spark, "responses", previous_responses)
    )
    job = scrape.ScrapeOutput(spark, tmp_path)
    report = job.run(runs_df, make_df(spark, "responses", RESPONSES))
    assert collect_sorted_tuples(
        job.log.records("line"), "line", "requested", "status"
    ) == [(0, "9", "NO_RESULT"), (1, "10", None)]
    assert collect_sorted_tuples(report.read("errors"), "requested", "error") == [
        ("11", "timed out"),
        ("12", None),
    ]
    assert collect_sorted_tuples(report.read("refused_runs"), "run_id", "reason") == [
        (2, "REVERSED"),
        (3, "NO_BOUND"),
    ]
    assert collect_rows(report.read("grades")) == [
        {"hallticket": "10", "grade_MTH": "A"}
    ]
    assert [report.read(name).count() for name in ("results", "marks", "raw")] == [
        2,
        1,
        2,
    ]


def test_retry_ranges_are_stored_as_new_scrape_runs(spark, tmp_path):
    dataset = write_tables(tmp_path / "in", scrape_runs=RUNS, responses=RESPONSES)
    scraping.retry_ranges(spark, dataset.path, tmp_path / "out")
    planned_runs_df = TableSet(spark, tmp_path / "out").read("scrape_runs")
    assert collect_sorted_tuples(
        expand_requested_tickets(planned_runs_df, "exam_id", "started_at"),
        "run_id",
        "requested",
    ) == [(4, "11"), (4, "12")]


def test_resumable_scrape_is_idempotent_and_order_independent(spark, awkward, tmp_path):
    responses_df = make_df(spark, "responses", awkward.rows("responses"))
    first_batch, second_batch, third_batch = make_overlapping_batches(
        spark, awkward, "scrape_runs"
    )
    scrape.ResumableScrape(spark, tmp_path).load(first_batch, responses_df)
    with stopped_at_commit(2):
        scrape.ResumableScrape(spark, tmp_path).load(second_batch, responses_df)
    job = scrape.ResumableScrape(spark, tmp_path)
    job.load(third_batch, responses_df)
    state_before_replay = job.tickets.current()
    job.load(first_batch, responses_df)
    assert job.tickets.current() == state_before_replay
    assert_same_rows(job.read(), collect_rows(plans.resume_scrape(spark, awkward.path)))


def test_latest_records_upsert_is_idempotent_and_order_independent(
    spark, awkward, tmp_path
):
    batches = make_overlapping_batches(spark, awkward, "exam_records")
    with stopped_at_commit(2):
        archive.LatestRecords(spark, tmp_path).load("0", batches[0])
    table = archive.LatestRecords(spark, tmp_path)
    for load_id, batch_df in enumerate([*batches, batches[0], batches[1]]):
        table.load(str(load_id), batch_df)
    assert_same_rows(table.current.read(), awkward.sql(UPSERT_LATEST_RECORDS))
    expected_without_ticket = awkward.sql(
        "FROM exam_records WHERE coalesce(student.hallticket, '') = ''"
    )
    assert_same_rows(table.without_ticket.read(), expected_without_ticket)


def test_late_arriving_records_correct_stored_history(spark, awkward, tmp_path):
    first_batch, second_batch, third_batch = make_overlapping_batches(
        spark, awkward, "exam_records"
    )
    with stopped_at_commit(2):
        ResultHistory(spark, tmp_path).load(first_batch)
    history = ResultHistory(spark, tmp_path)
    for batch_df in (second_batch, third_batch, second_batch):
        history.load(batch_df)
    assert_same_rows(history.read(), awkward.sql(RECORD_HISTORY))


def test_snapshot_preserves_records_and_purges_other_lines(spark, tmp_path):
    texts = [
        "made-up console noise",
        make_record_line("2"),
        None,
        make_record_line("1"),
        make_record_line("2"),
    ]
    lines = [
        {"log_id": 1, "line_no": line_no, "line": text}
        for line_no, text in enumerate(texts, 1)
    ]
    store = archive.IndexedLogStore(spark, tmp_path)
    store.store(
        make_df(
            spark,
            "log_lines",
            [*lines, {"log_id": 2, "line_no": 1, "line": "only noise"}],
        )
    )
    with stopped_at_commit(1):
        store.snapshot()
    assert store.lines().count() == 6
    (tmp_path / "notes.txt").write_text("not ours")
    for _ in range(2):
        archive.IndexedLogStore(spark, tmp_path).snapshot()
        assert collect_sorted_tuples(store.lines(), "*") == [
            (1, line_no, make_record_line(ticket))
            for line_no, ticket in enumerate("212", 1)
        ]
    assert not any(b"noise" in path.read_bytes() for path in tmp_path.rglob("part-*"))
    assert (tmp_path / "notes.txt").exists()


def test_log_store_compacts_many_logs_into_few_files(spark, tmp_path):
    lines = [
        {"log_id": n % 900 if n % 3 else -1, "line_no": n, "line": f"\ufeff{n}"}
        for n in range(3_000)
    ]
    store = archive.IndexedLogStore(spark, tmp_path)
    store.store(make_df(spark, "log_lines", lines))
    assert len(list(tmp_path.rglob("*"))) < 40
    expected = [
        (row["log_id"], row["line"])
        for row in sorted(lines, key=lambda row: row["log_id"])
    ]
    assert [
        (log_id, line) for log_id, _, line in collect_sorted_tuples(store.lines(), "*")
    ] == expected


def test_incremental_export_appends_only_new_records_for_existing_exams(
    spark, tmp_path
):
    rows = [
        make_record(seq, str(seq), exam_id=seq % 2)
        for seq in (4, 5, 6, 7, 8, 9, 1, 10, 11)
    ]
    for n_rows in (6, 9, 9):
        log_df = plans.append_ndjson(
            spark,
            write_tables(tmp_path, exam_records=rows[:n_rows]).path,
            tmp_path / "out",
        )
    assert [
        ticket for _, ticket in collect_sorted_tuples(log_df, "line_pos", "hallticket")
    ] == "4 6 8 5 7 9 10 1 11".split()


def test_unfetched_results_traverse_long_exam_chains_and_are_stored_as_runs(
    spark, tmp_path
):
    exams = [
        {"exam_id": n, "term_no": min(n, 6), "kind": "regular", "published_at": at(n)}
        for n in range(1, 8)
    ]
    exams[-1]["kind"] = "supplementary"
    records = [
        make_record(1, "10", exam_id=7),
        make_record(2, "11", exam_id=2),
        make_record(3, "10", exam_id=4, status="NO_RESULT"),
    ]
    dataset = write_tables(tmp_path / "in", exams=exams, exam_records=records)
    assert_same_rows(
        quality.unfetched_results(spark, dataset.path, tmp_path / "out"),
        dataset.sql(UNFETCHED_RESULTS),
    )
    planned_runs = collect_sorted_tuples(
        TableSet(spark, tmp_path / "out").read("scrape_runs"),
        "exam_id",
        "start_ticket",
        "end_ticket",
    )
    assert planned_runs == [
        (1, 10, 11),
        (2, 10, 10),
        (3, 10, 10),
        (5, 10, 10),
        (6, 10, 10),
    ]


def test_every_record_is_either_clean_or_quarantined(spark, awkward, tmp_path):
    quality.validate_records(spark, awkward.path, tmp_path)
    store = TableSet(spark, tmp_path)
    assert_same_rows(
        store.read("clean").union(store.read("quarantine").drop("problems")),
        awkward.rows("exam_records"),
    )


def test_consolidation_quarantines_inputs_that_yield_no_record(spark, tmp_path):
    store = archive.consolidate_sources(
        make_df(spark, "responses", RESPONSES * 2),
        make_df(spark, "log_lines", [{"log_id": 4, "line_no": 1, "line": "[]"}]),
        make_df(
            spark,
            "result_files",
            [{"file_id": 5, "body": "[{}"}, {"file_id": 6, "body": "[{}, 7]"}],
        ),
        tmp_path,
    )
    assert collect_sorted_tuples(
        store.read("rejected_pages"), "response_id", "reason"
    ) == [(2, "NO_MARKER"), (3, "REQUEST_FAILED")]
    assert collect_sorted_tuples(store.read("rejected_lines"), "*") == [
        (4, 1, "NOT_OBJECT", "[]")
    ]
    assert collect_sorted_tuples(
        store.read("rejected_files"), "file_id", "load_state"
    ) == [(5, "BROKEN")]
    assert collect_sorted_tuples(store.read("skipped_file_items"), "*") == [(6, 2, "7")]


def test_import_saved_pages_parses_exam_and_ticket_from_path(spark, tmp_path):
    pages_by_path = {
        "exam-1/ticket-007%20.html": (1, "007 ", "Personal Details\r\né\n", True),
        "2024 batch/exam-20/day 2/ticket-a+b%2F%25.html": (
            20,
            "a+b/%",
            "personal details",
            False,
        ),
    }
    for name, (_, _, html, _) in {
        **pages_by_path,
        "exam-1/readme.txt": (0, "", "no page", False),
    }.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(html.encode())
    store = import_saved_pages(spark, tmp_path / "in", tmp_path / "out")
    assert collect_sorted_tuples(store.read("pages"), "*") == list(
        pages_by_path.values()
    )


def test_cli_runs_query_and_prints_output_path(spark, awkward, tmp_path, capsys):
    cli.main(["run", "ndjson_rejects", "--data", awkward.path, "--out", str(tmp_path)])
    name, path = capsys.readouterr().out.strip().split("\t")
    assert name == "ndjson_rejects"
    assert_same_rows(
        spark.read.parquet(path),
        collect_rows(TableSet(spark, tmp_path / "job").read("quarantine")),
    )
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            [
                "convert-logs",
                "--logs",
                str(tmp_path / "absent"),
                "--out",
                str(tmp_path / "unused"),
            ]
        )
    assert not (tmp_path / "unused").exists()


def test_cli_exports_report_for_single_file(spark, tmp_path):
    (tmp_path / "handed in").mkdir()
    (tmp_path / "handed in/class é.json").write_text(
        make_record_line("1", mark("MTH", "A"))
    )
    cli.main(
        [
            "convert-files",
            "--files",
            f"{tmp_path}/handed in",
            "--out",
            f"{tmp_path}/all",
        ]
    )
    path_args = ["--reports", f"{tmp_path}/all", "--out", f"{tmp_path}/one"]
    cli.main(["export-report", f"{tmp_path}/handed in/class é.json", *path_args])
    assert [path.read_text() for path in tmp_path.glob("one/data/*/grades/*.csv")] == [
        "hallticket,MTH\n1,A\n"
    ]


def test_cli_follow_ingests_from_inbox_directory(spark, tmp_path):
    write_table(tmp_path / "inbox/1.parquet", "responses", RESPONSES)
    cli.main(
        [
            "follow",
            "ingest",
            "--inbox",
            f"{tmp_path}/inbox",
            "--out",
            f"{tmp_path}/out",
            "--finish",
        ]
    )
    assert collect_sorted_tuples(
        PageIngest(spark, tmp_path / "out").log.records(), "requested"
    ) == [("10",), ("9",)]
