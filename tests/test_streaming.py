"""Tests for streaming restart recovery and incremental micro-batch processing."""

import re
from itertools import count

import pytest

from resultframe import catalog
from resultframe.reports.marks import ticket_marks
from resultframe.streaming import ingest, log_reports, monitoring, reporting
from resultframe.streaming.inputs import read_parquet_stream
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


@pytest.mark.parametrize("name", catalog.get_area_queries("streaming"))
def test_mid_batch_restart_processes_growing_input_exactly_once(
    spark, awkward, tmp_path, name
):
    query = catalog.get_named_queries()[name]
    full_input = {
        table: awkward.rows(table)
        for table in ("scrape_runs", "responses", "log_lines", "exam_records")
    }
    partial_input = {
        table: rows if table == "scrape_runs" else rows[: len(rows) * 3 // 4]
        for table, rows in full_input.items()
    }

    def count_committed_batches():
        return len(list(tmp_path.glob("**/checkpoint/commits/[0-9]")))

    with stopped_at_commit(1, after_it=True, once=count_committed_batches):
        query(spark, write_tables(tmp_path / "in", **partial_input).path, tmp_path)
    assert count_committed_batches() == 1
    restarted_df = query(
        spark, write_tables(tmp_path / "in", **full_input).path, tmp_path
    )
    assert_same_rows(restarted_df, collect_rows(query(spark, awkward.path)))
    assert count_committed_batches() >= 3 and not list(
        tmp_path.glob("**/checkpoint/state")
    )


class FileStreamFeeder:
    def __init__(self, spark, folder, table):
        folder.mkdir()
        self.stream = read_parquet_stream(spark, folder, table)
        self._folder = folder
        self._table = table
        self._numbers = count()

    def deliver(self, *rows):
        staging_path = self._folder / "_arriving"
        write_table(staging_path, self._table, list(rows))
        staging_path.rename(self._folder / f"{next(self._numbers)}.parquet")
        return self.stream


def test_live_report_adds_columns_and_handles_late_arriving_marks(
    spark, tmp_path, monkeypatch
):
    feeder = FileStreamFeeder(spark, tmp_path / "in", "exam_records")
    job = reporting.LiveReport(spark, tmp_path / "out")
    assert not job.drain(feeder.deliver()).report.exists()
    job.drain(feeder.deliver(make_record(5, "1", mark("MTH", "A"))))
    assert collect_rows(job.report.read("grades")) == [{"hallticket": "1", "MTH": "A"}]
    job.drain(feeder.deliver(make_record(2, "1", mark("MTH", "F"), mark("ENG", "B"))))
    assert collect_rows(job.report.read("grades")) == [
        {"hallticket": "1", "ENG": "B", "MTH": "F"}
    ]
    assert [job.report.read(name).count() for name in ("results", "marks", "raw")] == [
        2,
        3,
        2,
    ]

    existing_files = job.report.read("marks").inputFiles()
    input_counts = []

    def spy_ticket_marks(records_df, *args, **kwargs):
        input_counts.append(records_df.count())
        return ticket_marks(records_df, *args, **kwargs)

    monkeypatch.setattr(reporting, "ticket_marks", spy_ticket_marks)
    job.drain(
        feeder.deliver(
            make_record(9, "1", mark("MTH", "C")), make_record(1, "2", mark("MTH", "D"))
        )
    )
    assert input_counts == [2] and set(existing_files) < set(
        job.report.read("marks").inputFiles()
    )
    assert [row.grade for row in job.report.in_order("marks").collect()] == [
        "D",
        "F",
        "B",
        "A",
        "C",
    ]


def test_live_scrape_retracts_marks_from_superseded_page(spark, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path / "in", "responses")
    runs_df = make_df(spark, "scrape_runs", [run(1, 1, 3)])

    def ingest_and_get_report(*responses, refresh=True):
        job = reporting.LiveScrape(runs_df, tmp_path / "out", refresh=refresh)
        return job.drain(feeder.deliver(*responses)).scrape.report

    ingest_and_get_report(
        make_response(1, "2", page("1", mark("MTH", "B"))), refresh=False
    )
    report = ingest_and_get_report(
        make_response(2, "1", page("1", mark("MTH", "A"))),
        make_response(3, "3", page("3", mark("ART", "C"))),
    )
    assert report.in_order("grades").collect() == [("1", None, "A"), ("3", "C", None)]
    assert [row.grade for row in report.in_order("marks").collect()] == ["A", "B", "C"]
    report = ingest_and_get_report(
        make_response(4, "1", None), make_response(5, "3", "")
    )
    assert report.read("grades").collect() == [("1", "B")]
    assert [report.read(name).count() for name in ("results", "marks", "raw")] == [
        2,
        1,
        2,
    ]


def test_live_scrape_prunes_mark_reads_to_buckets_of_affected_tickets(
    spark, tmp_path, monkeypatch, capsys
):
    tickets = [str(1_000_001 + 1_000 * run_id) for run_id in range(12)]
    runs_df = make_df(
        spark,
        "scrape_runs",
        [run(n, int(first), int(first) + 1) for n, first in enumerate(tickets)],
    )
    feeder = FileStreamFeeder(spark, tmp_path / "in", "responses")
    job = reporting.LiveScrape(runs_df, tmp_path / "out", n_buckets=8)
    job.drain(
        feeder.deliver(
            *(
                make_response(n, t, page(t, mark("MTH", "A")), run_id=n)
                for n, t in enumerate(tickets)
            )
        )
    )
    assert len({path.name for path in tmp_path.rglob("bucket=*")}) > 3

    job = reporting.LiveScrape(runs_df, tmp_path / "out", n_buckets=5)
    scanned_dfs = []
    original_records_of = job._records_of
    original_checkpointed = reporting.checkpointed
    checkpointed_dfs = []
    monkeypatch.setattr(
        reporting,
        "checkpointed",
        lambda df: checkpointed_dfs.append(result_df := original_checkpointed(df))
        or result_df,
    )
    monkeypatch.setattr(
        job,
        "_records_of",
        lambda *args: scanned_dfs.append(original_records_of(*args)) or scanned_dfs[-1],
    )
    job.drain(
        feeder.deliver(
            make_response(
                20,
                "1000002",
                page(tickets[0], mark("MTH", "F"), mark("ENG", "B")),
                run_id=0,
            )
        )
    )
    scanned_dfs[0].explain("formatted")
    assert re.search(r"PartitionFilters: .*bucket#\d+ = \d", capsys.readouterr().out)
    assert sorted(row.response_id for row in scanned_dfs[0].collect()) == [0, 20]
    assert max(df.count() for df in checkpointed_dfs) == 2
    assert job.scrape.report.in_order("grades").collect()[:2] == [
        (tickets[0], "B", "A"),
        (tickets[1], None, "A"),
    ]


def test_live_scrape_publishes_compact_layout_while_running_and_detailed_on_finish(
    spark, tmp_path
):
    feeder = FileStreamFeeder(spark, tmp_path / "in", "responses")
    job = reporting.LiveScrape(
        make_df(spark, "scrape_runs", [run(1, 1, 3)]), tmp_path / "out"
    )
    streaming_query = job.start(
        feeder.deliver(
            make_response(1, "1", page("1", mark("MTH", "A"))),
            make_response(2, "2", ""),
        ),
        0.2,
    )
    streaming_query.processAllAvailable()
    assert job.scrape.report.published()["layout"] == "compact"
    assert job.scrape.log.records().count() == 2

    feeder.deliver(
        make_response(3, "2", None, error="timed out"), make_response(4, "4", page("4"))
    )
    report = job.finish(streaming_query)
    assert not streaming_query.isActive
    assert report.published()["layout"] == "detailed"
    assert [row.requested for row in report.packed_results().collect()] == ["1"]
    assert [row.requested for row in job.scrape.log.records().collect()] == ["1"]


def test_fresh_start_clears_previous_scrape_and_refresh_can_be_disabled(
    spark, tmp_path
):
    runs_df = make_df(spark, "scrape_runs", [run(1, 1, 3)])
    output_dir = tmp_path / "out"
    old_feeder, new_feeder = (
        FileStreamFeeder(spark, tmp_path / name, "responses") for name in ("old", "new")
    )
    job = reporting.LiveScrape(runs_df, output_dir, refresh=False).drain(
        old_feeder.deliver(make_response(1, "1", page("1")))
    )
    assert job.scrape.log.records().count() == 1 and not job.scrape.report.exists()
    job = reporting.LiveScrape(runs_df, output_dir, fresh=True, refresh=False)
    assert job.scrape.log.records().isEmpty()
    report = job.drain(new_feeder.deliver(make_response(1, "2", page("2")))).finish()
    assert [row.requested for row in report.packed_results().collect()] == ["2"]


def test_late_arriving_failure_merges_two_outage_windows(spark, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path / "in", "responses")
    job = monitoring.OutageDetector(spark, tmp_path / "out")

    def ingest_and_get_outages(*failure_times, exam_id=1):
        job.drain(
            feeder.deliver(
                *(
                    make_response(failure_time, "1", None, exam_id=exam_id)
                    for failure_time in failure_times
                )
            )
        )
        return sorted(
            (row["first_at"], row["last_at"], row["n_failures"])
            for row in collect_rows(job.read())
        )

    first_outage = (at(1), at(3), 3)
    assert ingest_and_get_outages(1, 2, 3, 1000, 1060, 1180, 1190) == [first_outage]
    assert ingest_and_get_outages(1100, exam_id=2) == [first_outage]
    assert ingest_and_get_outages(1120, 1190) == [first_outage, (at(1000), at(1190), 5)]
    assert ingest_and_get_outages(1250, 1311) == [first_outage, (at(1000), at(1250), 6)]


def test_ingest_separates_failures_accepts_late_responses_and_deduplicates(
    spark, tmp_path
):
    feeder = FileStreamFeeder(spark, tmp_path / "in", "responses")
    job = ingest.PageIngest(spark, tmp_path / "out")
    ok_response = make_response(9_000_000, "1", page("1", mark("MTH", "A")))
    failed_response = make_response(9_000_001, "2", "", error="")
    job.drain(feeder.deliver(ok_response, failed_response))
    job.drain(
        feeder.deliver(
            ok_response,
            failed_response,
            make_response(8_000, "3", ""),
            make_response(1, "very late", ""),
        )
    )
    job.drain(feeder.deliver(make_response(1, "very late", "")))
    assert sorted(row.requested for row in job.log.records().collect()) == [
        "1",
        "3",
        "very late",
    ]
    assert [row.requested for row in job.failures.read().collect()] == ["2"]

    with stopped_at_commit(1):
        job.log.append("never finished", job.log.records())
    report_job = log_reports.LogFolderReport(
        spark, tmp_path / "out/log", tmp_path / "report"
    )
    report_job.poll()
    assert [
        row.MTH for row in report_job.live.report.in_order("results").collect()
    ] == ["A", "", ""]


def test_report_tails_new_and_appended_log_files(spark, tmp_path):
    log_dir = tmp_path / "logs"
    output_dir = tmp_path / "out"
    log_dir.mkdir()
    # The malformed "noise" line is synthetic. The last line is initially truncated to simulate a partial write.
    log_text = "\n".join(
        [
            "noise",
            make_record_line("1", mark("MTH", "A")),
            make_record_line("2", mark("ENG", "B"), SGPA=9),
        ]
    )
    job = log_reports.LogFolderReport(spark, log_dir, output_dir)
    job.poll()
    assert not job.live.report.exists()
    (log_dir / "b.ndjson").write_text(log_text[:-20])
    with stopped_at_commit(3, after_it=True):
        job.poll()

    (log_dir / "b.ndjson").write_text(log_text)
    (log_dir / "a.ndjson").write_text(make_record_line("1", mark("MTH", "F")))
    job = log_reports.LogFolderReport(spark, log_dir, output_dir)
    streaming_query = job.start(interval_seconds=600)
    while not (streaming_query.lastProgress or streaming_query.awaitTermination(1)):
        pass
    streaming_query.stop()
    results_df = job.live.report.in_order("results").select(
        "hallticket", "MTH", "ENG", "SGPA"
    )
    assert results_df.collect() == [
        ("1", "F", "", ""),
        ("1", "F", "", ""),
        ("2", "", "B", "9"),
    ]
    assert [row.grade for row in job.live.report.in_order("marks").collect()] == [
        "F",
        "A",
        "B",
    ]
    assert [row.line for row in job.live.rejects().collect()] == ["noise"]
    published = job.live.report.published()
    job.poll()
    assert job.live.report.published() == published


def test_log_import_loads_valid_records_and_quarantines_malformed_lines(
    spark, tmp_path
):
    feeder = FileStreamFeeder(spark, tmp_path / "in", "log_lines")
    job = ingest.LogImport(spark, tmp_path / "out")
    for line_no, line in [
        (2, make_record_line("7", mark("MTH", "A"))),
        (1, "made-up noise"),
        (3, " "),
    ]:
        job.drain(feeder.deliver({"log_id": 1, "line_no": line_no, "line": line}))
    assert [
        (row.line_no, row.student.hallticket) for row in job.records.read().collect()
    ] == [(2, "7")]
    assert [tuple(row) for row in job.rejects.read().collect()] == [
        (1, 1, "MALFORMED", "made-up noise")
    ]


def test_progress_uses_highest_response_id_regardless_of_arrival_order(spark, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path / "in", "responses")
    job = monitoring.RunProgress(
        make_df(spark, "scrape_runs", [run(1, 1, 3)]), tmp_path / "out"
    )

    def ingest_and_get_progress(*responses):
        return tuple(
            job.drain(feeder.deliver(*responses))
            .read()
            .select("n_answered", "n_failed", "n_open")
            .first()
        )

    assert ingest_and_get_progress(make_response(5, "1", "")) == (1, 0, 2)
    assert ingest_and_get_progress(
        make_response(7, "1", None), make_response(1, "9", "")
    ) == (0, 1, 2)
    assert ingest_and_get_progress(
        make_response(6, "1", ""),
        make_response(7, "1", None),
        make_response(8, "2", ""),
    ) == (1, 1, 1)


def test_directory_source_streams_new_files_without_landing_copy(spark, tmp_path):
    for seqs in ([0, 1], [2]):
        for seq in seqs:
            rows = [make_record(seq, "1", mark("MTH", "A"))]
            write_table(
                tmp_path / f"exam_records.parquet/{seq}.parquet", "exam_records", rows
            )
        (row,) = catalog.get_named_queries()["stream_first_marks"](
            spark, str(tmp_path), tmp_path / "out"
        ).collect()
        assert (row.seq, row.n_marks) == (0, seqs[-1] + 1)
    assert not (tmp_path / "out/landing").exists()
