"""Command-line interface for running jobs from a shell or a scheduler."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from resultframe import catalog
from resultframe.plans import convert
from resultframe.reports import changes
from resultframe.reports.grouped import ReportShelf
from resultframe.reports.headers import COMPACT, FIXED_COLUMNS
from resultframe.reports.sheets import SheetFolder
from resultframe.reports.stored import StoredReport
from resultframe.session import build_session
from resultframe.sources.files import import_folder
from resultframe.sources.saved_pages import import_saved_pages
from resultframe.sources.sheets import import_sheets
from resultframe.sources.tables import read_table
from resultframe.storage.folder import Folder, require_folder
from resultframe.storage.table_set import WRITE_OPTIONS, TableSet
from resultframe.streaming import ingest, log_reports, monitoring, reporting
from resultframe.streaming.inputs import read_parquet_stream
from resultframe.streaming.job import DEFAULT_INTERVAL_SECONDS

# Maps each streaming job name to its job class and source table.
_STREAM_JOBS = {
    "ingest": (ingest.PageIngest, "responses"),
    "newest-results": (ingest.LatestResults, "responses"),
    "log-import": (ingest.LogImport, "log_lines"),
    "first-marks": (ingest.FirstMarks, "exam_records"),
    "report": (reporting.LiveReport, "exam_records"),
    "log-report": (log_reports.LiveLogReport, "log_lines"),
    "scrape": (reporting.LiveScrape, "responses"),
    "progress": (monitoring.RunProgress, "responses"),
    "health": (monitoring.FetchHealth, "responses"),
    "outages": (monitoring.OutageDetector, "responses"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.action(options)
    except FileNotFoundError as error:
        parser.exit(1, f"{error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="resultframe", description="Run exam-result jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, *folder_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option_name in folder_options:
            subparser.add_argument(f"--{option_name}", required=True, metavar="FOLDER")
        return subparser

    add_command("list", _list)
    add_command("run", _run, "data", "out").add_argument(
        "query", choices=catalog.get_named_queries(), metavar="QUERY"
    )
    convert_logs = add_command("convert-logs", _convert_logs, "logs", "out")
    convert_logs.add_argument("--format", choices=WRITE_OPTIONS, default="parquet")
    convert_logs.add_argument("--layout", choices=FIXED_COLUMNS, default=COMPACT)
    convert_files = add_command("convert-files", _convert_files, "files", "out")
    convert_files.add_argument(
        "--sheets",
        metavar="FOLDER",
        help="also write each report there as four CSV sheets",
    )
    add_command("compare-reports", _compare_reports, "old", "new", "out")
    follow_logs = add_command("follow-logs", _follow_logs, "logs", "out")
    follow_logs.add_argument(
        "--interval", type=float, default=DEFAULT_INTERVAL_SECONDS, metavar="SECONDS"
    )
    follow_logs.add_argument(
        "--finish", action="store_true", help="stop when the lines so far are taken in"
    )
    add_command("import-pages", _import_pages, "pages", "out")
    add_command("import-files", _import_files, "files", "out")
    add_command("import-sheets", _import_sheets, "sheets", "out")
    export = add_command("export-report", _export_report, "reports", "out")
    export.add_argument("report", help="the report's exam id, file id or file path")
    follow = add_command("follow", _follow, "inbox", "out")
    follow.add_argument("job", choices=_STREAM_JOBS)
    follow.add_argument(
        "--data",
        metavar="FOLDER",
        help="where scrape_runs is, for the jobs scrape and progress",
    )
    follow.add_argument(
        "--interval", type=float, default=DEFAULT_INTERVAL_SECONDS, metavar="SECONDS"
    )
    follow.add_argument(
        "--finish", action="store_true", help="stop when the inbox is worked through"
    )
    follow.add_argument(
        "--fresh", action="store_true", help="for scrape: empty the log and start again"
    )
    follow.add_argument(
        "--no-refresh",
        action="store_true",
        help="for scrape: write no reports before the final one",
    )
    return parser


def _list(options: argparse.Namespace) -> None:
    """List the named queries."""
    for area in catalog.AREAS:
        print(area)
        for name, query in catalog.get_area_queries(area).items():
            print(f"  {name:28}{inspect.getdoc(query).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a named query on a folder of tables. Write the result to OUT/result and any other job output to OUT/job."""
    spark = build_session()
    query = catalog.get_named_queries()[options.query]
    output_kwargs = (
        {"out": f"{options.out}/job"}
        if "out" in inspect.signature(query).parameters
        else {}
    )
    result_df = query(spark, require_folder(spark, options.data), **output_kwargs)
    _print_publish_summary(
        TableSet(spark, f"{options.out}/result").publish({options.query: result_df})
    )


def _convert_logs(options: argparse.Namespace) -> None:
    """Convert a folder of JSON Lines logs into a single report."""
    _print_publish_summary(
        convert.convert_log_folder(
            build_session(), options.logs, options.out, options.format, options.layout
        )
    )


def _convert_files(options: argparse.Namespace) -> None:
    """Convert each JSON or JSON Lines file in a folder into a separate compact report."""
    report_store = convert.convert_file_folder(
        build_session(), options.files, options.out
    )
    _print_publish_summary(report_store)
    if options.sheets:
        sheets = SheetFolder(report_store.spark, options.sheets).publish(
            file=report_store
        )
        print("sheets", *sheets.paths(sheets.current()["parts"]), sep="\t")


def _compare_reports(options: argparse.Namespace) -> None:
    """Write the row-level and cell-level differences between two stored compact reports."""
    old, new = (
        changes.read_report_version(StoredReport(build_session(), path))
        for path in (options.old, options.new)
    )
    _print_publish_summary(
        changes.write_changes_by_college(changes.diff_versions(old, new), options.out)
    )


def _follow_logs(options: argparse.Namespace) -> None:
    """Watch a folder of JSON Lines logs and update its compact report as files are appended to or rewritten."""
    job = log_reports.LogFolderReport(build_session(), options.logs, options.out)
    if options.finish:
        job.poll()
        _warn_unloaded_files(job.unusable_files())
    else:
        job.start(options.interval).awaitTermination()


def _import_pages(options: argparse.Namespace) -> None:
    """Import a folder of saved result pages into a single table."""
    _print_publish_summary(
        import_saved_pages(build_session(), options.pages, options.out)
    )


def _import_files(options: argparse.Namespace) -> None:
    """Import a folder of plain or compressed JSON files into a single table, and record each file's load status."""
    _print_publish_summary(import_folder(build_session(), options.files, options.out))


def _import_sheets(options: argparse.Namespace) -> None:
    """Import a folder of result sheets, each with its own subject columns, into a single table of records."""
    _print_publish_summary(import_sheets(build_session(), options.sheets, options.out))


def _export_report(options: argparse.Namespace) -> None:
    """Export the report for one exam or file as four CSV tables with report-specific columns."""
    spark = build_session()
    key_column, key_type = TableSet(spark, options.reports).read("headers").dtypes[0]
    report_key = (
        Folder(spark, options.report).full_path()
        if key_type == "string"
        else int(options.report)
    )
    _print_publish_summary(
        ReportShelf(spark, options.reports, key_column).export(report_key, options.out)
    )


def _follow(options: argparse.Namespace) -> None:
    """Run a streaming job on Parquet files as they arrive in a folder, resuming from the last checkpoint."""
    spark, (job_class, source_table) = build_session(), _STREAM_JOBS[options.job]
    stream = read_parquet_stream(
        spark, require_folder(spark, options.inbox), source_table
    )
    if job_class is reporting.LiveScrape:
        job = job_class(
            _read_scrape_runs(spark, options),
            options.out,
            fresh=options.fresh,
            refresh=not options.no_refresh,
        )
    elif job_class is monitoring.RunProgress:
        job = job_class(_read_scrape_runs(spark, options), options.out)
    else:
        job = job_class(spark, options.out)

    if not options.finish:
        job.start(stream, options.interval).awaitTermination()
        return
    job.drain(stream)
    if job_class is reporting.LiveScrape:
        _print_publish_summary(job.finish())


def _read_scrape_runs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if not options.data:
        raise SystemExit(f"{options.job} needs --data")
    return read_table(spark, require_folder(spark, options.data), "scrape_runs")


def _print_publish_summary(table_set: TableSet) -> None:
    manifest = table_set.published()
    for name in manifest["tables"]:
        print(f"{name}\t{table_set.path_of(name, manifest)}")
    for name in {"files", "unusable_files"}.intersection(manifest["tables"]):
        _warn_unloaded_files(table_set.read(name, manifest))


def _warn_unloaded_files(files: DataFrame) -> None:
    for state, n_files in sorted(
        files.filter("load_state != 'LOADED'").groupBy("load_state").count().collect()
    ):
        print(f"warning: {n_files} file(s) {state}", file=sys.stderr)
