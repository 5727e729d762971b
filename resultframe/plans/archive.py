"""Record archive maintenance: upserting the latest records, consolidating sources and cleaning logs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, replace

from resultframe.functions.records import (
    latest_record_sort_keys,
    has_ticket,
    ticket_column,
)
from resultframe.functions.text import null_to_empty
from resultframe.operators.intervals import expand_ranges
from resultframe.operators.picking import last_per_key
from resultframe.operators.positions import with_offset
from resultframe.schemas import RECORD, RECORD_FIELDS, TABLE_SCHEMAS
from resultframe.scraping import pages
from resultframe.session import create_local_df, run_concurrently
from resultframe.sources import files, logs
from resultframe.storage.loaded_table import MergeTable
from resultframe.storage.output import CommitLog
from resultframe.storage.scratch import checkpointed, staged
from resultframe.storage.table_set import TableSet

# Bucket size for the equi-join that matches stored lines to their log's line range.
_LINES_PER_BUCKET = 256


class LatestRecords:
    """The latest record for each student and exam. Loads are idempotent and may arrive in any order.

    Real records take precedence over placeholders, then the latest fetch, then the highest ``seq``.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.current = MergeTable(
            spark,
            f"{out}/current",
            f"exam_id bigint, hallticket string, seq bigint, fetched_at timestamp, {RECORD}",
            lambda df: last_per_key(
                df, ["hallticket", "exam_id"], latest_record_sort_keys()
            ),
        )
        self.without_ticket = MergeTable(
            spark,
            f"{out}/without_ticket",
            TABLE_SCHEMAS["exam_records"],
            lambda df: df.dropDuplicates(["seq"]),
        )

    def load(self, name: str, records: DataFrame) -> None:
        run_concurrently(
            records.sparkSession,
            lambda: self.current.add(
                name, records.filter(has_ticket()).select("*", ticket_column())
            ),
            lambda: self.without_ticket.add(name, records.filter(~has_ticket())),
        )


def consolidate_sources(
    responses: DataFrame, lines: DataFrame, result_files: DataFrame, out: str
) -> TableSet:
    """Deduplicate the records of all three sources into ``records``, with an occurrence count per source.

    Inputs that produced no record are written to ``rejected_pages``, ``rejected_lines``, ``rejected_files`` and
    ``skipped_file_items``.
    """
    spark = responses.sparkSession
    page_columns = ("response_id", "student", "marks", "result", "verdict", "error")
    parsed_pages_df, parsed_lines_df, loaded_files = run_concurrently(
        spark,
        lambda: staged(
            pages.deduplicate_responses(
                pages.parse_responses(responses).select(*page_columns)
            )
        ),
        lambda: staged(
            logs.nullify_accepted_text(logs.parse_lines(lines)).drop("json", "extras")
        ),
        lambda: files.load_files(result_files),
    )
    has_record = col("student").isNotNull()
    sources = {
        "pages": parsed_pages_df.filter(has_record).withColumn(
            "status", lit(None).cast("string")
        ),
        "logs": logs.filter_accepted_lines(parsed_lines_df),
        "files": loaded_files.records,
    }
    tagged_dfs = [
        df.select(*RECORD_FIELDS, lit(name).alias("source"))
        for name, df in sources.items()
    ]
    combined_df = logs.flatten_student_columns(
        reduce(DataFrame.unionByName, tagged_dfs), "source"
    )
    records = combined_df.groupBy(*combined_df.columns[1:]).agg(
        *(count_if(col("source") == name).alias(f"n_from_{name}") for name in sources)
    )
    reason = coalesce("verdict", lit("REQUEST_FAILED")).alias("reason")
    return TableSet(spark, out).publish(
        {
            "records": records,
            "rejected_pages": parsed_pages_df.filter(~has_record).select(
                "response_id", reason, "error"
            ),
            "rejected_lines": logs.rejected_lines(parsed_lines_df),
            "rejected_files": loaded_files.unusable(),
            "skipped_file_items": loaded_files.skipped,
        }
    )


class IndexedLogStore(CommitLog):
    """JSON-lines logs concatenated into text files under ``lines``, with each log's line range in ``index``.

    The file count scales with the total data size rather than the number of logs.
    """

    def store(self, lines: DataFrame) -> None:
        """Overwrite all stored logs. The previous version stays readable until the new one is committed."""
        base = self.current()
        folder = self.new_folder(base)
        path = self.folder.path_of(folder)
        # Replace embedded LF with CR: JSON treats them alike, and only LF terminates a stored line.
        text = replace(null_to_empty("line"), lit("\n"), lit("\r"))
        line_counts_df = lines.groupBy("log_id").agg(count("*").alias("n_lines"))
        run_concurrently(
            self.spark,
            lambda: lines.orderBy(*logs.LINE_KEY)
            .select(text)
            .write.text(f"{path}/lines"),
            lambda: with_offset(
                line_counts_df, "n_before", ["log_id"], col("n_lines")
            ).write.parquet(f"{path}/index"),
        )
        self.commit(base, [{"folder": folder}], keep_replaced=False)

    def lines(self) -> DataFrame:
        """Return the stored lines as ``log_id``, ``line_no`` (1-based) and ``line``."""
        paths = self.paths(self.current()["parts"])
        if not paths:
            return create_local_df(self.spark, TABLE_SCHEMAS["log_lines"])
        numbered_df = logs.number_lines(
            self.spark.read.text(f"{paths[0]}/lines", lineSep="\n")
        )
        index_df = self.spark.read.schema(
            "log_id bigint, n_lines bigint, n_before bigint"
        ).parquet(f"{paths[0]}/index")
        bounds = (
            f"(n_before + 1) DIV {_LINES_PER_BUCKET} AS low",
            f"(n_before + n_lines) DIV {_LINES_PER_BUCKET} AS high",
        )
        buckets_df = expand_ranges(
            index_df.selectExpr("*", *bounds), "low", "high", "cell"
        ).hint("merge")
        join_condition = expr(
            f"cell = line_no DIV {_LINES_PER_BUCKET} AND line_no - n_before BETWEEN 1 AND n_lines"
        )
        return numbered_df.join(buckets_df, join_condition).selectExpr(
            "log_id", "line_no - n_before AS line_no", "line"
        )

    def snapshot(self) -> None:
        """Rewrite each log with only its accepted records, preserving order, duplicates and unknown JSON fields."""
        records = logs.filter_accepted_lines(logs.parse_lines(self.lines()))
        self.store(
            checkpointed(records.select(*logs.LINE_KEY, col("json").alias("line")))
        )
