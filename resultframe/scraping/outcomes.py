"""Reconcile requests with responses to account for every ticket and every scraped page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, try_divide, when

from resultframe.functions.per_value import limit_arrow_batch_size
from resultframe.operators.intervals import find_ticket_islands
from resultframe.operators.joins import (
    broadcast_if_small,
    lookup_join,
    filter_by_key_bounds,
)
from resultframe.operators.picking import last_per_key
from resultframe.schemas import NO_RESULT, RECORD_FIELDS
from resultframe.scraping.pages import (
    DEFAULT_PAGE_LAYOUT,
    PageLayout,
    classify_responses,
    has_bad_status,
    is_answered,
    is_logged,
)
from resultframe.scraping.runs import (
    filter_requested,
    is_in_range,
    range_length,
    range_state,
    expand_requested_tickets,
)
from resultframe.storage.scratch import checkpointed

REQUEST_KEY = ["run_id", "requested"]


def filter_with_run_id(responses: DataFrame) -> DataFrame:
    return responses.filter(col("run_id").isNotNull())


def prefilter_by_runs(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Return a superset of the responses for ``runs``, pruning as many others as possible without shuffling pages."""
    candidates = filter_by_key_bounds(responses, runs, ["run_id"])
    run_ids = broadcast_if_small(runs.select("run_id"))
    return candidates if run_ids is None else candidates.join(run_ids, "run_id", "semi")


def last_responses(rows: DataFrame, **totals: Column) -> DataFrame:
    """Deduplicate responses, keeping the one with the highest ``response_id`` for each request."""
    return last_per_key(rows, REQUEST_KEY, ["response_id"], **totals)


def join_requests_to_responses(
    runs: DataFrame, latest_responses: DataFrame, *run_cols: str
) -> DataFrame:
    """Left join every requested ticket to its row from ``last_responses``."""
    # Spark estimates the expanded tickets' size from the small runs table and might otherwise broadcast billions of rows.
    return (
        expand_requested_tickets(runs, *run_cols)
        .hint("merge")
        .join(latest_responses, REQUEST_KEY, "left")
    )


def join_requests_with_errors(
    runs: DataFrame, latest_responses: DataFrame, *run_cols: str
) -> DataFrame:
    """Like ``join_requests_to_responses``, but set the outcome to ERROR for tickets with no response."""
    return join_requests_to_responses(runs, latest_responses, *run_cols).fillna(
        {"outcome": "ERROR"}
    )


def classify_requests(
    runs: DataFrame,
    responses: DataFrame,
    *run_cols: str,
    with_records: bool = False,
    layout: PageLayout = DEFAULT_PAGE_LAYOUT
) -> DataFrame:
    """Return one row per run and requested ticket with ``response_id``, ``outcome`` and ``error``.

    ``run_cols`` names additional columns of ``runs`` to include in the output.
    """
    response_cols = [
        "response_id",
        "outcome",
        "error",
        *(RECORD_FIELDS if with_records else ()),
    ]
    classified = classify_responses(filter_with_run_id(responses), layout).select(
        *REQUEST_KEY, *response_cols
    )
    return join_requests_with_errors(runs, last_responses(classified), *run_cols)


def get_failed_requests(outcomes: DataFrame) -> DataFrame:
    """Return the requests that produced no log record, with their response ID and error, if any."""
    return outcomes.filter(~is_logged()).select(*REQUEST_KEY, "response_id", "error")


def summarise_runs(
    runs: DataFrame, responses: DataFrame, layout: PageLayout = DEFAULT_PAGE_LAYOUT
) -> DataFrame:
    """Count each run's tickets by outcome. Unanswered tickets are counted by subtraction rather than enumerated."""
    classified = classify_responses(filter_with_run_id(responses), layout).select(
        *REQUEST_KEY, "response_id", "outcome"
    )
    latest_responses = filter_requested(last_responses(classified), runs)
    outcome_by_metric = {
        "n_saved": "SAVED",
        "n_no_result": NO_RESULT,
        "n_failed": "ERROR",
    }
    counts = latest_responses.groupBy("run_id").agg(
        count("*").alias("n_responses"),
        *(
            count_if(col("outcome") == outcome).alias(name)
            for name, outcome in outcome_by_metric.items()
        ),
    )
    n_requested = when(range_state() == "VALID", range_length()).otherwise(0)
    return (
        runs.join(counts, "run_id", "left")
        .fillna(0, ["n_responses", *outcome_by_metric])
        .select(
            "run_id",
            "exam_id",
            range_state().alias("range_state"),
            n_requested.alias("n_requested"),
            *outcome_by_metric,
            (n_requested - col("n_responses")).alias("n_unanswered"),
            try_divide("n_saved", n_requested).alias("saved_share"),
        )
    )


def find_unmatched_responses(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return unmatched and superseded responses with ``reason`` and ``n_deliveries``, without reading their HTML."""
    metadata_cols = [name for name in responses.columns if name != "html"]
    deduplicated = responses.groupBy(*metadata_cols).agg(
        count("*").alias("n_deliveries")
    )
    ranges = runs.select(
        "run_id", "start_ticket", "end_ticket", range_state().alias("range_state")
    )
    reason = (
        when(col("range_state").isNull(), "NO_RUN")
        .when(col("range_state") != "VALID", "BAD_RANGE")
        .when(~is_in_range("hallticket"), "NOT_REQUESTED")
    )
    checked = lookup_join(deduplicated, ranges, ["run_id"], ["response_id"], "left")
    checked = checkpointed(
        checked.select(*deduplicated.columns, reason.alias("reason"))
    )
    requested = checked.filter(col("reason").isNull())
    latest_ids = requested.groupBy("run_id", "hallticket").agg(
        F.max("response_id").alias("response_id")
    )
    return checked.join(latest_ids, "response_id", "anti").fillna(
        {"reason": "SUPERSEDED"}
    )


def open_ranges(
    runs: DataFrame, responses: DataFrame, layout: PageLayout = DEFAULT_PAGE_LAYOUT
) -> DataFrame:
    """Return each exam's contiguous ranges of tickets for which every request failed or got no response."""
    outcomes = classify_requests(runs, responses, "exam_id", layout=layout)
    tickets = outcomes.groupBy(
        "exam_id", col("requested").cast("long").alias("number")
    ).agg(
        bool_or(is_logged()).alias("is_settled"),
        count("response_id").alias("n_responses"),
    )
    with limit_arrow_batch_size(runs.sparkSession):
        unresolved = checkpointed(tickets.filter(~col("is_settled")))
    return find_ticket_islands(
        unresolved,
        "number",
        ["exam_id"],
        n_unanswered=count_if(col("n_responses") == 0),
    )


def doubtful_ranges(
    runs: DataFrame, responses: DataFrame, layout: PageLayout = DEFAULT_PAGE_LAYOUT
) -> DataFrame:
    """Return each exam's contiguous ranges of tickets that got placeholder records but never a conclusive page.

    A page is conclusive if it produced a record, or if it had status 200, was non-empty and lacked the marker.
    """
    confirms_no_result = ~has_bad_status() & (col("html") != "") & ~layout.has_marker()
    classified = classify_responses(
        filter_with_run_id(responses)
        .filter(is_answered())
        .withColumn("says_no_result", confirms_no_result),
        layout,
    )
    is_conclusive = (col("says_no_result") | (col("outcome") == "SAVED")).alias(
        "is_clear"
    )
    requested = filter_requested(
        classified.select("exam_id", *REQUEST_KEY, "response_id", is_conclusive), runs
    )
    tickets = requested.groupBy(
        "exam_id", col("requested").try_cast("long").alias("number")
    )
    with limit_arrow_batch_size(runs.sparkSession):
        inconclusive = checkpointed(
            tickets.agg(bool_or("is_clear").alias("is_clear")).filter(~col("is_clear"))
        )
    return find_ticket_islands(inconclusive, "number", ["exam_id"])
