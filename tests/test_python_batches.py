"""Tests that Python workers process their task's input in small batches to bound memory use."""

import pytest

from resultframe import catalog
from resultframe.functions import per_value
from resultframe.session import setting
from tests.support import made_up
from tests.support.tables import write_tables


@pytest.fixture
def in_small_batches(spark, tmp_path, monkeypatch):
    """Return a query runner over 200 synthetic files and pages that fails if a UDF input batch exceeds 40 KB."""
    original_make_udf = per_value._called_once

    def make_size_limited_udf(func, return_type):
        def call_with_size_check(*batch):
            if sum(column.nbytes for column in batch) > 40_000:
                raise MemoryError("the batch is too large")
            return func(*batch)

        return original_make_udf(call_with_size_check, return_type)

    monkeypatch.setattr(per_value, "_called_once", make_size_limited_udf)
    monkeypatch.setattr(per_value, "_BATCH_BYTES", 10_000)
    marks = [made_up.mark(f"C{number}", "A") for number in range(30)]
    dataset = write_tables(
        tmp_path,
        result_files=[
            {"file_id": n, "body": f"[{made_up.make_record_line(str(n), *marks)}]"}
            for n in range(200)
        ],
        responses=[
            made_up.make_response(n, str(n), made_up.page(str(n), *marks))
            for n in range(200)
        ],
        scrape_runs=[made_up.run(1, 0, 209)],
    )
    return lambda query_name: catalog.get_named_queries()[query_name](
        spark, dataset.path
    )


def test_udf_results_are_converted_to_arrow_incrementally(spark):
    class TrackedList(list):
        n_alive = 0

        def __del__(self):
            TrackedList.n_alive -= 1

    def parse(text):
        TrackedList.n_alive += 1
        return TrackedList([int(text), TrackedList.n_alive])

    texts_df = spark.range(2_000, numPartitions=1).selectExpr(
        "id", "lpad(string(id), 2000, ' ') AS text"
    )
    for map_func in (per_value.map_texts, per_value.map_rows):
        rows = texts_df.select("id", map_func(parse, "array<bigint>", "text")).collect()
        assert [number for _, (number, _) in rows] == list(range(2_000))
        assert max(n_alive for _, (_, n_alive) in rows) < 500


def test_conf_override_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    first_context = setting(spark, key, "1000")
    second_context = setting(spark, key, "1000")
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key, None) == "1000"
    assert spark.conf.get(key, None) is None


def test_report_per_run_parses_pages_in_small_batches(in_small_batches):
    assert in_small_batches("report_per_run").count() == 200


def test_pages_are_classified_in_small_batches(in_small_batches):
    assert list(map(tuple, in_small_batches("retry_ranges").collect())) == [
        (1, 200, 209, 10, 10)
    ]
    assert in_small_batches("recheck_ranges").isEmpty()
