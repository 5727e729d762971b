"""Batch DuckDB queries that give tests the expected final state of the streaming jobs that do no text parsing."""

from resultframe.reports.expected_sql import REPORT_MARKS, RESULTS_COMPACT
from resultframe.scraping.expected_sql import KEY_RANGE, LOOKUP_RESPONSES

STREAM_REFRESH = RESULTS_COMPACT

STREAM_FIRST_MARKS = f"""
SELECT hallticket, code, subject, credits, grade, seq, count(*) OVER (PARTITION BY hallticket, code) AS n_marks
FROM ({REPORT_MARKS}) QUALIFY row_number() OVER (PARTITION BY hallticket, code ORDER BY seq, mark_pos) = 1
"""

STREAM_RUN_PROGRESS = f"""
WITH latest AS (
    SELECT run_id, max(fetched_at) AS last_fetched_at
    FROM ({KEY_RANGE}) JOIN responses USING (run_id, hallticket) GROUP BY run_id
)
SELECT run_id, count(*) AS n_requested, count(html) FILTER (error IS NULL) AS n_answered,
       count(response_id) FILTER (error IS NOT NULL OR html IS NULL) AS n_failed,
       count(*) FILTER (response_id IS NULL) AS n_open, last_fetched_at
FROM ({LOOKUP_RESPONSES}) LEFT JOIN latest USING (run_id) GROUP BY run_id, last_fetched_at
"""

STREAM_FETCH_HEALTH = """
SELECT exam_id, time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start, count(*) AS n_responses,
       count(*) FILTER (failed) AS n_errors,
       count(*) FILTER (NOT failed AND http_status IS DISTINCT FROM 200) AS n_bad_status,
       count(*) FILTER (NOT failed AND contains(html, 'Personal Details')) AS n_with_marker
FROM (SELECT DISTINCT *, error IS NOT NULL OR html IS NULL AS failed FROM responses) GROUP BY ALL
"""

STREAM_OUTAGES = """
WITH failures AS (
    SELECT DISTINCT response_id, exam_id, hallticket, fetched_at
    FROM responses WHERE error IS NOT NULL OR html IS NULL OR http_status >= 500
), gaps AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY exam_id ORDER BY fetched_at) AS gap
    FROM failures
), spells AS (
    SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY exam_id ORDER BY fetched_at) AS spell FROM gaps
)
SELECT exam_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS n_failures,
       count(DISTINCT hallticket) AS n_tickets
FROM spells GROUP BY exam_id, spell HAVING count(*) >= 3
"""
