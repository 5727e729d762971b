"""DuckDB reference SQL for this package's queries that do not parse HTML. Tests use it to compute expected results."""

_TICKETS_SQL = """
SELECT run_id, CAST(unnest(generate_series(start_ticket, end_ticket)) AS VARCHAR) AS hallticket, exam_id
FROM scrape_runs WHERE start_ticket <= end_ticket
"""

KEY_RANGE = _TICKETS_SQL

MERGE_TICKET_RANGES = f"""
WITH tickets AS (
    SELECT exam_id, CAST(hallticket AS BIGINT) AS n, run_id FROM ({_TICKETS_SQL})
), stretches AS (
    SELECT *, n - dense_rank() OVER (PARTITION BY exam_id ORDER BY n) AS stretch FROM tickets
)
SELECT exam_id, min(n) AS start_ticket, max(n) AS end_ticket, count(DISTINCT run_id) AS n_runs,
       count(DISTINCT n) AS n_tickets, count(*) - count(DISTINCT n) AS n_redundant
FROM stretches GROUP BY exam_id, stretch
"""

LOOKUP_RESPONSES = f"""
SELECT run_id, hallticket AS requested, response_id, fetched_at, http_status, html, error
FROM ({_TICKETS_SQL}) LEFT JOIN responses USING (run_id, hallticket)
QUALIFY row_number() OVER (PARTITION BY run_id, hallticket ORDER BY response_id DESC) = 1
"""

MARKER_FILTER = """
SELECT DISTINCT response_id, exam_id, hallticket, CAST(length(html) AS INT) AS n_chars
FROM responses WHERE error IS NULL AND contains(html, 'Personal Details')
"""

STRAY_RESPONSES = f"""
WITH checked AS (
    SELECT response_id, r.run_id, r.hallticket,
           CASE WHEN s.run_id IS NULL THEN 'NO_RUN'
                WHEN (start_ticket <= end_ticket) IS NOT TRUE THEN 'BAD_RANGE'
                WHEN t.run_id IS NULL THEN 'NOT_REQUESTED'
                WHEN response_id < max(response_id) OVER (PARTITION BY r.run_id, r.hallticket) THEN 'SUPERSEDED'
           END AS reason
    FROM responses r
    LEFT JOIN scrape_runs s ON s.run_id = r.run_id
    LEFT JOIN ({_TICKETS_SQL}) t ON t.run_id = r.run_id AND t.hallticket = r.hallticket
)
SELECT *, count(*) AS n_deliveries FROM checked WHERE reason IS NOT NULL GROUP BY ALL
"""
