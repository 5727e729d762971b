"""DuckDB reference SQL used in tests for the one query in this package that does no text parsing."""

UPSERT_LATEST_RECORDS = """
SELECT exam_id, student.hallticket, seq, fetched_at, student, marks, result, status
FROM exam_records WHERE student.hallticket <> ''
QUALIFY row_number() OVER (
    PARTITION BY exam_id, student.hallticket ORDER BY status IS NOT DISTINCT FROM 'NO_RESULT', fetched_at DESC, seq DESC
) = 1
"""
