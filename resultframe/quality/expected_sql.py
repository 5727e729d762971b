"""DuckDB reference SQL for this package's queries, used in tests to verify results on small tables."""

from resultframe.reports.expected_sql import EXPLODE_MARKS, PROMOTE_KEY, REPORT_MARKS

_NORMALISED_SQL = """
SELECT seq, fetched_at, hallticket,
       nullif(regexp_replace(trim(upper(COLUMNS(['name', 'father', 'gender', 'course'])), ' '), ' +', ' ', 'g'), '')
FROM (SELECT seq, fetched_at, unnest(student) FROM exam_records) WHERE hallticket <> ''
"""

VALIDATE_RECORDS = rf"""
WITH of_marks AS (
    SELECT seq, bool_or(coalesce(code, '') = '') AS no_code,
           count(nullif(code, '')) > count(DISTINCT nullif(code, '')) AS repeated_code,
           bool_or(regexp_full_match(credits, '[0-9]+(\.[0-9]+)?') IS NOT TRUE) AS bad_credits,
           bool_or(points IS NULL) AS unknown_grade
    FROM ({EXPLODE_MARKS}) LEFT JOIN grade_scale USING (grade) GROUP BY seq
), checked AS (
    SELECT seq, exam_id, hallticket, list_filter(
        [CASE WHEN coalesce(hallticket, '') = '' THEN 'NO_TICKET'
              WHEN NOT regexp_full_match(hallticket, '[0-9]+') THEN 'BAD_TICKET' END]
        || CASE WHEN status = 'NO_RESULT' THEN [] ELSE [
            CASE WHEN coalesce(name, '') = '' THEN 'NO_NAME' END,
            CASE WHEN coalesce(result, '') = '' THEN 'NO_OUTCOME' END,
            CASE WHEN no_code IS NULL THEN 'NO_MARKS' WHEN no_code THEN 'NO_CODE' END,
            CASE WHEN repeated_code THEN 'REPEATED_CODE' END,
            CASE WHEN bad_credits THEN 'BAD_CREDITS' END,
            CASE WHEN unknown_grade THEN 'UNKNOWN_GRADE' END] END,
        lambda problem: problem IS NOT NULL) AS problems
    FROM ({PROMOTE_KEY}) LEFT JOIN of_marks USING (seq)
)
SELECT * FROM checked WHERE len(problems) > 0
"""

SUBJECT_CATALOG = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY code, subject) AS n_subject,
           count(*) OVER (PARTITION BY code, credits) AS n_credits
    FROM ({EXPLODE_MARKS}) WHERE code <> ''
)
SELECT code, first(subject ORDER BY n_subject DESC, subject) FILTER (subject <> '') AS subject,
       first(credits ORDER BY n_credits DESC, credits) FILTER (credits <> '') AS credits,
       count(DISTINCT nullif(subject, '')) AS n_titles, count(DISTINCT nullif(credits, '')) AS n_credit_values,
       count(*) AS n_marks, count(DISTINCT nullif(hallticket, '')) AS n_students, contains(code, 'LAB') AS is_lab
FROM counted GROUP BY code
"""

MISSING_MARKS = f"""
WITH taken AS (
    SELECT DISTINCT exam_id, hallticket, code, left(hallticket, -3) AS class_code
    FROM ({EXPLODE_MARKS}) WHERE code <> '' AND regexp_full_match(hallticket, '[0-9]{{7,}}')
), members AS (
    SELECT exam_id, class_code, hallticket, count(*) OVER (PARTITION BY exam_id, class_code) AS class_size
    FROM taken GROUP BY exam_id, class_code, hallticket
), offered AS (
    SELECT exam_id, class_code, code, count(*) AS n_having FROM taken GROUP BY ALL
)
SELECT exam_id, hallticket, code, class_code, class_size, n_having
FROM members JOIN offered USING (exam_id, class_code) ANTI JOIN taken USING (exam_id, hallticket, code)
WHERE 10 * n_having >= 9 * class_size
"""

UNUSED_TICKET_RANGES = f"""
WITH unused AS (
    SELECT TRY_CAST(hallticket AS BIGINT) AS n, count(*) AS n_records
    FROM ({PROMOTE_KEY}) WHERE regexp_full_match(hallticket, '[1-9][0-9]{{0,17}}')
    GROUP BY n HAVING bool_and(status IS NOT DISTINCT FROM 'NO_RESULT')
)
SELECT min(n) AS start_ticket, max(n) AS end_ticket, count(*) AS n_tickets,
       CAST(sum(n_records) AS BIGINT) AS n_placeholders
FROM (SELECT *, n - row_number() OVER (ORDER BY n) AS stretch FROM unused) GROUP BY stretch
"""

REPEATED_RECORDS = """
SELECT exam_id, student.hallticket, count(*) AS n_records, count(*) FILTER (status = 'NO_RESULT') AS n_placeholders,
       count(DISTINCT struct_pack(student, marks, result)) FILTER (status IS DISTINCT FROM 'NO_RESULT') AS n_versions,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM exam_records WHERE student.hallticket <> '' GROUP BY ALL HAVING count(*) > 1
"""

SHADOWED_MARKS = f"""
SELECT seq, mark_pos, hallticket, code, grade AS hidden_grade, first(seq) OVER pair AS shown_seq,
       first(grade) OVER pair AS shown_grade, exam_id = first(exam_id) OVER pair AS same_exam
FROM ({REPORT_MARKS}) WINDOW pair AS (PARTITION BY hallticket, code ORDER BY seq, mark_pos)
QUALIFY hidden_grade <> shown_grade
"""

GRADE_CHANGES = f"""
WITH firsts AS (
    SELECT * FROM ({REPORT_MARKS}) WHERE hallticket <> '' AND code <> ''
    QUALIFY row_number() OVER (PARTITION BY seq, code ORDER BY mark_pos) = 1
), changes AS (
    SELECT seq, code, exam_id, hallticket, fetched_at,
           lag(grade) OVER (PARTITION BY exam_id, hallticket, code ORDER BY fetched_at, seq) AS old_grade,
           grade AS new_grade
    FROM firsts JOIN exam_records USING (seq, exam_id) QUALIFY old_grade <> new_grade
)
SELECT changes.*, later.points - earlier.points AS points_change
FROM changes LEFT JOIN grade_scale earlier ON earlier.grade = old_grade
LEFT JOIN grade_scale later ON later.grade = new_grade
"""

RECORD_HISTORY = """
WITH fetches AS (
    SELECT exam_id, student.hallticket, fetched_at, seq, result, struct_pack(student, marks, result) AS content
    FROM exam_records WHERE student.hallticket <> '' AND status IS DISTINCT FROM 'NO_RESULT'
), flagged AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER sitting AS opens
    FROM fetches WINDOW sitting AS (PARTITION BY exam_id, hallticket ORDER BY fetched_at, seq)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY exam_id, hallticket ORDER BY fetched_at, seq) AS nth
    FROM flagged
)
SELECT exam_id, hallticket, CAST(nth AS INT) AS version_no, min(seq) FILTER (opens) AS first_seq,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY exam_id, hallticket ORDER BY nth) AS valid_to,
       count(*) AS n_fetches, min(result) AS result
FROM numbered GROUP BY exam_id, hallticket, nth
"""

IDENTITY_CONFLICTS = f"""
SELECT hallticket, field, list_sort(list(DISTINCT value)) AS spellings,
       last(value ORDER BY fetched_at, seq) AS latest_value
FROM (UNPIVOT ({_NORMALISED_SQL}) ON name, father, gender, course INTO NAME field VALUE value)
GROUP BY ALL HAVING count(DISTINCT value) > 1
"""

LINK_STUDENT_TICKETS = f"""
WITH RECURSIVE spellings AS (
    SELECT DISTINCT hallticket, name, father FROM ({_NORMALISED_SQL})
), reached(hallticket, other) AS (
    SELECT hallticket, hallticket FROM spellings
    UNION
    SELECT r.hallticket, b.hallticket
    FROM reached r JOIN spellings a ON a.hallticket = r.other
    JOIN spellings b ON a.name = b.name AND a.father = b.father
)
SELECT hallticket, min(other) AS person_ticket, count(DISTINCT other) AS n_tickets FROM reached GROUP BY hallticket
"""

_LAST_NON_EMPTY_SQL = ", ".join(
    f"last(student.{field} ORDER BY place) FILTER (student.{field} <> '') AS {field}"
    for field in ("name", "father", "gender", "course")
)
STUDENT_REGISTER = f"""
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY published_at NULLS FIRST, exam_id, fetched_at, seq) AS place,
           row_number() OVER (PARTITION BY student.hallticket, exam_id) AS nth_of_exam
    FROM exam_records LEFT JOIN exams USING (exam_id)
    WHERE student.hallticket <> '' AND status IS DISTINCT FROM 'NO_RESULT'
)
SELECT student.hallticket, {_LAST_NON_EMPTY_SQL}, list(exam_id ORDER BY place) FILTER (nth_of_exam = 1) AS exam_ids,
       last(result ORDER BY place) AS last_result
FROM placed GROUP BY student.hallticket
"""

UNFETCHED_RESULTS = """
WITH RECURSIVE predecessors AS (
    SELECT e.exam_id, last(p.exam_id ORDER BY p.published_at, p.exam_id) AS earlier_id
    FROM exams e JOIN exams p ON p.kind = 'regular' AND p.term_no = e.term_no - CAST(e.kind = 'regular' AS INT)
    WHERE (p.published_at, p.exam_id) < (e.published_at, e.exam_id) GROUP BY e.exam_id
), records AS (
    SELECT exam_id, student.hallticket, status, published_at FROM exam_records JOIN exams USING (exam_id)
    WHERE regexp_full_match(student.hallticket, '[1-9][0-9]{0,17}')
), implied AS (
    SELECT exam_id, hallticket, exam_id AS seen_id, published_at FROM records WHERE status IS DISTINCT FROM 'NO_RESULT'
    UNION SELECT earlier_id, hallticket, seen_id, published_at FROM implied JOIN predecessors USING (exam_id)
)
SELECT exam_id, hallticket, first(seen_id ORDER BY published_at, seen_id) AS seen_exam_id
FROM implied ANTI JOIN records USING (exam_id, hallticket) GROUP BY ALL
"""
