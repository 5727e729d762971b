"""DuckDB reference SQL for this package's non-approximate queries, used by tests to verify results on small tables."""

from resultframe.reports.expected_sql import EXPLODE_MARKS, PROMOTE_KEY

SCORED_MARKS = rf"""
SELECT exam_id, hallticket, code, grade, points, is_pass,
       CASE WHEN points IS NOT NULL AND regexp_full_match(credits, '[0-9]+(\.[0-9]+)?')
            THEN nullif(TRY_CAST(credits AS DOUBLE), 0) END AS weight
FROM ({EXPLODE_MARKS}) LEFT JOIN grade_scale USING (grade) WHERE hallticket <> '' AND code <> ''
QUALIFY row_number() OVER (PARTITION BY exam_id, hallticket, code ORDER BY seq, mark_pos) = 1
"""
GRADED_MARKS = f"SELECT * FROM ({SCORED_MARKS}) WHERE points IS NOT NULL"

GRADE_POINT_AVERAGES = f"""
SELECT exam_id, hallticket, count(*) AS n_marks, count(weight) AS n_usable, count(*) FILTER (NOT is_pass) AS n_failed,
       coalesce(sum(weight), 0) AS credits_taken, coalesce(sum(weight) FILTER (is_pass), 0) AS credits_earned,
       sum(weight * points) / sum(weight) AS gpa
FROM ({SCORED_MARKS}) GROUP BY ALL
"""

STUDENT_RANKS = f"""
WITH rated AS (
    SELECT *, round(gpa, 6) AS level,
           CASE WHEN regexp_full_match(hallticket, '[0-9]{{7,}}') THEN left(hallticket, -3) END AS class_code
    FROM ({GRADE_POINT_AVERAGES}) WHERE gpa IS NOT NULL
)
SELECT exam_id, hallticket, gpa, rank() OVER (PARTITION BY exam_id ORDER BY level DESC) AS exam_rank,
       cume_dist() OVER (PARTITION BY exam_id ORDER BY level) AS percentile, class_code,
       CASE WHEN class_code IS NOT NULL
            THEN rank() OVER (PARTITION BY exam_id, class_code ORDER BY level DESC) END AS class_rank
FROM rated
"""

MERIT_LIST = f"""
WITH details AS (
    SELECT exam_id, student.hallticket, upper(coalesce(student.course, '')) AS course, student.name
    FROM exam_records WHERE len(marks) > 0
    QUALIFY row_number() OVER (PARTITION BY exam_id, student.hallticket ORDER BY seq) = 1
)
SELECT exam_id, hallticket, course, name, gpa,
       rank() OVER (PARTITION BY exam_id, course ORDER BY round(gpa, 6) DESC) AS merit_rank
FROM ({GRADE_POINT_AVERAGES}) JOIN details USING (exam_id, hallticket) JOIN exams USING (exam_id)
WHERE gpa IS NOT NULL AND n_failed = 0 AND kind = 'regular' QUALIFY merit_rank <= 10
"""

CUMULATIVE_TRANSCRIPTS = f"""
WITH standing AS (
    SELECT *, count(*) OVER (PARTITION BY hallticket, code) AS n_attempts
    FROM ({SCORED_MARKS}) JOIN exams USING (exam_id) WHERE weight IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hallticket, code ORDER BY published_at DESC, exam_id DESC) = 1
)
SELECT hallticket, count(*) AS n_subjects, count(*) FILTER (n_attempts > 1) AS n_retaken,
       count(*) FILTER (NOT is_pass) AS n_failing, coalesce(sum(weight) FILTER (is_pass), 0) AS credits_earned,
       sum(weight * points) / sum(weight) AS cgpa
FROM standing GROUP BY hallticket
"""

OPEN_BACKLOGS = f"""
SELECT hallticket, code, count(*) AS n_attempts, first(exam_id ORDER BY published_at, exam_id) AS first_exam_id,
       last(exam_id ORDER BY published_at, exam_id) AS last_exam_id,
       last(grade ORDER BY published_at, exam_id) AS last_grade
FROM ({GRADED_MARKS}) JOIN exams USING (exam_id) GROUP BY ALL HAVING NOT bool_or(is_pass)
"""

GRADE_DISTRIBUTION = f"""
SELECT *, n_students / sum(n_students) OVER (PARTITION BY exam_id, code) AS share
FROM (SELECT exam_id, code, coalesce(grade, '') AS grade, count(*) AS n_students FROM ({SCORED_MARKS}) GROUP BY 1, 2, 3)
"""

RESULT_ROLLUP = f"""
WITH sittings AS (
    SELECT exam_id,
           CASE WHEN regexp_full_match(hallticket, '[0-9]{{7,}}') THEN left(hallticket, -6) ELSE '' END AS college,
           upper(coalesce(course, '')) AS course, result
    FROM ({PROMOTE_KEY}) WHERE hallticket <> '' AND status IS DISTINCT FROM 'NO_RESULT'
    QUALIFY row_number() OVER (PARTITION BY exam_id, hallticket ORDER BY seq) = 1
)
SELECT CAST(3 - grouping(exam_id) - grouping(college) - grouping(course) AS INT) AS depth, exam_id, college, course,
       count(*) AS n_students, count(*) FILTER (result <> '') AS n_declared,
       count(*) FILTER (upper(result) = 'PASSED') AS n_passed, n_passed / nullif(n_declared, 0) AS pass_rate
FROM sittings GROUP BY ROLLUP (exam_id, college, course) HAVING count(*) > 0
"""

RETAKE_OUTCOMES = f"""
WITH attempts AS (
    SELECT hallticket, code, is_pass, count(*) OVER (PARTITION BY hallticket, code) AS n_attempts,
           CAST(row_number() OVER (PARTITION BY hallticket, code ORDER BY published_at, exam_id) AS INT) AS attempt_no
    FROM ({GRADED_MARKS}) JOIN exams USING (exam_id)
), until_pass AS (
    SELECT * FROM attempts
    QUALIFY attempt_no <= coalesce(min(attempt_no) FILTER (is_pass) OVER (PARTITION BY hallticket, code), n_attempts)
), counts AS (
    SELECT code, attempt_no, count(*) AS n_students, count(*) FILTER (is_pass) AS n_passed,
           count(*) FILTER (NOT is_pass AND attempt_no = n_attempts) AS n_not_back
    FROM until_pass GROUP BY ALL
)
SELECT *, sum(n_passed) OVER so_far / first(n_students) OVER so_far AS cleared_share
FROM counts WINDOW so_far AS (PARTITION BY code ORDER BY attempt_no)
"""

TERM_PROGRESSION = f"""
WITH terms AS (
    SELECT hallticket, term_no, upper(coalesce(result, '')) AS result
    FROM ({PROMOTE_KEY}) JOIN exams USING (exam_id)
    WHERE kind = 'regular' AND hallticket <> '' AND status IS DISTINCT FROM 'NO_RESULT'
    QUALIFY row_number() OVER (PARTITION BY hallticket, term_no ORDER BY seq) = 1
), counts AS (
    SELECT a.term_no, a.result, b.result AS next_result, count(*) AS n_students
    FROM terms a LEFT JOIN terms b ON b.hallticket = a.hallticket AND b.term_no = a.term_no + 1 GROUP BY ALL
)
SELECT *, n_students / sum(n_students) OVER (PARTITION BY term_no, result) AS share FROM counts
"""

COLLEGE_SUBJECT_OUTLIERS = f"""
WITH colleges AS (
    SELECT exam_id, code, left(hallticket, -6) AS college, count(*) AS n_students,
           count(*) FILTER (NOT is_pass) AS n_failed
    FROM ({GRADED_MARKS}) WHERE regexp_full_match(hallticket, '[0-9]{{7,}}') GROUP BY ALL
), rated AS (
    SELECT *, sum(n_failed) OVER subject / sum(n_students) OVER subject AS overall_rate
    FROM colleges WINDOW subject AS (PARTITION BY exam_id, code)
)
SELECT *, (n_failed - n_students * overall_rate) / sqrt(n_students * overall_rate * (1 - overall_rate)) AS z_score
FROM rated WHERE n_students >= 10 AND overall_rate > 0 AND overall_rate < 1 AND round(abs(z_score), 6) >= 3
"""

SUBJECT_CORRELATIONS = f"""
WITH graded AS ({GRADED_MARKS})
SELECT a.code AS code_a, b.code AS code_b, count(*) AS n_sittings,
       CASE WHEN min(a.points) < max(a.points) AND min(b.points) < max(b.points)
            THEN corr(a.points, b.points) END AS correlation
FROM graded a JOIN graded b USING (exam_id, hallticket) WHERE a.code < b.code GROUP BY ALL
"""

FAILED_TOGETHER = f"""
WITH RECURSIVE failed AS (
    SELECT exam_id, hallticket, code FROM ({GRADED_MARKS}) WHERE NOT is_pass
), subsets(exam_id, hallticket, codes) AS (
    SELECT exam_id, hallticket, [code] FROM failed
    UNION ALL
    SELECT exam_id, hallticket, codes || [code] FROM subsets JOIN failed USING (exam_id, hallticket)
    WHERE code > codes[-1]
), baskets AS (
    SELECT count(DISTINCT (exam_id, hallticket)) AS n FROM failed
)
SELECT codes, count(*) AS n_baskets, count(*) / (SELECT n FROM baskets) AS support
FROM subsets WHERE len(codes) >= 2 GROUP BY codes HAVING count(*) >= 2 AND 200 * count(*) >= (SELECT n FROM baskets)
"""
