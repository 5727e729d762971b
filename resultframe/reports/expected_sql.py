"""DuckDB SQL reference implementations of this package's archive queries, used for expected results in tests."""

EXPLODE_MARKS = """
SELECT seq, exam_id, CAST(position - 1 AS INT) AS mark_pos, student.hallticket, m.code, m.subject, m.credits, m.grade
FROM (SELECT *, unnest(marks) AS m, generate_subscripts(marks, 1) AS position FROM exam_records)
"""

REPORT_MARKS = f"""
SELECT seq, exam_id, mark_pos, coalesce(hallticket, '') AS hallticket, coalesce(code, '') AS code,
       coalesce(subject, '') AS subject, coalesce(credits, '') AS credits, coalesce(grade, '') AS grade
FROM ({EXPLODE_MARKS})
"""

CONFORM_MARKS = f"SELECT * EXCLUDE (exam_id) FROM ({REPORT_MARKS})"

PROMOTE_KEY = """
SELECT seq, exam_id, student.hallticket, student.gender, student.name, student.father, student.course, result, status
FROM exam_records
"""

FILL_BLANKS = f"SELECT seq, exam_id, coalesce(COLUMNS(* EXCLUDE (seq, exam_id)), '') FROM ({PROMOTE_KEY})"

# CTEs shared by all reports. {report} is the grouping expression that identifies a report.
_STEPS = f"""
WITH long_marks AS (
    SELECT *, {{report}} AS report FROM ({REPORT_MARKS})
), firsts AS (
    SELECT * FROM long_marks
    QUALIFY row_number() OVER (PARTITION BY report, hallticket, code ORDER BY seq, mark_pos) = 1
), counted AS (
    SELECT report, code, count(*) AS n_marks, contains(code, 'LAB') AS is_lab FROM long_marks GROUP BY ALL
), codes AS (
    SELECT *, CASE WHEN is_lab THEN 'lab'
                   WHEN row_number() OVER (PARTITION BY report, is_lab ORDER BY n_marks DESC, code)
                        <= count(*) OVER (PARTITION BY report, is_lab) // 2 THEN 'common'
                   ELSE 'uncommon' END AS band
    FROM counted
), tickets AS (
    SELECT *, {{report}} AS report,
           CASE WHEN regexp_full_match(hallticket, ' *[+-]?[0-9]+ *') THEN TRY_CAST(hallticket AS BIGINT) END AS number
    FROM ({PROMOTE_KEY})
), flat AS (
    SELECT *, bool_and(number IS NOT NULL) OVER (PARTITION BY report) AS is_numeric FROM tickets
), grade_lists AS (
    SELECT r.seq, list(coalesce(f.grade, '') ORDER BY band, n_marks DESC, c.code) AS grades,
           list(c.code ORDER BY band, n_marks DESC, c.code) AS names
    FROM flat r JOIN codes c USING (report)
    LEFT JOIN firsts f ON f.report = r.report AND f.hallticket = r.hallticket AND f.code = c.code
    GROUP BY r.seq
), compact AS (
    SELECT seq, exam_id,
           row_number() OVER (
               PARTITION BY report ORDER BY CASE WHEN is_numeric THEN number END, coalesce(hallticket, ''), seq
           ) - 1 AS row_pos,
           coalesce(hallticket, '') AS hallticket, coalesce(name, '') AS name, coalesce(father, '') AS father,
           coalesce(grades, []) AS grades, coalesce(result, '') AS result, coalesce(names, []) AS names
    FROM flat LEFT JOIN grade_lists USING (seq)
)
"""
_ONE_REPORT = _STEPS.format(report="0")
_EACH_EXAM = _STEPS.format(report="exam_id")

RESULTS_COMPACT = f"{_ONE_REPORT} SELECT * EXCLUDE (exam_id, names) FROM compact"

RESULTS_DETAILED = f"""
{_ONE_REPORT}, subject_lists AS (
    SELECT hallticket, list(struct_pack(code, subject, credits, grade) ORDER BY n_marks DESC, code) AS subjects
    FROM firsts JOIN codes USING (code) GROUP BY hallticket
)
SELECT seq,
       row_number() OVER (ORDER BY CASE WHEN is_numeric THEN number END, hallticket NULLS LAST, seq) - 1 AS row_pos,
       hallticket, name, father, gender, course, result, status, coalesce(subjects, []) AS subjects
FROM flat LEFT JOIN subject_lists USING (hallticket)
"""

GRADES_TABLE = f"""
{_ONE_REPORT}
SELECT t.hallticket, row_number() OVER (ORDER BY t.hallticket) - 1 AS row_pos, list(f.grade ORDER BY c.code) AS grades
FROM (SELECT DISTINCT report, hallticket FROM firsts) t JOIN codes c USING (report)
LEFT JOIN firsts f ON f.hallticket = t.hallticket AND f.code = c.code
GROUP BY t.hallticket
"""

MARKS_TABLE = f"""
SELECT seq, mark_pos, row_number() OVER (ORDER BY seq, mark_pos) - 1 AS row_pos, hallticket, code, subject, credits,
       grade
FROM ({REPORT_MARKS})
"""

REPORT_PER_EXAM = f"""
{_EACH_EXAM}
SELECT seq, exam_id, row_pos, ['hallticket', 'student.name', 'student.father'] || names || ['result'] AS header,
       [hallticket, name, father] || grades || [result] AS cells
FROM compact
"""

WRITE_REPORT = f"""
{_ONE_REPORT}, cells AS (
    SELECT 'compact' AS layout, 'results' AS table_name, unnest([hallticket, name, father, result] || grades) AS cell
    FROM compact
    UNION ALL
    SELECT 'detailed', 'results', unnest([hallticket, name, father, gender, course, result, status, hallticket])
    FROM flat
    UNION ALL SELECT 'detailed', 'results', unnest([grade, credits, subject]) FROM flat JOIN firsts USING (hallticket)
    UNION ALL SELECT NULL, 'grades', hallticket FROM (SELECT DISTINCT hallticket FROM firsts)
    UNION ALL SELECT NULL, 'grades', grade FROM firsts
    UNION ALL SELECT NULL, 'marks', unnest([hallticket, code, subject, credits, grade]) FROM long_marks
    UNION ALL SELECT NULL, 'raw', 'json' FROM flat
), stored AS (
    SELECT layout, unnest(['results', 'grades', 'marks', 'raw']) AS table_name, (SELECT count(*) FROM codes) AS n_codes
    FROM (VALUES ('compact'), ('detailed')) layouts(layout)
)
SELECT layout, table_name,
       CASE table_name WHEN 'grades' THEN (SELECT count(DISTINCT hallticket) FROM firsts)
                       WHEN 'marks' THEN (SELECT count(*) FROM long_marks)
                       ELSE (SELECT count(*) FROM flat) END AS n_rows,
       CAST(CASE table_name WHEN 'results' THEN if(layout = 'compact', n_codes + 4, 3 * n_codes + 8)
                            WHEN 'grades' THEN n_codes + 1 WHEN 'marks' THEN 5 ELSE 1 END AS INT) AS n_columns,
       (SELECT count(*) FROM cells c
        WHERE c.table_name = s.table_name AND coalesce(c.layout, s.layout) = s.layout AND cell <> '') AS n_filled
FROM stored s
"""

CODE_FREQUENCY = f"""
{_ONE_REPORT}
SELECT code, n_marks, CAST(row_number() OVER (ORDER BY n_marks DESC, code) - 1 AS INT) AS code_pos FROM codes
"""

ORDER_BY_BAND = f"""
{_EACH_EXAM}
SELECT report AS exam_id, code, n_marks, band,
       CAST(row_number() OVER (PARTITION BY report ORDER BY band, n_marks DESC, code) - 1 AS INT) AS code_pos
FROM codes
"""

ORDER_BY_FREQUENCY = f"""
{_EACH_EXAM}, triples AS (
    SELECT report, list(['grade_' || code, 'credits_' || code, 'subject_' || code] ORDER BY n_marks DESC, code) AS names
    FROM codes GROUP BY report
), headers AS (
    SELECT report,
           ['hallticket', 'student.name', 'student.father', 'student.gender', 'student.course', 'result', 'status']
           || coalesce(flatten(names), []) || ['student.hallticket'] AS header
    FROM (SELECT DISTINCT report FROM flat) LEFT JOIN triples USING (report)
)
SELECT report AS exam_id, CAST(generate_subscripts(header, 1) - 1 AS INT) AS column_pos, unnest(header) AS column_name
FROM headers
"""

SORT_BY_KEY = f"""
{_EACH_EXAM}
SELECT seq, exam_id, hallticket, is_numeric,
       row_number() OVER (
           PARTITION BY exam_id ORDER BY CASE WHEN is_numeric THEN number END, hallticket NULLS LAST, seq
       ) - 1 AS row_pos
FROM flat
"""

COLUMN_NAME_COLLISIONS = f"""
SELECT code,
       CASE WHEN code = '' THEN 'EMPTY'
            WHEN lower(code) IN ('hallticket', 'student.name', 'student.father', 'result') THEN 'RESERVED'
            WHEN count(*) OVER (PARTITION BY lower(code)) > 1 THEN 'CASE' END AS problem,
       count(*) AS n_marks, min(seq) AS first_seq
FROM ({REPORT_MARKS}) GROUP BY code QUALIFY problem IS NOT NULL
"""

REPORT_CHANGES = f"""
WITH versions AS (
    SELECT false AS is_new, r.* FROM exam_records r JOIN exams USING (exam_id)
    WHERE fetched_at < published_at + INTERVAL 168 HOUR
    UNION ALL
    SELECT true, * FROM exam_records WHERE student.hallticket <> ''
    QUALIFY row_number() OVER (
        PARTITION BY exam_id, student.hallticket
        ORDER BY status IS NOT DISTINCT FROM 'NO_RESULT', fetched_at DESC, seq DESC
    ) = 1
), shown AS (
    SELECT *, coalesce(student.hallticket, '') AS hallticket,
           row_number() OVER (PARTITION BY is_new, exam_id, coalesce(student.hallticket, '') ORDER BY seq) AS copy_no
    FROM versions
), firsts AS (
    SELECT is_new, m.exam_id, m.hallticket, code, first(grade ORDER BY seq, mark_pos) AS grade
    FROM ({REPORT_MARKS}) m JOIN versions USING (seq) GROUP BY ALL
), fields AS (
    SELECT is_new, exam_id, hallticket, copy_no, unnest(['student.name', 'student.father', 'result']) AS field,
           unnest([student.name, student.father, result]) AS cell
    FROM shown
    UNION ALL
    SELECT is_new, exam_id, hallticket, copy_no, 'grade_' || code, grade
    FROM shown JOIN firsts USING (is_new, exam_id, hallticket) WHERE student.hallticket IS NOT NULL
), paired AS (
    SELECT exam_id, hallticket, copy_no, field, bool_or(NOT is_new) AS in_old, bool_or(is_new) AS in_new,
           coalesce(max(cell) FILTER (NOT is_new), '') AS old_value,
           coalesce(max(cell) FILTER (is_new), '') AS new_value
    FROM fields GROUP BY ALL
)
SELECT exam_id, hallticket, copy_no, regexp_extract(hallticket, '^([0-9]+)[0-9]{{6}}$', 1) AS college,
       CASE WHEN NOT bool_or(in_old) THEN 'ADDED' WHEN NOT bool_or(in_new) THEN 'REMOVED' ELSE 'CHANGED' END AS change,
       coalesce(
           list(struct_pack(field, old_value, new_value) ORDER BY field) FILTER (old_value <> new_value), []
       ) AS cells
FROM paired GROUP BY exam_id, hallticket, copy_no HAVING change <> 'CHANGED' OR len(cells) > 0
"""
