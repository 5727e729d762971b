"""Schemas of the exam record and the input tables, as Spark DDL."""

STUDENT_FIELDS = ("hallticket", "gender", "name", "father", "course")
MARK_FIELDS = ("code", "subject", "credits", "grade")
RECORD_FIELDS = ("student", "marks", "result", "status")

STUDENT_TYPE = (
    "struct<hallticket:string,gender:string,name:string,father:string,course:string>"
)
MARKS_TYPE = "array<struct<code:string,subject:string,credits:string,grade:string>>"
RECORD = f"student {STUDENT_TYPE}, marks {MARKS_TYPE}, result string, status string"

# Status of the placeholder record for a ticket that has no result page on the site.
NO_RESULT = "NO_RESULT"

TABLE_SCHEMAS = {
    "exams": "exam_id bigint, url string, title string, term_no int, kind string, published_at timestamp",
    "grade_scale": "grade string, points int, is_pass boolean",
    "scrape_runs": "run_id bigint, exam_id bigint, start_ticket bigint, end_ticket bigint, started_at timestamp",
    "responses": (
        "response_id bigint, run_id bigint, exam_id bigint, hallticket string, fetched_at timestamp, "
        "http_status int, html string, error string"
    ),
    "log_lines": "log_id bigint, line_no bigint, line string",
    "result_files": "file_id bigint, file_name string, body string",
    "exam_records": f"seq bigint, exam_id bigint, fetched_at timestamp, {RECORD}",
}
