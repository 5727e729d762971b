"""Synthetic test data. All people, pages and errors are fictional, and many inputs are deliberately malformed."""

import json
import random
from datetime import UTC, datetime, timedelta

from resultframe.schemas import MARK_FIELDS, STUDENT_FIELDS

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)
GRADE_SCALE = [
    {"grade": grade, "points": points, "is_pass": points > 0}
    for grade, points in {"F": 0, "AB": 0, "C": 5, "B": 6, "A": 8, "O": 10}.items()
]


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def mark(code, grade, credits="3", subject="Some Subject") -> dict:
    return {"code": code, "subject": subject, "credits": credits, "grade": grade}


def student(
    ticket, name="TEST STUDENT", father="TEST PARENT", course="BSC", gender="F"
) -> dict:
    return {
        "hallticket": ticket,
        "gender": gender,
        "name": name,
        "father": father,
        "course": course,
    }


def make_record(
    seq,
    ticket,
    *marks,
    exam_id=1,
    seconds=None,
    result="PASSED",
    status=None,
    **student_fields,
) -> dict:
    return {
        "seq": seq,
        "exam_id": exam_id,
        "fetched_at": at(seq if seconds is None else seconds),
        "student": student(ticket, **student_fields),
        "marks": list(marks),
        "result": result,
        "status": status,
    }


def make_record_line(ticket, *marks, **fields) -> str:
    return json.dumps(
        {"student": student(ticket), "marks": marks, "result": "PASSED", **fields},
        ensure_ascii=False,
    )


def page(ticket, *marks, result="PASSED", name="TEST STUDENT") -> str:
    def row(*cells) -> str:
        return "<tr>" + "".join(f"<td>{cell or ''}</td>" for cell in cells) + "</tr>\n"

    return (
        f'<html><body><table id="AutoNumber3">{row("Personal Details")}{row("Ticket", ticket, "Gender", "F")}'
        f'{row("Name", name, "Father", "TEST PARENT")}{row("Course", "Arts &amp; Science")}</table>'
        f"<TABLE ID=AutoNumber4>{row('Marks')}{row(*MARK_FIELDS)}{''.join(row(*m.values()) for m in marks)}</TABLE>"
        f"<table id='AutoNumber5'>{row('Result')}{row('Term', 'Memo', 'Outcome')}{row('I', '7', result)}</table>"
    )


def run(run_id, start, end, exam_id=1, seconds=None) -> dict:
    started_at = at(run_id if seconds is None else seconds)
    return {
        "run_id": run_id,
        "exam_id": exam_id,
        "start_ticket": start,
        "end_ticket": end,
        "started_at": started_at,
    }


def make_response(
    response_id, ticket, html, run_id=1, exam_id=1, seconds=None, status=200, error=None
) -> dict:
    return {
        "response_id": response_id,
        "run_id": run_id,
        "exam_id": exam_id,
        "hallticket": ticket,
        "fetched_at": at(response_id if seconds is None else seconds),
        "http_status": status,
        "html": html,
        "error": error,
    }


EDGE_CASE_LINES = [
    None,
    "",
    " \t\u00a0\u3000",
    "{}",
    "null",
    "17",
    '"text"',
    "[{}]",
    "NaN",
    '{"result": NaN}',
    '{"result": 01}',
    '{"result": "a",}',
    '{"a":1}]{}',
    "{'result': 'a'}",
    '{"result": "raw\ttab"}',
    '{"student": {"name": "raw\ttab"}, "marks": [], "result": null}',
    '{"student": {"name": "bad \\q escape"}, "marks": [], "result": null}',
    '{"student": {"name": "one", "name": null, "other": "x"}, "marks": [{"grade": "A", "grade": "B"}], "result": null}',
    '{"student": {"name": "\\"\\\\\\/\\b\\f\\n\\r\\t"}, "marks": [], "result": "{}", "status": null}',
    "\ufeff" + make_record_line("1"),
    "\u00a0" + make_record_line("2", mark("MTH", "A")) + "\u2003\r",
    make_record_line("3") + make_record_line("3"),
    make_record_line("4") + " # checked",
    'saved {"note": "{", "inner": '
    + make_record_line("5")
    + "} and "
    + make_record_line("6")[:-9],
    '{"student":\r{"hallticket": 7, "name": "A\u2028B \\u00e9 \\ud83d\\ude00", "father": true, "course": {"a": 1}}}',
    '{"student": "none", "marks": "none", "result": ["x"], "status": 1.50e+3}',
    '{"student": {"hallticket": "8"}, "student": {"name": "later"}, "Result": "x", "hallticket": "OLD"}',
    '{"marks": [null, 3, [], {"code": 101, "credits": 4.0, "grade": false, "note": 1}, '
    '{"code": "SGPA", "grade": "O"}]}',
    '{"student": {"hallticket": "9"}, "SGPA": 8.50, "RANK_2": null, '
    '"FEE": {"DUE": -0, "paid": true, "BY": {"k": [1, {}]}}}',
    '{"a.b": 1, "a": {"b": [ ], "c": {"z": "é \\" ", "y": 1E2}}, "TAGS": [1], "E": {}, "123": 1, "RESULT": "up"}',
    '{"student": {"hallticket": {"n": 1}}, "status": "NO_RESULT"}',
]

JSON_TOKENS = [
    *'{}[],: \n"\\',
    '"student"',
    '"a"',
    "1.0",
    "null",
    "{}",
    '{"student":1}',
]

EDGE_CASE_BODIES = [
    None,
    "",
    " \n\u00a0",
    "[]",
    "[ ]",
    "[",
    "[,]",
    "[{},]",
    "[,{}]",
    "[{} {}]",
    "[{}][{}]",
    "[{}] x",
    "[NaN]",
    f'\u00a0\n[ {make_record_line("10", mark("MTH", "A"))} ,\r\n 1, null, "{{}}", [{{}}], {make_record_line("9")} ]\n',
    f"[{make_record_line('11')}, {make_record_line('12')}, {make_record_line('13')[:30]}",
    "\ufeff[{}]",
    '\ufeff{"result": "first"}\r\n{}',
    json.dumps(json.loads(make_record_line("14", mark("MTH", "B"))), indent=1),
    f"{make_record_line('15')}\r{make_record_line('16')}\r\n\n{make_record_line('17')}\u2028{make_record_line('18')}",
    "[{}]",
    "[{}]",
    "",
    None,
]

_CODES = [
    "MTH",
    "MTH",
    "ENG",
    "ENG",
    "PHY",
    "ART",
    "CSLAB",
    "LAB-2",
    "Phylab",
    "EL.1",
    "924",
    "MTH ",
    "mth",
]
_EDGE_CASE_CODES = [
    None,
    "",
    "Result",
    "seq",
    "a`b",
    "\U0001f600",
    "\uff21",
    "hallticket",
]
_GRADES = ["F", "F", "AB", "C", "B", "A", "A", "O", "O", None, "", "a", "WH"]
_CREDITS = ["3", "3", "4", "1.5", "4.0", "2", "0", "-", " 3", "3\n", "1e1", "", None]
_NAMES = [
    "ANA LI",
    "ana  li ",
    "ANNA LI",
    "ANA LÌ",
    "BO",
    "B",
    "CY DEE",
    "CYD EE",
    "\U0001f600 LI",
    " ",
    "",
    None,
]
_EDGE_CASE_TICKETS = [
    None,
    "",
    " 7",
    "+8",
    "-3",
    "007",
    "9X",
    "1234567\n",
    "\u0661\u0662\u0663\u0664\u0665\u0666\u0667",
    "9223372036854775808",
]
_MAX_LONG = 2**63 - 1


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables at small scale, with nulls, duplicates, ties and a third of records on one ticket."""
    rng = random.Random(seed)
    exam_specs = [
        (1, "regular", 0),
        (1, "supplementary", 9),
        (2, "regular", 9),
        (4, "regular", 5),
    ]
    exams = [
        {
            "exam_id": exam_id,
            "url": "https://results.example",
            "title": "Exam",
            "term_no": term,
            "kind": kind,
            "published_at": at(seconds),
        }
        for exam_id, (term, kind, seconds) in enumerate(exam_specs, 1)
    ]
    records = _generate_records(rng)
    lines = [*EDGE_CASE_LINES, *(_to_json_line(row) for row in records[:60])]
    rng.shuffle(lines)
    bodies = [
        *EDGE_CASE_BODIES,
        "\n".join(filter(None, lines)),
        "[" + ",".join(map(_to_json_line, records[60:90])) + "]",
    ]
    bounds = [
        (8, 12),
        (10, 20),
        (21, 21),
        (95, 104),
        (8, 12),
        (23, 30),
        (5, None),
        (9, 3),
        (_MAX_LONG - 1, _MAX_LONG),
        (-2, 1),
    ]
    runs = [
        run(i, *bounds[i % len(bounds)], exam_id=1 + i // 12, seconds=rng.randrange(4))
        for i in range(16)
    ]
    return {
        "exams": exams,
        "grade_scale": GRADE_SCALE,
        "scrape_runs": runs,
        "responses": _generate_responses(rng, runs),
        "log_lines": [
            {"log_id": 77, "line_no": 1, "line": "no record in this log"},
            {"log_id": 78, "line_no": 1, "line": "\ufeff{}"},
            {"log_id": 78, "line_no": 2, "line": "{}"},
            *(
                {"log_id": rng.choice([9, 10, 10, 2**40]), "line_no": i, "line": x}
                for i, x in enumerate(lines, 1)
            ),
        ],
        "result_files": [
            {"file_id": i, "file_name": "a.json", "body": body}
            for i, body in enumerate(bodies)
        ],
        "exam_records": records,
    }


def _to_json_line(row: dict) -> str:
    status = {"status": row["status"]} if row["status"] else {}
    return json.dumps(
        {
            "student": row["student"],
            "marks": row["marks"],
            "result": row["result"],
            **status,
        }
    )


def _marks(rng: random.Random) -> list[dict]:
    return [
        mark(
            rng.choice(_EDGE_CASE_CODES if rng.random() < 0.08 else _CODES),
            rng.choice(_GRADES),
            rng.choice(_CREDITS),
            rng.choice(["Maths", 'Two, "quoted"\nlines', " back\\slash ", "", None]),
        )
        for _ in range(rng.randrange(7))
    ]


def _generate_records(rng: random.Random) -> list[dict]:
    tickets = [
        f"{college}112{roll:03d}" for college in (9, 10) for roll in range(1, 16)
    ]
    rows = []
    for seq in range(-5, 1000, 3):
        exam_id = rng.choice([1, 1, 1, 2, 3, 3, 4, 99])
        edge_case_tickets = (
            _EDGE_CASE_TICKETS[2:6] if exam_id == 3 else _EDGE_CASE_TICKETS
        )
        ticket = (
            tickets[0]
            if rng.random() < 0.33
            else rng.choice(edge_case_tickets if rng.random() < 0.2 else tickets)
        )
        student_fields = {
            "name": rng.choice(_NAMES),
            "father": rng.choice(_NAMES),
            "course": rng.choice(["BA", "ba", None]),
        }
        result = rng.choice(["PASSED", "Passed", "PROMOTED", "FAILED", "", None])
        row = make_record(
            seq,
            ticket,
            *_marks(rng),
            exam_id=exam_id,
            seconds=rng.randrange(40),
            result=result,
            **student_fields,
        )
        anomaly_draw = rng.random()
        if anomaly_draw < 0.15:
            no_result_ticket = rng.choice([ticket, str(rng.randrange(95, 125))])
            row.update(
                student={
                    **dict.fromkeys(STUDENT_FIELDS),
                    "hallticket": no_result_ticket,
                },
                marks=[],
                result=None,
                status="NO_RESULT",
            )
        elif anomaly_draw < 0.3:
            row.update(
                rng.choice(
                    [
                        {"student": None},
                        {"marks": None},
                        {"marks": [None]},
                        {"status": "NO_RESULT"},
                        {"status": ""},
                    ]
                )
            )
        elif anomaly_draw < 0.55 and rows:
            row = {**rows[-1], "seq": seq}
        rows.append(row)
    rows += [
        make_record(
            2000 + roll,
            f"11112{roll:03d}",
            mark("PHY", "F"),
            *[mark("ART", "F")][: roll % 20],
        )
        for roll in range(20)
    ]
    rows += [
        make_record(3000 + roll, f"12112{roll:03d}", mark("PHY", "O"), name=f"N{roll}")
        for roll in range(30)
    ]
    rows.append(make_record(4000, "1", exam_id=5))
    rng.shuffle(rows)
    return rows


def _generate_responses(rng: random.Random, runs: list[dict]) -> list[dict]:
    rows = []
    for response_id in range(160):
        scrape_run = rng.choice(runs)
        ticket_no = (scrape_run["start_ticket"] or 0) + rng.randrange(8)
        ticket = rng.choice(
            [*[str(ticket_no)] * 9, f"0{ticket_no}", f"{ticket_no} ", f"+{ticket_no}"]
        )
        html = page(rng.choice([*[ticket] * 6, "10", "10", ""]), *_marks(rng))
        malformed_pages = [
            None,
            "",
            html[: rng.choice([i for i, c in enumerate(html) if c == "<"])],
            html.replace("Personal", "personal"),
            html.replace(
                rng.choice(["AutoNumber3", "AutoNumber4", "AutoNumber5"]), "other"
            ),
            html.replace("</td>", "", rng.randrange(14)),
            html.replace(
                "<body>",
                "<!-- <p id=AutoNumber4> --><script>'<p id=AutoNumber3>'</script><p id=''>",
            ),
        ]
        row = make_response(
            response_id,
            ticket,
            rng.choice(malformed_pages) if rng.random() < 0.4 else html,
            run_id=rng.choice([*[scrape_run["run_id"]] * 8, None, 999]),
            exam_id=scrape_run["exam_id"],
            seconds=30 * rng.randrange(70) + rng.choice([0, 0, 1e-6]),
            status=rng.choice([200, 200, 200, 404, 500, None]),
            error=rng.choice([*[None] * 8, "", "timed out"]),
        )
        rows += [row] * (60 if response_id == 7 else rng.choice([1, 1, 2]))
    rng.shuffle(rows)
    return rows
