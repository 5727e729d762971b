"""Reference implementation that parses log lines and files sequentially with the standard library."""

import json
from dataclasses import dataclass

from resultframe.schemas import MARK_FIELDS, STUDENT_FIELDS

INVALID = object()


@dataclass(frozen=True)
class JsonNumber:
    text: str


def parse(text):
    try:
        return json.loads(
            text, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except ValueError:
        return INVALID


def classify_line(line):
    if line is None or not line.strip():
        return "BLANK"
    value = parse(line.strip())
    return (
        "MALFORMED"
        if value is INVALID
        else "RECORD" if isinstance(value, dict) else "NOT_OBJECT"
    )


def dump(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{dump(name)}:{dump(member)}" for name, member in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(dump, value)) + "]"
    return (
        value.text
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def to_text(value):
    return value if value is None or isinstance(value, str) else dump(value)


def get_member(obj, name):
    return obj.get(name) if isinstance(obj, dict) else None


def extract_scalars(obj, names):
    values = {name: get_member(obj, name) for name in names}
    return {
        name: None if isinstance(value, (dict, list)) else to_text(value)
        for name, value in values.items()
    }


def to_typed_record(record):
    marks = record["marks"] if isinstance(record.get("marks"), list) else []
    return {
        **extract_scalars(record.get("student"), STUDENT_FIELDS),
        "marks": [extract_scalars(mark, MARK_FIELDS) for mark in marks],
        **extract_scalars(record, ["result", "status"]),
    }


def fields(record):
    flattened = {}
    for name, value in record.items():
        match value:
            case dict():
                flattened |= {f"{name}.{child}": value[child] for child in value}
            case str() | JsonNumber() | bool() | None:
                flattened[name] = value
    return flattened | {"hallticket": get_member(record.get("student"), "hallticket")}


def parse_record_lines(lines):
    return [parse(line.strip()) for line in lines if classify_line(line) == "RECORD"]


def load_file(body):
    """Return the file's layout, its records (None if the file is malformed) and the number of skipped items."""
    content = (body or "").strip()
    if content.startswith("["):
        layout, items = "ARRAY", parse(content)
    else:
        lines = content.replace("\r", "\n").split("\n")
        layout, items = "LINES" if content else "EMPTY", [
            parse(line.strip()) for line in lines if line.strip()
        ]
    if items is INVALID:
        return layout, None, 0
    records = [item for item in items if isinstance(item, dict)]
    return layout, records, len(items) - len(records)


def salvage_records(text):
    """Recover student records by brute-force parsing of brace-delimited substrings."""
    records, consumed_offset = [], 0
    end_offsets = [index + 1 for index, char in enumerate(text) if char == "}"]
    for start, char in enumerate(text):
        if char == "{" and start >= consumed_offset:
            for end in (end for end in end_offsets if end > start):
                value = parse(text[start:end])
                if value is not INVALID:
                    if "student" in value:
                        records.append(value)
                        consumed_offset = end
                    break
    return records
