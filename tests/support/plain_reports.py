"""List-based reference reports. Input records are in log order, with student fields flattened to the top level."""

import re
from collections import Counter

from resultframe.schemas import MARK_FIELDS, STUDENT_FIELDS
from tests.support import plain_json


def flat(row):
    return {**row, **(row["student"] or dict.fromkeys(STUDENT_FIELDS))}


def long_marks(records):
    return [
        {
            "hallticket": record["hallticket"] or "",
            **{name: (mark or {}).get(name) or "" for name in MARK_FIELDS},
        }
        for record in records
        for mark in record["marks"] or []
    ]


def first_marks(records):
    return {
        (mark.pop("hallticket"), mark["code"]): mark
        for mark in reversed(long_marks(records))
    }


def rank_codes_by_frequency(records):
    counts = Counter(mark["code"] for mark in long_marks(records))
    return sorted(counts, key=lambda code: (-counts[code], code))


def order_compact_codes(records):
    ranked = rank_codes_by_frequency(records)
    theory = [code for code in ranked if "LAB" not in code]
    return sorted(
        ranked,
        key=lambda code: (
            1
            if "LAB" in code
            else 0 if 2 * theory.index(code) + 2 <= len(theory) else 2
        ),
    )


def compute_row_positions(tickets):
    all_ints = all(
        t and re.fullmatch(" *[+-]?[0-9]+ *", t) and -(2**63) <= int(t) < 2**63
        for t in tickets
    )
    sorted_indices = sorted(
        range(len(tickets)),
        key=lambda i: (
            int(tickets[i]) if all_ints else 0,
            tickets[i] is None,
            tickets[i] or "",
        ),
    )
    return {index: position for position, index in enumerate(sorted_indices)}


def build_compact_rows(records):
    mark_lookup = first_marks(records)
    codes = order_compact_codes(records)
    positions = compute_row_positions(
        [record["hallticket"] or "" for record in records]
    )
    return [
        {
            "row_pos": positions[index],
            **{name: record[name] or "" for name in ("hallticket", "name", "father")},
            "grades": [
                mark_lookup.get((record["hallticket"], code), {"grade": ""})["grade"]
                for code in codes
            ],
            "result": record["result"] or "",
        }
        for index, record in enumerate(records)
    ]


def build_compact_report(records):
    """Return the subject codes, extra field names and report rows for parsed JSON records."""
    flat_records = [plain_json.fields(record) for record in records]
    codes = order_compact_codes(
        [plain_json.to_typed_record(record) for record in records]
    )
    extra_fields = sorted(
        {name for fields in flat_records for name in fields if name.isupper()}
        - set(codes)
    )
    rows = build_compact_rows(
        [plain_json.to_typed_record(record) for record in records]
    )
    for row, fields in zip(rows, flat_records):
        row["extras"] = [
            plain_json.to_text(fields.get(name)) or "" for name in extra_fields
        ]
    return codes, extra_fields, rows


def build_detailed_rows(records):
    mark_lookup = first_marks(records)
    codes = rank_codes_by_frequency(records)
    positions = compute_row_positions([record["hallticket"] for record in records])
    return [
        {
            "row_pos": positions[index],
            **{
                name: record[name]
                for name in (
                    "hallticket",
                    "name",
                    "father",
                    "gender",
                    "course",
                    "result",
                    "status",
                )
            },
            "subjects": [
                mark_lookup[record["hallticket"], code]
                for code in codes
                if (record["hallticket"], code) in mark_lookup
            ],
        }
        for index, record in enumerate(records)
    ]
