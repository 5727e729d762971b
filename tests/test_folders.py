"""Tests for reading folders of files. All records are synthetic, and many files are deliberately corrupted."""

import bz2
import gzip
import json
import os
import random
import re
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from resultframe.functions import file_bytes
from resultframe.sources import logs, sheets
from tests.support.made_up import mark, make_record_line
from tests.support.tables import write_files

LINES = "".join(
    make_record_line(str(number), mark("MTH", "A")) + "\n" for number in range(3_000)
).encode()


def collect_by_relative_path(df, folder, *columns):
    rows = df.select(df.columns[0], *columns).collect()
    return {
        path.removeprefix(f"file:{folder}/"): tuple(values) for path, *values in rows
    }


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("a\\\r\né😀", max_size=40), st.integers(2, 5), st.integers(1, 3))
def test_byte_ranges_cover_file_once_without_splitting_chars_escapes_or_crlf(
    tmp_path_factory, text, block_bytes, n_blocks
):
    path = tmp_path_factory.getbasetemp() / "ranges"
    size = len(text.encode())
    step = block_bytes * n_blocks
    path.write_bytes(text.encode())
    splits = [
        (start, start + step, block_bytes) for start in range(0, max(size, 1), step)
    ]
    blocks = [
        block
        for split in splits
        for block in file_bytes.read_blocks(f"file:{path}", 0, size, *split)
    ]
    block_numbers, first_flags, last_flags, texts, errors = zip(*blocks)
    assert (
        "".join(texts) == text
        and not any(errors)
        and list(block_numbers) == sorted(set(block_numbers))
    )
    assert first_flags == last_flags[::-1] == (True, *[False] * (len(blocks) - 1))
    assert not any(block_text.endswith(("\\", "\r")) for block_text in texts[:-1])


def test_invalid_utf8_does_not_affect_other_lines(spark, tmp_path):
    write_files(tmp_path, {"a.ndjson": b'{"result": "\xff"}\n\xfe\n{"result": "ok"}'})
    log_data = logs.read_log_folder(spark, str(tmp_path))
    assert [
        row.result
        for row in logs.parse_lines(log_data.lines).orderBy("line_no").collect()
    ] == ["�", None, "ok"]
    assert collect_by_relative_path(log_data.unusable_files, tmp_path, "error") == {
        "a.ndjson": ("the text is not valid UTF-8",)
    }
