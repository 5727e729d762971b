"""Sheets are written, listed and read by tasks."""

import pyarrow as pa
import pytest

from resultframe.functions import file_bytes
from tests.support.made_up import mark, make_record


def test_a_file_spans_batches_and_survives_a_stopped_second_attempt(tmp_path):
    first = pa.record_batch({"opens": [["a"], None, ["b"]], "data": [b"1", b"2", b"3"]})
    second = pa.record_batch({"opens": [None, ["c"]], "data": [b"4", b"5"]})

    def stopped():
        yield first
        raise InterruptedError

    list(file_bytes.write_files(f"file:{tmp_path}", "/".join, [first, second]))
    with pytest.raises(InterruptedError):
        list(file_bytes.write_files(f"file:{tmp_path}", "/".join, stopped()))
    written = {
        path.name: path.read_bytes() for path in tmp_path.iterdir() if path.is_file()
    }
    assert written == {"a": b"12", "b": b"34", "c": b"5"}
