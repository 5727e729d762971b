"""Tests for compression detection and decompression. Records are synthetic; many files are deliberately truncated."""

import gzip
import io
import lzma
import random
import tarfile
import zipfile
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from resultframe.functions import packed
from tests.support.made_up import mark, make_record_line
from tests.support.tables import write_files

LINES = "".join(
    make_record_line(str(ticket), mark("MTH", "A")) + "\n" for ticket in range(2_000)
).encode()


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_tar(members, tar_format=tarfile.PAX_FORMAT):
    """Build a tar archive without trailing record padding, so any truncation removes required bytes."""
    with tarfile.open(
        fileobj=(buffer := io.BytesIO()), mode="w", format=tar_format
    ) as archive:
        for name, content in members.items():
            member = tarfile.TarInfo(name)
            member.size, member.type = len(content), (
                tarfile.DIRTYPE if name.endswith("/") else tarfile.REGTYPE
            )
            archive.addfile(member, io.BytesIO(content))
    return buffer.getvalue()[: archive.offset]


SINGLE_FILE_TAR = make_tar(
    {
        "class/": b"",
        "class/._a.json": b"\x00\x05\x16\x07",
        "class/a.json": LINES,
        "other/": b"",
    }
)
TWO_FILE_TAR = make_tar({"a.json": LINES, "b.json": LINES})
MAGIC_BYTE_LOOKALIKES = [
    "",
    "x^",
    "x\x01",
    "x\u0680",
    "PK",
    "BZh9",
    "{}\n\n\x00\x00",
    "P*M\x18",
    " " * 257 + "ustar\x00" * 50,
]


def collect_load_states(loaded_files):
    return {
        row.file_id.rsplit("/", 1)[1]: (row.load_state, row.n_records)
        for row in loaded_files.states.collect()
    }


@settings(max_examples=1000, deadline=None, database=None)
@given(st.sampled_from(MAGIC_BYTE_LOOKALIKES), st.text('{}"a:\né'))
def test_text_resembling_magic_bytes_is_not_detected_as_compressed(prefix, suffix):
    assert (
        packed.detect_decompressor(pa.BufferReader((prefix + suffix).encode())) is None
    )
