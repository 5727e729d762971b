"""Executor-side file I/O for any file name, byte range and compression format. Read errors are returned as values.

Spark's built-in readers skip names that start with _ or a dot, infer compression from the extension, cannot start at
an offset, and either fail on a corrupt file or drop it silently. These helpers use PyArrow filesystems instead, which
support local and mounted directories, HDFS, S3, GCS and Azure. Paths must be fully qualified, in Hadoop's format.
"""

import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

from resultframe.functions.packed import FAULTS, detect_decompressor

DRAFTS = "_temporary"

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_PATH = re.compile(r"([^:/]+):(?://([^/]*))?(.*)", re.DOTALL)
# Splitting between two such bytes never breaks a UTF-8 character, an escape sequence or a CRLF.
_SAFE_CUT = re.compile(rb"[^\\\r](?=[^\x80-\xbf])")
_CHUNK_BYTES = 2**16

_filesystem_cache: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}


def resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    scheme, host, uri_path = _PATH.fullmatch(path).groups("")
    if (scheme, host) not in _filesystem_cache:
        _filesystem_cache[scheme, host] = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
        )
    filesystem, root = _filesystem_cache[scheme, host]
    return filesystem, root.rstrip("/") + uri_path


def entries(path: str, recursive: bool) -> Iterator[tuple]:
    """Yield (path, size, modification time, is directory) for each entry of a directory, or for a single file.

    Size is None for anything but a file, including unlistable directories. Only Hadoop writer metadata is skipped.
    """
    filesystem, native_path = resolve_path(path)
    try:
        listing = _list_directory(filesystem, native_path)
    except OSError:
        listing = [fs.FileInfo(native_path)]
    for entry in listing:
        entry_path = path + entry.path[len(native_path) :]
        is_dir = entry.type == fs.FileType.Directory
        if _is_hadoop_metadata(entry_path, entry):
            continue
        if is_dir and recursive:
            yield from entries(entry_path, recursive)
        else:
            yield entry_path, (
                entry.size if entry.is_file else None
            ), entry.mtime_ns, is_dir


def read_blocks(
    path: str,
    base_offset: int,
    size: int | None,
    start: int,
    end: int,
    block_bytes: int,
) -> Iterator[tuple]:
    """Read one task's split, roughly ``start`` to ``end``, of a file's bytes from ``base_offset`` to ``size``.

    Yields (block id, is first overall, is last overall, text, error). Block ids increase but are not consecutive.
    A compressed file is not splittable, so the task with the first split decompresses all of it.
    """
    block_id = start
    is_last_split = size is None or end >= size
    try:
        with _opened(path, size) as file:
            if decompress := detect_decompressor(file):
                chunks, should_read, is_last_split = (
                    decompress(file),
                    start == base_offset,
                    True,
                )
            else:
                low = (
                    start
                    if start == base_offset
                    else _find_split_offset(file, start, size)
                )
                high = _find_split_offset(file, end, size)
                chunks, should_read, is_last_split = (
                    _read_byte_range(file, low, high),
                    start == base_offset or low < high,
                    high == size,
                )
            for data, is_last_block in (
                split_into_blocks(chunks, block_bytes) if should_read else ()
            ):
                yield block_id, block_id == base_offset, is_last_block and is_last_split, *_decode_utf8(
                    data
                )
                block_id += 1
    except FAULTS as error:
        # The newline prevents the text before the unreadable range from merging with the text after it.
        yield block_id, block_id == base_offset, is_last_split, "\n" * (
            block_id != base_offset or not is_last_split
        ), str(error)


def split_into_blocks(
    chunks: Iterable[bytes], block_bytes: int
) -> Iterator[tuple[bytes, bool]]:
    """Yield (block, is last) for blocks of about ``block_bytes``. Buffered bytes are flushed before a read error."""
    buffer = bytearray()
    try:
        for chunk in chunks:
            search_start = len(buffer) - 1
            buffer += chunk
            while boundary := _SAFE_CUT.search(
                buffer, max(block_bytes - 1, search_start)
            ):
                yield bytes(buffer[: boundary.end()]), False
                del buffer[: boundary.end()]
                search_start = 0
    except FAULTS:
        if buffer:
            yield bytes(buffer), False
        raise
    yield bytes(buffer), True


def look_again(path: str, size: int | None, offset: int, window: int) -> tuple:
    """Return a file's fingerprint up to ``offset``, the end of its last complete line, and the fingerprint up to there.

    A compressed file is treated as having no complete lines, and a file that cannot be opened has no fingerprint.
    """
    try:
        with _opened(path, size) as file:
            line_end = (
                0 if detect_decompressor(file) else _find_last_line_end(file, size)
            )
            return (
                _compute_fingerprint(file, min(offset, size), window),
                line_end,
                _compute_fingerprint(file, line_end, window),
            )
    except FAULTS:
        return None, 0, None


def read_whole_file(path: str, size: int | None) -> Iterator[tuple[bytes]]:
    """Read all bytes of a file that is known to be small and valid. Errors are raised rather than returned."""
    with _opened(path, size) as file:
        yield (file.read(),)


def write_files(
    folder: str, get_file_name: Callable[..., str], batches: Iterable[pa.RecordBatch]
) -> Iterator:
    """Write the ``data`` column into an existing directory, starting a new file at each row where ``opens`` is set.

    Each file is staged in DRAFTS and moved once complete, so retried task attempts cannot interfere with each other.
    """
    filesystem, root = resolve_path(folder)
    temp_path = f"{root}/{DRAFTS}/{uuid.uuid4().hex}"
    filesystem.create_dir(f"{root}/{DRAFTS}")
    for file_key, segments in groupby(_pieces(batches), lambda segment: segment[0]):
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for _, data in segments:
                stream.write(data)
        path = f"{root}/{get_file_name(file_key)}"
        filesystem.create_dir(path.rpartition("/")[0])
        filesystem.move(temp_path, path)
    yield from ()


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the file key (its ``opens`` value) and the concatenated data for each output file in each batch."""
    file_key = None
    for batch in filter(len, batches):
        starts = sorted({0, *pc.indices_nonzero(batch["opens"].is_valid()).to_pylist()})
        segments = pc.binary_join(
            pa.ListArray.from_arrays(
                [*starts, len(batch)], batch["data"].cast(pa.binary())
            ),
            b"",
        )
        for start, data in zip(starts, segments):
            file_key = batch["opens"][start].as_py() or file_key
            yield file_key, data.as_buffer()


def _list_directory(filesystem: fs.FileSystem, native_path: str) -> list[fs.FileInfo]:
    info = filesystem.get_file_info(native_path)
    if info.type != fs.FileType.Directory:
        return [info]
    if not isinstance(filesystem, fs.LocalFileSystem):
        return filesystem.get_file_info(fs.FileSelector(native_path))
    # FileSelector would skip broken symlinks and fail on names that are not UTF-8.
    return filesystem.get_file_info(
        [
            f"{native_path}/{name.decode(errors='replace')}"
            for name in os.listdir(native_path.encode())
        ]
    )


def _is_hadoop_metadata(path: str, entry: fs.FileInfo) -> bool:
    """Return whether the entry is Hadoop's staging directory, an empty _SUCCESS marker or a Hadoop checksum file."""
    if not entry.is_file:
        return entry.base_name == DRAFTS
    if not re.fullmatch(r"\..+\.crc", entry.base_name):
        return entry.base_name == "_SUCCESS" and not entry.size
    try:
        with _opened(path, entry.size) as file:
            return file.read(4) == b"crc\x00"
    except OSError:
        return False


def _opened(path: str, size: int | None) -> pa.NativeFile:
    if size is None:
        raise OSError("it is neither a file nor a folder that can be listed")
    filesystem, native_path = resolve_path(path)
    return filesystem.open_input_file(native_path)


def _read_byte_range(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    while start < end:
        chunk = file.read_at(min(64 * _CHUNK_BYTES, end - start), start)
        if not chunk:
            raise OSError("the file became shorter while it was read")
        yield chunk
        start += len(chunk)


def _find_split_offset(file: pa.NativeFile, offset: int, size: int) -> int:
    """Return the first safe split point at or after ``offset``. Adjacent tasks compute the same boundary."""
    for start in range(offset - 1, size - 1, _CHUNK_BYTES):
        if boundary := _SAFE_CUT.search(
            file.read_at(min(_CHUNK_BYTES + 1, size - start), start)
        ):
            return start + boundary.end()
    return size


def _decode_utf8(data: bytes) -> tuple[str, str | None]:
    try:
        return data.decode(), None
    except UnicodeDecodeError:
        return data.decode(errors="replace"), "the text is not valid UTF-8"


def _find_last_line_end(file: pa.NativeFile, size: int) -> int:
    """Return the offset after the last complete line. A trailing CR does not count, because an LF may follow."""
    for end in range(size, 0, -_CHUNK_BYTES):
        start = max(end - _CHUNK_BYTES, 0)
        data = file.read_at(end - start, start)
        if line_end := 1 + max(
            data.rfind(b"\n"), data.rfind(b"\r", 0, size - 1 - start)
        ):
            return start + line_end
    return 0


def _compute_fingerprint(file: pa.NativeFile, end: int, window: int) -> bytes:
    length = min(window, end)
    return hashlib.sha256(
        b"%d:" % end + file.read_at(length, 0) + file.read_at(length, end - length)
    ).digest()[:16]
