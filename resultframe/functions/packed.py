"""Compression and archive format detection from a file's magic bytes, and streaming decompression.

A file that cannot be fully decompressed raises one of ``FAULTS``, after yielding the chunks read before the error.
"""

import codecs
import io
import lzma
import re
import tarfile
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import pyarrow as pa

FAULTS = (
    OSError,
    EOFError,
    pa.ArrowInvalid,
    lzma.LZMAError,
    tarfile.TarError,
    zipfile.BadZipFile,
    zlib.error,
)

Decompressor = Callable[[pa.NativeFile], Iterator[bytes]]

_CHUNK_BYTES = 2**16
_LONGEST_HADOOP_CHUNK = 2**22
# zlib headers for non-default compression levels. Plain text could also start with any of these.
_TEXTLIKE_ZLIB_HEADERS = (b"\x78\x01", b"\x78\x5e", b"\x78\xda")
# The header of an LZ4 frame of independent blocks of up to 4 MB, without checksums.
_LZ4_FRAME_HEADER = b"\x04\x22\x4d\x18\x60\x70\x73"
# Magic bytes of AppleDouble files, which macOS adds to archives to store another file's attributes.
_APPLE_DOUBLE = b"\x00\x05\x16\x07"


def detect_decompressor(file: pa.NativeFile) -> Decompressor | None:
    """Return the file's decompressor, or None for a plain file. A zip or tar archive must contain exactly one file."""
    unpack = (
        _stored if _is_tar(file.read_at(tarfile.BLOCKSIZE, 0)) else _detect_codec(file)
    )
    return unpack and partial(_decompress_and_untar, unpack)


def _detect_codec(file: pa.NativeFile) -> Decompressor | None:
    header = file.read_at(16, 0)
    if header.startswith(_TEXTLIKE_ZLIB_HEADERS) and not _starts_with_text(file):
        return partial(_decompress_with_arrow, "gzip")
    matches = (
        decompressor
        for signature, decompressor in _SIGNATURES.items()
        if re.match(signature, header)
    )
    return next(matches, None) or _detect_hadoop_codec(file, header)


def _starts_with_text(file: pa.NativeFile) -> bool:
    try:
        codecs.getincrementaldecoder("utf-8")().decode(file.read_at(_CHUNK_BYTES, 0))
    except UnicodeDecodeError:
        return False
    return True


def _stored(file: pa.NativeFile) -> Iterator[bytes]:
    file.seek(0)
    return iter(partial(file.read, _CHUNK_BYTES), b"")


def _decompress_with_arrow(codec: str, file: pa.NativeFile) -> Iterator[bytes]:
    file.seek(0)
    stream = pa.CompressedInputStream(file, codec)
    while chunk := stream.read(_CHUNK_BYTES):
        yield chunk


def _decompress_xz(file: pa.NativeFile) -> Iterator[bytes]:
    """Decompress all xz streams in the file. ``lzma.open`` would silently drop data after the last readable one."""
    file.seek(0)
    decompressor = lzma.LZMADecompressor(lzma.FORMAT_XZ)
    pending = b""
    while data := pending or file.read(_CHUNK_BYTES):
        if decompressor.eof:
            data = pending = data.lstrip(b"\x00")
            if not data:
                continue
            decompressor = lzma.LZMADecompressor(lzma.FORMAT_XZ)
        yield decompressor.decompress(data, _CHUNK_BYTES)
        while not (decompressor.eof or decompressor.needs_input):
            yield decompressor.decompress(b"", _CHUNK_BYTES)
        pending = decompressor.unused_data
    if not decompressor.eof:
        raise EOFError("the file ends inside an xz stream")


def _read_zip_member(file: pa.NativeFile) -> Iterator[bytes]:
    """Stream the single file in a zip archive, ignoring directories and macOS metadata."""
    try:
        with zipfile.ZipFile(file) as archive:
            members = [
                info
                for info in archive.infolist()
                if not (info.is_dir() or info.filename.startswith("__MACOSX/"))
            ]
            if len(members) != 1:
                raise OSError(
                    f"the zip archive holds {len(members)} files instead of one"
                )
            if min(info.header_offset for info in archive.infolist()):
                raise OSError("the zip archive does not list its first file")
            with archive.open(members[0]) as member:
                yield from iter(partial(member.read, _CHUNK_BYTES), b"")
    except (RuntimeError, ValueError) as error:
        raise OSError(f"the zip archive cannot be read: {error}") from error


def _is_tar(header: bytes) -> bool:
    """Return whether the bytes start with a tar header that has the ustar magic and a valid checksum."""
    try:
        tarfile.TarInfo.frombuf(header[: tarfile.BLOCKSIZE], "utf-8", "replace")
    except tarfile.HeaderError:
        return False
    return header[257:262] == b"ustar"


def _decompress_and_untar(unpack: Decompressor, file: pa.NativeFile) -> Iterator[bytes]:
    """Stream the output of ``unpack`` or, if that output is a tar archive, the single file it contains."""
    chunks, peeked = filter(None, unpack(file)), []
    try:
        while sum(map(len, peeked)) < tarfile.BLOCKSIZE and (
            chunk := next(chunks, None)
        ):
            peeked.append(chunk)
    except FAULTS:
        yield from peeked
        raise
    yield from (
        _read_tar_member(chain(peeked, chunks))
        if _is_tar(b"".join(peeked))
        else chain(peeked, chunks)
    )


def _read_tar_member(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Stream the single file in a tar archive.

    The end-of-archive marker is validated because ``tarfile`` stops silently at a corrupt header.
    """
    stream, n_files = _ChunkStream(chunks), 0
    try:
        with tarfile.open(fileobj=stream, mode="r|") as archive:
            for member in map(
                archive.extractfile, filter(tarfile.TarInfo.isfile, archive)
            ):
                if member.peek().startswith(_APPLE_DOUBLE):
                    continue
                if (n_files := n_files + 1) > 1:
                    raise OSError("the tar archive holds several files instead of one")
                yield from iter(partial(member.read, _CHUNK_BYTES), b"")
    except ValueError as error:
        raise OSError(f"the tar archive cannot be read: {error}") from error
    while stream.read(_CHUNK_BYTES):
        pass
    if (
        not stream.last_filled
        <= archive.offset
        <= stream.n_read - 2 * tarfile.BLOCKSIZE
    ):
        raise OSError(
            "the tar archive does not end in empty blocks after its last entry"
        )
    if not n_files:
        raise OSError("the tar archive holds no file")


class _ChunkStream(io.RawIOBase):
    """File-like wrapper over non-empty chunks. Tracks the bytes consumed and the offset past the last non-zero byte."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks, self._current = chunks, io.BytesIO()
        self.n_read = self.last_filled = 0

    def readinto(self, buffer: memoryview) -> int:
        while not (n_bytes := self._current.readinto(buffer)) and (
            chunk := next(self._chunks, None)
        ):
            if unpadded := chunk.rstrip(b"\x00"):
                self.last_filled = self.n_read + len(unpadded)
            self._current, self.n_read = io.BytesIO(chunk), self.n_read + len(chunk)
        return n_bytes


def _detect_hadoop_codec(file: pa.NativeFile, header: bytes) -> Decompressor | None:
    """Detect Hadoop Snappy and LZ4 files, which have no magic bytes, by trying to decompress the first chunk."""
    if header == bytes(4):
        return partial(_decompress_hadoop_blocks, _decompress_snappy_chunk)
    uncompressed_size = int.from_bytes(header[:4])
    compressed_size = int.from_bytes(header[4:8])
    if 0 < compressed_size <= min(_LONGEST_HADOOP_CHUNK, file.size() - 8):
        for unpack_chunk in (_decompress_snappy_chunk, _decompress_lz4_chunk):
            try:
                if (
                    0
                    < len(unpack_chunk(file.read_at(compressed_size, 8)))
                    <= uncompressed_size
                ):
                    return partial(_decompress_hadoop_blocks, unpack_chunk)
            except FAULTS:
                continue
    return None


def _decompress_hadoop_blocks(
    unpack_chunk: Callable[[bytes], bytes], file: pa.NativeFile
) -> Iterator[bytes]:
    """Decompress Hadoop's block format.

    Each block is its uncompressed length followed by length-prefixed compressed chunks. There is no checksum.
    """

    def read_exactly(n_bytes: int) -> bytes:
        if n_bytes > _LONGEST_HADOOP_CHUNK or len(data := file.read(n_bytes)) < n_bytes:
            raise EOFError("a packed block is cut short")
        return data

    size = file.size()
    file.seek(0)
    while file.tell() < size:
        remaining_bytes = int.from_bytes(read_exactly(4))
        while remaining_bytes > 0:
            chunk = unpack_chunk(read_exactly(int.from_bytes(read_exactly(4))))
            if not 0 < len(chunk) <= remaining_bytes:
                raise OSError("a packed block does not have its stated length")
            remaining_bytes -= len(chunk)
            yield chunk


def _decompress_snappy_chunk(data: bytes) -> bytes:
    """Decompress a raw Snappy chunk, which starts with its uncompressed length as a varint."""
    varint = re.match(rb"[\x80-\xff]{0,3}[\x00-\x7f]|", data)[0]
    length = sum((byte & 0x7F) << 7 * index for index, byte in enumerate(varint))
    if not 0 < length <= _LONGEST_HADOOP_CHUNK:
        raise OSError("a Snappy chunk has no valid length")
    return pa.decompress(data, length, "snappy", asbytes=True)


def _decompress_lz4_chunk(data: bytes) -> bytes:
    """Decompress a raw LZ4 chunk. It does not store its uncompressed length, so wrap it in a single-block frame."""
    frame = _LZ4_FRAME_HEADER + len(data).to_bytes(4, "little") + data + bytes(4)
    return b"".join(_decompress_with_arrow("lz4", pa.BufferReader(frame)))


# Magic bytes of each format. The gzip codec also reads zlib, whose default header cannot start valid UTF-8 text.
# The parallel Zstandard compressor (pzstd) prefixes each frame with a skippable frame holding its length.
_SIGNATURES: dict[bytes, Decompressor] = {
    rb"\x1f\x8b|\x78\x9c": partial(_decompress_with_arrow, "gzip"),
    rb"BZh[1-9](?:1AY&SY|\x17rE8P\x90)": partial(_decompress_with_arrow, "bz2"),
    rb"\x28\xb5\x2f\xfd": partial(_decompress_with_arrow, "zstd"),
    rb"\x50\x2a\x4d\x18\x04\x00{3}[\x00-\xff]{4}\x28\xb5\x2f\xfd": partial(
        _decompress_with_arrow, "zstd"
    ),
    rb"\x04\x22\x4d\x18": partial(_decompress_with_arrow, "lz4"),
    rb"\xfd7zXZ\x00": _decompress_xz,
    rb"PK\x03\x04": _read_zip_member,
}
