"""Executor-side helpers that unzip downloaded files and split them into lines for Spark to parse.

Large members are streamed, so task memory stays bounded regardless of archive size.
"""

from __future__ import annotations

import codecs
import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle

from coverbook.task_files import locate

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_BYTES = 2**20
_BATCH_BYTES = 8 * 2**20
_BATCH_ROWS = 10_000
_HELD_BYTES = 32 * 2**20

# Exceptions raised when reading a truncated, corrupt or encrypted archive.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """A storage read failed. The error may be transient, so the task fails and is retried."""


class _StoredFile(io.RawIOBase):
    """A file wrapper that distinguishes storage failures from corrupt file contents."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + {io.SEEK_CUR: self._position, io.SEEK_END: self._size}.get(
            whence, 0
        )
        if position < 0:
            raise OSError("position before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self._size - self._position)
        try:
            data = (
                self._file.read_at(bytes_to_read, self._position)
                if bytes_to_read > 0
                else b""
            )
        except OSError as exc:
            raise StorageError(str(exc)) from exc
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        io.RawIOBase.close(self)


def open_buffered(file: pa.NativeFile) -> BinaryIO:
    """Wrap a file in a buffered reader that raises :class:`StorageError` on storage failures."""
    return io.BufferedReader(_StoredFile(file), _BLOCK_BYTES)


def _is_csv(member: zipfile.ZipInfo) -> bool:
    return member.filename.endswith(".csv")


def _read_to_end(stream: BinaryIO) -> None:
    """Read a member to EOF so that ``zipfile`` verifies its checksum."""
    while stream.read(_BLOCK_BYTES):
        pass


def _read_header(stream: BinaryIO, encoding: str) -> str | None:
    line = stream.readline().removeprefix(codecs.BOM_UTF8)
    return line.rstrip(b"\r\n").decode(encoding, "replace") if line else None


def _read_lines(stream: BinaryIO, encoding: str) -> list[bytes]:
    """Read about one block of complete lines as UTF-8 without line endings. Return [] at EOF."""
    block = stream.read(_BLOCK_BYTES) + stream.readline()
    if not block:
        return []
    if encoding != "utf-8":
        block = block.decode(encoding, "replace").encode()
    terminated_block = block if block.endswith(b"\n") else block + b"\n"
    return terminated_block.replace(b"\r\n", b"\n").split(b"\n")[:-1]


def text_blocks(stream: BinaryIO, encoding: str) -> Iterator[dict]:
    """Split a text file into blocks, each with the header so it can be parsed independently."""
    header = _read_header(stream, encoding)
    line_no = 2
    while lines := _read_lines(stream, encoding):
        yield {"header": header, "first_line_no": line_no, "lines": lines}
        line_no += len(lines)


def file_blocks(stream: BinaryIO, encoding: str) -> Iterator[dict]:
    """Yield one file-level row for a plain text file, followed by its blocks."""
    yield {}
    yield from text_blocks(stream, encoding)


def _iter_member_blocks(
    archive: zipfile.ZipFile, members: list[zipfile.ZipInfo], encoding: str
) -> Iterator[dict]:
    for member in members:
        with archive.open(member) as member_stream:
            for block in text_blocks(member_stream, encoding):
                yield {"member_name": member.filename, **block}


def archive_blocks(
    stream: BinaryIO, encoding: str, first_member_only: bool
) -> Iterator[dict]:
    """Yield one archive-level row, followed by the blocks of the archive's CSV members.

    A corrupt archive must yield no lines, even if the corruption is near its end. Blocks are
    buffered until the whole archive is verified, or decompressed again if too large to buffer.
    """
    try:
        archive = zipfile.ZipFile(stream)
        csv_members = list(filter(_is_csv, archive.infolist()))[
            : 1 if first_member_only else None
        ]
        blocks, unverified = _iter_member_blocks(archive, csv_members, encoding), set(
            archive.infolist()
        )
        if sum(member.file_size for member in csv_members) <= _HELD_BYTES:
            blocks, unverified = list(blocks), unverified - set(csv_members)
        for member in unverified:
            with archive.open(member) as member_stream:
                _read_to_end(member_stream)
    except _CORRUPT_ARCHIVE_ERRORS as exc:
        yield {"error": repr(exc)}
        return
    yield {"lacks_csv": not csv_members}
    yield from blocks


def _describe_member(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, encoding: str
) -> dict:
    metadata = {"member_name": member.filename, "size_bytes": member.file_size}
    with archive.open(member) as member_stream:
        if not _is_csv(member):
            _read_to_end(member_stream)
            return metadata
        header, data_lines = _read_header(member_stream, encoding), 0
        while lines := _read_lines(member_stream, "utf-8"):
            data_lines += len(lines) - lines.count(b"")
    return {**metadata, "header": header, "data_lines": data_lines}


def archive_members(stream: BinaryIO, encoding: str) -> list[dict]:
    """Return metadata for each member, in archive order.

    A corrupt or empty archive produces a single placeholder row with ``member_no`` 0.
    """
    try:
        archive = zipfile.ZipFile(stream)
        first_csv = next(filter(_is_csv, archive.infolist()), None)
        members = [
            {"member_no": member_no, "is_first_csv": member is first_csv}
            | _describe_member(archive, member, encoding)
            for member_no, member in enumerate(archive.infolist(), start=1)
        ]
    except _CORRUPT_ARCHIVE_ERRORS:
        members = []
    return members or [{"member_no": 0, "is_first_csv": False}]


def _open(content: pa.Scalar, path: pa.Scalar) -> BinaryIO:
    if content.is_valid:
        return io.BytesIO(content.as_py())
    filesystem, fs_path = locate(path.as_py())
    return open_buffered(filesystem.open_input_file(fs_path))


def rows_per_file(
    read: Callable[[BinaryIO], Iterator[dict]],
    schema: pa.Schema,
    files: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``read`` to each file in a partition and yield the rows in size-bounded batches."""
    rows, buffered_bytes = [], 0
    for batch in files:
        for url, content, path in zip(*batch.columns):
            with _open(content, path) as stream:
                for row in read(stream):
                    rows.append({"url": url.as_py(), **row})
                    buffered_bytes += sum(map(len, row.get("lines", ())))
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)
