"""Raw file I/O on shared storage.

Spark cannot write raw files, and its file sources skip empty and hidden ones. These helpers use Arrow's
file systems instead (local and mounted disks, HDFS, S3, GCS, Azure) and also work inside tasks.
A *location* is a scheme, an optional authority and a plain, unencoded path, as Spark prints it.
"""

import hashlib
import io
import os
import posixpath
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import lru_cache
from typing import NamedTuple

from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import SparkSession

URI_PATTERN = re.compile(r"([a-z][a-z0-9]*):(?://([^/]*))?(.*)", re.DOTALL)
ARROW_SCHEMES = {"s3a": "s3"}
# By default, a file stream ignores files whose timestamp is a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"

# Escape anything that could allow path traversal or hide a file from Spark: a slash, colon or percent sign
# anywhere, a leading dot or underscore, and the empty name. The percent sign must be unescaped last.
PATH_ESCAPES = {"/": "%2F", ":": "%3A", ".": "%2E", "_": "%5F", "": "%00", "%": "%25"}
UNSAFE_NAME_PATTERN = re.compile(r"[/:%]|\A[._]|\A\Z")
# File names are limited to 255 bytes. A longer name is hashed, and the original is stored in a sidecar file.
LONGEST_NAME = 255
LONG_MARK = "%long-"
LONG_NAMES = "%long"
PAGE_BYTES, CACHED_PAGES = 4 * 2**20, 4

_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


class DirectoryEntry(NamedTuple):
    """Metadata of a file or folder. ``name`` is unescaped and ``modified`` is in nanoseconds."""

    name: str
    location: str
    size: int | None
    modified: int | None
    is_file: bool


class StorageError(RuntimeError):
    """A storage failure during parsing. Not an OSError, because parsers treat that as a corrupt file."""


class PagedFile(io.RawIOBase):
    """Random access to a file of any size through a small page cache. A small file takes a single request."""

    def __init__(self, size: int, read_page: Callable[[int], bytes]):
        self.size = size
        self.position = 0
        self.page = lru_cache(CACHED_PAGES)(read_page)

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = os.SEEK_SET) -> int:
        position = offset + (0, self.position, self.size)[whence]
        if position < 0:
            raise OSError("there is nothing before the start of a file")
        self.position = position
        return position

    def read(self, length: int = -1) -> bytes:
        stop = self.size if length < 0 else min(self.position + length, self.size)
        chunks = []
        while self.position < stop:
            page_no, start = divmod(self.position, PAGE_BYTES)
            chunks.append(self.page(page_no)[start : start + stop - self.position])
            self.position = min((page_no + 1) * PAGE_BYTES, stop)
        return b"".join(chunks)


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Return the fully qualified location of a path, using the cluster's default file system if it has no scheme."""
    path = os.fspath(path)
    if URI_PATTERN.fullmatch(path):
        return path.rstrip("/")
    return _default_file_system(spark) + os.path.abspath(path)


def child_location(folder: str, name: str) -> str:
    """Escape an arbitrary name and return its location in ``folder``. :func:`entries` restores the original name."""
    segment = UNSAFE_NAME_PATTERN.sub(lambda match: PATH_ESCAPES[match[0]], name)
    if len(segment.encode()) > LONGEST_NAME:
        segment = LONG_MARK + hashlib.sha256(name.encode()).hexdigest()
        write_if_absent(f"{folder}/{LONG_NAMES}/{segment}", name.encode())
    return f"{folder}/{segment}"


def exists(location: str) -> bool:
    fs, path = locate(location)
    return fs.get_file_info(path).type != FileType.NotFound


def make_folder(location: str) -> None:
    fs, path = locate(location)
    fs.create_dir(path)


def make_temp_folder(parent: str, prefix: str) -> tuple[str, Callable[[], None]]:
    """Create a uniquely named folder, and return its location and a cleanup function that deletes it."""
    location = unique_location(parent, prefix)
    fs, path = locate(location)
    fs.create_dir(path)
    return location, lambda: fs.delete_dir(path)


def unique_location(parent: str, prefix: str) -> str:
    """Return a location in ``parent`` that is unique across runs and task attempts."""
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def entries(folder: str) -> Iterator[DirectoryEntry]:
    """List a folder non-recursively. Local and mounted disks are listed lazily, other storage all at once."""
    fs, path = locate(folder)
    for segment, *metadata in (
        _scan_disk(path)
        if isinstance(fs, LocalFileSystem)
        else _list_filesystem(fs, path)
    ):
        if segment != LONG_NAMES:
            yield DirectoryEntry(
                _unescape_name(folder, segment), f"{folder}/{segment}", *metadata
            )


def folder_sizes(parent: str) -> dict[str, int]:
    """Return the size in bytes of each subfolder of ``parent`` that contains files, using one recursive listing."""
    fs, path = locate(parent)
    sizes = Counter()
    for info in fs.get_file_info(FileSelector(path, recursive=True)):
        segment, _, subpath = info.path.rpartition(f"{posixpath.basename(path)}/")[
            2
        ].partition("/")
        if info.is_file and subpath:
            sizes[f"{parent}/{segment}"] += info.size
    return sizes


@contextmanager
def open_paged(location: str) -> Iterator[PagedFile]:
    """Open a file for random access. Reads raise :class:`StorageError` if the storage fails."""
    fs, path = locate(location)
    with fs.open_input_file(path) as file:
        size = file.size()

        def read_page(page_no: int) -> bytes:
            try:
                return file.read_at(
                    min(PAGE_BYTES, size - page_no * PAGE_BYTES), page_no * PAGE_BYTES
                )
            except OSError as error:
                raise StorageError(f"{location} cannot be read") from error

        yield PagedFile(size, read_page)


def read_bytes(location: str) -> bytes:
    fs, path = locate(location)
    with fs.open_input_stream(path, compression=None) as stream:
        return stream.readall()


def read_ranges(location: str, ranges: Iterable[tuple[int, int]]) -> Iterator[bytes]:
    """Yield each ``(offset, length)`` byte range of a file without reading the rest of it."""
    fs, path = locate(location)
    with fs.open_input_file(path) as file:
        for offset, length in ranges:
            yield file.read_at(length, offset)


def write_if_absent(location: str, content: bytes) -> bool:
    """Write a file if it does not exist, and return whether it was written.

    The content goes to a temporary file that is then renamed, so a failed task leaves no partial file at the target
    and its retry skips completed files. Concurrent writers may both succeed, so they must write identical content.
    """
    if exists(location):
        return False
    fs, path = locate(location)
    folder = posixpath.dirname(path)
    fs.create_dir(folder)
    temp_path = unique_location(folder, ".writing")
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, path)
    return True


def copy_if_absent(source: str, target: str) -> bool:
    """Copy a file if the target does not exist, and return whether it was copied."""
    return not exists(target) and write_if_absent(target, read_bytes(source))


def locate(location: str) -> tuple[FileSystem, str]:
    """Resolve a location to its file system and the path within it."""
    scheme, authority, path = URI_PATTERN.fullmatch(location).groups("")
    root = f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root not in _filesystem_cache:
        _filesystem_cache[root] = FileSystem.from_uri(root)
    fs, base_path = _filesystem_cache[root]
    return fs, base_path.rstrip("/") + path


def _scan_disk(path: str) -> Iterator[tuple]:
    """List a local folder, treating a missing folder as empty and skipping files deleted during the listing."""
    with suppress(FileNotFoundError), os.scandir(path) as listing:
        for entry in listing:
            with suppress(FileNotFoundError):
                stat, is_file = entry.stat(), entry.is_file()
                yield entry.name, (
                    stat.st_size if is_file else None
                ), stat.st_mtime_ns, is_file


def _list_filesystem(fs: FileSystem, path: str) -> Iterator[tuple]:
    listing = fs.get_file_info(FileSelector(path, allow_not_found=True))
    return (
        (info.base_name, info.size, info.mtime_ns, info.is_file) for info in listing
    )


def _unescape_name(folder: str, segment: str) -> str:
    if segment.startswith(LONG_MARK) and exists(
        sidecar := f"{folder}/{LONG_NAMES}/{segment}"
    ):
        return read_bytes(sidecar).decode()
    for text, escaped in PATH_ESCAPES.items():
        segment = segment.replace(escaped, text)
    return segment


@lru_cache(maxsize=4)
def _default_file_system(spark: SparkSession) -> str:
    scheme, authority, _ = URI_PATTERN.fullmatch(
        spark.sql("SET fs.defaultFS").first().value
    ).groups("")
    return f"{scheme}://{authority}"
