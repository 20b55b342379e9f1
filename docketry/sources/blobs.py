"""Low-level file I/O for use inside Spark tasks.

Spark's file sources skip hidden and empty files and offer no control over output file names,
so tasks that list, read or copy individual files use Arrow filesystems.
"""

import errno
import hashlib
import io
import os
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from importlib import import_module
from importlib.util import find_spec
from typing import BinaryIO, TypeVar
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

CHUNK_BYTES = 8 << 20
BATCH_BYTES = 16 << 20
BATCH_ROWS = 4096
MAX_BUFFER_BYTES = 128 << 20

# A file's bytes, or an absolute URI that a task can read them from.
Content = bytes | str
Item = TypeVar("Item")
# (name, is_directory, size in bytes, modification time in microseconds)
Entry = tuple[str, bool, int | None, int]

# Error codes for a name that is too long or is used for both a file and a directory.
BAD_NAME_ERRORS = (errno.ENAMETOOLONG, errno.ENOTDIR, errno.EISDIR, errno.EEXIST)

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    root = f"{'s3' if scheme == 's3a' else scheme}://{authority}"
    if root not in _filesystem_cache:
        _filesystem_cache[root] = fs.FileSystem.from_uri(root)
    filesystem, base_path = _filesystem_cache[root]
    return filesystem, f"{base_path.rstrip('/')}/{path}"


def supports_range_listing(uri: str) -> bool:
    """Return whether `list_range` supports `uri`. It requires S3 and the optional boto3 dependency."""
    return uri.startswith(("s3://", "s3a://")) and find_spec("boto3") is not None


def list_range(
    uri: str, start_after: str = "", end_key: str | None = None
) -> Iterator[Entry]:
    """Yield S3 directory entries in the key range (`start_after`, `end_key`] in order, loading one page at a time.

    Keys are relative to the directory. Subdirectory keys have a trailing slash.
    """
    bucket, _, folder = uri.partition("://")[2].partition("/")
    prefix = f"{folder.rstrip('/')}/" if folder else ""
    paginator = import_module("boto3").client("s3").get_paginator("list_objects_v2")
    for page in paginator.paginate(
        Bucket=bucket, Prefix=prefix, Delimiter="/", StartAfter=prefix + start_after
    ):
        files = [
            (item["Key"], item["Size"], item["LastModified"].timestamp())
            for item in page.get("Contents", ())
        ]
        folders = [(item["Prefix"], 0, 0) for item in page.get("CommonPrefixes", ())]
        for full_key, size, mtime in sorted(files + folders):
            key = full_key.removeprefix(prefix)
            if end_key is not None and key > end_key:
                return
            if key > start_after and key != "/":
                yield key.removesuffix("/"), key.endswith("/"), size, round(mtime * 1e6)


def list_folder(uri: str) -> Iterator[Entry]:
    """Yield directory entries in arbitrary order. The size is None for files known to be unreadable."""
    filesystem, path = _resolve_filesystem(uri)
    if not isinstance(filesystem, fs.LocalFileSystem):
        for info in filesystem.get_file_info(fs.FileSelector(path)):
            yield info.base_name, info.type == fs.FileType.Directory, info.size, (
                info.mtime_ns or 0
            ) // 1000
        return
    # Unlike Arrow's listing, this streams entries, includes dangling symlinks and doesn't follow directory symlinks.
    with os.scandir(path) as entries:
        for entry in entries:
            if entry.is_symlink() and os.path.isdir(entry.path):
                continue
            is_readable = os.access(entry.path, os.R_OK)
            stat = entry.stat(follow_symlinks=is_readable)
            size = stat.st_size if is_readable else None
            yield to_printable_name(entry.name), entry.is_dir(
                follow_symlinks=False
            ), size, stat.st_mtime_ns // 1000


def to_printable_name(name: str) -> str:
    """Replace invalid UTF-8 bytes in a file name with U+FFFD."""
    return name.encode(errors="surrogateescape").decode(errors="replace")


def read_or_none(uri: str) -> bytes | None:
    """Return a file's bytes, or None if it is missing or access is denied. Other errors trigger a task retry."""
    filesystem, path = _resolve_filesystem(uri)
    try:
        with filesystem.open_input_file(path) as source:
            return source.read()
    except (FileNotFoundError, PermissionError):
        return None


class _StoredFile(io.RawIOBase):
    """File reader that wraps OSError in RuntimeError so decoders don't mistake a storage outage for corruption."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_filesystem(uri)
        self._uri = uri
        self._file = self._guarded(filesystem.open_input_file, path)

    def _guarded(self, operation: Callable, argument):
        try:
            return operation(argument)
        except OSError as exc:
            raise RuntimeError(f"cannot read {self._uri}") from exc

    def readinto(self, buffer) -> int:
        return self._guarded(self._file.readinto, buffer)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True


def open_content(content: Content) -> BinaryIO:
    """Open bytes or a URI as a binary stream, so stored files don't have to fit in memory."""
    if isinstance(content, bytes):
        return io.BytesIO(content)
    return io.BufferedReader(_StoredFile(content), CHUNK_BYTES)


def fingerprint(uri: str, algorithm: str) -> tuple[int, str] | None:
    """Return a file's size and hex digest, or None if it does not exist."""
    filesystem, path = _resolve_filesystem(uri)
    digest = hashlib.new(algorithm, usedforsecurity=False)
    try:
        with filesystem.open_input_file(path) as source:
            size = source.size()
            for offset in range(0, size, CHUNK_BYTES):
                digest.update(source.read(min(CHUNK_BYTES, size - offset)))
    except FileNotFoundError:
        return None
    return size, digest.hexdigest()


def _supports_directories(filesystem: fs.FileSystem) -> bool:
    return filesystem.type_name not in ("s3", "gcs")


def create_parent_dir(uri: str) -> None:
    filesystem, path = _resolve_filesystem(uri)
    if _supports_directories(filesystem):
        filesystem.create_dir(path.rpartition("/")[0])


def create(uri: str) -> pa.NativeFile:
    """Open an output stream directly at `uri`, without a temporary file."""
    create_parent_dir(uri)
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_output_stream(path, compression=None)


def put(content: Content, uri: str) -> str:
    """Write `content` to `uri` and return its SHA-256. Idempotent, so task retries are safe.

    On an object store, the object is only visible once its upload completes. On a filesystem, the data is
    written to a temporary file and renamed, so readers never see a partial file.
    """
    filesystem, path = _resolve_filesystem(uri)
    write_uri = (
        f"{uri.rpartition('/')[0]}/.{uuid4().hex}.tmp"
        if _supports_directories(filesystem)
        else uri
    )
    digest = hashlib.sha256()
    with open_content(content) as source, create(write_uri) as target:
        while chunk := source.read(CHUNK_BYTES):
            digest.update(chunk)
            target.write(chunk)
    if write_uri != uri:
        try:
            filesystem.move(_resolve_filesystem(write_uri)[1], path)
        except OSError:
            filesystem.delete_file(_resolve_filesystem(write_uri)[1])
            raise
    return digest.hexdigest()


def move(source: str, target: str) -> None:
    """Move a file within one filesystem. This is a no-op if the file has already been moved."""
    filesystem, old_path = _resolve_filesystem(source)
    new_path = _resolve_filesystem(target)[1]
    if (
        filesystem.get_file_info(old_path).is_file
        or not filesystem.get_file_info(new_path).is_file
    ):
        create_parent_dir(target)
        filesystem.move(old_path, new_path)


def decode_all_or_nothing(
    decode: Callable[[], Iterator[Item]],
    size_of: Callable[[Item], int],
    budget_bytes: int = MAX_BUFFER_BYTES,
) -> Iterable[Item]:
    """Return all items from `decode`, raising any decoding error before an item is emitted.

    Items are buffered in memory up to `budget_bytes`. Larger inputs take two passes: one to validate
    the input, discarding the items, and one to stream them.
    """
    buffer, items = [], decode()
    for item in items:
        buffer.append(item)
        budget_bytes -= size_of(item)
        if budget_bytes < 0:
            buffer.clear()
            deque(items, maxlen=0)
            return decode()
    return buffer


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group tuples into Arrow record batches, limited by row count and the total size of binary values."""

    def build_batch(buffer: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([list(column) for column in zip(*buffer)], schema=schema)

    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(len(value) for value in row if isinstance(value, bytes))
        if buffered_bytes >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
            yield build_batch(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield build_batch(buffer)
