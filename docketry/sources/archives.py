"""Read gzip-compressed tar archives into DataFrames.

Gzip is not splittable, so each archive is streamed by a single task. Downstream stages shuffle its members
across the cluster.
"""

import gzip
import tarfile
import zlib
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from docketry.functions.paths import ARCHIVE_SUFFIX, archive_year
from docketry.sources.blobs import (
    Content,
    open_content,
    to_printable_name,
    decode_all_or_nothing,
)
from docketry.sources.frames import flat_map_files
from docketry.sources.tree import list_files

MEMBER_SCHEMA = (
    "archive_path STRING, member_no BIGINT, file_path STRING, size_bytes BIGINT, file_bytes BINARY, "
    "damage STRING"
)

# Text expands to several times its compressed size, so each task gets fewer input bytes.
ARCHIVE_TASK_BYTES = 32 << 20

_CORRUPTION_ERRORS = (
    tarfile.TarError,
    gzip.BadGzipFile,
    zlib.error,
    EOFError,
    ValueError,
)


class _StrictTarInfo(tarfile.TarInfo):
    """TarInfo that raises on a corrupt header, which tarfile would silently treat as the end of the archive."""

    @classmethod
    def fromtarfile(cls, archive):
        try:
            return super().fromtarfile(archive)
        except tarfile.EOFHeaderError:
            raise
        except tarfile.HeaderError as exc:
            raise tarfile.ReadError(str(exc)) from exc


def _iter_regular_files(
    content: Content, with_bytes: bool
) -> Iterator[tuple[str, int, bytes | None]]:
    with open_content(content) as compressed, gzip.GzipFile(
        fileobj=compressed, mode="rb"
    ) as decompressed:
        archive = tarfile.TarFile(
            fileobj=decompressed, tarinfo=_StrictTarInfo, encoding="utf-8"
        )
        while member := archive.next():
            archive.members.clear()
            if member.isreg():
                file_bytes = archive.extractfile(member).read() if with_bytes else None
                yield to_printable_name(member.name), member.size, file_bytes
        # Drain the stream, because the gzip checksum is only verified at EOF.
        while decompressed.read(tarfile.RECORDSIZE):
            pass


def list_archives(
    spark: SparkSession, folder: str, years: Iterable[str] | None = None
) -> DataFrame:
    """List the `.tar.gz` files under `folder` as archive_path and archive_uri, optionally filtered by year."""
    files_df = list_files(
        spark, folder, suffix=ARCHIVE_SUFFIX, task_bytes=ARCHIVE_TASK_BYTES
    )
    archives_df = files_df.selectExpr(
        "file_path AS archive_path", "file_uri AS archive_uri"
    )
    return (
        archives_df
        if years is None
        else archives_df.filter(archive_year().isin(*years))
    )


def scan_archives(
    archives_df: DataFrame,
    with_bytes: bool = True,
    announce: Callable[[str], None] | None = None,
) -> DataFrame:
    """Extract archives from a DataFrame with archive_path and either archive_bytes or archive_uri.

    Emits one row per regular file, numbered in archive order, plus one status row per archive with a null
    file_path and a `damage` value that is null or the error message. A corrupt archive emits only the status
    row, even if some members were readable. Tasks call `announce` with the path of each member they emit.
    """

    def extract_members(archive_path: str, content: Content) -> Iterator[tuple]:
        members, error_message = (), None
        try:
            members = decode_all_or_nothing(
                lambda: _iter_regular_files(content, with_bytes),
                size_of=lambda member: tarfile.BLOCKSIZE + len(member[2] or b""),
            )
        except _CORRUPTION_ERRORS as exc:
            error_message = str(exc) or type(exc).__name__
        for member_no, member in enumerate(members, start=1):
            if announce:
                announce(member[0])
            yield archive_path, member_no, *member, None
        yield archive_path, None, None, None, None, error_message

    content_column = (
        "archive_bytes" if "archive_bytes" in archives_df.columns else "archive_uri"
    )
    return flat_map_files(
        archives_df.select("archive_path", content_column),
        extract_members,
        MEMBER_SCHEMA,
    )


def get_corrupt_archives(members_df: DataFrame) -> DataFrame:
    """Return archive_path and damage for each corrupt archive in a scan result."""
    return members_df.filter(isnotnull("damage")).select("archive_path", "damage")
