"""Extract archives into a directory tree."""

import os
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from docketry.functions.paths import archive_year, normalize_path, top_level_dir
from docketry.operators.dedup import resolve_archive_members
from docketry.reporting import warn_about_rows
from docketry.scratch import materialize
from docketry.sources.archives import get_corrupt_archives, scan_archives
from docketry.sources.blobs import BAD_NAME_ERRORS, create_parent_dir, put
from docketry.sources.filesystem import Location
from docketry.sources.frames import flat_map_files, create_small_df
from docketry.sources.table import VersionedTable

_WRITE_RESULT_SCHEMA = (
    "archive_path STRING, file_path STRING, size_bytes BIGINT, damage STRING, sha256_hex STRING, refusal STRING, "
    "file_bytes BINARY"
)


def _get_rejection_reason(error: OSError) -> str:
    """Return the OS message for an invalid file name error. Re-raise any other error."""
    if error.errno not in BAD_NAME_ERRORS:
        raise error
    return os.strerror(error.errno)


def extract_archives(
    archives: DataFrame,
    output_dir: str,
    years: Iterable[str] = (),
    quarantine_path: str | None = None,
) -> DataFrame:
    """Extract the regular files of all complete archives to `output_dir` and return one row per file written.

    Members that could escape the output directory are skipped and links are never created. The result is independent
    of task order because conflicts are resolved before any file is written: members are deduplicated by normalized
    path, and a directory takes precedence over a file of the same name. Members whose names the file system rejects
    are stored with their bytes in the table at `quarantine_path` (default `<output_dir>.refused`). Logs warnings for
    rejected members, corrupt archives, and years (from the archives or `years`) whose directory receives no files.
    """
    spark = archives.sparkSession
    root_uri = Location(spark, output_dir).make_folder().uri

    def create_member_parent_dir(file_path: str) -> None:
        try:
            if (
                not file_path.startswith("/")
                and ".." not in file_path.split("/")
                and "\0" not in file_path
            ):
                create_parent_dir(f"{root_uri}/{os.path.normpath(file_path)}")
        except OSError as error:
            _get_rejection_reason(error)

    def write_member(
        archive_path, file_path, size_bytes, read_error, content, target_path
    ) -> Iterator[tuple]:
        digest = rejection_reason = None
        if read_error is None and (not target_path or "\0" in target_path):
            rejection_reason = "Not a file name"
        elif read_error is None:
            try:
                digest = put(content, f"{root_uri}/{target_path}")
            except OSError as error:
                rejection_reason = _get_rejection_reason(error)
        yield archive_path, file_path, size_bytes, read_error, digest, rejection_reason, rejection_reason and content

    # The deduplication shuffle acts as a barrier: all directories are created before any file is written.
    members = resolve_archive_members(
        scan_archives(archives, announce=create_member_parent_dir),
        path=normalize_path(),
    )
    target_col = normalize_path().alias("target")
    to_write = members.select(
        "archive_path", "file_path", "size_bytes", "damage", "file_bytes", target_col
    )
    write_results = materialize(
        flat_map_files(to_write, write_member, _WRITE_RESULT_SCHEMA), "extracted"
    )
    write_results = write_results.withColumn("data_year", archive_year())
    written = write_results.filter("sha256_hex IS NOT NULL")
    rejected = write_results.filter("refusal IS NOT NULL")

    quarantine_path = quarantine_path or f"{root_uri}.refused"
    if warn_about_rows(
        rejected.select("refusal", "file_path"),
        f"put into {quarantine_path} for their unusable names",
    ):
        VersionedTable(spark, quarantine_path).overwrite_partitions(
            rejected.drop("damage", "sha256_hex")
        )
    expected_years = create_small_df(
        spark, [(year,) for year in years], "year STRING"
    ).union(archives.select(archive_year()))
    written_dirs = written.select(normalize_path().alias("file_path")).select(
        top_level_dir()
    )
    warn_about_rows(get_corrupt_archives(write_results), "damaged archives")
    warn_about_rows(
        expected_years.subtract(written_dirs.distinct()),
        "years whose folder got no file",
    )
    return written.select(
        "file_path", "archive_path", "data_year", "size_bytes", "sha256_hex"
    )
