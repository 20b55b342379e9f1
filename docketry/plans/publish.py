"""Publish completed datasets by copying their data files to a bucket, byte for byte, on the executors."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, concat, expr, lit, when

from docketry.errors import ValidationError, OutputExistsError
from docketry.functions.paths import is_data_file, segment_count, top_level_dir
from docketry.operators.audits import summarize_folder_health, objects_by_path
from docketry.operators.joins import Lookup
from docketry.reporting import log, warn_about_rows
from docketry.scratch import materialize
from docketry.sources.blobs import Content, fingerprint, put
from docketry.sources.bucket import Bucket
from docketry.sources.catalog import OBJECTS_SCHEMA
from docketry.sources.data_files import get_corrupt_files, read_footers
from docketry.sources.datasets import REPLACED_FOLDER
from docketry.sources.filesystem import Location
from docketry.sources.frames import flat_map_files, create_small_df
from docketry.sources.tree import (
    LISTING_SCHEMA,
    file_content_column,
    list_files,
    md5_from_uri,
    file_md5_column,
    move_files,
    file_size_column,
)


def _copy(files: DataFrame, bucket: Bucket) -> DataFrame:
    """Copy files and read each back to verify its checksum. A mismatch fails the task so that Spark retries it."""
    root_uri = Location(files.sparkSession, bucket.folder).uri

    def copy_and_verify(file_path: str, content: Content) -> Iterator[tuple]:
        source_digest = put(content, f"{root_uri}/{file_path}")
        size, target_digest = fingerprint(f"{root_uri}/{file_path}", "sha256")
        if target_digest != source_digest:
            raise OSError(f"the copy of {file_path} differs from its source")
        yield file_path, size, target_digest

    sources = files.select("file_path", file_content_column(files))
    copy_results = materialize(
        flat_map_files(
            sources,
            copy_and_verify,
            "file_path STRING, size_bytes BIGINT, sha256_hex STRING",
        ),
        "copies",
    )
    log.info("copied %d files to %s", copy_results.count(), bucket.public_prefix)
    return copy_results


def _warn_about_folders_without_data(files: DataFrame) -> None:
    folders = files.filter(segment_count() > 1).groupBy(top_level_dir().alias("folder"))
    folders_without_data = folders.agg(
        bool_or(is_data_file()).alias("has_data")
    ).filter("NOT has_data")
    warn_about_rows(folders_without_data.select("folder"), "folders without data files")


def _list_published_files(files: DataFrame, bucket: Bucket) -> DataFrame:
    """List the bucket's current data files, limited to folders that have data files in `files`."""
    spark = files.sparkSession
    bucket_folders = set(Location(spark, bucket.folder).subfolders())
    if not bucket_folders:
        return create_small_df(spark, [], LISTING_SCHEMA)
    source_folders = {
        row[0]
        for row in files.filter(is_data_file())
        .select(top_level_dir())
        .distinct()
        .collect()
    }
    return list_files(spark, bucket.folder, source_folders & bucket_folders).filter(
        is_data_file()
    )


def _find_orphaned_files(files: DataFrame, published: DataFrame) -> DataFrame:
    return published.join(files.select("file_path"), "file_path", "left_anti")


def publish(files: DataFrame, bucket: Bucket) -> DataFrame:
    """Copy every `<dataset>/<name>.parquet` in `files` and return the URI, size and SHA-256 of each copy.

    Fails before copying if a target dataset contains orphaned part files, since readers would load both versions.
    """
    _warn_about_folders_without_data(files)
    if orphan := _find_orphaned_files(
        files, _list_published_files(files, bucket)
    ).first():
        raise OutputExistsError(
            f"{bucket.public_prefix}{orphan.file_path} is part of another version; publish to replace it"
        )
    target_uri = concat(lit(bucket.public_prefix), "file_path").alias("target_uri")
    return _copy(files.filter(is_data_file()), bucket).select(
        "file_path", target_uri, "size_bytes", "sha256_hex"
    )


def republish(
    files: DataFrame, bucket: Bucket, keep_in: str | None = None
) -> DataFrame:
    """Overwrite published datasets with rebuilt versions, so each folder contains exactly the new data files.

    Orphaned part files are moved out first so the bucket never exposes duplicate rows; rerun if interrupted. They are
    backed up to `keep_in` on the same store (default `_replaced` next to the datasets). A source folder without data
    files keeps its published version. Returns object_key, action (added, replaced or deleted) and each copy's size
    and MD5.
    """
    spark = files.sparkSession
    data_files = files.filter(is_data_file())
    _warn_about_folders_without_data(files)
    existing = _list_published_files(files, bucket)
    root = Location(spark, bucket.folder)
    backup = Location(spark, keep_in or root / REPLACED_FOLDER) / uuid4().hex[:12]
    move_files(
        _find_orphaned_files(files, existing).select(
            "file_uri", concat(lit(f"{backup.uri}/"), "file_path")
        )
    )
    copy_results = _copy(data_files, bucket)

    published = _list_published_files(files, bucket).selectExpr(
        "file_path", "size_bytes AS listed_bytes"
    )
    if (
        mismatch := published.join(copy_results, "file_path", "full")
        .filter("NOT listed_bytes <=> size_bytes")
        .first()
    ):
        raise ValidationError(
            f"the bucket and the source disagree on {mismatch.file_path}"
        )
    copy_results = copy_results.withColumn(
        "md5_hex", md5_from_uri(concat(lit(f"{root.uri}/"), "file_path"))
    )
    changes = copy_results.join(
        existing.select("file_path", "file_uri"), "file_path", "full"
    ).select(
        concat(lit(bucket.key_prefix), "file_path").alias("object_key"),
        expr(
            "nvl2(file_uri, nvl2(sha256_hex, 'replaced', 'deleted'), 'added') AS action"
        ),
        "size_bytes",
        "md5_hex",
    )
    changes = materialize(changes, "changes")
    counts = changes.selectExpr(
        *(
            f"count_if(action = '{action}')"
            for action in ("added", "replaced", "deleted")
        )
    )
    log.info(
        "added %d, replaced %d and deleted %d data files; the deleted are kept in %s",
        *counts.first(),
        backup,
    )
    return changes


def resume_publish(
    files: DataFrame, bucket: Bucket, listing: DataFrame | None = None
) -> DataFrame:
    """Copy only the data files that are missing or different in the bucket, and return the action taken per file.

    Objects whose size and MD5 match in `listing` (object_key, size_bytes, md5_hex), such as a bucket inventory,
    are skipped without being downloaded. All other files are compared with their target objects, so a listing
    that predates an earlier attempt is safe to use. Actions are materialized before copying starts, so they stay
    accurate when a copy task is retried. Nothing is deleted.
    """
    spark = files.sparkSession
    data_files = files.filter(is_data_file())
    objects = create_small_df(spark, [], OBJECTS_SCHEMA) if listing is None else listing
    target_uri = concat(lit(f"{Location(spark, bucket.folder).uri}/"), "file_path")
    actions = materialize(
        data_files.select(
            "file_path",
            file_size_column(files).alias("size"),
            file_md5_column(files).alias("md5"),
        )
        .join(objects_by_path(objects, bucket.key_prefix), "file_path", "left")
        .withColumn("vouched", expr("object_size <=> size AND object_md5 <=> md5"))
        .withColumn("target_md5", md5_from_uri(when(~col("vouched"), target_uri)))
        .selectExpr(
            "file_path",
            "size",
            """CASE WHEN vouched OR target_md5 = md5 THEN 'skipped'
                    WHEN object_size IS NULL AND target_md5 IS NULL THEN 'uploaded'
                    ELSE 'replaced' END AS action""",
        ),
        "actions",
    )
    paths_to_copy = Lookup(
        actions.filter("action != 'skipped'").select("file_path"), ["file_path"]
    )
    _copy(paths_to_copy.join(data_files, "left_semi"), bucket)
    return actions.select(
        concat(lit(bucket.key_prefix), "file_path").alias("object_key"),
        "action",
        expr("if(action = 'skipped', 0, size) AS bytes_copied"),
    )


def warn_about_orphaned_files(files: DataFrame, bucket: Bucket) -> int:
    """Warn about published data files that are not in the source, since readers would load their rows too."""
    orphaned_files = _find_orphaned_files(files, _list_published_files(files, bucket))
    return warn_about_rows(
        orphaned_files.select("file_path"), "left-over data files in the bucket"
    )


def check_published(files: DataFrame, decode_pages: bool = True) -> DataFrame:
    """Count the entries, data files and rows in each dataset folder, and warn about unreadable files."""
    footers = materialize(read_footers(files, decode_pages), "footers")
    if (
        not warn_about_rows(get_corrupt_files(footers), "unreadable files")
        and files.isEmpty()
    ):
        log.warning("the listing is empty")
    return summarize_folder_health(files, footers)
