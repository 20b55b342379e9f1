"""Resize stored datasets to a target file size in place, rewriting only undersized and oversized files.

Each task receives file URIs totaling a few times the target size, so no records are shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from docketry.errors import ValidationError
from docketry.functions.paths import top_level_dir
from docketry.reporting import log, warn_about_rows
from docketry.schema import RECORD_FIELDS
from docketry.scratch import materialize
from docketry.sources.blobs import iter_batch_rows
from docketry.sources.data_files import decode_records, read_footers, scan_data_files
from docketry.sources.datasets import REPLACED_FOLDER
from docketry.sources.filesystem import Location
from docketry.sources.parquet import write_parquet
from docketry.sources.parts import (
    TARGET_FILE_BYTES,
    group_batches_by_value,
    write_parts,
)
from docketry.sources.tree import list_files, move_files

TARGETS_PER_TASK = 8

_PART_SCHEMA = "folder STRING, file_path STRING, size_bytes BIGINT, file_uri STRING"
_MOVES_SCHEMA = "source STRING, target STRING, is_new BOOLEAN"
_STAGING_PREFIX = "_rightsizing-"


def _classify_files(footers: DataFrame, target_bytes: int) -> DataFrame:
    """Add each file's `folder`, skip `reason` (if any) and `fate` (skipped, kept or replaced)."""
    skip_reason = (
        when(isnotnull("damage"), col("damage"))
        .when(
            sort_array("column_names") != lit(sorted(RECORD_FIELDS)),
            "its columns aren't the record fields",
        )
        .when(
            F.size("retyped_columns") > 0,
            concat(lit("other types in "), array_join("retyped_columns", ", ")),
        )
    )
    is_size_in_range = col("size_bytes").between(target_bytes / 2, 2 * target_bytes)
    action = (
        when(skip_reason.isNotNull(), "skipped")
        .when(is_size_in_range, "kept")
        .otherwise("replaced")
    )
    return footers.withColumns(
        {"folder": top_level_dir(), "reason": skip_reason, "fate": action}
    )


def _merge_to_staging(
    files: DataFrame, staging_uri: str, target_bytes: int
) -> DataFrame:
    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder, uri_batches in group_batches_by_value(batches, "folder"):
            records = (
                batch
                for (uri,) in iter_batch_rows(uri_batches)
                for batch in decode_records(uri)
            )
            for name, _, size in write_parts(
                records, f"{staging_uri}/{folder}", "part", target_bytes
            ):
                path = f"{folder}/{name}"
                part = {
                    "folder": folder,
                    "file_path": path,
                    "size_bytes": size,
                    "file_uri": f"{staging_uri}/{path}",
                }
                yield pa.RecordBatch.from_pylist([part])

    splits = files.groupBy("folder").agg(
        ceil(F.sum("size_bytes") / (TARGETS_PER_TASK * target_bytes)).alias("lots")
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(splits.selectExpr("sum(lots)").first()[0] or 1, 16 * parallelism)
    partitioned = files.join(splits, "folder").repartition(
        num_tasks, "folder", pmod(xxhash64("file_path"), "lots")
    )
    sorted_files = partitioned.sortWithinPartitions("folder", "file_path").select(
        "folder", "file_uri"
    )
    return materialize(sorted_files.mapInArrow(merge_partition, _PART_SCHEMA), "parts")


def _rewritten(files: DataFrame, staging_uri: str, target_bytes: int) -> DataFrame:
    """Rewrite `files` to staging and return the new part files.

    Each task may leave a small final part, so small parts are merged again until each folder has at most one.
    """
    final_parts = []
    while True:
        parts = _merge_to_staging(files, staging_uri, target_bytes)
        is_small = col("size_bytes") < target_bytes / 2
        fragmented_folders = [
            row.folder
            for row in parts.filter(is_small)
            .groupBy("folder")
            .count()
            .filter("count > 1")
            .collect()
        ]
        needs_merge = is_small & col("folder").isin(fragmented_folders)
        final_parts.append(parts.filter(~needs_merge))
        if not fragmented_folders:
            return reduce(DataFrame.union, final_parts)
        files = parts.filter(needs_merge)


def _build_report(classified: DataFrame, parts: DataFrame) -> DataFrame:
    file_counts = (
        count_if(col("fate") == action).alias(f"files_{action}")
        for action in ("skipped", "kept", "replaced")
    )
    input_stats = classified.groupBy("folder").agg(
        *file_counts, expr("sum(if(fate = 'replaced', row_count, 0)) AS rows_read")
    )
    output_by_folder = scan_data_files(parts).groupBy(top_level_dir().alias("folder"))
    output_stats = output_by_folder.agg(
        expr("count_if(damage IS NULL) AS rows_written"),
        expr("sum(length(full_description)) AS description_chars"),
    )
    sizes = parts.groupBy("folder").agg(
        count("*").alias("files_written"),
        F.sum("size_bytes").alias("bytes_written"),
        F.max("size_bytes").alias("largest_bytes"),
    )
    return materialize(
        input_stats.join(output_stats, "folder", "left")
        .join(sizes, "folder", "left")
        .fillna(0),
        "report",
    )


def _apply_moves(staging: Location) -> None:
    """Apply the moves in a run's manifest. New files are moved first so that no rows are ever missing."""
    moves = staging.spark.read.schema(_MOVES_SCHEMA).parquet(
        (staging / "moves").pattern
    )
    for predicate in ("is_new", "NOT is_new"):
        move_files(moves.filter(predicate).select("source", "target"))


def _recover_interrupted_runs(root: Location) -> None:
    for staging in (
        root / name for name in root.subfolders() if name.startswith(_STAGING_PREFIX)
    ):
        if (staging / "decided").exists() and not (staging / "finished").exists():
            log.warning(
                "finishing the stopped run in %s, which may be removed afterwards",
                staging,
            )
            _apply_moves(staging)
            (staging / "finished").touch()


def rightsize(
    spark: SparkSession,
    root: str,
    folders: Iterable[str] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Merge files under half the target size and split those over twice it, per dataset folder under `root`.

    Files that are corrupt or don't exactly match the record schema are skipped. Datasets are not modified until the
    new files have been read back and their row counts verified. A manifest of moves is written before the swap, so
    the next run can complete it if this one is interrupted. Replaced files and the list of skipped files are retained
    in `<root>/_replaced`. Returns counts per folder.
    """
    root_dir = Location(spark, root).require_folder()
    run_id = uuid4().hex[:12]
    staging = root_dir / f"{_STAGING_PREFIX}{run_id}"
    backup_dir = root_dir / REPLACED_FOLDER / run_id
    _recover_interrupted_runs(root_dir)

    def build_file_uri(folder: Location) -> Column:
        return concat(lit(f"{folder.uri}/"), "file_path")

    footers = read_footers(list_files(spark, root, folders), decode_pages=True)
    classified = materialize(
        _classify_files(footers, target_bytes).withColumn(
            "file_uri", build_file_uri(root_dir)
        ),
        "footers",
    )
    replaced = classified.filter("fate = 'replaced'")
    skipped = classified.filter("fate = 'skipped'").select("file_path", "reason")
    if warn_about_rows(skipped, "skipped files"):
        skipped.write.json((backup_dir / "skipped").address)

    parts = _rewritten(replaced, (staging / "parts").uri, target_bytes)
    report = _build_report(classified, parts)
    if mismatch := report.filter("rows_read != rows_written").first():
        staging.store.delete(staging.path, True)
        raise ValidationError(
            f"{mismatch.folder}: read {mismatch.rows_read} rows but wrote {mismatch.rows_written}"
        )

    new_file_moves = parts.select("file_uri", build_file_uri(root_dir), lit(True))
    backup_moves = replaced.select(
        "file_uri", build_file_uri(backup_dir / "files"), lit(False)
    )
    write_parquet(
        new_file_moves.union(backup_moves).toDF("source", "target", "is_new"),
        staging / "moves",
    )
    (staging / "decided").touch()
    _apply_moves(staging)
    staging.store.delete(staging.path, True)
    return report.drop("rows_read")
