"""Distributed listing and reading of raw file trees."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import islice, pairwise
from math import ceil
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat, lit, md5, octet_length

from docketry.functions.paths import JSON_SUFFIX, is_unsafe_path
from docketry.reporting import log, warn_about_rows
from docketry.scratch import materialize
from docketry.sources import blobs
from docketry.sources.blobs import fingerprint, read_or_none, to_batches
from docketry.sources.filesystem import Location
from docketry.sources.frames import flat_map_files, create_small_df

TASK_BYTES = 128 << 20
# Estimated cost of opening a file, in bytes read. Limits a task to about 2,000 tiny files.
OPEN_COST_BYTES = 64 << 10

# Maximum entries a task lists from an S3 folder before splitting the rest into key ranges for other tasks.
TASK_ENTRIES = 50_000
# Below this many entries, listing a local tree on the driver is faster than starting a Spark job.
SMALL_TREE_ENTRIES = 50_000

LISTING_SCHEMA = (
    "file_path STRING, size_bytes BIGINT, modified_at TIMESTAMP, file_uri STRING"
)

# Each row is either a file or a folder whose key range (`after` to `until`) has yet to be listed.
_ENTRY_SCHEMA = "file_path STRING, size_bytes BIGINT, modified_at TIMESTAMP, after STRING, until STRING"


def _split_remaining_key_range(
    keys: list[str], until: str | None
) -> Iterator[tuple[str, str | None]]:
    """Split the key space after the sorted `keys` into ranges, at prefixes built from the characters that vary."""
    last_key = keys[-1]
    prefix_len = len(commonprefix(keys))
    alphabet = sorted(
        {char for key in keys for char in key[prefix_len : prefix_len + 2]}
    )[:64]
    bounds = {
        last_key[:length] + char
        for length in range(max(prefix_len - 3, 0), prefix_len + 1)
        for char in alphabet
    }
    return pairwise(
        [
            last_key,
            *sorted(b for b in bounds if last_key < b and (until is None or b < until)),
            until,
        ]
    )


def _list_entries(
    folder: str, after: str, until: str | None, base: str, suffix: str, limit: int
) -> Iterator[tuple]:
    uri, keys = f"{base}/{folder}", []
    supports_ranges = blobs.supports_range_listing(uri)
    entries = (
        islice(blobs.list_range(uri, after, until), limit)
        if supports_ranges
        else blobs.list_folder(uri)
    )
    for name, is_folder, size, modified_at in entries:
        if supports_ranges:
            keys.append(f"{name}/" if is_folder else name)
        if is_folder or name.endswith(suffix):
            yield f"{folder}/{name}" if folder else name, size, modified_at, (
                "" if is_folder else None
            ), None
    if len(keys) == limit:
        yield from (
            (folder, None, None, *bounds)
            for bounds in _split_remaining_key_range(keys, until)
        )


def repartition_by_size(
    files: DataFrame, task_bytes: int = TASK_BYTES, total_cost: int | None = None
) -> DataFrame:
    """Repartition a file listing into partitions of about `task_bytes`, with at least one per core.

    `total_cost` is the estimated read cost in bytes. It is computed from the listing if omitted.
    """
    if total_cost is None:
        total_cost = files.selectExpr(
            f"zeroifnull(sum(size_bytes + {OPEN_COST_BYTES}))"
        ).first()[0]
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(parallelism, ceil(total_cost / task_bytes)))


def _walk_small_tree(
    folders: list[str], entries_of: Callable[..., Iterator[tuple]]
) -> list[tuple] | None:
    """List the files under `folders` on the driver, or return None once SMALL_TREE_ENTRIES is reached."""
    files = []
    pending = list(folders)
    entries_left = SMALL_TREE_ENTRIES
    while pending and entries_left:
        for file_path, size, modified_at, after, _ in islice(
            entries_of(pending.pop(), "", None), entries_left
        ):
            entries_left -= 1
            if after is None:
                files.append((file_path, size, modified_at))
            else:
                pending.append(file_path)
    return sorted(files, key=itemgetter(0)) if entries_left else None


def _walk_by_levels(
    spark: SparkSession, folders: list[str], entries_of: Callable[..., Iterator[tuple]]
) -> tuple[DataFrame, int]:
    """Walk `folders` breadth-first, with one Spark job per level. Return the files and their estimated read cost."""
    frontier = create_small_df(
        spark, [(name, None, None, "", None) for name in folders], _ENTRY_SCHEMA
    )
    levels = [frontier]
    width = len(folders)
    total_cost = 0
    while width:
        tasks = frontier.repartition(
            min(width, 4 * spark.sparkContext.defaultParallelism)
        )
        level = materialize(
            flat_map_files(
                tasks.select("file_path", "after", "until"), entries_of, _ENTRY_SCHEMA
            )
        )
        width, cost = level.selectExpr(
            "count(after)", f"sum(nvl2(after, 0, size_bytes + {OPEN_COST_BYTES}))"
        ).first()
        frontier = level.filter("after IS NOT NULL")
        total_cost = total_cost + (cost or 0)
        levels.append(level)
    return (
        reduce(DataFrame.union, levels).filter("after IS NULL").drop("after", "until"),
        total_cost,
    )


def list_files(
    spark: SparkSession,
    root: str,
    folders: Iterable[str] | None = None,
    suffix: str = "",
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Recursively list the files under `root` that end in `suffix`, including hidden and empty files.

    `folders` restricts the listing to those subfolders of `root`. Listing runs on the executors unless the tree is
    local and small. The result is materialized, so all downstream steps see the same files. Its columns are file_path
    (relative to `root`), size_bytes, modified_at and file_uri, and each partition covers about `task_bytes`.
    """
    base = Location(spark, root).require_folder().uri
    entries_of = partial(_list_entries, base=base, suffix=suffix, limit=TASK_ENTRIES)
    start_folders = [""] if folders is None else sorted(set(folders))
    local_files = (
        _walk_small_tree(start_folders, entries_of)
        if base.startswith("file:")
        else None
    )
    if local_files is None:
        files, cost = _walk_by_levels(spark, start_folders, entries_of)
    else:
        files = create_small_df(
            spark,
            local_files,
            "file_path STRING, size_bytes BIGINT, modified_at TIMESTAMP",
        )
        cost = sum((size or 0) + OPEN_COST_BYTES for _, size, _ in local_files)
    return repartition_by_size(files, task_bytes, cost).withColumn(
        "file_uri", concat(lit(f"{base}/"), "file_path")
    )


def unpack_files(files: DataFrame, folder: str) -> None:
    """Extract packed files into `folder`, skipping unsafe paths and names that the file system rejects."""
    root = Location(files.sparkSession, folder).make_folder().uri

    def write_or_reject(file_path: str, content: bytes) -> Iterator[tuple]:
        try:
            blobs.put(content, f"{root}/{file_path}")
        except OSError as error:
            if error.errno not in blobs.BAD_NAME_ERRORS:
                raise
            yield (file_path,)

    safe = files.filter(~is_unsafe_path()).select("file_path", "file_bytes")
    warn_about_rows(
        materialize(
            flat_map_files(safe, write_or_reject, "file_path STRING"), "refused"
        ),
        "unusable names",
    )


def move_files(moves: DataFrame) -> None:
    """Move files on the executors, given rows of source and target URIs. This operation is idempotent."""

    def move(source: str, target: str) -> tuple:
        blobs.move(source, target)
        return ()

    flat_map_files(moves, move, "unused INT").write.format("noop").mode("append").save()


def list_years(
    spark: SparkSession,
    root: str,
    years: Iterable[str] | None = None,
    suffix: str = JSON_SUFFIX,
) -> DataFrame:
    """Recursively list the files in the given year folders under `root`, or in all subfolders if `years` is None."""
    available = set(Location(spark, root).require_folder().subfolders())
    requested = available if years is None else set(years)
    for year in sorted(requested - available):
        log.warning("%s has no folder for the year %s", root, year)
    return list_files(spark, root, requested & available, suffix)


def _read_all(uris: Iterator[pa.Array]) -> Iterator[pa.Array]:
    schema = pa.schema([("file_bytes", pa.binary())])
    for chunk in uris:
        for batch in to_batches(
            ((read_or_none(uri),) for uri in chunk.to_pylist()), schema
        ):
            yield batch.column(0)


def with_file_bytes(files: DataFrame) -> DataFrame:
    """Add a file_bytes column to a listing, null for unreadable files. Packed files are returned unchanged.

    Operators call this as late as possible, so that filters and joins run on the listing rather than file contents.
    """
    if "file_bytes" in files.columns:
        return files
    return files.withColumn(
        "file_bytes", arrow_udf(_read_all, "binary")("file_uri")
    ).drop("file_uri")


def file_content_column(files: DataFrame) -> Column:
    """Return the column a task needs to open each file: file_bytes for packed files, otherwise file_uri."""
    return col("file_bytes" if "file_bytes" in files.columns else "file_uri")


def file_size_column(files: DataFrame) -> Column:
    """Return a column with each file's size in bytes."""
    if "file_bytes" in files.columns:
        return octet_length("file_bytes").cast("bigint")
    return col("size_bytes")


def file_md5_column(files: DataFrame) -> Column:
    """Return a column with each file's MD5, the checksum that object stores report."""
    return (
        md5("file_bytes")
        if "file_bytes" in files.columns
        else md5_from_uri(col("file_uri"))
    )


def _compute_md5_batch(uris: pa.Array) -> pa.Array:
    fingerprints = (
        fingerprint(uri, "md5") if uri else None for uri in uris.to_pylist()
    )
    return pa.array(
        [size_and_digest and size_and_digest[1] for size_and_digest in fingerprints],
        pa.string(),
    )


def md5_from_uri(uri: Column) -> Column:
    """Return the MD5 of the file at `uri`, or null if the URI is null or the file does not exist."""
    return arrow_udf(_compute_md5_batch, "string")(uri)
