"""Readers for job inputs that infer the storage format from the path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from docketry.errors import MissingInput
from docketry.functions.paths import (
    JSON_SUFFIX,
    PARQUET_SUFFIX,
    archive_year,
    in_top_level_dirs,
)
from docketry.sources.archives import list_archives
from docketry.sources.datasets import REPLACED_FOLDER, Datasets
from docketry.sources.filesystem import Location
from docketry.sources.frames import ensure_min_partitions
from docketry.sources.tree import list_files, list_years


def is_packed(path: str) -> bool:
    """Return whether `path` refers to a packed table (Parquet with one file per row) rather than a folder of files."""
    return path.rstrip("/").endswith(PARQUET_SUFFIX)


def open_table(spark: SparkSession, path: str) -> DataFrame:
    location = Location(spark, path)
    if not location.exists():
        raise MissingInput(f"{path} does not exist")
    return spark.read.parquet(location.pattern)


def open_files(
    spark: SparkSession,
    path: str,
    years: Sequence[str] | None = None,
    suffix: str = JSON_SUFFIX,
) -> DataFrame:
    """Return the files in a tree of year folders or a packed table, optionally filtered by year."""
    if not is_packed(path):
        return list_years(spark, path, years, suffix)
    files = ensure_min_partitions(open_table(spark, path), "file_path")
    return files if years is None else files.filter(in_top_level_dirs(years))


def open_archives(
    spark: SparkSession, path: str, years: Sequence[str] | None = None
) -> DataFrame:
    """Return the archives in a folder or a packed table, optionally filtered by year."""
    if not is_packed(path):
        return list_archives(spark, path, years)
    archives = open_table(spark, path)
    return archives if years is None else archives.filter(archive_year().isin(*years))


def resolve_dataset_folders(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """Return the root path and dataset folder names for a single dataset or a folder of `<name>.parquet` datasets."""
    folder = Location(spark, path).require_folder()
    if Datasets(spark, path).values():
        return path, [name for name in folder.subfolders() if name != REPLACED_FOLDER]
    parent, _, name = folder.uri.rpartition("/")
    return f"{parent}/", [name]


def open_dataset_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files in a dataset or a folder of `<name>.parquet` datasets. Paths start with the dataset name."""
    return list_files(spark, *resolve_dataset_folders(spark, path))
