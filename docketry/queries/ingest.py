"""Ingest archives and JSON files into yearly datasets."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from docketry.functions.paths import in_top_level_dirs, top_level_dir
from docketry.operators.dedup import upsert_files
from docketry.plans import extract, ingest
from docketry.plans.release import release
from docketry.scratch import new_scratch_path
from docketry.sources.bucket import Bucket
from docketry.sources.catalog import read_raw_files, read_table
from docketry.sources.data_files import read_footers
from docketry.sources.datasets import Datasets
from docketry.sources.filesystem import Location
from docketry.sources.table import VersionedTable
from docketry.sources.tree import list_files, list_years


def create_dry_run_bucket(spark: SparkSession) -> Bucket:
    """Create a release bucket backed by an empty scratch directory."""
    return Bucket(
        "records.example", "processed", mount=new_scratch_path(spark, "bucket")
    )


def extract_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the yearly archives into a directory tree and return one row per extracted file."""
    archives = read_table(spark, tables_dir, "year_archives")
    return extract.extract_archives(archives, new_scratch_path(spark, "tree"))


def extract_with_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the primary and mirror archives into one directory tree and return one row per extracted file."""
    archives, mirror_archives = (
        read_table(spark, tables_dir, name)
        for name in ("year_archives", "mirror_archives")
    )
    return extract.extract_archives(
        archives.union(mirror_archives), new_scratch_path(spark, "tree")
    )


def ingest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every record with a final decision, preserving its source values."""
    output = new_scratch_path(spark, "datasets")
    ingest.ingest(read_raw_files(spark, tables_dir), output)
    return Datasets(spark, output).read()


def ingest_to_object_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest directly into the bucket and return counts per year."""
    return ingest.ingest_to_bucket(
        read_raw_files(spark, tables_dir), create_dry_run_bucket(spark)
    )


def commit_to_object_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest into the bucket without renames or copies and return one row per committed part file listed there."""
    bucket = create_dry_run_bucket(spark)
    root = Location(spark, bucket.folder).make_folder()
    ingest.ingest(read_raw_files(spark, tables_dir), root.address, in_place=True)
    object_key = concat(lit(bucket.key_prefix), "file_path").alias("object_key")
    parts = read_footers(list_files(spark, root.address, root.subfolders()))
    return parts.select(
        object_key, top_level_dir().alias("folder"), "row_count", "size_bytes"
    )


def ingest_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the raw files, upsert the deliveries, and re-ingest the affected years into the same output."""
    files = read_raw_files(spark, tables_dir)
    deliveries = read_table(spark, tables_dir, "file_deliveries")
    output = new_scratch_path(spark, "datasets")
    ingest.ingest(files, output)
    years = [row[0] for row in deliveries.select(top_level_dir()).distinct().collect()]
    ingest.ingest(
        upsert_files(files.filter(in_top_level_dirs(years)), deliveries),
        output,
        replace=True,
    )
    return Datasets(spark, output).read()


def ingest_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest one record per year and application number, with nulls filled."""
    output = new_scratch_path(spark, "datasets")
    ingest.ingest_with_summary(read_raw_files(spark, tables_dir), output)
    return Datasets(spark, output).read()


def ingest_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest with deduplication and return a per-year summary covering every input file."""
    files = read_raw_files(spark, tables_dir)
    return ingest.ingest_with_summary(files, new_scratch_path(spark, "datasets"))


def archives_to_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the archives into deduplicated datasets without extracting them first."""
    output = new_scratch_path(spark, "datasets")
    ingest.ingest_archives(read_table(spark, tables_dir, "year_archives"), output)
    return Datasets(spark, output).read()


def ingest_extracted_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the archives, ingest the resulting directory tree, and return a per-year run summary."""
    extract_dir = new_scratch_path(spark, "tree")
    extract.extract_archives(
        read_table(spark, tables_dir, "year_archives"), extract_dir
    )
    return ingest.ingest_with_summary(
        list_years(spark, extract_dir), new_scratch_path(spark, "datasets")
    )


def ingest_profile_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full release pipeline and return per-year statistics for the published data."""
    files = read_raw_files(spark, tables_dir)
    return release(
        files, new_scratch_path(spark, "datasets"), create_dry_run_bucket(spark)
    )


def ingest_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simulate a restart by ingesting half of the years, then resuming in a second run."""
    files = read_raw_files(spark, tables_dir)
    table_path = new_scratch_path(spark, "table")
    years_per_commit = ceil(len(ingest.count_json_files_per_year(files)) / 2) or 1
    ingest.ingest_resumably(
        files,
        VersionedTable(spark, table_path),
        years_per_commit=years_per_commit,
        max_commits=1,
    )

    table = VersionedTable(spark, table_path)
    ingest.ingest_resumably(files, table, years_per_commit=years_per_commit)
    return table.read().select(
        "data_year",
        "application_number",
        "publication_number",
        "title",
        "decision",
        "date_produced",
    )
