"""Commands to build and update versioned tables."""

from pyspark.sql import DataFrame, SparkSession

from docketry.commands.options import ALL_YEARS, Years, resolve_years
from docketry.plans import ingest as ingesting
from docketry.plans import update
from docketry.plans import refresh as refreshing
from docketry.schema import DEFAULT_YEAR, STORED_FIELDS
from docketry.sources.datasets import Datasets, open_dataset
from docketry.sources.inputs import open_files
from docketry.sources.table import VersionedTable


def load_table(
    spark: SparkSession,
    files: str,
    table: str,
    years: Years = ALL_YEARS,
    years_per_commit: int = 4,
) -> None:
    """Ingest deduplicated records into a versioned table by year. Rerun to resume an interrupted load."""
    source_df = open_files(spark, files, resolve_years(years))
    ingesting.ingest_resumably(
        source_df, VersionedTable(spark, table), years_per_commit=years_per_commit
    )


def store(
    spark: SparkSession, dataset: str, table: str, years: Years = ALL_YEARS
) -> None:
    """Write a dataset to a versioned table, overwriting the matching year partitions."""
    VersionedTable(spark, table).overwrite_partitions(
        open_dataset(spark, dataset, resolve_years(years))
    )


def export(
    spark: SparkSession, dataset: str, output: str, years: Years = ALL_YEARS
) -> None:
    """Write the records of a table or dataset as plain yearly datasets, ready to be published."""
    Datasets(spark, output).write(
        open_dataset(spark, dataset, resolve_years(years)).selectExpr(*STORED_FIELDS)
    )


def reload_year(
    spark: SparkSession, files: str, table: str, year: str = DEFAULT_YEAR
) -> None:
    """Overwrite one year partition of a versioned table from the JSON files."""
    update.reload_year(
        VersionedTable(spark, table), open_files(spark, files, [year]), year
    )


def upsert(
    spark: SparkSession,
    files: str,
    table: str,
    set_aside: str,
    years: Years = ALL_YEARS,
) -> DataFrame:
    """Upsert JSON files into a versioned table by application number, and count the rows per merge action."""
    source_df = open_files(spark, files, resolve_years(years))
    merged_df = update.upsert(
        VersionedTable(spark, table), source_df, VersionedTable(spark, set_aside)
    )
    return merged_df.groupBy("merge_action").count()


def append_new(
    spark: SparkSession, files: str, table: str, years: Years = ALL_YEARS
) -> None:
    """Append applications to a versioned table unless they already exist in their year partition."""
    update.append_new(
        VersionedTable(spark, table), open_files(spark, files, resolve_years(years))
    )


def refresh(
    spark: SparkSession, files: str, table: str, years: Years = ALL_YEARS
) -> DataFrame:
    """Build a deduplicated table from files, or refresh it from changed files or deliveries."""
    target = VersionedTable(spark, table)
    refreshing.refresh(target, open_files(spark, files, resolve_years(years)))
    return target.records()


def compact_table(spark: SparkSession, table: str) -> None:
    """Compact the small files of a versioned table and print the directories it no longer references."""
    target = VersionedTable(spark, table)
    target.compact()
    print(*target.unused_folders(), sep="\n")
