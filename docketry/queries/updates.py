"""Incremental updates to a stored dataset."""

from pyspark.sql import DataFrame, SparkSession

from docketry.plans import update
from docketry.plans.refresh import refresh
from docketry.schema import DEFAULT_YEAR
from docketry.scratch import new_scratch_path
from docketry.sources.catalog import read_raw_files, read_table
from docketry.sources.table import VersionedTable


def _create_applications_table(spark: SparkSession, tables_dir: str) -> VersionedTable:
    table = VersionedTable(spark, new_scratch_path(spark, "table"))
    table.write(read_table(spark, tables_dir, "applications"))
    return table


def reload_year(
    spark: SparkSession, tables_dir: str, year: str = DEFAULT_YEAR
) -> DataFrame:
    """Reload one year's partition from the JSON files and return all stored applications."""
    table = _create_applications_table(spark, tables_dir)
    update.reload_year(table, read_raw_files(spark, tables_dir), year)
    return table.read()


def upsert_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the JSON files into the stored applications and return every row with its merge action."""
    table = _create_applications_table(spark, tables_dir)
    files = read_raw_files(spark, tables_dir)
    return update.upsert(
        table, files, VersionedTable(spark, new_scratch_path(spark, "set-aside"))
    )


def append_new_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append and return the records whose (year, application number) key is not yet stored."""
    table = _create_applications_table(spark, tables_dir)
    files = read_raw_files(spark, tables_dir)
    return update.append_new(table, files)


def refresh_changed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the deduplicated dataset from the raw files, then refresh it with the deliveries."""
    table = VersionedTable(spark, new_scratch_path(spark, "table"))
    refresh(table, read_raw_files(spark, tables_dir))
    refresh(table, read_table(spark, tables_dir, "file_deliveries"))
    return table.records().select(
        "data_year",
        "application_number",
        "file_path",
        "delivery_id",
        "decision",
        "title",
    )
