"""Commands to inspect archives and JSON files and reconcile them with downstream outputs."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from docketry.commands.options import ALL_YEARS, Years, resolve_years
from docketry.functions.paths import JSON_SUFFIX
from docketry.operators import audits, file_reports, sketches
from docketry.operators.documents import extract_valid_records
from docketry.plans import precheck
from docketry.schema import BULKY_FIELDS
from docketry.sources.datasets import open_dataset
from docketry.sources.inputs import open_archives, open_files, open_table
from docketry.sources.parquet import write_parquet

FILE_REPORTS = {
    "reject-reasons": file_reports.reject_reasons,
    "type-violations": file_reports.type_violations,
    "schema": file_reports.observed_schema,
    "field-sizes": file_reports.field_sizes,
    "skipped-duplicates": file_reports.skipped_duplicates,
    "inventory": file_reports.folder_inventory,
    "preview": precheck.preview,
}


def file_report(
    spark: SparkSession,
    name: Literal[*FILE_REPORTS],
    files: str,
    years: Years = ALL_YEARS,
) -> DataFrame:
    """Run the named report on JSON files."""
    suffix = "" if name == "inventory" else JSON_SUFFIX
    return FILE_REPORTS[name](open_files(spark, files, resolve_years(years), suffix))


def validate_files(
    spark: SparkSession, files: str, quarantine: str, years: Years = ALL_YEARS
) -> DataFrame:
    """Report why each JSON file is kept or dropped, and quarantine malformed files."""
    return precheck.validate_files(
        open_files(spark, files, resolve_years(years)), quarantine
    )


def drop_fields(
    spark: SparkSession,
    files: str,
    years: Years = ALL_YEARS,
    names: Sequence[str] = BULKY_FIELDS,
) -> DataFrame:
    """Rewrite the documents that have a final decision, dropping the named fields."""
    return file_reports.drop_fields(
        open_files(spark, files, resolve_years(years)), names
    )


def archive_health(
    spark: SparkSession, archives: str, years: Years = ALL_YEARS
) -> DataFrame:
    """Detect corrupt archives and count the contents of the readable ones."""
    return file_reports.archive_health(
        open_archives(spark, archives, resolve_years(years))
    )


def audit_extraction(spark: SparkSession, archives: str, files: str) -> DataFrame:
    """Verify that a directory tree contains a byte-identical copy of every archived file."""
    return audits.extraction_audit(
        open_archives(spark, archives), open_files(spark, files, suffix="")
    )


def audit_load(
    spark: SparkSession, files: str, dataset: str, years: Years = ALL_YEARS
) -> DataFrame:
    """Reconcile JSON files with a dataset, per year and application number."""
    stored_df = open_dataset(spark, dataset, resolve_years(years))
    return audits.reconcile_load(
        open_files(spark, files, resolve_years(years)), stored_df
    )


def decision_changes(spark: SparkSession, files: str, deliveries: str) -> DataFrame:
    """Count decision changes between a directory tree and a table of later deliveries."""
    return audits.decision_changes(
        open_files(spark, files), open_table(spark, deliveries)
    )


def save_number_filter(spark: SparkSession, dataset: str, output: str) -> None:
    """Save a Bloom filter of a dataset's application numbers."""
    write_parquet(sketches.number_filter(open_dataset(spark, dataset)), output)


def screen_numbers(
    spark: SparkSession, files: str, number_filter: str, years: Years = ALL_YEARS
) -> DataFrame:
    """Use a saved Bloom filter to identify which application numbers in JSON files are definitely new."""
    incoming_df = extract_valid_records(open_files(spark, files, resolve_years(years)))
    return sketches.screen_numbers(incoming_df, open_table(spark, number_filter))
