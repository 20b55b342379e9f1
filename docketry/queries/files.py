"""Reports on the raw JSON files, archives and file deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from docketry.operators import audits, file_reports
from docketry.plans import precheck
from docketry.schema import BULKY_FIELDS
from docketry.scratch import new_scratch_path
from docketry.sources.catalog import read_raw_files, read_table


def file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report why each JSON file is kept or dropped, and quarantine malformed files."""
    return precheck.validate_files(
        read_raw_files(spark, tables_dir), new_scratch_path(spark, "quarantine")
    )


def reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count files by year and rejection reason."""
    return file_reports.reject_reasons(read_raw_files(spark, tables_dir))


def type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the record fields with a type mismatch in each document."""
    return file_reports.type_violations(read_raw_files(spark, tables_dir))


def infer_record_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the field names and JSON types observed in the documents."""
    return file_reports.observed_schema(read_raw_files(spark, tables_dir))


def drop_fields(
    spark: SparkSession, tables_dir: str, names: Sequence[str] = BULKY_FIELDS
) -> DataFrame:
    """Return documents with a final decision, dropping the fields in `names` (the large fields by default)."""
    return file_reports.drop_fields(read_raw_files(spark, tables_dir), names)


def sample_valid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview ten valid records per year."""
    return precheck.preview(read_raw_files(spark, tables_dir))


def folder_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report file counts and sizes for each year folder."""
    return file_reports.folder_inventory(read_table(spark, tables_dir, "raw_files"))


FOLDER_INVENTORY_SQL = """
SELECT split_part(file_path, '/', 1) AS data_year, count(*) AS files, count(*) FILTER (is_json) AS json_files,
       count(*) FILTER (is_json AND file_path LIKE '%/%/%') AS nested_files,
       count(*) FILTER (is_json AND size IS NULL) AS unreadable_files,
       count(*) FILTER (is_json AND size = 0) AS empty_files,
       coalesce(sum(size) FILTER (is_json), 0)::BIGINT AS total_bytes,
       max(size) FILTER (is_json) AS largest_bytes
FROM (SELECT file_path, file_path LIKE '%.json' AS is_json, octet_length(file_bytes) AS size FROM raw_files)
GROUP BY 1
"""


def field_size_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the space used by each field."""
    return file_reports.field_sizes(read_raw_files(spark, tables_dir))


def skipped_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each file dropped by deduplication alongside the file retained instead."""
    return file_reports.skipped_duplicates(read_raw_files(spark, tables_dir))


def archive_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the status and contents of each archive."""
    return file_reports.archive_health(read_table(spark, tables_dir, "year_archives"))


def extraction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each archive member is present in the extracted directory tree."""
    archives = read_table(spark, tables_dir, "year_archives")
    return audits.extraction_audit(archives, read_raw_files(spark, tables_dir))


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the raw files with the stored applications by year and application number."""
    applications = read_table(spark, tables_dir, "applications")
    return audits.reconcile_load(read_raw_files(spark, tables_dir), applications)


def decision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report decision changes between the raw files and the latest deliveries."""
    deliveries = read_table(spark, tables_dir, "file_deliveries")
    return audits.decision_changes(read_raw_files(spark, tables_dir), deliveries)
