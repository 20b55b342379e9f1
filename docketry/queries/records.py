"""Filters and transformations for the stored applications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from docketry.operators import records
from docketry.plans import maintenance
from docketry.schema import DEFAULT_YEAR, INVENTOR_FIELDS, STRING_FIELDS
from docketry.scratch import new_scratch_path
from docketry.sources.catalog import read_table, get_table_path
from docketry.sources.datasets import Datasets, open_dataset


def decision_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the applications with a final decision."""
    return records.with_decision(read_table(spark, tables_dir, "applications"))


DECISION_FILTER_SQL = (
    "SELECT * FROM applications WHERE decision IN ('ACCEPTED', 'REJECTED')"
)


def select_year(
    spark: SparkSession, tables_dir: str, years: Sequence[str] = (DEFAULT_YEAR,)
) -> DataFrame:
    """Write all applications partitioned by year and read back only the requested years."""
    datasets = Datasets(spark, new_scratch_path(spark, "datasets"))
    datasets.write(read_table(spark, tables_dir, "applications"))
    return datasets.read(years)


SELECT_YEAR_SQL = "SELECT * FROM applications WHERE data_year = '2018'"


def lookup_application(
    spark: SparkSession,
    tables_dir: str,
    column: str = "application_number",
    value: str = "100000000",
) -> DataFrame:
    """Return all stored rows where `column` equals `value`."""
    return records.filter_by_value(
        read_table(spark, tables_dir, "applications"), column, value
    )


LOOKUP_APPLICATION_SQL = (
    "SELECT * FROM applications WHERE application_number = '100000000'"
)


def fill_empty_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the applications with nulls replaced by empty strings and arrays."""
    return records.fill_nulls(read_table(spark, tables_dir, "applications"))


FILL_EMPTY_VALUES_SQL = """
SELECT * REPLACE (
    {strings},
    [coalesce(label, '') FOR label IN coalesce(cpc_labels, [])] AS cpc_labels,
    [coalesce(label, '') FOR label IN coalesce(ipcr_labels, [])] AS ipcr_labels,
    [struct_pack({inventor}) FOR one IN coalesce(inventor_list, [])] AS inventor_list)
FROM applications
""".format(
    strings=", ".join(f"coalesce({name}, '') AS {name}" for name in STRING_FIELDS),
    inventor=", ".join(
        f"{name} := coalesce(one.{name}, '')" for name in INVENTOR_FIELDS
    ),
)


def flatten_inventors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode the inventor list into one row per application and inventor."""
    return records.inventor_rows(read_table(spark, tables_dir, "applications"))


FLATTEN_INVENTORS_SQL = """
SELECT data_year, application_number, decision, generate_subscripts(inventor_list, 1)::INT AS inventor_no,
       unnest(inventor_list, recursive := true)
FROM applications
"""


def export_json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the applications as JSON Lines and verify the output."""
    applications = read_table(spark, tables_dir, "applications")
    return maintenance.export_json(applications, new_scratch_path(spark, "json"))


def dedup_across_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate by application number, keeping one whole record from the earliest year."""
    applications = read_table(spark, tables_dir, "applications")
    return maintenance.deduplicate_dataset(
        applications, new_scratch_path(spark, "deduplicated")
    )


def validate_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the applications by the release validation rules and return the rows that fail."""
    applications = open_dataset(
        spark, get_table_path(tables_dir, "applications"), as_stored=True
    )
    valid_path = new_scratch_path(spark, "passed")
    quarantine_path = new_scratch_path(spark, "quarantine")
    return maintenance.validate_dataset(
        applications, valid_path, quarantine_path
    ).select(
        "data_year",
        "application_number",
        "publication_number",
        "decision",
        "broken_rules",
    )


VALIDATE_DATASET_SQL = """
SELECT data_year, application_number, publication_number, decision,
       [rule FOR rule IN [
           if(coalesce(application_number, '') = '', 'no_number', NULL),
           if(application_number != '' AND copies > 1, 'repeated_number', NULL),
           if(coalesce(decision, '') NOT IN ('ACCEPTED', 'REJECTED'), 'bad_decision', NULL)
       ] IF rule IS NOT NULL] AS broken_rules
FROM (SELECT *, count(*) OVER (PARTITION BY data_year, application_number) AS copies FROM applications)
WHERE len(broken_rules) > 0
"""
