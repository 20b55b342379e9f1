"""Exact and approximate data profiles of the stored applications."""

from pyspark.sql import DataFrame, SparkSession

from docketry.operators import profile, sketches
from docketry.operators.documents import extract_valid_records
from docketry.schema import RECORD_FIELDS
from docketry.scratch import new_scratch_path
from docketry.sources.catalog import read_raw_files, read_table, get_table_path
from docketry.sources.datasets import open_dataset
from docketry.sources.parquet import write_and_reopen


def _read_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "applications")


def _read_applications_as_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the applications with their stored schema, for reports that must describe the actual columns."""
    return open_dataset(
        spark, get_table_path(tables_dir, "applications"), as_stored=True
    )


def profile_dataset(
    spark: SparkSession, tables_dir: str, id_column: str = "application_number"
) -> DataFrame:
    """Report dataset size, column types, non-null counts, decision counts and duplicate IDs."""
    return profile.profile(_read_applications_as_stored(spark, tables_dir), id_column)


PROFILE_DATASET_SQL = """
WITH duplicated AS (
    SELECT application_number AS id, count(*) AS copies FROM applications
    WHERE id IS NOT NULL GROUP BY id HAVING copies > 1
), described AS (
    SELECT column_name AS item,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'VARCHAR[]' THEN 'array<string>'
                ELSE 'array<struct>' END AS column_type
    FROM (DESCRIBE applications)
), counted AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM applications) ON COLUMNS(*) INTO NAME item VALUE n
)
SELECT 'non_null' AS section, item, n, column_type FROM counted JOIN described USING (item)
UNION ALL SELECT 'size', 'rows', count(*), NULL FROM applications
UNION ALL SELECT 'size', 'columns', count(*), NULL FROM described
UNION ALL SELECT 'decision', decision, count(*), NULL FROM applications WHERE decision IS NOT NULL GROUP BY 2
UNION ALL SELECT 'duplicates', 'ids', count(*), NULL FROM duplicated
UNION ALL SELECT 'duplicates', 'rows', coalesce(sum(copies), 0)::BIGINT, NULL FROM duplicated
UNION ALL (SELECT 'duplicate_id', id, copies, NULL FROM duplicated ORDER BY id LIMIT 10)
"""


def head_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first five records in a deterministic order."""
    return profile.head(_read_applications(spark, tables_dir))


def id_counts(
    spark: SparkSession, tables_dir: str, id_column: str = "application_number"
) -> DataFrame:
    """Count rows by ID."""
    return profile.value_counts(_read_applications(spark, tables_dir), id_column)


ID_COUNTS_SQL = """
SELECT application_number, count(*) AS row_count FROM applications
WHERE application_number IS NOT NULL GROUP BY 1
"""


def decision_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows by decision, most frequent first."""
    return profile.sorted_value_counts(
        _read_applications(spark, tables_dir), "decision"
    )


DECISION_COUNTS_SQL = """
SELECT decision, count(*) AS row_count FROM applications
WHERE decision IS NOT NULL GROUP BY 1 ORDER BY row_count DESC, decision
"""


def duplicate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize duplicates in each candidate ID column."""
    return profile.duplicate_summary(_read_applications_as_stored(spark, tables_dir))


DUPLICATE_SUMMARY_SQL = (
    "".join(f"""
SELECT '{name}' AS id_column, true AS column_found, count(*) AS distinct_ids,
       count(*) FILTER (copies > 1) AS duplicate_ids,
       coalesce(sum(copies) FILTER (copies > 1), 0)::BIGINT AS duplicate_rows,
       coalesce(max(copies), 0) AS largest_set
FROM (SELECT count(*) AS copies FROM applications WHERE {name} IS NOT NULL GROUP BY {name})
UNION ALL """ for name in ("application_number", "publication_number", "patent_number"))
    + "SELECT 'docket_number', false, NULL, NULL, NULL, NULL"
)


def duplicate_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return two rows for each of the five lowest duplicated application numbers."""
    return profile.sample_duplicates(_read_applications(spark, tables_dir))


def duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which duplicated application numbers are exact duplicates and which fields conflict in the rest."""
    return profile.duplicate_conflicts(_read_applications(spark, tables_dir))


DUPLICATE_CONFLICTS_SQL = """
SELECT application_number, count(*) AS copies, count(DISTINCT row({fields})) AS versions,
       count(DISTINCT data_year) AS year_count,
       [name FOR name IN [{differing}] IF name IS NOT NULL] AS differing_fields
FROM applications WHERE application_number IS NOT NULL GROUP BY 1 HAVING copies > 1
""".format(
    fields=", ".join(RECORD_FIELDS),
    differing=", ".join(
        f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
        for name in sorted(RECORD_FIELDS)
    ),
)


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of string lengths and array sizes."""
    return profile.length_summary(_read_applications(spark, tables_dir))


NUMERIC_SUMMARY_SQL = "UNION ALL".join(f"""
SELECT '{name}' AS column_name, count(size) AS n, avg(size) AS mean, stddev_samp(size) AS std,
       min(size) AS minimum, quantile_cont(size, 0.25) AS p25, quantile_cont(size, 0.5) AS p50,
       quantile_cont(size, 0.75) AS p75, max(size) AS maximum
FROM (SELECT len({name}) AS size FROM applications)
""" for name in profile.MEASURED_FIELDS)


def completeness_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count null, empty and populated values by year and field."""
    return profile.completeness_by_year(_read_applications(spark, tables_dir))


COMPLETENESS_BY_YEAR_SQL = "UNION ALL".join(f"""
SELECT data_year, '{name}' AS column_name, count(*) - count({name}) AS null_count,
       count(*) FILTER (len({name}) = 0) AS empty_count, count(*) FILTER (len({name}) > 0) AS filled_count,
       filled_count / count(*) AS filled_share
FROM applications GROUP BY data_year
""" for name in RECORD_FIELDS)


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the distinct count of each string column, per year and overall."""
    return sketches.distinct_profile(_read_applications(spark, tables_dir))


def approx_frequent_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate which values have a frequency of at least 1% in their column."""
    return sketches.frequent_values(_read_applications(spark, tables_dir))


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate length quantiles of the long text fields per year."""
    return sketches.length_quantiles(_read_applications(spark, tables_dir))


def approx_already_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check application numbers from valid files against a persisted Bloom filter of those already loaded."""
    bloom_filter = sketches.number_filter(_read_applications(spark, tables_dir))
    saved_filter = write_and_reopen(
        bloom_filter, new_scratch_path(spark, "number-filter")
    )
    return sketches.screen_numbers(
        extract_valid_records(read_raw_files(spark, tables_dir)), saved_filter
    )
