"""Filters and transformations for stored records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from docketry.functions.values import quoted, fill_nested_nulls
from docketry.schema import FINAL_DECISIONS, RECORD_FIELDS


def get_distinct_years(records: DataFrame) -> list[str]:
    """Return the distinct data_year values."""
    return [row.data_year for row in records.select("data_year").distinct().collect()]


def with_decision(
    records: DataFrame, decisions: Sequence[str] = FINAL_DECISIONS
) -> DataFrame:
    """Return the records whose decision exactly matches one of `decisions`."""
    return records.filter(col("decision").isin(*decisions))


def filter_by_value(records: DataFrame, column: str, value: str) -> DataFrame:
    """Return the records where `column` equals `value`. The predicate is pushed down to the Parquet scan."""
    return records.filter(col(quoted(column)) == value)


def fill_nulls(records: DataFrame) -> DataFrame:
    """Replace null strings with '' and null arrays with [], including inside arrays and inventor structs."""
    return records.selectExpr(
        *(
            f"{fill_nested_nulls(quoted(f.name), f.dataType)} AS {quoted(f.name)}"
            for f in records.schema
        )
    )


def inventor_rows(records: DataFrame) -> DataFrame:
    """Explode inventor_list into one row per element, with its 1-based position."""
    parent_columns = ("data_year", "application_number", "decision")
    exploded = records.selectExpr(
        *parent_columns, "posexplode(inventor_list) AS (position, inventor)"
    )
    return exploded.selectExpr(
        *parent_columns, "position + 1 AS inventor_no", "inventor.*"
    )


def as_json(records: DataFrame) -> DataFrame:
    """Return data_year and document_json, each record serialized as single-line JSON with null fields omitted."""
    json_expr = (
        f"to_json(struct({', '.join(RECORD_FIELDS)}), map('ignoreNullFields', 'true'))"
    )
    return records.selectExpr("data_year", f"{json_expr} AS document_json")
