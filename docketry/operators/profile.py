"""Profiling for stored datasets: size, value distributions, completeness and duplicates."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count_distinct,
    desc,
    get,
    lit,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from docketry.functions.values import field_hash, literal, quoted, type_label
from docketry.operators.dedup import top_n_per_key_two_stage
from docketry.operators.joins import Lookup
from docketry.reporting import log
from docketry.schema import LIST_TYPES, FREE_TEXT_FIELDS, RECORD_FIELDS

HEAD_ORDER = ("data_year", "application_number", "publication_number", "title")
CANDIDATE_IDS = (
    "application_number",
    "publication_number",
    "patent_number",
    "docket_number",
)
MEASURED_FIELDS = (*FREE_TEXT_FIELDS, *LIST_TYPES)


def value_counts(rows: DataFrame, column: str = "application_number") -> DataFrame:
    """Count rows per non-null value of `column`."""
    value = col(quoted(column))
    return (
        rows.filter(value.isNotNull())
        .groupBy(value)
        .agg(F.count("*").alias("row_count"))
    )


def sorted_value_counts(rows: DataFrame, column: str) -> DataFrame:
    """Return `value_counts` sorted by descending count, then by value."""
    return value_counts(rows, column).orderBy(desc("row_count"), quoted(column))


def _find_duplicate_ids(rows: DataFrame, id_column: str) -> DataFrame:
    return value_counts(rows, id_column).toDF("id", "copies").filter("copies > 1")


def profile(
    rows: DataFrame, id_column: str = "application_number", max_ids: int = 10
) -> DataFrame:
    """Report size, column types, non-null counts, decisions and duplicate ids as (section, item, n) rows.

    A section whose column is missing is skipped with a warning. Only one of the scans reads all columns.
    """
    metrics = [
        "'size', 'rows', count(*), NULL",
        f"'size', 'columns', {len(rows.columns)}L, NULL",
    ]
    metrics += [
        f"'non_null', {literal(field.name)}, count({quoted(field.name)}), {literal(type_label(field.dataType))}"
        for field in rows.schema
    ]
    sections = [
        rows.selectExpr(
            f"stack({len(metrics)}, {', '.join(metrics)}) AS (section, item, n, column_type)"
        )
    ]

    if "decision" in rows.columns:
        decisions = value_counts(rows, "decision")
        sections.append(
            decisions.selectExpr("'decision'", "string(decision)", "row_count", "NULL")
        )
    else:
        log.warning("the dataset has no column decision, so decisions are not counted")

    if id_column in rows.columns:
        duplicate_ids = _find_duplicate_ids(rows, id_column)
        totals = duplicate_ids.selectExpr(
            "stack(2, 'ids', count(*), 'rows', coalesce(sum(copies), 0))"
        )
        sample_ids = duplicate_ids.orderBy("id").limit(max_ids)
        sections.append(totals.selectExpr("'duplicates'", "*", "NULL"))
        sections.append(
            sample_ids.selectExpr("'duplicate_id'", "string(id)", "copies", "NULL")
        )
    else:
        log.warning(
            "the dataset has no column %s, so duplicates are not checked", id_column
        )
    return reduce(DataFrame.union, sections)


def head(
    rows: DataFrame, count: int = 5, order: Sequence[str] = HEAD_ORDER
) -> DataFrame:
    """Return the first `count` rows, sorted by the `order` columns that exist (nulls last) and numbered by row_no.

    The top keys are found by reading only the sort columns. They are then used to filter the full-row scan,
    which can skip nearly all of the long text values.
    """
    keys = [col(quoted(name)) for name in order if name in rows.columns]
    sort_order = [key.asc_nulls_last() for key in keys]
    if keys:
        top_keys = rows.select(*keys).orderBy(*sort_order).take(count)
        for key, values in zip(keys, zip(*top_keys)):
            in_top_keys = key.isin(*{value for value in values if value is not None})
            rows = rows.filter(
                in_top_keys | key.isNull() if None in values else in_top_keys
            )
        rows = rows.orderBy(*sort_order)
    row_number = F.row_number().over(Window.orderBy(*sort_order or [lit(0)]))
    return rows.limit(count).select(row_number.alias("row_no"), "*")


def sample_duplicates(
    rows: DataFrame,
    id_column: str = "application_number",
    max_ids: int = 5,
    per_id: int = 2,
) -> DataFrame:
    """Return up to `per_id` full rows for each of the smallest duplicate ids, with the count of ids omitted."""
    duplicate_ids = _find_duplicate_ids(rows, id_column)
    total = duplicate_ids.selectExpr("count(*)").scalar()
    sample_ids = (
        duplicate_ids.orderBy("id").limit(max_ids).withColumn("total", total).collect()
    )

    identifier = col(quoted(id_column))
    copies = coalesce(
        *(when(identifier == row.id, row.copies) for row in sample_ids), lit(0)
    )
    candidates = rows.filter(identifier.isin(*(row.id for row in sample_ids)))
    content_hash = xxhash64(
        identifier, *(quoted(name) for name, dtype in rows.dtypes if dtype == "string")
    )
    samples = top_n_per_key_two_stage(
        candidates, [identifier], [content_hash], per_id, "sample_no"
    )
    return (
        samples.orderBy(identifier, "sample_no")
        .limit(max_ids * per_id)
        .select(
            "sample_no",
            copies.cast("bigint").alias("copies"),
            lit(sample_ids[0].total - len(sample_ids) if sample_ids else 0)
            .cast("bigint")
            .alias("more_ids"),
            *map(quoted, rows.columns),
        )
    )


def duplicate_summary(
    rows: DataFrame, id_columns: Sequence[str] = CANDIDATE_IDS
) -> DataFrame:
    """Compute duplicate metrics for each candidate id column in a single scan. Missing columns get nulls."""
    id_exprs = (
        f"string({quoted(name) if name in rows.columns else 'NULL'})"
        for name in id_columns
    )
    # Add a null placeholder id per column so that columns with no values still appear in the output.
    placeholders = rows.sparkSession.range(len(id_columns), numPartitions=1).selectExpr(
        "int(id)", "NULL", "NULL"
    )
    id_counts = (
        rows.selectExpr(f"posexplode(array({', '.join(id_exprs)})) AS (column_no, id)")
        .filter("id IS NOT NULL")
        .groupBy("column_no", "id")
        .agg(F.count("*").alias("copies"))
        .union(placeholders)
    )
    metrics = {
        "distinct_ids": "count(copies)",
        "duplicate_ids": "count_if(copies > 1)",
        "duplicate_rows": "sum(if(copies > 1, copies, 0))",
        "largest_set": "coalesce(max(copies), 0)",
    }
    name = get(lit(list(id_columns)), "column_no")
    column_exists = name.isin(*rows.columns)
    return (
        id_counts.groupBy("column_no")
        .agg(
            name.alias("id_column"),
            column_exists.alias("column_found"),
            *(
                when(column_exists, F.expr(expr)).alias(label)
                for label, expr in metrics.items()
            ),
        )
        .drop("column_no")
    )


def duplicate_conflicts(records: DataFrame) -> DataFrame:
    """For each duplicate application number, count its versions and years and list the fields that differ.

    Fields are compared by 64-bit hashes to avoid shuffling long text values.
    """
    non_null_records = records.filter("application_number IS NOT NULL")
    duplicate_keys = (
        non_null_records.groupBy("application_number")
        .agg(
            F.count("*").alias("copies"),
            count_distinct("data_year").alias("year_count"),
        )
        .filter("copies > 1")
    )
    compared_fields = sorted(set(RECORD_FIELDS) - {"application_number"})
    hashed = non_null_records.selectExpr(
        "application_number",
        *(f"{field_hash(name)} AS {name}" for name in compared_fields),
    )
    diff_exprs = (
        f"if(min({name}) < max({name}), '{name}', NULL)" for name in compared_fields
    )
    return (
        Lookup(duplicate_keys, ["application_number"])
        .join(hashed, "inner")
        .distinct()
        .groupBy("application_number", "copies", "year_count")
        .agg(
            F.count("*").alias("versions"),
            F.expr(f"array({', '.join(diff_exprs)}) AS names"),
        )
        .withColumn("differing_fields", array_compact("names"))
        .select(
            "application_number", "copies", "versions", "year_count", "differing_fields"
        )
    )


def length_summary(
    rows: DataFrame, columns: Sequence[str] = MEASURED_FIELDS
) -> DataFrame:
    """Compute summary statistics for string lengths and array sizes, with exact quartiles.

    Rows are first aggregated into a histogram, so quartile memory scales with distinct lengths, not row count.
    """
    array_columns = {
        field.name for field in rows.schema if isinstance(field.dataType, ArrayType)
    }
    length_exprs = (
        f"bigint({'array_size' if name in array_columns else 'length'}({quoted(name)}))"
        for name in columns
    )
    placeholders = rows.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "NULL", "0L"
    )
    histogram = (
        rows.selectExpr(
            f"posexplode(array({', '.join(length_exprs)})) AS (column_no, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("times"))
        .union(placeholders)
    )
    column_window = Window.partitionBy("column_no")
    mean = try_divide(
        F.sum(F.expr("double(value) * times")).over(column_window),
        F.sum("times").over(column_window),
    )
    return (
        histogram.withColumn("mean", mean)
        .groupBy("column_no", "mean")
        .agg(
            F.sum("times").alias("n"),
            F.expr("sum(times * pow(value - mean, 2)) AS squares"),
            F.min("value").alias("minimum"),
            F.expr("percentile(value, array(0.25, 0.5, 0.75), times) AS quartiles"),
            F.max("value").alias("maximum"),
        )
        .selectExpr(
            f"array({', '.join(map(literal, columns))})[column_no] AS column_name",
            "n",
            "mean",
            "if(n > 1, sqrt(squares / (n - 1)), NULL) AS std",
            "minimum",
            "quartiles[0] AS p25",
            "quartiles[1] AS p50",
            "quartiles[2] AS p75",
            "maximum",
        )
    )


def completeness_by_year(records: DataFrame) -> DataFrame:
    """Count the null, empty and populated values of every record field per year, in a single aggregation."""
    count_exprs = (
        f"'{name}', count_if({name} IS NULL), "
        f"count_if({'array_size' if name in LIST_TYPES else 'octet_length'}({name}) = 0)"
        for name in RECORD_FIELDS
    )
    stack_expr = f"stack({len(RECORD_FIELDS)}, {', '.join(count_exprs)}) AS (column_name, null_count, empty_count)"
    return (
        records.groupBy("data_year")
        .agg(F.expr(stack_expr), F.count("*").alias("total"))
        .selectExpr("*", "total - null_count - empty_count AS filled_count")
        .selectExpr("* EXCEPT (total)", "filled_count / total AS filled_share")
    )
