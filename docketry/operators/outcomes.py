"""Application decision statistics by class, examiner, label, country and time to decision."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    grouping_id,
    when,
)

from docketry.functions.values import parse_date, is_decided
from docketry.schema import ACCEPTED

LABEL_SCHEMES = ("cpc", "ipcr")


def _is_accepted() -> Column:
    return col("decision") == ACCEPTED


def _decision_counts() -> list[Column]:
    return [
        count_if(_is_accepted()).alias("accepted"),
        count_if(~_is_accepted()).alias("rejected"),
    ]


def decisions_by_class(records: DataFrame) -> DataFrame:
    """Count decisions per year and four-character CPC subclass, with yearly and overall totals."""
    return (
        records.filter(is_decided())
        .withColumn("subclass", expr("coalesce(left(main_cpc_label, 4), '')"))
        .rollup("data_year", "subclass")
        .agg(grouping_id().alias("level"), *_decision_counts())
        .selectExpr(
            "CASE level WHEN 0 THEN 'class' WHEN 1 THEN 'year' ELSE 'all' END AS scope",
            "coalesce(data_year, '') AS data_year",
            "coalesce(subclass, '') AS subclass",
            "accepted",
            "rejected",
            "accepted / (accepted + rejected) AS acceptance_rate",
        )
    )


def examiner_decisions(records: DataFrame) -> DataFrame:
    """Count decisions per examiner, reporting each examiner's most frequent last name."""
    return (
        records.filter(is_decided() & (col("examiner_id") != ""))
        .groupBy(
            "examiner_id", expr("nullif(examiner_name_last, '') AS name"), "data_year"
        )
        .agg(*_decision_counts())
        .withColumn(
            "uses",
            expr("sum(accepted + rejected) OVER (PARTITION BY examiner_id, name)"),
        )
        .groupBy("examiner_id")
        .agg(
            expr(
                "min_by(name, struct(name IS NULL, -uses, name)) AS examiner_name_last"
            ),
            F.sum("accepted").alias("accepted"),
            F.sum("rejected").alias("rejected"),
            expr("sum(accepted) / sum(accepted + rejected) AS acceptance_rate"),
            F.min("data_year").alias("first_year"),
            F.max("data_year").alias("last_year"),
        )
    )


def label_counts(records: DataFrame) -> DataFrame:
    """Count rows per classification scheme and label in a single scan."""
    stack_args = ", ".join(
        f"'{scheme}', {scheme}_labels, main_{scheme}_label" for scheme in LABEL_SCHEMES
    )
    return (
        records.selectExpr(
            "decision",
            f"stack({len(LABEL_SCHEMES)}, {stack_args}) AS (scheme, labels, main)",
        )
        .withColumn("label", explode(array_distinct("labels")))
        .filter("label != ''")
        .groupBy("scheme", "label")
        .agg(
            count("*").alias("row_count"),
            expr("count_if(label = main) AS main_count"),
            count_if(_is_accepted()).alias("accepted"),
        )
    )


def inventor_country_counts(records: DataFrame) -> DataFrame:
    """Count inventors and decided rows per year and inventor country.

    Row counts use only the first occurrence of each country in a row's sorted list, avoiding a distinct count.
    """
    countries = "sort_array(transform(array_compact(inventor_list), one -> coalesce(one.inventor_country, '')))"
    flagged_countries = "transform(countries, (country, at) -> struct(country, NOT country <=> get(countries, at - 1)))"
    return (
        records.filter(is_decided())
        .selectExpr("data_year", "decision", f"{countries} AS countries")
        .selectExpr(
            "data_year",
            "decision",
            f"inline({flagged_countries}) AS (inventor_country, starts_run)",
        )
        .groupBy("data_year", "inventor_country")
        .agg(
            count("*").alias("inventor_entries"),
            count_if("starts_run").alias("row_count"),
            count_if(col("starts_run") & _is_accepted()).alias("accepted"),
        )
    )


def time_to_decision(records: DataFrame) -> DataFrame:
    """Summarise days from filing to grant or abandonment; invalid dates and negative durations count as unusable.

    The exact median is computed from a histogram of day counts, whose size is bounded by the date range.
    """
    decision_date = when(_is_accepted(), col("patent_issue_date")).otherwise(
        col("abandon_date")
    )
    return (
        records.filter(is_decided())
        .withColumn(
            "wait", datediff(parse_date(decision_date), parse_date(col("filing_date")))
        )
        .groupBy("data_year", "decision", expr("if(wait >= 0, wait, NULL) AS days"))
        .agg(count("*").alias("times"))
        .groupBy("data_year", "decision")
        .agg(
            expr("sum(if(days IS NULL, 0, times)) AS usable_rows"),
            expr("sum(if(days IS NULL, times, 0)) AS unusable_rows"),
            expr("sum(days * times) / sum(if(days IS NULL, NULL, times)) AS mean_days"),
            expr("percentile(days, 0.5, times) AS median_days"),
            F.max("days").alias("max_days"),
        )
    )
