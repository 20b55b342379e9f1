"""Decision statistics, record linkage and predictions for the stored applications."""

from pyspark.sql import DataFrame, SparkSession

from docketry.operators import linkage, outcomes
from docketry.plans import models
from docketry.scratch import new_scratch_path
from docketry.sources.catalog import read_table

_DECIDED_SUBQUERY = (
    "(SELECT * FROM applications WHERE decision IN ('ACCEPTED', 'REJECTED'))"
)
_OUTCOME_AGGREGATES_SQL = """count(*) FILTER (decision = 'ACCEPTED') AS accepted,
       count(*) FILTER (decision = 'REJECTED') AS rejected, accepted / count(*) AS acceptance_rate"""


def _read_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "applications")


def decisions_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count decisions by year and CPC subclass, with yearly and overall totals."""
    return outcomes.decisions_by_class(_read_applications(spark, tables_dir))


DECISIONS_BY_CLASS_SQL = f"""
SELECT 'class' AS scope, data_year, coalesce(main_cpc_label[:4], '') AS subclass, {_OUTCOME_AGGREGATES_SQL}
FROM {_DECIDED_SUBQUERY} GROUP BY 2, 3
UNION ALL SELECT 'year', data_year, '', {_OUTCOME_AGGREGATES_SQL} FROM {_DECIDED_SUBQUERY} GROUP BY 2
UNION ALL SELECT 'all', '', '', {_OUTCOME_AGGREGATES_SQL} FROM {_DECIDED_SUBQUERY} HAVING count(*) > 0
"""


def examiner_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count decisions by examiner."""
    return outcomes.examiner_decisions(_read_applications(spark, tables_dir))


EXAMINER_DECISIONS_SQL = f"""
WITH named AS (
    SELECT examiner_id, examiner_name_last AS name FROM {_DECIDED_SUBQUERY} WHERE name != '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY examiner_id ORDER BY count(*) DESC, name) = 1
)
SELECT examiner_id, name AS examiner_name_last, {_OUTCOME_AGGREGATES_SQL},
       min(data_year) AS first_year, max(data_year) AS last_year
FROM {_DECIDED_SUBQUERY} LEFT JOIN named USING (examiner_id) WHERE examiner_id != '' GROUP BY 1, 2
"""


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows by classification label."""
    return outcomes.label_counts(_read_applications(spark, tables_dir))


LABEL_COUNTS_SQL = "UNION ALL".join(f"""
SELECT '{scheme}' AS scheme, label, count(*) AS row_count, count(*) FILTER (label = main) AS main_count,
       count(*) FILTER (decision = 'ACCEPTED') AS accepted
FROM (SELECT decision, main_{scheme}_label AS main, unnest(list_distinct({scheme}_labels)) AS label
      FROM applications)
WHERE label != '' GROUP BY label
""" for scheme in outcomes.LABEL_SCHEMES)


def inventor_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count inventors and decided applications by year and country."""
    return outcomes.inventor_country_counts(_read_applications(spark, tables_dir))


INVENTOR_COUNTRY_COUNTS_SQL = f"""
SELECT data_year, coalesce(one.inventor_country, '') AS inventor_country, count(*) AS inventor_entries,
       count(DISTINCT row_id) AS row_count, count(DISTINCT row_id) FILTER (decision = 'ACCEPTED') AS accepted
FROM (SELECT *, unnest(inventor_list) AS one FROM (SELECT *, row_number() OVER () AS row_id FROM {_DECIDED_SUBQUERY}))
WHERE one IS NOT NULL GROUP BY 1, 2
"""


def time_to_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the days from filing to decision, grouped by year and decision."""
    return outcomes.time_to_decision(_read_applications(spark, tables_dir))


TIME_TO_DECISION_SQL = f"""
WITH dated AS (
    SELECT data_year, decision,
           [if(regexp_full_match(text, '[0-9]{{8}}') AND text >= '19', try_strptime(text, '%Y%m%d'), NULL)::DATE
            FOR text IN [filing_date, if(decision = 'ACCEPTED', patent_issue_date, abandon_date)]] AS ends,
           if(ends[2] >= ends[1], ends[2] - ends[1], NULL) AS wait
    FROM {_DECIDED_SUBQUERY}
)
SELECT data_year, decision, count(wait) AS usable_rows, count(*) - count(wait) AS unusable_rows,
       avg(wait) AS mean_days, median(wait) AS median_days, max(wait)::INT AS max_days
FROM dated GROUP BY 1, 2
"""


def linked_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each application number to its group of renumbered duplicates."""
    return linkage.linked_duplicate_groups(_read_applications(spark, tables_dir))


def inventor_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each inventor to their co-inventor network."""
    return linkage.inventor_groups(_read_applications(spark, tables_dir))


def predict_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the acceptance probability of the held-out applications."""
    return models.predict_decisions(
        _read_applications(spark, tables_dir), new_scratch_path(spark, "model")
    )


def predict_cpc_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the CPC section of the held-out and unclassified applications."""
    return models.predict_sections(
        _read_applications(spark, tables_dir), new_scratch_path(spark, "model")
    )
