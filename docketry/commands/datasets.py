"""Commands to inspect and rewrite stored datasets, and to train and apply models."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from docketry.commands.options import ALL_YEARS, CELL_WIDTH, Years, resolve_years
from docketry.operators import linkage, outcomes, profile, records, sketches
from docketry.plans import maintenance, models
from docketry.reporting import log
from docketry.sources.datasets import open_dataset

DATASET_REPORTS = {
    "head": profile.head,
    "duplicate-summary": profile.duplicate_summary,
    "duplicate-conflicts": profile.duplicate_conflicts,
    "lengths": profile.length_summary,
    "completeness": profile.completeness_by_year,
    "distinct-values": sketches.distinct_profile,
    "frequent-values": sketches.frequent_values,
    "length-quantiles": sketches.length_quantiles,
    "decided": records.with_decision,
    "null-free": records.fill_nulls,
    "inventors": records.inventor_rows,
    "decisions-by-class": outcomes.decisions_by_class,
    "examiners": outcomes.examiner_decisions,
    "labels": outcomes.label_counts,
    "countries": outcomes.inventor_country_counts,
    "time-to-decision": outcomes.time_to_decision,
    "linked-duplicates": linkage.linked_duplicate_groups,
    "inventor-groups": linkage.inventor_groups,
}


def inspect(
    spark: SparkSession, dataset: str, id_column: str = "application_number"
) -> DataFrame:
    """Profile a Parquet file or directory, and show its first rows and a sample of duplicates."""
    df = open_dataset(spark, dataset, as_stored=True)
    log.info(
        "%s has %d files, read as %d partitions",
        dataset,
        len(df.inputFiles()),
        df.rdd.getNumPartitions(),
    )
    print("First rows")
    profile.head(df).show(truncate=CELL_WIDTH, vertical=True)
    if id_column in df.columns:
        print(f"Rows with a duplicated {id_column}")
        profile.sample_duplicates(df, id_column).show(
            truncate=CELL_WIDTH, vertical=True
        )
    return profile.profile(df, id_column).orderBy("section", "item")


def report(
    spark: SparkSession,
    name: Literal[*DATASET_REPORTS],
    dataset: str,
    years: Years = ALL_YEARS,
) -> DataFrame:
    """Run the named report on a dataset."""
    return DATASET_REPORTS[name](open_dataset(spark, dataset, resolve_years(years)))


def lookup(
    spark: SparkSession, dataset: str, value: str, column: str = "application_number"
) -> DataFrame:
    """Return the rows where a column equals the given value."""
    return records.filter_by_value(open_dataset(spark, dataset), column, value)


def count_values(
    spark: SparkSession, dataset: str, column: str = "application_number"
) -> DataFrame:
    """Count the rows per distinct value of a column, most frequent first."""
    return profile.sorted_value_counts(open_dataset(spark, dataset), column)


def deduplicate(spark: SparkSession, dataset: str, output: str) -> None:
    """Write one record per application number across all years."""
    maintenance.deduplicate_dataset(open_dataset(spark, dataset), output)


def validate(spark: SparkSession, dataset: str, passed: str, quarantine: str) -> None:
    """Validate a dataset for release, writing the valid rows and quarantining the rest."""
    maintenance.validate_dataset(open_dataset(spark, dataset), passed, quarantine)


def export_json(
    spark: SparkSession, dataset: str, output: str, years: Years = ALL_YEARS
) -> None:
    """Export a dataset as JSON Lines per year and verify the output."""
    maintenance.export_json(open_dataset(spark, dataset, resolve_years(years)), output)


def train(
    spark: SparkSession,
    target: Literal["decision", "section"],
    dataset: str,
    model: str,
) -> DataFrame:
    """Train and save a model, and evaluate it on the held-out applications."""
    job = models.predict_decisions if target == "decision" else models.predict_sections
    return job(open_dataset(spark, dataset), model)


def predict(
    spark: SparkSession,
    target: Literal["decision", "section"],
    dataset: str,
    model: str,
) -> DataFrame:
    """Apply a saved model to every row of a dataset."""
    job = models.score_decisions if target == "decision" else models.suggest_sections
    return job(open_dataset(spark, dataset), model)
