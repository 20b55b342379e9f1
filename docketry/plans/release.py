"""End-to-end release pipeline: ingest, profile, publish and verify the published data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from docketry.errors import ValidationError
from docketry.plans.ingest import IngestRules, ingest
from docketry.plans.publish import publish, republish
from docketry.reporting import log
from docketry.schema import ACCEPTED, REJECTED
from docketry.sources.bucket import Bucket
from docketry.sources.datasets import Datasets
from docketry.sources.frames import create_small_df
from docketry.sources.tree import list_files

_METRIC_EXPRS = {
    "rows_published": "sum(copies)",
    "accepted": "sum(accepted)",
    "rejected": "sum(rejected)",
    "null_ids": "sum(if(application_number IS NULL, copies, 0))",
    "duplicate_ids": "count_if(application_number IS NOT NULL AND copies > 1)",
    "duplicate_rows": "sum(if(application_number IS NOT NULL AND copies > 1, copies, 0))",
}


def _profile_years(records: DataFrame) -> dict[str, list[int]]:
    """Compute the release metrics for each year. The first metric is the row count."""
    per_application = records.groupBy("data_year", "application_number").agg(
        count("*").alias("copies"),
        count_if(col("decision") == ACCEPTED).alias("accepted"),
        count_if(col("decision") == REJECTED).alias("rejected"),
    )
    per_year = per_application.groupBy("data_year").agg(
        *map(expr, _METRIC_EXPRS.values())
    )
    return {year: metrics for year, *metrics in per_year.collect()}


def release(
    files: DataFrame,
    output: str,
    bucket: Bucket,
    rules: IngestRules = IngestRules(),
    replace: bool = False,
) -> DataFrame:
    """Ingest into `output`, profile the result, publish it to `bucket` and profile the published copy.

    A failed stage raises, so later stages do not run. The run also fails if the two profiles differ on any
    metric, or if a year already exists and `replace` is not set. Returns the metrics for each year that has
    records.
    """
    spark = files.sparkSession
    file_counts = ingest(files, output, rules, replace=replace)
    datasets = Datasets(spark, output)
    written_metrics = _profile_years(datasets.read(file_counts))
    log.info(
        "profiled %d rows", sum(metrics[0] for metrics in written_metrics.values())
    )

    published_datasets = Datasets(spark, bucket.folder)
    if not replace:
        published_datasets.require_new(file_counts)
    if file_counts:
        (republish if replace else publish)(
            list_files(spark, output, map(datasets.folder_name, file_counts)), bucket
        )
    published_metrics = _profile_years(published_datasets.read(file_counts))
    mismatched_years = sorted(
        year
        for year in file_counts
        if written_metrics.get(year) != published_metrics.get(year)
    )
    if mismatched_years:
        raise ValidationError(
            f"the published rows of {', '.join(mismatched_years)} differ from the written ones"
        )

    metrics_ddl = ", ".join(
        f"{name} BIGINT" for name in ("files_scanned", "rows_written", *_METRIC_EXPRS)
    )
    report = [
        (year, file_counts[year], written_metrics[year][0], *published_metrics[year])
        for year in sorted(published_metrics)
    ]
    return create_small_df(spark, report, f"data_year STRING, {metrics_ddl}")
