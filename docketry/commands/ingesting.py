"""Commands to ingest archives and JSON files into yearly datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from docketry.commands.options import DEFAULT_YEARS, Years, resolve_years
from docketry.plans import ingest as ingesting
from docketry.plans import release as releasing
from docketry.plans.extract import extract_archives
from docketry.schema import FINAL_DECISIONS
from docketry.sources.bucket import Bucket
from docketry.sources.inputs import open_archives, open_files


def extract(
    spark: SparkSession,
    archives: str,
    tree: str,
    years: Years = DEFAULT_YEARS,
    refused: str | None = None,
) -> DataFrame:
    """Extract `<year>.*.tar.gz` archives into one directory per year.

    Members whose names aren't usable as file paths are written to the --refused table (default: `<tree>.refused`).
    """
    return extract_archives(
        open_archives(spark, archives, resolve_years(years)),
        tree,
        resolve_years(years) or (),
        refused,
    )


def ingest(
    spark: SparkSession,
    files: str,
    output: str = "processed",
    years: Years = DEFAULT_YEARS,
    bucket: str | None = None,
    prefix: str = "processed",
    mount: str | None = None,
    decisions: Sequence[str] = FINAL_DECISIONS,
    coerce_types: bool = False,
    replace: bool = False,
) -> DataFrame | None:
    """Write the JSON records that have a final decision, unchanged, as one Parquet dataset per year.

    The destination is the output directory or s3:// URI, or the bucket prefix if --bucket is set. A year already
    written by an earlier run is rejected unless --replace is set to overwrite it.
    """
    source_df = open_files(spark, files, resolve_years(years))
    rules = ingesting.IngestRules(
        tuple(decisions), strict_utf8=True, coerce_types=coerce_types
    )
    if bucket:
        return ingesting.ingest_to_bucket(
            source_df, Bucket(bucket, prefix, mount), rules, replace
        )
    ingesting.ingest(source_df, output, rules, replace=replace)
    return None


def ingest_deduplicated(
    spark: SparkSession,
    files: str,
    output: str,
    years: Years = DEFAULT_YEARS,
    single_file: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Write one record per year and application number, with nulls filled, and return a summary covering every file."""
    source_df = open_files(spark, files, resolve_years(years))
    return ingesting.ingest_with_summary(
        source_df, output, single_file=single_file, replace=replace
    )


def ingest_archives(
    spark: SparkSession,
    archives: str,
    output: str,
    years: Years = DEFAULT_YEARS,
    single_file: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Like ingest-deduplicated, straight from the archives."""
    source_df = open_archives(spark, archives, resolve_years(years))
    return ingesting.ingest_archives(
        source_df, output, single_file=single_file, replace=replace
    )


def release(
    spark: SparkSession,
    files: str,
    output: str,
    bucket: str,
    years: Years = DEFAULT_YEARS,
    prefix: str = "",
    mount: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Ingest, profile, publish and read back; fail if the published rows differ from the written ones."""
    source_df = open_files(spark, files, resolve_years(years))
    return releasing.release(
        source_df, output, Bucket(bucket, prefix, mount), replace=replace
    )
