"""Validate and preview JSON files before ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from docketry.functions.paths import in_top_level_dirs, is_json_file, top_level_dir
from docketry.operators.dedup import top_n_per_key_two_stage
from docketry.operators.documents import (
    broken,
    classify_files,
    keep_bytes_for_quarantine,
)
from docketry.operators.file_reports import sample_records
from docketry.reporting import warn_about_rows
from docketry.scratch import materialize
from docketry.sources.frames import create_small_df
from docketry.sources.parquet import write_parquet


def validate_files(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Return the status of every JSON file and write malformed files, with their bytes, to `quarantine_path`."""
    classified = keep_bytes_for_quarantine(classify_files(files.filter(is_json_file())))
    results = materialize(
        classified.select(
            "file_path", "status", "application_number", "decision", "file_bytes"
        )
    )
    write_parquet(
        broken(results).select("file_path", "status", "file_bytes"), quarantine_path
    )
    return results.drop("file_bytes")


def preview(files: DataFrame, per_year: int = 10, first_look: int = 200) -> DataFrame:
    """Return each year's first `per_year` records by path, and warn about years with JSON files but no valid records.

    The first `first_look` paths of a year usually yield enough records, in which case later paths cannot affect
    the result. Years with too few records fall back to a full scan.
    """
    paths = files.filter(is_json_file()).select(
        top_level_dir().alias("data_year"), "file_path"
    )
    first_paths = top_n_per_key_two_stage(
        paths, ["data_year"], ["file_path"], first_look, "position"
    )
    cutoffs = dict(first_paths.groupBy("data_year").agg(F.max("file_path")).collect())
    cutoff_path = coalesce(
        *(when(top_level_dir() == year, path) for year, path in cutoffs.items()),
        lit("")
    )
    sample = materialize(
        sample_records(files.filter(col("file_path") <= cutoff_path), per_year),
        "preview",
    )

    sample_counts = dict(sample.groupBy("data_year").count().collect())
    incomplete_years = [
        year for year in cutoffs if sample_counts.get(year, 0) < per_year
    ]
    if not incomplete_years:
        return sample
    fallback_sample = materialize(
        sample_records(files.filter(in_top_level_dirs(incomplete_years)), per_year),
        "preview",
    )
    years_df = create_small_df(
        files.sparkSession, zip(incomplete_years), "data_year STRING"
    )
    warn_about_rows(
        years_df.join(fallback_sample, "data_year", "left_anti"),
        "years with JSON files but no valid record",
    )
    return sample.filter(~col("data_year").isin(incomplete_years)).union(
        fallback_sample
    )
