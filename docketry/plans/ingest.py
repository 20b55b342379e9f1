"""Ingest JSON files from directories or archives into one Parquet dataset per year."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from docketry.functions.paths import in_top_level_dirs, is_json_file, top_level_dir
from docketry.operators.dedup import resolve_archive_members, first_file_per_number
from docketry.operators.documents import (
    ERROR_STATUSES,
    KEPT,
    NOT_JSON,
    broken,
    prefilter_by_decision,
    classify_files,
    kept,
    keep_bytes_for_json,
)
from docketry.operators.records import fill_nulls
from docketry.reporting import log, warn_about_rows
from docketry.schema import (
    ACCEPTED,
    FINAL_DECISIONS,
    REJECTED,
    STORED_FIELDS,
    STORED_SCHEMA,
)
from docketry.scratch import cached
from docketry.sources.archives import get_corrupt_archives, scan_archives
from docketry.sources.bucket import Bucket
from docketry.sources.datasets import Datasets
from docketry.sources.frames import create_small_df
from docketry.sources.table import VersionedTable


@dataclass(frozen=True)
class IngestRules:
    """Options for filtering input files and cleaning the resulting records.

    decisions: the decision values to keep.
    strict_utf8: drop files with invalid UTF-8; otherwise invalid bytes are replaced with U+FFFD.
    coerce_types: coerce values of the wrong type to string or null; otherwise the file is dropped.
    unique_by: deduplicate on this field within each year, keeping the record with the smallest file path.
    fill_nulls: replace missing values with '' or [].
    """

    decisions: tuple[str, ...] = FINAL_DECISIONS
    strict_utf8: bool = False
    coerce_types: bool = False
    unique_by: str | None = None
    fill_nulls: bool = False

    def classify(self, files: DataFrame) -> DataFrame:
        return classify_files(
            files, self.decisions, self.strict_utf8, self.coerce_types
        ).drop("file_bytes")

    def records(self, classified: DataFrame) -> DataFrame:
        """Build the output records from classified files."""
        selected = (
            first_file_per_number(kept(classified), self.unique_by)
            if self.unique_by
            else kept(classified)
        )
        records = selected.selectExpr(*STORED_FIELDS)
        return fill_nulls(records) if self.fill_nulls else records

    def apply(self, files: DataFrame) -> DataFrame:
        """Build the output records from raw files, without tracking why files are dropped."""
        return self.records(self.classify(prefilter_by_decision(files, self.decisions)))


# Keep records with a final decision unmodified; drop files that cannot be represented exactly.
VERBATIM = IngestRules(strict_utf8=True)
# Deduplicate by application number and fill nulls.
DEDUPLICATED = IngestRules(unique_by="application_number", fill_nulls=True)


def count_json_files_per_year(files: DataFrame) -> dict[str, int]:
    """Count JSON files per year, reading only their paths."""
    return dict(files.filter(is_json_file()).groupBy(top_level_dir()).count().collect())


def ingest(
    files: DataFrame,
    output: str,
    rules: IngestRules = VERBATIM,
    in_place: bool = False,
    replace: bool = False,
) -> dict[str, int]:
    """Write `<output>/<year>.parquet` for each year with JSON files and return the scanned file count per year.

    Each file is read once, and only retained records are shuffled. On an object store, or with `in_place`, part files
    are uploaded directly to their final keys. With `replace`, a year's existing dataset is overwritten, unless no
    files are retained for that year.
    """
    file_counts = count_json_files_per_year(files)
    if not file_counts:
        log.warning("found no JSON files, so nothing is written")
        return file_counts
    datasets = Datasets(files.sparkSession, output)
    (datasets.write_in_place if in_place else datasets.write)(
        rules.apply(files), file_counts, replace=replace
    )
    log.info(
        "scanned %d JSON files of %d years into %s",
        sum(file_counts.values()),
        len(file_counts),
        output,
    )
    return file_counts


def ingest_to_bucket(
    files: DataFrame,
    bucket: Bucket,
    rules: IngestRules = VERBATIM,
    replace: bool = False,
) -> DataFrame:
    """Ingest directly into a bucket and return the target URI, scanned file count and written row counts per year."""
    file_counts = ingest(files, bucket.folder, rules, in_place=True, replace=replace)
    datasets = Datasets(files.sparkSession, bucket.folder)
    targets = create_small_df(
        files.sparkSession,
        [
            (year, bucket.public_prefix + datasets.folder_name(year), count)
            for year, count in file_counts.items()
        ],
        "data_year STRING, target_uri STRING, files_scanned BIGINT",
    )
    written_counts = (
        datasets.read(file_counts)
        .groupBy("data_year")
        .agg(
            F.count("*").alias("rows_written"),
            count_if(col("decision") == ACCEPTED).alias("accepted"),
            count_if(col("decision") == REJECTED).alias("rejected"),
        )
    )
    return targets.join(written_counts, "data_year", "left").fillna(0)


def ingest_with_summary(
    files: DataFrame,
    output: str,
    rules: IngestRules = DEDUPLICATED,
    single_file: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Ingest files, warn about malformed ones, and return a summary that accounts for every file.

    The summary has per-year counts of files scanned, kept and filtered out, records written and duplicates skipped.
    The counts are aggregated from the parsed files and the output, so task retries cannot inflate them.
    """
    with cached(rules.classify(keep_bytes_for_json(files))) as classified:
        return _write_and_summarize(classified, output, rules, single_file, replace)


def ingest_archives(
    archives: DataFrame,
    output: str,
    rules: IngestRules = DEDUPLICATED,
    single_file: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Ingest archives directly, with the same result as extracting them and running `ingest_with_summary`."""
    with cached(
        rules.classify(
            resolve_archive_members(keep_bytes_for_json(scan_archives(archives)))
        )
    ) as classified:
        warn_about_rows(get_corrupt_archives(classified), "damaged archives")
        return _write_and_summarize(
            classified.filter("damage IS NULL"), output, rules, single_file, replace
        )


def _write_and_summarize(
    classified: DataFrame,
    output: str,
    rules: IngestRules,
    single_file: bool,
    replace: bool,
) -> DataFrame:
    spark = classified.sparkSession
    status = col("status")
    counts_per_year = classified.groupBy("data_year").agg(
        count_if(status != NOT_JSON).alias("scanned"),
        count_if(status == KEPT).alias("kept"),
        count_if(status.isin(*ERROR_STATUSES)).alias("broken"),
    )
    count_rows = counts_per_year.collect()
    if any(row.broken for row in count_rows):
        warn_about_rows(
            broken(classified).select("file_path", "status"), "broken files"
        )

    datasets = Datasets(spark, output)
    years = [row.data_year for row in count_rows if row.scanned]
    if years:
        datasets.write(rules.records(classified), years, single_file, replace)
    else:
        log.warning("found no JSON files, so nothing is written")

    written_years = [row.data_year for row in count_rows if row.kept]
    written_counts = dict(
        datasets.read(written_years).groupBy("data_year").count().collect()
    )
    summary = [
        (
            year,
            scanned,
            valid,
            scanned - valid,
            written_counts.get(year, 0),
            valid - written_counts.get(year, 0),
        )
        for year, scanned, valid, _ in sorted(count_rows)
    ]
    for row in summary:
        log.info(
            "%s: scanned %d, kept %d, filtered %d, written %d, duplicates skipped %d",
            *row
        )
    return create_small_df(
        spark,
        summary,
        "data_year STRING, scanned BIGINT, kept BIGINT, filtered BIGINT, written BIGINT, "
        "duplicates_skipped BIGINT",
    )


def ingest_resumably(
    files: DataFrame,
    table: VersionedTable,
    rules: IngestRules = DEDUPLICATED,
    years_per_commit: int = 8,
    max_commits: int | None = None,
) -> list[str]:
    """Ingest the years missing from `table`, committing in batches, and return the years still pending.

    A year is complete once it appears in a commit, even if it has no records. Uncommitted data from an
    interrupted run is never read. Set `max_commits` to stop after that many commits.
    """
    pending = sorted(count_json_files_per_year(files).keys() - table.folders.keys())
    if not pending and not table.version:
        log.warning("found no JSON files, so the table starts empty")
        table.write(create_small_df(table.spark, [], STORED_SCHEMA))
    batches = [
        pending[start : start + years_per_commit]
        for start in range(0, len(pending), years_per_commit)
    ]
    for years in batches[:max_commits]:
        table.write(
            rules.apply(files.filter(in_top_level_dirs(years))), replacing=years
        )
        log.info("finished %s", ", ".join(years))
    return [year for year in pending if year not in table.folders]
