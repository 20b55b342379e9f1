"""Maintenance jobs that write a dataset to a new location: deduplication, validation, compaction and JSON export."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_union,
    col,
    count_if,
    from_json,
    isnotnull,
    lit,
    regexp_replace,
    size,
)

from docketry.errors import ValidationError
from docketry.functions.paths import (
    PARQUET_SUFFIX,
    in_top_level_dirs,
    is_data_file,
    segment_count,
    source_file,
    top_level_dir,
)
from docketry.functions.values import field_hash
from docketry.operators.dedup import deduplicate_by_application_number
from docketry.operators.quality import (
    RULES,
    validate_stored_schema,
    with_rule_violations,
)
from docketry.operators.records import as_json
from docketry.reporting import log, warn_about_rows
from docketry.schema import RECORD_FIELDS, RECORD_SCHEMA, STORED_FIELDS
from docketry.scratch import cached, materialize
from docketry.sources.data_files import get_corrupt_files, read_footers, scan_data_files
from docketry.sources.datasets import Datasets
from docketry.sources.filesystem import Location
from docketry.sources.frames import create_small_df
from docketry.sources.parquet import write_and_reopen, write_parquet

_CONTENT_COUNT_EXPRS = {
    "rows_written": "count(*)",
    "rows_with_decision": "count(decision)",
    "cpc_entries": "sum(array_size(cpc_labels))",
    "description_chars": "sum(length(full_description))",
}


def deduplicate_dataset(records: DataFrame, output: str) -> DataFrame:
    """Deduplicate by application number across all years, write to `output` and return the written dataset."""
    deduplicated = write_and_reopen(deduplicate_by_application_number(records), output)
    log.info(
        "skipped %d duplicates",
        deduplicated.selectExpr("coalesce(sum(copies - 1), 0)").first()[0],
    )
    return deduplicated


def validate_dataset(
    records: DataFrame, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Write rows that pass the release rules to `valid_path`, then quarantine and return the rest."""
    validate_stored_schema(records)
    with cached(with_rule_violations(records)) as checked:
        write_parquet(
            checked.filter("size(broken_rules) = 0").drop("broken_rules"), valid_path
        )
        invalid = write_and_reopen(
            checked.filter("size(broken_rules) > 0"), quarantine_path
        )
    violation_counts = invalid.select(
        *(count_if(array_contains("broken_rules", rule)) for rule in RULES)
    ).first()
    log.info("rows per broken rule: %s", dict(zip(RULES, violation_counts)))
    return invalid


def _checksum(records: DataFrame) -> tuple:
    """Return the row count and sum of row hashes as an order-independent checksum. Collisions are possible but rare."""
    row_hash = f"xxhash64({', '.join(map(field_hash, STORED_FIELDS))})"
    return tuple(
        records.selectExpr("count(*)", f"sum(CAST({row_hash} AS DECIMAL(28)))").first()
    )


def export_json(records: DataFrame, output: str) -> DataFrame:
    """Export JSON Lines partitioned by year, verify that the records round-trip, and return the written documents."""
    spark = records.sparkSession
    target = Location(spark, output).require_new()
    as_json(records).write.partitionBy("data_year").text(target.address)
    schema = "document_json STRING, data_year STRING"
    lines = (
        spark.read.schema(schema).text(target.pattern)
        if target.subfolders()
        else create_small_df(spark, [], schema)
    )
    parsed = lines.fillna("").withColumn(
        "record", from_json("document_json", RECORD_SCHEMA)
    )
    if _checksum(parsed.selectExpr("data_year", "inline(array(record))")) != _checksum(
        records
    ):
        raise ValidationError(
            f"the documents in {output} don't decode to the exported records"
        )
    return parsed.select("data_year", "record.application_number", "document_json")


def load_data_files(files: DataFrame) -> DataFrame:
    """Load data files from any writer as records with a file_path column, and warn about skipped files.

    A first pass detects corrupt files and materializes only one metadata row per file. The result is a lazy scan that
    uses Spark's native Parquet reader for stored folders it can read correctly, and reads the rest file by file.
    """
    footers = materialize(read_footers(files, decode_pages=True), "footers")
    warn_about_rows(get_corrupt_files(footers), "skipped files")
    native_folders = (
        _find_directly_readable_folders(files, footers)
        if "file_uri" in files.columns
        else {}
    )
    scanned = (
        scan_data_files(files.filter(~in_top_level_dirs(native_folders)))
        .filter("damage IS NULL")
        .drop("damage")
    )
    if not native_folders:
        return scanned
    spark = files.sparkSession
    patterns = (
        f"{Location(spark, uri).pattern}/*{PARQUET_SUFFIX}"
        for uri in native_folders.values()
    )
    return (
        spark.read.schema(RECORD_SCHEMA)
        .parquet(*patterns)
        .withColumn("file_path", source_file(2))
        .union(scanned)
    )


def _find_directly_readable_folders(
    files: DataFrame, footers: DataFrame
) -> dict[str, str]:
    """Map folder name to URI for flat folders with no corrupt or hidden data files and no extra or mistyped columns."""
    mismatched_columns = array_union(
        array_except("column_names", lit(list(RECORD_FIELDS))), "retyped_columns"
    )
    needs_fallback = (
        isnotnull("damage")
        | (size(mismatched_columns) > 0)
        | col("file_path").rlike(r"/[_.]|:")
    )
    fallback_files = (
        footers.filter(needs_fallback)
        .select("file_path")
        .union(files.filter(segment_count() > 2).select("file_path"))
    )
    folder = top_level_dir().alias("folder")
    folder_uris = (
        files.filter(is_data_file())
        .select(folder, regexp_replace("file_uri", r"/[^/]*\z", ""))
        .distinct()
    )
    return dict(
        folder_uris.join(
            fallback_files.select(folder).distinct(), "folder", "left_anti"
        ).collect()
    )


def _aggregate_per_folder(df: DataFrame, *agg_exprs: str) -> dict[str, list[int]]:
    """Evaluate aggregate expressions per dataset folder, defaulting to 0 for null results and missing folders."""
    rows = (
        df.groupBy("folder")
        .agg(*(F.expr(f"coalesce({expr}, 0)") for expr in agg_exprs))
        .collect()
    )
    return defaultdict(
        lambda: [0] * len(agg_exprs), {folder: metrics for folder, *metrics in rows}
    )


def compact_datasets(
    files: DataFrame, output: str, single_file: bool = False
) -> DataFrame:
    """Compact each folder's data files into `<output>/<folder>` using the record schema.

    Output files target Spark's advisory partition size, so large folders are written in parallel. `single_file` writes
    one file per folder, using one task each. Skipped files are listed as JSON in `<output>/_skipped`. Returns counts
    per folder, and raises ValidationError if the read and written row counts differ.
    """
    datasets = Datasets(files.sparkSession, output, column="folder", suffix="")
    file_counts = dict(
        files.filter(is_data_file()).groupBy(top_level_dir()).count().collect()
    )
    with cached(
        scan_data_files(files).withColumn("folder", top_level_dir())
    ) as scanned:
        read_counts = _aggregate_per_folder(
            scanned, "count(damage)", "count_if(damage IS NULL)"
        )
        records = scanned.filter("damage IS NULL").selectExpr(*RECORD_FIELDS, "folder")
        datasets.write(records, file_counts, single_file)
        if warn_about_rows(get_corrupt_files(scanned), "skipped files"):
            get_corrupt_files(scanned).write.json(
                (datasets.root / "_skipped").address, mode="append"
            )

    written_counts = _aggregate_per_folder(
        datasets.read(file_counts), *_CONTENT_COUNT_EXPRS.values()
    )
    report = []
    for folder, file_count in sorted(file_counts.items()):
        files_skipped, rows_read = read_counts[folder]
        if rows_read != written_counts[folder][0]:
            raise ValidationError(
                f"{folder}: read {rows_read} rows but wrote {written_counts[folder][0]}"
            )
        report.append(
            (folder, file_count - files_skipped, files_skipped, *written_counts[folder])
        )
    metrics_ddl = ", ".join(
        f"{name} BIGINT"
        for name in ("files_merged", "files_skipped", *_CONTENT_COUNT_EXPRS)
    )
    return create_small_df(files.sparkSession, report, f"folder STRING, {metrics_ddl}")
