"""Streaming ingestion jobs that maintain a `records` table in their output folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docketry.functions.paths import archive_year, is_json_file
from docketry.functions.values import application_number_key
from docketry.operators.dedup import resolve_archive_members, newest_version
from docketry.operators.documents import (
    KEPT,
    broken,
    classify_files,
    kept,
    extract_valid_records,
    keep_bytes_for_quarantine,
    keep_bytes_for_json,
)
from docketry.schema import STORED_FIELDS
from docketry.scratch import cached
from docketry.sources.archives import (
    ARCHIVE_TASK_BYTES,
    get_corrupt_archives,
    scan_archives,
)
from docketry.sources.table import IN_DATASET, TableLayout
from docketry.sources.tree import repartition_by_size
from docketry.streaming.sinks import MicroBatch, StreamOutput
from docketry.streaming.state import deduplicate_by_salted_key, first_seen

RECORDS_TABLE = "records"
QUARANTINE_TABLE = "quarantine"
CORRUPT_TABLE = "damaged"

_PATH_KEYED_LAYOUT = TableLayout(
    key=["file_path"], newest_by=["modified_at", "delivery_id"]
)


def ingest_files(files: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Append a record for each valid file, and write malformed files with their raw bytes to `quarantine`."""

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        batch_df = (
            repartition_by_size(batch_df)
            if "size_bytes" in batch_df.columns
            else batch_df
        )
        with cached(keep_bytes_for_quarantine(classify_files(batch_df))) as classified:
            batch.write(
                RECORDS_TABLE, kept(classified).selectExpr("file_path", *STORED_FIELDS)
            )
            batch.write(
                QUARANTINE_TABLE,
                broken(classified).select("file_path", "status", "file_bytes"),
                TableLayout("status"),
            )

    return output.start(files.filter(is_json_file()), write_batch)


def ingest_archives(archives: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Append the valid members of each archive, and record corrupt archives in the `damaged` table."""

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        batch_df = (
            repartition_by_size(batch_df, ARCHIVE_TASK_BYTES)
            if "size_bytes" in batch_df.columns
            else batch_df
        )
        members = resolve_archive_members(
            keep_bytes_for_json(scan_archives(batch_df)), across_archives=False
        )
        with cached(classify_files(members).drop("file_bytes")) as classified:
            batch.write(
                RECORDS_TABLE,
                kept(classified).selectExpr(
                    "archive_path", "file_path", *STORED_FIELDS
                ),
            )
            batch.write(
                CORRUPT_TABLE,
                get_corrupt_archives(classified).withColumn(
                    "data_year", archive_year()
                ),
            )

    return output.start(archives, write_batch)


def ingest_first_seen(deliveries: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Deduplicate by year and application number, appending only the first valid delivery."""

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df) as candidates:
            batch.write(
                RECORDS_TABLE,
                first_seen(
                    candidates, output.table(batch_df.sparkSession, RECORDS_TABLE)
                ),
            )

    records = extract_valid_records(deliveries).withColumn(
        "application_number", application_number_key()
    )
    return output.start(
        deduplicate_by_salted_key(
            records.selectExpr(*STORED_FIELDS, "delivery_id", "file_path")
        ),
        write_batch,
    )


def track_latest(deliveries: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Upsert the latest version of each file path, regardless of arrival order.

    A version whose status is not `KEPT` is stored as a tombstone. It removes the path's record and supersedes any
    older version that arrives later.
    """

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        versions = classify_files(newest_version(batch_df)).selectExpr(
            "file_path",
            "delivery_id",
            "modified_at",
            *STORED_FIELDS,
            f"status = '{KEPT}' AS {IN_DATASET}",
        )
        batch.write(RECORDS_TABLE, versions, _PATH_KEYED_LAYOUT)

    return output.start(deliveries.filter(is_json_file()), write_batch)


def stored_records(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Return the current records in an ingestion job's output table."""
    return output.table(spark, RECORDS_TABLE).records().drop("modified_at")
