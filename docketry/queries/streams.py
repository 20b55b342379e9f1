"""Run each streaming job over all available data in its source table, then read its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docketry.scratch import new_scratch_path
from docketry.session import prepare_session
from docketry.sources.catalog import TABLE_SCHEMAS, get_table_path
from docketry.streaming import ingest, monitors
from docketry.streaming.sinks import StreamOutput
from docketry.streaming.sources import stream_table


def _run_streaming_job(
    job: Callable[[DataFrame, StreamOutput], StreamingQuery],
    spark: SparkSession,
    tables_dir: str,
    table_name: str,
) -> StreamOutput:
    output = StreamOutput(new_scratch_path(spark, "stream"))
    stream = stream_table(
        prepare_session(spark),
        get_table_path(tables_dir, table_name),
        TABLE_SCHEMAS[table_name],
    )
    job(stream, output).awaitTermination()
    return output


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw files and return the record from each valid file."""
    return ingest.stored_records(
        spark, _run_streaming_job(ingest.ingest_files, spark, tables_dir, "raw_files")
    )


def stream_archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the archives and return the record from each valid archive member."""
    return ingest.stored_records(
        spark,
        _run_streaming_job(ingest.ingest_archives, spark, tables_dir, "year_archives"),
    )


def stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first delivered record for each year and application number."""
    return ingest.stored_records(
        spark,
        _run_streaming_job(
            ingest.ingest_first_seen, spark, tables_dir, "file_deliveries"
        ),
    )


def stream_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest record for each delivered file path."""
    return ingest.stored_records(
        spark,
        _run_streaming_job(ingest.track_latest, spark, tables_dir, "file_deliveries"),
    )


def stream_daily_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count deliveries by day and year folder."""
    return monitors.daily_counters(
        spark,
        _run_streaming_job(monitors.count_daily, spark, tables_dir, "file_deliveries"),
    )


def stream_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report application numbers delivered under more than one file path."""
    output = _run_streaming_job(
        monitors.watch_duplicates, spark, tables_dir, "file_deliveries"
    )
    return monitors.duplicate_report(spark, output)
