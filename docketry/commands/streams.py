"""Commands for streaming ingestion and monitoring."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from docketry.functions.paths import ARCHIVE_SUFFIX, JSON_SUFFIX
from docketry.sources.catalog import ARCHIVES_SCHEMA, DELIVERIES_SCHEMA, FILES_SCHEMA
from docketry.sources.inputs import is_packed
from docketry.streaming import ingest as continuous
from docketry.streaming import monitors
from docketry.streaming.sinks import StreamOutput
from docketry.streaming.sources import DirectoryWatcher, stream_table


def stream_files(
    spark: SparkSession, files: str, output: str, interval: str | None = None
) -> None:
    """Incrementally ingest new JSON files every --interval, or once if no interval is set."""
    sink = StreamOutput(output, interval)
    if is_packed(files):
        continuous.ingest_files(
            stream_table(spark, files, FILES_SCHEMA), sink
        ).awaitTermination()
    else:
        watcher = DirectoryWatcher(spark, files, JSON_SUFFIX, f"{output}/arrivals")
        watcher.feed(continuous.ingest_files(watcher.stream(), sink), interval)


def stream_archives(
    spark: SparkSession, archives: str, output: str, interval: str | None = None
) -> None:
    """Incrementally ingest new archives every --interval, or once if no interval is set."""
    sink = StreamOutput(output, interval)
    if is_packed(archives):
        continuous.ingest_archives(
            stream_table(spark, archives, ARCHIVES_SCHEMA), sink
        ).awaitTermination()
    else:
        watcher = DirectoryWatcher(
            spark, archives, ARCHIVE_SUFFIX, f"{output}/arrivals"
        )
        archives_df = watcher.stream().selectExpr(
            "file_path AS archive_path", "size_bytes", "file_uri AS archive_uri"
        )
        watcher.feed(continuous.ingest_archives(archives_df, sink), interval)


def stream_deliveries(
    spark: SparkSession,
    name: Literal["first-seen", "latest", "daily-counters", "duplicates"],
    deliveries: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update a table or report from a growing table of deliveries."""
    start_query, read_result = {
        "first-seen": (continuous.ingest_first_seen, continuous.stored_records),
        "latest": (continuous.track_latest, continuous.stored_records),
        "daily-counters": (monitors.count_daily, monitors.daily_counters),
        "duplicates": (monitors.watch_duplicates, monitors.duplicate_report),
    }[name]
    sink = StreamOutput(output, interval)
    start_query(
        stream_table(spark, deliveries, DELIVERIES_SCHEMA), sink
    ).awaitTermination()
    return read_result(spark, sink)
