"""Structured Streaming sources for Parquet tables and directories of raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docketry.errors import MissingInput
from docketry.functions.values import literal
from docketry.scratch import temporary_scratch
from docketry.sources.filesystem import Location
from docketry.sources.parquet import write_parquet
from docketry.sources.tree import (
    LISTING_SCHEMA,
    TASK_BYTES,
    repartition_by_size,
    list_files,
)

BATCH_BYTES = 64 << 30

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def stream_table(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a Parquet table as a stream, including both existing files and files added later."""
    table = Location(spark, path)
    if not table.exists():
        raise MissingInput(f"{path} does not exist")
    # The file source requires a directory or a glob, so a single file is passed as the glob `{name}`.
    parent, _, name = Location(spark, table.uri).pattern.rpartition("/")
    pattern = table.pattern if table.is_folder() else f"{parent}/{{{name}}}"
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(pattern)


class DirectoryWatcher:
    """Discover new files under `root`, including the hidden and empty files that Spark's file source skips.

    Each `poll` lists the tree and appends new paths to a manifest table in `manifest_dir`. Only the manifest is
    streamed; tasks read the file contents. Each path is emitted once, so a file should be complete when it appears.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str, manifest_dir: str):
        self.spark = spark
        self.root = Location(spark, root).require_folder()
        self.suffix = suffix
        self.arrivals = Location(spark, manifest_dir).make_folder()

    def poll(self) -> None:
        with temporary_scratch(self.spark):
            seen_df = self.spark.read.schema(LISTING_SCHEMA).parquet(
                self.arrivals.pattern
            )
            new_df = list_files(self.spark, self.root.address, suffix=self.suffix).join(
                seen_df, "file_path", "left_anti"
            )
            if not new_df.isEmpty():
                write_parquet(repartition_by_size(new_df), self.arrivals, append=True)

    def stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Poll once, and return the stream of file_path, size_bytes, modified_at and file_uri."""
        self.poll()
        options = {
            "maxFilesPerTrigger": max(batch_bytes // TASK_BYTES, 1),
            "maxFileAge": _MAX_FILE_AGE,
        }
        return (
            self.spark.readStream.schema(LISTING_SCHEMA)
            .options(**options)
            .parquet(self.arrivals.pattern)
        )

    def feed(self, query: StreamingQuery, interval: str | None) -> None:
        """Block until `query` terminates, polling for new files every `interval` if one is set."""
        if not interval:
            query.awaitTermination()
            return
        seconds = (
            self.spark.sql(f"SELECT INTERVAL {literal(interval)}")
            .first()[0]
            .total_seconds()
        )
        while not query.awaitTermination(max(round(seconds), 1)):
            self.poll()
