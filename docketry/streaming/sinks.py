"""Exactly-once sinks that write micro-batches to versioned tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docketry.sources.filesystem import Location
from docketry.sources.table import TableLayout, VersionedTable

# Maximum number of writes per table partition. Compaction enforces this however long the stream runs.
MAX_LAYERS = 16


@dataclass(frozen=True)
class MicroBatch:
    """Idempotent writer of one micro-batch to the tables under `folder`.

    Each table stores the batch ID in the same commit as the rows. When Spark replays a batch after a restart,
    it is written only to the tables that have not committed it yet.
    """

    folder: str
    query_id: str
    number: int

    def write(
        self,
        name: str,
        df: DataFrame,
        layout: TableLayout = TableLayout(),
        replace_all: bool = False,
    ) -> None:
        """Append `df` to the table `name`, or upsert it if the table has a key."""
        table = VersionedTable(df.sparkSession, f"{self.folder}/{name}", layout)
        if table.progress.get(self.query_id, -1) < self.number:
            table.write(
                df, table.folders if replace_all else (), {self.query_id: self.number}
            )
        else:
            # Stateful operators only commit their state if the batch is consumed, so run a no-op write.
            df.write.format("noop").mode("append").save()
        table.merge_recent(MAX_LAYERS)


@dataclass(frozen=True)
class StreamOutput:
    """The output folder for a streaming job's tables and checkpoint.

    With a trigger `interval` such as "5 minutes", the job runs indefinitely; otherwise it processes the available
    data and stops. Restarting with the same folder resumes from the checkpoint.
    """

    folder: str
    interval: str | None = None

    def table(self, spark: SparkSession, name: str) -> VersionedTable:
        return VersionedTable(spark, f"{self.folder}/{name}")

    def start(
        self,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, MicroBatch], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a streaming query that calls `batch_handler` for each micro-batch."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_handler(batch_df, MicroBatch(self.folder, query_id, batch_id))

        checkpoint_dir = Location(stream.sparkSession, self.folder) / "_progress"
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.foreachBatch(write_batch)
            .outputMode(mode)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=checkpoint_dir.address)
