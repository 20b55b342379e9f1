"""Streaming jobs that maintain monitoring reports on deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from docketry.functions.paths import is_json_file
from docketry.operators.documents import KEPT, classify_files, extract_valid_records
from docketry.sources.table import TableLayout
from docketry.streaming.sinks import MicroBatch, StreamOutput

COUNTERS_TABLE = "counters"
DUPLICATES_TABLE = "duplicates"

# The duplicate report spans years, so it is sharded by application number for storage and compaction.
REPORT_SHARDS = 4

# An application's row only changes on a new delivery, so the row with the highest delivery count is the latest.
_NUMBER_KEYED_LAYOUT = TableLayout(
    "shard", key=["application_number"], newest_by=["deliveries"]
)

_DAY_MICROS = 24 * 60 * 60 * 1_000_000


def count_daily(deliveries: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Maintain `counters` of scanned, kept, filtered and late deliveries per UTC modification date and data year.

    Deliveries are deduplicated by delivery_id. The table has only one row per date and year, so each micro-batch
    overwrites it in full.
    """
    events = classify_files(deliveries.filter(is_json_file())).selectExpr(
        "delivery_id",
        f"date_from_unix_date(int(floor(unix_micros(modified_at) / {_DAY_MICROS}))) AS modified_day",
        "data_year",
        f"status = '{KEPT}' AS is_kept",
        f"unix_micros(received_at) - unix_micros(modified_at) > {_DAY_MICROS} AS is_late",
    )
    counters = (
        events.dropDuplicates(["delivery_id"])
        .groupBy("modified_day", "data_year")
        .agg(
            count("*").alias("scanned"),
            count_if("is_kept").alias("kept"),
            count_if(~col("is_kept")).alias("filtered"),
            count_if("is_late").alias("late"),
        )
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        batch.write(COUNTERS_TABLE, batch_df, replace_all=True)

    return output.start(counters, write_batch, "complete")


def daily_counters(spark: SparkSession, output: StreamOutput) -> DataFrame:
    return output.table(spark, COUNTERS_TABLE).read()


def watch_duplicates(deliveries: DataFrame, output: StreamOutput) -> StreamingQuery:
    """Maintain a report of application numbers delivered under multiple paths. Read it with `duplicate_report`.

    Each delivery is stacked into two rows, one for its file_path and one for its delivery_id. Deduplicating and
    counting them gives both distinct counts with only a few values of aggregation state per application number,
    regardless of how many files it has.
    """
    stacked = (
        extract_valid_records(deliveries)
        .filter("application_number IS NOT NULL")
        .selectExpr(
            "application_number",
            "decision",
            "stack(2, file_path, NULL, NULL, delivery_id) AS (file_path, delivery_id)",
        )
    )
    report = (
        stacked.dropDuplicates(["application_number", "file_path", "delivery_id"])
        .groupBy("application_number")
        .agg(
            count("file_path").alias("files"),
            count("delivery_id").alias("deliveries"),
            F.min("file_path").alias("first_path"),
            (F.min("decision") < F.max("decision")).alias("conflicting"),
        )
        .filter("files > 1")
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        shard = expr(f"string(pmod(hash(application_number), {REPORT_SHARDS}))")
        batch.write(
            DUPLICATES_TABLE, batch_df.withColumn("shard", shard), _NUMBER_KEYED_LAYOUT
        )

    return output.start(report, write_batch, "update")


def duplicate_report(spark: SparkSession, output: StreamOutput) -> DataFrame:
    """Return each duplicated application number's file count, delivery count, first path and decision conflict flag."""
    return output.table(spark, DUPLICATES_TABLE).read().drop("shard")
