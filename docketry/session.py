"""SparkSession creation and configuration."""

import os

from pyspark.sql import SparkSession

from docketry.errors import JobError

# Keep the last value of a duplicate JSON key. By default, Spark's VARIANT parser rejects duplicate keys.
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# A record can hold a megabyte of text, so columnar batch sizes are lower than Spark's defaults.
# Output file size roughly matches the shuffle partition size.
WIDE_ROW_DEFAULTS = {
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1024",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Commit files to S3 by completing multipart uploads, because a rename on S3 copies the data.
_COMMIT_PROTOCOL = "org.apache.spark.internal.io.cloud.PathOutputCommitProtocol"
S3_COMMITTER_DEFAULTS = {
    "fs.s3a.committer.name": "magic",
    "spark.sql.sources.commitProtocolClass": _COMMIT_PROTOCOL,
    "spark.sql.parquet.output.committer.class": "org.apache.spark.internal.io.cloud.BindingParquetOutputCommitter",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Allow duplicate keys when parsing JSON. The setting stays enabled because Spark reads it at execution time."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
    return spark


def require_prepared_session(spark: SparkSession) -> None:
    if spark.conf.get(ALLOW_DUPLICATE_KEYS_SETTING).lower() != "true":
        raise JobError(
            f"set {ALLOW_DUPLICATE_KEYS_SETTING} to true, or pass the session to docketry.session.prepare"
        )


def has_s3_committer(spark: SparkSession) -> bool:
    """Return whether the spark-hadoop-cloud module is on the classpath."""
    return getattr(spark._jvm, "org.apache.spark.util.Utils").classIsLoadable(
        _COMMIT_PROTOCOL
    )


def get_session_defaults(spark: SparkSession) -> dict[str, str]:
    return WIDE_ROW_DEFAULTS | (
        S3_COMMITTER_DEFAULTS if has_s3_committer(spark) else {}
    )


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the session defaults without overriding existing settings, then call `prepare_session`."""
    for key, value in get_session_defaults(spark).items():
        if (
            spark.conf.get(key, None) is None
            and spark.conf.get(f"spark.hadoop.{key}", None) is None
        ):
            spark.conf.set(key, value)
    return prepare_session(spark)


def build_session(name: str = "docketry") -> SparkSession:
    """Return a tuned session. The Spark UI is disabled; the event log has the same information."""
    # When launched from plain Python, all tasks would share the default 1 GB heap. No effect under spark-submit.
    total_memory_bytes = os.sysconf("SC_PHYS_PAGES") * os.sysconf("SC_PAGE_SIZE")
    os.environ.setdefault("SPARK_DRIVER_MEMORY", f"{total_memory_bytes // 2 >> 20}m")
    return tune_session(
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
