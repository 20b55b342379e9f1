"""Shared Parquet writers that use Snappy compression and dictionary encoding, and never overwrite existing data."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from docketry.schema import LONG_TEXT_FIELDS
from docketry.sources.filesystem import Location

# Long text values don't repeat, so dictionary encoding them is wasted work. Min/max statistics are
# truncated because the footers would otherwise contain entire descriptions.
PARQUET_OPTIONS = {
    "compression": "snappy",
    "parquet.enable.dictionary": "true",
    **{f"parquet.enable.dictionary#{name}": "false" for name in LONG_TEXT_FIELDS},
    "parquet.statistics.truncate.length": "64",
}

# The partition value that Spark writes for an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_parquet(
    df: DataFrame,
    folder: Location | str,
    partition_by: str | None = None,
    append: bool = False,
) -> None:
    """Write `df` as Parquet. Fails if `folder` already exists, unless `append` is set."""
    target = Location(df.sparkSession, str(folder))
    if not append:
        target.require_new()
    df.write.options(**PARQUET_OPTIONS).parquet(
        target.address, "append" if append else "error", partition_by
    )


def write_and_reopen(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` to a new folder and return a DataFrame backed by the written files."""
    write_parquet(df, folder)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(Location(spark, folder).pattern)


def write_partitions(
    df: DataFrame, folder: Location, partition_column: str
) -> dict[str, str]:
    """Write `df` partitioned by a non-null string column. Return a mapping of partition value to subfolder name."""
    write_parquet(df, folder, partition_by=partition_column)
    value_by_folder = {
        name: unquote(name.partition("=")[2])
        for name in folder.subfolders()
        if "=" in name
    }
    return {
        "" if value == _HIVE_DEFAULT_PARTITION else value: name
        for name, value in value_by_folder.items()
    }
