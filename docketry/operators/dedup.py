"""Deduplication and top-N selection by key.

Every operator here reduces each key on the map side, before the shuffle. Even a skewed key that holds a
third of all rows therefore reaches its reducer as one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from docketry.functions.paths import is_unsafe_path
from docketry.functions.values import application_number_key, task_shard

YEAR_AND_NUMBER = ["data_year", "application_number"]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based rank in `rank_column`."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= n)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column]
) -> DataFrame:
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def top_n_per_key_two_stage(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Apply `top_n_per_key` per shard and then globally, for low-cardinality keys present in every task."""
    sharded = df.withColumn("_shard", task_shard())
    candidates = top_n_per_key(sharded, [*keys, "_shard"], order_by, n, "_rank").drop(
        "_shard", "_rank"
    )
    return top_n_per_key(candidates, keys, order_by, n, rank_column)


def first_file_per_number(
    records: DataFrame, number: str = "application_number"
) -> DataFrame:
    """Deduplicate by year and the `number` column, keeping the smallest path. Null numbers become ''."""
    keyed = records.withColumn(number, coalesce(number, lit("")))
    return first_row_per_key(keyed, ["data_year", number], ["file_path"])


def newest_version(versions: DataFrame) -> DataFrame:
    """Return the latest version of each path, breaking ties by highest delivery_id, nulls last."""
    return first_row_per_key(
        versions, ["file_path"], [desc("modified_at"), desc_nulls_last("delivery_id")]
    )


def upsert_files(files: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert deliveries into the packed files by path. A delivery replaces a file unless the delivery is older."""
    versions = files.unionByName(deliveries, allowMissingColumns=True)
    return newest_version(versions).select(*files.columns)


def resolve_archive_members(
    members: DataFrame, across_archives: bool = True, path: str | Column = "file_path"
) -> DataFrame:
    """Resolve members as if extracting archives in name order: skip unsafe paths and keep the last duplicate.

    Members are deduplicated by `path`. With `across_archives=False` each archive is resolved independently.
    Rows that report archive corruption are preserved.
    """
    eligible_members = members.filter(~is_unsafe_path() | isnotnull("damage"))
    scope = (
        when(isnull("file_path"), col("archive_path"))
        if across_archives
        else "archive_path"
    )
    return first_row_per_key(
        eligible_members, [path, scope], [desc("archive_path"), desc("member_no")]
    )


def deduplicate_by_application_number(records: DataFrame) -> DataFrame:
    """Keep one row per application number, from its earliest year, with the original row count as `copies`.

    Ties are broken by row hash, so the result is deterministic across reruns and task retries.
    """
    value_columns = [name for name in records.columns if name != "application_number"]
    groups = records.groupBy(application_number_key().alias("application_number")).agg(
        min_by(
            struct(*value_columns), struct("data_year", xxhash64(*value_columns))
        ).alias("first"),
        count("*").alias("copies"),
    )
    return groups.select("application_number", "first.*", "copies")
