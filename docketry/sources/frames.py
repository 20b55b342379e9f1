"""Helpers for creating, repartitioning and mapping DataFrames."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketry.sources.blobs import iter_batch_rows, to_batches


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few tuples, such as one per year. Uses Arrow, so reading it needs no Python worker."""
    spark_schema = _to_struct_type(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def ensure_min_partitions(df: DataFrame, range_column: str | None = None) -> DataFrame:
    """Repartition `df` if it has fewer partitions than cores; otherwise return it unchanged.

    Use this before work that costs more than a shuffle. Pass `range_column` to range-partition by that column,
    which keeps adjacent values in the same task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return (
        df.repartitionByRange(parallelism, range_column)
        if range_column
        else df.repartition(parallelism)
    )


def flat_map_files(
    files: DataFrame, func: Callable[..., Iterable[tuple]], schema: StructType | str
) -> DataFrame:
    """Call `func` on the executors with each row's values as arguments, and return a DataFrame of its output tuples."""
    spark_schema = _to_struct_type(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches):
        return to_batches(
            (result for row in iter_batch_rows(batches) for result in func(*row)),
            arrow_schema,
        )

    return files.mapInArrow(map_batches, spark_schema)
