"""DataFrame utilities shared by several operators."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    isnull,
    lit,
    sequence,
    xxhash64,
)

from docketry.functions.values import quoted
from docketry.operators.dedup import top_n_per_key

Batches = Iterable[pa.RecordBatch]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SUM_BLOCK = 2048
_SUM_SCHEMA = "block BIGINT, numbers BINARY"


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key() -> Column:
    """Return a hash that, together with doc_id, distinguishes documents with null or duplicate ids."""
    return xxhash64(doc_id(), text_or_empty()).alias("row_key")


def document_key(key: Column | str = "row_key") -> Column:
    """Combine doc_id and a row key into a single non-null join key."""
    return concat_ws(":", doc_id(), F.hex(key))


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, for steps that materialize their results as tables."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def replicate_documents(
    docs_df: DataFrame, selection_df: DataFrame, num_copies: Column
) -> DataFrame:
    """Repeat each document `num_copies` times, as evaluated on its row in `selection_df`, preserving all columns.

    `selection_df` identifies documents by doc_id and row_key. Rows with the same id and text are deduplicated first,
    using a hash of the other columns as the tiebreaker. The documents are shuffled once.
    """
    key_col, count_col, rank_col = (
        f"{name}_{uuid4().hex}" for name in ("key", "count", "rank")
    )
    output_cols = [col(quoted(name)) for name in docs_df.columns]
    copy_counts_df = (
        selection_df.filter(num_copies > 0)
        .groupBy(document_key().alias(key_col))
        .agg(F.max(num_copies).alias(count_col))
    )
    tiebreak_cols = [
        col(quoted(name)).cast("string") for name in docs_df.columns if name != "text"
    ]
    keyed_df = docs_df.withColumn(key_col, document_key(row_key()))
    deduped_df = top_n_per_key(
        keyed_df, [key_col], [xxhash64(isnull("text"), *tiebreak_cols)], 1, rank_col
    )
    return (
        deduped_df.join(copy_counts_df, key_col)
        .withColumn(count_col, explode(sequence(lit(1), count_col)))
        .select(*output_cols)
    )


def in_sample_fraction(sample_hash: Column, fraction: float) -> Column:
    """Check whether a signed 64-bit hash falls in the lowest `fraction` of the hash range."""
    return sample_hash / 2.0**64 + 0.5 <= fraction


def bounded_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample the `size` rows with the smallest hash of `keys`, deterministically and regardless of partitioning.

    A hash threshold is first derived from the row count, so tasks emit only slightly more rows than needed.
    """
    sample_hash = xxhash64(lit("sample"), *keys)
    fraction = (1.2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(in_sample_fraction(sample_hash, fraction))
        .orderBy(sample_hash, *keys)
        .limit(size)
    )


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_labels: int
) -> DataFrame:
    """Return doc_id, text and `label_col` for up to `max_labels` non-null labels, a sample small enough to broadcast."""
    non_null_df = labels_df.select(doc_id(), label_col).dropna()
    sample_df = bounded_sample(non_null_df, max_labels, "doc_id", label_col).distinct()
    return docs_df.select(doc_id(), text_or_empty()).join(
        broadcast(sample_df), "doc_id"
    )


def _serialize_blocks(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if blocks:
        yield pa.record_batch(
            {
                "block": list(blocks),
                "numbers": [block.tobytes() for block in blocks.values()],
            }
        )


def _sum_blocks(batches: Batches) -> dict[int, np.ndarray]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, block_bytes in zip(
            batch["block"].to_pylist(), batch["numbers"].to_pylist()
        ):
            sums[start] = sums.get(start, 0) + np.frombuffer(block_bytes)
    return sums


def sum_over_partitions(
    df: DataFrame, partition_fn: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply `partition_fn` to each partition and sum the resulting arrays, which must all have the given shape.

    Executors sum the arrays block by block, so the driver collects one array regardless of the partition count.
    Retried tasks are not double-counted.
    """

    def compute_partial_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
        values = partition_fn(batches).astype(np.float64).ravel()
        blocks = {
            start: values[start : start + _SUM_BLOCK]
            for start in range(0, len(values), _SUM_BLOCK)
        }
        return _serialize_blocks(
            {start: block for start, block in blocks.items() if block.any()}
        )

    partial_sums_df = df.mapInArrow(compute_partial_sums, _SUM_SCHEMA).repartition(
        "block"
    )
    sums_df = partial_sums_df.mapInArrow(
        lambda batches: _serialize_blocks(_sum_blocks(batches)), _SUM_SCHEMA
    )
    total = np.zeros(shape)
    for start, block in _sum_blocks(sums_df.toArrow().to_batches()).items():
        total.ravel()[start : start + _SUM_BLOCK] = block
    return total
