"""Task-side Parquet writer that, unlike Spark's, can limit part file size and write without renaming."""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from docketry.schema import LONG_TEXT_FIELDS, FREE_TEXT_FIELDS
from docketry.sources.blobs import create

TARGET_FILE_BYTES = 256 << 20
ROW_GROUP_BYTES = 64 << 20

# Approximate size of the footer metadata for one row group of records.
_FOOTER_BYTES_PER_GROUP = 3000


def group_batches_by_value(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Yield (value, batches) for each value of `column`, dropping that column. The input must be sorted by it."""

    def iter_runs() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            encoded = pc.run_end_encode(batch[column])
            payload = batch.drop_columns(column)
            run_ends = encoded.run_ends.to_pylist()
            for value, start, stop in zip(
                encoded.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield value, payload[start:stop]

    return (
        (value, map(itemgetter(1), group))
        for value, group in groupby(iter_runs(), itemgetter(0))
    )


def _split_batch(batch: pa.RecordBatch, max_bytes: float) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from _split_batch(batch[: len(batch) // 2], max_bytes)
        yield from _split_batch(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def _iter_row_groups(
    batches: Iterable[pa.RecordBatch], max_bytes: float
) -> Iterator[pa.Table]:
    """Yield tables of at most `max_bytes` uncompressed. A row that exceeds the limit gets its own table."""
    buffer, buffered_bytes = [], 0
    for chunk in chain.from_iterable(
        _split_batch(batch, max_bytes) for batch in batches
    ):
        if buffer and buffered_bytes + chunk.nbytes > max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def _leaf_columns(name: str, data_type: pa.DataType) -> list[str]:
    if pa.types.is_list(data_type):
        return _leaf_columns(f"{name}.list.element", data_type.value_type)
    if pa.types.is_struct(data_type):
        return [
            leaf
            for field in data_type
            for leaf in _leaf_columns(f"{name}.{field.name}", field.type)
        ]
    return [name]


def write_parts(
    batches: Iterable[pa.RecordBatch],
    folder_uri: str,
    name_prefix: str,
    target_bytes: float = TARGET_FILE_BYTES,
) -> Iterator[tuple[str, int, int]]:
    """Stream batches into Snappy-compressed part files, rolling over to a new file at `target_bytes`.

    Yields (file name, row count, size in bytes) for each file. A file exceeds `target_bytes` by at most half the
    target, or by one row. File names are unique per call, so two task attempts never write to the same file.
    """
    row_groups = _iter_row_groups(batches, min(target_bytes / 2, ROW_GROUP_BYTES))
    attempt_id = uuid4().hex[:16]
    for part_index, first in enumerate(row_groups):
        file_name = f"{name_prefix}-{attempt_id}-{part_index:04}.snappy.parquet"
        row_count = 0
        leaf_columns = [
            leaf
            for field in first.schema
            for leaf in _leaf_columns(field.name, field.type)
        ]
        options = {
            "use_dictionary": [
                leaf for leaf in leaf_columns if leaf not in LONG_TEXT_FIELDS
            ],
            "write_statistics": [
                leaf for leaf in leaf_columns if leaf not in FREE_TEXT_FIELDS
            ],
        }
        with create(f"{folder_uri}/{file_name}") as sink:
            with pq.ParquetWriter(
                sink, first.schema, compression="snappy", store_schema=False, **options
            ) as writer:
                for group_count, row_group in enumerate(
                    chain([first], row_groups), start=1
                ):
                    writer.write_table(row_group)
                    row_count += len(row_group)
                    if (
                        sink.tell() + group_count * _FOOTER_BYTES_PER_GROUP
                        >= target_bytes
                    ):
                        break
            size_bytes = sink.tell()
        yield file_name, row_count, size_bytes
