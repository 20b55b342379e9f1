"""Inspect and decode individual Parquet files of unknown origin.

Use Spark's Parquet reader for valid datasets (see `datasets`). That reader cannot read files embedded in a
table, returns partial results for a file that is corrupt partway through, and fails on column type mismatches.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from docketry.functions.paths import is_data_file
from docketry.schema import RECORD_FIELDS, RECORD_SCHEMA
from docketry.sources.blobs import (
    BATCH_BYTES,
    Content,
    iter_batch_rows,
    open_content,
    decode_all_or_nothing,
)
from docketry.sources.frames import flat_map_files
from docketry.sources.tree import file_content_column, file_size_column

FOOTER_SCHEMA = (
    "file_path STRING, size_bytes BIGINT, row_count BIGINT, row_groups BIGINT, column_names ARRAY<STRING>, "
    "retyped_columns ARRAY<STRING>, damage STRING"
)
SCAN_SCHEMA = StructType(
    [
        *RECORD_SCHEMA.fields,
        StructField("file_path", StringType()),
        StructField("damage", StringType()),
    ]
)

DECODE_BATCH_ROWS = 1024
MAX_MERGED_BATCHES = 256

_RECORD_ARROW_SCHEMA = to_arrow_schema(RECORD_SCHEMA)
_SCAN_ARROW_SCHEMA = to_arrow_schema(SCAN_SCHEMA)
_CORRUPTION_ERRORS = (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError)


def _open_parquet(content: Content) -> pq.ParquetFile:
    return pq.ParquetFile(
        pa.BufferReader(content)
        if isinstance(content, bytes)
        else open_content(content)
    )


def _is_list_type(data_type: pa.DataType) -> bool:
    return isinstance(data_type, (pa.ListType, pa.LargeListType, pa.FixedSizeListType))


def _is_same_type(actual: pa.DataType, expected: pa.DataType) -> bool:
    """Compare types as stored in Parquet, ignoring nullability, struct field order and in-memory layout."""
    if pa.types.is_dictionary(actual):
        return _is_same_type(actual.value_type, expected)
    if _is_list_type(expected):
        return _is_list_type(actual) and _is_same_type(
            actual.value_type, expected.value_type
        )
    if pa.types.is_struct(expected):
        return (
            pa.types.is_struct(actual)
            and sorted(actual.names) == sorted(expected.names)
            and all(
                _is_same_type(actual.field(field.name).type, field.type)
                for field in expected
            )
        )
    return actual in (pa.string(), pa.large_string(), pa.string_view())


def _coerce_to_type(values: pa.Array, expected: pa.DataType) -> pa.Array:
    """Coerce `values` to `expected`: match struct fields by name, cast scalars to strings, null out other shapes."""
    actual = values.type
    if actual == expected:
        return values
    if _is_list_type(expected) and _is_list_type(actual):
        lists = pa.concat_arrays([values.cast(pa.list_(actual.value_type))])
        items = _coerce_to_type(lists.values, expected.value_type)
        return pa.ListArray.from_arrays(
            lists.offsets, items, expected, mask=lists.is_null()
        )
    if pa.types.is_struct(expected) and pa.types.is_struct(actual):
        field_arrays = _align_columns_by_name(
            dict(zip(actual.names, values.flatten())), expected, len(values)
        )
        return pa.StructArray.from_arrays(
            field_arrays, fields=list(expected), mask=values.is_null()
        )
    if pa.types.is_nested(expected) or pa.types.is_nested(actual):
        return pa.nulls(len(values), expected)
    try:
        return values.cast(expected)
    except pa.ArrowInvalid:
        strings = [
            None if raw is None else raw.decode(errors="replace")
            for raw in values.to_pylist()
        ]
        return pa.array(strings, expected)


def _align_columns_by_name(
    columns: dict[str, pa.Array], expected: Iterable[pa.Field], num_rows: int
) -> list[pa.Array]:
    return [
        (
            _coerce_to_type(columns[field.name], field.type)
            if field.name in columns
            else pa.nulls(num_rows, field.type)
        )
        for field in expected
    ]


def _decode_batches(content: Content) -> Iterator[pa.RecordBatch]:
    with _open_parquet(content) as parquet:
        remaining_rows = parquet.metadata.num_rows
        for batch in (
            parquet.iter_batches(DECODE_BATCH_ROWS, use_threads=False)
            if remaining_rows
            else ()
        ):
            remaining_rows -= batch.num_rows
            yield batch
    if remaining_rows:
        raise pa.ArrowInvalid("the pages don't hold as many rows as the footer says")


def _select_record_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return {
        name: column
        for name, column in zip(batch.schema.names, batch.columns)
        if name in RECORD_FIELDS
    }


def decode_records(content: Content) -> Iterator[pa.RecordBatch]:
    """Stream an already validated file as batches that conform to the record schema."""
    for batch in _decode_batches(content):
        yield pa.record_batch(
            _align_columns_by_name(
                _select_record_columns(batch), _RECORD_ARROW_SCHEMA, batch.num_rows
            ),
            schema=_RECORD_ARROW_SCHEMA,
        )


def _scan_file(file_path: str, content: Content) -> Iterator[pa.RecordBatch]:
    def build_scan_batch(columns: dict[str, pa.Array], num_rows: int) -> pa.RecordBatch:
        columns["file_path"] = pa.repeat(pa.scalar(file_path, pa.string()), num_rows)
        return pa.record_batch(
            _align_columns_by_name(columns, _SCAN_ARROW_SCHEMA, num_rows),
            schema=_SCAN_ARROW_SCHEMA,
        )

    try:
        batches = decode_all_or_nothing(
            lambda: _decode_batches(content),
            size_of=pa.RecordBatch.get_total_buffer_size,
        )
    except _CORRUPTION_ERRORS as exc:
        yield build_scan_batch({"damage": pa.array([str(exc)])}, 1)
        return
    for batch in batches:
        yield build_scan_batch(_select_record_columns(batch), batch.num_rows)


def _scan_all(files: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan the files in a partition, merging small batches to reduce per-batch overhead."""
    buffer, buffered_bytes = [], 0
    for file_path, content in iter_batch_rows(files):
        for batch in _scan_file(file_path, content):
            buffer.append(batch)
            buffered_bytes += batch.get_total_buffer_size()
            if buffered_bytes >= BATCH_BYTES or len(buffer) >= MAX_MERGED_BATCHES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def scan_data_files(files: DataFrame) -> DataFrame:
    """Decode every data file into rows of the record schema, with file_path and a null `damage`.

    A corrupt or truncated file emits no records, only a single row with the error message in `damage`.
    """
    return (
        files.where(is_data_file())
        .select("file_path", file_content_column(files))
        .mapInArrow(_scan_all, SCAN_SCHEMA)
    )


def read_footers(files: DataFrame, decode_pages: bool = False) -> DataFrame:
    """Return each data file's footer metadata (row count, row groups and columns), or an error in `damage`.

    Only the end of a stored file is fetched. Set `decode_pages` to also detect corrupt pages in files with
    a valid footer, at the cost of a full read.
    """

    def read_footer(file_path: str, size: int, content: Content) -> Iterator[tuple]:
        try:
            with _open_parquet(content) as parquet:
                schema = parquet.schema_arrow
                footer = parquet.metadata
            if decode_pages:
                deque(_decode_batches(content), maxlen=0)
        except _CORRUPTION_ERRORS as exc:
            yield file_path, size, None, None, None, None, str(exc)
            return
        actual_types = dict(zip(schema.names, schema.types))
        retyped_columns = [
            f.name
            for f in _RECORD_ARROW_SCHEMA
            if f.name in actual_types
            and not _is_same_type(actual_types[f.name], f.type)
        ]
        yield file_path, size, footer.num_rows, footer.num_row_groups, schema.names, retyped_columns, None

    data_files_df = files.where(is_data_file()).select(
        "file_path", file_size_column(files), file_content_column(files)
    )
    return flat_map_files(data_files_df, read_footer, FOOTER_SCHEMA)


def read_first_rows(files: DataFrame, limit: int) -> Iterator[tuple[str, pa.Table]]:
    """Return the path and first `limit` rows of each readable file in its original schema, sorted by path.

    Results are collected to the driver, so use this only for a few files.
    """

    def read_head(file_path: str, content: Content) -> Iterator[tuple]:
        sink = pa.BufferOutputStream()
        try:
            with _open_parquet(content) as parquet:
                batches = (
                    islice(parquet.iter_batches(limit), limit)
                    if parquet.metadata.num_rows
                    else ()
                )
                pq.write_table(
                    pa.Table.from_batches(batches, parquet.schema_arrow)[:limit], sink
                )
        except _CORRUPTION_ERRORS:
            return
        yield file_path, sink.getvalue().to_pybytes()

    heads_df = flat_map_files(
        files.select("file_path", file_content_column(files)),
        read_head,
        "file_path STRING, head BINARY",
    )
    return (
        (file_path, pq.read_table(pa.BufferReader(head)))
        for file_path, head in sorted(heads_df.collect())
    )


def get_corrupt_files(scanned_df: DataFrame) -> DataFrame:
    """Return file_path and damage for each corrupt file found by `scan_data_files` or `read_footers`."""
    return scanned_df.where("damage IS NOT NULL").select("file_path", "damage")
