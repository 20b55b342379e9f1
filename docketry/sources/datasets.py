"""Plain Parquet datasets, one folder each, such as `<root>/2018.parquet/part-*.parquet`.

Any Parquet reader can open them. A dataset is replaced only on request and only as a whole, and its earlier
version is then kept in `<root>/_replaced`. Data that changes row by row belongs in a `VersionedTable`.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from math import inf
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit, substring_index
from pyspark.sql.types import StringType, StructField, StructType

from docketry.errors import MissingInput, OutputExistsError
from docketry.functions.paths import PARQUET_SUFFIX, source_file
from docketry.functions.values import literal
from docketry.reporting import log
from docketry.schema import RECORD_SCHEMA
from docketry.sources.filesystem import Location
from docketry.sources.frames import create_small_df
from docketry.sources.parquet import write_parquet, write_partitions
from docketry.sources.parts import (
    TARGET_FILE_BYTES,
    group_batches_by_value,
    write_parts,
)
from docketry.sources.table import VersionedTable

# Backup directory under the datasets root. Overwritten data is retained here until its owner deletes it.
REPLACED_FOLDER = "_replaced"
# Empty marker file that distinguishes docketry's datasets from those of other writers.
OWNERSHIP_MARKER = "_WRITTEN_BY_DOCKETRY"

_MANAGED_FILE_PATTERN = re.compile(
    rf"\.?(part-.*\.parquet|_SUCCESS|{OWNERSHIP_MARKER})(\.crc)?"
)

# Matches values that are invalid directory names or that look already escaped.
_UNSAFE_NAME_PATTERN = re.compile(r"\.{0,2}|.*[/:].*|\(.*\)", re.DOTALL)


def _escape(value: str) -> str:
    """Convert a partition value to a directory name. Unsafe values are URL-encoded and wrapped in parentheses."""
    return (
        f"({quote(value, safe='')})" if _UNSAFE_NAME_PATTERN.fullmatch(value) else value
    )


def _unescape(name: str) -> str:
    return unquote(name[1:-1]) if name.startswith("(") and name.endswith(")") else name


class Datasets:
    """Datasets under `root`, one per value of the partition `column`, in directories named `<value><suffix>`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        column: str = "data_year",
        suffix: str = PARQUET_SUFFIX,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.column = column
        self.suffix = suffix

    def folder_name(self, value: str) -> str:
        return _escape(value) + self.suffix

    def values(self) -> list[str]:
        """Return the partition values of the existing datasets."""
        names = (name for name in self.root.subfolders() if name.endswith(self.suffix))
        return [_unescape(name.removesuffix(self.suffix)) for name in names]

    def folder(self, value: str) -> Location:
        return self.root / self.folder_name(value)

    def write(
        self,
        df: DataFrame,
        expected_values: Iterable[str] = (),
        single_file: bool = False,
        replace: bool = False,
    ) -> None:
        """Write all datasets in one pass over `df`, creating empty ones for any missing `expected_values`.

        Rows are rebalanced, so file sizes follow Spark's advisory partition size regardless of input partitioning.
        Datasets are written to a hidden staging directory and renamed into place. On object stores, where a rename
        copies the data, this delegates to `write_in_place`. `single_file` uses one task per dataset, so it only suits
        small datasets. With `replace`, only datasets that receive new rows are overwritten.
        """
        expected_values = sorted(set(expected_values))
        if self.root.on_object_store():
            values = expected_values or [
                row[0] for row in df.select(self.column).distinct().collect()
            ]
            self.write_in_place(df, values, single_file, replace)
            return
        self._require_writable(expected_values, replace)
        staging_dir = self.root / f"_staging-{uuid4().hex}"
        try:
            staged = write_partitions(
                self._dealt(df, expected_values, single_file), staging_dir, self.column
            )
            self._require_writable(staged, replace)
            for value, name in staged.items():
                (staging_dir / name / OWNERSHIP_MARKER).touch()
                self._swap(value, staging_dir / name)
        finally:
            staging_dir.store.delete(staging_dir.path, True)
        self._write_empty(df, set(expected_values) - set(self.values()))

    def write_in_place(
        self,
        df: DataFrame,
        values: Iterable[str],
        single_file: bool = False,
        replace: bool = False,
    ) -> None:
        """Write the datasets for `values` in one job, uploading each part file directly to its final path.

        A new dataset is committed when its `_SUCCESS` marker appears. Part files from failed or duplicate task
        attempts are deleted first. Overwrites are not atomic: old part files are moved out only after the new ones
        are complete, so avoid concurrent reads. To recover from an interrupted run, rerun with `replace`.
        """
        values, existing_values, prefix = (
            sorted(set(values)),
            set(self.values()),
            f"part-{uuid4().hex[:16]}",
        )
        self._require_writable(values, replace)
        column = self.column
        uris = {value: self.folder(value).uri for value in values}

        def upload_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for value, group in group_batches_by_value(batches, column):
                for name, _, _ in write_parts(
                    group,
                    uris[value],
                    prefix,
                    inf if single_file else TARGET_FILE_BYTES,
                ):
                    yield pa.record_batch({"value": [value], "name": [name]})

        for value in set(values) - existing_values:
            (self.folder(value) / OWNERSHIP_MARKER).touch()
        partitioned_df = self._dealt(
            df.filter(col(column).isin(values)), values, single_file
        ).sortWithinPartitions(column)
        uploaded = partitioned_df.mapInArrow(
            upload_parts, "value STRING, name STRING"
        ).collect()
        part_names = {part.name for part in uploaded}
        written_values = {part.value for part in uploaded}
        for folder in map(self.folder, sorted(written_values)):
            self._commit_parts(folder, part_names, prefix)
        self._write_empty(df, set(values) - existing_values - written_values)

    def _commit_parts(self, folder: Location, names: set[str], run_prefix: str) -> None:
        """Commit the part files in `names`. Delete this run's other parts and back up those from previous runs."""
        previous_parts = []
        for name in set(folder.matches("part-*.parquet")) - names:
            if name.startswith(run_prefix):
                folder.store.delete((folder / name).path, False)
            else:
                previous_parts.append(name)
        if previous_parts:
            backup_dir = self._keep_for(folder).make_folder()
            for name in previous_parts:
                (folder / name).rename_to(backup_dir / name)
        (folder / "_SUCCESS").touch()

    def _dealt(
        self, df: DataFrame, values: Sequence[str], single_file: bool
    ) -> DataFrame:
        if not single_file:
            return df.hint("rebalance", self.column)
        partition_id = array_position(
            lit(list(values)).cast("array<string>"), col(self.column)
        )
        return df.repartitionById(len(values) + 1, partition_id.cast("int"))

    def _write_empty(self, df: DataFrame, values: Iterable[str]) -> None:
        for folder in map(self.folder, values):
            write_parquet(
                create_small_df(self.spark, [], df.drop(self.column).schema),
                folder,
                append=True,
            )
            (folder / OWNERSHIP_MARKER).touch()

    def _keep_for(self, folder: Location) -> Location:
        """Return a unique backup location for the previous version of a dataset."""
        backup_dir = (
            self.root / REPLACED_FOLDER / uuid4().hex[:12]
        ).make_folder() / folder.path.getName()
        log.info("the earlier version of %s is kept in %s", folder, backup_dir)
        return backup_dir

    def _swap(self, value: str, staged_dir: Location) -> None:
        """Move a staged dataset into place, backing up any previous version and preserving unmanaged files."""
        folder = self.folder(value)
        if not folder.exists():
            staged_dir.rename_to(folder)
            return
        backup_dir = self._keep_for(folder)
        unmanaged_files = [
            name
            for name in folder.matches("*")
            if not _MANAGED_FILE_PATTERN.fullmatch(name)
        ]
        folder.rename_to(backup_dir)
        staged_dir.rename_to(folder)
        for name in unmanaged_files:
            (backup_dir / name).rename_to(folder / name)

    def _require_writable(self, values: Iterable[str], replace: bool) -> None:
        if not replace:
            self.require_new(values)
        for folder in map(
            self.folder, sorted(set(values) & set(self.values())) if replace else ()
        ):
            if not (folder / OWNERSHIP_MARKER).exists():
                raise OutputExistsError(
                    f"{folder} was written by something else and is not replaced"
                )

    def read(
        self,
        values: Iterable[str] | None = None,
        schema: StructType | None = RECORD_SCHEMA,
    ) -> DataFrame:
        """Read the datasets for `values` (default: all) into one DataFrame, without listing other datasets' files.

        With `schema=None`, the schema is inferred from the files.
        """
        selected_values = (
            set(self.values()) if values is None else set(self.values()) & set(values)
        )
        if not selected_values:
            fields = [
                *(schema or RECORD_SCHEMA),
                StructField(self.column, StringType()),
            ]
            return create_small_df(self.spark, [], StructType(fields))
        patterns = [self.folder(value).pattern for value in sorted(selected_values)]
        reader = _create_parts_reader(self.spark)
        df = (
            reader.schema(schema).parquet(*patterns)
            if schema
            else _read_as_stored(reader, patterns)
        )
        return df.withColumn(self.column, self._value_of_file(sorted(selected_values)))

    def _value_of_file(self, values: Sequence[str]) -> Column:
        map_entries = ", ".join(
            f"{literal(self.folder_name(value))}, {literal(value)}" for value in values
        )
        return expr(f"map({map_entries})")[
            substring_index(source_file(segments=2), "/", 1)
        ]

    def require_new(self, values: Iterable[str]) -> None:
        """Raise OutputExistsError if a dataset already exists for any of `values`."""
        conflicts = sorted(set(values) & set(self.values()))
        if conflicts:
            raise OutputExistsError(
                f"{self.root} already holds {', '.join(map(self.folder_name, conflicts))}"
            )


def _create_parts_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that ignores non-Parquet files in a dataset directory."""
    return spark.read.option("pathGlobFilter", f"*{PARQUET_SUFFIX}")


def _read_as_stored(reader: DataFrameReader, patterns: Sequence[str]) -> DataFrame:
    """Read with schema merging, falling back to the record schema if column types conflict."""
    try:
        return reader.parquet(*patterns, mergeSchema=True)
    except (Py4JJavaError, PySparkException) as exc:
        if "CANNOT_MERGE" not in str(exc):
            raise
    log.warning(
        "the files store a column with different types, so they are read as records; see schema-drift"
    )
    return reader.schema(RECORD_SCHEMA).parquet(*patterns)


def open_dataset(
    spark: SparkSession,
    address: str,
    years: Iterable[str] | None = None,
    as_stored: bool = False,
) -> DataFrame:
    """Read a Parquet file, a Parquet directory, a directory of yearly datasets or a versioned table.

    `years` filters on data_year. For a single dataset such as `2018.parquet`, a missing data_year column
    is derived from the dataset name unless `as_stored` is set.
    """
    location = Location(spark, address)
    if not location.exists():
        raise MissingInput(f"{address} does not exist")
    table = VersionedTable(spark, address)
    yearly_datasets = Datasets(spark, address)
    if table.version:
        return table.records(years)
    if yearly_datasets.values():
        return yearly_datasets.read(years, schema=None)
    is_managed = location.is_folder() and (location / OWNERSHIP_MARKER).exists()
    df = _read_as_stored(
        _create_parts_reader(spark) if is_managed else spark.read, [location.pattern]
    )
    if "data_year" in df.columns:
        df = df.withColumn("data_year", col("data_year").cast("string"))
    elif as_stored:
        return df
    else:
        df = df.withColumn(
            "data_year", lit(location.path.getName().removesuffix(PARQUET_SUFFIX))
        )
    return df if years is None else df.filter(col("data_year").isin(*years))
