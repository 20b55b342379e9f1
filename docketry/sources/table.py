"""A partitioned Parquet table with atomic commits.

Spark's overwrite mode deletes before it writes, cannot read the data it replaces, and leaves a mix of old and
new partitions if interrupted. Instead, each write is staged in a new folder, and a small commit file lists the
entries that make up the table. An entry is a folder, or a single file if other files in its folder were dropped.
Data files are never renamed or deleted, so commits are also atomic on object stores.

    <root>/data/write=<id>/data_year=2018/part-*.parquet
    <root>/_commits/0000000002.json
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, desc, lit, row_number
from pyspark.sql.types import StringType, StructField, StructType

from docketry.errors import ValidationError, MissingInput
from docketry.functions.paths import source_file
from docketry.sources.filesystem import Location
from docketry.sources.frames import create_small_df
from docketry.sources.parquet import write_partitions

# In tables that also store a job's bookkeeping rows, this column is true for data records.
IN_DATASET = "in_dataset"


@dataclass(frozen=True)
class TableLayout:
    """A table's partitioning and key configuration, fixed by its first commit.

    With a `key`, writes are merge-on-read upserts: each must have one row per key, and reads return the row with
    the highest `newest_by` values. The cost of an update therefore scales with its own size, not the table's.
    """

    partition_column: str = "data_year"
    key: Sequence[str] = ()
    newest_by: Sequence[str] = ()


class VersionedTable:
    """A snapshot of the table at `root` as of its latest commit. `version` is 0 before the first commit.

    Uses optimistic concurrency: a commit fails if another writer has committed since this instance was opened.
    """

    def __init__(
        self, spark: SparkSession, root: str, layout: TableLayout = TableLayout()
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.version = self._latest_version()
        self.layout = layout
        self.schema = StructType()
        self.folders: dict[str, list[str]] = {}
        self.progress: dict[str, int] = {}

        if self.version:
            commit = json.loads(self._commit_file(self.version).read_text())
            self.layout = TableLayout(**commit["layout"])
            self.schema = StructType.fromJson(commit["schema"])
            self.folders = commit["folders"]
            self.progress = commit["progress"]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default). The result is a snapshot, unaffected by later commits."""
        if not self.version:
            raise MissingInput(f"{self.root} holds no table")
        selected = (
            self.folders.keys()
            if partitions is None
            else self.folders.keys() & set(partitions)
        )
        return self._current_rows([self.folders[value] for value in selected])

    def locate(self, *columns: str) -> DataFrame:
        """Return the given columns for every stored row, with its source file as `table_file`."""
        return self._scan(
            self._folders_of(self.folders), self.schema, located=True
        ).select(*columns, "table_file")

    def split(self, files: Iterable[str]) -> tuple[DataFrame, DataFrame]:
        """Return the rows in `files` (as reported by `locate`) and the rows in all other files."""
        other_entries = [
            entry for entries in self._without(files).values() for entry in entries
        ]
        return self._scan(files, self.schema), self._scan(other_entries, self.schema)

    def records(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table as `read` does, excluding bookkeeping rows."""
        df = self.read(partitions)
        return (
            df.filter(IN_DATASET).drop(IN_DATASET) if IN_DATASET in df.columns else df
        )

    def write(
        self,
        df: DataFrame,
        replacing: Iterable[str] = (),
        progress: Mapping[str, int] | None = None,
        notes: Sequence[str] = (),
        dropping: Iterable[str] = (),
    ) -> DataFrame:
        """Atomically append `df`, drop the files in `dropping` and drop the old data of the partitions in `replacing`.

        `progress` is stored in the commit so that writers can track their position. New columns are merged into
        the table schema, except those in `notes`, which are metadata for this write only. Returns the written
        rows, including the `notes` columns, read back from their files.
        """
        staged = self._stage(df)
        self._commit(
            df.drop(*notes).schema, staged, replacing, progress or {}, dropping
        )
        return self._scan(staged.values(), df.schema.toNullable())

    def overwrite_partitions(self, df: DataFrame) -> list[str]:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite) and return their values."""
        staged = self._stage(df)
        self._commit(df.schema, staged, staged, {})
        return sorted(staged)

    def compact(self) -> None:
        """Compact every partition that has multiple writes into well-sized files."""
        self._merge([entries for entries in self.folders.values() if len(entries) > 1])

    def merge_recent(self, max_writes: int) -> None:
        """Compact each partition's most recent writes so that at most `max_writes` remain.

        Compaction is size-tiered: an older write is included only if it is at most twice the combined size of the
        newer ones, so each row is rewritten a logarithmic number of times.
        """
        to_compact = []
        for entries in (
            entries for entries in self.folders.values() if len(entries) > max_writes
        ):
            sizes = [(self.root / "data" / entry).size_bytes() for entry in entries]
            start_indices = (
                i
                for i, size in enumerate(sizes[:max_writes])
                if size <= 2 * sum(sizes[i + 1 :])
            )
            to_compact.append(entries[next(start_indices, max_writes - 1) :])
        self._merge(to_compact)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders and files from old versions and aborted writes.

        They are safe to delete once no job is running.
        """
        data_dir = self.root / "data"
        referenced = set(self._folders_of(self.folders))
        parent_dirs = {entry.rpartition("/")[0] for entry in referenced}
        folders = (
            f"{write}/{name}"
            for write in data_dir.subfolders()
            for name in (data_dir / write).subfolders()
        )
        entries = (
            entry
            for path in folders
            for entry in (self._files_in(path) if path in parent_dirs else [path])
        )
        return [
            (data_dir / entry).address for entry in entries if entry not in referenced
        ]

    def _commit_file(self, version: int) -> Location:
        return self.root / "_commits" / f"{version:010}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        upper = 1
        while self._commit_file(upper).exists():
            upper *= 2
        return (
            bisect_left(
                range(upper),
                True,
                upper // 2 + 1,
                key=lambda n: not self._commit_file(n).exists(),
            )
            - 1
        )

    def _merge(self, partitions: list[list[str]]) -> None:
        if partitions:
            self.write(
                self._current_rows(partitions),
                dropping=[entry for entries in partitions for entry in entries],
            )

    def _current_rows(self, partitions: list[list[str]]) -> DataFrame:
        """Read the given entries of each partition, keeping only the latest row per key if the table has one."""
        passthrough, to_dedup = [], []
        for entries in partitions:
            (to_dedup if self.layout.key and len(entries) > 1 else passthrough).extend(
                entries
            )
        if not to_dedup:
            return self._scan(passthrough, self.schema)
        window = Window.partitionBy(*self.layout.key).orderBy(
            *map(desc, self.layout.newest_by)
        )
        latest = (
            self._scan(to_dedup, self.schema)
            .withColumn("_age", row_number().over(window))
            .filter("_age = 1")
        )
        return self._scan(passthrough, self.schema).union(latest.drop("_age"))

    def _files_in(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in (self.root / "data" / folder).matches("part-*.parquet")
        ]

    def _without(self, excluded: Iterable[str]) -> dict[str, list[str]]:
        """Return each partition's entries minus `excluded`, expanding partly excluded folders into their files."""
        excluded = set(excluded)
        parent_dirs = {entry.rpartition("/")[0] for entry in excluded}

        def filter_entries(entries: list[str]) -> list[str]:
            paths = (
                path
                for entry in entries
                for path in (self._files_in(entry) if entry in parent_dirs else [entry])
            )
            return [path for path in paths if path not in excluded]

        return {
            value: filter_entries(entries) for value, entries in self.folders.items()
        }

    def _stage(self, df: DataFrame) -> dict[str, str]:
        table_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        mismatched_columns = [
            name for name, dtype in df.dtypes if table_types.get(name, dtype) != dtype
        ]
        if mismatched_columns:
            raise ValidationError(
                f"{self.root} stores {', '.join(mismatched_columns)} with another type"
            )
        if IN_DATASET in table_types and IN_DATASET not in df.columns:
            raise ValidationError(
                f"{self.root} holds the bookkeeping of another job, which alone may change it"
            )
        write_dir = f"write=w{uuid4().hex}"
        column = self.layout.partition_column
        staged = write_partitions(
            df.hint("rebalance", column), self.root / "data" / write_dir, column
        )
        return {value: f"{write_dir}/{name}" for value, name in staged.items()}

    def _commit(
        self,
        write_schema: StructType,
        staged: dict[str, str],
        replacing: Iterable[str],
        progress: Mapping[str, int],
        dropping: Iterable[str] = (),
    ) -> None:
        folders = self._without(dropping) | {value: [] for value in replacing}
        folders |= {
            value: [*folders.get(value, []), folder] for value, folder in staged.items()
        }
        new_fields = [
            field
            for field in write_schema.toNullable()
            if field.name not in self.schema.names
        ]
        schema = StructType([*self.schema, *new_fields])
        progress = {**self.progress, **progress}
        commit = {
            "layout": asdict(self.layout),
            "schema": schema.jsonValue(),
            "folders": folders,
            "progress": progress,
        }
        self._commit_file(self.version + 1).create_text(json.dumps(commit))
        self.version, self.schema, self.folders, self.progress = (
            self.version + 1,
            schema,
            folders,
            progress,
        )

    def _folders_of(self, partitions: Iterable[str]) -> list[str]:
        return [folder for value in partitions for folder in self.folders[value]]

    def _scan(
        self, entries: Iterable[str], schema: StructType, located: bool = False
    ) -> DataFrame:
        data_dir = self.root / "data"
        column = self.layout.partition_column
        output_schema = (
            StructType([*schema, StructField("table_file", StringType())])
            if located
            else schema
        )
        patterns = sorted((data_dir / entry).pattern for entry in entries)
        if not patterns:
            return create_small_df(self.spark, [], output_schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", data_dir.address)
            .parquet(*patterns)
        )
        if located:
            df = df.withColumn("table_file", source_file(segments=3))
        # Spark reads an empty-string partition value back as null.
        return df.withColumn(column, coalesce(column, lit(""))).to(output_schema)


def collect_distinct_files(located: DataFrame) -> list[str]:
    """Collect the distinct file paths from the output of `VersionedTable.locate`.

    This is safe on the driver, which has already listed at least as many files to plan the scan.
    """
    return [row.table_file for row in located.select("table_file").distinct().collect()]
