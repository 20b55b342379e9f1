"""Column expressions that parse relative, slash-separated file paths. All matching is case-sensitive."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    endswith,
    expr,
    lit,
    size,
    split,
    substring_index,
)

JSON_SUFFIX = ".json"
PARQUET_SUFFIX = ".parquet"
ARCHIVE_SUFFIX = ".tar.gz"


def top_level_dir(path: str = "file_path") -> Column:
    """Return the first path segment: the year in an extracted tree, or the dataset name in a tree of datasets."""
    return substring_index(path, "/", 1)


def in_top_level_dirs(names: Iterable[str], path: str = "file_path") -> Column:
    """Check whether the first segment is in `names`. Supports predicate pushdown to skip Parquet row groups."""
    conditions = (
        col(path).startswith(f"{name}/") | (col(path) == name) for name in names
    )
    return reduce(or_, conditions, lit(False))


def segment_count(path: str = "file_path") -> Column:
    return size(split(path, "/"))


def is_json_file(path: str = "file_path") -> Column:
    return endswith(path, lit(JSON_SUFFIX))


def is_data_file(path: str = "file_path") -> Column:
    """Check whether the path is a Parquet file directly under a dataset directory."""
    return endswith(path, lit(PARQUET_SUFFIX)) & (segment_count(path) == 2)


def is_unsafe_path(path: str = "file_path") -> Column:
    """Check whether the path is absolute or has a `..` segment, either of which allows path traversal."""
    return col(path).rlike(r"\A/|(\A|/)\.\.(/|\z)")


def archive_year(path: str = "archive_path") -> Column:
    """Return an archive's file name up to the first dot, e.g. `2018` for `data/2018.7.tar.gz`."""
    return substring_index(substring_index(path, "/", -1), ".", 1)


def normalize_path(path: str = "file_path") -> Column:
    """Remove empty and `.` segments from the path, as a file system would."""
    return array_join(
        F.filter(split(path, "/"), lambda segment: ~segment.isin("", ".")), "/"
    )


def source_file(segments: int) -> Column:
    """Return the given number of trailing path segments of a row's source Parquet file."""
    # Spark URL-encodes the path, except for plus signs.
    return expr(
        f"url_decode(replace(substring_index(_metadata.file_path, '/', -{segments}), '+', '%2B'))"
    )
