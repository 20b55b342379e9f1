"""Helpers for comparing results and inspecting job output on disk."""

import json
from collections import Counter
from pathlib import Path


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, rounding floats to ten significant digits."""

    def normalize(value):
        return f"{value:.10g}" if isinstance(value, float) else value

    return Counter(
        json.dumps(
            {k: normalize(v) for k, v in row.items()}, sort_keys=True, default=str
        )
        for row in rows
    )


def assert_same_rows(actual, expected):
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected, missing = (
        [row[:1500] for row in rows][:2]
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def column(df, name: str) -> list:
    return sorted(
        (row[0] for row in df.select(name).collect()),
        key=lambda value: (value is None, value),
    )


def read_folder_contents(folder) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def snapshot_file_stats(folder) -> dict[str, tuple]:
    """Return each file's inode and mtime, to detect rewrites even when the contents are identical."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path): (path.stat().st_ino, path.stat().st_mtime_ns) for path in files}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
