"""Logging helpers for jobs."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("docketry")

MAX_LOGGED_EXAMPLES = 10


def warn_about_rows(df: DataFrame, description: str) -> int:
    """Log a warning with the row count and first few rows if `df` is not empty. Return the row count."""
    examples = df.orderBy(*df.columns).take(MAX_LOGGED_EXAMPLES)
    row_count = len(examples) if len(examples) < MAX_LOGGED_EXAMPLES else df.count()
    if examples:
        preview = "; ".join(": ".join(map(str, row)) for row in examples)
        log.warning(
            "%s (%d): %s%s",
            description,
            row_count,
            preview,
            "; ..." if row_count > len(examples) else "",
        )
    return row_count
