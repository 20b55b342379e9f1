"""Incrementally refresh a deduplicated table so that it matches a full rebuild as source files change.

The table has one row for the latest version of each JSON file and flags the rows retained by deduplication as active.
Inactive rows allow a duplicate to be promoted when the active record no longer qualifies, and prevent stale versions
from being reapplied.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from docketry.errors import ValidationError
from docketry.functions.paths import is_json_file
from docketry.functions.values import application_number_key
from docketry.operators.dedup import YEAR_AND_NUMBER, newest_version
from docketry.operators.documents import KEPT, classify_files
from docketry.operators.joins import Lookup
from docketry.operators.records import get_distinct_years
from docketry.reporting import log
from docketry.schema import STORED_FIELDS
from docketry.scratch import cached, materialize
from docketry.sources.table import IN_DATASET, VersionedTable, collect_distinct_files

_VERSION_COLUMNS = (*STORED_FIELDS, "file_path", "modified_at", "delivery_id", "status")


def _get_pending_changes(table: VersionedTable, versions: DataFrame) -> DataFrame:
    """Return the latest version of each path that is either missing from the table or newer than the stored one."""
    if "delivery_id" in versions.columns:
        latest = newest_version(versions)
    else:
        latest = versions.withColumn("delivery_id", lit(None).cast("bigint"))
    if not table.version:
        return latest
    # Nulls sort first in a struct, so a delivery takes precedence over a plain file with the same modified_at.
    version_expr = "named_struct('modified', modified_at, 'delivery', delivery_id)"
    applied = table.read().selectExpr("file_path", f"{version_expr} AS applied")
    return latest.join(applied, "file_path", "left").filter(
        f"applied IS NULL OR {version_expr} > applied"
    )


def _flag_active_records(versions: DataFrame) -> DataFrame:
    is_kept = col("status") == KEPT
    duplicate_keys = (
        versions.filter(is_kept)
        .groupBy(*YEAR_AND_NUMBER)
        .agg(F.min("file_path").alias("winner"), count("*").alias("files"))
        .filter("files > 1")
    )
    is_active = is_kept & expr("winner IS NULL OR winner = file_path")
    return (
        Lookup(duplicate_keys, YEAR_AND_NUMBER)
        .join(versions)
        .select(*versions.columns, is_active.alias(IN_DATASET))
    )


def _merge_changes(table: VersionedTable, changes: DataFrame, years: list[str]) -> None:
    """Upsert changes, deduplicating on keys and paths alone.

    Only data files containing a superseded row or a row whose active flag changes are rewritten.
    """
    is_kept = col("status") == KEPT
    changed_paths = Lookup(
        changes.select("file_path", lit(True).alias("outdated")), ["file_path"]
    )
    key_locations = table.locate(
        *YEAR_AND_NUMBER, "file_path", "status", IN_DATASET
    ).filter(col("data_year").isin(years))
    existing_keys = materialize(
        changed_paths.join(key_locations).fillna({"outdated": False}), "keys"
    )
    incoming_keys = changes.select(*YEAR_AND_NUMBER, "file_path", "status")
    resolved_keys = (
        existing_keys.unionByName(incoming_keys, allowMissingColumns=True)
        .filter(is_kept)
        .groupBy(*YEAR_AND_NUMBER)
        .agg(
            expr("min(file_path) FILTER (WHERE outdated IS NOT TRUE) AS winner"),
            expr("some(outdated IS NOT FALSE) AS reopened"),
        )
    )
    active_paths = Lookup(
        resolved_keys.filter("reopened").drop("reopened"), YEAR_AND_NUMBER
    )
    is_active = is_kept & coalesce(expr("winner = file_path"), IN_DATASET)

    affected_files = collect_distinct_files(
        active_paths.join(existing_keys).filter(
            col("outdated") | (is_active != col(IN_DATASET))
        )
    )
    retained_rows = changed_paths.join(table.split(affected_files)[0], "left_anti")
    merged_rows = active_paths.join(
        changes.unionByName(retained_rows, allowMissingColumns=True)
    )
    table.write(
        merged_rows.select(*_VERSION_COLUMNS, is_active.alias(IN_DATASET)),
        dropping=affected_files,
    )


def refresh(table: VersionedTable, versions: DataFrame) -> None:
    """Create or incrementally update the table from a directory tree or a table of deliveries.

    Only versions newer than the stored ones are parsed, and only the affected data files are rewritten. Nothing is
    committed if the table is up to date. Read the deduplicated dataset with `table.records()`.
    """
    if table.version and "status" not in table.schema.names:
        raise ValidationError(
            f"{table.root} wasn't built by a refresh and doesn't know its files"
        )
    classified = classify_files(
        _get_pending_changes(table, versions.filter(is_json_file()))
    )
    with cached(
        classified.withColumn(
            "application_number", application_number_key()
        ).selectExpr(*_VERSION_COLUMNS)
    ) as changes:
        if not table.version:
            table.write(_flag_active_records(changes))
        elif years := get_distinct_years(changes):
            _merge_changes(table, changes, years)
        else:
            log.info("%s is up to date", table.root)
