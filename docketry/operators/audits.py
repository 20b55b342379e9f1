"""Reconciliation checks between consecutive pipeline stages.

Both sides of a comparison are reduced to keys, counts or digests first, so file contents and record
text are never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    sha2,
    sort_array,
    startswith,
    unhex,
    when,
)

from docketry.functions.json_values import string_value
from docketry.functions.paths import (
    is_data_file,
    is_json_file,
    segment_count,
    top_level_dir,
)
from docketry.functions.values import is_decided, application_number_key
from docketry.operators.dedup import (
    resolve_archive_members,
    top_n_per_key,
    newest_version,
)
from docketry.operators.documents import extract_valid_records, with_record_fields
from docketry.operators.joins import Lookup
from docketry.schema import ACCEPTED, RECORD_FIELDS, REJECTED
from docketry.sources.archives import scan_archives
from docketry.sources.parts import TARGET_FILE_BYTES
from docketry.sources.tree import file_md5_column, file_size_column, with_file_bytes

SYNC_STATES = ("missing", "left_over", "differing", "unverified", "identical")


def extraction_audit(archives: DataFrame, files: DataFrame) -> DataFrame:
    """Report whether each archive member's extracted file is missing, unreadable, identical or different."""
    digest = unhex(sha2("file_bytes", 256))
    members = (
        scan_archives(archives)
        .filter("file_path IS NOT NULL")
        .withColumn("archived", digest)
    )
    extracted = with_file_bytes(files).select(
        "file_path", digest.alias("extracted"), lit(True).alias("present")
    )
    return (
        resolve_archive_members(members.drop("file_bytes"))
        .join(extracted, "file_path", "left")
        .selectExpr(
            "file_path",
            "archive_path",
            """CASE WHEN present IS NULL THEN 'missing'
                    WHEN extracted IS NULL THEN 'unreadable'
                    WHEN extracted = archived THEN 'same'
                    ELSE 'differs' END AS state""",
        )
    )


def reconcile_load(files: DataFrame, loaded: DataFrame) -> DataFrame:
    """Reconcile valid source files with loaded rows by year and application number.

    A valid file's decision is either accepted or rejected, so a set of decisions fits in a three-bit mask and
    both sides can be compared in a single aggregation without a join.
    """
    decision_bit = expr(
        f"CASE decision WHEN '{ACCEPTED}' THEN 1 WHEN '{REJECTED}' THEN 2 ELSE 4 END"
    )

    def encode_decisions(records: DataFrame, output_col: str) -> DataFrame:
        return records.select(
            "data_year",
            application_number_key().alias("application_number"),
            decision_bit.alias(output_col),
        )

    combined = encode_decisions(extract_valid_records(files), "in_file").unionByName(
        encode_decisions(loaded, "in_store"), allowMissingColumns=True
    )
    return combined.groupBy("data_year", "application_number").agg(
        count("in_file").alias("kept_files"),
        count("in_store").alias("stored_rows"),
        expr("""CASE WHEN count(in_store) = 0 THEN 'not_loaded'
                       WHEN count(in_file) = 0 THEN 'no_source'
                       WHEN bit_or(in_file) != bit_or(in_store) THEN 'decision_differs'
                       ELSE 'agrees' END AS state"""),
    )


def decision_changes(files: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count files by current and latest delivered decision, ignoring deliveries older than the extracted file."""

    def parse_decisions(versions: DataFrame, output_col: str) -> DataFrame:
        parsed = with_record_fields(versions.filter(is_json_file()))
        decision = expr(f"coalesce({string_value('fields.decision')}, '')")
        return parsed.withColumn(output_col, decision).drop("fields", "file_bytes")

    latest = newest_version(parse_decisions(deliveries, "new_decision"))
    updates = Lookup(
        latest.select("file_path", "modified_at", "new_decision"), ["file_path"]
    )
    # Skip parsing files without a delivery, but only if filtering them out won't shuffle file contents.
    candidates = updates.join(files, "left_semi") if updates.fits_broadcast() else files
    current = parse_decisions(candidates, "old_decision").withColumnRenamed(
        "modified_at", "extracted_at"
    )
    was_decided = is_decided("old_decision")
    now_decided = is_decided("new_decision")
    effect = (
        when(was_decided & now_decided, "stays")
        .when(was_decided, "leaves")
        .when(now_decided, "enters")
        .otherwise("outside")
    )
    return (
        current.join(updates.facts, "file_path")
        .filter("modified_at >= extracted_at")
        .groupBy("old_decision", "new_decision")
        .agg(count("*").alias("files"), effect.alias("effect"))
    )


def objects_by_path(objects: DataFrame, key_prefix: str) -> DataFrame:
    """Return file_path, object_size and object_md5 for the data objects under `key_prefix` in a bucket listing."""
    return (
        objects.filter(startswith("object_key", lit(key_prefix)))
        .selectExpr(
            f"substr(object_key, {len(key_prefix) + 1}) AS file_path",
            "size_bytes AS object_size",
            "md5_hex AS object_md5",
        )
        .filter(is_data_file())
    )


def audit_published_files(
    files: DataFrame, objects: DataFrame, key_prefix: str
) -> DataFrame:
    """Compare data files with a bucket listing, returning counts by sync state and an `in_sync` flag per dataset."""
    local_files = files.filter(is_data_file()).select(
        "file_path",
        file_size_column(files).alias("file_size"),
        file_md5_column(files).alias("file_md5"),
    )
    state = expr("""CASE WHEN object_size IS NULL THEN 'missing'
                           WHEN file_size IS NULL THEN 'left_over'
                           WHEN object_size != file_size OR object_md5 != file_md5 THEN 'differing'
                           WHEN object_md5 IS NULL THEN 'unverified'
                           ELSE 'identical' END""")
    return (
        local_files.join(objects_by_path(objects, key_prefix), "file_path", "full")
        .select(top_level_dir().alias("folder"), state.alias("state"))
        .groupBy("folder")
        .agg(
            *(expr(f"count_if(state = '{name}') AS {name}") for name in SYNC_STATES),
            expr("every(state = 'identical') AS in_sync"),
        )
    )


def schema_drift(footers: DataFrame) -> DataFrame:
    """Report missing, extra and retyped columns in each file's footer relative to the record schema."""
    expected = lit(list(RECORD_FIELDS))
    return footers.select(
        "file_path",
        isnull("damage").alias("readable"),
        "row_count",
        array_size("column_names").alias("column_count"),
        sort_array(array_except(expected, "column_names")).alias("missing_columns"),
        sort_array(array_except("column_names", expected)).alias("extra_columns"),
        sort_array("retyped_columns").alias("retyped_columns"),
    )


def summarize_dataset_layout(
    footers: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Summarize each dataset's row distribution across readable files and the file count needed at `target_bytes`."""
    return (
        footers.filter("damage IS NULL")
        .groupBy(top_level_dir().alias("folder"))
        .agg(
            count("*").alias("files"),
            count_if(col("row_count") == 0).alias("files_without_rows"),
            F.sum("row_groups").alias("row_groups"),
            F.sum("row_count").alias("row_count"),
            F.max("row_count").alias("most_rows_in_a_file"),
            F.sum("size_bytes").alias("total_bytes"),
            ceil(F.sum("size_bytes") / target_bytes).alias("files_needed"),
        )
    )


def summarize_folder_health(
    files: DataFrame, footers: DataFrame, max_entries: int = 5
) -> DataFrame:
    """Return each dataset folder's entry, file and row counts, first entries by name, and file with the most rows."""
    entries = (
        files.filter(segment_count() > 1)
        .select(
            top_level_dir().alias("folder"),
            expr("split_part(file_path, '/', 2) AS entry"),
        )
        .distinct()
    )
    entry_counts = entries.groupBy("folder").agg(count("*").alias("entries"))
    first_entries = (
        top_n_per_key(entries, ["folder"], ["entry"], max_entries, "position")
        .groupBy("folder")
        .agg(sort_array(collect_list("entry")).alias("first_entries"))
    )
    file_stats = footers.groupBy(top_level_dir().alias("folder")).agg(
        count("*").alias("data_files"),
        count("damage").alias("unreadable_files"),
        F.sum("row_count").alias("row_count"),
        max_by("file_path", "row_count").alias("fullest_file"),
    )
    return (
        entry_counts.join(first_entries, "folder")
        .join(file_stats, "folder", "left")
        .fillna(0)
    )
