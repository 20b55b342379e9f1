"""Reports on JSON files and archives: what ingestion will read, keep and reject."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    lit,
    map_keys,
    sha2,
    sort_array,
    startswith,
    struct,
    unhex,
    when,
)

from docketry.functions.json_values import (
    decode_json_text,
    json_type,
    string_value,
    violates_type,
    drop_json_fields,
)
from docketry.functions.paths import (
    archive_year,
    is_json_file,
    is_unsafe_path,
    segment_count,
    top_level_dir,
)
from docketry.functions.values import is_decided, application_number_key
from docketry.operators.dedup import YEAR_AND_NUMBER, top_n_per_key_two_stage
from docketry.operators.documents import (
    UNDECIDED,
    classify_files,
    documents,
    extract_valid_records,
    with_record_fields,
)
from docketry.operators.joins import Lookup
from docketry.schema import BULKY_FIELDS, LIST_TYPES, RECORD_FIELDS, RECORD_SCHEMA
from docketry.scratch import materialize
from docketry.sources.archives import scan_archives
from docketry.sources.tree import file_size_column


def folder_inventory(files: DataFrame) -> DataFrame:
    """Report JSON file counts and sizes per year without parsing the files."""
    json_size = when(is_json_file(), file_size_column(files))
    return files.groupBy(top_level_dir().alias("data_year")).agg(
        F.count("*").alias("files"),
        count_if(is_json_file()).alias("json_files"),
        count_if(is_json_file() & (segment_count() > 2)).alias("nested_files"),
        count_if(is_json_file() & json_size.isNull()).alias("unreadable_files"),
        count_if(json_size == 0).alias("empty_files"),
        coalesce(F.sum(json_size), lit(0)).alias("total_bytes"),
        F.max(json_size).alias("largest_bytes"),
    )


def reject_reasons(files: DataFrame) -> DataFrame:
    """Count each year's JSON files by the first rule they fail, or as kept if they pass every rule."""
    reason = expr(f"""CASE
        WHEN status != '{UNDECIDED}' THEN status
        WHEN coalesce(decision, '') = '' THEN 'no_decision'
        WHEN startswith(decision, 'CONT-') THEN 'continuation'
        WHEN decision = 'PENDING' THEN 'pending'
        ELSE 'other_decision' END AS reason""")
    classified = classify_files(files.filter(is_json_file()))
    counts = classified.groupBy("data_year", reason).agg(F.count("*").alias("files"))
    return counts.withColumn(
        "share", col("files") / F.sum("files").over(Window.partitionBy("data_year"))
    )


def type_violations(files: DataFrame) -> DataFrame:
    """List each document's record fields that have the wrong type, flagging violations in list elements."""
    checks = (
        f"if({violates_type(f'fields.{field.name}', field.dataType)}, "
        f"named_struct('field_name', '{field.name}', 'value', fields.{field.name}), NULL)"
        for field in RECORD_SCHEMA
    )
    return (
        with_record_fields(files.filter(is_json_file()))
        .selectExpr("file_path", f"inline(array_compact(array({', '.join(checks)})))")
        .selectExpr("file_path", "field_name", f"{json_type('value')} AS json_type")
        .withColumn(
            "in_element",
            col("field_name").isin(*LIST_TYPES) & (col("json_type") == "array"),
        )
    )


def _documents_with_decision(files: DataFrame) -> DataFrame:
    return documents(files).withColumn(
        "decision", expr(string_value("document['decision']"))
    )


def _in_schema() -> Column:
    return col("field_name").isin(*RECORD_FIELDS).alias("in_schema")


def observed_schema(files: DataFrame) -> DataFrame:
    """Count documents per top-level field name and JSON type, without sampling."""
    return (
        documents(files)
        .select(
            top_level_dir().alias("data_year"),
            explode("document").alias("field_name", "value"),
        )
        .groupBy("field_name", expr(json_type("value")).alias("json_type"))
        .agg(
            F.count("*").alias("document_count"),
            _in_schema(),
            F.min("data_year").alias("first_year"),
            F.max("data_year").alias("last_year"),
        )
    )


def field_sizes(files: DataFrame) -> DataFrame:
    """Report the UTF-8 byte size of each top-level field's string values, overall and for decided documents."""
    return (
        _documents_with_decision(files)
        .withColumn("decided", is_decided())
        .select("decided", explode("document").alias("field_name", "value"))
        .withColumn("size", expr(f"bigint(octet_length({string_value('value')}))"))
        .groupBy("field_name")
        .agg(
            F.count("size").alias("value_count"),
            F.sum("size").alias("total_bytes"),
            F.max("size").alias("largest_bytes"),
            expr("coalesce(sum(size) FILTER (WHERE decided), 0) AS decided_bytes"),
            _in_schema(),
        )
        .filter("value_count > 0")
    )


def drop_fields(
    files: DataFrame, field_names: Sequence[str] = BULKY_FIELDS
) -> DataFrame:
    """Drop the top-level `field_names` from each decided document, preserving the remaining text verbatim."""
    remaining = F.filter(map_keys("document"), lambda name: ~name.isin(*field_names))
    return (
        _documents_with_decision(files)
        .filter(is_decided())
        .withColumn("field_names", sort_array(remaining))
        .selectExpr(
            "file_path",
            "size(document) - size(field_names) AS fields_dropped",
            "field_names",
            f"{drop_json_fields(decode_json_text('file_bytes'), field_names)} AS document_json",
        )
    )


def sample_records(files: DataFrame, per_year: int = 10) -> DataFrame:
    """Return each year's first valid files by path, with the field names present in the source JSON."""
    candidates = extract_valid_records(files).select(
        "data_year", "file_path", "application_number", "decision", "file_bytes"
    )
    samples = top_n_per_key_two_stage(
        candidates, ["data_year"], ["file_path"], per_year, "sample_no"
    )
    field_names = sort_array(
        array_except(map_keys("document"), lit(list(BULKY_FIELDS)))
    )
    return documents(samples).select(
        "data_year",
        "sample_no",
        "file_path",
        "application_number",
        "decision",
        field_names.alias("field_names"),
    )


def skipped_duplicates(files: DataFrame) -> DataFrame:
    """Pair each file dropped by deduplication with the retained file. Contents are compared by SHA-256."""
    candidates = materialize(
        extract_valid_records(files).select(
            "file_path",
            "data_year",
            application_number_key().alias("application_number"),
            "decision",
            unhex(sha2("file_bytes", 256)).alias("digest"),
        )
    )
    duplicate_groups = (
        candidates.groupBy(*YEAR_AND_NUMBER)
        .agg(
            F.min(struct("file_path", "decision", "digest")).alias("winner"),
            F.count("*").alias("files"),
        )
        .filter("files > 1")
    )
    return (
        Lookup(duplicate_groups, YEAR_AND_NUMBER)
        .join(candidates, "inner")
        .filter("file_path != winner.file_path")
        .selectExpr(
            "file_path",
            *YEAR_AND_NUMBER,
            "winner.file_path AS winner_path",
            "digest = winner.digest AS same_bytes",
            "decision = winner.decision AS same_decision",
        )
    )


def archive_health(archives: DataFrame) -> DataFrame:
    """Classify each archive as ok, empty or damaged, and count its files from their headers."""
    has_invalid_path = is_unsafe_path() | ~startswith(
        "file_path", concat("data_year", lit("/"))
    )
    counts = {
        "files": F.count("file_path"),
        "json_files": count_if(is_json_file()),
        "stray_files": count_if(has_invalid_path),
        "unpacked_bytes": coalesce(F.sum("size_bytes"), lit(0)),
    }
    is_intact = F.count("damage") == 0
    status = (
        when(~is_intact, "damaged").when(counts["files"] == 0, "empty").otherwise("ok")
    )
    return (
        scan_archives(archives, with_bytes=False)
        .withColumn("data_year", archive_year())
        .groupBy("archive_path", "data_year")
        .agg(
            status.alias("status"),
            *(when(is_intact, count).alias(name) for name, count in counts.items()),
        )
    )
