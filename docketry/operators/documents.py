"""Parse the bytes of single-document JSON files into typed records.

Every step here is a projection, so it runs in the task that read the file and needs no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from docketry.functions.json_values import (
    parse_all_fields,
    decode_json_text,
    may_contain_words,
    parse_record_fields,
    string_value,
    violates_type,
)
from docketry.functions.paths import JSON_SUFFIX, is_json_file, top_level_dir
from docketry.functions.values import literal
from docketry.schema import FINAL_DECISIONS, RECORD_SCHEMA
from docketry.session import require_prepared_session
from docketry.sources.tree import with_file_bytes

# File statuses in order of precedence. Each file gets the first one that applies.
NOT_JSON = "not_json"
UNREADABLE = "unreadable"
PARSE_ERROR = "parse_error"
UNDECIDED = "decision"
TYPE_ERROR = "type_error"
KEPT = "kept"

# Statuses that indicate an invalid file rather than an undecided application.
ERROR_STATUSES = (UNREADABLE, PARSE_ERROR, TYPE_ERROR)


def _with_column_evaluated_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column through a generator so that it is evaluated only once.

    Catalyst would inline a plain projection into every filter that uses it, parsing each file several times.
    Filters on other columns, such as the path, are still pushed down past this step.
    """
    return df.selectExpr("*", f"{expression} AS {name}").withColumn(
        name, F.expr(f"explode(array({name}))")
    )


def with_record_fields(files: DataFrame, strict_utf8: bool = False) -> DataFrame:
    """Add `fields`, the record fields as VARIANTs, or null if the file isn't a single strict JSON object.

    Invalid UTF-8 is replaced with U+FFFD, or treated as a parse failure if `strict_utf8` is set.
    """
    require_prepared_session(files.sparkSession)
    return _with_column_evaluated_once(
        with_file_bytes(files),
        "fields",
        parse_record_fields(decode_json_text("file_bytes", strict_utf8)),
    )


def documents(files: DataFrame) -> DataFrame:
    """Return the JSON files that contain a single strict object, with its top-level fields in the `document` map."""
    require_prepared_session(files.sparkSession)
    json_files = with_file_bytes(files.filter(is_json_file()))
    return _with_column_evaluated_once(
        json_files, "document", parse_all_fields(decode_json_text("file_bytes"))
    ).filter("document IS NOT NULL")


def classify_files(
    files: DataFrame,
    decisions: Sequence[str] = FINAL_DECISIONS,
    strict_utf8: bool = False,
    coerce_types: bool = False,
) -> DataFrame:
    """Add data_year, `status` and the 24 record fields to every file.

    A file is kept if it is a single strict JSON object with one of `decisions` and no type violations in its
    record fields. For other files only application_number and decision are populated, if they are strings.
    Types are checked after the decision, so the many undecided applications incur only the cost of parsing.

    With `coerce_types`, type mismatches don't reject a file: a mismatched value becomes its JSON text where
    a string is expected, and null where a list or an inventor is expected.
    """
    decision = string_value("fields.decision")
    matches_decision = " OR ".join(
        f"{decision} <=> {literal(allowed)}" for allowed in decisions
    )
    has_type_error = " OR ".join(
        violates_type(f"fields.{field.name}", field.dataType) for field in RECORD_SCHEMA
    )
    status = f"""CASE
        WHEN NOT endswith(file_path, '{JSON_SUFFIX}') THEN '{NOT_JSON}'
        WHEN unreadable THEN '{UNREADABLE}'
        WHEN fields IS NULL THEN '{PARSE_ERROR}'
        WHEN NOT ({matches_decision}) THEN '{UNDECIDED}'
        WHEN {"false" if coerce_types else has_type_error} THEN '{TYPE_ERROR}'
        ELSE '{KEPT}' END"""
    field_exprs = {
        field.name: f"if(status = '{KEPT}', try_cast(fields.{field.name} AS {field.dataType.simpleString()}), NULL)"
        for field in RECORD_SCHEMA
    }
    field_exprs["decision"] = decision
    if not coerce_types:
        field_exprs["application_number"] = string_value("fields.application_number")

    annotated = with_file_bytes(files).withColumns(
        {"data_year": top_level_dir(), "unreadable": isnull("file_bytes")}
    )
    classified = _with_column_evaluated_once(
        with_record_fields(annotated, strict_utf8), "status", status
    )
    return classified.selectExpr(
        "* EXCEPT (fields, unreadable)",
        *(f"{expr} AS {name}" for name, expr in field_exprs.items()),
    )


def kept(classified: DataFrame) -> DataFrame:
    return classified.filter(col("status") == KEPT).drop("status")


def broken(classified: DataFrame) -> DataFrame:
    return classified.filter(col("status").isin(*ERROR_STATUSES))


def keep_bytes_for_quarantine(classified: DataFrame) -> DataFrame:
    """Null out file_bytes to save storage, except for files that need to be quarantined."""
    return classified.withColumn(
        "file_bytes", when(col("status").isin(*ERROR_STATUSES), col("file_bytes"))
    )


def keep_bytes_for_json(files: DataFrame) -> DataFrame:
    """Null out file_bytes for non-JSON files, which are only counted, to avoid parsing or shuffling them."""
    return with_file_bytes(files).withColumn(
        "file_bytes", when(is_json_file(), col("file_bytes"))
    )


def prefilter_by_decision(
    files: DataFrame, decisions: Sequence[str] = FINAL_DECISIONS
) -> DataFrame:
    """Return the JSON files, with file_bytes set to null where it cannot contain any of `decisions`.

    Most applications from recent years are still undecided. Jobs that don't report reject reasons can skip
    parsing them.
    """
    candidate_bytes = F.expr(
        f"if({may_contain_words('file_bytes', decisions)}, file_bytes, NULL)"
    )
    return with_file_bytes(files.filter(is_json_file())).withColumn(
        "file_bytes", candidate_bytes
    )


def extract_valid_records(
    files: DataFrame, decisions: Sequence[str] = FINAL_DECISIONS
) -> DataFrame:
    """Return the files classified as kept, with their original columns, data_year and the record fields."""
    return kept(classify_files(prefilter_by_decision(files, decisions), decisions))
