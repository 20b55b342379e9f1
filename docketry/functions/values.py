"""Expressions over record field values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    spark_partition_id,
    substring,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from docketry.schema import FINAL_DECISIONS, LIST_TYPES, PLACEHOLDER_NUMBER

MERGE_SHARDS = 512


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Safe for names with dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def application_number_key() -> Column:
    """Return the application number as a deduplication key, mapping nulls to the empty string."""
    return coalesce("application_number", lit(""))


def has_valid_application_number() -> Column:
    """Check that the application number is not null, empty or the placeholder."""
    return ~application_number_key().isin("", PLACEHOLDER_NUMBER)


def is_decided(decision: str = "decision") -> Column:
    """Check whether the decision is final. Returns null for a null decision."""
    return col(decision).isin(*FINAL_DECISIONS)


def parse_date(text: Column) -> Column:
    """Parse an eight-digit yyyyMMdd date from 1900 onwards. Returns null for anything else."""
    iso_date = concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )
    return when(text.rlike(r"\A(19|[2-9][0-9])[0-9]{6}\z"), iso_date.try_cast("date"))


def field_hash(name: str) -> str:
    """Return SQL for a 64-bit hash of a record field. Arrays are hashed as JSON so their nulls affect the hash."""
    return f"xxhash64(to_json({name}))" if name in LIST_TYPES else f"xxhash64({name})"


def row_salt(num_buckets: int | str) -> str:
    """Return SQL that salts rows into `num_buckets` buckets by hashing their content and input partition ID.

    Including the partition ID spreads out even exact duplicates. Unlike a random number, the salt is
    deterministic across task retries.
    """
    return f"pmod(hash(spark_partition_id(), *), {num_buckets})"


def task_shard() -> Column:
    """Assign tasks to a fixed number of shards, so that no single reducer merges results from every task."""
    return spark_partition_id() % MERGE_SHARDS


def fill_nested_nulls(value: str, data_type: DataType) -> str:
    """Return SQL that recursively replaces null strings with '' and null arrays with [] in `value`."""
    if isinstance(data_type, StringType):
        return f"coalesce({value}, '')"
    if isinstance(data_type, ArrayType):
        item_expr = fill_nested_nulls("item", data_type.elementType)
        return f"coalesce(transform({value}, item -> {item_expr}), array())"
    if isinstance(data_type, StructType):
        field_exprs = (
            f"{literal(field.name)}, {fill_nested_nulls(f'{value}.{quoted(field.name)}', field.dataType)}"
            for field in data_type
        )
        return f"named_struct({', '.join(field_exprs)})"
    return value


def type_label(data_type: DataType) -> str:
    """Return a short type name that omits struct fields, such as `array<struct>`."""
    if isinstance(data_type, ArrayType):
        return f"array<{type_label(data_type.elementType)}>"
    return "struct" if isinstance(data_type, StructType) else data_type.simpleString()
