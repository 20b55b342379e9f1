"""Data quality checks that a dataset must pass before release."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, count, isnotnull, when

from docketry.errors import ValidationError
from docketry.functions.values import is_decided, application_number_key, quoted
from docketry.operators.dedup import YEAR_AND_NUMBER
from docketry.operators.joins import Lookup
from docketry.schema import STORED_SCHEMA

RULES = ("no_number", "repeated_number", "bad_decision")


def validate_stored_schema(records: DataFrame) -> None:
    """Raise ValidationError if data_year or any record field is missing or has the wrong type."""
    actual_types = dict(records.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}"
        for field in STORED_SCHEMA
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValidationError(
            f"the dataset doesn't have the record schema: {'; '.join(mismatches)}"
        )


def with_rule_violations(records: DataFrame) -> DataFrame:
    """Add broken_rules, flagging missing application numbers, duplicates within a year and non-final decisions."""
    key_counts = (
        records.filter(application_number_key() != "")
        .groupBy(*YEAR_AND_NUMBER)
        .agg(count("*").alias("_copies"))
    )
    flagged = Lookup(key_counts.filter("_copies > 1"), YEAR_AND_NUMBER).join(records)
    conditions = (
        application_number_key() == "",
        isnotnull("_copies"),
        ~is_decided().eqNullSafe(True),
    )
    violations = array_compact(
        array(*(when(condition, rule) for rule, condition in zip(RULES, conditions)))
    )
    return flagged.select(
        *map(quoted, records.columns), violations.alias("broken_rules")
    )
