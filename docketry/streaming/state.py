"""Streaming deduplication by year and application number, using a single state store salted to avoid skew.

A streaming `dropDuplicates` sends every row of a key to one task, and missing and placeholder numbers account for a
large share of all rows. Only those two hot keys are salted. Their few remaining duplicates are removed at the sink.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, when

from docketry.functions.values import has_valid_application_number
from docketry.operators.dedup import YEAR_AND_NUMBER, first_row_per_key
from docketry.operators.records import get_distinct_years
from docketry.sources.table import VersionedTable

NUM_SALT_BUCKETS = 256


def deduplicate_by_salted_key(deliveries_df: DataFrame) -> DataFrame:
    """Keep the first delivery per key, or per salt bucket for invalid numbers, across batches and restarts."""
    salt = when(has_valid_application_number(), 0).otherwise(
        pmod(F.hash("delivery_id"), NUM_SALT_BUCKETS)
    )
    return (
        deliveries_df.withColumn("_salt", salt)
        .dropDuplicates([*YEAR_AND_NUMBER, "_salt"])
        .drop("_salt")
    )


def first_seen(batch_df: DataFrame, target: VersionedTable) -> DataFrame:
    """Deduplicate salted keys within the batch and against `target`. Batches without salted rows skip the lookup."""
    salted_df = batch_df.filter(~has_valid_application_number())
    years = get_distinct_years(salted_df)
    if not years:
        return batch_df
    deduped_df = first_row_per_key(salted_df, YEAR_AND_NUMBER, ["delivery_id"])
    if target.version:
        existing_keys_df = (
            target.read(years)
            .filter(~has_valid_application_number())
            .select(*YEAR_AND_NUMBER)
        )
        deduped_df = deduped_df.join(existing_keys_df, YEAR_AND_NUMBER, "left_anti")
    return batch_df.filter(has_valid_application_number()).unionByName(deduped_df)
