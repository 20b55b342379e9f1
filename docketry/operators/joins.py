"""Many-to-one joins that handle large lookup tables and skewed join keys."""

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, desc, xxhash64

from docketry.functions.values import row_salt
from docketry.scratch import new_scratch_path
from docketry.sources.filesystem import Location
from docketry.sources.parquet import write_and_reopen

ROWS_PER_SALT = 10_000
MAX_SALTS = 4096
# A key outside the 10,000 most frequent accounts for under 0.01% of the rows and is not salted.
MAX_SALTED_KEYS = 10_000
# Approximate number of sampled rows per salt when hot keys are detected from a sample.
SAMPLED_PER_SALT = 50


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


class Lookup:
    """A lookup table with at most one row per key, materialized once to scratch storage.

    If its uncompressed size fits `spark.sql.autoBroadcastJoinThreshold`, it is broadcast to avoid shuffling
    the other side, which is often wide. Otherwise both sides are shuffled with their hot keys salted.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self._folder = Location(
            lookup_df.sparkSession, new_scratch_path(lookup_df.sparkSession, "lookup")
        )
        self.facts = write_and_reopen(lookup_df, self._folder.address)

    @cached_property
    def _size_bytes(self) -> int:
        return (
            self.facts.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0]
            or 0
        )

    def fits_broadcast(self) -> bool:
        """Return whether the table fits the broadcast threshold, skipping the scan if it is too large on disk."""
        threshold = _get_broadcast_threshold(self.facts.sparkSession)
        return self._folder.size_bytes() <= threshold and self._size_bytes <= threshold

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join `df` to the lookup table; `how` is left, inner, left_semi or left_anti."""
        if self.fits_broadcast():
            return df.join(broadcast(self.facts), self.keys, how)
        return salted_join(df, self.facts, self.keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    rows_per_salt: int = ROWS_PER_SALT,
    row_id: Sequence[str] = (),
) -> DataFrame:
    """Run a shuffle join, salting hot keys (including null) to spread their rows across tasks.

    One extra pass over the join keys detects the hot keys. Only their lookup rows are replicated, once per salt. If
    `row_id` lists columns that uniquely identify a row, that pass counts only a sample selected by their hash, which
    avoids aggregating every key when most are rare. Every row is joined either way.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    sample_factor = max(rows_per_salt // SAMPLED_PER_SALT, 1) if row_id else 1
    sample_df = df.filter(xxhash64(*row_id) % sample_factor == 0) if row_id else df
    hot_keys = (
        sample_df.groupBy(key_hash)
        .agg((count("*") * sample_factor).alias("count"))
        .filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), "_key_hash")
        .limit(MAX_SALTED_KEYS)
        .selectExpr(
            "_key_hash",
            f"int(least(ceil(count / {rows_per_salt}), {MAX_SALTS})) AS _salts",
        )
    )

    def with_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = side.select("*", key_hash).join(
            broadcast(hot_keys), "_key_hash", "left"
        )
        return with_salt_counts.selectExpr("*", f"{salt_expr} AS _salt").drop(
            "_key_hash", "_salts"
        )

    salted_df = with_salt(df, f"if(_salts IS NULL, 0, {row_salt('_salts')})")
    replicated_df = with_salt(
        lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
