"""Approximate statistics from mergeable sketches, for datasets where exact computation is too expensive."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    xxhash64,
)

from docketry.functions.values import (
    literal,
    application_number_key,
    quoted,
    task_shard,
)
from docketry.schema import LONG_TEXT_FIELDS, STRING_FIELDS

DOMINANCE_COLUMNS = (
    "application_number",
    "examiner_id",
    "main_cpc_label",
    "uspc_class",
)

# 2^14 registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# A KLL sketch of this size has a normalized rank error below 0.1% at 99% confidence.
KLL_SIZE = 4000

# 16 bits per stored row and 6 hashes per application number give a false positive rate of about 0.4%.
BLOOM_BITS_PER_ROW = 16
BLOOM_NUM_HASHES = 6


def _build_partial_sketches(
    records: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    sketch_template: str,
) -> DataFrame:
    """Compute a non_null count and a sketch per key, task shard and column_name. {0} in the template is the column.

    All columns are aggregated in one pass. Sharding keeps a single reducer from merging every task's sketch.
    """
    agg_exprs = (
        f"{literal(name)}, count({quoted(name)}), {sketch_template.format(quoted(name))}"
        for name in columns
    )
    stack_expr = f"stack({len(columns)}, {', '.join(agg_exprs)}) AS (column_name, non_null, sketch)"
    return (
        records.withColumn("_shard", task_shard())
        .groupBy(*keys, "_shard")
        .agg(expr(stack_expr))
    )


def distinct_profile(
    records: DataFrame, columns: Sequence[str] = STRING_FIELDS
) -> DataFrame:
    """Estimate each column's distinct count per year and overall, from the same HyperLogLog sketches.

    Values are hashed first because the sketch ignores empty strings.
    """
    sketch_template = (
        f"hll_sketch_agg(nvl2({{0}}, xxhash64({{0}}), NULL), {HLL_LOG_REGISTERS})"
    )
    # Add a placeholder per column so that its overall row is present even if the input is empty.
    placeholders = records.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    return (
        _build_partial_sketches(records, ["data_year"], columns, sketch_template)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupingSets(
            [["column_name", "data_year"], ["column_name"]], "column_name", "data_year"
        )
        .agg(
            expr("if(grouping(data_year) = 0, 'year', 'all') AS scope"),
            F.sum("non_null").alias("non_null"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"),
        )
        .filter("scope = 'all' OR non_null IS NOT NULL")
        .selectExpr(
            "scope",
            "coalesce(data_year, '') AS data_year",
            "column_name",
            "zeroifnull(non_null) AS non_null",
            "zeroifnull(least(estimate, non_null)) AS distinct_estimate",
        )
    )


def frequent_values(
    records: DataFrame, columns: Sequence[str] = DOMINANCE_COLUMNS, share: float = 0.01
) -> DataFrame:
    """Find each column's heavy hitters: all values with frequency at least `share`, and none below `share` / 2.

    A frequent-items sketch with 40 / share counters has an error below 0.1 * share, so a threshold of
    0.75 * share satisfies both bounds. Only the sketches are shuffled.
    """
    top_k = ceil(2 / share)
    num_counters = ceil(40 / share)
    sketch_template = f"approx_top_k_accumulate(string({{0}}), {num_counters}) FILTER (WHERE {{0}} IS NOT NULL)"
    return (
        _build_partial_sketches(records, [], columns, sketch_template)
        .groupBy("column_name")
        .agg(
            F.sum("non_null").alias("non_null"),
            expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k}) AS top"
            ),
        )
        .selectExpr(
            "column_name", "inline(top) AS (frequent_value, count_estimate)", "non_null"
        )
        .filter(col("count_estimate") >= 0.75 * share * col("non_null"))
    )


def length_quantiles(
    records: DataFrame,
    columns: Sequence[str] = LONG_TEXT_FIELDS,
    percents: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of text length per year. Each estimate is a length observed in the data."""
    estimates = ", ".join(
        f"{pct}, kll_sketch_get_quantile_bigint(lengths, {pct / 100}D)"
        for pct in percents
    )
    return (
        _build_partial_sketches(
            records,
            ["data_year"],
            columns,
            f"kll_sketch_agg_bigint(length({{0}}), {KLL_SIZE})",
        )
        .filter("non_null > 0")
        .groupBy("data_year", "column_name")
        .agg(
            F.sum("non_null").alias("n"),
            expr(f"kll_merge_agg_bigint(sketch, {KLL_SIZE}) AS lengths"),
        )
        .selectExpr(
            "*", f"stack({len(percents)}, {estimates}) AS (pct, length_estimate)"
        )
        .select("data_year", "column_name", "pct", "n", "length_estimate")
    )


def _bloom_word_index(word_count: int) -> Column:
    return pmod(xxhash64(application_number_key()), lit(word_count)).alias("word_no")


def _bloom_bit_mask() -> Column:
    secondary_hash = "xxhash64(coalesce(application_number, ''), 1)"
    bits = (
        f"shiftleft(1L, int(shiftright({secondary_hash}, {6 * n}) & 63))"
        for n in range(BLOOM_NUM_HASHES)
    )
    return expr(" | ".join(bits))


def number_filter(records: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the application numbers, as a table of 64-bit words.

    All bits for a key fall in the same word, so the filter is built with an aggregation and probed with a join,
    and never has to fit on a single machine.
    """
    word_count = max(1, ceil(records.count() * BLOOM_BITS_PER_ROW / 64))
    return records.groupBy(_bloom_word_index(word_count)).agg(
        bit_or(_bloom_bit_mask()).alias("bits"),
        lit(word_count).cast("bigint").alias("word_count"),
    )


def screen_numbers(incoming: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Count incoming rows per application number and probe a `number_filter`. If maybe_loaded is false, it is new."""
    first_row = bloom_filter.select("word_count").first()
    key_counts = incoming.groupBy(
        application_number_key().alias("application_number")
    ).agg(count("*").alias("files"))
    probes = key_counts.select(
        "*",
        _bloom_word_index(first_row.word_count if first_row else 1),
        _bloom_bit_mask().alias("mask"),
    )
    return probes.join(bloom_filter, "word_no", "left").selectExpr(
        "application_number", "files", "(bits & mask) <=> mask AS maybe_loaded"
    )
