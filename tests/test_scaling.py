"""Scalability tests: pushdown, one parse per file, balanced partitions under skew and few passes over the data."""

import random
import re

import pytest
from pyspark.sql.functions import array, count, explode, spark_partition_id

from docketry.operators import components, linkage, sketches
from docketry.operators.dedup import first_file_per_number, newest_version
from docketry.operators.documents import extract_valid_records
from docketry.operators.joins import Lookup, salted_join
from docketry.plans.ingest import DEDUPLICATED, VERBATIM
from docketry.queries import files, profiles, records
from docketry.sources.catalog import read_table
from tests import brute_force
from tests.helpers import assert_same_rows, column, get_executed_plan, collect_rows


@pytest.fixture
def folder(built_tables):
    return built_tables["made_up"]


def test_filters_and_projections_are_pushed_down(spark, settings, folder):
    settings("spark.sql.maxMetadataStringLength", "500")
    assert "EqualTo(application_number,100000000)" in get_executed_plan(
        records.lookup_application(spark, folder)
    )
    assert "In(decision, [ACCEPTED,REJECTED])" in get_executed_plan(
        records.decision_filter(spark, folder)
    )
    assert "ReadSchema: struct<application_number:string>" in get_executed_plan(
        profiles.id_counts(spark, folder)
    )


def count_decoding_parses(plan: str) -> int:
    """Count from_json calls applied to every document, excluding the syntax check that runs only on parse failures."""
    return len(
        re.findall(
            r"from_json\((?!StructField\(fence_\w+,ArrayType\(StructType\(StructField\(fence_)",
            plan,
        )
    )


@pytest.mark.parametrize("rules, shuffles", [(VERBATIM, 0), (DEDUPLICATED, 1)])
def test_ingest_parses_once_in_the_jvm_and_shuffles_only_to_deduplicate(
    spark, folder, rules, shuffles
):
    plan = get_executed_plan(rules.apply(read_table(spark, folder, "raw_files")))
    assert (
        count_decoding_parses(plan),
        plan.count("Exchange"),
        plan.count("Python"),
    ) == (1, shuffles, 0)


@pytest.mark.parametrize(
    "query",
    [
        files.reject_reasons,
        files.type_violations,
        files.drop_fields,
        files.load_reconciliation,
    ],
)
def test_reports_parse_once(spark, folder, query):
    assert count_decoding_parses(get_executed_plan(query(spark, folder))) == 1


@pytest.mark.parametrize("choose", [first_file_per_number, newest_version])
def test_dedup_applies_partial_window_limit_before_shuffle(spark, folder, choose):
    pre_shuffle_plan = get_executed_plan(
        choose(extract_valid_records(read_table(spark, folder, "file_deliveries")))
    ).split("Exchange")[1]
    assert "row_number(), 1, Partial" in pre_shuffle_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and a third have a null key."""
    return spark.range(0, 12_000, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    counts_df = skewed.filter("key = 'hot' OR key < '5'").groupBy("key").count()
    joined_df = salted_join(skewed, counts_df, ["key"], how, rows_per_salt=100)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed.join(counts_df, "key", how))
    )


def test_salted_join_distributes_hot_and_null_keys(skewed, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.shuffle.partitions", "64")
    joined_df = salted_join(
        skewed, skewed.groupBy("key").count(), ["key"], "left", rows_per_salt=100
    )
    assert (
        max(column(joined_df.groupBy(spark_partition_id()).count(), "count"))
        < 12_000 / 10
    )


def test_salted_join_distributes_sampled_hot_keys_without_losing_rows(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.shuffle.partitions", "64")
    skewed_df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, 'hot', string(id)) AS key"
    )
    counts_df = skewed_df.groupBy("key").count()
    joined_df = salted_join(
        skewed_df, counts_df, ["key"], "inner", rows_per_salt=500, row_id=["id"]
    )
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(counts_df, "key").collect()
    )
    assert (
        max(
            column(
                joined_df.groupBy(spark_partition_id()).agg(count("*").alias("rows")),
                "rows",
            )
        )
        < 30_000 / 10
    )


def test_lookup_is_broadcast_only_below_size_threshold(skewed, settings):
    lookup = Lookup(skewed.groupBy("key").count(), ["key"])
    assert "SortMergeJoin" not in get_executed_plan(lookup.join(skewed))
    settings("spark.sql.autoBroadcastJoinThreshold", "1KB")
    assert "SortMergeJoin" in get_executed_plan(lookup.join(skewed))


@pytest.mark.parametrize("task_edges", [40, components.MAX_EDGES_PER_TASK])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, monkeypatch, task_edges
):
    rng = random.Random(1)
    chain = rng.sample(range(1000), 1000)
    edges = [(f"c{a}", f"c{b}") for a, b in zip(chain, chain[1:])] + [
        ("hub", f"h{n}") for n in range(1000)
    ]
    edges += [
        (f"r{rng.randrange(900)}", f"r{rng.randrange(900)}") for _ in range(500)
    ] + [("lone", "lone")]
    rng.shuffle(edges)
    edges_df = spark.createDataFrame(edges, "a STRING, b STRING")

    seeds, original_leaders = [], components._leaders
    monkeypatch.setattr(
        components,
        "_leaders",
        lambda remaining_df, seed: seeds.append(seed)
        or original_leaders(remaining_df, seed),
    )
    components_df = components.group_nodes(
        edges_df.select(explode(array("a", "b"))), edges_df, task_edges
    )
    expected = {
        (node, min(group), len(group))
        for node, group in brute_force.components(edges).items()
    }
    assert sorted(map(tuple, components_df.collect())) == sorted(expected)
    assert bool(seeds) == (task_edges < len(edges)) and len(seeds) <= 8


@pytest.mark.parametrize(
    "find", [linkage.linked_duplicate_groups, linkage.inventor_groups]
)
def test_linkage_groups_are_correct_when_edges_exceed_task_limit(
    spark, folder, monkeypatch, find
):
    seeds, original_leaders = [], components._leaders
    monkeypatch.setattr(
        components,
        "_leaders",
        lambda remaining_df, seed: seeds.append(seed)
        or original_leaders(remaining_df, seed),
    )
    groups_df = find(read_table(spark, folder, "applications"), task_edges=2)
    assert_same_rows(
        collect_rows(groups_df), getattr(brute_force, find.__name__)(folder)
    )
    assert seeds


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    number_expr = "CASE WHEN id % 100 = 0 THEN 'dominant' WHEN id % 210 = 1 THEN 'rare' ELSE string(id) END"
    ids_df = spark.range(0, 300_000, numPartitions=12)
    records_df = ids_df.selectExpr(
        f"{number_expr} AS application_number", "'2018' AS data_year"
    )
    (heavy_hitter,) = sketches.frequent_values(
        records_df, ["application_number"]
    ).collect()
    assert (
        heavy_hitter.frequent_value == "dominant"
        and abs(heavy_hitter.count_estimate - 3000) <= 1500
    )
    estimates = column(
        sketches.distinct_profile(records_df, ["application_number"]),
        "distinct_estimate",
    )
    assert estimates == pytest.approx([records_df.distinct().count()] * 2, rel=0.05)

    texts_df = ids_df.selectExpr(
        "repeat('x', int(id * 7919 % 1000)) AS abstract", "'2018' AS data_year"
    )
    lengths = column(
        sketches.length_quantiles(texts_df, ["abstract"]), "length_estimate"
    )
    assert lengths == pytest.approx([500, 900, 990], abs=5)

    bloom_filter = sketches.number_filter(records_df)
    unseen_df = spark.range(50_000).selectExpr(
        "concat('new', id) AS application_number"
    )
    assert (
        sketches.screen_numbers(records_df, bloom_filter)
        .filter("NOT maybe_loaded")
        .count()
        == 0
    )
    assert (
        sketches.screen_numbers(unseen_df, bloom_filter).filter("maybe_loaded").count()
        < 500
    )
