import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from docketry.llm import queries
from docketry.llm.bit_slices import find_pairs_within_radius
from docketry.llm.simhash import (
    bucket_masks,
    drop_near_duplicates,
    group_fingerprints,
    group_near_duplicates,
)
from docketry.sources.frames import create_small_df
from tests import brute_force
from tests.helpers import column
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints: dict[int, int]) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return {
        node: min(component)
        for node, component in brute_force.components(
            [*edges, *zip(fingerprints)]
        ).items()
    }


def generate_near_duplicate_fingerprints(count: int) -> list[int]:
    """Generate fingerprints by flipping bits of earlier ones: up to 5 for a close match, 30 for an unrelated value."""
    rng, fingerprints = random.Random(count), [0]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([0, 1, 2, 3, 3, 4, 4, 5, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9, 33])
def test_bit_sliced_search_finds_in_range_pairs_within_hamming_radius(radius):
    fingerprints = generate_near_duplicate_fingerprints(300)
    starts, stops = np.random.default_rng(radius).integers(0, 301, (2, 300))
    batches = find_pairs_within_radius(
        np.array(fingerprints, np.uint64), starts, stops, radius
    )
    actual = sorted(
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    )
    candidate_pairs = ((i, j) for i in range(300) for j in range(starts[i], stops[i]))
    assert actual == [
        (i, j)
        for i, j in candidate_pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("count, masks", [(1000, 4), (10**10, 10), (10**12, 20)])
def test_any_three_bit_flips_preserve_at_least_one_bucket_key(count, masks):
    actual_masks = bucket_masks(3, count)
    flips = (sum(1 << bit for bit in bits) for bits in combinations(range(64), 3))
    assert len(actual_masks) == masks and all(
        any(mask & flip == 0 for mask in actual_masks) for flip in flips
    )


@pytest.mark.parametrize("slice_size", [7, 10_000])
def test_grouping_is_independent_of_bucket_slice_size(spark, slice_size):
    fingerprints = generate_near_duplicate_fingerprints(700)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_small_df(
        spark, enumerate(signed_fingerprints), "doc_id BIGINT, fingerprint BIGINT"
    )
    groups_df = group_fingerprints(fingerprints_df, slice_size=slice_size).select(
        "doc_id", "component_id"
    )
    assert dict(groups_df.collect()) == reference_components(
        dict(enumerate(fingerprints))
    )


def test_simhash_groups_query_matches_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    expected = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in brute_force.table(input_dir, "documents")
    }
    rows = queries.simhash_groups(spark, input_dir).collect()
    assert {row.doc_id: row.fingerprint for row in rows} == {
        key: f"{value:016x}" for key, value in expected.items()
    }
    assert {row.doc_id: row.component_id for row in rows} == reference_components(
        expected
    )


def test_fingerprints_edge_case_rows_and_groups_blank_texts_together(spark):
    groups_df = group_near_duplicates(make_edge_case_documents(spark))
    unsigned_fingerprints = sorted(
        value % 2**64 for value in column(groups_df, "fingerprint")
    )
    assert unsigned_fingerprints == sorted(
        reference_fingerprint(row[1]) for row in make_edge_case_rows()
    )
    assert column(groups_df.filter("component_id = 0"), "doc_id") == [0, 1, 2]


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    original = generate_text(random.Random(1), 3000)
    duplicates_df = documents(
        spark, [(201, original.upper()), (200, original), (202, f"{original} more")]
    )
    docs_df = make_edge_case_documents(spark).unionByName(
        duplicates_df, allowMissingColumns=True
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert column(deduped_df, "doc_id") == [
        0,
        3,
        4,
        5,
        6,
        7,
        8,
        100,
        101,
        102,
        102,
        200,
        None,
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
