"""Near-duplicate detection with SimHash.

Fingerprints are deduplicated, then bucketed by the pigeonhole principle (Manku, Jain and Das Sarma, WWW 2007): when
split into radius + m parts, two fingerprints within the radius match in at least m. A bit-sliced search of each bucket
emits only a spanning forest of its edges. No match is missed and the full list of pairs is never materialized.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, explode, lit, nvl, xxhash64

from docketry.llm.arrays import find_runs, chunk_by_text_size, rebatch_by_key
from docketry.llm.bit_slices import unpack_bits, find_pairs_within_radius, pack_bits
from docketry.llm.frames import (
    Batches,
    replicate_documents,
    doc_id,
    row_key,
    text_or_empty,
)
from docketry.operators.components import connected_components, union_find
from docketry.operators.joins import Lookup
from docketry.scratch import materialize

HASH_SEED = 42
SLICE_SIZE = 16_384

_SHINGLES_PER_BATCH = 60_000
_TARGET_BUCKET_SIZE = 1024


def _compute_fingerprint(text: bytes, shingle_words: int) -> np.uint64:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ):
        bit_counts += unpack_bits(hash_batch).sum(axis=0, dtype=np.uint16)
        shingle_count += len(hash_batch)
    return pack_bits(2 * bit_counts > shingle_count)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return doc_id, row_key and the 64-bit SimHash `fingerprint` of every row.

    A bit is set if it is set in the XXH64 of more than half the shingles, counting duplicates, after ASCII lowercasing.
    Text shorter than a shingle is treated as one shingle. Null text or text without words has fingerprint zero.
    """

    def fingerprint_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            hashes = [
                _compute_fingerprint(text, shingle_words)
                for text in chunk["text"].cast(pa.binary()).to_pylist()
            ]
            yield chunk.drop_columns("text").append_column(
                "fingerprint", np.array(hashes, np.uint64).view(np.int64)
            )

    texts = docs.select(doc_id(), row_key(), text_or_empty())
    return texts.mapInArrow(
        fingerprint_batches, "doc_id BIGINT, row_key BIGINT, fingerprint BIGINT"
    )


def bucket_masks(radius: int, fingerprint_count: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `radius` are equal under at least one mask.

    Larger inputs use more and wider masks, which keeps buckets small without affecting the result.
    """
    candidates = (
        m
        for m in (1, 2)
        if fingerprint_count <= _TARGET_BUCKET_SIZE * 2 ** (64 * m // (radius + m))
    )
    matching_parts = next(candidates, 3)
    bit_to_part = np.arange(64) % (radius + matching_parts)
    part_combinations = combinations(range(radius + matching_parts), matching_parts)
    return (
        pack_bits(
            np.array([np.isin(bit_to_part, parts) for parts in part_combinations])
        )
        .view(np.int64)
        .tolist()
    )


def _assign_tiles(distinct: DataFrame, radius: int, slice_size: int) -> DataFrame:
    """Assign fingerprints to tiles: one per bucket, or one per pair of slices if the bucket is oversized.

    `side` is 0 when a slice is compared with itself, and 1 or 2 otherwise.
    """
    masks = bucket_masks(radius, distinct.count())
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed = distinct.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    oversized = (
        bucketed.groupBy("bucket")
        .agg(ceil(count("*") / slice_size).alias("slices"))
        .filter("slices > 1")
    )
    return (
        Lookup(oversized, ["bucket"])
        .join(bucketed)
        .fillna({"slices": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), slices) AS own",
            "explode(sequence(0, slices - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
            "CASE WHEN own = other THEN 0 WHEN own < other THEN 1 ELSE 2 END AS side",
            "fingerprint",
        )
    )


def _find_spanning_edges(batches: Batches, radius: int) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        tile, side, values = (
            batch[name].to_numpy() for name in ("tile", "side", "fingerprint")
        )
        tile_end, side_end = (
            np.repeat(starts + sizes, sizes)
            for starts, sizes in (find_runs(tile), find_runs(tile, side))
        )
        root = np.arange(len(values))
        for left, right in find_pairs_within_radius(
            values.view(np.uint64), np.where(side, side_end, root + 1), tile_end, radius
        ):
            root = union_find(root[left], root[right], len(root))[root]
        has_edge = values != values[root]
        yield pa.record_batch(
            {"node": values[has_edge], "other": values[root[has_edge]]}
        )


def group_fingerprints(
    df: DataFrame, radius: int = 3, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Add `component` (group label) and `component_id` (smallest id) to materialized doc_id and fingerprint rows."""
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63")
    distinct = materialize(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct"
    )
    tiles = (
        _assign_tiles(distinct, radius, slice_size)
        .repartition("tile")
        .sortWithinPartitions("tile", "side")
    )
    edges = materialize(
        tiles.mapInArrow(
            partial(_find_spanning_edges, radius=radius), "node BIGINT, other BIGINT"
        ),
        "links",
    )
    labels = connected_components(edges).toDF("fingerprint", "component")
    labelled = distinct.join(labels, "fingerprint", "left").withColumn(
        "component", nvl("component", "fingerprint")
    )
    labelled = materialize(labelled, "components")
    component_ids = Lookup(
        labelled.groupBy("component").agg(F.min("first_id").alias("component_id")),
        ["component"],
    )
    return Lookup(component_ids.join(labelled).drop("first_id"), ["fingerprint"]).join(
        df
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's doc_id, row_key, fingerprint, component and component_id (the component's smallest doc_id).

    Fingerprints within Hamming distance `radius` are grouped transitively. Null texts and texts without words have
    fingerprint zero and are matched like any other. Duplicate rows are preserved. component_id is null only if every
    id in the group is null.
    """
    return group_fingerprints(
        materialize(fingerprints(docs, shingle_words), "fingerprints"), radius
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. Nulls sort last; row_key breaks ties."""
    groups = group_near_duplicates(docs, shingle_words, radius)
    min_id_rows = groups.filter(col("doc_id").eqNullSafe(col("component_id")))
    representatives = min_id_rows.groupBy("component", "doc_id").agg(
        F.min("row_key").alias("row_key")
    )
    return replicate_documents(docs, representatives, lit(1))
