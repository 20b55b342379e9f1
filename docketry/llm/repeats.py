"""Exact substring deduplication, using run-length indexes over shards of the corpus.

A window is any `min_length` consecutive bytes of a document. Its core is its minimizer (the shorter substring with the
smallest hash) and that hash is its anchor, so equal windows have equal anchors. Consecutive windows that share a core
form a passage.

1. Count the anchors. A passage with a unique anchor cannot be a duplicate, so its bytes are never shuffled.
2. Deduplicate the remaining passages, keeping the earliest occurrence of each, and shard them by anchor.
3. Build a run-length index per shard and stream matching statistics to find the first occurrence of each window.
4. Treat all other windows of those passages as duplicates and remove the bytes they cover.

Hashes are only used to partition the candidates. Every match is an exact byte match.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    isnull,
    sort_array,
    struct,
)

from docketry.llm.arrays import (
    MEGABYTE,
    SpanHasher,
    to_binary_array,
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_byte_buffer,
    find_runs,
    slice_by_size,
    chunk_by_text_size,
    rebatch_by_key,
)
from docketry.llm.frames import (
    Batches,
    doc_id,
    document_key,
    row_key,
    shuffles_released,
    text_or_empty,
)
from docketry.llm.run_index import RunLengthIndex
from docketry.operators.joins import Lookup
from docketry.scratch import materialize

MAX_MIN_LENGTH = 10_000
MAX_ANCHOR_BYTES = MEGABYTE // 2

_BLOCK_BYTES = 128 << 10
_SHARD_BYTES = 192 << 10
_SAMPLING_MODULUS = 64
_MAX_COMMON_ANCHORS = 50_000

_POSITIONS_SCHEMA = "doc_id BIGINT, row_key BIGINT, place BIGINT"
_PASSAGES_SCHEMA = (
    "doc_id BIGINT, row_key BIGINT, start BIGINT, core BIGINT, passage BINARY"
)
_CLEANED_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>, kept BINARY"


def _pack_position(
    start: np.ndarray, window_counts: np.ndarray, core_offset: np.ndarray | int = 0
) -> np.ndarray:
    """Pack the start offset, window count and core offset of a run of windows into one integer."""
    return start << 32 | window_counts << 16 | core_offset


def _unpack_positions(
    positions: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Unpack a list column of positions into row indices, batch byte offsets, window counts and core offsets."""
    rows = lengths_to_parent_indices(list_lengths(positions))
    packed = positions.flatten().to_numpy()
    return rows, offsets[rows] + (packed >> 32), packed >> 16 & 0xFFFF, packed & 0xFFFF


def _with_document_keys(
    batch: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(rows) for name in ("doc_id", "row_key")} | columns
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered = covered + shift
    return values


def _find_anchors(
    batches: Batches, min_length: int, core_length: int
) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher()
    for chunk in chunk_by_text_size(batches, _BLOCK_BYTES):
        data, offsets = to_byte_buffer(chunk["text"])
        for base in range(0, len(data) - min_length + 1, _BLOCK_BYTES):
            block = data[base : base + _BLOCK_BYTES + min_length - 1]
            hashes = hasher(
                block, slice(len(block) - core_length + 1), slice(core_length, None)
            ).view(np.int64)
            minimizers = _sliding_minimum(
                hashes << 32 | np.arange(len(hashes)), min_length - core_length + 1
            )
            cores = minimizers & 0xFFFFFFFF
            cross_doc_counts = np.minimum(np.diff(offsets[:-1]), min_length - 1)
            cross_doc_starts = concat_ranges(
                offsets[1:-1] - cross_doc_counts, cross_doc_counts
            )
            cores[cross_doc_starts[cross_doc_starts < len(cores)]] = -1
            starts, window_counts = find_runs(cores)
            starts, window_counts = (
                starts[cores[starts] >= 0],
                window_counts[cores[starts] >= 0],
            )
            rows = np.searchsorted(offsets, base + starts, "right") - 1
            positions = _pack_position(
                base + starts - offsets[rows], window_counts, cores[starts] - starts
            )
            yield _with_document_keys(
                chunk, rows, place=positions, anchor=hashes[cores[starts]]
            )


def _extract_passages(batches: Batches, min_length: int) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_size(batches):
        data, offsets = to_byte_buffer(chunk["text"])
        positions = _unpack_positions(chunk["shared"], offsets)
        for batch_slice in slice_by_size(positions[2] + min_length, MEGABYTE):
            rows, starts, window_counts, cores = (
                values[batch_slice] for values in positions
            )
            lengths = window_counts + min_length - 1
            passages = to_binary_array(
                data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            )
            yield _with_document_keys(
                chunk, rows, start=starts - offsets[rows], core=cores, passage=passages
            )


def _search_shards(batches: Batches, min_length: int) -> Iterator[pa.RecordBatch]:
    """Yield the positions of first occurrences. Passages must be sorted by anchor, then in corpus order."""
    for batch in rebatch_by_key(batches, "anchor"):
        bounds = np.append(find_runs(batch["anchor"].to_numpy())[0], len(batch))
        for anchor_slice in slice_by_size(
            np.diff(to_byte_buffer(batch["passage"])[1][bounds]), _SHARD_BYTES
        ):
            shard = batch[bounds[anchor_slice.start] : bounds[anchor_slice.stop]]
            index = RunLengthIndex(*to_byte_buffer(shard["passage"]))
            is_first = index.first_occurrences(min_length)
            window_counts = index.lengths - min_length + 1
            rows = lengths_to_parent_indices(window_counts)
            window_starts = concat_ranges(shard["start"].to_numpy(), window_counts)
            starts, run_lengths = find_runs(rows, is_first)
            starts, run_lengths = (
                starts[is_first[starts]],
                run_lengths[is_first[starts]],
            )
            yield _with_document_keys(
                shard,
                rows[starts],
                place=_pack_position(window_starts[starts], run_lengths),
            )


def _remove_windows(batches: Batches, min_length: int) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_size(batches):
        data, offsets = to_byte_buffer(chunk["text"])
        is_repeat = np.zeros(len(data), bool)
        for name, value in (("shared", True), ("first", False)):
            _, starts, window_counts, _ = _unpack_positions(chunk[name], offsets)
            is_repeat[concat_ranges(starts, window_counts)] = value
        starts, window_counts = find_runs(
            is_repeat,
            np.repeat(np.arange(len(chunk), dtype=np.int32), np.diff(offsets)),
        )
        starts, stops = (
            starts[is_repeat[starts]],
            (starts + window_counts + min_length - 1)[is_repeat[starts]],
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        is_span_start = (np.diff(rows, prepend=-1) > 0) | (starts > np.roll(stops, 1))
        rows = rows[is_span_start]
        starts = starts[is_span_start]
        stops = stops[np.roll(is_span_start, -1)]

        segment_lengths = np.diff(
            np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        span_counts = np.bincount(rows, minlength=len(chunk))
        cleaned = to_binary_array(
            data[keep_mask],
            offsets
            - lengths_to_offsets(stops - starts)[lengths_to_offsets(span_counts)],
        )
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], stops - offsets[rows]], ["start", "stop"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": to_list_array(spans, span_counts),
                "kept": cleaned,
            }
        )


def _group_positions_by_document(positions: DataFrame, name: str) -> DataFrame:
    """Collect the sorted, distinct positions per document. Each list is bounded by the document's length in bytes."""
    by_document = positions.groupBy(document_key().alias("document"))
    return materialize(
        by_document.agg(sort_array(collect_set("place")).alias(name)), name
    )


def _find_shared_positions(
    texts: DataFrame, min_length: int, core_length: int
) -> DataFrame:
    """Return the positions of passages whose anchor occurs more than once.

    Anchors that are already frequent in a sample of the documents need no exact count and are salted to avoid skew.
    """
    find_anchors = partial(
        _find_anchors, min_length=min_length, core_length=core_length
    )
    schema = f"{_POSITIONS_SCHEMA}, anchor BIGINT"
    sample = texts.filter(col("row_key") % _SAMPLING_MODULUS == 0).mapInArrow(
        find_anchors, schema
    )
    hot_keys = (
        sample.groupBy("anchor")
        .count()
        .filter("count > 2")
        .orderBy(desc("count"), "anchor")
    )
    positions = texts.mapInArrow(find_anchors, schema).join(
        broadcast(hot_keys.limit(_MAX_COMMON_ANCHORS)), "anchor", "left"
    )
    salted = positions.selectExpr(
        "doc_id", "row_key", "place", "anchor", "if(count > 0, row_key, NULL) AS salt"
    )
    counted = salted.withColumn(
        "uses", count("*").over(Window.partitionBy("anchor", "salt"))
    )
    return counted.filter("uses > 1 OR salt IS NOT NULL")


def _extend_cores(passages: DataFrame, min_length: int, extension: int) -> DataFrame:
    """Split each passage into the windows with room to extend their core left, and the rest, which extend it right."""
    window_count_sql = f"length(passage) - {min_length - 1}"
    split_sql = f"stack(2, 0L, leftwards, core - {extension}, leftwards, {window_count_sql} - leftwards, core - leftwards)"
    return (
        passages.selectExpr(
            "*",
            f"least(greatest(core - {extension - 1}, 0), {window_count_sql}) AS leftwards",
        )
        .selectExpr(
            "doc_id",
            "row_key",
            "start",
            "passage",
            f"{split_sql} AS (skip, windows, core)",
        )
        .filter("windows > 0")
        .selectExpr(
            "doc_id",
            "row_key",
            "start + skip AS start",
            "core",
            f"substring(passage, int(skip + 1), int(windows + {min_length - 1})) AS passage",
        )
    )


def _assign_anchors(
    passages: DataFrame, min_length: int, core_length: int, max_anchor_bytes: int
) -> DataFrame:
    """Deduplicate passages, keeping the earliest origin, and assign anchors of at most `max_anchor_bytes` each.

    Oversized anchors are split by extending their cores, until they fit or the core spans a whole window.
    """
    origin = F.min(struct(isnull("doc_id"), "doc_id", "row_key", "start")).alias(
        "origin"
    )
    assigned_dfs = []
    while True:
        distinct = passages.groupBy("passage", "core").agg(origin)
        anchor_sql = (
            f"xxhash64(substring(passage, int(core + 1), {core_length})) AS anchor"
        )
        columns = (
            "origin.doc_id",
            "origin.row_key",
            "origin.start",
            "core",
            "passage",
            anchor_sql,
        )
        passages = materialize(
            distinct.selectExpr(*columns, "length(passage) AS size"), "passages"
        )
        sizes = passages.groupBy("anchor").agg(F.sum("size").alias("bytes"))
        oversized = Lookup(
            sizes.filter(col("bytes") > max(max_anchor_bytes, min_length)), ["anchor"]
        )
        if core_length == min_length or oversized.facts.isEmpty():
            return reduce(DataFrame.unionByName, assigned_dfs, passages).drop(
                "core", "size"
            )
        assigned_dfs.append(oversized.join(passages, "left_anti"))
        extension = (min_length - core_length + 1) // 2
        passages = _extend_cores(
            oversized.join(passages, "left_semi"), min_length, extension
        )
        core_length += extension


def remove_repeats(
    docs: DataFrame, min_length: int = 100, max_anchor_bytes: int = MAX_ANCHOR_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs earlier in the input.

    "Earlier" means in a document with a smaller doc_id, or at a lower offset in the same document. Occurrences may
    overlap but never cross document boundaries. Returns doc_id, n_bytes, `removed` (maximal half-open byte ranges) and
    `kept` (the remaining UTF-8 bytes, possibly cut mid-character) for every row. Null text is treated as empty. Rows
    with the same id and text count as one document and get the same result. Null ids sort last, and different texts
    with the same id are ordered by hash. `max_anchor_bytes` bounds task memory and doesn't affect the result.
    """
    if not 1 <= min_length <= MAX_MIN_LENGTH or max_anchor_bytes > MAX_ANCHOR_BYTES:
        raise ValueError(
            f"min_length must be 1 to {MAX_MIN_LENGTH} and max_anchor_bytes {MAX_ANCHOR_BYTES} at most"
        )
    core_length = -(-min_length // 3)
    texts = docs.select(doc_id(), row_key(), text_or_empty().cast("binary"))
    keyed = texts.select("*", document_key().alias("document"))
    with shuffles_released(docs.sparkSession):
        shared_positions = _group_positions_by_document(
            _find_shared_positions(texts, min_length, core_length), "shared"
        )
        passages = keyed.join(shared_positions, "document").mapInArrow(
            partial(_extract_passages, min_length=min_length), _PASSAGES_SCHEMA
        )
        shards = (
            _assign_anchors(passages, min_length, core_length, max_anchor_bytes)
            .repartition("anchor")
            .sortWithinPartitions(
                "anchor", asc_nulls_last("doc_id"), "row_key", "start"
            )
        )
        first_positions = _group_positions_by_document(
            shards.mapInArrow(
                partial(_search_shards, min_length=min_length), _POSITIONS_SCHEMA
            ),
            "first",
        )
    annotated = keyed.join(shared_positions, "document", "left").join(
        first_positions, "document", "left"
    )
    return annotated.mapInArrow(
        partial(_remove_windows, min_length=min_length), _CLEANED_SCHEMA
    )
