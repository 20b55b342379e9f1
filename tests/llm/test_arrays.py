"""Test the array helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from docketry.llm.arrays import (
    SpanHasher,
    time_major_order,
    to_byte_buffer,
    split_words,
    chunk_by_text_size,
    rebatch_by_key,
)

TEXTS = st.lists(
    st.none() | st.text(" \t\n\v\f\r\x08\x0e\x1c abé", max_size=8), max_size=6
)


@given(TEXTS)
def test_splits_words_on_ascii_whitespace_and_text_boundaries(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [(text or "").encode().split() for text in texts]
    assert words.values.to_pylist() == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))


@given(TEXTS)
def test_span_hash_is_independent_of_offset(texts):
    data, offsets = to_byte_buffer(pa.array(texts, pa.string()))
    hashes = SpanHasher()(data, offsets[:-1], offsets[1:]).tolist()
    spans = [text or "" for text in texts]
    assert len(set(zip(spans, hashes))) == len(set(spans)) == len(set(hashes))


@given(TEXTS)
def test_chunks_preserve_rows_and_exceed_size_limit_only_for_single_text(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = [chunk["text"] for chunk in chunk_by_text_size([batch], 6)]
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert all(
        len(chunk) == 1 or len(to_byte_buffer(chunk)[0]) <= 6 for chunk in chunks
    )


@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 4))
def test_rebatch_keeps_groups_intact_and_emits_completed_groups_immediately(
    keys, batch_size
):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(table.to_batches(batch_size), "key")
    ]
    assert sum(batches, []) == sorted(keys) and sum(
        len(set(batch)) for batch in batches
    ) == len(set(keys))
    assert all(len(batch) <= batch.count(batch[0]) + batch_size for batch in batches)


def test_time_major_order_puts_longer_sequences_first():
    order, steps = time_major_order(np.array([1, 0, 3, 2]))
    assert [order[start:stop].tolist() for start, stop in steps] == [
        [1, 4, 0],
        [2, 5],
        [3],
    ]
