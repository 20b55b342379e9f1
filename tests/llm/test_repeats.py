import hashlib
import random
import re
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from docketry.llm import queries
from docketry.llm.arrays import to_byte_buffer
from docketry.llm.repeats import remove_repeats
from docketry.llm.run_index import RunLengthIndex
from tests import brute_force
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)

PASSAGES = st.lists(
    st.text("ab\x00", min_size=1, max_size=24).map(str.encode), min_size=1, max_size=6
)


def build_index(passages):
    return RunLengthIndex(*to_byte_buffer(pa.array(passages)))


def reference_remove_repeats(texts, length):
    """Yield the removed byte ranges and the remaining bytes for each text, in input order."""
    seen = set()
    for data in ((text or "").encode() for text in texts):
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        yield [match.span() for match in re.finditer(b"x+", mask)], bytes(
            b for b, masked in zip(data, mask) if not masked
        )


def outcome(row):
    return list(map(tuple, row.removed)), bytes(row.kept)


@given(PASSAGES)
def test_matching_statistics_return_longest_common_prefix_with_smaller_suffixes(
    passages,
):
    index = build_index(passages)
    pointers, lengths = index.matching_statistics()
    suffixes = {
        start + i: text[i:]
        for start, text in zip(index.starts, passages)
        for i in range(len(text))
    }
    for offset, suffix in suffixes.items():
        smaller = (
            other
            for other_offset, other in suffixes.items()
            if (other, other_offset) < (suffix, offset)
        )
        assert lengths[offset] == max(
            (len(commonprefix([suffix, other])) for other in smaller), default=0
        )
        assert suffixes.get(pointers[offset], b"").startswith(suffix[: lengths[offset]])


@given(PASSAGES, st.integers(1, 9))
def test_first_occurrences(passages, length):
    windows = [
        text[i : i + length] for text in passages for i in range(len(text) - length + 1)
    ]
    expected = [window not in windows[:i] for i, window in enumerate(windows)]
    assert build_index(passages).first_occurrences(length).tolist() == expected


def test_duplicate_passages_do_not_increase_run_count():
    passage = generate_text(random.Random(1), 50).encode()
    assert build_index([passage] * 40).run_count == build_index([passage]).run_count


@pytest.mark.parametrize(
    "length, max_anchor_bytes", [(1, 1000), (12, 60), (100, 1500), (100, 100_000)]
)
def test_removal_matches_brute_force_regardless_of_anchor_splitting(
    spark, length, max_anchor_bytes
):
    rng = random.Random(length)
    fragments = [
        generate_text(rng, num_words, "fi") for num_words in (3, 8, 14, 16, 40)
    ] + ["ab" * 90, "z" * 130]
    texts = [
        "".join(rng.choices([*fragments, generate_text(rng, 2)], k=rng.randrange(7)))
        for _ in range(150)
    ]
    rows_by_id = collect_by_id(
        remove_repeats(
            documents(spark, enumerate(texts, -20)), length, max_anchor_bytes
        )
    )
    assert [outcome(row) for _, row in sorted(rows_by_id.items())] == list(
        reference_remove_repeats(texts, length)
    )


def test_repeat_must_reach_min_length_within_single_document(spark):
    text = generate_text(random.Random(5), 60)[:100]
    texts = [text[:50], text[50:], text, text[1:], text]
    rows_by_id = collect_by_id(
        remove_repeats(documents(spark, enumerate(texts), partitions=1))
    )
    assert [outcome(rows_by_id[doc_id])[0] for doc_id in range(5)] == [
        [],
        [],
        [],
        [],
        [(0, 100)],
    ]


def test_repeated_bytes_query_matches_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    source_rows = sorted(
        (row["doc_id"], row["text"] or "")
        for row in brute_force.table(input_dir, "documents")
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (doc_id, text), (spans, deduped) in zip(
            source_rows,
            reference_remove_repeats((text for _, text in source_rows), 100),
        )
    ]
    assert (
        sorted(map(tuple, queries.repeated_bytes(spark, input_dir).collect()))
        == expected
    )


def test_handles_edge_case_rows_and_shifted_duplicate_of_longest_text(spark):
    longest_text = max((row[1] or "" for row in make_edge_case_rows()), key=len)
    duplicate_row = (300, f"shifted {longest_text}", None, None)
    rows = [*make_edge_case_rows(), duplicate_row]
    sorted_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
    expected = dict(
        zip(sorted_rows, reference_remove_repeats((row[1] for row in sorted_rows), 100))
    )
    docs_df = make_edge_case_documents(spark).unionByName(
        documents(spark, [duplicate_row]), allowMissingColumns=True
    )
    assert sorted(map(outcome, remove_repeats(docs_df).collect())) == sorted(
        expected[row] for row in rows
    )


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
