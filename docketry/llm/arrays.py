"""NumPy views of Arrow batches, for the work that tasks do on many texts at once."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20

# Odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, so that every bit of a result depends on every bit of its value."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some sequences starts when they are laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of sequences laid end to end, the number of its sequence."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches in which none of the columns changes."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def bottom_k_per_group(
    groups: np.ndarray, order: list[np.ndarray], count: int
) -> np.ndarray:
    """The indices of each group's `count` smallest elements by the columns `order`, group by group."""
    ranked = np.lexsort([*reversed(order), groups])
    starts, lengths = find_runs(groups[ranked])
    return ranked[concat_ranges(starts, np.minimum(lengths, count))]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a list of items into slices whose sizes add up to `limit` at most. A larger item stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def time_major_order(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Arrange sequences for a recurrence that advances in all of them at once.

    Returns the elements' indices step by step, and the bounds of each step in that order. Longer sequences come
    first within a step, so those that go on are always a prefix of those in the step before.
    """
    starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    widths = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    bounds = lengths_to_offsets(widths)
    return starts[concat_ranges(0, widths)] + lengths_to_parent_indices(
        widths
    ), np.column_stack([bounds[:-1], bounds[1:]])


def chunk_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each holds `max_bytes` of the column `text`, or one longer text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        yield from (batch[rows] for rows in slice_by_size(sizes, max_bytes))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by `key` anew, never inside a group. The caller must bound the groups' size."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group = find_runs(batch[key].to_numpy())[0][-1]
        if last_group or (held and held[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries laid end to end, and their offsets. Null counts as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The inverse of `raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Sequences that are laid end to end, as a column of lists."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def list_lengths(column: pa.Array) -> np.ndarray:
    return pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)


class TokenizedTexts(NamedTuple):
    """The words of some texts in order, how many each text has, and where they start in the texts' bytes."""

    values: pa.BinaryArray
    counts: np.ndarray
    starts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split at spaces and at the bytes 9 to 13, which are the tabs, line ends and page break."""
    data, offsets = to_byte_buffer(texts)
    inside = (data != 32) & ((data < 9) | (data > 13))
    word_before = np.append(False, inside)
    word_after = np.append(inside, False)
    word_before[offsets] = word_after[offsets] = False
    starts = np.flatnonzero(inside & ~word_before[:-1])
    ends = np.flatnonzero(inside & ~word_after[1:]) + 1
    return TokenizedTexts(
        to_binary_array(data[inside], lengths_to_offsets(ends - starts)),
        np.diff(np.searchsorted(starts, offsets)),
        starts,
    )


class SpanHasher:
    """Polynomial 64-bit hashes of any spans of a byte array, from one pass of prefix sums."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.zeros(0, np.uint64)

    def __call__(
        self, data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        if len(data) >= len(self._powers):
            self._powers = np.cumprod(np.full(len(data) + 1, GOLDEN_GAMMA, np.uint64))
            self._inverses = np.cumprod(
                np.full(len(data) + 1, pow(GOLDEN_GAMMA, -1, 1 << 64), np.uint64)
            )
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self._powers[: len(data)], out=sums[1:])
        return mix64((sums[ends] - sums[starts]) * self._inverses[starts])
