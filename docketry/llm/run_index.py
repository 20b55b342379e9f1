"""A run-length Burrows-Wheeler index over one shard of passages.

Based on the r-index (Gagie, Navarro and Prezza, SODA 2018) and its two-pass matching statistics (Bannai, Gagie and I,
2020). The full suffix array is only needed to build the index; one sample per run is retained.
"""

import numpy as np

from docketry.llm.arrays import (
    time_major_order,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)

# Two ranks and a position are packed into one 64-bit sort key.
_RANK_BITS = 21
MAX_SYMBOLS = (1 << _RANK_BITS) - 256

NO_MATCH = -1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The text must end in a unique symbol."""
    if len(symbols) > MAX_SYMBOLS:
        raise ValueError(f"a shard may hold {MAX_SYMBOLS} symbols at most")
    positions = np.arange(len(symbols))
    rank = symbols.astype(np.int64)
    prefix_length = 1
    while True:
        keys = rank << _RANK_BITS
        keys[:-prefix_length] |= rank[prefix_length:]
        keys <<= _RANK_BITS
        keys |= positions
        keys.sort()
        order = keys & ((1 << _RANK_BITS) - 1)
        keys >>= _RANK_BITS
        is_new_rank = keys[1:] != keys[:-1]
        if is_new_rank.all():
            return order
        rank[order] = lengths_to_offsets(is_new_rank)
        prefix_length *= 2


class RunLengthIndex:
    """A run-length encoded Burrows-Wheeler transform (BWT) of passages, each terminated by a unique separator.

    Positions include the separators: passage p begins at `starts[p]`.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        passage_ids = np.arange(len(offsets) - 1)
        self.lengths = np.diff(offsets)
        self.starts = offsets[:-1] + passage_ids
        self._text = np.insert(data, offsets[1:], 0)
        suffixes = suffix_array(
            np.insert(data + np.int64(len(passage_ids)), offsets[1:], passage_ids)
        )
        bwt = np.insert(data + np.uint16(1), offsets[1:], 0)[suffixes - 1]

        self._heads, run_lengths = find_runs(bwt)
        symbols = bwt[self._heads]
        end_samples = suffixes[self._heads + run_lengths - 1]
        symbol_order = np.argsort(symbols, kind="stable")
        # Per run, store the LF mapping of its head and the run-end sample that maps to the row above it.
        # Separator suffixes sort first, in text order, so the last separator's row precedes the first byte's row.
        self._landings, self._samples_above = np.empty((2, len(run_lengths)), np.int64)
        self._landings[symbol_order] = lengths_to_offsets(run_lengths[symbol_order])[
            :-1
        ]
        self._samples_above[symbol_order] = np.roll(
            np.where(symbols, end_samples, len(suffixes))[symbol_order], 1
        )

        is_head = np.zeros(-(-len(bwt) // 64) * 64, bool)
        is_head[self._heads] = True
        self._head_bits = np.packbits(is_head, bitorder="little").view("<u8")
        self._heads_before = lengths_to_offsets(
            np.bitwise_count(self._head_bits).astype(np.int64)
        )

    @property
    def run_count(self) -> int:
        return len(self._heads)

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        words = rows >> 6
        return (
            self._heads_before[words]
            + np.bitwise_count(self._head_bits[words] << (~rows & 63).view(np.uint64))
            - 1
        )

    def _common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each suffix pair's longest common prefix length within its passages, comparing 8 bytes at a time."""
        words = np.ndarray(
            len(self._text), "<u8", np.pad(self._text, (0, 7)), strides=(1,)
        )
        remaining = -concat_ranges(-self.lengths, self.lengths + 1)
        limits = np.minimum(remaining[left], remaining[right])
        lcp = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        offset = 0
        while len(active):
            diff_bits = words[left[active] + offset] ^ words[right[active] + offset]
            lcp[active] += np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
            offset += 8
            active = active[(diff_bits == 0) & (limits[active] > offset)]
        return np.minimum(lcp, limits)

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and length of each suffix's longest match among the suffixes that sort before it.

        All passages are streamed backwards through the index at once. Within a run, a suffix and its match extend by
        the same byte; at a run head, the match restarts from a run-end sample.
        """
        pointers = np.full(len(self._text), NO_MATCH)
        is_restart = np.ones(len(self._text), bool)
        rows = np.argsort(-self.lengths, kind="stable")
        positions, matches = (self.starts + self.lengths)[rows], (self.starts - 1)[rows]
        for start, stop in time_major_order(self.lengths)[1].tolist():
            rows, positions, matches = (
                values[: stop - start] for values in (rows, positions, matches)
            )
            run = self._run_of(rows)
            run_offset = rows - self._heads[run]
            matches = np.where(run_offset, matches, self._samples_above[run]) - 1
            rows, positions = self._landings[run] + run_offset, positions - 1
            pointers[positions], is_restart[positions] = matches, run_offset == 0

        # Only compute lengths where a match restarts; each backward step from there adds one.
        restarts = np.flatnonzero(is_restart)
        match_ends = restarts + self._common_lengths(restarts, pointers[restarts])
        return pointers, np.repeat(
            match_ends, np.diff(restarts, prepend=-1)
        ) - np.arange(len(pointers))

    def first_occurrences(self, length: int) -> np.ndarray:
        """Return a mask over all windows of `length` bytes, in passage order, that is true for first occurrences."""
        pointers, match_lengths = self.matching_statistics()
        windows = concat_ranges(self.starts, np.maximum(self.lengths - length + 1, 0))
        # Equal windows are adjacent in suffix order, so long matches chain them. Pointer jumping finds each root.
        root = np.where(match_lengths >= length, pointers, np.arange(len(pointers)))
        active = windows
        while len(active := active[root[active] != root[root[active]]]):
            root[active] = root[root[active]]
        earliest = np.full(len(root), len(root))
        np.minimum.at(earliest, root[windows], windows)
        return earliest[root[windows]] == windows
