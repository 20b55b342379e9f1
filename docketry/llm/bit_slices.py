"""Hamming distance search over 64-bit fingerprints stored as bit planes."""

from collections.abc import Iterator

import numpy as np

from docketry.llm.arrays import concat_ranges, slice_by_size

LANES = 64

_ALL_LANES = np.uint64(2**64 - 1)
_BLOCKS_PER_BATCH = 1 << 15
_PLANES_BETWEEN_CHECKS = 8


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits along the last axis into 64-bit words. Inverse of `unpack_bits`."""
    return np.packbits(np.ascontiguousarray(bits), axis=-1, bitorder="little").view(
        "<u8"
    )[..., 0]


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: bit `lane` of `planes[bit, block]` belongs to fingerprint 64 * block + lane."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return pack_bits(unpack_bits(padded).T.reshape(64, -1, LANES))


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    excluded_mask: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (probe, lane) indices of matches in each probe's block, ignoring lanes set in `excluded_mask`.

    Each lane accumulates its Hamming distance in a bit-sliced counter, initialized to overflow at `radius` + 1.
    """
    counter_width = max(radius.bit_length(), 1)
    initial_count = (1 << counter_width) - 1 - radius
    counter = [
        np.full(len(probes), _ALL_LANES * np.uint64(initial_count >> digit & 1))
        for digit in range(counter_width)
    ]
    active_indices = np.arange(len(probes))
    for bit in range(0, 64, 2):
        first_diff, second_diff = (
            planes[plane][blocks] ^ ((probes >> plane & 1) * _ALL_LANES)
            for plane in (bit, bit + 1)
        )
        # Add two planes to the lowest digit with a carry-save adder, then propagate its single carry.
        partial_sum = first_diff ^ second_diff
        carry = (first_diff & second_diff) | (partial_sum & counter[0])
        counter[0] ^= partial_sum
        for digit in range(1, counter_width):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        excluded_mask = excluded_mask | carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            candidates = np.flatnonzero(excluded_mask != _ALL_LANES)
            state = (active_indices, probes, blocks, excluded_mask, *counter)
            active_indices, probes, blocks, excluded_mask, *counter = (
                values[candidates] for values in state
            )
            if not len(active_indices):
                break
    matches, lanes = np.nonzero(unpack_bits(~excluded_mask))
    return active_indices[matches], lanes


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of pairs (i, j) with starts[i] <= j < stops[i] and Hamming distance at most `radius`."""
    planes = to_bit_planes(fingerprints)
    block_counts = np.where(
        starts < stops, (stops - 1) // LANES - starts // LANES + 1, 0
    )
    for row_slice in slice_by_size(block_counts, _BLOCKS_PER_BATCH):
        probe_indices = np.repeat(
            np.arange(row_slice.start, row_slice.stop), block_counts[row_slice]
        )
        blocks = concat_ranges(starts[row_slice] // LANES, block_counts[row_slice])
        lanes_before = np.maximum(starts[probe_indices] - blocks * LANES, 0).astype(
            np.uint64
        )
        lanes_after = np.maximum((blocks + 1) * LANES - stops[probe_indices], 0).astype(
            np.uint64
        )
        range_mask = (_ALL_LANES << lanes_before) & (_ALL_LANES >> lanes_after)
        matches, lanes = _find_lanes_within_radius(
            planes, fingerprints[probe_indices], blocks, ~range_mask, radius
        )
        yield probe_indices[matches], blocks[matches] * LANES + lanes
