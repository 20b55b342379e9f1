"""Batched Viterbi decoding with a constant penalty for each label change.

Long sequences are split into blocks that run in parallel from speculative initial states. A block is recomputed until
its initial state matches the previous block's final state, so the result is exact (Maleki, Musuvathi and Mytkowicz,
PPoPP 2014). The penalty caps the score gap between labels, so states converge quickly, usually within two passes.
"""

import numpy as np

from docketry.llm.arrays import (
    time_major_order,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)

BLOCK_WORDS = 1024

_SPECULATIVE_PASSES = 3


def _forward_blocks(
    scores: np.ndarray, lengths: np.ndarray, states: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best path score per label and word, relative to that word's maximum, from each block's start state."""
    order, steps = time_major_order(lengths)
    path_scores = scores.take(order, axis=1)
    previous = states[:, np.argsort(-lengths, kind="stable")]
    for start, stop in steps:
        current = path_scores[:, start:stop]
        current += np.maximum(previous[:, : stop - start], -penalty)
        current -= current.max(axis=0)
        previous = current
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return path_scores.take(inverse_order, axis=1)


def _forward(
    scores: np.ndarray, lengths: np.ndarray, penalty: float, block_words: int
) -> np.ndarray:
    block_counts = -(-lengths // block_words)
    offsets = lengths_to_offsets(lengths)
    sequence_ids = lengths_to_parent_indices(block_counts)
    block_indices = concat_ranges(0, block_counts)
    starts = offsets[sequence_ids] + block_indices * block_words
    sizes = np.diff(starts, append=offsets[-1])
    path_scores = np.empty_like(scores)
    states = np.zeros((len(scores), len(starts)), scores.dtype)
    stale, pass_count = np.arange(len(starts)), 0
    while len(stale):
        words = concat_ranges(starts[stale], sizes[stale])
        path_scores[:, words] = _forward_blocks(
            scores.take(words, axis=1), sizes[stale], states[:, stale], penalty
        )
        incoming_states = np.where(
            block_indices > 0, np.maximum(path_scores[:, starts - 1], -penalty), 0
        )
        stale = np.flatnonzero((incoming_states != states).any(axis=0))
        pass_count = pass_count + 1
        if pass_count >= _SPECULATIVE_PASSES:
            # Only the first stale block of each sequence is guaranteed to have the correct incoming state.
            stale = stale[find_runs(sequence_ids[stale])[0]]
        states[:, stale] = incoming_states[:, stale]
    return path_scores


def viterbi(
    scores: np.ndarray,
    lengths: np.ndarray,
    penalty: float,
    block_words: int = BLOCK_WORDS,
) -> np.ndarray:
    """Return the labels that maximize each sequence's sum of finite `scores[label, word]` minus `penalty` per change."""
    path_scores = _forward(scores, lengths, penalty, block_words)
    ends = lengths_to_offsets(lengths)[1:][lengths > 0] - 1
    is_span_end = np.zeros(path_scores.shape[1], bool)
    is_span_end[ends] = True

    # Backtrack one span at a time: a label extends back to where switching was cheaper, or to a sequence boundary.
    boundaries = np.where(
        (path_scores < -penalty) | is_span_end,
        np.arange(len(is_span_end), dtype=np.int32),
        -1,
    )
    np.maximum.accumulate(boundaries, axis=1, out=boundaries)
    while len(ends):
        previous_ends = boundaries[path_scores[:, ends].argmax(axis=0), ends - 1]
        ends = previous_ends[~is_span_end[previous_ends]]
        is_span_end[ends] = True
    ends = np.flatnonzero(is_span_end)
    return np.repeat(path_scores[:, ends].argmax(axis=0), np.diff(ends, prepend=-1))
