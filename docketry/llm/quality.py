"""Document quality classifier using logistic regression on hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., KDD 2013). Shards are trained in parallel, one document at a
time, and their accumulators are averaged after each epoch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from docketry.llm.arrays import (
    GOLDEN_GAMMA,
    SpanHasher,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_byte_buffer,
    find_runs,
    split_words,
    chunk_by_text_size,
)
from docketry.llm.frames import (
    Batches,
    doc_id,
    sample_labelled_texts,
    sum_over_partitions,
    text_or_empty,
)
from docketry.scratch import materialize

_EXAMPLES_PER_SHARD = 2500
_BIAS_COLUMN = 0

# Map bytes to character classes: lowercase (including non-ASCII), uppercase and digit. Other bytes map to themselves.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


class SparseRows(NamedTuple):
    """Feature vectors in CSR format, one row per text. Every row starts with the bias term, so no row is empty."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def hash_ngrams(
    texts: pa.Array, hash_bits: int, max_ngram: int, hasher: SpanHasher
) -> SparseRows:
    """Build L2-normalised feature vectors from the square roots of hashed n-gram counts.

    Each word yields two tokens: the word itself and its shape, which encodes its first and last character classes and
    whether it repeats the previous word. Shape features let the model generalise to words unseen in training.
    """
    words = split_words(texts)
    data, offsets = to_byte_buffer(words.values)
    first_word_indices = lengths_to_offsets(words.counts)[:-1][words.counts > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_word_indices] = 0
        return shifted

    word_hashes = hasher(data, offsets[:-1], offsets[1:])
    boundary_classes = (
        _BYTE_CLASSES[data[offsets[:-1]]] << 9
        | _BYTE_CLASSES[data[offsets[1:] - 1]] << 1
    )
    shape_hashes = mix64(boundary_classes | (word_hashes == lag(word_hashes)))

    rows = lengths_to_parent_indices(words.counts) << hash_bits
    flat_indices = [np.arange(len(texts)) << hash_bits | _BIAS_COLUMN]
    for tokens in (word_hashes, shape_hashes):
        ngrams = np.zeros_like(tokens)
        for order in range(max_ngram):
            ngrams = mix64(lag(ngrams) * np.uint64(GOLDEN_GAMMA) + tokens + order)
            flat_indices.append(
                rows
                | np.maximum(ngrams >> (64 - hash_bits), _BIAS_COLUMN + 1).view(
                    np.int64
                )
            )
    flat_indices = np.sort(np.concatenate(flat_indices))
    starts, counts = find_runs(flat_indices)
    rows, columns = np.divmod(flat_indices[starts], 1 << hash_bits)
    values = np.sqrt(counts / np.maximum(2 * max_ngram * words.counts, 1)[rows])
    values[columns == _BIAS_COLUMN] = 1
    return SparseRows(np.searchsorted(rows, np.arange(len(texts) + 1)), columns, values)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser. Its state has two rows: the adjusted gradient sum z and the squared gradient sum n."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.1

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights from the state in closed form. L1 regularisation keeps most at exactly zero."""
        z, n = state
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, columns: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        z, n = active_state = state[:, columns]
        weights = self.weights(active_state)
        gradient = (_logistic(weights @ values) - label) * values
        new_n = n + gradient**2
        state[0, columns] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, columns] = new_n


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with 2 ** hash_bits feature weights, regardless of corpus size."""

    weights: np.ndarray
    hash_bits: int
    max_ngram: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id and `score`, the probability of label 1, for every row, without a shuffle.

        Text that is null or has no words is scored on the bias term alone.
        """
        return docs.select(doc_id(), text_or_empty()).mapInArrow(
            self._score_all, "doc_id BIGINT, score DOUBLE"
        )

    def _score_all(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for chunk in chunk_by_text_size(batches):
            offsets, columns, values = hash_ngrams(
                chunk["text"], self.hash_bits, self.max_ngram, hasher
            )
            margins = np.add.reduceat(self.weights[columns] * values, offsets[:-1])
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "score": _logistic(margins)}
            )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 40_000,
    hash_bits: int = 19,
    max_ngram: int = 2,
    epochs: int = 3,
    optimizer: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a classifier for `labels.quality` (0 or 1) on at most `max_labels` documents, sampled by id hash.

    Other label values, null ids and labels with no matching document are ignored. Duplicate documents count as
    separate examples. With no examples, every score is 0.5.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        col("quality").isin(0, 1)
    )
    examples = materialize(
        sample_labelled_texts(docs, valid_labels, "quality", max_labels), "examples"
    )
    example_count = examples.count()

    def compute_weighted_delta(batches: Batches, initial: np.ndarray) -> np.ndarray:
        local_state = initial.copy()
        local_count = 0
        hasher = SpanHasher()
        for chunk in chunk_by_text_size(batches):
            offsets, columns, values = hash_ngrams(
                chunk["text"], hash_bits, max_ngram, hasher
            )
            for (start, end), label in zip(
                pairwise(offsets), chunk["quality"].to_pylist()
            ):
                optimizer.learn(
                    local_state, columns[start:end], values[start:end], label
                )
            local_count += len(chunk)
        return (local_state - initial) * (local_count / example_count)

    state = np.zeros((2, 1 << hash_bits))
    if example_count:
        row_hash = xxhash64("doc_id", "text", "quality")
        shards = examples.repartition(ceil(example_count / _EXAMPLES_PER_SHARD))
        for epoch in range(epochs):
            shuffled = shards.sortWithinPartitions(xxhash64(row_hash, lit(epoch)))
            state = state + sum_over_partitions(
                shuffled, partial(compute_weighted_delta, initial=state), state.shape
            )
    return QualityModel(optimizer.weights(state), hash_bits, max_ngram)
