"""SentencePiece encoding and decoding. Segmentations are sampled without replacement for subword regularisation."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64

from docketry.llm.arrays import (
    list_lengths,
    to_list_array,
    lengths_to_parent_indices,
    chunk_by_text_size,
)
from docketry.llm.frames import Batches, doc_id, text_or_empty
from docketry.llm.lattice import GumbelSearch
from docketry.llm.piece_vocabulary import PieceMatcher, PieceVocabulary

_SAMPLES_SCHEMA = (
    "doc_id BIGINT, sample_no INT, piece_ids ARRAY<INT>, log_probability DOUBLE, log_inclusion DOUBLE, "
    "round_trip BOOLEAN"
)


def sample_segmentations(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    samples: int = 2,
    alpha: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample `samples` distinct segmentations of each full text (or all, if fewer exist) without a shuffle.

    A segmentation's probability is proportional to the product of its piece probabilities to the power `alpha`.
    Returns one row per segmentation: doc_id, a 1-based sample_no, piece_ids, log_probability, log_inclusion and
    round_trip (whether the ids decode to the input text). Weighting samples by exp(log_probability - log_inclusion)
    gives unbiased estimates over all segmentations. The noise depends only on `seed` and doc_id, so reruns, task
    retries and duplicate rows produce the same samples. Null or empty text has a single, empty segmentation.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be positive and alpha must not be negative")

    def encode_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        matcher = None
        for chunk in chunk_by_text_size(batches):
            matcher = matcher or PieceMatcher(vocabulary)
            yield from encode_chunk(chunk, matcher)

    def encode_chunk(
        chunk: pa.RecordBatch, matcher: PieceMatcher
    ) -> Iterator[pa.RecordBatch]:
        texts = chunk["text"].cast(pa.binary())
        seeds = chunk["seed"].to_numpy().view(np.uint64)
        search = GumbelSearch(
            *vocabulary.prepared(texts), seeds, vocabulary, matcher, alpha
        )
        for sample_no, sample in enumerate(list(search.draws(samples)), start=1):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(sample.rows),
                    "sample_no": np.full(len(sample.rows), sample_no, np.int32),
                    "piece_ids": to_list_array(sample.pieces, sample.lengths),
                    "log_probability": sample.log_probabilities,
                    "log_inclusion": search.log_inclusion(sample),
                    "round_trip": pc.equal(
                        vocabulary.decode(sample.pieces, sample.lengths),
                        texts.take(sample.rows),
                    ),
                }
            )

    seeded = docs.select(
        doc_id(), xxhash64(lit(seed), doc_id()).alias("seed"), text_or_empty()
    )
    return seeded.mapInArrow(encode_partition, _SAMPLES_SCHEMA)


def decode_pieces(piece_ids: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Decode a column of piece id arrays to text. A null array decodes to null.

    Null ids, out-of-vocabulary ids and control pieces are skipped. Invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batch(column: pa.Array) -> pa.Array:
        ids = column.flatten().fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < len(vocabulary.surfaces))
        lengths = np.bincount(
            lengths_to_parent_indices(list_lengths(column))[is_valid],
            minlength=len(column),
        )
        return pc.if_else(
            column.is_valid(), vocabulary.decode(ids[is_valid], lengths), None
        )

    return make_valid_utf8(arrow_udf(decode_batch, "binary")(piece_ids).cast("string"))
