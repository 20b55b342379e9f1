"""Document scoring with a recurrent language model trained on the corpus itself.

Tokens are ASCII-lowercased words, plus one end token per document. The network predicts units: each frequent word has
its own unit, and other words share units by suffix hash. A token's probability is
P(class) * P(unit | class) * P(token | unit), with the last factor taken from exact corpus counts. Every word therefore
has a probability, and the vocabulary table can grow with the corpus while the network size stays fixed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    length,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)

from docketry.llm.arrays import (
    MEGABYTE,
    to_binary_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    to_byte_buffer,
    find_runs,
    split_words,
    chunk_by_text_size,
)
from docketry.llm.frames import Batches, doc_id, sum_over_partitions, text_or_empty
from docketry.llm.gru import Gru
from docketry.operators.joins import salted_join
from docketry.scratch import materialize

# Words are never empty, so the empty string is a safe end-of-document sentinel.
END_TOKEN = b""
SUFFIX_BUCKETS = 1024
MAX_LEXICON_WORD_BYTES = 48

_SUFFIX_BYTES = 3
# The network is fastest on large batches. Tokens need far more memory than unit IDs, so tokenize in smaller sub-chunks.
_CHUNK_BYTES = 6 * MEGABYTE
_PIECE_BYTES = 3_300_000
_MAX_STREAMS = 512
_UPDATES_PER_CHUNK = 48
_INITIAL_ACCUMULATOR = 5.0

_PARTIAL_SCORES_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE, unlisted ARRAY<BINARY>, log_context DOUBLE"


def tokenize(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a flat array of all tokens and the token count of each text."""
    words = split_words(pc.ascii_lower(texts))
    data, offsets = to_byte_buffer(words.values)
    text_ends = lengths_to_offsets(words.counts)[1:]
    return (
        to_binary_array(data, np.insert(offsets, text_ends, offsets[text_ends])),
        words.counts + 1,
    )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(words)
    padded = np.append(data, np.uint8(0))
    suffixes = np.zeros(len(words), np.uint64)
    for i in range(1, _SUFFIX_BYTES + 1):
        suffixes = (
            suffixes << 8
            | padded[np.where(offsets[1:] - i >= offsets[:-1], offsets[1:] - i, -1)]
        )
    return (mix64(suffixes) % SUFFIX_BUCKETS).astype(np.int64)


def _count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_size(batches, _CHUNK_BYTES):
        words, word_counts = tokenize(chunk["text"])[0].value_counts().flatten()
        yield pa.record_batch(
            {"word": words, "ending": _hash_suffixes(words), "uses": word_counts}
        )


@dataclass(frozen=True)
class Lexicon:
    """The bounded vocabulary subset sent to every task: the most frequent words with their counts and unit IDs."""

    words: pa.BinaryArray
    uses: np.ndarray
    word_units: np.ndarray
    ending_units: np.ndarray
    unit_counts: np.ndarray

    def first(self, count: int) -> "Lexicon":
        words = pa.concat_arrays([self.words[:count]])
        return Lexicon(
            words,
            self.uses[:count],
            self.word_units[:count],
            self.ending_units,
            self.unit_counts,
        )

    def look_up(
        self, tokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, pa.BinaryArray]:
        """Return each token's unit ID, its index in `words` (-1 if absent), and the out-of-lexicon tokens."""
        indices = pc.index_in(tokens, self.words).fill_null(-1).to_numpy()
        units = self.word_units[indices]
        unmatched_tokens = tokens.filter(indices < 0)
        units[indices < 0] = self.ending_units[_hash_suffixes(unmatched_tokens)]
        return units, indices, unmatched_tokens


def _build_lexicon(
    counts_df: DataFrame, num_word_units: int, lexicon_size: int
) -> tuple[Lexicon, int, int]:
    """Return the lexicon (end token first) and the total and distinct training token counts."""
    suffix_counts = np.ones(SUFFIX_BUCKETS)
    total_tokens = 0
    distinct_tokens = 0
    for bucket, occurrences, words in (
        counts_df.groupBy("ending").agg(F.sum("uses"), F.count("*")).collect()
    ):
        suffix_counts[bucket] += occurrences + words
        total_tokens = total_tokens + occurrences
        distinct_tokens = distinct_tokens + words

    is_end = length("word") == 0
    # The frequency threshold bounds the number of words to sort. Words outside the lexicon are looked up with a join.
    is_eligible = (col("uses") >= total_tokens / (32 * lexicon_size)) & (
        length("word") <= MAX_LEXICON_WORD_BYTES
    )
    top = (
        counts_df.filter(is_end | is_eligible)
        .orderBy(~is_end, desc("uses"), "word")
        .limit(lexicon_size)
        .toArrow()
    )
    words = top["word"].combine_chunks().cast(pa.binary())
    occurrences = top["uses"].to_numpy()
    np.subtract.at(
        suffix_counts,
        _hash_suffixes(words[:num_word_units]),
        occurrences[:num_word_units] + 1,
    )
    if not total_tokens:
        words = pa.array([END_TOKEN])
        occurrences = np.zeros(1, np.int64)

    unit_counts = np.append(suffix_counts, occurrences[:num_word_units] + 1)
    sort_order = np.argsort(-unit_counts, kind="stable")
    suffix_units, dedicated_units = np.split(np.argsort(sort_order), [SUFFIX_BUCKETS])
    word_units = np.append(
        dedicated_units, suffix_units[_hash_suffixes(words[num_word_units:])]
    )
    return (
        Lexicon(words, occurrences, word_units, suffix_units, unit_counts[sort_order]),
        total_tokens,
        distinct_tokens,
    )


def _compute_class_bounds(unit_counts: np.ndarray, num_classes: int) -> np.ndarray:
    """Return class boundaries that balance the sum of sqrt(count), minimising the second softmax's expected size."""
    cumulative_weights = np.cumsum(np.sqrt(unit_counts))
    return np.append(
        find_runs(np.ceil(num_classes * cumulative_weights / cumulative_weights[-1]))[
            0
        ],
        len(unit_counts),
    )


def _look_up_tokens(
    chunk: pa.RecordBatch, lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    """Yield batches with each text's lexicon count statistics, out-of-lexicon tokens and unit IDs."""
    word_counts = np.append(lexicon.uses, 0)
    log_counts = np.log10(word_counts + 1)
    for subchunk in chunk_by_text_size([chunk], _PIECE_BYTES):
        tokens, lengths = tokenize(subchunk["text"])
        units, indices, unmatched_tokens = lexicon.look_up(tokens)
        sum_per_text = partial(
            np.add.reduceat, indices=lengths_to_offsets(lengths)[:-1]
        )
        yield pa.record_batch(
            {
                "doc_id": subchunk["doc_id"],
                "n_tokens": lengths,
                "n_known": sum_per_text(word_counts[indices] > 0, dtype=np.int64),
                "log_counts": sum_per_text(log_counts[indices]),
                "unlisted": to_list_array(
                    unmatched_tokens, sum_per_text(indices < 0, dtype=np.int64)
                ),
                "units": to_list_array(units.astype(np.int32), lengths),
            }
        )


def _compute_partial_scores(
    batches: Batches, lexicon: Lexicon, network: Gru, parameters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    log_unit_counts = np.log(lexicon.unit_counts)
    for chunk in chunk_by_text_size(batches, _CHUNK_BYTES):
        encoded_batch = pa.concat_batches(list(_look_up_tokens(chunk, lexicon)))
        units = encoded_batch["units"].flatten().to_numpy()
        lengths = encoded_batch["n_tokens"].to_numpy()
        log_ratios = (
            network.log_probabilities(parameters, units, lengths)
            - log_unit_counts[units]
        )
        log_context = np.add.reduceat(
            log_ratios, lengths_to_offsets(lengths)[:-1]
        ) / np.log(10)
        yield encoded_batch.drop_columns("units").append_column(
            "log_context", log_context
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and `counts`, the materialized frequency table of all training words."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    network: Gru
    parameters: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, n_known (tokens seen in training), base_score and score for every row.

        `score` is the model's log10 probability of the whole text, and `base_score` is the same under an add-one
        unigram baseline. A null or wordless text consists of only the end token. Duplicate rows are scored separately.
        """
        scorer = partial(
            _compute_partial_scores,
            lexicon=self.lexicon,
            network=self.network,
            parameters=self.parameters,
        )
        scores_df = docs.select(doc_id(), text_or_empty()).mapInArrow(
            scorer, _PARTIAL_SCORES_SCHEMA
        )
        scores_df = materialize(
            scores_df.withColumn("row_no", monotonically_increasing_id()), "scores"
        )
        # Frequent words were resolved map-side. Overlong words, or those rare in training, can still skew the join.
        unmatched_df = scores_df.select(
            "row_no", posexplode("unlisted").alias("place", "word")
        )
        rare_stats_df = (
            salted_join(
                unmatched_df, self.counts, ["word"], "inner", row_id=["row_no", "place"]
            )
            .groupBy("row_no")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(col("uses") + 1)).alias("rare_counts"),
            )
        )
        log_counts = col("log_counts") + zeroifnull("rare_counts")
        return scores_df.join(rare_stats_df, "row_no", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
            (
                log_counts
                - col("n_tokens") * log10(self.train_tokens + self.distinct_tokens + 1)
            ).alias("base_score"),
            (log_counts + col("log_context")).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    hidden_size: int = 16,
    num_word_units: int = 3072,
    num_classes: int = 48,
    window: int = 16,
    num_shards: int = 4,
    epochs: int = 1,
    learning_rate: float = 0.15,
    lexicon_size: int = 1 << 18,
) -> LanguageModel:
    """Count words and train the network on every token of `docs`, including duplicate rows.

    Documents are hashed into `num_shards` shards. For each shard, every task starts from the shared weights and runs
    truncated backpropagation over windows of `window` tokens; the results are then averaged, weighted by token count.
    The top `num_word_units` words get dedicated units. The counts of up to `lexicon_size` words are sent to the tasks;
    this setting does not affect counts or scores. With no training rows, all units are equally likely.
    """
    texts_df = docs.select(doc_id(), text_or_empty())
    chunk_counts_df = texts_df.select("text").mapInArrow(
        _count_tokens, "word BINARY, ending BIGINT, uses BIGINT"
    )
    counts_df = materialize(
        chunk_counts_df.groupBy("word", "ending").agg(F.sum("uses").alias("uses")),
        "word-counts",
    )
    lexicon, train_tokens, distinct_tokens = _build_lexicon(
        counts_df, num_word_units, max(lexicon_size, num_word_units)
    )
    network = Gru(
        _compute_class_bounds(lexicon.unit_counts, num_classes),
        hidden_size,
        boundary=lexicon.word_units[0],
    )
    unit_lexicon = lexicon.first(num_word_units)

    def compute_weighted_update(batches: Batches, start: np.ndarray) -> np.ndarray:
        local_state, token_count = start.copy(), 0
        for chunk in chunk_by_text_size(batches, _CHUNK_BYTES):
            subchunks = chunk_by_text_size([chunk], _PIECE_BYTES)
            units = np.concatenate(
                [
                    unit_lexicon.look_up(tokenize(subchunk["text"])[0])[0]
                    for subchunk in subchunks
                ]
            )
            num_streams = min(
                -(-len(units) // (window * _UPDATES_PER_CHUNK)), _MAX_STREAMS
            )
            network.learn(*local_state, units, num_streams, window, learning_rate)
            token_count += len(units)
        return np.append(local_state - start, 1.0) * token_count

    parameters = network.initial_parameters(lexicon.unit_counts)
    state = np.stack([parameters, np.full_like(parameters, _INITIAL_ACCUMULATOR)])
    for step in range(epochs * num_shards if train_tokens else 0):
        shard_df = texts_df.filter(
            pmod(xxhash64("doc_id"), num_shards) == step % num_shards
        ).select("text")
        update_sum = sum_over_partitions(
            shard_df, partial(compute_weighted_update, start=state), (state.size + 1,)
        )
        state = state + (update_sum[:-1] / max(update_sum[-1], 1)).reshape(
            state.shape
        ).astype(np.float32)
    return LanguageModel(
        counts_df.drop("ending"),
        train_tokens,
        distinct_tokens,
        lexicon,
        network,
        state[0],
    )
