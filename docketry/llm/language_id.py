"""Language identification for texts that may contain multiple languages.

Each word's script determines its candidate languages, which are scored by naive Bayes over character n-grams.
Viterbi decoding then finds the best label for every word, applying a penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, make_valid_utf8

from docketry.llm.arrays import (
    GOLDEN_GAMMA,
    MEGABYTE,
    to_list_array,
    lengths_to_parent_indices,
    to_byte_buffer,
    find_runs,
    split_words,
    chunk_by_text_size,
)
from docketry.llm.frames import Batches, doc_id, sum_over_partitions, text_or_empty
from docketry.llm.scripts import NO_LETTER, SCRIPT_COUNT, script_table
from docketry.llm.viterbi import viterbi

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_MAX_NGRAM = 4
_SMOOTHING = 0.05
_EXCLUDED_SCORE = -1e4
_PREDICTION_TYPE = "STRUCT<lang_pred: STRING, score: DOUBLE, spans: ARRAY<STRUCT<start: INT, stop: INT, lang: STRING>>>"


class _EncodedWords:
    """Distinct words encoded as a flat array of code points, each word preceded by a space."""

    def __init__(self, words: pa.Array, scripts: np.ndarray):
        data, offsets = to_byte_buffer(words)
        padded_text = (
            np.insert(data, offsets, ord(" ")).tobytes().decode() + " " * _MAX_NGRAM
        )
        self._points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
        self._size = len(self._points) - _MAX_NGRAM - 1
        self.starts = np.flatnonzero(self._points[: self._size] == ord(" "))
        self.lengths = np.diff(self.starts, append=self._size)
        char_scripts = scripts[self._points[: self._size]]
        self.scripts = np.maximum.reduceat(char_scripts, self.starts)
        self.letters = np.add.reduceat(
            char_scripts != NO_LETTER, self.starts, dtype=np.int64
        )

    def ngrams(self, hash_bits: int) -> Iterator[np.ndarray]:
        """For each n-gram length, yield every position's hash bucket. N-grams crossing a word boundary use bucket 0."""
        hashes = np.zeros(self._size, np.uint64)
        within_word = np.ones(self._size, bool)
        for offset in range(_MAX_NGRAM):
            last_chars = self._points[offset : offset + self._size]
            hashes = (hashes + last_chars) * np.uint64(GOLDEN_GAMMA)
            yield (hashes >> (64 - hash_bits)).view(np.int64) * within_word
            if offset:
                within_word &= last_chars != ord(" ")


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model holding each language's hashed n-gram log-probabilities and the scripts it uses."""

    languages: list[str]
    log_probabilities: np.ndarray
    writes: np.ndarray
    scripts: np.ndarray
    hash_bits: int

    def identify(self, docs: DataFrame, switch_penalty: float = 12.0) -> DataFrame:
        """Return doc_id, lang_pred, score and spans for every row, without a shuffle.

        `spans` are zero-based, end-exclusive character ranges, each labelled with a language. `lang_pred` is the
        language with the most letters; ties go to the language more frequent in training. `score` is its fraction of
        the letters times its posterior on them. Null texts and texts without letters get `und` with score 0, as does
        every text if the model has no languages. Words in a script that no language uses form `und` spans; a text
        containing only such words gets the most frequent language with score 0.
        """
        return docs.select(
            doc_id(), self._verdict(switch_penalty).alias("verdict")
        ).select("doc_id", "verdict.*")

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.5, switch_penalty: float = 12.0
    ) -> DataFrame:
        """Filter to rows with an identified language scoring at least `min_score`, preserving duplicates."""
        prediction = self._verdict(switch_penalty)
        return docs.filter(
            (prediction["lang_pred"] != UNDETERMINED)
            & (prediction["score"] >= min_score)
        )

    def _verdict(self, switch_penalty: float) -> Column:
        chunk_bytes = 16 * MEGABYTE // max(len(self.languages), 4)

        def predict_batch(texts: pa.Array) -> pa.Array:
            chunks = chunk_by_text_size([pa.record_batch({"text": texts})], chunk_bytes)
            return pa.concat_arrays(
                [self._judge(chunk["text"], switch_penalty) for chunk in chunks]
            )

        return arrow_udf(predict_batch, _PREDICTION_TYPE)(
            make_valid_utf8(text_or_empty())
        )

    def _word_scores(self, encoded_words: _EncodedWords) -> np.ndarray:
        """Return one score row per language, plus a final row for unknown scripts. Each word's best score is 0."""
        scores = np.zeros(
            (len(self.languages) + 1, len(encoded_words.starts)), np.float32
        )
        ngrams = list(encoded_words.ngrams(self.hash_bits))
        for row, weights in zip(scores, self.log_probabilities):
            row[:] = (
                np.add.reduceat(
                    sum(weights[buckets] for buckets in ngrams), encoded_words.starts
                )
                / _MAX_NGRAM
            )
        is_candidate = np.vstack([self.writes, ~self.writes.any(axis=0)])[
            :, encoded_words.scripts
        ]
        scores[~is_candidate] = -np.inf
        return np.maximum(scores - scores.max(axis=0), _EXCLUDED_SCORE)

    def _judge(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        words = split_words(texts)
        dict_array = words.values.dictionary_encode()
        encoded_words = _EncodedWords(dict_array.dictionary, self.scripts)
        word_ids = dict_array.indices.to_numpy()
        scorable_indices = np.flatnonzero(encoded_words.letters[word_ids])
        word_ids = word_ids[scorable_indices]
        text_ids = lengths_to_parent_indices(words.counts)[scorable_indices]
        scores = self._word_scores(encoded_words).take(word_ids, axis=1)
        labels = viterbi(
            scores, np.bincount(text_ids, minlength=len(texts)), switch_penalty
        )

        run_starts, _ = find_runs(text_ids, labels)
        span_text_ids = text_ids[run_starts]
        span_labels = labels[run_starts]
        span_letter_counts = np.add.reduceat(
            encoded_words.letters[word_ids], run_starts
        )
        span_scores = np.add.reduceat(scores, run_starts, axis=1, dtype=np.float64).T
        predictions, confidence = self._winners(
            len(texts), span_text_ids, span_labels, span_letter_counts, span_scores
        )

        lang_codes = pa.array([*self.languages, UNDETERMINED])
        bounds = _to_character_spans(
            texts, span_text_ids, words.starts[scorable_indices[run_starts]]
        )
        spans = pa.StructArray.from_arrays(
            [*bounds, lang_codes.take(span_labels)], ["start", "stop", "lang"]
        )
        columns = [
            lang_codes.take(predictions),
            pa.array(confidence),
            to_list_array(spans, np.bincount(span_text_ids, minlength=len(texts))),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "spans"])

    def _winners(
        self,
        text_count: int,
        text_ids: np.ndarray,
        labels: np.ndarray,
        letter_counts: np.ndarray,
        scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate per-span labels, letter counts and scores into each text's dominant language and confidence."""
        und_label = len(self.languages)
        rows = np.arange(text_count)
        letter_totals, score_totals = np.zeros((2, text_count, und_label + 1))
        np.add.at(letter_totals, (text_ids, labels), letter_counts)
        predictions = np.where(
            letter_totals.any(axis=1),
            letter_totals[:, : max(und_label, 1)].argmax(axis=1),
            und_label,
        )
        is_dominant = labels == predictions[text_ids]
        np.add.at(score_totals, text_ids[is_dominant], scores[is_dominant])
        posterior = np.exp(
            score_totals[rows, predictions] - np.logaddexp.reduce(score_totals, axis=1)
        )
        letter_fraction = letter_totals[rows, predictions] / np.maximum(
            letter_totals.sum(axis=1), 1
        )
        return predictions, np.where(
            predictions == und_label, 0, letter_fraction * posterior
        )


def _to_character_spans(
    texts: pa.Array, text_ids: np.ndarray, byte_starts: np.ndarray
) -> list[pa.Array]:
    """Convert span byte offsets to character starts and stops, extending the spans to cover each whole text."""
    data, offsets = to_byte_buffer(texts)
    starts = np.where(np.diff(text_ids, prepend=-1), offsets[text_ids], byte_starts)
    stops = np.where(
        np.diff(text_ids, append=-1), offsets[text_ids + 1], np.roll(byte_starts, -1)
    )
    continuation_bytes_before = partial(
        np.searchsorted, np.flatnonzero(data >> 6 == 0b10)
    )
    text_char_starts = offsets[text_ids] - continuation_bytes_before(offsets[text_ids])
    return [
        pa.array(pos - continuation_bytes_before(pos) - text_char_starts, pa.int32())
        for pos in (starts, stops)
    ]


def train_language_identifier(
    docs: DataFrame, hash_bits: int = 16, min_script_share: float = 0.02
) -> LanguageIdentifier:
    """Train on n-gram and script counts from the full `text` of every row whose `lang` is neither null nor `und`.

    A language is a candidate for scripts that account for more than `min_script_share` of its words. Model size grows
    with the number of languages, not with the corpus. Raises ValueError for more than MAX_LANGUAGES languages.
    """
    texts_df = docs.select(
        col("lang").cast("string"), make_valid_utf8(text_or_empty()).alias("text")
    )
    labelled_df = texts_df.filter(col("lang") != UNDETERMINED)
    top_languages = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(top_languages) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    languages = [row.lang for row in top_languages]
    scripts = script_table()
    shape = (len(languages), SCRIPT_COUNT + (1 << hash_bits))

    def count_features(batches: Batches) -> np.ndarray:
        counts = np.zeros(shape)
        for chunk in chunk_by_text_size(batches, 4 * MEGABYTE):
            for language in chunk["lang"].unique().to_pylist():
                language_texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
                words, word_counts = (
                    split_words(language_texts).values.value_counts().flatten()
                )
                encoded_words = _EncodedWords(words, scripts)
                row = counts[languages.index(language)]
                word_counts = word_counts.to_numpy() * (
                    encoded_words.letters > 0
                ).astype(float)
                row[:SCRIPT_COUNT] += np.bincount(
                    encoded_words.scripts, word_counts, SCRIPT_COUNT
                )
                position_weights = np.repeat(word_counts, encoded_words.lengths)
                for buckets in encoded_words.ngrams(hash_bits):
                    row[SCRIPT_COUNT:] += np.bincount(
                        buckets, position_weights, 1 << hash_bits
                    )
        return counts

    script_counts, ngram_counts = np.hsplit(
        sum_over_partitions(labelled_df, count_features, shape), [SCRIPT_COUNT]
    )
    ngram_counts[:, 0] = 0
    frequencies = ngram_counts / np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
    log_probabilities = np.log(
        (1 - _SMOOTHING) * frequencies + _SMOOTHING / (1 << hash_bits)
    ).astype(np.float32)
    uses_script = script_counts > min_script_share * script_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageIdentifier(
        languages, log_probabilities, uses_script, scripts, hash_bits
    )
