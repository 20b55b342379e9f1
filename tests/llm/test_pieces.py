import os
from collections import Counter
from math import exp

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from docketry.llm import queries
from docketry.llm.lattice import GumbelSearch
from docketry.llm.piece_vocabulary import DEFAULT_MODEL_NAME, PieceMatcher
from docketry.llm.pieces import decode_pieces, sample_segmentations
from tests import brute_force
from tests.helpers import assert_same_rows, column, get_executed_plan, collect_rows
from tests.llm.corpus import documents, make_edge_case_documents, make_edge_case_rows

ALPHA = 0.15
TEXT = "the cat"


@pytest.fixture(scope="module")
def search(vocabulary):
    """Return a function that samples segmentations for copies of TEXT, each with a different seed.

    Each copy gets a list of (piece IDs, log probability, log inclusion probability) tuples.
    """
    matcher = PieceMatcher(vocabulary)

    def draw_samples(num_copies, num_samples):
        seeds = np.random.default_rng(0).integers(0, 2**64, num_copies, np.uint64)
        searcher = GumbelSearch(
            *vocabulary.prepared(pa.array([TEXT] * num_copies)),
            seeds,
            vocabulary,
            matcher,
            ALPHA,
        )
        samples_by_row = [[] for _ in range(num_copies)]
        for batch in list(searcher.draws(num_samples)):
            paths = np.split(batch.pieces, np.cumsum(batch.lengths))
            for row, path, *scores in zip(
                batch.rows,
                paths,
                batch.log_probabilities,
                searcher.log_inclusion(batch),
            ):
                samples_by_row[row].append((tuple(path.tolist()), *scores))
        return samples_by_row

    return draw_samples


@pytest.fixture(scope="module")
def distribution(vocabulary):
    """Return the exact probability of every segmentation of TEXT, computed by enumeration."""
    ids = dict(
        zip(
            vocabulary.surfaces.take(vocabulary.ordinary).to_pylist(),
            vocabulary.ordinary.tolist(),
        )
    )

    def list_paths(text):
        prefixes = (
            text[:length] for length in range(1, len(text) + 1) if text[:length] in ids
        )
        return (
            [
                (ids[prefix], *tail)
                for prefix in prefixes
                for tail in list_paths(text[len(prefix) :])
            ]
            if text
            else [()]
        )

    weights = {
        path: exp(ALPHA * vocabulary.log_probabilities[list(path)].sum())
        for path in list_paths(f" {TEXT}".encode())
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def test_exhaustive_sampling_returns_each_segmentation_once_with_probability_one(
    search, distribution
):
    for samples in search(3, len(distribution) + 5):
        assert sorted(path for path, _, _ in samples) == sorted(distribution)
        assert all(
            exp(logp) == pytest.approx(distribution[path]) and logq == 0
            for path, logp, logq in samples
        )


def test_first_and_second_draws_follow_sampling_without_replacement(
    search, distribution
):
    trials = search(30_000, 2)
    total_odds = sum(p / (1 - p) for p in distribution.values())
    second_draw_distribution = {
        path: p * (total_odds - p / (1 - p)) for path, p in distribution.items()
    }
    for draw_index, expected in enumerate([distribution, second_draw_distribution]):
        observed = Counter(samples[draw_index][0] for samples in trials)
        chi_square = sum(
            (observed[path] - len(trials) * p) ** 2 / (len(trials) * p)
            for path, p in expected.items()
        )
        assert chi_square < len(expected) + 4 * (2 * len(expected)) ** 0.5


def test_inclusion_probabilities_give_unbiased_estimates(search, distribution):
    estimates = [
        sum(len(path) * exp(logp - logq) for path, logp, logq in samples)
        for samples in search(10_000, 4)
    ]
    assert np.mean(estimates) == pytest.approx(
        sum(len(path) * p for path, p in distribution.items()), rel=0.02
    )


def test_long_text_without_spaces_samples_identically_alone_and_batched(vocabulary):
    def get_last_text_samples(texts):
        seeds = np.full(len(texts), 5, np.uint64)
        searcher = GumbelSearch(
            *vocabulary.prepared(pa.array(texts)), seeds, vocabulary, matcher, ALPHA
        )
        return [
            (batch.pieces[-batch.lengths[-1] :].tolist(), batch.log_probabilities[-1])
            for batch in searcher.draws(3)
        ]

    matcher = PieceMatcher(vocabulary)
    long_texts = ["ab" * (1500 - i) for i in range(12)]
    assert get_last_text_samples(long_texts[-1:]) == [
        (pieces, pytest.approx(logp))
        for pieces, logp in get_last_text_samples(long_texts)
    ]


def test_sentencepiece_decodes_every_sample_to_original_text(
    spark, vocabulary, data_dir
):
    input_dir = str(data_dir / "sf0.001")
    tokenizer = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME)
    )
    samples = brute_force.groups(
        collect_rows(queries.sampled_pieces(spark, input_dir)),
        lambda row: row["doc_id"],
    )
    for row in brute_force.table(input_dir, "documents"):
        first, second = (sample["piece_ids"] for sample in samples[row["doc_id"]])
        assert (
            first != second
            and tokenizer.decode(first) == tokenizer.decode(second) == row["text"]
        )


def test_edge_case_rows_round_trip_exactly(spark, vocabulary):
    samples_df = sample_segmentations(
        make_edge_case_documents(spark), vocabulary, samples=3
    )
    rows = samples_df.withColumn(
        "text", decode_pieces("piece_ids", vocabulary)
    ).collect()
    assert all(row.round_trip for row in rows)
    first_sample_counts = Counter(
        (row.doc_id, row.text) for row in rows if row.sample_no == 1
    )
    assert first_sample_counts == Counter(
        (doc_id, text or "") for doc_id, text, _, _ in make_edge_case_rows()
    )
    assert [row[1:5] for row in rows if row.doc_id == 0] == [(1, [], 0, 0)]


def test_samples_depend_on_row_key_and_seed_but_not_partitioning(spark, vocabulary):
    def run_sampling(num_partitions, seed=0):
        docs_df = documents(
            spark,
            [(doc_id, "another rather ordinary sentence") for doc_id in range(40)],
            num_partitions,
        )
        return sample_segmentations(docs_df, vocabulary, alpha=ALPHA, seed=seed).select(
            "doc_id", "sample_no", "piece_ids"
        )

    assert_same_rows(collect_rows(run_sampling(1)), collect_rows(run_sampling(7)))
    assert run_sampling(1).select("piece_ids").distinct().count() > 60
    assert run_sampling(1).intersect(run_sampling(1, seed=1)).count() < 10


def test_decode_handles_edge_case_ids(spark, vocabulary):
    id_lists = [None, [], [None, -1, 10**6, 1], [int(vocabulary.byte_ids[0xFF])]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids ARRAY<INT>")
    assert column(
        df.select(decode_pieces("ids", vocabulary).alias("text")), "text"
    ) == ["", "", "�", None]


def test_sampling_handles_empty_input_and_does_not_shuffle(spark, vocabulary):
    samples_df = sample_segmentations(
        spark.range(0).selectExpr("id AS doc_id", "'a' AS text"), vocabulary
    )
    assert samples_df.collect() == [] and "Exchange" not in get_executed_plan(
        samples_df
    )
