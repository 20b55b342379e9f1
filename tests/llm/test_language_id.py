import random
from itertools import pairwise, product

import numpy as np
import pytest

from docketry.llm import queries
from docketry.llm.language_id import train_language_identifier
from docketry.llm.viterbi import viterbi
from tests import brute_force
from tests.helpers import column
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(rng, 200, lang), lang)
        for doc_id, lang in enumerate(["en", *SYLLABLES] * 5)
    ]
    return train_language_identifier(documents(spark, rows))


def test_viterbi_matches_exhaustive_search():
    def score_path(labels, scores):
        return scores[labels, range(len(labels))].sum() - 1.5 * sum(
            a != b for a, b in pairwise(labels)
        )

    lengths = np.array([5, 0, 1, 7, 3, 7])
    scores = np.random.default_rng(1).normal(0, 2, (3, lengths.sum()))
    offsets = np.cumsum(lengths)[:-1]
    for labels, seq_scores in zip(
        np.split(viterbi(scores, lengths, 1.5), offsets),
        np.split(scores, offsets, axis=1),
    ):
        all_paths = (
            np.array(path, int) for path in product(range(3), repeat=len(labels))
        )
        assert score_path(labels, seq_scores) == pytest.approx(
            max(score_path(path, seq_scores) for path in all_paths)
        )


@pytest.mark.parametrize("spread", [0, 0.02, 0.3, 3])
def test_viterbi_is_independent_of_block_size_even_with_slow_convergence(spread):
    lengths = np.array([1, 900, 0, 16, 17, 300])
    scores = np.random.default_rng(2).normal(0, spread, (3, lengths.sum()))
    assert np.array_equal(
        viterbi(scores, lengths, 1.5, block_words=16),
        viterbi(scores, lengths, 1.5, block_words=900),
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    predictions = collect_by_id(queries.document_languages(spark, folder))
    docs = brute_force.table(folder, "documents")
    is_correct = [
        predictions[row["doc_id"]].lang_pred == row["lang"]
        for row in docs
        if predictions[row["doc_id"]].held_out
    ]
    assert (
        len(predictions) == len(docs)
        and len(is_correct) > len(docs) / 5
        and np.mean(is_correct) >= 0.98
    )


def test_segments_mixed_language_text_into_character_spans(spark, identifier):
    rng = random.Random(4)
    segments = [
        ("fi", f"1. {generate_text(rng, 20, 'fi')} "),
        ("en", f"{generate_text(rng, 80)} - "),
        ("ru", generate_text(rng, 1, "ru")),
    ]
    text = "".join(segment for _, segment in segments)
    prediction = collect_by_id(
        identifier.identify(documents(spark, [(0, "kä yö"), (1, text)], 1))
    )[1]
    assert [
        (span.lang, text[span.start : span.stop]) for span in prediction.spans
    ] == segments
    assert prediction.lang_pred == "en" and 0.6 < prediction.score < 0.9


def test_switch_penalty_prevents_split_on_single_foreign_word(spark, identifier):
    docs_df = documents(spark, [(1, "thing stly kä whou erst")])
    assert len(identifier.identify(docs_df).first().spans) == 1
    assert len(identifier.identify(docs_df, switch_penalty=0.1).first().spans) == 3


def test_rejects_unseen_script(spark, identifier):
    docs_df = documents(spark, [(1, "αβγ δεζ")])
    prediction = identifier.identify(docs_df).first()
    assert (prediction.lang_pred, prediction.score, prediction.spans[0].lang) == (
        "en",
        0,
        "und",
    )
    assert identifier.keep_identified(docs_df).isEmpty()


@pytest.mark.parametrize("text", [None, "", " ", "12 !! 😀"])
def test_batch_without_letters_is_undetermined(spark, identifier, text):
    assert tuple(identifier.identify(documents(spark, [(1, text)])).first()) == (
        1,
        "und",
        0,
        [],
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    identifier = train_language_identifier(docs_df)
    predictions_df = identifier.identify(docs_df)
    assert predictions_df.filter("score BETWEEN 0 AND 1").count() == len(
        make_edge_case_rows()
    )
    assert column(predictions_df.filter("lang_pred = 'und'"), "doc_id") == [
        0,
        1,
        2,
        4,
        5,
    ]
    identified_df = identifier.keep_identified(docs_df)
    assert identified_df.dtypes == docs_df.dtypes
    assert column(identified_df.filter("lang IS NOT NULL"), "doc_id") == [
        100,
        101,
        101,
        102,
        102,
        None,
    ]


def test_empty_training_set_predicts_undetermined(spark):
    identifier = train_language_identifier(documents(spark, []))
    assert identifier.identify(documents(spark, [(1, "thing")])).first()[1:3] == (
        "und",
        0,
    )
    assert identifier.identify(documents(spark, [])).collect() == []
