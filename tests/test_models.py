"""Tests for classifier quality on holdout rows and on synthetic rows with a known signal."""

import pytest

from docketry.plans import models
from docketry.queries import analytics
from tests.brute_force import FINAL_DECISIONS, select_fields, table
from tests.helpers import assert_same_rows, column, collect_rows
from tests.made_up import make_df, make_stored_record


def is_held_out(row):
    return (row["application_number"] or "").endswith(("8", "9"))


def pairwise_auc(rows):
    accepted, rejected = (
        [row["score"] for row in rows if row["decision"] == decision]
        for decision in FINAL_DECISIONS
    )
    return sum((a > r) + (a == r) / 2 for a in accepted for r in rejected) / (
        len(accepted) * len(rejected)
    )


@pytest.mark.parametrize("size, least", [("sf0.01", 0.60), ("sf0.1", 0.70)])
def test_decision_model_meets_minimum_holdout_auc(spark, data_dir, size, least):
    folder = str(data_dir / size)
    compared_fields = ("application_number", "publication_number", "decision")
    scored_df = analytics.predict_decision(spark, folder)
    rows = collect_rows(scored_df)
    holdout_rows = (
        row
        for row in table(folder, "applications")
        if row["decision"] in FINAL_DECISIONS and is_held_out(row)
    )
    assert_same_rows(
        (select_fields(row, *compared_fields) for row in rows),
        (select_fields(row, *compared_fields) for row in holdout_rows),
    )
    assert all(
        0 <= row["score"] <= 1
        and row["predicted_decision"] == FINAL_DECISIONS[row["score"] < 0.5]
        for row in rows
    )
    assert pairwise_auc(rows) >= least
    assert models.area_under_roc(scored_df) == pytest.approx(
        pairwise_auc(rows), abs=0.001
    )


@pytest.mark.parametrize("size, least", [("sf0.01", 0.60), ("sf0.1", 0.80)])
def test_section_model_meets_minimum_holdout_accuracy(spark, data_dir, size, least):
    def to_labeled_row(row):
        letter = (row["main_cpc_label"] or " ")[0]
        section = letter if letter in "ABCDEFGH" else None
        return select_fields(row, "application_number", "publication_number") | {
            "section": section
        }

    predictions_df = analytics.predict_cpc_section(spark, str(data_dir / size))
    source_rows = map(to_labeled_row, table(str(data_dir / size), "applications"))
    unseen_rows = (row for row in source_rows if not row["section"] or is_held_out(row))
    assert_same_rows(
        collect_rows(predictions_df.drop("predicted_section")), unseen_rows
    )
    assert set(column(predictions_df, "predicted_section")) <= set("ABCDEFGH")
    is_correct = [
        row["section"] == row["predicted_section"]
        for row in collect_rows(predictions_df)
        if row["section"]
    ]
    assert sum(is_correct) / len(is_correct) >= least


@pytest.fixture
def telling_titles(spark):
    templates = [
        ("ACCEPTED", "Novel valve!", "F16K"),
        ("REJECTED", "obvious, CIRCUIT", "H03K"),
    ]
    rows = [
        make_stored_record(
            str(number), decision=decision, title=title, main_cpc_label=label
        )
        for number, (decision, title, label) in enumerate(templates * 20)
    ]
    return make_df(
        spark,
        "applications",
        [
            *rows,
            make_stored_record(None),
            make_stored_record("blank 8"),
            make_stored_record("blank 9", "2004", "REJECTED"),
        ],
    )


def test_decision_model_learns_only_from_feature_columns(telling_titles, tmp_path):
    scored_df = models.predict_decisions(telling_titles, str(tmp_path / "model"))
    is_blank = scored_df.application_number.startswith("blank")
    assert (
        scored_df.count() == 10
        and scored_df.filter(~is_blank)
        .filter("decision != predicted_decision")
        .isEmpty()
    )
    assert len(set(column(scored_df.filter(is_blank), "score"))) == 1


def test_section_model_predicts_labels_seen_in_training(telling_titles, tmp_path):
    predictions_df = models.predict_sections(telling_titles, str(tmp_path / "model"))
    assert (
        predictions_df.count() == 11
        and predictions_df.filter("section != predicted_section").isEmpty()
    )
    assert set(column(predictions_df, "predicted_section")) == {"F", "H"}


@pytest.mark.parametrize("decision", FINAL_DECISIONS)
def test_models_trained_on_single_class_predict_that_class(spark, tmp_path, decision):
    records_df = make_df(
        spark,
        "applications",
        [make_stored_record(n, "2018", decision, main_cpc_label="C") for n in "18"],
    )
    assert column(
        models.predict_decisions(records_df, str(tmp_path / "d")), "predicted_decision"
    ) == [decision]
    assert column(
        models.predict_sections(records_df, str(tmp_path / "s")), "predicted_section"
    ) == ["C"]


def test_models_return_default_predictions_without_training_data(
    spark, tmp_path, caplog
):
    records_df = make_df(
        spark, "applications", [make_stored_record("8", title="valve")]
    )
    assert column(
        models.predict_decisions(records_df, str(tmp_path / "d")), "score"
    ) == [0.5]
    assert column(
        models.predict_sections(records_df, str(tmp_path / "s")), "predicted_section"
    ) == ["A"]
    assert caplog.text.count("no records to learn from") == 2
