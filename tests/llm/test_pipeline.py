import random

import pytest

import corpus_pipeline
from docketry.llm.pieces import decode_pieces
from docketry.scratch import materialize
from tests import brute_force
from tests.helpers import column
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def write_tables(docs_df, directory):
    docs_df.write.parquet(str(directory / "documents.parquet"))
    docs_df.selectExpr("doc_id", "1 AS quality").write.parquet(
        str(directory / "labels.parquet")
    )
    return str(directory)


def test_each_stage_transforms_previous_stage_output(spark, vocabulary, tmp_path):
    rng = random.Random(8)
    clean_rows = [
        (1000 + n, generate_text(rng, 900, lang), lang)
        for n, lang in enumerate(["en", "fi", "fi"] * 30)
    ]
    dirty_rows = [
        (2000, "αβγ δεζ", None),
        (2001, clean_rows[0][1].replace(" ", "\n"), "en"),
        (2002, clean_rows[3][1].title(), "en"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + clean_rows + dirty_rows)
    )
    input_dir = write_tables(docs_df, tmp_path)
    input_dtypes = docs_df.dtypes
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, input_dir))
        ids_by_stage[name] = column(docs_df.filter("doc_id >= 1000"), "doc_id")

    clean_ids = [row[0] for row in clean_rows]
    assert ids_by_stage["language_id"] == [*clean_ids, 2001, 2002]
    assert ids_by_stage["exact_dedup"] == [*clean_ids, 2002]
    assert ids_by_stage["simhash_near_dedup"] == clean_ids
    assert set(clean_ids[::3]) <= set(ids_by_stage["mixing"]) < set(clean_ids)
    assert ids_by_stage["sentencepiece"] == sorted(ids_by_stage["mixing"] * 2)


def test_end_to_end_run_outputs_tokenized_deduplicated_documents(
    spark, vocabulary, data_dir
):
    input_dir = str(data_dir / "sf0.001")
    texts = {
        row["doc_id"]: row["text"] for row in brute_force.table(input_dir, "documents")
    }
    decoded = set(
        corpus_pipeline.run(spark, input_dir)
        .select("doc_id", decode_pieces("piece_ids", vocabulary))
        .collect()
    )
    assert decoded <= texts.items() and len(decoded) > len(texts) / 2
    assert len({text for _, text in decoded}) == len(decoded)


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def run_with_filters(*conditions):
        stages = [
            (f"step{n}", lambda _, df, __, cond=cond: df.filter(cond))
            for n, cond in enumerate(conditions)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, input_dir, str(tmp_path / "output"))

    input_dir = write_tables(documents(spark, enumerate("abc")), tmp_path)
    failing_filter = "raise_error(text) IS NULL"
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        run_with_filters("doc_id > 0", failing_filter)
    assert column(run_with_filters(failing_filter, "doc_id < 2"), "text") == ["b"]


@pytest.mark.usefixtures("vocabulary")
def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(documents(spark, []), tmp_path)
        ).collect()
        == []
    )
