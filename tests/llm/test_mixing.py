import random

import numpy as np
import pytest

from docketry.llm import queries
from docketry.llm.mixing import (
    apply_mix,
    expected_tokens,
    fit_rates,
    plan_mix,
    train_domain_classifier,
)
from docketry.sources.frames import create_small_df
from tests import brute_force
from tests.helpers import column, get_executed_plan
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


def select_source_domains(docs_df):
    return docs_df.selectExpr("doc_id", "source AS domain")


@pytest.fixture(scope="module")
def crawl(spark):
    """Return a corpus of three sources, each in a different language, with most of the text from "web"."""
    rng = random.Random(6)
    sources = [("web", "en")] * 6 + [("books", "fi")] * 2 + [("code", "ru")] * 2
    rows = [
        (n, generate_text(rng, rng.randint(20, 60), lang), None, name)
        for n, (name, lang) in enumerate(sources * 150)
    ]
    return documents(spark, rows)


@pytest.fixture
def blurred(spark):
    rng = np.random.default_rng(0)
    rows = zip(
        rng.integers(0, 500, 400).tolist(), rng.dirichlet([1.2, 0.4, 0.3], 400).tolist()
    )
    return create_small_df(spark, rows, "n_tokens BIGINT, posteriors ARRAY<DOUBLE>")


def test_mix_matches_target_weights_with_few_labels(crawl):
    weights = {"web": 0.2, "books": 0.5, "code": 0.3, "absent": 9.0}
    mixed_df = apply_mix(
        crawl,
        plan_mix(crawl, select_source_domains(crawl).where("doc_id < 50"), weights),
    )
    actual = dict(
        mixed_df.selectExpr("source", "size(split(text, ' ')) AS words")
        .groupBy("source")
        .sum()
        .collect()
    )
    budget = crawl.selectExpr("sum(size(split(text, ' ')))").first()[0]
    assert actual == {
        name: pytest.approx(weights[name] * budget, rel=0.1)
        for name in ("web", "books", "code")
    }


def test_computes_soft_memberships_without_python_udfs(spark, crawl):
    classifier = train_domain_classifier(crawl, select_source_domains(crawl))
    rng = random.Random(7)
    texts = [
        generate_text(rng, 400, "fi"),
        f"{generate_text(rng, 400, 'fi')} {generate_text(rng, 400, 'ru')}",
        None,
    ]
    memberships_df = classifier.memberships(documents(spark, enumerate(texts)))
    rows_by_id = collect_by_id(memberships_df)
    assert classifier.domains == ["books", "code", "web"]
    assert rows_by_id[0].posteriors == pytest.approx([1, 0, 0], abs=0.01)
    assert min(rows_by_id[1].posteriors[:2]) > 0.1
    assert rows_by_id[2].n_tokens == 0 and rows_by_id[2].posteriors == pytest.approx(
        [0.2, 0.2, 0.6], abs=0.02
    )
    assert not any(
        keyword in get_executed_plan(memberships_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_expected_tokens_match_targets_when_domains_overlap(blurred, caplog):
    rates_df = fit_rates(blurred, [4, 3, 3], token_factor=0.5)
    budget = 0.5 * sum(column(blurred, "n_tokens"))
    assert expected_tokens(rates_df, 3) == pytest.approx(
        np.array([0.4, 0.3, 0.3]) * budget, abs=1e-3 * budget
    )
    assert column(rates_df, "rate")[0] >= 0 and "misses a target" not in caplog.text


def test_infeasible_targets_clamp_rates_and_log_warning(spark, caplog):
    df = create_small_df(
        spark,
        [(90, [1.0, 0.0]), (10, [0.0, 1.0])],
        "n_tokens BIGINT, posteriors ARRAY<DOUBLE>",
    )
    assert column(fit_rates(df, [0, 1], max_rate=3.0), "rate") == [0, 3]
    assert "misses a target" in caplog.text


def test_upsamples_rare_domain_to_target(spark, caplog):
    df = create_small_df(
        spark,
        [(990, [1.0, 0.0]), (10, [0.0, 1.0])],
        "n_tokens BIGINT, posteriors ARRAY<DOUBLE>",
    )
    assert expected_tokens(fit_rates(df, [1, 1]), 2) == pytest.approx([500, 500], abs=1)
    assert "misses a target" not in caplog.text


def test_training_mix_upsamples_rare_language_to_target_weight(spark):
    rng = random.Random(8)
    languages = ["en"] * 297 + ["ru"] * 3
    docs_df = documents(
        spark,
        [
            (n, generate_text(rng, 40, lang), lang, "web")
            for n, lang in enumerate(languages)
        ],
    )
    mixed_df = apply_mix(
        docs_df,
        queries.plan_training_mix(
            docs_df, docs_df.selectExpr("doc_id", "1 AS quality")
        ),
    )
    assert mixed_df.where("lang = 'ru'").count() == pytest.approx(
        len(languages) / 4, abs=4
    )


def test_mixing_rates_query_matches_production_weights(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    rows = queries.mixing_rates(spark, input_dir).collect()
    token_counts = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in brute_force.table(input_dir, "documents")
    }
    assert {row.doc_id: row.n_tokens for row in rows} == token_counts
    weights = {
        domain: queries.DOMAIN_WEIGHTS.get(domain, 1) for domain in rows[0].posteriors
    }
    for domain, weight in weights.items():
        share = sum(
            row.rate * row.n_tokens * row.posteriors[domain] for row in rows
        ) / sum(token_counts.values())
        assert share == pytest.approx(weight / sum(weights.values()), abs=1e-3)
    assert all(abs(row.copies - row.rate) < 1 for row in rows)


def test_edge_case_mix_preserves_schema_and_matches_planned_row_count(spark):
    docs_df = make_edge_case_documents(spark)
    plan_df = plan_mix(docs_df, select_source_domains(docs_df), {"a": 1000, "b": 2})
    mixed_df = apply_mix(docs_df, plan_df)
    assert column(plan_df, "n_tokens") == sorted(
        len((row[1] or "").encode().split()) for row in set(make_edge_case_rows())
    )
    assert mixed_df.dtypes == docs_df.dtypes and mixed_df.count() == sum(
        column(plan_df, "copies")
    )


def test_mix_is_noop_without_labels_or_rows(spark):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    empty_df = documents(spark, [])
    assert column(
        apply_mix(
            docs_df, plan_mix(docs_df, select_source_domains(empty_df), {"web": 1})
        ),
        "doc_id",
    ) == [1, 2]
    assert plan_mix(empty_df, select_source_domains(empty_df), {}).collect() == []
