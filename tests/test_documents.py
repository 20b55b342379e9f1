"""Tests for strict JSON parsing and type validation. All documents are synthetic, many deliberately malformed."""

import json

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from docketry.errors import JobError
from docketry.operators.documents import (
    classify_files,
    documents,
    extract_valid_records,
)
from docketry.operators.file_reports import drop_fields, observed_schema
from docketry.schema import INVENTOR_FIELDS
from docketry.session import ALLOW_DUPLICATE_KEYS_SETTING
from tests import brute_force
from tests.helpers import assert_same_rows, column, collect_rows
from tests.made_up import (
    EDGE_CASE_DOCUMENTS,
    document,
    make_file_row,
    make_files_df,
    make_df,
)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_classifies_edge_case_documents(spark, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    files = {
        f"{status}/{name}.json": content
        for status, group in EDGE_CASE_DOCUMENTS.items()
        for name, content in group.items()
    }
    classified_df = classify_files(make_files_df(spark, files))
    assert classified_df.count() == len(files)
    assert column(classified_df.filter("status != data_year"), "file_path") == []


def test_invalid_utf8_is_replaced_by_default_and_rejected_in_strict_mode(spark):
    files_df = make_files_df(
        spark, {"2018/a.json": b'{"decision": "ACCEPTED", "title": "a\xffb"}'}
    )
    assert column(extract_valid_records(files_df), "title") == ["a\ufffdb"]
    assert column(classify_files(files_df, strict_utf8=True), "status") == [
        "parse_error"
    ]


def test_replaces_lone_surrogates_without_failing(spark):
    high, other_high, low = map(chr, (0xD800, 0xD801, 0xDC00))
    valid_text = "😀 \\ud800 " + chr(0xD7FF) + "\n" * 50_000
    inventor = {high: "a", other_high: "b", "inventor_city": "c"}
    content = document(title=low + high + valid_text, inventor_list=[inventor])
    record = extract_valid_records(
        make_files_df(spark, {"2018/a.json": content})
    ).first()
    assert record.title == "\N{REPLACEMENT CHARACTER}" * 2 + valid_text
    assert record.inventor_list[0].inventor_city == "c"


def test_matches_decision_with_unicode_escape_at_any_position(spark):
    escaped_decisions = [
        f"{decision[:i]}\\u{ord(char):04X}{decision[i + 1 :]}"
        for decision in brute_force.FINAL_DECISIONS
        for i, char in enumerate(decision)
    ]
    files = {
        f"2018/{n}.json": f'{{"decision": "{escaped}"}}'.encode()
        for n, escaped in enumerate(escaped_decisions)
    }
    assert extract_valid_records(make_files_df(spark, files)).count() == len(
        escaped_decisions
    )


def test_decision_filter_is_configurable(spark):
    decisions = ["PENDING", "ACCEPTED", "it's \\ odd", 5]
    files_df = make_files_df(
        spark,
        {
            f"2018/{n}.json": document(decision=value)
            for n, value in enumerate(decisions)
        },
    )
    assert column(
        extract_valid_records(files_df, ["PENDING", "it's \\ odd", "5"]), "decision"
    ) == ["PENDING", "it's \\ odd"]


def test_coerces_mismatched_types_when_enabled(spark):
    content = document(12, title={"a": True}, cpc_labels=["a", 3], inventor_list="x")
    row = classify_files(
        make_files_df(spark, {"2018/a.json": content}), coerce_types=True
    ).first()
    assert (row.status, row.application_number, row.title) == (
        "kept",
        "12",
        '{"a":true}',
    )
    assert (row.cpc_labels, row.inventor_list) == (["a", "3"], None)


def test_multi_megabyte_string_is_not_truncated(spark):
    files_df = make_files_df(
        spark, {"2018/a.json": document(full_description="x" * 21_000_000)}
    )
    assert (
        extract_valid_records(files_df)
        .selectExpr("length(full_description)")
        .first()[0]
        == 21_000_000
    )


def make_accepted_document(members: str) -> bytes:
    return f'{{{members}, "decision": "ACCEPTED", "abstract": "[\\"{{"}}'.encode()


_DEEPLY_NESTED_JSON = '[{"a":' * 60_000 + "1" + "}]" * 60_000
_LONG_NAME = "n" * 60_000


def test_parser_limits_do_not_affect_status(spark):
    members_by_status = {
        "kept": [
            f'"unknown": {"[" * 1100}{"]" * 1100}',
            f'"unknown": {_DEEPLY_NESTED_JSON}',
            f'"inventor_list": [{{"unknown": {_DEEPLY_NESTED_JSON}, "inventor_city": "x"}}]',
            f'"unknown": {"7" * 1200}',
            f'"{_LONG_NAME}" : 1',
            f'"unknown": {{"{_LONG_NAME}": {_DEEPLY_NESTED_JSON}}}',
            *(f'"unknown": {"[" * depth}{"]" * depth}' for depth in range(250, 258)),
        ],
        "type_error": [
            f'"title": {_DEEPLY_NESTED_JSON}',
            f'"cpc_labels": {_DEEPLY_NESTED_JSON}',
            f'"title": {"7" * 1200}',
        ],
        "parse_error": [
            f'"unknown": {_DEEPLY_NESTED_JSON.replace("1", "1,")}',
            f'"unknown": {_DEEPLY_NESTED_JSON.replace("1}]", "1]}")}',
            f'"unknown": {_DEEPLY_NESTED_JSON[:-1]}',
            f'"{_LONG_NAME}\\x": 1',
            f'"{_LONG_NAME}\n": 1',
        ],
    }
    files = {
        f"{status}/{n}.json": make_accepted_document(text)
        for status in members_by_status
        for n, text in enumerate(members_by_status[status])
    }
    classified_rows = collect_rows(classify_files(make_files_df(spark, files)))
    assert [
        row["file_path"] for row in classified_rows if row["status"] != row["data_year"]
    ] == []
    assert {row["abstract"] for row in classified_rows if row["status"] == "kept"} == {
        '["{'
    }
    numeric_fields_df = observed_schema(make_files_df(spark, files)).filter(
        "json_type = 'number'"
    )
    assert column(numeric_fields_df, "field_name") == [_LONG_NAME, "title", "unknown"]


def test_drop_fields_preserves_remaining_fields_verbatim(spark):
    remaining_members = f'"big": 1e400, "exact": [{"123456" * 7}, -0.10], "{_LONG_NAME}": {{"claims": {_DEEPLY_NESTED_JSON}}}'
    files_df = make_files_df(
        spark,
        {
            "2018/a.json": make_accepted_document(
                f'"cl\\u0061ims": ["}},"],{remaining_members},"background": null'
            )
        },
    )
    row = drop_fields(files_df).first()
    assert (row.fields_dropped, row.document_json.encode()) == (
        2,
        make_accepted_document(remaining_members),
    )


def test_rejects_session_that_disallows_duplicate_keys_without_changing_config(
    spark, settings
):
    settings(ALLOW_DUPLICATE_KEYS_SETTING, "false")
    with pytest.raises(JobError, match=ALLOW_DUPLICATE_KEYS_SETTING):
        classify_files(make_files_df(spark, {}))
    assert spark.conf.get(ALLOW_DUPLICATE_KEYS_SETTING) == "false"


_TEXT = st.none() | st.text(max_size=5)
_JSON_VALUE = st.recursive(
    _TEXT | st.booleans() | st.integers() | st.floats(),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.text(max_size=2), children, max_size=2),
    max_leaves=3,
)
_INVENTOR = st.dictionaries(
    st.sampled_from([*INVENTOR_FIELDS, "Inventor_City", "x"]),
    _TEXT | _JSON_VALUE,
    max_size=3,
)
_DOCUMENT = st.fixed_dictionaries(
    {
        "decision": st.sampled_from(
            ["ACCEPTED", "REJECTED", "ACCEPTED", "PENDING", None, 1]
        )
    },
    optional={
        "application_number": _TEXT | _JSON_VALUE,
        "cpc_labels": st.lists(_TEXT, max_size=3) | _JSON_VALUE,
        "inventor_list": st.lists(_INVENTOR | st.none(), max_size=3) | _JSON_VALUE,
        "unknown": _JSON_VALUE,
    },
)


@st.composite
def _fuzzed_documents(draw):
    """Generate document bytes, replacing a short slice with random JSON syntax or invalid bytes half of the time."""
    content = json.dumps(draw(_DOCUMENT), ensure_ascii=False).encode()
    if draw(st.booleans()):
        start = draw(st.integers(0, len(content)))
        noise = draw(
            st.lists(st.sampled_from(b'{}[],:"\\ \n\t0-.e\xff\x00'), max_size=3)
        )
        content = (
            content[:start] + bytes(noise) + content[start + draw(st.integers(0, 3)) :]
        )
    return content


@hypothesis_settings(
    max_examples=25,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_fuzzed_documents(), min_size=40, max_size=40))
def test_parsing_matches_standard_library(spark, contents):
    rows = [
        make_file_row(f"2018/{i}.json", content) for i, content in enumerate(contents)
    ]
    files_df = make_df(spark, "raw_files", rows)
    classified_rows = collect_rows(classify_files(files_df))
    assert {row["file_bytes"]: row["status"] for row in classified_rows} == {
        c: brute_force.status(c) for c in contents
    }
    expected = list(map(brute_force.stored, brute_force.kept(rows)))
    assert_same_rows(
        (brute_force.stored(row) for row in classified_rows if row["status"] == "kept"),
        expected,
    )
    assert_same_rows(
        map(brute_force.stored, collect_rows(extract_valid_records(files_df))), expected
    )
    assert documents(files_df).count() == sum(
        row["status"] != "parse_error" for row in classified_rows
    )
