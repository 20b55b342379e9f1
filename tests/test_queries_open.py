"""Tests for nondeterministic and approximate queries, checking invariants that any valid result must satisfy."""

from collections import Counter

from docketry.operators.profile import HEAD_ORDER
from docketry.operators.sketches import DOMINANCE_COLUMNS
from docketry.queries import profiles, records, streams
from docketry.schema import (
    INVENTOR_FIELDS,
    LONG_TEXT_FIELDS,
    RECORD_FIELDS,
    STRING_FIELDS,
)
from tests.brute_force import (
    groups,
    kept,
    parse_json_object,
    select_fields,
    stored,
    table,
    year_and_number,
)
from tests.helpers import assert_same_rows, to_multiset, collect_rows


def test_head_returns_first_rows_intact(spark, tables):
    def sort_key(row):
        return [(row[name] is None, row[name]) for name in HEAD_ORDER]

    source_rows = table(tables, "applications")
    head = sorted(
        collect_rows(profiles.head_rows(spark, tables)), key=lambda row: row["row_no"]
    )
    assert [row["row_no"] for row in head] == [1, 2, 3, 4, 5][: len(source_rows)]
    assert list(map(sort_key, head)) == sorted(map(sort_key, source_rows))[:5]
    assert to_multiset(map(stored, head)) <= to_multiset(source_rows)


def test_duplicate_samples_returns_two_intact_rows_for_each_of_the_smallest_ids(
    spark, tables
):
    source_rows = table(tables, "applications")
    id_counts = Counter(row["application_number"] for row in source_rows)
    duplicate_ids = sorted(
        number
        for number, count in id_counts.items()
        if number is not None and count > 1
    )
    samples = collect_rows(profiles.duplicate_samples(spark, tables))
    assert sorted(
        (row["application_number"], row["sample_no"], row["copies"], row["more_ids"])
        for row in samples
    ) == [
        (number, sample_no, id_counts[number], len(duplicate_ids[5:]))
        for number in duplicate_ids[:5]
        for sample_no in (1, 2)
    ]
    assert to_multiset(map(stored, samples)) <= to_multiset(source_rows)


def test_dedup_across_years_keeps_intact_row_from_earliest_year(spark, tables):
    rows_by_number = groups(
        table(tables, "applications"), lambda row: row["application_number"] or ""
    )
    result = collect_rows(records.dedup_across_years(spark, tables))
    assert sorted(row["application_number"] for row in result) == sorted(rows_by_number)
    for row in result:
        group = rows_by_number[row["application_number"]]
        assert row["copies"] == len(group)
        assert row["data_year"] == min(record["data_year"] for record in group)
        assert stored(row) in [
            record | select_fields(row, "application_number") for record in group
        ]


def test_json_export_round_trips_records(spark, tables):
    decoded_rows = []
    for row in collect_rows(records.export_json_documents(spark, tables)):
        document = parse_json_object(row["document_json"].encode())
        assert (
            document.keys() <= set(RECORD_FIELDS) and "\n" not in row["document_json"]
        )
        assert document.get("application_number") == row["application_number"]
        for inventor in filter(
            lambda x: x is not None, document.get("inventor_list", [])
        ):
            inventor |= select_fields(inventor, *INVENTOR_FIELDS)
        decoded_rows.append(stored(document | select_fields(row, "data_year")))
    assert_same_rows(decoded_rows, table(tables, "applications"))


def test_stream_dedup_writes_one_intact_delivery_per_key(spark, tables):
    candidates = [
        stored(row, "delivery_id", "file_path")
        | {"application_number": row["application_number"] or ""}
        for row in kept(table(tables, "file_deliveries"))
    ]
    written_rows = collect_rows(streams.stream_dedup(spark, tables))
    assert sorted(map(year_and_number, written_rows)) == sorted(
        set(map(year_and_number, candidates))
    )
    assert to_multiset(written_rows) <= to_multiset(candidates)


def test_distinct_estimates_are_within_five_percent(spark, tables):
    source_rows = table(tables, "applications")
    rows_by_scope = groups(source_rows, lambda row: ("year", row["data_year"])) | {
        ("all", ""): source_rows
    }
    result = collect_rows(profiles.approx_distinct_profile(spark, tables))
    assert len(result) == len(rows_by_scope) * len(STRING_FIELDS)
    for row in result:
        name = row["column_name"]
        values = [
            record[name]
            for record in rows_by_scope[row["scope"], row["data_year"]]
            if record[name] is not None
        ]
        assert row["non_null"] == len(values)
        assert abs(row["distinct_estimate"] - len(set(values))) <= 0.05 * len(
            set(values)
        )


def test_frequent_values_include_all_heavy_hitters_and_no_rare_values(spark, tables):
    rows_by_column = groups(
        collect_rows(profiles.approx_frequent_values(spark, tables)),
        lambda row: row["column_name"],
    )
    for name in DOMINANCE_COLUMNS:
        counts = Counter(
            row[name] for row in table(tables, "applications") if row[name] is not None
        )
        total = counts.total()
        assert {row["frequent_value"] for row in rows_by_column[name]} >= {
            v for v, n in counts.items() if n >= total / 100
        }
        for row in rows_by_column[name]:
            assert (
                row["non_null"] == total
                and counts[row["frequent_value"]] >= total / 200
            )
            assert (
                abs(row["count_estimate"] - counts[row["frequent_value"]])
                <= total / 200
            )


def test_length_quantiles_are_within_rank_error_bound(spark, tables):
    result = collect_rows(profiles.approx_length_quantiles(spark, tables))
    estimates = {
        (row["data_year"], row["column_name"], row["pct"]): row for row in result
    }
    assert len(estimates) == len(result)
    for year, rows in groups(
        table(tables, "applications"), lambda row: row["data_year"]
    ).items():
        for name in LONG_TEXT_FIELDS:
            lengths = sorted(len(row[name]) for row in rows if row[name] is not None)
            for percentile in (50, 90, 99) if lengths else ():
                row = estimates.pop((year, name, percentile))
                ranks = [
                    rank
                    for rank, length in enumerate(lengths, start=1)
                    if length == row["length_estimate"]
                ]
                assert row["n"] == len(lengths)
                assert any(
                    abs(rank - len(lengths) * percentile / 100)
                    <= 0.005 * len(lengths) + 1
                    for rank in ranks
                )
    assert not estimates


def test_already_loaded_check_has_no_false_negatives_and_few_false_positives(
    spark, tables
):
    existing_ids = {
        row["application_number"] or "" for row in table(tables, "applications")
    }
    incoming_counts = Counter(
        row["application_number"] or "" for row in kept(table(tables, "raw_files"))
    )
    result = collect_rows(profiles.approx_already_loaded(spark, tables))
    flagged_ids = {row["application_number"] for row in result if row["maybe_loaded"]}
    assert sorted(
        (row["application_number"], row["files"]) for row in result
    ) == sorted(incoming_counts.items())
    assert all(row["maybe_loaded"] is not None for row in result)
    assert flagged_ids >= existing_ids & incoming_counts.keys()
    assert (
        len(flagged_ids - existing_ids)
        <= 0.02 * len(incoming_counts.keys() - existing_ids) + 3
    )
