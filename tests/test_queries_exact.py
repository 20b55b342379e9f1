"""Tests comparing deterministic queries with SQL or brute-force reference implementations."""

import json
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from docketry.queries import (
    analytics,
    files,
    ingest,
    profiles,
    publishing,
    records,
    streams,
    updates,
)
from docketry.schema import STORED_FIELDS
from docketry.sources.catalog import TABLE_SCHEMAS
from tests import brute_force
from tests.helpers import assert_same_rows, collect_rows

SQL_BY_QUERY = {
    analytics.decisions_by_class: analytics.DECISIONS_BY_CLASS_SQL,
    analytics.examiner_decisions: analytics.EXAMINER_DECISIONS_SQL,
    analytics.inventor_country_counts: analytics.INVENTOR_COUNTRY_COUNTS_SQL,
    analytics.label_counts: analytics.LABEL_COUNTS_SQL,
    analytics.time_to_decision: analytics.TIME_TO_DECISION_SQL,
    files.folder_inventory: files.FOLDER_INVENTORY_SQL,
    profiles.completeness_by_year: profiles.COMPLETENESS_BY_YEAR_SQL,
    profiles.decision_counts: profiles.DECISION_COUNTS_SQL,
    profiles.duplicate_conflicts: profiles.DUPLICATE_CONFLICTS_SQL,
    profiles.duplicate_summary: profiles.DUPLICATE_SUMMARY_SQL,
    profiles.id_counts: profiles.ID_COUNTS_SQL,
    profiles.numeric_summary: profiles.NUMERIC_SUMMARY_SQL,
    profiles.profile_dataset: profiles.PROFILE_DATASET_SQL,
    publishing.publish_audit: publishing.PUBLISH_AUDIT_SQL,
    publishing.publish_dataset: publishing.PUBLISH_DATASET_SQL,
    publishing.publish_resume: publishing.PUBLISH_RESUME_SQL,
    records.decision_filter: records.DECISION_FILTER_SQL,
    records.fill_empty_values: records.FILL_EMPTY_VALUES_SQL,
    records.flatten_inventors: records.FLATTEN_INVENTORS_SQL,
    records.lookup_application: records.LOOKUP_APPLICATION_SQL,
    records.select_year: records.SELECT_YEAR_SQL,
    records.validate_dataset: records.VALIDATE_DATASET_SQL,
}

# These queries join through a Lookup, which uses a different join strategy when broadcasting is disabled.
LOOKUP_QUERIES = [
    analytics.inventor_groups,
    analytics.linked_duplicate_groups,
    files.decision_changes,
    files.skipped_duplicates,
    profiles.duplicate_conflicts,
    publishing.publish_resume,
    records.validate_dataset,
    updates.refresh_changed_files,
    updates.upsert_applications,
]

BRUTE_FORCE_QUERIES = [
    analytics.inventor_groups,
    analytics.linked_duplicate_groups,
    files.archive_health,
    files.decision_changes,
    files.extraction_audit,
    files.field_size_report,
    files.file_status,
    files.infer_record_schema,
    files.load_reconciliation,
    files.reject_reasons,
    files.sample_valid_records,
    files.skipped_duplicates,
    files.type_violations,
    ingest.archives_to_dataset,
    ingest.extract_archives,
    ingest.extract_with_mirror,
    ingest.ingest_deduplicated,
    ingest.ingest_extracted_tree,
    ingest.ingest_profile_publish,
    ingest.ingest_records,
    ingest.ingest_rerun,
    ingest.ingest_restart,
    ingest.ingest_run_summary,
    ingest.ingest_to_object_store,
    publishing.check_published_dataset,
    publishing.compact_dataset,
    publishing.dataset_layout,
    publishing.dataset_schema_drift,
    publishing.read_dataset_files,
    publishing.republish_dataset,
    streams.stream_archive_ingest,
    streams.stream_daily_counters,
    streams.stream_duplicate_ids,
    streams.stream_ingest,
    streams.stream_upsert_latest,
    updates.append_new_applications,
    updates.refresh_changed_files,
    updates.reload_year,
    updates.upsert_applications,
]


def expected_rows(query, tables_dir):
    if query not in SQL_BY_QUERY:
        return getattr(brute_force, query.__name__)(tables_dir)
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        result = connection.sql(SQL_BY_QUERY[query])
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


@pytest.fixture(scope="module")
def results(request, spark, tables_named):
    """Run the selected cases of the test below concurrently, since each uses only one or two cores."""
    selected_items = (
        item
        for item in request.session.items
        if item.function is test_query_returns_the_expected_rows
    )
    runnable_items = (
        item
        for item in selected_items
        if not any(mark.args[0] for mark in item.iter_markers("skipif"))
    )
    cases = [
        (item.callspec.params["query"], tables_named(item.callspec.params["tables"]))
        for item in runnable_items
    ]

    def run_query(query, tables_dir):
        return collect_rows(query(spark, tables_dir))

    with ThreadPoolExecutor(5) as pool:
        return {case: pool.submit(run_query, *case) for case in cases}


@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *BRUTE_FORCE_QUERIES])
def test_query_returns_the_expected_rows(results, tables, query):
    rows = results[query, tables].result()
    assert_same_rows(rows, expected_rows(query, tables))
    if rows and rows[0].keys() >= set(STORED_FIELDS):
        assert tuple(name for name in rows[0] if name in STORED_FIELDS) == STORED_FIELDS


@pytest.mark.parametrize("query", LOOKUP_QUERIES)
def test_query_returns_the_expected_rows_with_broadcast_disabled(
    spark, settings, built_tables, query
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(
        collect_rows(query(spark, built_tables["made_up"])),
        expected_rows(query, built_tables["made_up"]),
    )


def test_drop_fields_preserves_remaining_json_fields(spark, tables):
    rows = collect_rows(files.drop_fields(spark, tables))
    parsed_rows = [
        row | {"document_json": json.loads(row["document_json"])} for row in rows
    ]
    assert_same_rows(parsed_rows, brute_force.drop_fields(tables))
