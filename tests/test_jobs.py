"""Tests for batch job output files and log messages. Corrupt inputs are synthetic."""

import os

import pyarrow.parquet as pq
import pytest

from docketry.errors import ValidationError, OutputExistsError
from docketry.operators.records import as_json
from docketry.plans import ingest, maintenance, precheck, publish, release
from docketry.plans.extract import extract_archives
from docketry.schema import RECORD_FIELDS
from docketry.sources.bucket import Bucket
from docketry.sources.datasets import open_dataset
from docketry.sources.tree import list_files
from tests import brute_force, made_up
from tests.helpers import (
    assert_same_rows,
    column,
    read_folder_contents,
    collect_rows,
    snapshot_file_stats,
)
from tests.made_up import (
    document,
    make_files_df,
    make_df,
    make_stored_record,
    make_tar_gz,
    write_tree,
)

TABLES = made_up.tables()


def parts(folder):
    return [pq.ParquetFile(path) for path in folder.glob("*.parquet")]


def test_extraction_stays_within_output_folder_and_is_idempotent(
    spark, tmp_path, caplog
):
    expected = {
        f"tree/{row['file_path']}": row["file_bytes"]
        for row in brute_force.extracted(TABLES["year_archives"])
    }
    for rows in (TABLES["year_archives"], TABLES["year_archives"][::-1]):
        extract_archives(
            make_df(spark, "year_archives", rows),
            str(tmp_path / "tree"),
            years=["1999"],
        )
        assert read_folder_contents(tmp_path) == expected
    assert "damaged archives (8): data/2017.bad_checksum.tar.gz" in caplog.text
    assert "years whose folder got no file (2): 1999; 2016" in caplog.text


def test_extraction_skips_invalid_file_names(spark, tmp_path, caplog):
    content = make_tar_gz([("2018/a.json", b"1"), (f"2018/{'x' * 300}.json", b"2")])
    archives_df = make_df(
        spark,
        "year_archives",
        [{"archive_path": "2018.tar.gz", "archive_bytes": content}],
    )
    assert column(extract_archives(archives_df, str(tmp_path)), "file_path") == [
        "2018/a.json"
    ]
    assert read_folder_contents(tmp_path) == {"2018/a.json": b"1"}
    assert "unusable names (1)" in caplog.text


def test_extraction_deduplicates_equivalent_paths_and_quarantines_rejected_members(
    spark, tmp_path
):
    archives_df = make_df(spark, "mirror_archives", TABLES["mirror_archives"])
    for _ in range(2):
        extracted_df = extract_archives(archives_df, str(tmp_path / "tree"))
        assert column(extracted_df, "file_path") == [
            "./2018/twice.json",
            "2018/./spelled.json",
            "2018/both/inner.json",
        ]
        assert read_folder_contents(tmp_path / "tree")["2018/spelled.json"] == b"late"
        assert column(
            open_dataset(spark, str(tmp_path / "tree.refused")), "file_bytes"
        ) == [b"a file", b"too long"]


@pytest.mark.parametrize("job", [ingest.ingest, ingest.ingest_with_summary])
def test_ingest_avoids_small_files_with_many_partitions(spark, settings, tmp_path, job):
    settings("spark.sql.shuffle.partitions", "32")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    files = {f"{2004 + n % 15}/{n}.json": document(str(n)) for n in range(3000)}
    job(make_files_df(spark, files).repartition(32), str(tmp_path))
    assert len(list(tmp_path.glob("*/*.parquet"))) == 15


def test_single_file_ingest_writes_one_snappy_dictionary_encoded_file_per_year(
    spark, tmp_path, caplog
):
    files = {f"2018/{n}.json": document(str(n % 40)) for n in range(50)} | {
        "2017/cut.json": b"{",
        "2016/a.txt": b"",
    }
    ingest.ingest_with_summary(
        make_files_df(spark, files).repartition(4), str(tmp_path), single_file=True
    )
    assert sorted(os.listdir(tmp_path)) == ["2017.parquet", "2018.parquet"]
    (empty_part,), (populated_part,) = parts(tmp_path / "2017.parquet"), parts(
        tmp_path / "2018.parquet"
    )
    assert (empty_part.metadata.num_rows, populated_part.metadata.num_rows) == (0, 40)
    assert (
        tuple(empty_part.schema_arrow.names)
        == tuple(populated_part.schema_arrow.names)
        == RECORD_FIELDS
    )
    decision_chunk = populated_part.metadata.row_group(0).column(
        RECORD_FIELDS.index("decision")
    )
    assert decision_chunk.compression == "SNAPPY" and decision_chunk.has_dictionary_page
    assert "broken files (1): 2017/cut.json: parse_error" in caplog.text
    assert (
        "2018: scanned 50, kept 50, filtered 0, written 40, duplicates skipped 10"
        in caplog.text
    )


@pytest.mark.parametrize("job", [ingest.ingest, ingest.ingest_with_summary])
def test_ingest_without_json_files_writes_nothing(spark, tmp_path, caplog, job):
    job(make_files_df(spark, {"2018/a.txt": document()}), str(tmp_path / "out"))
    assert os.listdir(tmp_path) == [] and "found no JSON files" in caplog.text


def test_invalid_files_are_quarantined_with_raw_bytes(spark, tmp_path):
    precheck.validate_files(
        make_df(spark, "raw_files", TABLES["raw_files"]), str(tmp_path / "q")
    )
    files = (
        brute_force.select_fields(row, "file_path", "file_bytes")
        for row in brute_force.json_files(TABLES["raw_files"])
    )
    files_with_status = [
        row | {"status": brute_force.status(row["file_bytes"])} for row in files
    ]
    expected = [
        row for row in files_with_status if row["status"] not in ("kept", "decision")
    ]
    assert_same_rows(pq.read_table(tmp_path / "q").to_pylist(), expected)


@pytest.mark.parametrize("first_look", [1, 14, 30])
def test_preview_is_independent_of_initial_sample_size(
    spark, built_tables, caplog, first_look
):
    sample_df = precheck.preview(
        make_df(spark, "raw_files", TABLES["raw_files"]), first_look=first_look
    )
    assert_same_rows(
        collect_rows(sample_df),
        brute_force.sample_valid_records(built_tables["made_up"]),
    )
    assert "no valid record (1): 2005" in caplog.text


def test_publish_copies_only_data_files(spark, tmp_path, caplog):
    files = {
        "d/a.parquet": b"1",
        "d/b.parquet": b"",
        "d/c.crc": b"2",
        "d/sub/e.parquet": b"3",
        "notes/f.txt": b"4",
    }
    for _ in range(2):
        publish.publish(
            make_files_df(spark, files), Bucket("records.example", "/p/", str(tmp_path))
        )
        assert read_folder_contents(tmp_path) == {
            "p/d/a.parquet": b"1",
            "p/d/b.parquet": b"",
        }
    assert (
        "folders without data files (1): notes" in caplog.text
        and "copied 2 files" in caplog.text
    )


def test_resume_publish_copies_only_missing_or_mismatched_files(spark, tmp_path):
    source = {
        "d/same.parquet": b"11",
        "d/stale.parquet": b"22",
        "d/short.parquet": b"33",
        "d/new.parquet": b"44",
    }
    existing = {
        "d/same.parquet": b"11",
        "d/stale.parquet": b"00",
        "d/short.parquet": b"3",
        "d/other.parquet": b"5",
    }
    bucket = Bucket("records.example", mount=write_tree(tmp_path, existing))
    files_df = make_files_df(spark, source)
    stats_before = snapshot_file_stats(tmp_path)
    assert column(publish.resume_publish(files_df, bucket), "action") == [
        "replaced",
        "replaced",
        "skipped",
        "uploaded",
    ]
    assert read_folder_contents(tmp_path) == existing | source
    assert len(snapshot_file_stats(tmp_path).items() & stats_before.items()) == 2
    assert publish.warn_about_orphaned_files(files_df, bucket) == 1


def test_resume_publish_is_idempotent_with_stale_listing(spark, tmp_path):
    files_df, listing_df = (
        make_df(spark, name, TABLES[name])
        for name in ("dataset_files", "bucket_objects")
    )
    bucket = Bucket("records.example", "processed", str(tmp_path))
    first_run_df = publish.resume_publish(files_df, bucket, listing_df)
    assert sorted(read_folder_contents(tmp_path)) == column(
        first_run_df.filter("action != 'skipped'"), "object_key"
    )
    stats_before = snapshot_file_stats(tmp_path)
    assert set(
        column(publish.resume_publish(files_df, bucket, listing_df), "action")
    ) == {"skipped"}
    assert snapshot_file_stats(tmp_path) == stats_before


def test_release_rejects_already_published_year(spark, tmp_path):
    files_df = make_files_df(spark, {"2018/a.json": document()})
    bucket = Bucket("records.example", mount=str(tmp_path / "bucket"))
    release.release(files_df, str(tmp_path / "first"), bucket)
    stats_before = snapshot_file_stats(bucket.mount)
    with pytest.raises(OutputExistsError, match="2018"):
        release.release(files_df, str(tmp_path / "second"), bucket)
    assert snapshot_file_stats(bucket.mount) == stats_before


def test_release_fails_if_publish_loses_rows(spark, tmp_path, monkeypatch):
    def publish_subset(files_df, bucket):
        return publish.publish(files_df.filter("file_path < '2018'"), bucket)

    monkeypatch.setattr(release, "publish", publish_subset)
    files_df = make_files_df(
        spark, {"2017/a.json": document(), "2018/a.json": document()}
    )
    with pytest.raises(ValidationError, match="rows of 2018 differ"):
        release.release(
            files_df,
            str(tmp_path / "out"),
            Bucket("records.example", mount=str(tmp_path / "bucket")),
        )


def test_validation_splits_input_without_losing_rows(spark, tmp_path, caplog):
    records_df = make_df(spark, "applications", TABLES["applications"])
    invalid_df = maintenance.validate_dataset(
        records_df, str(tmp_path / "passed"), str(tmp_path / "failed")
    )
    valid_rows = pq.read_table(tmp_path / "passed").to_pylist()
    assert valid_rows and "rows per broken rule: {'no_number'" in caplog.text
    assert_same_rows(
        valid_rows + collect_rows(invalid_df.drop("broken_rules")),
        TABLES["applications"],
    )


def test_validation_rejects_schema_mismatch(spark, tmp_path):
    records_df = make_df(spark, "applications", [make_stored_record()]).selectExpr(
        "* EXCEPT (title, summary)", "1 AS title"
    )
    with pytest.raises(ValidationError, match="title is int; summary is missing"):
        maintenance.validate_dataset(
            records_df, str(tmp_path / "passed"), str(tmp_path / "failed")
        )


def test_json_export_fails_on_round_trip_mismatch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        maintenance, "as_json", lambda df: as_json(df.fillna("", ["title"]))
    )
    with pytest.raises(ValidationError):
        maintenance.export_json(
            make_df(spark, "applications", [make_stored_record()]),
            str(tmp_path / "json"),
        )


def test_single_file_compaction_writes_one_file_per_folder_and_reports_skipped_files(
    spark, tmp_path
):
    files_df = make_df(spark, "dataset_files", TABLES["dataset_files"]).repartition(4)
    maintenance.compact_datasets(files_df, str(tmp_path), single_file=True)
    for folder in ("2016.parquet", "2017.parquet", "2018.parquet"):
        (part_file,) = parts(tmp_path / folder)
        assert part_file.schema_arrow == made_up.RECORD_ARROW_SCHEMA
    skipped = column(spark.read.json(str(tmp_path / "_skipped")), "file_path")
    assert skipped == [
        "2016.parquet/broken.parquet",
        "2018.parquet/cut.parquet",
        "2018.parquet/zero.parquet",
    ]


def test_compaction_splits_large_folder_across_tasks(spark, settings, tmp_path):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "40KB")
    settings("spark.sql.adaptive.coalescePartitions.minPartitionSize", "10KB")
    files_df = (
        make_df(spark, "export_files", TABLES["export_files"])
        .filter("file_path LIKE 'many%'")
        .repartition(16)
    )
    assert (
        maintenance.compact_datasets(files_df, str(tmp_path)).first().rows_written
        == 400
    )
    assert 1 < len(parts(tmp_path / "many.parquet")) < 16


def test_load_data_files_reads_valid_folders_natively_without_materializing_records(
    spark, tmp_path, monkeypatch
):
    materialized_columns = []
    materialize = maintenance.materialize
    monkeypatch.setattr(
        maintenance,
        "materialize",
        lambda df, _: materialized_columns.extend(df.columns) or materialize(df),
    )
    valid_file = TABLES["dataset_files"][0] | {
        "file_path": "sound [1].parquet/a +%41.parquet"
    }
    rows = [*TABLES["dataset_files"], valid_file]
    root = write_tree(tmp_path, {row["file_path"]: row["file_bytes"] for row in rows})
    loaded_df = maintenance.load_data_files(list_files(spark, root))
    assert_same_rows(
        collect_rows(loaded_df),
        collect_rows(
            maintenance.load_data_files(make_df(spark, "dataset_files", rows))
        ),
    )
    assert (
        "title" not in materialized_columns
        and sum("/sound" in path for path in loaded_df.inputFiles()) == 1
    )
