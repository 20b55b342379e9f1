"""Tests that ingest reruns, republishing and in-place resizing never lose rows, duplicate rows or destroy files."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docketry.errors import ValidationError, OutputExistsError
from docketry.plans import ingest, publish, rightsize
from docketry.plans.release import release
from docketry.queries.ingest import commit_to_object_store
from docketry.queries.publishing import rightsize_dataset
from docketry.sources import datasets
from docketry.sources.bucket import Bucket
from docketry.sources.datasets import Datasets
from docketry.sources.filesystem import Location
from docketry.sources.inputs import open_dataset_files
from tests import brute_force, made_up
from tests.helpers import (
    assert_same_rows,
    column,
    read_folder_contents,
    collect_rows,
    snapshot_file_stats,
)
from tests.made_up import document, make_files_df, write_tree

TARGET_BYTES = 128 << 10
EXPORTS = {
    row["file_path"]: row["file_bytes"] for row in made_up.tables()["export_files"]
}


@pytest.fixture(params=[False, True], ids=["file system", "object store"])
def any_store(request, monkeypatch):
    monkeypatch.setattr(Location, "on_object_store", lambda _: request.param)


def read_file_records(content: bytes) -> list[dict] | None:
    """Return a Parquet file's rows, or None if it is unreadable or its columns differ from the record schema."""
    try:
        table = pq.ParquetFile(pa.BufferReader(content)).read()
    except (pa.ArrowInvalid, OSError):
        return None
    stored_schema = pq.read_schema(
        pa.BufferReader(made_up.parquet(table[:0], store_schema=False))
    )
    actual_types, expected_types = (
        dict(zip(schema.names, schema.types))
        for schema in (stored_schema, made_up.RECORD_ARROW_SCHEMA)
    )
    return table.to_pylist() if actual_types == expected_types else None


def read_all_records(root: Path) -> list[dict]:
    files = (path for path in root.glob("*/*.parquet") if path.is_file())
    return [
        row | {"folder": path.parent.name}
        for path in files
        for row in read_file_records(path.read_bytes()) or []
    ]


@pytest.mark.usefixtures("any_store")
@pytest.mark.parametrize("job", [ingest.ingest, ingest.ingest_with_summary])
def test_rerun_replaces_only_years_with_new_records(spark, tmp_path, job):
    job(
        make_files_df(
            spark,
            {f"{year}/a.json": document(f"old {year}") for year in (2016, 2017, 2018)},
        ),
        str(tmp_path),
    )
    write_tree(tmp_path, {"2018.parquet/notes.txt": b"mine"})
    stats_before, (old_part,) = snapshot_file_stats(tmp_path), (
        path.read_bytes() for path in tmp_path.glob("2018.parquet/*.parquet")
    )
    corrected_df = make_files_df(
        spark, {"2017/a.json": b"", "2018/a.json": document("new"), "2019/a.json": b""}
    )
    with pytest.raises(OutputExistsError):
        job(corrected_df, str(tmp_path))
    for _ in range(2):
        job(corrected_df, str(tmp_path), replace=True)
        assert column(Datasets(spark, str(tmp_path)).read(), "application_number") == [
            "new",
            "old 2016",
            "old 2017",
        ]
    unchanged_stats = {
        path: stats
        for path, stats in stats_before.items()
        if "2018.parquet" not in path or "notes" in path
    }
    assert (
        snapshot_file_stats(tmp_path).items() >= unchanged_stats.items()
        and (tmp_path / "2019.parquet").is_dir()
    )
    assert old_part in read_folder_contents(tmp_path / "_replaced").values()


def test_rerun_does_not_count_existing_rows_as_written(spark, tmp_path):
    ingest.ingest_with_summary(
        make_files_df(spark, {"2018/a.json": document()}), str(tmp_path)
    )
    summary_df = ingest.ingest_with_summary(
        make_files_df(spark, {"2018/a.json": b""}), str(tmp_path), replace=True
    )
    assert tuple(summary_df.first()) == ("2018", 1, 0, 1, 0, 0)


def test_release_can_replace_previous_release(spark, tmp_path):
    bucket = Bucket("records.example", mount=str(tmp_path / "bucket"))
    for number in ("old", "new"):
        release(
            make_files_df(spark, {"2018/a.json": document(number)}),
            str(tmp_path / "out"),
            bucket,
            replace=True,
        )
    assert [
        row["application_number"] for row in read_all_records(tmp_path / "bucket")
    ] == ["new"]


def test_ingest_does_not_replace_externally_written_dataset(spark, tmp_path):
    external_files = {"2018.parquet/part-0.parquet": b"theirs"}
    with pytest.raises(OutputExistsError, match="something else"):
        ingest.ingest(
            make_files_df(spark, {"2018/a.json": document()}),
            write_tree(tmp_path, external_files),
            replace=True,
        )
    assert read_folder_contents(tmp_path) == external_files


def test_object_store_write_commits_one_task_attempt_without_renames(
    spark, tmp_path, monkeypatch
):
    def write_parts_twice(batches, *args, write_parts=datasets.write_parts):
        batches = list(batches)
        list(write_parts(batches, *args))
        return write_parts(batches, *args)

    monkeypatch.setattr(datasets, "write_parts", write_parts_twice)
    monkeypatch.setattr(Location, "on_object_store", lambda _: True)
    monkeypatch.setattr(
        Location, "rename_to", lambda *_: pytest.fail("a rename would copy the object")
    )
    files_df = make_files_df(
        spark, {"2017/a.json": document(), "2018/a.json": document()}
    )
    ingest.ingest_with_summary(files_df, str(tmp_path))
    assert column(Datasets(spark, str(tmp_path)).read(), "data_year") == [
        "2017",
        "2018",
    ]
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == 2


def test_committed_part_files_contain_all_records(spark, tables):
    assert sum(column(commit_to_object_store(spark, tables), "row_count")) == len(
        brute_force.ingest_records(tables)
    )


def test_bucket_never_contains_two_versions_of_a_year(spark, tmp_path, monkeypatch):
    def build_dataset(number):
        ingest.ingest(
            make_files_df(spark, {"2018/a.json": document(number)}),
            str(tmp_path / number),
        )
        return open_dataset_files(spark, str(tmp_path / number))

    def read_published_ids():
        return [
            row["application_number"] for row in read_all_records(tmp_path / "bucket")
        ]

    bucket = Bucket("records.example", mount=str(tmp_path / "bucket"))
    rebuilt_df = build_dataset("new")
    publish.publish(build_dataset("old"), bucket)
    with pytest.raises(OutputExistsError, match="another version"):
        publish.publish(rebuilt_df, bucket)
    assert read_published_ids() == ["old"]

    ids_before_copy, original_copy = [], publish._copy
    monkeypatch.setattr(
        publish,
        "_copy",
        lambda *args: ids_before_copy.append(read_published_ids())
        or original_copy(*args),
    )
    assert column(publish.republish(rebuilt_df, bucket), "action") == [
        "added",
        "deleted",
    ]
    contents_after = read_folder_contents(bucket.mount)
    assert column(publish.republish(rebuilt_df, bucket), "action") == ["replaced"]
    assert (
        ids_before_copy,
        read_published_ids(),
        read_folder_contents(bucket.mount),
    ) == ([[], ["new"]], ["new"], contents_after)
    assert len(read_folder_contents(tmp_path / "bucket/_replaced")) == 1


def test_rightsize_reports_expected_counts_and_bounded_file_sizes(spark, tables):
    file_rows = brute_force.table(tables, "dataset_files") + brute_force.table(
        tables, "export_files"
    )
    files = {row["file_path"]: row["file_bytes"] for row in file_rows}
    data_files = (
        path for path in files if path.count("/") == 1 and path.endswith(".parquet")
    )
    paths_by_folder = brute_force.groups(data_files, lambda path: path.split("/")[0])
    report = collect_rows(rightsize_dataset(spark, tables))
    assert sorted(row["folder"] for row in report) == sorted(paths_by_folder)
    for row in report:
        decoded_files = [
            (len(files[path]), read_file_records(files[path]))
            for path in paths_by_folder[row["folder"]]
        ]
        valid_files = [
            (size, records) for size, records in decoded_files if records is not None
        ]
        replaced_files = [
            records
            for size, records in valid_files
            if not TARGET_BYTES / 2 <= size <= 2 * TARGET_BYTES
        ]
        lengths = [
            len(record["full_description"] or "")
            for records in replaced_files
            for record in records
        ]
        expected = [
            len(decoded_files) - len(valid_files),
            len(valid_files) - len(replaced_files),
            len(replaced_files),
            len(lengths),
            sum(lengths),
        ]
        assert list(row.values())[1:6] == expected
        assert (
            row["files_written"] < 2
            or row["bytes_written"] >= row["files_written"] * TARGET_BYTES / 4
        )
        assert row["largest_bytes"] <= 2 * TARGET_BYTES + max(lengths, default=0)


def test_rightsize_resumes_interrupted_run_and_leaves_other_files_unchanged(
    spark, tmp_path, monkeypatch
):
    def move_then_interrupt(moves, move_files=rightsize.move_files):
        move_files(moves)
        raise KeyboardInterrupt

    root = write_tree(tmp_path, EXPORTS | {"sized.parquet/notes.txt": b"mine"})
    rows = read_all_records(tmp_path)
    stats_before = snapshot_file_stats(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(rightsize, "move_files", move_then_interrupt)
        rightsize.rightsize(spark, root, target_bytes=TARGET_BYTES)
    rightsize.rightsize(spark, root, target_bytes=TARGET_BYTES)

    assert_same_rows(read_all_records(tmp_path), rows)
    assert len(list(tmp_path.glob("many.parquet/*"))) == 1
    unchanged_files = {
        Path(path).name
        for path, _ in snapshot_file_stats(tmp_path).items() & stats_before.items()
    }
    assert unchanged_files == {"fits.parquet", "pages.parquet", "notes.txt"}
    assert set(read_folder_contents(tmp_path).values()) >= set(EXPORTS.values())
    assert any(
        b"sized.parquet/pages.parquet" in path.read_bytes()
        for path in tmp_path.glob("_replaced/*/skipped/*")
    )


def test_rightsize_aborts_without_changes_on_row_loss(spark, tmp_path, monkeypatch):
    original_rewrite = rightsize._rewritten
    monkeypatch.setattr(
        rightsize, "_rewritten", lambda *args: original_rewrite(*args).limit(1)
    )
    with pytest.raises(ValidationError):
        rightsize.rightsize(
            spark, write_tree(tmp_path, EXPORTS), target_bytes=TARGET_BYTES
        )
    assert {
        path: content
        for path, content in read_folder_contents(tmp_path).items()
        if "/skipped/" not in path
    } == EXPORTS
