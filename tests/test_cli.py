"""End-to-end CLI tests against files on disk, as an operator would supply them."""

import hashlib
import json
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docketry import cli, session
from docketry.commands.datasets import DATASET_REPORTS
from docketry.commands.files import FILE_REPORTS
from docketry.sources.datasets import open_dataset
from tests import brute_force
from tests.helpers import assert_same_rows, column, read_folder_contents
from tests.made_up import (
    document,
    parquet,
    make_tar_gz,
    make_parquet_with_corrupt_pages,
    write_tree,
)

FILES = {
    "2018/a.json": document("1", title="first", claims="long", main_cpc_label="A01B"),
    "2018/more/b.json": document("1", "REJECTED", title="again"),
    "2018/c.json": document("2", "PENDING"),
    "2017/d.json": document("8", main_cpc_label="B01D"),
}


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, exit_code=0):
        assert (
            cli.run(spark, cli.build_parser().parse_args(map(str, args))) == exit_code
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def result(run, tmp_path_factory):
    def run_and_read_rows(*args):
        output_dir = tmp_path_factory.mktemp("result") / "rows"
        run(*args, "--save-to", output_dir)
        return pq.read_table(output_dir).to_pylist()

    return run_and_read_rows


@pytest.fixture
def tree(tmp_path):
    return write_tree(tmp_path / "tree", FILES)


@pytest.fixture
def archives(tmp_path):
    files_by_year = brute_force.groups(FILES.items(), lambda member: member[0][:4])
    return write_tree(
        tmp_path / "archives",
        {
            f"data/{year}.tar.gz": make_tar_gz(files)
            for year, files in files_by_year.items()
        },
    )


def test_pipeline_from_archives_to_verified_bucket(run, result, archives, tmp_path):
    extracted_dir = tmp_path / "extracted"
    output_dir = tmp_path / "out"
    bucket = tmp_path / "bucket"
    run("extract", archives, extracted_dir)
    assert read_folder_contents(extracted_dir) == {
        path: content for path, content in FILES.items() if path.startswith("2018")
    }
    assert sorted(
        row["state"] for row in result("audit-extraction", archives, extracted_dir)
    ) == ["missing", *["same"] * 3]

    run("ingest", extracted_dir, "--output", output_dir)
    stdout = run("inspect", output_dir / "2018.parquet")
    assert "First rows" in stdout and "again" in stdout and "duplicate_id" in stdout

    run("publish", f"{output_dir}/2018.parquet/", "records.example", "--mount", bucket)
    assert read_folder_contents(bucket) == {
        path: data
        for path, data in read_folder_contents(output_dir).items()
        if path.endswith(".parquet")
    }
    resume_report = result(
        "publish", output_dir, "records.example", "--mount", bucket, "--resume"
    )
    assert {row["action"] for row in resume_report} == {"skipped"}
    assert "inventor_list: array" in run("check", bucket / "2018.parquet")
    assert [row["row_count"] for row in result("check", bucket)] == [2]

    assert [
        row["rows_written"]
        for row in result("compact", output_dir, tmp_path / "compacted")
    ] == [2]
    assert [row["files"] for row in result("layout", tmp_path / "compacted")] == [1]
    assert len(result("read-files", tmp_path / "compacted")) == 2
    assert [
        row["missing_columns"] for row in result("schema-drift", tmp_path / "compacted")
    ] == [[]]


def test_ingest_commands_report_consistent_counts(result, tree, archives, tmp_path):
    expected_summary = {
        "data_year": "2018",
        "scanned": 3,
        "kept": 2,
        "filtered": 1,
        "written": 1,
        "duplicates_skipped": 1,
    }
    assert result("ingest-deduplicated", tree, tmp_path / "a", "--single-file") == [
        expected_summary
    ]
    assert result("ingest-archives", archives, tmp_path / "b") == [expected_summary]
    (ingest_summary,) = result(
        "ingest",
        tree,
        "--years",
        "2017",
        "--bucket",
        "records.example",
        "--mount",
        tmp_path / "c",
    )
    assert (ingest_summary["target_uri"], ingest_summary["rows_written"]) == (
        "s3://records.example/processed/2017.parquet",
        1,
    )
    release_report = result(
        "release",
        tree,
        tmp_path / "d",
        "records.example",
        "--mount",
        tmp_path / "e",
        "--years",
        "all",
    )
    assert sorted(row["rows_published"] for row in release_report) == [1, 2]


def test_loads_updates_and_exports_table(spark, run, tree, tmp_path):
    def read_titles():
        return column(open_dataset(spark, str(table_path), ["2018"]), "title")

    table_path = tmp_path / "table"
    run("load-table", tree, table_path, "--years", "2017")
    run("append-new", tree, table_path)
    assert read_titles() == ["first"]
    run("reload-year", tree, table_path)
    assert read_titles() == ["again", "first"]
    run("export", table_path, tmp_path / "exported")
    assert "replaced" in run("upsert", tree, table_path, tmp_path / "aside")
    assert read_titles() == ["again"]
    run("store", tmp_path / "exported", table_path)
    assert read_titles() == ["again", "first"]
    assert "data_year=2018" in run("compact-table", table_path)


def test_refresh_applies_source_changes(spark, run, tree, tmp_path):
    def refresh_and_read_paths():
        run("refresh", tree, tmp_path / "table")
        return column(open_dataset(spark, str(tmp_path / "table")), "file_path")

    assert refresh_and_read_paths() == ["2017/d.json", "2018/a.json"]
    write_tree(Path(tree), {"2018/a.json": document("1", "PENDING")})
    assert refresh_and_read_paths() == ["2017/d.json", "2018/more/b.json"]


def test_streams_raw_files_and_archives(spark, run, archives, tmp_path):
    source_dir = tmp_path / "a [b] %41"
    for files in ({"2018/x [1] %41+.json": document("9")}, FILES):
        run("stream-files", write_tree(source_dir, files), tmp_path / "f")
    run("stream-archives", archives, tmp_path / "a")
    expected_paths = ["2017/d.json", "2018/a.json", "2018/more/b.json"]
    assert column(open_dataset(spark, str(tmp_path / "f/records")), "file_path") == [
        *expected_paths,
        "2018/x [1] %41+.json",
    ]
    assert (
        column(open_dataset(spark, str(tmp_path / "a/records")), "file_path")
        == expected_paths
    )


def test_streaming_matches_batch_for_hidden_and_empty_files(spark, run, tmp_path):
    paths = ["2018/a.json", "2018/_b.json", "2018/.c.json", "2018/_d/e.json"]
    source_dir = write_tree(
        tmp_path / "tree",
        {path: document(path) for path in paths} | {"2018/empty.json": b""},
    )
    run("ingest", source_dir, "--output", tmp_path / "batch")
    run("stream-files", source_dir, tmp_path / "stream")
    for output in ("batch", "stream/records"):
        assert column(
            open_dataset(spark, str(tmp_path / output)), "application_number"
        ) == sorted(paths)
    assert column(
        open_dataset(spark, str(tmp_path / "stream/quarantine")), "file_path"
    ) == ["2018/empty.json"]

    run(
        "stream-archives",
        write_tree(tmp_path / "downloads", {"_new/2018.tar.gz": b""}),
        tmp_path / "archived",
    )
    assert column(
        open_dataset(spark, str(tmp_path / "archived/damaged")), "archive_path"
    ) == ["_new/2018.tar.gz"]


def test_reingests_resizes_and_republishes_corrected_year(run, result, tree, tmp_path):
    output_dir = tmp_path / "out"
    bucket_args = ("records.example", "--mount", tmp_path / "bucket")
    run("ingest", tree, "--output", output_dir)
    run("publish", output_dir, *bucket_args)
    write_tree(Path(tree), {"2018/c.json": document("2")})
    run("ingest", tree, "--output", output_dir, exit_code=1)
    run("ingest", tree, "--output", output_dir, "--replace")
    assert [
        row["rows_written"] for row in result("rightsize", output_dir / "2018.parquet")
    ] == [3]
    run("publish", output_dir, *bucket_args, exit_code=1)
    run("publish", output_dir, *bucket_args, "--replace")
    assert [
        (row["folder"], row["row_count"])
        for row in result("check", tmp_path / "bucket")
    ] == [("2018.parquet", 3)]


def test_check_reads_data_and_tolerates_corrupt_or_unusual_files(run, result, tmp_path):
    titles = pa.table({"title": [f"t{n}" for n in range(6000)]})
    files = {
        "2016.parquet/clock.parquet": parquet(
            pa.table({"at": pa.array([1], "time32[s]"), "n": pa.array([1], "u8")})
        ),
        "2017.parquet/_a.parquet": parquet(titles[:7]),
        "2018.parquet/damaged.parquet": make_parquet_with_corrupt_pages(titles),
        "2018.parquet/sound.parquet": parquet(titles[10:12]),
    }
    counts = sorted(
        (row["unreadable_files"], row["row_count"])
        for row in result("check", write_tree(tmp_path, files))
    )
    assert counts == [(0, 1), (0, 7), (1, 2)]
    stdout = run("check", tmp_path)
    assert "t4|" in stdout and "t5|" not in stdout and "t11|" in stdout
    assert "6002" in run("check", tmp_path, "--footers-only")


def test_inspect_includes_columns_from_all_files(result, tmp_path):
    files = {
        "a.parquet": {"title": ["x"]},
        "b.parquet": {"decision": ["ACCEPTED"], "application_number": ["1"]},
    }
    dataset_dir = write_tree(
        tmp_path, {name: parquet(pa.table(columns)) for name, columns in files.items()}
    )
    assert {"title", "decision", "application_number", "ACCEPTED"} <= {
        row["item"] for row in result("inspect", dataset_dir)
    }
    write_tree(tmp_path, {"c.parquet": parquet(pa.table({"decision": [b"REJECTED"]}))})
    assert "REJECTED" in {row["item"] for row in result("inspect", dataset_dir)}


def test_s3_committer_is_enabled_only_when_installed(spark, monkeypatch):
    committer = session.tune_session(spark.newSession()).conf.get(
        "fs.s3a.committer.name", None
    )
    assert (committer == "magic") == session.has_s3_committer(spark)
    monkeypatch.setattr(session, "has_s3_committer", lambda _: True)
    assert (
        session.get_session_defaults(spark).items()
        >= session.S3_COMMITTER_DEFAULTS.items()
    )


def test_commands_accept_parquet_tables_as_input(result, built_tables, tmp_path):
    tables_dir = built_tables["made_up"]
    files, deliveries, archives = (
        f"{tables_dir}/{n}.parquet"
        for n in ("raw_files", "file_deliveries", "year_archives")
    )
    assert_same_rows(
        result("archive-health", archives), brute_force.archive_health(tables_dir)
    )
    assert_same_rows(
        result("decision-changes", files, deliveries),
        brute_force.decision_changes(tables_dir),
    )
    assert_same_rows(
        result("validate-files", files, tmp_path / "q"),
        brute_force.file_status(tables_dir),
    )
    counters = result("stream-deliveries", "daily-counters", deliveries, tmp_path / "s")
    assert_same_rows(counters, brute_force.stream_daily_counters(tables_dir))


def test_audit_bucket_compares_local_files_with_listing(result, tmp_path):
    dataset_dir = write_tree(
        tmp_path / "2018.parquet", {"a.parquet": b"1", "b.parquet": b"2"}
    )
    keys = ["p/2018.parquet/a.parquet", "p/2018.parquet/b.parquet"]
    listing = {
        "object_key": keys,
        "size_bytes": [1, 1],
        "md5_hex": [hashlib.md5(b"1").hexdigest()] * 2,
    }
    pq.write_table(pa.table(listing), tmp_path / "listing")
    (row,) = result("audit-bucket", dataset_dir, tmp_path / "listing", "--prefix", "p")
    assert (row["identical"], row["differing"], row["in_sync"]) == (1, 1, False)


def test_commands_run_on_stored_dataset(run, result, tree, tmp_path):
    dataset_dir = tmp_path / "out"
    run("ingest", tree, "--output", dataset_dir, "--years", "all")
    assert [
        row["title"]
        for row in result("lookup", dataset_dir, "REJECTED", "--column", "decision")
    ] == ["again"]
    assert result("count-values", dataset_dir)[0] == {
        "application_number": "1",
        "row_count": 2,
    }
    assert {row["state"] for row in result("audit-load", tree, dataset_dir)} == {
        "agrees"
    }

    run("deduplicate", dataset_dir, tmp_path / "unique")
    run("validate", dataset_dir, tmp_path / "passed", tmp_path / "failed")
    assert [
        len(pq.read_table(tmp_path / name)) for name in ("unique", "passed", "failed")
    ] == [2, 1, 2]
    run("export-json", dataset_dir, tmp_path / "json", "--years", "2017")
    (jsonl_path,) = (tmp_path / "json").glob("*/part-*")
    assert json.loads(jsonl_path.read_text())["application_number"] == "8"

    run("save-number-filter", dataset_dir, tmp_path / "filter")
    assert [
        row["maybe_loaded"]
        for row in result("screen-numbers", tree, tmp_path / "filter")
    ] == [True, True]
    run("train", "section", dataset_dir, tmp_path / "model")
    assert len(result("predict", "section", dataset_dir, tmp_path / "model")) == 3


@pytest.mark.parametrize("name", FILE_REPORTS)
def test_every_file_report_runs_on_source_directory(result, tree, name):
    write_tree(Path(tree), {"2018/mistyped.json": document(title=1)})
    assert result("file-report", name, tree)


@pytest.mark.parametrize("name", DATASET_REPORTS)
def test_every_dataset_report_runs(result, built_tables, name):
    assert result(
        "report",
        name,
        f"{built_tables['made_up']}/applications.parquet",
        "--years",
        "2018",
    )


def test_dropped_fields_are_configurable(result, tree):
    (row,) = result(
        "drop-fields", tree, "--years", "2017", "--names", "main_cpc_label", "absent"
    )
    assert (row["fields_dropped"], row["field_names"]) == (
        1,
        ["application_number", "decision"],
    )


def test_inspect_handles_unexpected_schema(run, result, tmp_path, caplog):
    pq.write_table(
        pa.table({"odd.`id`": [1, 1, None], "copies": [1.5, None, None]}),
        tmp_path / "other",
    )
    assert {row["section"] for row in result("inspect", tmp_path / "other")} == {
        "size",
        "non_null",
    }
    assert (
        "no column decision" in caplog.text
        and "no column application_number" in caplog.text
    )
    assert "duplicate_id" in run(
        "inspect", tmp_path / "other", "--id-column", "odd.`id`"
    )


def test_reports_missing_inputs_without_writing_output(run, tmp_path, caplog):
    (tmp_path / "file").touch()
    run("inspect", tmp_path / "nowhere", exit_code=1)
    run("ingest-deduplicated", tmp_path / "nowhere", tmp_path / "out", exit_code=1)
    run(
        "publish",
        tmp_path / "file",
        "records.example",
        "--mount",
        tmp_path / "bucket",
        exit_code=1,
    )
    run("check", tmp_path / "nowhere")
    assert [path.name for path in tmp_path.iterdir()] == ["file"]
    assert caplog.text.count("does not exist") == 4 and "cannot list" in caplog.text
    run("check", write_tree(tmp_path / "empty", {}))
    assert "the listing is empty" in caplog.text


def test_module_entry_point_runs(tree, tmp_path):
    command = [
        sys.executable,
        "-m",
        "docketry",
        "ingest-deduplicated",
        tree,
        str(tmp_path / "out"),
    ]
    process = subprocess.run(
        command,
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert (
        process.returncode == 0
        and "2018: scanned 3, kept 2, filtered 1, written 1" in process.stderr
    )
