"""Tests for reading and writing directory trees, archives, data files and datasets. Corrupt inputs are synthetic."""

import hashlib
import os
import sys
from importlib.machinery import ModuleSpec
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import fs

from docketry.errors import MissingInput, OutputExistsError
from docketry.plans.ingest import VERBATIM
from docketry.schema import INVENTOR_FIELDS, RECORD_FIELDS
from docketry.sources import blobs, tree
from docketry.sources.archives import list_archives, scan_archives
from docketry.sources.bucket import Bucket
from docketry.sources.data_files import read_footers, scan_data_files
from docketry.sources.datasets import Datasets, open_dataset
from docketry.sources.filesystem import to_spark_uri
from docketry.sources.table import VersionedTable
from docketry.sources.tree import list_files, list_years, with_file_bytes
from tests import made_up
from tests.helpers import (
    assert_same_rows,
    column,
    read_folder_contents,
    get_executed_plan,
    collect_rows,
)
from tests.made_up import (
    make_files_df,
    make_df,
    parquet,
    make_stored_record,
    write_tree,
)

EDGE_CASE_TREE = {
    "2018/a.json": b"1",
    "2018/_b.json": b"2",
    "2018/.hidden/.c.json": b"3",
    "2018/empty.json": b"",
    "2018/x/y/z/é [1] %41+*:.json": b"4",
    "2018/set.json/inner.json": b"5",
    "2017/d.json": b"6",
}


@pytest.fixture(params=[1, tree.SMALL_TREE_ENTRIES], ids=["by executors", "at once"])
def either_walk(request, monkeypatch):
    monkeypatch.setattr(tree, "SMALL_TREE_ENTRIES", request.param)


@pytest.mark.usefixtures("either_walk")
def test_reads_hidden_empty_and_special_character_files(spark, tmp_path):
    root = write_tree(
        tmp_path / "a [b] %20",
        EDGE_CASE_TREE | {"2018/e.JSON": b"", "2018/set.json/f.txt": b""},
    )
    assert {
        row.file_path: row.file_bytes
        for row in with_file_bytes(list_years(spark, root)).collect()
    } == EDGE_CASE_TREE


def test_list_years_returns_only_requested_years(spark, tmp_path, caplog):
    assert column(
        list_years(spark, write_tree(tmp_path, EDGE_CASE_TREE), ["2017", "1999"]),
        "file_path",
    ) == ["2017/d.json"]
    assert "no folder for the year 1999" in caplog.text
    with pytest.raises(MissingInput):
        list_years(spark, str(tmp_path / "nowhere"))


@pytest.mark.usefixtures("either_walk")
def test_dangling_symlink_reads_as_null_and_directory_symlink_is_not_followed(
    spark, tmp_path
):
    root = write_tree(tmp_path, {"2018/a.json": b"1"})
    os.symlink("nowhere", tmp_path / "2018/dangling.json")
    os.symlink(tmp_path, tmp_path / "2018/loop")
    bytes_by_path = {
        row.file_path: row.file_bytes
        for row in with_file_bytes(list_years(spark, root)).collect()
    }
    assert bytes_by_path == {"2018/a.json": b"1", "2018/dangling.json": None}
    assert column(list_years(spark, root), "size_bytes") == [1, None]


def test_ingest_reads_each_file_once_and_path_only_query_prunes_read_udf(
    spark, tmp_path
):
    files_df = list_years(spark, write_tree(tmp_path, {"2018/a.json": b"1"}))
    assert get_executed_plan(VERBATIM.apply(files_df)).count("_read_all(") == 1
    assert "ArrowEvalPython" not in get_executed_plan(
        with_file_bytes(files_df).select("file_path")
    )


@pytest.mark.usefixtures("either_walk")
def test_partitions_are_sized_by_bytes_and_file_open_cost(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    root = write_tree(
        tmp_path,
        {f"2018/{n}.json": bytes(tree.OPEN_COST_BYTES) for n in range(15 * cores)},
    )
    assert list_files(spark, root).rdd.getNumPartitions() == cores
    partition_sizes = (
        list_files(spark, root, task_bytes=10 * tree.OPEN_COST_BYTES)
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert (
        len(partition_sizes) == 3 * cores
        and max(partition_sizes) - min(partition_sizes) <= cores
    )


def test_large_s3_listing_is_paginated_and_split_across_tasks(monkeypatch):
    names = sorted(
        [
            *(f"{n * 37:09}.json" for n in range(5000)),
            "000001/",
            "000090000/",
            ".hidden",
            "é.json",
            "~",
        ]
    )

    def paginate(**request):
        """Fake the S3 paginator by yielding pages of synthetic objects."""
        keys = [
            key
            for key in (request["Prefix"] + name for name in names)
            if key > request["StartAfter"]
        ]
        for page in (keys[start : start + 30] for start in range(0, len(keys), 30)):
            files = [
                {"Key": key, "Size": 1, "LastModified": made_up.START_TIME}
                for key in page
                if not key.endswith("/")
            ]
            yield {
                "Contents": files,
                "CommonPrefixes": [
                    {"Prefix": key} for key in page if key.endswith("/")
                ],
            }

    client = SimpleNamespace(get_paginator=lambda _: SimpleNamespace(paginate=paginate))
    fake_boto3 = SimpleNamespace(
        client=lambda _: client, __spec__=ModuleSpec("boto3", None)
    )
    monkeypatch.setitem(sys.modules, "boto3", fake_boto3)
    listed_paths, ranges, levels = [], [("", None)], 0
    while ranges:
        tasks = [
            list(
                tree._list_entries("2018", *bounds, "s3a://records.example/in", "", 100)
            )
            for bounds in ranges
        ]
        assert all(
            sum(entry[0] != "2018" for entry in entries) <= 100 for entries in tasks
        )
        listed_paths += [
            entry[0] for entries in tasks for entry in entries if entry[0] != "2018"
        ]
        ranges, levels = [
            entry[3:] for entries in tasks for entry in entries if entry[0] == "2018"
        ], levels + 1
    assert (
        sorted(listed_paths) == sorted(f"2018/{name.rstrip('/')}" for name in names)
        and levels <= 6
    )


def test_archives_scan_identically_from_folder_and_binary_column(spark, tmp_path):
    rows = made_up.tables()["year_archives"]
    folder = write_tree(
        tmp_path, {row["archive_path"]: row["archive_bytes"] for row in rows}
    )
    expected_df = scan_archives(make_df(spark, "year_archives", rows))
    assert_same_rows(
        collect_rows(scan_archives(list_archives(spark, folder))),
        collect_rows(expected_df),
    )
    assert list_archives(spark, folder, ["2016"]).count() == 2


@pytest.mark.parametrize("reader", [scan_data_files, read_footers])
def test_data_files_read_identically_from_folder_and_binary_column(
    spark, tmp_path, reader
):
    rows = made_up.tables()["dataset_files"]
    folder = write_tree(tmp_path, {row["file_path"]: row["file_bytes"] for row in rows})
    assert_same_rows(
        collect_rows(reader(list_files(spark, folder))),
        collect_rows(reader(make_df(spark, "dataset_files", rows))),
    )


def test_mismatched_column_types_are_reported_and_conformed_to_schema(spark):
    inventors = [
        [{"inventor_state": "CA", "inventor_city": b"X", "age": 3}, None],
        None,
    ]
    columns = {
        "examiner_id": [7, None],
        "cpc_labels": ["A", "B"],
        "inventor_list": inventors,
    }
    files_df = make_files_df(spark, {"d/a.parquet": parquet(pa.table(columns))})
    assert sorted(read_footers(files_df).first().retyped_columns) == sorted(columns)
    expected_inventor = dict.fromkeys(INVENTOR_FIELDS) | {
        "inventor_state": "CA",
        "inventor_city": "X",
    }
    assert collect_rows(scan_data_files(files_df).select(*columns)) == [
        {
            "examiner_id": "7",
            "cpc_labels": None,
            "inventor_list": [expected_inventor, None],
        },
        dict.fromkeys(columns),
    ]


def test_file_with_valid_footer_and_corrupt_pages_yields_only_an_error_row(spark):
    content = made_up.make_parquet_with_corrupt_pages(
        pa.table({"title": [f"t{n}" for n in range(6000)]})
    )
    files_df = make_files_df(spark, {"d/a.parquet": content})
    assert [row.damage is not None for row in scan_data_files(files_df).collect()] == [
        True
    ]
    assert read_footers(files_df, decode_pages=True).first().damage is not None


@pytest.mark.parametrize("budget", [2, 100])
def test_late_decode_failure_yields_no_partial_output(budget):
    def decode_truncated_file():
        yield from range(10)
        raise EOFError

    assert list(
        blobs.decode_all_or_nothing(lambda: iter(range(10)), lambda _: 1, budget)
    ) == list(range(10))
    with pytest.raises(EOFError):
        blobs.decode_all_or_nothing(decode_truncated_file, lambda _: 1, budget)


def test_storage_error_fails_job_instead_of_being_reported_as_corruption(
    spark, tmp_path
):
    archives_df = spark.createDataFrame(
        [("2018.tar.gz", f"file:{tmp_path}/gone")], ["archive_path", "archive_uri"]
    )
    with pytest.raises(Exception, match="cannot read"):
        scan_archives(archives_df).collect()


def test_blob_io_uses_arrow_filesystem_for_object_stores(tmp_path, monkeypatch):
    store = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setitem(
        blobs._filesystem_cache, "s3://records.example", (store, "records.example")
    )
    uri = "s3a://records.example/a b/c.gz"
    assert blobs.put(b"abc", uri) == hashlib.sha256(b"abc").hexdigest()
    assert read_folder_contents(tmp_path) == {"records.example/a b/c.gz": b"abc"}
    assert [entry[:3] for entry in blobs.list_folder("s3a://records.example/a b")] == [
        ("c.gz", False, 3)
    ]
    assert (blobs.read_or_none(uri), blobs.read_or_none(f"{uri}x")) == (b"abc", None)


@pytest.mark.parametrize(
    "prefix, keys", [("", ""), ("/", ""), ("a", "a/"), ("a/", "a/"), ("/a/b/", "a/b/")]
)
def test_bucket_normalizes_prefix(prefix, keys):
    assert (
        Bucket("records.example", prefix).public_prefix
        == f"s3://records.example/{keys}"
    )
    assert Bucket("records.example", prefix).folder == f"s3://records.example/{keys}"
    assert Bucket("records.example", prefix, "/mnt/b/").folder == f"/mnt/b/{keys}"


def test_s3_scheme_is_case_insensitive():
    assert to_spark_uri("s3://b/K") == to_spark_uri("S3://b/K") == "s3a://b/K"
    assert to_spark_uri("out/s3://b") == "out/s3://b"


@pytest.mark.parametrize("writer", [Datasets.write, Datasets.write_in_place])
def test_arbitrary_partition_values_get_separate_folders_under_root(
    spark, tmp_path, writer
):
    years = ["2018", "007", "", "..", "../up", "a:b", "(x)", "_h", "[1] %41+"]
    rows = [make_stored_record(year=year) for year in years]
    datasets = Datasets(spark, str(tmp_path / "out [1]"))
    writer(datasets, make_df(spark, "applications", rows), [*years, "1999"])
    assert (
        os.listdir(tmp_path) == ["out [1]"]
        and len(os.listdir(tmp_path / "out [1]")) == len(years) + 1
    )
    assert sorted(datasets.values()) == sorted([*years, "1999"])
    assert_same_rows(collect_rows(datasets.read()), rows)
    assert (
        tuple(pq.read_table(tmp_path / "out [1]/1999.parquet").column_names)
        == RECORD_FIELDS
    )


def test_existing_dataset_is_not_overwritten(spark, tmp_path):
    datasets = Datasets(spark, str(tmp_path))
    datasets.write(make_df(spark, "applications", [make_stored_record("old")]))
    contents_before = read_folder_contents(tmp_path)
    with pytest.raises(OutputExistsError):
        datasets.write(
            make_df(
                spark,
                "applications",
                [make_stored_record("new", "2017"), make_stored_record("new")],
            )
        )
    assert read_folder_contents(tmp_path) == contents_before


def test_reading_one_year_prunes_other_partitions(spark, tmp_path):
    datasets = Datasets(spark, str(tmp_path))
    datasets.write(
        make_df(
            spark,
            "applications",
            [make_stored_record(year="2017"), make_stored_record(year="2018")],
        )
    )
    assert {
        path.split("/")[-2] for path in datasets.read(["2018", "1999"]).inputFiles()
    } == {"2018.parquet"}


def test_open_dataset_returns_same_rows_for_every_layout(spark, tmp_path):
    rows = [make_stored_record(year="2017"), make_stored_record(year="2018")]
    records_df = make_df(spark, "applications", rows)
    pq.write_table(made_up.make_arrow_table("applications", rows), tmp_path / "file")
    records_df.write.parquet(str(tmp_path / "folder"))
    records_df.write.partitionBy("data_year").parquet(str(tmp_path / "partitioned"))
    Datasets(spark, str(tmp_path / "yearly")).write(records_df)
    VersionedTable(spark, str(tmp_path / "table")).write(records_df)
    for layout in tmp_path.iterdir():
        assert_same_rows(collect_rows(open_dataset(spark, str(layout))), rows)
        assert_same_rows(
            collect_rows(open_dataset(spark, str(layout), ["2018"])), rows[1:]
        )
    assert_same_rows(
        collect_rows(open_dataset(spark, str(tmp_path / "yearly/2018.parquet"))),
        rows[1:],
    )
