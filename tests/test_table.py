"""Tests for VersionedTable and the jobs that write to it."""

import pytest

from docketry.errors import ValidationError, MissingInput, OutputExistsError
from docketry.plans import update
from docketry.plans.ingest import ingest_resumably
from docketry.plans.refresh import refresh
from docketry.schema import STORED_FIELDS
from docketry.sources.filesystem import Location
from docketry.sources.table import TableLayout, VersionedTable
from tests.helpers import column, snapshot_file_stats
from tests.made_up import (
    make_delivery,
    document,
    make_files_df,
    make_df,
    make_stored_record,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = VersionedTable(spark, str(tmp_path / "table [1]"))
    seeded_table.write(
        make_df(
            spark,
            "applications",
            [
                make_stored_record("a", "2016"),
                make_stored_record("b", "2017"),
                make_stored_record("c", "2018"),
            ],
        )
    )
    return seeded_table


def reopened(table):
    return VersionedTable(table.spark, table.root.address)


def numbers(table):
    return column(reopened(table).read(), "application_number")


def crash_before_commit(job, root):
    original_rename = Location.rename_to

    def failing_rename(source, target):
        if target.address.startswith(root):
            raise SimulatedCrash
        original_rename(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Location, "rename_to", failing_rename)
        job()


def test_dataframe_keeps_its_snapshot_after_partition_overwrite(spark, table):
    snapshot_df = table.read()
    table.write(
        make_df(
            spark,
            "applications",
            [make_stored_record("d", "2018"), make_stored_record("e", "2017")],
        ),
        replacing=["2018", "2016"],
    )
    assert column(snapshot_df, "application_number") == ["a", "b", "c"]
    assert numbers(table) == ["b", "d", "e"]
    assert sorted(folder.rpartition("=")[2] for folder in table.unused_folders()) == [
        "2016",
        "2018",
    ]


def test_stale_writer_fails_on_commit_conflict(spark, table):
    stale_table = reopened(table)
    table.write(make_df(spark, "applications", [make_stored_record("d")]))
    with pytest.raises(OutputExistsError):
        stale_table.write(make_df(spark, "applications", [make_stored_record("e")]))
    assert numbers(table) == ["a", "b", "c", "d"]


def test_create_text_is_exclusive_when_both_writers_pass_existence_check(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Location, "require_new", lambda location: location)
    commit_file = Location(spark, str(tmp_path / "1.json"))
    commit_file.create_text("first")
    with pytest.raises(OutputExistsError):
        commit_file.create_text("second")
    assert commit_file.read_text() == "first"


def test_object_store_table_commits_without_rename(spark, table, monkeypatch):
    monkeypatch.setattr(Location, "on_object_store", lambda _: True)
    monkeypatch.setattr(
        Location, "rename_to", lambda *_: pytest.fail("a rename would not be exclusive")
    )
    table.write(make_df(spark, "applications", [make_stored_record("d")]))
    assert numbers(table) == ["a", "b", "c", "d"]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, table):
    table.write(spark.sql("SELECT '2018' AS data_year, 1 AS extra"))
    assert column(reopened(table).read(["2018"]), "extra") == [1, None]
    with pytest.raises(ValidationError, match="title"):
        table.write(spark.sql("SELECT '2018' AS data_year, 1 AS title"))


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(MissingInput):
        VersionedTable(spark, str(tmp_path)).read()


def test_compaction_merges_layers_and_preserves_rows(spark, table):
    table.write(make_df(spark, "applications", [make_stored_record("c")]))
    table.compact()
    assert numbers(table) == ["a", "b", "c", "c"]
    assert len(table.read(["2018"]).inputFiles()) == 1


def test_keyed_table_returns_latest_row_per_key_before_and_after_compaction(
    spark, tmp_path
):
    keyed_table = VersionedTable(
        spark,
        str(tmp_path),
        TableLayout(key=["application_number"], newest_by=["title"]),
    )
    for rows in (
        [make_stored_record("a", title="2"), make_stored_record("b", title="3")],
        [make_stored_record("a", title="1"), make_stored_record("b", title="4")],
    ):
        keyed_table.write(make_df(spark, "applications", rows))
    assert column(reopened(keyed_table).read(), "title") == ["2", "4"]
    reopened(keyed_table).compact()
    assert column(reopened(keyed_table).read(), "title") == ["2", "4"]


def test_reload_rejects_refreshed_table_and_refresh_rejects_plain_table(
    spark, table, tmp_path
):
    files_df = make_files_df(spark, {"2018/a.json": document()})
    refreshed_table = VersionedTable(spark, str(tmp_path / "r"))
    refresh(refreshed_table, files_df)
    with pytest.raises(ValidationError, match="bookkeeping"):
        update.reload_year(refreshed_table, files_df)
    with pytest.raises(ValidationError, match="wasn't built by a refresh"):
        refresh(table, files_df)


def test_reload_year_leaves_other_partitions_unchanged(spark, table, caplog):
    files_df = make_files_df(
        spark,
        {
            "2018/d.json": document("d"),
            "2017/e.json": b"",
            "20180/f.json": document("f"),
        },
    )
    other_year_files = table.read(["2016", "2017"]).inputFiles()
    stats_before = snapshot_file_stats(table.root.address)
    for year in ("2018", "2018", "2017"):
        update.reload_year(table, files_df, year)
    assert numbers(table) == ["a", "b", "d"]
    assert table.read(["2016", "2017"]).inputFiles() == other_year_files
    assert snapshot_file_stats(table.root.address).items() >= stats_before.items()
    assert "2017 has no kept file" in caplog.text


def test_upsert_is_atomic_and_idempotent(spark, table, tmp_path):
    release = {
        "2018/b.json": document("b"),
        "2019/d.json": document("d"),
        "2018/x.json": document("000000000"),
    }
    files_df = make_files_df(spark, release)
    untouched_folders = table.folders["2016"]
    quarantine_table = VersionedTable(spark, str(tmp_path / "aside"))
    crash_before_commit(
        lambda: update.upsert(table, files_df, quarantine_table), table.root.address
    )
    assert column(reopened(table).read(), "data_year") == ["2016", "2017", "2018"]

    for _ in range(2):
        update.upsert(table, files_df, quarantine_table)
        assert numbers(table) == ["a", "b", "c", "d"]
        assert column(table.read(), "data_year") == ["2016", "2018", "2018", "2019"]
        assert column(quarantine_table.read(), "file_path") == ["2018/x.json"]
    assert table.folders["2016"] == untouched_folders
    assert tuple(table.read().columns) == STORED_FIELDS


@pytest.mark.parametrize("year", ["2018", "a b=%41+[1]"])
def test_single_row_upsert_rewrites_only_affected_file(spark, settings, tmp_path, year):
    settings("spark.sql.files.maxRecordsPerFile", "10")
    table = VersionedTable(spark, str(tmp_path / "table"))
    table.write(
        make_df(
            spark, "applications", [make_stored_record(str(n), year) for n in range(40)]
        )
    )
    files_before = set(table.read().inputFiles())
    files_df = make_files_df(spark, {f"{year}/7.json": document("7", title="new")})
    update.upsert(table, files_df, VersionedTable(spark, str(tmp_path / "aside")))
    assert column(reopened(table).read(), "title") == ["new", *[None] * 39]
    assert (
        len(files_before & set(table.read().inputFiles())),
        len(table.unused_folders()),
    ) == (3, 1)


def test_single_row_refresh_rewrites_only_affected_file(spark, settings, tmp_path):
    settings("spark.sql.files.maxRecordsPerFile", "10")
    table = VersionedTable(spark, str(tmp_path))
    refresh(
        table,
        make_files_df(spark, {f"2018/{n}.json": document(str(n)) for n in range(40)}),
    )
    files_before = set(table.read().inputFiles())
    refresh(
        table,
        make_df(
            spark,
            "file_deliveries",
            [make_delivery(1, "2018/7.json", document("7", title="new"))],
        ),
    )
    assert column(reopened(table).records(), "title") == ["new", *[None] * 39]
    assert (len(files_before), len(files_before & set(table.read().inputFiles()))) == (
        4,
        3,
    )


def test_append_new_is_idempotent_and_preserves_existing_files(spark, table, caplog):
    files_df = make_files_df(
        spark, {f"2018/{number}.json": document(number) for number in ("b", "c", None)}
    )
    files_before = set(table.read().inputFiles())
    assert column(update.append_new(table, files_df), "application_number") == ["", "b"]
    assert "appended 2 records, skipped 1" in caplog.text
    assert update.append_new(table, files_df).count() == 0
    assert numbers(table) == ["", "a", "b", "b", "c"]
    assert files_before < set(table.read().inputFiles())


def test_refresh_promotes_duplicate_when_current_record_is_withdrawn(spark, tmp_path):
    def apply_deliveries(*rows):
        refresh(table, make_df(spark, "file_deliveries", list(rows)))
        return column(reopened(table).records(), "file_path")

    table = VersionedTable(spark, str(tmp_path))
    refresh(
        table,
        make_files_df(spark, {"2018/a.json": document(), "2018/b.json": document()}),
    )
    withdrawal = make_delivery(2, "2018/a.json", document(decision="PENDING"), hours=5)
    assert apply_deliveries(withdrawal) == ["2018/b.json"]

    stats_before = snapshot_file_stats(tmp_path)
    assert apply_deliveries(
        withdrawal, make_delivery(9, "2018/a.json", document(), hours=4)
    ) == ["2018/b.json"]
    assert snapshot_file_stats(tmp_path) == stats_before
    assert apply_deliveries(make_delivery(3, "2018/b.json", None)) == []


def test_interrupted_ingest_resumes_without_reprocessing_or_duplicates(spark, tmp_path):
    def run_ingest(**limits):
        return ingest_resumably(
            files_df, VersionedTable(spark, str(tmp_path)), years_per_commit=2, **limits
        )

    content_by_year = {
        "2014": b"",
        "2015": document(),
        "2016": document(),
        "2017": document(),
        "2018": document(),
    }
    files_df = make_files_df(
        spark, {f"{year}/a.json": content for year, content in content_by_year.items()}
    )
    assert run_ingest(max_commits=1) == ["2016", "2017", "2018"]
    crash_before_commit(run_ingest, str(tmp_path))
    partial_table = VersionedTable(spark, str(tmp_path))
    assert (
        column(partial_table.read(), "data_year") == ["2015"]
        and partial_table.unused_folders()
    )

    assert run_ingest() == []
    assert column(reopened(partial_table).read(), "data_year") == [
        "2015",
        "2016",
        "2017",
        "2018",
    ]
    assert reopened(partial_table).folders.items() >= partial_table.folders.items()
    stats_before = snapshot_file_stats(tmp_path)
    assert run_ingest() == [] and snapshot_file_stats(tmp_path) == stats_before
