"""Tests that streaming jobs match single-batch results across multiple micro-batches, restarts and replays."""

import random
import threading
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from docketry.sources.catalog import TABLE_SCHEMAS
from docketry.sources.filesystem import Location
from docketry.streaming import ingest, monitors, sinks
from docketry.streaming.sinks import MicroBatch, StreamOutput
from docketry.streaming.sources import DirectoryWatcher, stream_table
from tests import brute_force, made_up
from tests.helpers import assert_same_rows, to_multiset, column, collect_rows


class FaultInjectingFeed:
    """Streams a table to a job in randomized micro-batches, injecting failures before and after commits."""

    def __init__(self, spark, folder, tables, name, job):
        self.spark, self.name, self.job = spark, name, job
        self.inbox = folder / "inbox"
        self.output = StreamOutput(str(folder / "output"))
        self.inbox.mkdir()
        rows = list(brute_force.table(tables, name))
        random.Random(3).shuffle(rows)
        self.pieces = [rows[start::4] for start in range(4)]

    def deliver(self):
        pq.write_table(
            made_up.make_arrow_table(self.name, self.pieces.pop()),
            self.inbox / f"{len(self.pieces)}.parquet",
        )

    def run(self):
        stream_df = stream_table(
            self.spark, str(self.inbox), TABLE_SCHEMAS[self.name], batch_bytes=1
        )
        self.job(stream_df, self.output).awaitTermination()

    def run_and_die(self, after_commit):
        original_rename = Location.rename_to

        def failing_rename(source, target):
            if after_commit:
                original_rename(source, target)
            raise RuntimeError("stopped by the test")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(Location, "rename_to", failing_rename)
            self.run()

    def finish_with_stops(self):
        for after_commit in (False, True):
            self.deliver()
            self.run_and_die(after_commit)
        while self.pieces:
            self.deliver()
        self.run()
        self.run()


@pytest.fixture
def feed(spark, tmp_path, built_tables, monkeypatch):
    monkeypatch.setattr(sinks, "MAX_LAYERS", 2)
    return lambda name, job: FaultInjectingFeed(
        spark, tmp_path, built_tables["made_up"], name, job
    )


@pytest.mark.parametrize(
    "job, result, expected",
    [
        (ingest.track_latest, ingest.stored_records, brute_force.stream_upsert_latest),
        (
            monitors.count_daily,
            monitors.daily_counters,
            brute_force.stream_daily_counters,
        ),
        (
            monitors.watch_duplicates,
            monitors.duplicate_report,
            brute_force.stream_duplicate_ids,
        ),
    ],
)
def test_delivery_streams_recover_from_failures(
    spark, settings, feed, built_tables, job, result, expected
):
    settings("spark.sql.session.timeZone", "America/Los_Angeles")
    stream = feed("file_deliveries", job)
    stream.finish_with_stops()
    assert_same_rows(
        collect_rows(result(spark, stream.output)), expected(built_tables["made_up"])
    )


def test_file_ingest_writes_records_and_quarantine_exactly_once(
    spark, feed, built_tables
):
    stream = feed("raw_files", ingest.ingest_files)
    stream.finish_with_stops()
    expected = brute_force.stream_ingest(built_tables["made_up"])
    assert_same_rows(
        collect_rows(ingest.stored_records(spark, stream.output)), expected
    )
    statuses = brute_force.file_status(built_tables["made_up"])
    invalid_paths = sorted(
        row["file_path"]
        for row in statuses
        if row["status"] not in ("kept", "decision")
    )
    assert (
        column(stream.output.table(spark, ingest.QUARANTINE_TABLE).read(), "file_path")
        == invalid_paths
    )


def test_archive_ingest_writes_records_and_corruption_reports_exactly_once(
    spark, feed, built_tables
):
    stream = feed("year_archives", ingest.ingest_archives)
    stream.finish_with_stops()
    expected = brute_force.stream_archive_ingest(built_tables["made_up"])
    assert_same_rows(
        collect_rows(ingest.stored_records(spark, stream.output)), expected
    )
    assert stream.output.table(spark, ingest.CORRUPT_TABLE).read().count() == 8


def test_ingest_first_seen_keeps_first_record_and_drops_later_duplicates(
    spark, feed, built_tables
):
    stream = feed("file_deliveries", ingest.ingest_first_seen)
    stream.deliver()
    stream.run()
    first_batch_rows = collect_rows(ingest.stored_records(spark, stream.output))
    stream.finish_with_stops()
    final_rows = collect_rows(ingest.stored_records(spark, stream.output))
    candidates = brute_force.kept(
        brute_force.table(built_tables["made_up"], "file_deliveries")
    )
    assert sorted(map(brute_force.year_and_number, final_rows)) == sorted(
        set(map(brute_force.year_and_number, candidates))
    )
    assert first_batch_rows and to_multiset(first_batch_rows) < to_multiset(final_rows)


def test_compaction_limits_folder_count_without_rewriting_large_folder(spark, tmp_path):
    def append_batch(batch_id, row_count):
        batch_df = spark.range(row_count).selectExpr("id", "'2018' AS data_year")
        MicroBatch(str(tmp_path), "query", batch_id).write("records", batch_df)
        return StreamOutput(str(tmp_path)).table(spark, "records")

    (large_folder,) = append_batch(0, 100_000).folders["2018"]
    for batch_id in range(1, 50):
        table = append_batch(batch_id, 1)
        assert len(table.folders["2018"]) <= sinks.MAX_LAYERS
    assert table.folders["2018"][0] == large_folder and table.read().count() == 100_049


def test_deduplication_uses_one_state_store_and_salts_only_placeholder_numbers(
    spark, tmp_path
):
    numbers = ["000000000", "real"] * 300
    rows = [
        made_up.make_delivery(n, f"2018/{n}.json", made_up.document(number))
        for n, number in enumerate(numbers)
    ]
    folder = made_up.write_tables(tmp_path, {"file_deliveries": rows})
    deliveries_df = stream_table(
        spark, f"{folder}/file_deliveries.parquet", TABLE_SCHEMAS["file_deliveries"]
    )
    output = StreamOutput(str(tmp_path / "output"))
    query = ingest.ingest_first_seen(deliveries_df, output)
    query.awaitTermination()
    state_df = spark.read.format("statestore").load(f"{output.folder}/_progress")
    key_counts = dict(state_df.groupBy("key.application_number").count().collect())
    assert (
        len(query.lastProgress.stateOperators) == key_counts["real"] == 1
        and key_counts["000000000"] > 100
    )
    assert column(ingest.stored_records(spark, output), "application_number") == [
        "000000000",
        "real",
    ]


def test_running_stream_ingests_hidden_file_added_after_start(spark, tmp_path):
    output = StreamOutput(str(tmp_path / "output"), "1 second")
    watcher = DirectoryWatcher(
        spark,
        made_up.write_tree(tmp_path / "tree", {}),
        ".json",
        str(tmp_path / "arrivals"),
    )
    query = ingest.ingest_files(watcher.stream(), output)
    made_up.write_tree(tmp_path / "tree", {"2018/.late.json": made_up.document()})
    watcher_thread = threading.Thread(
        target=watcher.feed, args=(query, output.interval)
    )
    watcher_thread.start()
    deadline = time.monotonic() + 120
    while (
        not output.table(spark, ingest.QUARANTINE_TABLE).version
        and time.monotonic() < deadline
    ):
        time.sleep(0.2)
    query.stop()
    watcher_thread.join()
    assert column(ingest.stored_records(spark, output), "file_path") == [
        "2018/.late.json"
    ]
