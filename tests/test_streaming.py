"""Tests for streaming restarts and failures. Job output is compared with SQL in test_queries_match_sql."""

import os
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from gatetally import schemas
from gatetally.functions.clock import AUDIT_INTERVAL, DAY, WEEK
from gatetally.plans.warehouse import COUNTS, Warehouse
from gatetally.session import create_unsorted_writer
from gatetally.sources.store import TableStore
from gatetally.sources.tables import create_small_df
from gatetally.streaming import files
from gatetally.streaming import readings as jobs
from gatetally.streaming.counts import STATION_WINDOWS, track_station_windows
from gatetally.streaming.files import watch_folder
from gatetally.streaming.replay import replay_table, assign_shuffled_batches
from gatetally.streaming.sink import start
from tests.builders import (
    file_date,
    file_name,
    format_modern_line,
    create_readings_df,
    parse_series,
    create_stations_df,
    write_weekly_files,
)
from tests.compare import collect_sorted_rows
from tests.costs import collect_stage_metrics

WEEKLY_SERIES = ("@0 1:100/0 2:110/1", "@7 3:130/2 4:160/3")


def add_batch_and_run(spark, base_dir, job, series_spec: str = "") -> TableStore:
    """Append one device's readings to the input directory and run the job on all available data."""
    input_dir = str(base_dir / "inbox")
    root = str(base_dir / "tables")
    if series_spec:
        create_readings_df(spark, {"00": series_spec}).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
    job(
        spark.readStream.schema(schemas.READINGS).parquet(input_dir), root
    ).awaitTermination()
    return TableStore(spark, root)


def inject_batch_failure(monkeypatch, after_commit: bool) -> None:
    """Make the next micro-batch fail just before or just after its tables are committed."""
    original_commit = TableStore.commit

    def fail_on_commit(store: TableStore) -> None:
        monkeypatch.undo()
        if after_commit:
            original_commit(store)
        raise OSError("power cut")

    monkeypatch.setattr(TableStore, "commit", fail_on_commit)


def run_with_batch_failure(
    spark, base_dir, monkeypatch, job, after_commit: bool, batches=None
) -> TableStore:
    """Process two batches (two weeks of readings by default), failing the second once and then restarting."""
    first_df, second_df = batches or (
        create_readings_df(spark, {"00": week}) for week in WEEKLY_SERIES
    )
    input_dir = str(base_dir / "inbox")
    root = str(base_dir / "tables")

    def run_job() -> None:
        job(
            spark.readStream.schema(first_df.schema).parquet(input_dir), root
        ).awaitTermination()

    first_df.write.parquet(input_dir)
    run_job()
    second_df.write.mode("append").parquet(input_dir)
    inject_batch_failure(monkeypatch, after_commit)
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_job()
    run_job()
    store = TableStore(spark, root)
    assert store.version == 2
    return store


@pytest.fixture(params=[False, True], ids=["before the commit", "after the commit"])
def crashing(request, spark, tmp_path, monkeypatch):
    return lambda job, batches=None: run_with_batch_failure(
        spark, tmp_path, monkeypatch, job, request.param, batches
    )


def test_appended_counts_recover_after_crash(crashing):
    counts = collect_sorted_rows(
        crashing(jobs.decumulate).read(jobs.INTERVAL_COUNTS),
        "file_date",
        "ts",
        "entries",
        "exits",
    )
    assert counts == parse_series("@0 2:10/1 @7 3:20/1 4:30/1")


def test_aggregated_state_recovers_after_crash(crashing):
    assert collect_sorted_rows(
        jobs.read_latest_readings(crashing(jobs.track_latest)),
        "entry_counter",
        "reading_count",
    ) == [(160, 4)]


def test_sessions_recover_after_crash(crashing):
    assert collect_sorted_rows(
        jobs.read_sessions(crashing(jobs.track_sessions)),
        "start_ts",
        "end_ts",
        "reading_count",
    ) == [(1, 4, 4)]


def test_deduplication_recovers_after_crash(crashing):
    assert collect_sorted_rows(
        crashing(jobs.deduplicate).read(jobs.DISTINCT_READINGS), "ts"
    ) == [(1,), (2,), (3,), (4,)]


def test_station_windows_recover_after_crash(spark, crashing):
    devices_df = create_small_df(spark, [(5, 0, "00")], schemas.DEVICES)
    stations_df = create_stations_df(spark, [(1, 1)])
    batches = [
        create_small_df(
            spark, [(n, 5, 9, None, n, 0, file_date(0))], schemas.TURNSTILE_COUNTS
        )
        for n in (10, 20)
    ]
    store = crashing(
        lambda stream, root: track_station_windows(
            stream, devices_df, stations_df, root
        ),
        batches,
    )
    assert (
        collect_sorted_rows(store.read(STATION_WINDOWS), "entries", "count_rows")
        == [(30, 2)] * 6
    )


def test_feed_parsing_recovers_after_crash(spark, crashing):
    name = file_name(file_date(0))
    line_batches = [
        [(name, i, format_modern_line("00", i, 0, 0)), (name, i + 1, "made-up junk")]
        for i in (1, 3)
    ]
    store = crashing(
        files.parse_feed,
        [create_small_df(spark, rows, schemas.WEEKLY_LINES) for rows in line_batches],
    )
    assert collect_sorted_rows(store.read(files.FEED_READINGS), "line_no") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(store.read(files.FEED_REJECTS), "line_no") == [
        (2,),
        (4,),
    ]


def test_pending_file_queue_recovers_after_crash(spark, crashing):
    names = [file_name(file_date(days)) for days in (0, 7)]
    landed_df = create_small_df(spark, [], schemas.LANDED_FILES)
    pages = [
        create_small_df(
            spark, [(i, "u/", None, f"<a href={names[i]}>")], schemas.INDEX_PAGES
        )
        for i in (0, 1)
    ]
    store = crashing(
        lambda stream, root: files.queue_pending_files(stream, landed_df, root), pages
    )
    assert collect_sorted_rows(store.read(files.PENDING_FILES), "file_name") == list(
        zip(names)
    )


@pytest.mark.parametrize("after_commit", [False, True])
def test_watch_folder_recovers_after_crash(spark, tmp_path, monkeypatch, after_commit):
    input_dir = tmp_path / "files"
    warehouse_dir = str(tmp_path / "warehouse")
    write_weekly_files(input_dir, {"00": " ".join(WEEKLY_SERIES)})
    inject_batch_failure(monkeypatch, after_commit)
    with pytest.raises(StreamingQueryException, match="power cut"):
        watch_folder(spark, str(input_dir), warehouse_dir).awaitTermination()
    watch_folder(spark, str(input_dir), warehouse_dir).awaitTermination()
    counts = collect_sorted_rows(
        Warehouse(spark, warehouse_dir).read(COUNTS),
        "file_date",
        "ts",
        "entries",
        "exits",
    )
    assert counts == parse_series("@0 2:10/1 @7 3:20/1 4:30/1")


def test_latest_readings_are_appended_until_compaction(spark, tmp_path):
    job = partial(jobs.track_latest, compact_after=2)
    first, second, third = (
        add_batch_and_run(spark, tmp_path, job, spec)
        for spec in (*reversed(WEEKLY_SERIES), "@0 9:1/1")
    )
    assert set(first.paths(jobs.LATEST_CHANGES)) < set(
        second.paths(jobs.LATEST_CHANGES)
    )
    assert third.read(jobs.LATEST_CHANGES).count() == 1
    latest = collect_sorted_rows(
        jobs.read_latest_readings(third),
        "entry_counter",
        "first_file_date",
        "reading_count",
    )
    assert latest == [(160, file_date(0), 5)]


def test_late_reading_merges_sessions_across_weeks_and_rewrites_only_its_partition(
    spark, tmp_path
):
    before_merge = add_batch_and_run(
        spark,
        tmp_path,
        jobs.track_sessions,
        f"@0 {WEEK - 21600}:0/0 {WEEK + 21600}:0/0",
    )
    after_merge = add_batch_and_run(
        spark, tmp_path, jobs.track_sessions, f"@7 {WEEK}:0/0"
    )
    assert jobs.read_sessions(before_merge).count() == 2
    assert collect_sorted_rows(
        jobs.read_sessions(after_merge), "start_ts", "end_ts", "reading_count"
    ) == [(WEEK - 21600, WEEK + 21600, 3)]
    assert (
        after_merge.paths(jobs.PARTIAL_SESSIONS, [0])
        == before_merge.paths(jobs.PARTIAL_SESSIONS, [0])
        != []
    )


def test_decumulate_fails_on_out_of_order_file(spark, tmp_path):
    add_batch_and_run(spark, tmp_path, jobs.decumulate, "@7 3:130/2")
    with pytest.raises(StreamingQueryException, match="arrived after file 2018-01-13"):
        add_batch_and_run(spark, tmp_path, jobs.decumulate, "@0 1:100/0")


def test_late_reading_merges_two_sessions(spark, tmp_path):
    before_merge = add_batch_and_run(
        spark, tmp_path, jobs.track_sessions, "@0 0:0/0 43200:0/0 64801:0/0"
    )
    after_merge = add_batch_and_run(
        spark, tmp_path, jobs.track_sessions, "@7 21600:0/0"
    )
    assert jobs.read_sessions(before_merge).count() == 3
    sessions = collect_sorted_rows(
        jobs.read_sessions(after_merge), "start_ts", "end_ts", "reading_count"
    )
    assert sessions == [(0, 43200, 3), (64801, 64801, 1)]


def test_watch_folder_ingests_late_file_with_old_modification_time(spark, tmp_path):
    input_dir = tmp_path / "files"
    warehouse_dir = str(tmp_path / "warehouse")
    write_weekly_files(input_dir, {"00": "@7 3:130/2 4:160/3"})
    write_weekly_files(input_dir / "old", {"00": "@14 5:170/4"})
    watch_folder(spark, str(input_dir), warehouse_dir).awaitTermination()

    write_weekly_files(input_dir, {"00": "@0 2:110/1"})
    os.utime(input_dir / file_name(file_date(0)), (1, 1))
    watch_folder(spark, str(input_dir), warehouse_dir).awaitTermination()

    counts = collect_sorted_rows(
        Warehouse(spark, warehouse_dir).read(COUNTS),
        "file_date",
        "ts",
        "entries",
        "exits",
    )
    assert counts == parse_series("@7 3:20/1 4:30/1")


def test_replay_splits_table_into_batches_without_buffering(spark):
    stages = collect_stage_metrics(
        spark,
        lambda: replay_table(spark.range(1000), assign_shuffled_batches("id"), Mock()),
    )
    assert [(stage.rows_written, stage.memory_bytes) for stage in stages] == [(1000, 0)]


def test_counts_are_not_shuffled_once_per_window(spark):
    devices_df = create_small_df(spark, [(5, 0, "00")], schemas.DEVICES)
    stations_df = create_stations_df(spark, [(1, 1)])
    rows = [
        (day, 5, day * DAY + AUDIT_INTERVAL, None, day, 0, file_date(0))
        for day in range(30)
    ]
    counts_df = create_small_df(spark, rows, schemas.TURNSTILE_COUNTS)
    stores = []

    def start_job(stream, root):
        return track_station_windows(stream, devices_df, stations_df, root)

    stages = collect_stage_metrics(
        spark,
        lambda: stores.append(
            replay_table(counts_df, assign_shuffled_batches("device_id"), start_job)
        ),
    )
    assert max(stage.rows_shuffled for stage in stages) < 2 * len(rows)
    assert collect_sorted_rows(
        stores[0].read(STATION_WINDOWS), "window_start", "entries"
    ) == [
        (day * DAY + offset * AUDIT_INTERVAL, day)
        for day in range(30)
        for offset in range(-4, 2)
    ]


def test_deduplication_shuffles_new_and_stored_readings_once(spark, tmp_path):
    def format_readings(*timestamps: int) -> str:
        return "@0 " + " ".join(f"{ts}:{ts}/0" for ts in timestamps)

    add_batch_and_run(spark, tmp_path, jobs.deduplicate, format_readings(*range(10)))
    stages = collect_stage_metrics(
        spark,
        lambda: add_batch_and_run(
            spark, tmp_path, jobs.deduplicate, format_readings(*range(5, 100), 99)
        ),
    )
    num_stored, num_incoming, num_periods = 10, 96, 1
    assert (
        sum(stage.rows_shuffled for stage in stages)
        <= num_stored + num_incoming + num_periods
    )
    deduplicated_df = TableStore(spark, str(tmp_path / "tables")).read(
        jobs.DISTINCT_READINGS
    )
    assert collect_sorted_rows(deduplicated_df, "ts") == [(ts,) for ts in range(100)]


def test_replay_splits_large_batch_into_multiple_files(spark, monkeypatch):
    monkeypatch.setattr("gatetally.streaming.replay._ROWS_PER_FILE", 10)
    file_row_counts = []

    def start_job(stream, root):
        def record_row_counts(batch_df, _):
            file_row_counts.extend(
                collect_sorted_rows(batch_df.groupBy("file_path").count(), "count")
            )

        return start(
            stream.select("_metadata.file_path").writeStream.foreachBatch(
                record_row_counts
            ),
            root,
            None,
        )

    replay_table(spark.range(25, numPartitions=1), lit(0), start_job)
    assert file_row_counts == [(5,), (10,), (10,)]


def test_unsorted_writer_inherits_session_config_without_modifying_it(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "gzip")
    writer = create_unsorted_writer(session.range(2).withColumn("part", col("id")))
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    writer.partitionBy("part").parquet(str(tmp_path / "rows"))
    assert len(list(tmp_path.rglob("part-*.gz.parquet"))) == 2


def test_unsorted_writer_ignores_static_config(spark, tmp_path):
    session = spark.newSession()
    # Mimic how ``getOrCreate`` applies its config options to an already running session.
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "777m"
    )
    create_unsorted_writer(session.range(3)).parquet(str(tmp_path / "rows"))
    assert sorted(
        row.id for row in spark.read.parquet(str(tmp_path / "rows")).collect()
    ) == [0, 1, 2]
