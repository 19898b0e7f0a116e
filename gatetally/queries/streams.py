"""Queries that replay a stored table through a streaming job in batches, restarting the job between batches."""

from pyspark.sql import DataFrame, SparkSession

from gatetally.operators import parsing
from gatetally.operators.evaluation import repartition_if_small
from gatetally.plans.warehouse import Warehouse
from gatetally.queries.workspace import unpack_weekly_files
from gatetally.scratch import new_scratch_path, scratch_scope
from gatetally.sources.filesystem import FileSystem
from gatetally.sources.tables import read_table, read_tables
from gatetally.streaming import counts, files, readings
from gatetally.streaming.replay import (
    NUM_BATCHES,
    assign_batches_by_file_date,
    replay_batches,
    replay_table,
    assign_shuffled_batches,
)


def stream_weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream out-of-order weekly files into a warehouse and return its counts."""
    warehouse_path = new_scratch_path(spark, "warehouse")
    with scratch_scope(spark):
        staging_dir = unpack_weekly_files(spark, data_dir)
        landing_dir = new_scratch_path(spark, "inbox")
        file_system = FileSystem(spark, staging_dir)
        staged_files = file_system.entries(staging_dir)
        batches = [staged_files[offset::NUM_BATCHES] for offset in range(NUM_BATCHES)]
        replay_batches(
            file_system,
            batches,
            landing_dir,
            lambda: files.watch_folder(spark, landing_dir, warehouse_path),
        )
    return (
        Warehouse(spark, warehouse_path).keyed_counts().drop("station_id", "device_id")
    )


def stream_parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a stream of raw lines and count the readings and rejects by file and outcome."""
    lines = repartition_if_small(read_table(spark, data_dir, "weekly_lines"), "line_no")
    tables = replay_table(
        lines, assign_shuffled_batches("file_name", "line_no"), files.parse_feed
    )
    return parsing.count_parse_outcomes(
        tables.read(files.FEED_READINGS), tables.read(files.FEED_REJECTS)
    )


def stream_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream index pages and return the queue of published files that have not been downloaded."""
    pages, landed_files = read_tables(spark, data_dir, "index_pages", "landed_files")
    tables = replay_table(
        pages,
        assign_shuffled_batches("page_id"),
        lambda stream, root: files.queue_pending_files(stream, landed_files, root),
    )
    return tables.read(files.PENDING_FILES)


def stream_decumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream cumulative readings in file date order and return the cleaned interval counts."""
    readings_df = read_table(spark, data_dir, "readings")
    return replay_table(
        readings_df, assign_batches_by_file_date(readings_df), readings.decumulate
    ).read(readings.INTERVAL_COUNTS)


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each device's latest raw reading from an out-of-order stream."""
    readings_df = read_table(spark, data_dir, "readings")
    return readings.read_latest_readings(
        replay_table(
            readings_df,
            assign_shuffled_batches("file_date", "line_no"),
            readings.track_latest,
        )
    )


def stream_dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of readings, dropping copies resent by devices or repeated in later files."""
    readings_df = read_table(spark, data_dir, "readings")
    tables = replay_table(
        readings_df,
        assign_shuffled_batches("file_date", "line_no"),
        readings.deduplicate,
    )
    return tables.read(readings.DISTINCT_READINGS).drop("period")


def stream_uptime_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a stream of readings into periods of continuous reporting per device."""
    readings_df = read_table(spark, data_dir, "readings")
    return readings.read_sessions(
        replay_table(
            readings_df,
            assign_batches_by_file_date(readings_df),
            readings.track_sessions,
        )
    )


def stream_station_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate an out-of-order stream of counts into station ridership over 24-hour sliding windows."""
    counts_df, devices, stations = read_tables(
        spark, data_dir, "turnstile_counts", "devices", "stations"
    )
    tables = replay_table(
        counts_df,
        assign_shuffled_batches("count_id"),
        lambda stream, root: counts.track_station_windows(
            stream, devices, stations, root
        ),
    )
    return tables.read(counts.STATION_WINDOWS).drop("period")
