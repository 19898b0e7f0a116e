"""Full and incremental loads into a working warehouse, plus restart, correction and backfill scenarios."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gatetally import schemas
from gatetally.operators import dimensions, integrity, ridership
from gatetally.plans.load import Load, load_files, load_folder
from gatetally.plans.mapping import map_stations
from gatetally.plans.recount import recount_stations
from gatetally.plans.refresh import refresh
from gatetally.plans.warehouse import COUNTS, MAIN_TABLES, STATE, Warehouse
from gatetally.queries.workspace import (
    unpack_weekly_files,
    working_namespace,
    create_working_warehouse,
)
from gatetally.rules import DEFAULT_DATES, DateRange
from gatetally.scratch import materialize, new_scratch_path, scratch_scope
from gatetally.session import run_concurrently
from gatetally.sources.publishers import create_archive_publisher
from gatetally.sources.tables import read_table, read_tables, table_path
from gatetally.sources.text import list_weekly_files, write_text_files

TRIAL_WEEK = date(2018, 1, 13)
ARCHIVE_DATES = DateRange(end=date(2016, 12, 31))

# Example analyst query that depends only on the four table names the warehouse publishes.
STATION_SUMMARY_SQL = """
WITH traffic AS (
    SELECT device_id, count(*) AS count_rows, sum(entries) AS entries, sum(exits) AS exits
    FROM {namespace}.turnstile
    GROUP BY device_id
)
SELECT :stage AS stage, station_id, ca, unit, station_name, count(device_id) AS device_count,
       count(file_date) AS state_rows, max(file_date) AS state_file_date, coalesce(sum(count_rows), 0) AS count_rows,
       coalesce(sum(entries), 0) AS entries, coalesce(sum(exits), 0) AS exits
FROM {namespace}.station
LEFT JOIN {namespace}.device USING (station_id)
LEFT JOIN {namespace}.previous USING (device_id)
LEFT JOIN traffic USING (device_id)
GROUP BY station_id, ca, unit, station_name
"""


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all weekly files into a new warehouse and return its counts."""
    warehouse_path = new_scratch_path(spark, "warehouse")
    with scratch_scope(spark):
        load_folder(spark, unpack_weekly_files(spark, data_dir), warehouse_path)
    return Warehouse(spark, warehouse_path).keyed_counts()


def load_weekly_files(
    spark: SparkSession, data_dir: str, dates: DateRange = DEFAULT_DATES
) -> DataFrame:
    """Incrementally load the weekly files in a date range and return their counts."""
    warehouse, loaded_dates = _run_incremental_load(spark, data_dir, dates)
    return warehouse.keyed_counts(loaded_dates)


def backfill_older_files(
    spark: SparkSession, data_dir: str, dates: DateRange = ARCHIVE_DATES
) -> DataFrame:
    """Backfill files that predate the stored weeks and return each device's state and added counts."""
    warehouse, loaded_dates = _run_incremental_load(spark, data_dir, dates)
    renames = {
        "count_rows": "added_rows",
        "entries": "added_entries",
        "exits": "added_exits",
    }
    added_totals = ridership.aggregate_by_device(
        warehouse.read(COUNTS, loaded_dates)
    ).select("device_id", *renames)
    return (
        warehouse.read(STATE)
        .join(added_totals, "device_id", "left")
        .fillna(0, list(renames))
        .withColumnsRenamed(renames)
    )


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, stop_at: date = TRIAL_WEEK
) -> DataFrame:
    """Interrupt an initial load between a file's counts and state writes, rerun it and summarize each device."""
    warehouse_path = new_scratch_path(spark, "warehouse")
    with scratch_scope(spark):
        input_dir = unpack_weekly_files(spark, data_dir)
        files = list_weekly_files(spark, input_dir)
        load_files(
            spark, [file for file in files if file.file_date < stop_at], warehouse_path
        )
        if remaining_files := [file for file in files if file.file_date >= stop_at]:
            Load.begin(
                Warehouse(spark, warehouse_path), remaining_files[:1]
            ).write_counts()

        # Simulate a crash here. The second run must recover using only what is persisted in the warehouse.
        load_folder(spark, input_dir, warehouse_path)
    return integrity.device_summary(
        *map(Warehouse(spark, warehouse_path).read, MAIN_TABLES)
    ).select(
        *schemas.DEVICE_KEY,
        "device_id",
        "count_rows",
        "entries",
        "exits",
        "state_file_date",
        "state_ts",
        "entry_counter",
        "exit_counter",
    )


def load_late_file(
    spark: SparkSession, data_dir: str, late: date = TRIAL_WEEK
) -> DataFrame:
    """Simulate a late-arriving file and compare each device's weekly counts before and after loading it."""
    warehouse_path = new_scratch_path(spark, "warehouse")
    with scratch_scope(spark):
        input_dir = unpack_weekly_files(spark, data_dir)
        load_files(
            spark,
            [
                file
                for file in list_weekly_files(spark, input_dir)
                if file.file_date != late
            ],
            warehouse_path,
        )
        before = Warehouse(spark, warehouse_path)
        load_folder(spark, input_dir, warehouse_path)
    after = Warehouse(spark, warehouse_path)
    comparison = integrity.compare_counts(before.read(COUNTS), after.read(COUNTS))
    return dimensions.with_natural_keys(comparison, after.directory()).select(
        *schemas.DEVICE_KEY, *comparison.columns[1:]
    )


def reload_corrected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, reload with corrected files and summarize each device's totals, changes and state."""
    warehouse_path = new_scratch_path(spark, "warehouse")
    with scratch_scope(spark):
        input_dir = unpack_weekly_files(spark, data_dir)
        load_folder(spark, input_dir, warehouse_path)
        before = Warehouse(spark, warehouse_path)
        write_text_files(
            read_table(spark, data_dir, "corrected_lines"), input_dir, supersede=True
        )
        load_folder(spark, input_dir, warehouse_path, recheck=True)
    after = Warehouse(spark, warehouse_path)
    changes = integrity.count_changes(before.read(COUNTS), after.read(COUNTS))
    metric_cols = ["count_rows", "entries", "exits", "rows_removed", "rows_added"]
    state_cols = ["state_file_date", "state_ts", "entry_counter", "exit_counter"]
    summary = integrity.device_summary(*map(after.read, MAIN_TABLES)).join(
        changes, "device_id", "left"
    )
    return summary.fillna(0, metric_cols).select(
        *schemas.DEVICE_KEY, "station_id", "device_id", *metric_cols, *state_cols
    )


def publish_warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a new warehouse once, then summarize each station in SQL before and after corrections and mapping."""
    input_dir = unpack_weekly_files(spark, data_dir)
    warehouse_path = new_scratch_path(spark, "warehouse")
    with working_namespace(spark) as namespace:
        summary_sql = STATION_SUMMARY_SQL.format(namespace=namespace)
        load_folder(spark, input_dir, warehouse_path)
        Warehouse(spark, warehouse_path).publish(namespace)
        initial_summary = materialize(spark.sql(summary_sql, {"stage": "loaded"}))

        write_text_files(
            read_table(spark, data_dir, "corrected_lines"), input_dir, supersede=True
        )
        load_folder(spark, input_dir, warehouse_path, recheck=True)
        map_stations(spark, table_path(data_dir, "station_map"), warehouse_path)
        return initial_summary.union(
            materialize(spark.sql(summary_sql, {"stage": "updated"}))
        )


def recount_station_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load and compare stored daily station totals with a recount that treats each register separately."""
    warehouse_path = new_scratch_path(spark, "warehouse")
    with scratch_scope(spark):
        load_folder(spark, unpack_weekly_files(spark, data_dir), warehouse_path)
    return recount_stations(Warehouse(spark, warehouse_path))


def refresh_station_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download, load and map the default date range from scratch and return daily ridership for named stations."""
    pages, lines = read_tables(spark, data_dir, "index_pages", "weekly_lines")
    download_dir = new_scratch_path(spark, "download")
    warehouse_path = new_scratch_path(spark, "warehouse")
    return refresh(
        pages,
        create_archive_publisher(lines),
        download_dir,
        warehouse_path,
        table_path(data_dir, "station_map"),
    )


def _run_incremental_load(
    spark: SparkSession, data_dir: str, dates: DateRange
) -> tuple[Warehouse, list[date]]:
    warehouse = create_working_warehouse(spark, data_dir)
    stored_tables = {
        table.name: read_table(spark, data_dir, table.name) for table in MAIN_TABLES
    }
    with scratch_scope(spark):
        input_dir, _ = run_concurrently(
            spark,
            lambda: unpack_weekly_files(spark, data_dir),
            lambda: warehouse.adopt(stored_tables),
        )
        loaded_dates = load_folder(spark, input_dir, warehouse.root, dates)
    return Warehouse(spark, warehouse.root), loaded_dates
