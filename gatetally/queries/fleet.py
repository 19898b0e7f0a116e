"""Queries for the station and device dimensions and the per-device state carried between files."""

from pyspark.sql import DataFrame, SparkSession

from gatetally.operators import dimensions, state
from gatetally.plans import mapping
from gatetally.plans.warehouse import STATE, Warehouse
from gatetally.queries.workspace import create_working_warehouse
from gatetally.schemas import READING_VALUES
from gatetally.scratch import materialize
from gatetally.session import run_concurrently
from gatetally.sources.tables import read_table, read_tables, table_path

PREVIEW_ROWS = 5


def station_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new stations found in the readings and return the updated station table."""
    warehouse, first_seen = _prepare_warehouse_and_first_seen(
        spark, data_dir, "stations"
    )
    stations = warehouse.add_stations(first_seen)
    warehouse.commit()
    return stations


def device_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new devices found in the readings and return the updated device table."""
    warehouse, first_seen = _prepare_warehouse_and_first_seen(
        spark, data_dir, "stations", "devices"
    )
    devices = warehouse.add_devices(first_seen)
    warehouse.commit()
    return devices


def keyed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid readings with natural keys replaced by existing or new station and device surrogate keys."""
    warehouse, first_seen = _prepare_warehouse_and_first_seen(
        spark, data_dir, "stations", "devices"
    )
    warehouse.add_devices(first_seen)
    keyed = dimensions.with_surrogate_keys(
        state.filter_valid_readings(read_table(spark, data_dir, "readings")),
        warehouse.directory(),
    )
    return keyed.select(
        "file_date", "line_no", "station_id", "device_id", *READING_VALUES
    )


def map_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the station mapping and return the updated station table."""
    warehouse = create_working_warehouse(spark, data_dir, "stations")
    return mapping.map_stations(
        spark, table_path(data_dir, "station_map"), warehouse.root
    )


def device_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device keys that differ only in case or padding and would be loaded as separate devices."""
    return dimensions.find_key_variants(read_table(spark, data_dir, "readings"))


def last_reading_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last raw reading per device and file."""
    return state.get_closing_readings(read_table(spark, data_dir, "readings"))


def state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each device's latest raw reading into the state table and return the rows with their merge outcome."""
    warehouse, closing_readings = run_concurrently(
        spark,
        lambda: create_working_warehouse(
            spark, data_dir, "stations", "devices", "previous_readings"
        ),
        lambda: materialize(last_reading_per_file(spark, data_dir)),
    )
    warehouse.add_devices(closing_readings)
    closing_readings = dimensions.with_surrogate_keys(
        closing_readings, warehouse.directory()
    )
    merged_state = materialize(
        state.merge_state(warehouse.read(STATE), closing_readings, ["device_id"])
    )
    warehouse.replace(STATE, merged_state)
    warehouse.commit()
    return merged_state


def carry_over_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prior reading used as the baseline for each device and file, or the reason there is none."""
    return state.explain_baselines(
        read_table(spark, data_dir, "readings"), _read_stored_state(spark, data_dir)
    )


def silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices with stored state that are missing from the latest file, and how long they have been inactive."""
    return state.find_inactive_devices(
        read_table(spark, data_dir, "readings"), _read_stored_state(spark, data_dir)
    )


def fleet_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices in each file that are new, continuing, returning or seen for the last time."""
    return state.count_fleet_changes(read_table(spark, data_dir, "readings"))


def preview_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first few rows of the state table, ordered by device ID."""
    return (
        read_table(spark, data_dir, "previous_readings")
        .orderBy("device_id")
        .limit(PREVIEW_ROWS)
    )


def _prepare_warehouse_and_first_seen(
    spark: SparkSession, data_dir: str, *tables: str
) -> tuple[Warehouse, DataFrame]:
    return run_concurrently(
        spark,
        lambda: create_working_warehouse(spark, data_dir, *tables),
        lambda: materialize(
            dimensions.get_device_first_seen(read_table(spark, data_dir, "readings"))
        ),
    )


def _read_stored_state(spark: SparkSession, data_dir: str) -> DataFrame:
    stored_state, stations, devices = read_tables(
        spark, data_dir, "previous_readings", "stations", "devices"
    )
    return dimensions.with_natural_keys(
        stored_state, dimensions.build_device_lookup(stations, devices)
    )
