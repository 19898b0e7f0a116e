"""Enrich stored stations with names, lines, divisions and coordinates."""

from pyspark.sql import DataFrame, SparkSession

from gatetally.operators.dimensions import apply_station_mapping
from gatetally.plans.warehouse import STATIONS, Warehouse
from gatetally.sources.sheet import read_sheet


def map_stations(
    spark: SparkSession, sheet_path: str, warehouse_path: str
) -> DataFrame:
    """Update existing stations from the mapping sheet and return the stored table. No rows are inserted.

    The write is skipped if the sheet produces no changes.
    """
    mapping = read_sheet(spark, sheet_path)
    warehouse = Warehouse(spark, warehouse_path)
    warehouse.refresh_views()
    stations = warehouse.read(STATIONS)
    mapped = apply_station_mapping(stations, mapping)
    if not mapped.subtract(stations).isEmpty():
        warehouse.replace(STATIONS, mapped)
        warehouse.commit()
    return warehouse.read(STATIONS)
