"""Run the weekly pipeline end to end: download, load, map and report."""

from pyspark.sql import DataFrame

from gatetally.operators import ridership
from gatetally.plans.download import download
from gatetally.plans.load import load_files
from gatetally.plans.mapping import map_stations
from gatetally.plans.warehouse import COUNTS, DEVICES, Warehouse
from gatetally.rules import DEFAULT_DATES, DEFAULT_RULES, CleaningRules, DateRange
from gatetally.schemas import STATION_ATTRIBUTES, STATION_KEY
from gatetally.sources.publishers import Publisher
from gatetally.sources.text import list_weekly_files


def refresh(
    pages: DataFrame,
    publisher: Publisher,
    folder: str,
    warehouse_path: str,
    sheet_path: str,
    dates: DateRange = DEFAULT_DATES,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Update the download folder and warehouse, and return daily ridership with station names and coordinates.

    Each step skips completed work, so the job is safe to run on a schedule and to retry after a failure.
    """
    spark = pages.sparkSession
    download(pages, publisher, folder, dates)
    load_files(spark, list_weekly_files(spark, folder, dates), warehouse_path, rules)
    stations = map_stations(spark, sheet_path, warehouse_path)
    warehouse = Warehouse(spark, warehouse_path)
    return (
        ridership.aggregate_by_station_day(
            warehouse.read(COUNTS), warehouse.read(DEVICES)
        )
        .join(stations, "station_id")
        .select(*STATION_KEY, "service_date", *STATION_ATTRIBUTES, "entries", "exits")
    )
