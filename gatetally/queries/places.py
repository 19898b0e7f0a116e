"""Geospatial queries on stations and ridership."""

from pyspark.sql import DataFrame, SparkSession

from gatetally.operators import geography, proximity
from gatetally.sources.tables import read_table, read_tables


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours within walking distance."""
    return proximity.nearest(read_table(spark, data_dir, "stations"))


def ridership_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly ridership by grid cell for heat maps."""
    return geography.aggregate_ridership_grid(*_read_ridership_tables(spark, data_dir))


def closure_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare entries at neighbouring stations week over week for each day a station was closed."""
    return geography.compute_closure_spillover(*_read_ridership_tables(spark, data_dir))


def station_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group control areas into rider-facing station complexes and report their entries."""
    return geography.find_station_complexes(*_read_ridership_tables(spark, data_dir))


def origin_destination_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trips between nearby stations using only entry and exit totals."""
    return geography.estimate_trips(*_read_ridership_tables(spark, data_dir))


def _read_ridership_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "turnstile_counts", "devices", "stations")
