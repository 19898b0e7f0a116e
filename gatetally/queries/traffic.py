"""Queries for ridership by time, station and line, computed from the stored counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gatetally.models import forecast, profiles
from gatetally.operators import resampling, ridership, trends
from gatetally.sources.tables import read_table, read_tables

FIRST_FORECAST_DAY = date(2017, 12, 9)


def hourly_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular audit intervals to hourly ridership per station."""
    return resampling.resample_counts_hourly(
        *_read_counts_and_tables(spark, data_dir, "devices")
    )


def busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest stations in each weekly file."""
    return ridership.rank_busiest_stations(
        *_read_counts_and_tables(spark, data_dir, "devices", "stations")
    )


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's typical and peak ridership by day of week and four-hour block."""
    return ridership.compute_weekday_profile(
        *_read_counts_and_tables(spark, data_dir, "devices")
    )


def monthly_ridership_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly ridership by station name, with division subtotals and system-wide totals."""
    return ridership.compute_monthly_rollup(
        *_read_counts_and_tables(spark, data_dir, "devices", "stations")
    )


def line_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute daily ridership to the lines that serve each station."""
    return ridership.compute_line_ridership(
        *_read_counts_and_tables(spark, data_dir, "devices", "stations")
    )


def device_load_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each turnstile's share of its station's entries."""
    return ridership.compute_device_shares(
        *_read_counts_and_tables(spark, data_dir, "devices")
    )


def commuter_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekday morning and evening flows to distinguish residential from workplace stations."""
    return ridership.compute_commuter_balance(
        *_read_counts_and_tables(spark, data_dir, "devices")
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active turnstiles per day and over trailing one- and four-week windows."""
    return ridership.estimate_active_devices(
        read_table(spark, data_dir, "turnstile_counts")
    )


def rolling_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's daily entries with its moving averages and the same day of the previous week."""
    return trends.compute_rolling_metrics(_read_daily_station_totals(spark, data_dir))


def unusual_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days that are anomalous for the station and day of week, such as closures, surges and data errors."""
    return trends.find_anomalous_days(_read_daily_station_totals(spark, data_dir))


def ridership_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of the strongest level shift in each station's ridership."""
    return trends.detect_level_shifts(_read_daily_station_totals(spark, data_dir))


def station_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each station's daily entries, adjusting for weekly seasonality."""
    return trends.fit_linear_trends(_read_daily_station_totals(spark, data_dir))


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily entries, imputing values for days with no data."""
    return trends.fill_missing_days(_read_daily_station_totals(spark, data_dir))


def forecast_station_entries(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Return a two-week forecast of each station's daily entries alongside the actuals."""
    return forecast.forecast_entries(
        _read_daily_station_totals(spark, data_dir), first_day
    )


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four groups by their daily and weekly entry patterns."""
    return profiles.cluster_profiles(
        profiles.build_station_profiles(
            *_read_counts_and_tables(spark, data_dir, "devices")
        )
    )


def _read_counts_and_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "turnstile_counts", *tables)


def _read_daily_station_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ridership.aggregate_by_station_day(
        *_read_counts_and_tables(spark, data_dir, "devices")
    )
