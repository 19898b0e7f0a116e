"""Queries that convert cumulative readings to interval counts and audit the cleaning."""

from pyspark.sql import DataFrame, SparkSession

from gatetally.operators import (
    cleaning_audit,
    decumulation,
    resampling,
    ridership,
    thresholds,
    untangling,
)
from gatetally.sources.tables import read_table


def decumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entries and exits per interval, carrying over weekly baselines, repairing jumps and dropping outliers."""
    return decumulation.decumulate(read_table(spark, data_dir, "readings"))


def station_daily_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily entries and exits per station directly from cumulative readings."""
    return ridership.compute_daily_ridership(decumulate(spark, data_dir))


def decumulate_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entries and exits per interval, treating all files as one series per device."""
    return decumulation.decumulate_across_files(read_table(spark, data_dir, "readings"))


def untangle_interleaved_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its source register and true traffic, including where two registers alternate."""
    return untangling.untangle(read_table(spark, data_dir, "readings"))


def repair_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the standard repair's overcount or undercount for each device and week with alternating registers."""
    return untangling.repair_overcount(read_table(spark, data_dir, "readings"))


def midnight_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each device's counters at midnight to give all devices a common daily cut-off."""
    return resampling.interpolate_midnight_counters(
        read_table(spark, data_dir, "readings")
    )


def first_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw deltas of both counters between a device's consecutive readings."""
    return cleaning_audit.compute_raw_deltas(read_table(spark, data_dir, "readings"))


def outlier_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlier delta, its repaired value and whether its row was kept."""
    return cleaning_audit.audit_outlier_repairs(read_table(spark, data_dir, "readings"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings per file that were unusable, had no predecessor, or were dropped, repaired or kept."""
    return cleaning_audit.compute_cleaning_funnel(
        read_table(spark, data_dir, "readings")
    )


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cleaned counts with the overall counter change for each device and file."""
    return cleaning_audit.reconcile_counters(read_table(spark, data_dir, "readings"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each candidate outlier threshold would repair, drop and keep."""
    return thresholds.sweep_limits(read_table(spark, data_dir, "readings"))


def approx_step_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of each station's raw deltas."""
    return thresholds.estimate_delta_percentiles(
        read_table(spark, data_dir, "readings")
    )


def device_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an outlier threshold for each device and counter from its own deltas."""
    return thresholds.compute_sigma_clipped_limits(
        read_table(spark, data_dir, "readings")
    )
