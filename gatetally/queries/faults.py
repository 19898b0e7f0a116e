"""Queries that detect counter and reporting faults and identify devices to inspect."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gatetally.models import device_health
from gatetally.operators import counter_faults, reporting
from gatetally.sources.tables import read_table, read_tables

FIRST_UNSEEN_FILE = date(2018, 4, 1)


def backward_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of readings in which a counter decreases."""
    return counter_faults.find_backward_runs(read_table(spark, data_dir, "readings"))


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings at which a counter reset to near zero."""
    return counter_faults.find_counter_resets(read_table(spark, data_dir, "readings"))


def alternating_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the devices and files whose readings alternate between two series."""
    return counter_faults.find_alternating_counters(
        read_table(spark, data_dir, "readings")
    )


def status_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's status transitions and how often they coincide with a counter jump."""
    return counter_faults.count_status_transitions(
        read_table(spark, data_dir, "readings")
    )


def stuck_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least a day in which a device reported unchanged counters."""
    return counter_faults.find_stuck_runs(read_table(spark, data_dir, "readings"))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate timestamps per device and flag those with conflicting values."""
    return reporting.find_duplicate_readings(read_table(spark, data_dir, "readings"))


def out_of_week_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving or future-dated readings and flag those that affect a baseline."""
    return reporting.find_out_of_week_readings(read_table(spark, data_dir, "readings"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's missed audits and whether the rest of its station kept reporting."""
    return reporting.find_reporting_gaps(read_table(spark, data_dir, "readings"))


def audit_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the expected four-hourly audits arrived for each station and file."""
    return reporting.compute_audit_completeness(read_table(spark, data_dir, "readings"))


def approx_chattering_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices with an excessive number of readings in a weekly file."""
    return reporting.find_chattering_devices(read_table(spark, data_dir, "readings"))


def classify_device_issues(
    spark: SparkSession, data_dir: str, first_new_file: date = FIRST_UNSEEN_FILE
) -> DataFrame:
    """Predict each device's fault in new files, using the labels of older files as training data."""
    return device_health.classify_issues(
        *read_tables(spark, data_dir, "readings", "issue_labels"), first_new_file
    )


def score_device_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a counter anomaly score for each device and file, with the consensus label if available."""
    readings, labels = read_tables(spark, data_dir, "readings", "issue_labels")
    return device_health.with_consensus_labels(
        device_health.score_weekly_anomalies(readings), labels
    )
