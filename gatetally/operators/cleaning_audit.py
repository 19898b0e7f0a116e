"""Audit the cleaning stage: raw deltas, outlier repairs and dropped rows."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from gatetally.functions.numbers import exact_abs_diff, zero_if_null
from gatetally.operators.decumulation import (
    has_outlier,
    has_delta,
    passes_cleaning,
    weekly_series,
    with_repairs,
    with_deltas,
)
from gatetally.operators.state import is_valid_reading
from gatetally.rules import DEFAULT_RULES, CleaningRules
from gatetally.schemas import DEVICE_KEY

OUTCOMES = NO_PARTNER, STILL_HUGE, REPAIRED = "no_partner", "still_huge", "repaired"

_ROW_KEY_COLUMNS = ("file_date", "is_baseline", "line_no", *DEVICE_KEY, "ts")


def compute_raw_deltas(
    readings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute unrepaired deltas between consecutive rows per device and file, as decimals to avoid overflow."""
    deltas = (
        with_deltas(weekly_series(readings, rules=rules), rules)
        .frame()
        .where(has_delta())
    )
    elapsed = col("ts") - col("ts_before")
    exact_deltas = (
        exact_abs_diff(col(counter.total), col(counter.before))
        .cast("decimal(20, 0)")
        .alias(counter.step)
        for counter in rules.counters
    )
    return deltas.select(
        *_ROW_KEY_COLUMNS, elapsed.alias("elapsed_seconds"), *exact_deltas
    )


def audit_outlier_repairs(
    readings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each outlier row with its raw deltas, repaired values and repair outcome."""
    outliers = _build_repaired_rows(readings, rules).where(has_outlier(rules))
    return outliers.select(
        *_ROW_KEY_COLUMNS,
        "entry_step",
        "exit_step",
        "entries",
        "exits",
        _classify_repair_outcome(rules).alias("outcome"),
    )


def compute_cleaning_funnel(
    readings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows at each cleaning stage, per file.

    ``step_count = reading_count - unusable + baselines - device_count`` and
    ``kept = step_count - no_partner - still_huge``.
    """
    input_counts = readings.groupBy("file_date").agg(
        count("*").alias("reading_count"),
        count_if(~is_valid_reading()).alias("unusable"),
    )
    cleaning_counts = (
        _build_repaired_rows(readings, rules)
        .groupBy("file_date")
        .agg(
            count_if(~has_delta()).alias("device_count"),
            count_if("is_baseline").alias("baselines"),
            count_if(has_delta()).alias("step_count"),
            *(
                count_if(
                    has_outlier(rules) & (_classify_repair_outcome(rules) == outcome)
                ).alias(outcome)
                for outcome in OUTCOMES
            ),
            count_if(passes_cleaning(rules)).alias("kept"),
        )
    )
    return input_counts.join(cleaning_counts, "file_date", "left").fillna(0)


def reconcile_counters(
    readings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each counter's signed net change with the sum of its cleaned counts, per device and file."""
    net_change_columns = {
        f"{counter.name}_advance": counter for counter in rules.counters
    }
    totals = (
        _build_repaired_rows(readings, rules)
        .groupBy(*DEVICE_KEY, "file_date")
        .agg(
            *(
                zero_if_null(
                    F.sum(
                        col(counter.total).cast("decimal(20, 0)") - col(counter.before)
                    )
                )
                .try_cast("bigint")
                .alias(name)
                for name, counter in net_change_columns.items()
            ),
            *(
                F.sum(
                    when(passes_cleaning(rules), col(counter.passages)).otherwise(0)
                ).alias(counter.passages)
                for counter in rules.counters
            ),
        )
    )
    balance_checks = (
        col(name).eqNullSafe(col(counter.passages))
        for name, counter in net_change_columns.items()
    )
    return totals.withColumn("balanced", reduce(and_, balance_checks))


def _build_repaired_rows(readings: DataFrame, rules: CleaningRules) -> DataFrame:
    return with_repairs(
        with_deltas(weekly_series(readings, rules=rules), rules), rules
    ).frame()


def _classify_repair_outcome(rules: CleaningRules) -> Column:
    is_first_outlier = col("entries").isNull() | col("exits").isNull()
    return (
        when(is_first_outlier, NO_PARTNER)
        .when(passes_cleaning(rules), REPAIRED)
        .otherwise(STILL_HUGE)
    )
