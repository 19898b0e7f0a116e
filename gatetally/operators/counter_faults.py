"""Detect known counter faults, such as backward runs, resets, alternating series and stuck values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_sum,
    when,
)

from gatetally.functions.clock import DAY
from gatetally.functions.numbers import saturating_abs_diff
from gatetally.operators.decumulation import (
    build_device_series,
    build_file_series,
    has_outlier,
    unpivot_counters,
    with_deltas,
)
from gatetally.operators.series import Series
from gatetally.rules import DEFAULT_RULES, CleaningRules, Counter
from gatetally.schemas import DEVICE_KEY


def with_adjacent_readings(
    series: Series, rules: CleaningRules = DEFAULT_RULES
) -> Series:
    """Apply ``with_deltas`` and add the next row's counter values."""
    return with_deltas(series, rules).following(
        {counter.after: col(counter.total) for counter in rules.counters}
    )


def falls(counter: Counter) -> Column:
    return col(counter.total) < col(counter.before)


def is_counter_reset(counter: Counter) -> Column:
    """Check whether the counter dropped by at least its limit to near zero and stayed near the new value."""
    value = col(counter.total)
    next_value = col(counter.after)
    is_large_drop = falls(counter) & (col(counter.step) >= counter.limit)
    is_stable = next_value.isNull() | (
        saturating_abs_diff(value, next_value) < counter.limit
    )
    return value.between(0, counter.limit - 1) & is_large_drop & is_stable


def zigzags(counter: Counter) -> Column:
    """Check whether the value is a spike: far from the previous and next values, which are close to each other."""
    value = col(counter.total)
    prev_value = col(counter.before)
    next_value = col(counter.after)
    far_from_both = (col(counter.step) >= counter.limit) & (
        saturating_abs_diff(value, next_value) >= counter.limit
    )
    return far_from_both & (saturating_abs_diff(prev_value, next_value) < counter.limit)


def is_unchanged() -> Column:
    """Check whether both counters are unchanged from the previous row."""
    return col("entry_step").eqNullSafe(0) & col("exit_step").eqNullSafe(0)


def find_backward_runs(readings: DataFrame, min_decreases: int = 3) -> DataFrame:
    """Find runs in which a counter decreases at least ``min_decreases`` times with no increase in between."""
    series = with_deltas(build_device_series(readings))
    increase_flags = {
        f"{counter.name}_rises": when(
            col(counter.total) > col(counter.before), 1
        ).otherwise(0)
        for counter in DEFAULT_RULES.counters
    }
    counter_columns = unpivot_counters(
        DEFAULT_RULES,
        lambda counter: {
            "fell": falls(counter),
            "drop": col(counter.step),
            "run": col(f"{counter.name}_rises"),
        },
    )
    runs = (
        series.running_sum(increase_flags)
        .frame()
        .select(*DEVICE_KEY, "ts", counter_columns)
        .where("fell")
        .groupBy(*DEVICE_KEY, "counter", "run")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("falls"),
            try_sum("drop").alias("total_drop"),
        )
        .where(col("falls") >= min_decreases)
    )
    numbered = (
        series.regroup(runs, [*DEVICE_KEY, "counter"], ["run"])
        .numbered("run_no")
        .frame()
    )
    return numbered.select(
        *DEVICE_KEY,
        "counter",
        col("run_no").cast("int"),
        "start_ts",
        "end_ts",
        "falls",
        "total_drop",
    )


def find_counter_resets(
    readings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Find the readings at which a counter reset to near zero."""
    counter_columns = unpivot_counters(
        rules,
        lambda counter: {
            "restarted": is_counter_reset(counter),
            "value_before": col(counter.before),
            "value_after": col(counter.total),
        },
    )
    return (
        with_adjacent_readings(build_device_series(readings), rules)
        .frame()
        .where(has_outlier(rules))
        .select("*", counter_columns)
        .where("restarted")
        .select(
            "file_date",
            "line_no",
            "counter",
            *DEVICE_KEY,
            "ts",
            "value_before",
            "value_after",
        )
    )


def find_alternating_counters(
    readings: DataFrame, min_zigzags: int = 3, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Find counters whose readings alternate between two interleaved series within a file."""
    counter_columns = unpivot_counters(
        rules, lambda counter: {"zigzag": zigzags(counter), "jump": col(counter.step)}
    )
    return (
        with_adjacent_readings(build_file_series(readings), rules)
        .frame()
        .where(has_outlier(rules))
        .select("*", counter_columns)
        .where("zigzag")
        .groupBy(*DEVICE_KEY, "file_date", "counter")
        .agg(
            count("*").alias("zigzags"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max("jump").alias("largest_jump"),
        )
        .where(col("zigzags") >= min_zigzags)
    )


def count_status_transitions(
    readings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count each ``description`` transition per device, and how often it coincided with an outlier delta."""
    statuses = readings.withColumn("to_status", coalesce("description", lit("")))
    return (
        with_deltas(build_device_series(statuses), rules)
        .preceding({"from_status": col("to_status")})
        .frame()
        .where(col("from_status") != col("to_status"))
        .groupBy(*DEVICE_KEY, "from_status", "to_status")
        .agg(
            count("*").alias("switches"),
            count_if(has_outlier(rules)).alias("with_jump"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def find_stuck_runs(
    readings: DataFrame, min_readings: int = 3, min_seconds: int = DAY
) -> DataFrame:
    """Find runs in which neither counter changed. A run is ``ongoing`` if it includes the device's last reading."""
    return (
        with_adjacent_readings(build_device_series(readings))
        .running_sum({"run": (~is_unchanged()).cast("int")})
        .frame()
        .where(is_unchanged() | (col("entry_after") == col("entry_counter")))
        .groupBy(*DEVICE_KEY, "run")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("reading_count"),
            F.min("entry_counter").alias("entry_counter"),
            F.min("exit_counter").alias("exit_counter"),
            bool_or(col("entry_after").isNull()).alias("ongoing"),
        )
        .where(
            (col("reading_count") >= min_readings)
            & (col("end_ts") - col("start_ts") >= min_seconds)
        )
        .drop("run")
    )
