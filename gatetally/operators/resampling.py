"""Resample irregularly timed readings to midnight counter values and hourly counts."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
)

from gatetally.functions.clock import (
    AUDIT_INTERVAL,
    DAY,
    HOUR,
    midnight,
    period_index,
    start_of_day,
)
from gatetally.functions.numbers import saturating_abs_diff
from gatetally.operators.ridership import get_device_station_ids
from gatetally.operators.series import Series
from gatetally.operators.state import filter_valid_readings
from gatetally.rules import DEFAULT_RULES, CleaningRules
from gatetally.schemas import DEVICE_KEY


def interpolate_midnight_counters(
    readings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Linearly interpolate each device's counters at midnight from the readings before and after it.

    The two readings must be at most a day apart, with no outlier delta. Timestamp ties are resolved by taking
    the last reading delivered. The window runs over only the first and last reading of each day.
    """
    reading = struct("ts", "entry_counter", "exit_counter")
    daily_endpoints = (
        filter_valid_readings(readings)
        .groupBy(*DEVICE_KEY, start_of_day(col("ts")).alias("service_date"))
        .agg(
            max_by(reading, struct(-col("ts"), "file_date", "line_no")).alias("after"),
            max_by(reading, struct("ts", "file_date", "line_no")).alias("last"),
        )
    )
    before = col("before")
    after = col("after")
    midnight_ts = midnight(col("service_date"))
    previous_reading = lag("last").over(
        Window.partitionBy(*DEVICE_KEY).orderBy("service_date")
    )
    limit_checks = (
        saturating_abs_diff(before[counter.total], after[counter.total]) < counter.limit
        for counter in rules.counters
    )
    elapsed_fraction = coalesce(
        try_divide(midnight_ts - before.ts, after.ts - before.ts), lit(0.0)
    )
    return (
        daily_endpoints.withColumn(
            "before", when(after.ts == midnight_ts, after).otherwise(previous_reading)
        )
        .where(reduce(and_, limit_checks, after.ts - before.ts <= DAY))
        .select(
            *DEVICE_KEY,
            "service_date",
            before.ts.alias("before_ts"),
            after.ts.alias("after_ts"),
            *(
                (
                    before[counter.total]
                    + (after[counter.total] - before[counter.total]) * elapsed_fraction
                ).alias(f"{counter.name}_estimate")
                for counter in rules.counters
            ),
        )
    )


def resample_counts_hourly(counts: DataFrame, devices: DataFrame) -> DataFrame:
    """Prorate each station's counts across hourly buckets by time overlap.

    A count covers the time since its device's previous distinct ``ts``, or one audit interval if that is more
    than a day earlier. Intervals are exploded into hours only after repartitioning by station and day.
    """
    ts, start, end, day, hour_start = map(
        col, ("ts", "start", "end", "day", "hour_start")
    )
    count_columns = ("entries", "exits")
    device_counts = counts.select("count_id", "device_id", "ts", *count_columns).dropna(
        subset="device_id"
    )
    series = Series.of(device_counts, ["device_id"], ["ts", "count_id"])

    # Widen intervals within a single hour to the full hour. The result is the same, and a chattering device
    # pre-aggregates to a few rows per hour.
    first_hour = period_index(start, HOUR) * HOUR
    is_single_hour = ts <= first_hour + HOUR
    interval_bounds = {
        "start": when(is_single_hour, first_hour).otherwise(start),
        "end": when(is_single_hour, first_hour + HOUR).otherwise(ts),
    }
    intervals = (
        series.spread()
        .following({"next_ts": ts})
        .latest_before({"start": when(ts < col("next_ts"), ts)})
        .with_columns(
            {"start": when(ts - start <= DAY, start).otherwise(ts - AUDIT_INTERVAL)}
        )
        .partial_sums(
            interval_bounds, {name: col(name).cast("double") for name in count_columns}
        )
    )
    hours = sequence(first_hour, end - 1, lit(HOUR).cast("bigint"))
    overlap_fraction = (least(end, hour_start + HOUR) - greatest(start, hour_start)) / (
        end - start
    )
    return (
        intervals.join(get_device_station_ids(devices), "device_id")
        .withColumn(
            "day",
            explode(sequence(period_index(start, DAY), period_index(end - 1, DAY))),
        )
        .repartition(series.task_count(), "station_id", "day")
        .withColumn("hour_start", explode(hours))
        .where(period_index(hour_start, DAY) == day)
        .groupBy("station_id", "day", "hour_start")
        .agg(
            *(F.sum(col(name) * overlap_fraction).alias(name) for name in count_columns)
        )
        .drop("day")
    )
