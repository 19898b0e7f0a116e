"""Convert cumulative counters into per-interval counts.

1. A device's readings in a file are ordered by timestamp. Its closing reading from the previous week is added as a
   baseline, sorted last among readings with the same timestamp.
2. Every row but the first gets a *delta* per counter: the absolute change from the previous row. Taking the
   absolute value handles counters that run backwards.
3. A delta at or above the counter's limit is an outlier. It is replaced by its absolute difference from the previous
   outlier, which cancels the offset of a counter that jumps away and back. The first outlier cannot be repaired.
4. A row is kept if both resulting deltas are below their limits.

All files are cleaned together. One pass aggregates the closing readings, and a second shuffles the readings once.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from gatetally.functions.numbers import (
    clamp_to_bigint,
    saturating_abs_diff,
    exact_abs_diff,
    alias_columns,
)
from gatetally.operators import state
from gatetally.operators.series import Series
from gatetally.rules import DEFAULT_RULES, CleaningRules, Counter
from gatetally.schemas import COUNT_VALUES, DEVICE_KEY, READING_VALUES
from gatetally.scratch import materialize


def decumulate(
    readings: DataFrame,
    stored: DataFrame | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute cleaned interval counts from the readings of any number of files.

    ``stored`` holds device state from previously cleaned files and may also supply baselines.
    """
    counts = clean_series(weekly_series(readings, stored, rules), rules)
    return counts.select(*DEVICE_KEY, "file_date", *COUNT_VALUES)


def decumulate_across_files(
    readings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute cleaned counts over one series per device, so late readings sort correctly and no week is lost."""
    return clean_series(build_device_series(readings), rules).select(
        "file_date", "line_no", *DEVICE_KEY, *COUNT_VALUES
    )


def build_device_series(readings: DataFrame) -> Series:
    """Build a time-ordered series of valid readings per device, across files."""
    return _build_valid_series(
        readings,
        DEVICE_KEY,
        ["ts", "file_date", *state.get_file_order_columns(readings)],
    )


def build_file_series(readings: DataFrame) -> Series:
    """Build a time-ordered series of valid readings per device and file, without baselines."""
    return _build_valid_series(
        readings,
        [*DEVICE_KEY, "file_date"],
        ["ts", *state.get_file_order_columns(readings)],
    )


def _build_valid_series(
    readings: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Series:
    # Include invalid rows in the group sizes so that only the key columns need to be read.
    return Series.of(
        state.filter_valid_readings(readings),
        keys,
        order_by,
        sizes=readings.groupBy(*keys).count(),
    )


def weekly_series(
    readings: DataFrame,
    stored: DataFrame | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> Series:
    """Build a time-ordered series of valid readings per device and file, including baselines."""
    closings = materialize(state.get_closing_readings(readings))
    return build_series_with_baselines(
        readings, state.get_baselines(closings, stored, rules=rules), closings
    )


def build_series_with_baselines(
    readings: DataFrame,
    baselines: DataFrame,
    closings: DataFrame,
    keys: Sequence[str] = DEVICE_KEY,
) -> Series:
    """Build the same series as ``weekly_series`` from precomputed baselines and closing readings."""
    file_order_columns = state.get_file_order_columns(readings)
    columns = [*keys, "file_date", *file_order_columns, *READING_VALUES]
    valid_readings = state.filter_valid_readings(readings).select(
        *columns, lit(False).alias("is_baseline")
    )
    combined = valid_readings.unionByName(
        baselines.select(*columns, lit(True).alias("is_baseline"))
    )
    sizes = closings.withColumnRenamed("reading_count", "count")
    return Series.of(
        combined,
        [*keys, "file_date"],
        ["ts", "is_baseline", *file_order_columns],
        sizes,
    )


def with_deltas(series: Series, rules: CleaningRules = DEFAULT_RULES) -> Series:
    """Add the previous row's timestamp and counters, plus the deltas. All are null on the first row of a series."""
    lag_columns = {counter.before: col(counter.total) for counter in rules.counters}
    return series.preceding({"ts_before": col("ts"), **lag_columns}).with_columns(
        {
            counter.step: saturating_abs_diff(col(counter.total), col(counter.before))
            for counter in rules.counters
        }
    )


def has_delta() -> Column:
    """Check whether a row from ``with_deltas`` has a previous row."""
    return col("entry_before").isNotNull()


def outlier_delta(counter: Counter, limit: int) -> Column:
    """Return a ``with_deltas`` row's delta if it is at least ``limit``, otherwise null. Exact even beyond 64 bits."""
    return when(
        col(counter.step) >= limit,
        exact_abs_diff(col(counter.total), col(counter.before)),
    )


def repair_delta(
    delta: Column, limit: Column | int, exact_delta: Column, prev_outlier: Column
) -> Column:
    """Return the delta if it is below ``limit``, otherwise its absolute difference from the previous outlier."""
    return when(delta < limit, delta).otherwise(
        clamp_to_bigint(exact_abs_diff(exact_delta, prev_outlier))
    )


def with_repairs(deltas: Series, rules: CleaningRules = DEFAULT_RULES) -> Series:
    """Add the repaired deltas as ``entries`` and ``exits``. An outlier with no previous outlier becomes null."""
    outliers, repaired = {}, {}
    for counter in rules.counters:
        lag_name = f"{counter.name}_partner"
        outliers[lag_name] = outlier_delta(counter, counter.limit)
        repaired[counter.passages] = repair_delta(
            col(counter.step), counter.limit, outliers[lag_name], col(lag_name)
        )
    return deltas.latest_before(outliers).with_columns(repaired)


def has_outlier(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Check whether either of a row's deltas is at or above its limit."""
    return reduce(
        or_, (col(counter.step) >= counter.limit for counter in rules.counters)
    )


def passes_cleaning(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Check whether both counts from ``with_repairs`` are below their limits. A null result means the row fails."""
    return reduce(
        and_, (col(counter.passages) < counter.limit for counter in rules.counters)
    )


def clean_series(series: Series, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that pass cleaning, with their ``entries`` and ``exits``."""
    return (
        with_repairs(with_deltas(series, rules), rules)
        .frame()
        .where(passes_cleaning(rules))
    )


def unpivot_counters(
    rules: CleaningRules, get_columns: Callable[[Counter], Mapping[str, Column]]
) -> Column:
    """Return a generator column that emits one row per ``counter``, with the columns from ``get_columns``."""
    structs = (
        struct(lit(counter.name).alias("counter"), *alias_columns(get_columns(counter)))
        for counter in rules.counters
    )
    return inline(array(*structs))
