"""Device state carried over between files: each device's closing raw reading.

State depends only on raw readings, never on cleaning, so a single aggregation yields the baselines for any
number of files. The windows here have one row per device and file, so the number of file dates bounds their size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from gatetally.rules import DEFAULT_RULES, CleaningRules
from gatetally.schemas import DEVICE_KEY, READING_VALUES, STATION_KEY


def is_valid_reading() -> Column:
    """Return a predicate that is true when the timestamp and both counters are non-null."""
    return (
        col("ts").isNotNull()
        & col("entry_counter").isNotNull()
        & col("exit_counter").isNotNull()
    )


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    return readings.where(is_valid_reading())


def get_file_order_columns(readings: DataFrame) -> list[str]:
    """Return the columns that order a file's readings: ``line_no``, plus ``slot`` for multi-reading lines."""
    return ["line_no", "slot"] if "slot" in readings.columns else ["line_no"]


def get_closing_readings(
    readings: DataFrame, key: Sequence[str] = DEVICE_KEY
) -> DataFrame:
    """Return the last valid reading per device and file, by timestamp then file order, with a ``reading_count``."""
    order_columns = get_file_order_columns(readings)
    closing_reading = F.max(
        struct("ts", *order_columns, "description", "entry_counter", "exit_counter")
    )
    return (
        filter_valid_readings(readings)
        .groupBy(*key, "file_date")
        .agg(closing_reading.alias("closing"), count("*").alias("reading_count"))
        .select(
            *key,
            "file_date",
            *(f"closing.{name}" for name in [*order_columns, *READING_VALUES]),
            "reading_count",
        )
    )


def get_previous_states(
    closing_readings: DataFrame,
    stored_state: DataFrame | None = None,
    key: Sequence[str] = DEVICE_KEY,
) -> DataFrame:
    """Return the previous ``state`` (a struct) and ``gap_days`` for each device and file in ``closing_readings``.

    ``stored_state`` supplies closing readings from files outside the current batch. If both inputs
    cover the same device and file, ``closing_readings`` takes precedence.
    """
    states = closing_readings.withColumn("at_hand", lit(True))
    if stored_state is not None:
        stored_state = stored_state.select(
            *key, "file_date", *READING_VALUES, lit(False).alias("at_hand")
        )
        states = states.unionByName(
            stored_state.dropna(subset=key), allowMissingColumns=True
        )
    prior_files_window = (
        Window.partitionBy(*key)
        .orderBy(unix_date("file_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    state = struct(
        "file_date",
        "at_hand",
        *READING_VALUES,
        *get_file_order_columns(closing_readings),
    )
    return (
        states.withColumn("state", F.max(state).over(prior_files_window))
        .where("at_hand")
        .select(
            *key,
            "file_date",
            "state",
            datediff("file_date", "state.file_date").alias("gap_days"),
        )
    )


def get_baselines(
    closing_readings: DataFrame,
    stored_state: DataFrame | None = None,
    key: Sequence[str] = DEVICE_KEY,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the states that are exactly ``rules.cadence_days`` old as baseline readings for the next file."""
    baselines = get_previous_states(closing_readings, stored_state, key).where(
        col("gap_days") == rules.cadence_days
    )
    return baselines.select(
        *key,
        "file_date",
        *(
            f"state.{name}"
            for name in [*READING_VALUES, *get_file_order_columns(closing_readings)]
        ),
    )


def explain_baselines(
    readings: DataFrame, stored_state: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Report the baseline for each device and file, or whether its state is missing or off cadence."""
    is_on_cadence = col("gap_days") == rules.cadence_days
    status = (
        when(is_on_cadence, "carried")
        .when(col("gap_days").isNull(), "no_state")
        .otherwise("off_cadence")
    )
    return get_previous_states(get_closing_readings(readings), stored_state).select(
        *DEVICE_KEY,
        "file_date",
        col("state.file_date").alias("state_file_date"),
        "gap_days",
        status.alias("status"),
        when(is_on_cadence, col("state.ts")).alias("baseline_ts"),
        when(is_on_cadence, col("state.entry_counter")).alias("baseline_entry"),
        when(is_on_cadence, col("state.exit_counter")).alias("baseline_exit"),
    )


def merge_state(
    stored_state: DataFrame,
    closing_readings: DataFrame,
    key: Sequence[str] = DEVICE_KEY,
) -> DataFrame:
    """Upsert each device's latest closing reading into the state, unless the stored row is from a later file.

    Returns one row per device; inactive devices never expire. ``outcome`` is 'inserted', 'updated' or 'kept'.
    """
    columns = [*key, *READING_VALUES, "file_date"]
    candidates = stored_state.select(*columns, lit(False).alias("is_new")).unionByName(
        closing_readings.select(*columns, lit(True).alias("is_new"))
    )
    latest_states = candidates.groupBy(*key).agg(
        F.max(struct("file_date", "is_new", *READING_VALUES)).alias("winner"),
        bool_and("is_new").alias("unknown"),
    )
    outcome = (
        when(col("unknown"), "inserted")
        .when(col("winner.is_new"), "updated")
        .otherwise("kept")
    )
    return latest_states.select(*key, "winner.*", outcome.alias("outcome")).select(
        *columns, "outcome"
    )


def find_inactive_devices(readings: DataFrame, stored_state: DataFrame) -> DataFrame:
    """Return the devices in ``stored_state`` (which must include natural keys) that are missing from the latest file."""
    latest_file_date = filter_valid_readings(readings).agg(F.max("file_date")).scalar()
    last_seen = (
        filter_valid_readings(readings)
        .groupBy(*DEVICE_KEY)
        .agg(F.max("file_date").alias("last_seen"))
    )
    return (
        stored_state.join(last_seen, list(DEVICE_KEY), "left")
        .withColumns(
            {
                "newest": latest_file_date,
                "last_file_date": greatest("file_date", "last_seen"),
            }
        )
        .where(~col("last_seen").eqNullSafe(col("newest")))
        .select(
            "device_id",
            *DEVICE_KEY,
            "last_file_date",
            datediff("newest", "last_file_date").alias("silent_days"),
        )
    )


def count_fleet_changes(
    readings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the new, continuing, returning and last-seen devices, and the new stations, in each file."""
    device_window = Window.partitionBy(*DEVICE_KEY).orderBy("file_date")
    device_files = (
        filter_valid_readings(readings).select(*DEVICE_KEY, "file_date").distinct()
    )
    device_counts = (
        device_files.select(
            "file_date",
            datediff("file_date", lag("file_date").over(device_window)).alias(
                "gap_days"
            ),
            lead("file_date").over(device_window).isNull().alias("is_last"),
        )
        .groupBy("file_date")
        .agg(
            count("*").alias("device_count"),
            count_if(col("gap_days").isNull()).alias("new_devices"),
            count_if(col("gap_days") == rules.cadence_days).alias("continuing_devices"),
            count_if(col("gap_days") != rules.cadence_days).alias("returning_devices"),
            count_if("is_last").alias("last_seen_devices"),
        )
    )
    new_station_counts = (
        device_files.groupBy(*STATION_KEY)
        .agg(F.min("file_date").alias("file_date"))
        .groupBy("file_date")
        .agg(count("*").alias("new_stations"))
    )
    return device_counts.join(new_station_counts, "file_date", "left").fillna(
        0, "new_stations"
    )
