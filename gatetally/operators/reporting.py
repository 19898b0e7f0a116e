"""Data quality checks on device reporting: duplicate, late, excessive and missing readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    lit,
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
from gatetally.operators.series import Series
from gatetally.operators.state import filter_valid_readings
from gatetally.rules import DEFAULT_RULES, CleaningRules
from gatetally.schemas import DEVICE_KEY, STATION_KEY
from gatetally.scratch import materialize

DAYS_PER_FILE = 7
AUDITS_PER_FILE = DAYS_PER_FILE * DAY // AUDIT_INTERVAL
SESSION_TIMEOUT = 6 * HOUR


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Find timestamps that a device reported more than once, with the spread of their counter values."""
    variants = (
        filter_valid_readings(readings)
        .groupBy(*DEVICE_KEY, "ts", "entry_counter", "exit_counter")
        .agg(
            count("*").alias("copies"),
            F.min("file_date").alias("first"),
            F.max("file_date").alias("last"),
        )
    )
    return (
        variants.groupBy(*DEVICE_KEY, "ts")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
            F.min("first").alias("first_file_date"),
            F.max("last").alias("last_file_date"),
            saturating_abs_diff(F.max("entry_counter"), F.min("entry_counter")).alias(
                "entry_spread"
            ),
            saturating_abs_diff(F.max("exit_counter"), F.min("exit_counter")).alias(
                "exit_spread"
            ),
        )
        .where(col("copies") > 1)
    )


def find_out_of_week_readings(
    readings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Find readings with timestamps outside the seven days before their file date.

    ``behind_baseline`` flags readings that sort before the device's baseline, causing it to be counted again.
    """
    age_days = datediff("file_date", start_of_day(col("ts")))
    out_of_week = filter_valid_readings(readings).where(
        ~age_days.between(1, DAYS_PER_FILE)
    )
    next_file_date = lead("file_date").over(
        Window.partitionBy(*DEVICE_KEY).orderBy("file_date")
    )
    baselines = (
        filter_valid_readings(readings)
        .groupBy(*DEVICE_KEY, "file_date")
        .agg(F.max("ts").alias("baseline_ts"))
        .withColumn("next_file", next_file_date)
        .where(datediff("next_file", "file_date") == rules.cadence_days)
        .select(*DEVICE_KEY, col("next_file").alias("file_date"), "baseline_ts")
    )
    return out_of_week.join(baselines, [*DEVICE_KEY, "file_date"], "left").select(
        "file_date",
        "line_no",
        *DEVICE_KEY,
        "ts",
        when(age_days < 1, "future").otherwise("late").alias("kind"),
        greatest(1 - age_days, age_days - DAYS_PER_FILE).alias("days_outside"),
        coalesce(col("ts") <= col("baseline_ts"), lit(False)).alias("behind_baseline"),
    )


def compute_reporting_spans(readings: DataFrame, period_seconds: int) -> DataFrame:
    """Return each device's first and last timestamp and reading count per period.

    A span cannot contain a gap as long as the period, so gap detection can use spans instead of raw readings.
    A device has at most one span per period, however often it reports.
    """
    return (
        filter_valid_readings(readings)
        .groupBy(*DEVICE_KEY, period_index(col("ts"), period_seconds).alias("period"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("reading_count"),
        )
        .drop("period")
    )


def sessionize_spans(
    device_spans: DataFrame,
    timeout: int = SESSION_TIMEOUT,
    key: Sequence[str] = DEVICE_KEY,
) -> DataFrame:
    """Merge each device's spans, which may overlap, into sessions more than ``timeout`` seconds apart."""
    span_window = Window.partitionBy(*key).orderBy("start_ts", "end_ts")
    previous_max_end = F.max("end_ts").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = when(
        previous_max_end.isNull() | (col("start_ts") - previous_max_end > timeout),
        col("start_ts"),
    )
    return (
        device_spans.withColumn("opens", session_start)
        .withColumn("start_ts", F.max("opens").over(span_window))
        .groupBy(*key, "start_ts")
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("reading_count").alias("reading_count"),
        )
    )


def find_reporting_gaps(
    readings: DataFrame, min_seconds: int = 2 * AUDIT_INTERVAL
) -> DataFrame:
    """Find each device's reporting gaps, with the number of missed audits and station readings during each gap.

    Station readings are the difference between the station's running counts at the two ends of the gap, which
    avoids a range join between gaps and readings.
    """
    previous_end = lag("end_ts").over(
        Window.partitionBy(*DEVICE_KEY).orderBy("start_ts")
    )
    gaps = materialize(
        compute_reporting_spans(readings, min_seconds)
        .select(
            *DEVICE_KEY, previous_end.alias("start_ts"), col("start_ts").alias("end_ts")
        )
        .where(col("end_ts") - col("start_ts") >= min_seconds)
    )
    counts_by_ts = filter_valid_readings(readings).groupBy(*STATION_KEY, "ts").count()
    station_sizes = filter_valid_readings(readings).groupBy(*STATION_KEY).count()
    running_counts = Series.of(
        counts_by_ts, STATION_KEY, ["ts"], station_sizes
    ).running_sum({"so_far": col("count")})
    is_gap_end = col("ts") == col("end_ts")
    readings_in_gap = F.sum(
        when(is_gap_end, col("so_far") - col("count")).otherwise(-col("so_far"))
    )
    missed_audits = period_index(col("end_ts") - col("start_ts") - 1, AUDIT_INTERVAL)
    return (
        gaps.withColumn("ts", explode(array("start_ts", "end_ts")))
        .join(running_counts.frame(), [*STATION_KEY, "ts"])
        .groupBy(
            *DEVICE_KEY, "start_ts", "end_ts", missed_audits.alias("missed_audits")
        )
        .agg(readings_in_gap.alias("station_readings"))
    )


def compute_audit_completeness(readings: DataFrame) -> DataFrame:
    """Compute, per station and file, the fraction of its devices' 42 four-hour blocks that contain a reading."""
    block = (
        period_index(col("ts") - midnight(col("file_date")), AUDIT_INTERVAL)
        + AUDITS_PER_FILE
    )
    block_bit = call_function("shiftleft", lit(1).cast("bigint"), block.cast("int"))
    covered_blocks = bit_count(
        bit_or(when(block.between(0, AUDITS_PER_FILE - 1), block_bit).otherwise(0))
    )
    return (
        filter_valid_readings(readings)
        .groupBy(*DEVICE_KEY, "file_date")
        .agg(covered_blocks.alias("blocks"))
        .groupBy(*STATION_KEY, "file_date")
        .agg(
            count("*").alias("device_count"),
            F.sum("blocks").alias("covered_blocks"),
            count_if(col("blocks") == AUDITS_PER_FILE).alias("complete_devices"),
        )
        .withColumn(
            "completeness",
            col("covered_blocks") / (AUDITS_PER_FILE * col("device_count")),
        )
    )


def find_chattering_devices(readings: DataFrame, min_percent: int = 2) -> DataFrame:
    """Find devices that account for at least ``min_percent`` of a file's rows.

    An exact count is as cheap as a sketch here: partial aggregation reduces a hot key to one row per task
    before the shuffle.
    """
    per_device = readings.groupBy("file_date", *DEVICE_KEY).agg(
        count("*").alias("estimated_rows")
    )
    # Safe to broadcast: there is only one row per file date.
    per_file = broadcast(
        per_device.groupBy("file_date").agg(F.sum("estimated_rows").alias("file_rows"))
    )
    return (
        per_device.join(per_file, "file_date")
        .where(col("estimated_rows") * 100 >= col("file_rows") * min_percent)
        .select("file_date", *DEVICE_KEY, "file_rows", "estimated_rows")
    )
