"""Parse the lines of weekly files into typed readings and rejected records.

Legacy lines contain ``ca,unit,scp`` followed by any number of ``date,time,description,entry,exit`` groups.
Modern files start with a header; each line contains the three keys, the station's name, lines and division,
and one such group. Parsing is a narrow transformation and needs no shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
)

from gatetally import schemas
from gatetally.functions import fields, file_names
from gatetally.functions.numbers import sum_columns
from gatetally.operators.evaluation import with_columns_no_pushdown
from gatetally.schemas import DEVICE_KEY, STATION_KEY, STATION_LABEL

REJECT_REASONS = BAD_COLUMN_COUNT, BAD_TIMESTAMP, BAD_COUNTER = (
    "bad_column_count",
    "bad_timestamp",
    "bad_counter",
)

_GROUP_WIDTH = 5
_LEGACY_PREFIX_WIDTH = len(DEVICE_KEY)
_MODERN_PREFIX_WIDTH = len(DEVICE_KEY) + len(STATION_LABEL)
_WHOLE_LINE_SLOT = -1


def weekly_lines(lines: DataFrame) -> DataFrame:
    """Keep lines whose ``file_name`` matches the weekly file pattern, and add ``file_date``."""
    dated_lines = with_columns_no_pushdown(
        lines, {"file_date": file_names.file_date(col("file_name"))}
    )
    return dated_lines.where(col("file_date").isNotNull())


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(file_date, line_no, raw_line)`` rows into one row per field group.

    ``slot`` is the group's zero-based index in its line. A line with the wrong field count yields a single row
    with slot -1. ``reason`` and ``raw_line`` are set only on rejected rows. See ``select_readings`` and
    ``select_rejects``.
    """
    is_modern = file_names.is_modern_layout(col("file_date"))
    prefix_width = when(is_modern, _MODERN_PREFIX_WIDTH).otherwise(_LEGACY_PREFIX_WIDTH)
    groups = (
        lines.where(~(is_modern & (col("line_no") == 0)))
        .select(
            "file_date",
            "line_no",
            "raw_line",
            fields.split_fields(col("raw_line")).alias("fields"),
        )
        .withColumn(
            "slot", explode(_slot_indexes(size("fields") - prefix_width, is_modern))
        )
        .withColumn("start", prefix_width + col("slot") * _GROUP_WIDTH)
    )
    date, time, description, entry, exit_ = (
        get("fields", col("start") + i) for i in range(_GROUP_WIDTH)
    )
    typed_columns = {
        "ts": fields.epoch_seconds(date, time),
        "entry_counter": fields.counter_value(entry),
        "exit_counter": fields.counter_value(exit_),
    }
    reason = (
        when(col("slot") == _WHOLE_LINE_SLOT, BAD_COLUMN_COUNT)
        .when(col("ts").isNull(), BAD_TIMESTAMP)
        .when(col("entry_counter").isNull() | col("exit_counter").isNull(), BAD_COUNTER)
    )
    return with_columns_no_pushdown(groups, typed_columns).select(
        "file_date",
        "line_no",
        "slot",
        *(get("fields", i).alias(name) for i, name in enumerate(DEVICE_KEY)),
        *(
            when(is_modern, get("fields", i)).alias(name)
            for i, name in enumerate(STATION_LABEL, _LEGACY_PREFIX_WIDTH)
        ),
        *typed_columns,
        description.alias("description"),
        reason.alias("reason"),
        size("fields").alias("field_count"),
        when(reason.isNotNull(), col("raw_line")).alias("raw_line"),
    )


def _slot_indexes(group_field_count: Column, is_modern: Column) -> Column:
    """Return a line's slot indexes, given the number of fields after its prefix."""
    has_valid_width = when(is_modern, group_field_count == _GROUP_WIDTH).otherwise(
        pmod(group_field_count, lit(_GROUP_WIDTH)) == 0
    )
    last_slot = (group_field_count / _GROUP_WIDTH).cast("int") - 1
    return when(~has_valid_width, array(lit(_WHOLE_LINE_SLOT))).when(
        group_field_count > 0, sequence(lit(0), last_slot)
    )


def select_readings(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed cumulative readings."""
    return parsed.where(col("reason").isNull()).select(schemas.PARSED_READINGS.names)


def select_rejects(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines and groups with their position, reject reason and raw text."""
    return parsed.where(col("reason").isNotNull()).select(schemas.REJECTS.names)


def count_parse_outcomes(readings: DataFrame, rejects: DataFrame) -> DataFrame:
    """Count rows and distinct source lines per file and outcome ('reading' or a reject reason)."""
    outcomes = readings.select(
        "file_date", lit("reading").alias("outcome"), "line_no"
    ).unionByName(
        rejects.select("file_date", col("reason").alias("outcome"), "line_no")
    )
    return outcomes.groupBy("file_date", "outcome").agg(
        count("*").alias("row_count"),
        count_distinct("line_no").alias("line_count"),
        F.min("line_no").alias("first_line_no"),
    )


def profile_files(lines: DataFrame) -> DataFrame:
    """Profile each weekly file: layout, parse outcomes, station and device counts, and time range."""
    is_reading = col("reason").isNull()
    count_columns = ["reading_count", *REJECT_REASONS]
    per_device = (
        parse_lines(lines)
        .groupBy(
            "file_date",
            *(when(is_reading, col(name)).alias(name) for name in DEVICE_KEY),
        )
        .agg(
            count_if(is_reading).alias("reading_count"),
            *(
                count_if(col("reason") == reason).alias(reason)
                for reason in REJECT_REASONS
            ),
            F.min(when(is_reading, col("ts"))).alias("first_ts"),
            F.max(when(is_reading, col("ts"))).alias("last_ts"),
        )
    )
    per_file = per_device.groupBy("file_date").agg(
        *sum_columns(*count_columns),
        count_distinct(*STATION_KEY).alias("station_count"),
        count("scp").alias("device_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return (
        lines.groupBy(
            "file_date", file_names.layout_for_date(col("file_date")).alias("layout")
        )
        .agg(count("*").alias("line_count"))
        .join(per_file, "file_date", "left")
        .fillna(0, [*count_columns, "station_count", "device_count"])
    )


def build_label_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's name, lines and division from modern files.

    Each file contributes the station's most frequent label, with ties broken by the latest line. The windows
    run over one row per station and file, so partition size is bounded by the number of file dates.
    """
    modern_readings = parse_lines(
        lines.where(file_names.is_modern_layout(col("file_date")))
    ).where(col("reason").isNull())
    per_file = (
        modern_readings.groupBy(*STATION_KEY, "file_date", *STATION_LABEL)
        .agg(struct(count("*"), F.max("line_no")).alias("support"))
        .groupBy(*STATION_KEY, "file_date")
        .agg(max_by(struct(*STATION_LABEL), "support").alias("label"))
    )
    station_window = Window.partitionBy(*STATION_KEY).orderBy("file_date")
    label_changed = ~col("label").eqNullSafe(lag("label").over(station_window))
    versions = (
        per_file.withColumn("changed_on", when(label_changed, col("file_date")))
        .withColumn("valid_from", F.max("changed_on").over(station_window))
        .groupBy(*STATION_KEY, "valid_from", "label")
        .agg(count("*").alias("file_count"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy(*STATION_KEY).orderBy("valid_from")
    )
    return versions.select(
        *STATION_KEY, "valid_from", valid_to.alias("valid_to"), "label.*", "file_count"
    )
