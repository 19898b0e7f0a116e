"""Ridership reports over cleaned counts.

Counts are pre-aggregated per device before joining the device table. This makes the join input several times
smaller and removes the skew caused by chattering devices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    grouping,
    lit,
    median,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
    trunc,
    try_divide,
    upper,
    when,
)

from gatetally.functions.clock import (
    HOUR,
    audit_block,
    is_weekend,
    second_of_day,
    start_of_day,
    iso_weekday,
)
from gatetally.functions.numbers import alias_columns, sum_columns
from gatetally.operators.dimensions import build_device_lookup
from gatetally.operators.groups import with_group_aggregates
from gatetally.operators.series import Series
from gatetally.schemas import DEVICE_KEY, STATION_KEY
from gatetally.scratch import materialize

# A count belongs to a day part if its interval ends within (start hour, end hour].
DAY_PARTS = {"morning": (6, 14), "evening": (14, 22)}
UNKNOWN_LINE = "?"

# Keeping the 2 ** 14 smallest hashes gives about 0.8 percent error; distinct counts below that size are exact.
_SKETCH_BITS = 14


def get_device_station_ids(devices: DataFrame) -> DataFrame:
    """Return ``device_id`` and ``station_id`` for devices assigned to a station."""
    return devices.select("device_id", "station_id").dropna()


def aggregate_by_device(counts: DataFrame, **group_columns: Column) -> DataFrame:
    """Aggregate ``entries``, ``exits`` and ``count_rows`` by ``device_id`` and ``group_columns``."""
    return counts.groupBy("device_id", *alias_columns(group_columns)).agg(
        *sum_columns("entries", "exits"), count("*").alias("count_rows")
    )


def aggregate_by_station(
    counts: DataFrame, devices: DataFrame, **group_columns: Column
) -> DataFrame:
    """Aggregate counts by ``station_id`` and ``group_columns``, excluding devices with no station."""
    return (
        aggregate_by_device(counts, **group_columns)
        .join(get_device_station_ids(devices), "device_id")
        .groupBy("station_id", *group_columns)
        .agg(*sum_columns("entries", "exits", "count_rows"))
    )


def aggregate_by_station_day(counts: DataFrame, devices: DataFrame) -> DataFrame:
    """Aggregate counts by station and ``service_date``, which bounds per-station windows to one row per day."""
    return aggregate_by_station(counts, devices, service_date=_service_date())


def compute_daily_ridership(device_counts: DataFrame) -> DataFrame:
    """Compute daily station totals from counts that still have their natural keys."""
    return (
        device_counts.groupBy(*DEVICE_KEY, _service_date().alias("service_date"))
        .agg(*sum_columns("entries", "exits"), count("*").alias("count_rows"))
        .groupBy(*STATION_KEY, "service_date")
        .agg(
            *sum_columns("entries", "exits", "count_rows"),
            count("*").alias("device_count"),
        )
    )


def rank_busiest_stations(
    counts: DataFrame, devices: DataFrame, stations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank each file's busiest stations, with their share of its traffic and their previous week's rank.

    Each task shuffles only its local top N, so a file's full station list is never sorted in a single partition.
    """
    traffic = (col("entries") + col("exits")).alias("traffic")
    weekly_traffic = materialize(
        aggregate_by_station(counts, devices, file_date=col("file_date")).select(
            "file_date", "station_id", traffic
        )
    )
    rank = row_number().over(
        Window.partitionBy("file_date").orderBy(desc("traffic"), "station_id")
    )
    top_stations = weekly_traffic.withColumn("rank_no", rank).where(
        col("rank_no") <= top_n
    )
    return (
        top_stations.join(
            weekly_traffic.groupBy("file_date").agg(F.sum("traffic").alias("total")),
            "file_date",
        )
        .join(
            _compute_previous_week_ranks(top_stations, weekly_traffic),
            ["file_date", "station_id"],
            "left",
        )
        .join(stations, "station_id", "left")
        .withColumn("traffic_share", try_divide("traffic", "total"))
        .select(
            "file_date",
            "rank_no",
            "station_id",
            "station_name",
            "traffic",
            "traffic_share",
            "prior_rank",
        )
    )


def _compute_previous_week_ranks(
    top_stations: DataFrame, weekly_traffic: DataFrame
) -> DataFrame:
    """Compute each top station's rank in the previous week by counting the stations ranked at or above it.

    Both broadcast tables contain only a few rows per file.
    """
    sort_key = struct((-col("traffic")).alias("behind"), "station_id")
    previous_week = weekly_traffic.select(
        date_add("file_date", 7).alias("file_date"), "station_id", sort_key.alias("was")
    )
    top_station_sort_keys = previous_week.join(
        broadcast(top_stations), ["file_date", "station_id"], "left_semi"
    )
    return (
        previous_week.select("file_date", col("was").alias("rival"))
        .join(broadcast(top_station_sort_keys), "file_date")
        .groupBy("file_date", "station_id")
        .agg(count_if(col("rival") <= col("was")).cast("int").alias("prior_rank"))
    )


def compute_weekday_profile(counts: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute each station's typical and peak traffic per weekday and four-hour block, over dates with counts."""
    block_totals = aggregate_by_station(
        counts, devices, service_date=_service_date(), block_no=audit_block(col("ts"))
    )
    return block_totals.groupBy(
        "station_id", iso_weekday(col("service_date")).alias("weekday_no"), "block_no"
    ).agg(
        count("*").alias("day_count"),
        avg("entries").alias("mean_entries"),
        avg("exits").alias("mean_exits"),
        median("entries").alias("median_entries"),
        F.max("entries").alias("peak_entries"),
    )


def compute_monthly_rollup(
    counts: DataFrame, devices: DataFrame, stations: DataFrame
) -> DataFrame:
    """Roll up monthly totals by station name, by division and system-wide. ``grain`` identifies the level."""
    grain = when(grouping("division") == 1, "system").when(
        grouping("station_name") == 1, "division"
    )
    levels = ["service_month", "division", "station_name"]
    return (
        aggregate_by_device(counts, service_month=trunc(_service_date(), "month"))
        .join(build_device_lookup(stations, devices), "device_id", "left")
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            grain.otherwise("name").alias("grain"),
            *sum_columns("entries", "exits"),
            count("device_id").alias("device_count"),
        )
        .select(
            "service_month",
            "grain",
            "division",
            "station_name",
            "entries",
            "exits",
            "device_count",
        )
    )


def compute_line_ridership(
    counts: DataFrame, devices: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute daily totals per line, splitting each station's counts equally among its line codes.

    Each distinct letter or digit in ``line_name`` is one line code.
    """
    line_codes = array_distinct(
        transform(regexp_extract_all("line_name", lit("[A-Za-z0-9]"), 0), upper)
    )
    station_lines = stations.select("station_id", line_codes.alias("lines")).where(
        size("lines") > 0
    )
    return (
        aggregate_by_station_day(counts, devices)
        .join(station_lines, "station_id", "left")
        .withColumn("lines", coalesce("lines", array(lit(UNKNOWN_LINE))))
        .withColumn("line_code", explode("lines"))
        .groupBy("line_code", "service_date")
        .agg(
            *(
                F.sum(col(name) / size("lines")).alias(name)
                for name in ("entries", "exits")
            ),
            count("*").alias("station_count"),
        )
    )


def compute_device_shares(counts: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute each device's share of its station's entries, ranked busiest first and including idle devices."""
    totals = (
        counts.groupBy("device_id", _service_date())
        .agg(*sum_columns("entries", "exits"), bool_or(_is_active()).alias("active"))
        .groupBy("device_id")
        .agg(*sum_columns("entries", "exits"), count_if("active").alias("active_days"))
    )
    device_traffic = materialize(
        get_device_station_ids(devices).join(totals, "device_id", "left").fillna(0)
    )
    with_station_totals = with_group_aggregates(
        device_traffic,
        ["station_id"],
        ["device_id"],
        {"station_entries": (F.sum, col("entries"))},
    ).withColumn("behind", -col("entries"))
    return (
        Series.of(
            with_station_totals,
            ["station_id"],
            ["behind", "device_id"],
            sizes=device_traffic.groupBy("station_id").count(),
        )
        .running_sum({"rank_no": lit(1), "entries_so_far": col("entries")})
        .frame()
        .select(
            "device_id",
            "station_id",
            "entries",
            "exits",
            "active_days",
            col("rank_no").cast("int"),
            try_divide("entries", "station_entries").alias("entry_share"),
            try_divide("entries_so_far", "station_entries").alias("cumulative_share"),
        )
    )


def compute_commuter_balance(counts: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute each station's weekday morning and evening flows.

    ``home_index`` is positive where riders mostly enter in the morning and exit in the evening.
    """
    second = second_of_day(col("ts"))
    is_weekday = ~is_weekend(_service_date())
    day_part = coalesce(
        *(
            when(is_weekday & (second > start * HOUR) & (second <= end * HOUR), part)
            for part, (start, end) in DAY_PARTS.items()
        )
    )
    flows = {
        f"{part}_{name}": F.sum(when(col("day_part") == part, col(name)).otherwise(0))
        for part in DAY_PARTS
        for name in ("entries", "exits")
    }
    home_traffic = col("morning_entries") + col("evening_exits")
    work_traffic = col("morning_exits") + col("evening_entries")
    return (
        aggregate_by_device(counts, day_part=day_part)
        .join(get_device_station_ids(devices), "device_id")
        .groupBy("station_id")
        .agg(*alias_columns(flows))
        .withColumn(
            "home_index",
            try_divide(home_traffic - work_traffic, home_traffic + work_traffic),
        )
    )


def estimate_active_devices(
    counts: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate the number of distinct devices with any traffic in the trailing windows ending on each day.

    One sketch is built per day, and the windows merge those sketches instead of rescanning the counts. A theta
    sketch depends only on the set of devices, not on row order or duplicates.
    """
    daily_sketches = (
        counts.where(col("device_id").isNotNull() & _is_active())
        .groupBy(_service_date().alias("day"))
        .agg(
            count("*").alias("active_rows"),
            theta_sketch_agg("device_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    age, sketch = col("age"), col("sketch")
    estimates = {
        f"devices_{days}": theta_sketch_estimate(
            theta_union_agg(when(age < days, sketch), _SKETCH_BITS)
        )
        for days in window_days
    }
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("day", age).alias("service_date"))
        .agg(
            F.sum(when(age == 0, col("active_rows"))).alias("active_rows"),
            *alias_columns(estimates),
        )
        .where(col("active_rows").isNotNull())
    )


def _service_date() -> Column:
    return start_of_day(col("ts"))


def _is_active() -> Column:
    return (col("entries") > 0) | (col("exits") > 0)
