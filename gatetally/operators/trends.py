"""Time series analysis of daily station entries. All operators take ``ridership.aggregate_by_station_day`` output.

Days without counts are treated as missing, not as zero.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    median,
    min_by,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    unix_date,
    weekday,
)

from gatetally.functions.numbers import zero_if_null
from gatetally.schemas import DATE, INT, schema
from gatetally.scratch import materialize
from gatetally.sources.tables import create_small_df


def compute_rolling_metrics(station_days: DataFrame) -> DataFrame:
    """Return daily entries with 7- and 28-day rolling means, a running total and a week-over-week comparison."""
    date_window = Window.partitionBy("station_id").orderBy(unix_date("service_date"))
    return station_days.select(
        "station_id",
        "service_date",
        "entries",
        avg("entries").over(date_window.rangeBetween(-6, 0)).alias("mean_7"),
        avg("entries").over(date_window.rangeBetween(-27, 0)).alias("mean_28"),
        F.sum("entries").over(date_window).alias("running_entries"),
        F.sum("entries")
        .over(date_window.rangeBetween(-7, -7))
        .alias("week_ago_entries"),
    ).withColumn("week_ratio", try_divide("entries", "week_ago_entries"))


def find_anomalous_days(
    station_days: DataFrame, min_samples: int = 5, min_score: float = 5
) -> DataFrame:
    """Return days more than ``min_score`` median absolute deviations (MAD) from their station and weekday median."""
    weekday_window = Window.partitionBy("station_id", "weekday")
    deviation = col("entries") - col("usual_entries")
    mad = col("usual_deviation")
    return (
        station_days.withColumn("weekday", weekday("service_date"))
        .withColumns(
            {
                "usual_entries": median("entries").over(weekday_window),
                "peers": count("*").over(weekday_window),
            }
        )
        .withColumn("usual_deviation", median(F.abs(deviation)).over(weekday_window))
        .where(
            (col("peers") >= min_samples)
            & (mad > 0)
            & (F.abs(deviation) > min_score * mad)
        )
        .select(
            "station_id",
            "service_date",
            "entries",
            "usual_entries",
            "usual_deviation",
            (deviation / mad).alias("score"),
        )
    )


def detect_level_shifts(station_days: DataFrame, min_days: int = 14) -> DataFrame:
    """Find each station's least-squares change point, with at least ``min_days`` days on each side.

    The best split maximises the explained variance, which running sums give for all splits at once. Decimal
    arithmetic preserves ties, so the earliest of equally good splits is chosen.
    """
    date_window = Window.partitionBy("station_id").orderBy("service_date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = station_days.select(
        "station_id",
        col("service_date").alias("shift_date"),
        count("*").over(preceding_window).alias("days_before"),
        (count("*").over(full_window) - count("*").over(preceding_window)).alias(
            "days_after"
        ),
        F.sum("entries").over(preceding_window).alias("sum_before"),
        (
            F.sum("entries").over(full_window) - F.sum("entries").over(preceding_window)
        ).alias("sum_after"),
    )
    days_before, days_after, sum_before, sum_after = map(col, splits.columns[2:])
    contrast = (sum_before * days_after - sum_after * days_before).cast(
        "decimal(19, 0)"
    )
    split_score = contrast * contrast / (days_before * days_after)
    split_stats = struct(
        "shift_date",
        days_before,
        days_after,
        (sum_before / days_before).alias("mean_before"),
        (sum_after / days_after).alias("mean_after"),
    )
    return (
        splits.where(least(days_before, days_after) >= min_days)
        .groupBy("station_id")
        .agg(min_by(split_stats, struct(-split_score, "shift_date")).alias("best"))
        .select("station_id", "best.*")
    )


def fit_linear_trends(station_days: DataFrame, min_days: int = 14) -> DataFrame:
    """Fit a least-squares linear trend to each station's daily entries, with weekday fixed effects.

    Demeaning dates and entries by weekday gives a regression through the origin with the same slope
    and residuals (Frisch and Waugh, 1933).
    """
    station_window = Window.partitionBy("station_id")
    weekday_window = station_window.orderBy(weekday("service_date")).rangeBetween(0, 0)
    epoch_day = unix_date("service_date")
    x = col("x")
    y = col("y")
    residual = y - col("slope") * x
    return (
        station_days.withColumns(
            {
                "x": epoch_day - avg(epoch_day).over(weekday_window),
                "y": col("entries") - avg("entries").over(weekday_window),
            }
        )
        .withColumn(
            "slope",
            try_divide(
                F.sum(x * y).over(station_window), F.sum(x * x).over(station_window)
            ),
        )
        .groupBy("station_id")
        .agg(
            count("*").alias("day_count"),
            avg("entries").alias("mean_entries"),
            F.max("slope").alias("slope_per_day"),
            sqrt(avg(residual * residual)).alias("residual_rms"),
        )
        .where(col("day_count") >= min_days)
    )


def fill_missing_days(station_days: DataFrame, iterations: int = 10) -> DataFrame:
    """Impute each station's missing days as its station level multiplied by a system-wide date factor.

    Only dates within the station's date range on which at least one station reported are filled. Levels and
    factors are fitted alternately. Each station is one row, and only per-date sums are collected or broadcast, so
    iterations do not shuffle station rows.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    station_days = materialize(
        station_days.select("station_id", "service_date", "entries")
    )
    daily_totals = dict(
        sorted(station_days.groupBy("service_date").sum("entries").collect())
    )
    date_lookup = broadcast(
        create_small_df(
            station_days.sparkSession,
            enumerate(daily_totals),
            schema(date_no=INT, service_date=DATE),
        )
    )
    stations = materialize(
        station_days.join(date_lookup, "service_date")
        .groupBy("station_id")
        .agg(
            sort_array(collect_list("date_no")).alias("reported"),
            F.sum("entries").alias("total"),
        )
    )

    date_factors = _constant_array(1.0 for _ in daily_totals)
    for _ in range(iterations):
        station_levels = stations.withColumn(
            "level",
            zero_if_null(try_divide("total", _sum_at(date_factors, col("reported")))),
        )
        levels_by_date = station_levels.select(
            explode("reported").alias("date_no"), "level"
        ).groupBy("date_no")
        level_sums = [
            level for _, level in sorted(levels_by_date.sum("level").collect())
        ]
        date_factors = _constant_array(
            total / level if level else 0.0
            for total, level in zip(daily_totals.values(), level_sums)
        )

    missing_date_indexes = array_except(
        sequence(array_min("reported"), array_max("reported")), "reported"
    )
    estimates = (
        station_levels.select(
            "station_id", "level", explode(missing_date_indexes).alias("date_no")
        )
        .join(date_lookup, "date_no")
        .select(
            "station_id",
            "service_date",
            (col("level") * get(date_factors, "date_no")).alias("entries"),
        )
    )
    return station_days.withColumn("estimated", lit(False)).unionByName(
        estimates.withColumn("estimated", lit(True))
    )


def _constant_array(values: Iterable[float]) -> Column:
    """Build an array literal as one SQL expression, because ``F.lit`` makes several JVM calls per element."""
    return expr(f"array({', '.join(f'{value!r}D' for value in values)})").cast(
        "array<double>"
    )


def _sum_at(values: Column, indexes: Column) -> Column:
    return aggregate(indexes, lit(0.0), lambda acc, index: acc + get(values, index))
