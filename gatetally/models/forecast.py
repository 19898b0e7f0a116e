"""Forecast each station's daily entries from a day-of-week baseline, scaled to its recent level.

Both components are medians, so they are robust to holidays, closures and surges in the history.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    greatest,
    lit,
    median,
    row_number,
    try_divide,
    when,
)

_RECENT_DAYS = 14


def forecast_entries(
    station_days: DataFrame,
    first_day: date,
    horizon_days: int = 14,
    min_history: int = 14,
) -> DataFrame:
    """Forecast entries from the station-days before ``first_day``, and join actuals where available."""
    by_station = Window.partitionBy("station_id")
    history = station_days.where(col("service_date") < lit(first_day)).withColumns(
        {
            "usual": median("entries").over(
                Window.partitionBy("station_id", F.weekday("service_date"))
            ),
            "age": row_number().over(by_station.orderBy(desc("service_date"))),
        }
    )
    weekday_medians = [
        F.max(when(F.weekday("service_date") == weekday, col("usual")))
        for weekday in range(7)
    ]
    fitted = (
        history.groupBy("station_id")
        .agg(
            count("*").alias("day_count"),
            array(*weekday_medians).alias("usual_week"),
            median("entries").alias("usual_day"),
            median(
                when(col("age") <= _RECENT_DAYS, try_divide("entries", "usual"))
            ).alias("level"),
        )
        .where(col("day_count") >= min_history)
    )
    horizon = [first_day + timedelta(offset) for offset in range(horizon_days)]
    baseline = coalesce(get("usual_week", F.weekday("service_date")), "usual_day")
    predicted = greatest(baseline * coalesce("level", lit(1.0)), lit(0.0))
    actuals = station_days.where(col("service_date").between(horizon[0], horizon[-1]))
    return (
        fitted.withColumn("service_date", explode(lit(horizon)))
        .join(actuals, ["station_id", "service_date"], "left")
        .select(
            "station_id",
            "service_date",
            predicted.alias("predicted_entries"),
            col("entries").alias("actual_entries"),
        )
    )
