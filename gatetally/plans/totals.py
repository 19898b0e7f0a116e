"""A table of daily station totals, updated incrementally by file."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from gatetally.functions.clock import start_of_day
from gatetally.functions.numbers import sum_columns
from gatetally.operators.ridership import aggregate_by_station
from gatetally.schemas import BIGINT, DATE, schema
from gatetally.scratch import materialize, scratch_scope
from gatetally.sources.store import Table, TableStore, get_partition_values

DAILY_TOTALS = Table(
    "daily_totals",
    schema(
        station_id=BIGINT,
        service_date=DATE,
        entries=BIGINT,
        exits=BIGINT,
        count_rows=BIGINT,
        last_file_date=DATE,
        month=DATE,
    ),
    "month",
)


def add_to_totals(
    counts: DataFrame, devices: DataFrame, totals_path: str
) -> list[date]:
    """Merge the counts of complete files into the table at ``totals_path`` and return the new file dates.

    Previously added files are skipped. Only the month partitions that receive new rows are rewritten,
    regardless of their age.
    """
    store = TableStore(counts.sparkSession, totals_path)
    processed_dates = store.notes.setdefault("files", [])
    new_dates = [
        day
        for day in get_partition_values(counts, "file_date")
        if day.isoformat() not in processed_dates
    ]
    if new_dates:
        daily_totals = aggregate_by_station(
            counts.where(col("file_date").isin(new_dates)),
            devices,
            service_date=start_of_day(col("ts")),
            last_file_date=col("file_date"),
        )
        with scratch_scope(store.spark):
            store.merge(
                DAILY_TOTALS,
                materialize(daily_totals).withColumn(
                    "month", trunc("service_date", "month")
                ),
                _aggregate_daily_totals,
            )
        processed_dates.extend(day.isoformat() for day in new_dates)
        store.commit()
    return new_dates


def _aggregate_daily_totals(days: DataFrame) -> DataFrame:
    return days.groupBy("station_id", "service_date", "month").agg(
        *sum_columns("entries", "exits", "count_rows"),
        F.max("last_file_date").alias("last_file_date")
    )


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    return TableStore(spark, totals_path).read(DAILY_TOTALS).drop("month")
