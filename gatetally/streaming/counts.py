"""Sliding-window totals per station over a stream of cleaned counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from gatetally.functions.clock import AUDIT_INTERVAL, DAY, period_index, partition_week
from gatetally.functions.numbers import sum_columns
from gatetally.operators.ridership import aggregate_by_station
from gatetally.schemas import BIGINT, TEXT, schema
from gatetally.scratch import materialize
from gatetally.session import get_parallelism
from gatetally.sources.store import Table, TableStore, get_partition_values
from gatetally.streaming.sink import write_stream_to_store

STATION_WINDOWS = Table(
    "station_windows",
    schema(
        station_id=BIGINT,
        window_start=BIGINT,
        station_name=TEXT,
        entries=BIGINT,
        exits=BIGINT,
        count_rows=BIGINT,
        period=BIGINT,
    ),
    "period",
)


def track_station_windows(
    counts: DataFrame,
    devices: DataFrame,
    stations: DataFrame,
    root: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain totals over 24-hour windows that slide every four hours in ``STATION_WINDOWS``.

    Counts can arrive arbitrarily late, so windows never close. Totals are therefore kept in the table rather than
    Spark's state store, and each micro-batch rewrites only the affected partitions. Counts are pre-aggregated into
    four-hour buckets and exploded into their six windows only after the shuffle, in the task that sums them.
    """

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        last_window_start = col("block") * AUDIT_INTERVAL
        first_window_start = last_window_start - (DAY - AUDIT_INTERVAL)
        bucket_totals = materialize(
            aggregate_by_station(
                batch_df, devices, block=period_index(col("ts"), AUDIT_INTERVAL)
            )
            .join(stations.select("station_id", "station_name"), "station_id", "left")
            .withColumns(
                {"first_start": first_window_start, "window_start": last_window_start}
            )
            .withColumn(
                "period",
                explode(
                    sequence(
                        partition_week(first_window_start),
                        partition_week(last_window_start),
                    )
                ),
            )
            .drop("block")
        )
        affected_partitions = get_partition_values(bucket_totals, "period")
        existing_totals = store.read(STATION_WINDOWS, affected_partitions).withColumn(
            "first_start", col("window_start")
        )
        store.replace(
            STATION_WINDOWS,
            _sum_window_totals(existing_totals.unionByName(bucket_totals)),
            affected_partitions,
        )

    return write_stream_to_store(
        counts.select("device_id", "ts", "entries", "exits"), root, process_batch, every
    )


def _sum_window_totals(totals: DataFrame) -> DataFrame:
    """Explode rows into the windows from ``first_start`` to ``window_start`` within their ``period``, and sum each."""
    window_starts = sequence(
        "first_start", "window_start", lit(AUDIT_INTERVAL).cast("bigint")
    )
    return (
        totals.repartitionByRange(
            get_parallelism(totals.sparkSession), "period", "station_id"
        )
        .withColumn("window_start", explode(window_starts))
        .where(partition_week(col("window_start")) == col("period"))
        .groupBy("station_id", "window_start", "station_name", "period")
        .agg(*sum_columns("entries", "exits", "count_rows"))
        .sortWithinPartitions("period", "station_id", "window_start")
    )
