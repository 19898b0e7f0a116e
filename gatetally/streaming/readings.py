"""Structured Streaming jobs for cumulative counter readings.

These jobs do not use watermarks: readings can arrive weeks late or have timestamps years in the future, and all of
them must be processed. State is stored in the output tables, and each micro-batch reads and rewrites only the data
it affects.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, struct
from pyspark.sql.streaming import StreamingQuery

from gatetally import schemas
from gatetally.functions.clock import partition_week
from gatetally.operators import decumulation, reporting, state
from gatetally.rules import DEFAULT_RULES, CleaningRules
from gatetally.schemas import BIGINT, DATE, DEVICE_KEY, TEXT, schema
from gatetally.scratch import materialize
from gatetally.session import run_concurrently
from gatetally.sources.store import Table, TableStore, get_partition_values
from gatetally.streaming.sink import write_stream_to_store

_DEVICE_FIELDS = dict.fromkeys(DEVICE_KEY, TEXT)
_COUNTER_FIELDS = dict(entry_counter=BIGINT, exit_counter=BIGINT)

INTERVAL_COUNTS = Table("interval_counts", schemas.DEVICE_COUNTS)
CARRIED_STATE = Table("carried_state", schemas.DEVICE_STATE)
LATEST_CHANGES = Table(
    "latest_changes",
    schema(
        **_DEVICE_FIELDS,
        file_date=DATE,
        line_no=BIGINT,
        ts=BIGINT,
        description=TEXT,
        **_COUNTER_FIELDS,
        first_file_date=DATE,
        reading_count=BIGINT,
    ),
)
DISTINCT_READINGS = Table(
    "distinct_readings",
    schema(**_DEVICE_FIELDS, ts=BIGINT, **_COUNTER_FIELDS, period=BIGINT),
    "period",
)
PARTIAL_SESSIONS = Table(
    "session_pieces",
    schema(
        **_DEVICE_FIELDS,
        start_ts=BIGINT,
        end_ts=BIGINT,
        reading_count=BIGINT,
        period=BIGINT,
    ),
    "period",
)


def decumulate(
    readings: DataFrame,
    root: str,
    every: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append cleaned counts to ``INTERVAL_COUNTS``. Micro-batches must contain complete files, in date order.

    Each device's closing reading is persisted in ``CARRIED_STATE``. Micro-batches use the same operators as a
    batch load, so a skewed device key is still split across tasks.
    """

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        state_df = store.read(CARRIED_STATE)
        closing_df = materialize(state.get_closing_readings(batch_df))
        _enforce_file_order(store, get_partition_values(closing_df, "file_date"))
        series_df = decumulation.build_series_with_baselines(
            batch_df, state.get_baselines(closing_df, state_df, rules=rules), closing_df
        )
        run_concurrently(
            store.spark,
            lambda: store.append(
                INTERVAL_COUNTS, decumulation.clean_series(series_df, rules)
            ),
            lambda: store.replace(
                CARRIED_STATE, state.merge_state(state_df, closing_df)
            ),
        )

    return write_stream_to_store(readings, root, process_batch, every)


def _enforce_file_order(store: TableStore, file_dates: Sequence[date]) -> None:
    """Fail the stream if a file arrives out of order or spans micro-batches, as emitted counts are never updated."""
    for file_date in map(date.isoformat, file_dates):
        if file_date <= store.notes.get("newest_file", ""):
            raise ValueError(
                f"readings of file {file_date} arrived after file {store.notes['newest_file']} was cleaned"
            )
        store.notes["newest_file"] = file_date


def track_latest(
    readings: DataFrame, root: str, every: str | None = None, compact_after: int = 32
) -> StreamingQuery:
    """Upsert each device's latest raw reading for ``read_latest_readings``, regardless of arrival order.

    Each upsert appends one row per device in the micro-batch. After ``compact_after`` upserts, the next one compacts
    the table to one row per device.
    """

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        if len(store.paths(LATEST_CHANGES)) < compact_after:
            store.append(LATEST_CHANGES, _merge_latest_changes(batch_df))
        else:
            store.replace(
                LATEST_CHANGES,
                _merge_latest_changes(store.read(LATEST_CHANGES).unionByName(batch_df)),
            )

    initial_aggregates = {"first_file_date": col("file_date"), "reading_count": lit(1)}
    changes_df = (
        state.filter_valid_readings(readings)
        .withColumns(initial_aggregates)
        .select(LATEST_CHANGES.schema.names)
    )
    return write_stream_to_store(changes_df, root, process_batch, every)


def read_latest_readings(store: TableStore) -> DataFrame:
    """Return the latest reading for each device from the table maintained by ``track_latest``."""
    return _merge_latest_changes(store.read(LATEST_CHANGES))


def _merge_latest_changes(changes_df: DataFrame) -> DataFrame:
    merged_df = changes_df.groupBy(*DEVICE_KEY).agg(
        F.max(
            struct("file_date", "ts", "line_no", "description", *_COUNTER_FIELDS)
        ).alias("latest"),
        F.min("first_file_date").alias("first_file_date"),
        F.sum("reading_count").alias("reading_count"),
    )
    return merged_df.select("*", "latest.*").select(LATEST_CHANGES.schema.names)


def deduplicate(
    readings: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated readings to ``DISTINCT_READINGS``, no matter how far apart the duplicates arrive.

    A single sort both groups incoming and existing duplicates and puts the rows in storage order.
    """
    dedup_keys = ["period", *DEVICE_KEY, "ts", *_COUNTER_FIELDS]

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        existing_df = store.read(
            DISTINCT_READINGS, get_partition_values(batch_df, "period")
        )
        ranked_df = (
            existing_df.withColumn("is_new", lit(False))
            .unionByName(batch_df.withColumn("is_new", lit(True)))
            .repartitionByRange(*dedup_keys)
            .withColumn(
                "copy_no",
                row_number().over(Window.partitionBy(dedup_keys).orderBy("is_new")),
            )
        )
        store.append(
            DISTINCT_READINGS, ranked_df.where(col("is_new") & (col("copy_no") == 1))
        )

    valid_df = state.filter_valid_readings(readings).withColumn(
        "period", partition_week(col("ts"))
    )
    return write_stream_to_store(
        valid_df.select(dedup_keys), root, process_batch, every
    )


def track_sessions(
    readings: DataFrame,
    root: str,
    every: str | None = None,
    timeout: int = reporting.SESSION_TIMEOUT,
) -> StreamingQuery:
    """Sessionize each device's readings for ``read_sessions``. A late reading may merge two sessions.

    Sessions are stored as partial sessions partitioned by week, so a micro-batch rewrites only the partitions it has
    readings for, even when a session spans many weeks.
    """

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        if store.notes.setdefault("session_timeout", timeout) != timeout:
            raise ValueError(f"the sessions in {root} were made with another timeout")
        spans_df = materialize(
            reporting.compute_reporting_spans(batch_df, timeout).withColumn(
                "period", partition_week(col("start_ts"))
            )
        )
        store.merge(PARTIAL_SESSIONS, spans_df, merge_partial_sessions)

    def merge_partial_sessions(partial_sessions_df: DataFrame) -> DataFrame:
        return reporting.sessionize_spans(
            partial_sessions_df, timeout, [*DEVICE_KEY, "period"]
        ).hint("rebalance", "period")

    return write_stream_to_store(readings, root, process_batch, every)


def read_sessions(store: TableStore) -> DataFrame:
    """Return one row per session from the table maintained by ``track_sessions``."""
    timeout = store.notes.get("session_timeout", reporting.SESSION_TIMEOUT)
    return reporting.sessionize_spans(store.read(PARTIAL_SESSIONS), timeout)
