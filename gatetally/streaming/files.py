"""Streaming ingestion of the publisher's index pages, weekly files and individual lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gatetally import schemas
from gatetally.functions import file_names
from gatetally.operators import manifest, parsing
from gatetally.plans.load import load_files
from gatetally.rules import DEFAULT_RULES, CleaningRules
from gatetally.schemas import DATE, TEXT, TIMESTAMP_NTZ, schema
from gatetally.scratch import materialize
from gatetally.session import run_concurrently
from gatetally.sources.store import Table, TableStore, get_partition_values
from gatetally.sources.text import list_weekly_files
from gatetally.streaming.sink import write_stream_to_store, start

FEED_READINGS = Table("readings", schemas.PARSED_READINGS)
FEED_REJECTS = Table("rejects", schemas.REJECTS)
PENDING_FILES = Table(
    "pending_files",
    schema(
        file_name=TEXT,
        file_date=DATE,
        file_url=TEXT,
        first_seen=TIMESTAMP_NTZ,
        last_seen=TIMESTAMP_NTZ,
    ),
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def watch_folder(
    spark: SparkSession,
    folder: str,
    warehouse: str,
    every: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Load weekly files into the warehouse as they land in a folder, in any order.

    The stream only discovers new files. The batch load reads their contents, splits large files, corrects the weeks
    following a late-arriving file, and skips files already loaded. Files must appear atomically, as they do from the
    download job. The stream processes each file name once, so a new version of a file requires a batch load.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_file_dates = set(get_partition_values(batch_df, "file_date"))
        files = [
            file
            for file in list_weekly_files(spark, folder)
            if file.file_date in new_file_dates
        ]
        load_files(spark, files, warehouse, rules)

    # By default Spark ignores a file that was last modified over a week before the newest one it has seen.
    source = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("maxFileAge", "36500d")
        .load(folder)
    )
    file_dates = source.select(
        file_names.file_date(file_names.base_name(col("path"))).alias("file_date")
    ).dropna()
    return start(file_dates.writeStream.foreachBatch(load_batch), warehouse, every)


def parse_feed(lines: DataFrame, root: str, every: str | None = None) -> StreamingQuery:
    """Parse ``(file_name, line_no, raw_line)`` in any order into ``FEED_READINGS`` and ``FEED_REJECTS``."""

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        parsed_df = materialize(batch_df)
        run_concurrently(
            store.spark,
            lambda: store.append(FEED_READINGS, parsing.select_readings(parsed_df)),
            lambda: store.append(FEED_REJECTS, parsing.select_rejects(parsed_df)),
        )

    parsed_lines = parsing.parse_lines(parsing.weekly_lines(lines)).drop(
        *schemas.STATION_LABEL
    )
    return write_stream_to_store(parsed_lines, root, process_batch, every)


def queue_pending_files(
    pages: DataFrame, landed_files: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``PENDING_FILES`` as the distinct files linked from ``pages`` but missing from ``landed_files``."""

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        store.replace(
            PENDING_FILES, manifest.exclude_landed_files(batch_df, landed_files)
        )

    # The state has one row per weekly file name, so it is small enough for complete output mode.
    return write_stream_to_store(
        manifest.get_published_files(pages), root, process_batch, every, "complete"
    )
