"""Replay a stored table through a streaming job, to backfill its tables or test it before deployment."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from gatetally.scratch import new_scratch_path, scratch_scope
from gatetally.session import create_unsorted_writer
from gatetally.sources.filesystem import FileInfo, FileSystem
from gatetally.sources.store import TableStore, get_partition_values

NUM_BATCHES = 3

# A Parquet row group cannot be split across tasks, so large files would limit each batch's parallelism.
_ROWS_PER_FILE = 250_000


def replay_table(
    df: DataFrame, batch_id: Column, job: Callable[[DataFrame, str], StreamingQuery]
) -> TableStore:
    """Stream ``df`` through ``job(stream, root)`` in ``batch_id`` order and return the job's table store."""
    spark = df.sparkSession
    root = new_scratch_path(spark, "tables")
    with scratch_scope(spark):
        staging_dir = new_scratch_path(spark, "waiting")
        input_dir = new_scratch_path(spark, "inbox")
        writer = create_unsorted_writer(df.withColumn("delivery", batch_id))
        writer.option("maxRecordsPerFile", _ROWS_PER_FILE).partitionBy(
            "delivery"
        ).parquet(staging_dir)
        fs = FileSystem(spark, staging_dir)
        batches = [[entry] for entry in fs.entries(staging_dir) if entry.is_folder]
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        replay_batches(
            fs, batches, input_dir, lambda: job(reader.parquet(input_dir), root)
        )
    return TableStore(spark, root)


def replay_batches(
    fs: FileSystem,
    batches: Sequence[Sequence[FileInfo]],
    input_dir: str,
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Move each batch into ``input_dir`` and run the query from its checkpoint until it terminates."""
    fs.make_folder(input_dir)
    for batch in batches:
        for entry in batch:
            fs.publish(entry.path, f"{input_dir}/{entry.name}")
        start_query().awaitTermination()


def assign_shuffled_batches(*columns: str) -> Column:
    """Assign batch IDs by hashing ``columns``, so each batch mixes rows from all dates."""
    return pmod(xxhash64(*columns), lit(NUM_BATCHES))


def assign_batches_by_file_date(df: DataFrame) -> Column:
    """Assign batch IDs in file date order, without splitting a file across batches."""
    file_dates = get_partition_values(df, "file_date")
    boundaries = (
        [file_dates[len(file_dates) * i // NUM_BATCHES] for i in range(1, NUM_BATCHES)]
        if file_dates
        else []
    )
    return sum(
        ((col("file_date") >= lit(boundary)).cast("int") for boundary in boundaries),
        lit(0),
    )
