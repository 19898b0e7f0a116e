"""Streaming sink that writes each micro-batch to a table store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gatetally.scratch import scratch_scope
from gatetally.sources.store import TableStore


def start(
    writer: DataStreamWriter, root: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint stored alongside its tables in ``root``.

    With a ``trigger_interval`` such as "10 minutes", the query runs indefinitely. Otherwise it processes all
    available input and stops.
    """
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", f"{root}/_checkpoint").start()


def write_stream_to_store(
    stream_df: DataFrame,
    root: str,
    process_batch: Callable[[DataFrame, TableStore], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Write each micro-batch to the store at ``root`` using ``process_batch``.

    The batch ID is committed together with the batch's writes, which makes them idempotent: if Spark replays a batch
    after a restart, the stored ID shows whether it was already committed.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(stream_df.sparkSession, root)
        last_committed_id = store.notes.get("batch_no", -1)
        if batch_id < last_committed_id:
            raise RuntimeError(f"the checkpoint in {root} is older than its tables")
        if batch_id == last_committed_id:
            # Stateful operators commit their own state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            process_batch(batch_df, store)
        store.notes["batch_no"] = batch_id
        store.commit()

    return start(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch),
        root,
        trigger_interval,
    )
