"""Simulate worker loss in a local Spark session."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.02


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Once per job in this context, notify the scheduler that the host holding all shuffle files was lost.

    Running tasks then hit fetch failures, and their upstream stages are recomputed.
    """
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    host = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .blockManagerId()
        .host()
    )
    tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    seen_job_ids = set()

    def inject_worker_loss() -> None:
        while not stop_event.wait(_POLL_SECONDS):
            if new_job_ids := set(tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids.update(new_job_ids)
                scheduler.workerRemoved("worker", host, "an outage made up for a test")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert seen_job_ids, "no job ran inside the block"
