"""Helpers for creating and configuring Spark sessions, sizing shuffles and running actions concurrently."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Rely on adaptive query execution (AQE) to choose broadcast joins and split skewed partitions.
_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# For small inputs, parallelize even a few megabytes across all cores and minimize per-task overhead.
_SMALL_INPUT_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m -XX:+UseTransparentHugePages"
    ),
}

# A task that writes to more partitions than this falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 256

# The JVM never JIT-compiles methods larger than this, however often they run.
_MAX_METHOD_BYTES = 8000

# Target average number of rows (readings or counts) per shuffle task.
TASK_ROWS_SETTING = "spark.gatetally.shuffle.rowsPerTask"
_DEFAULT_TASK_ROWS = 1_000_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session using the master and resources supplied by ``spark-submit``."""
    return (
        SparkSession.builder.appName("gatetally")
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with partitions sized for small inputs."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(cores),
            **_SMALL_INPUT_SETTINGS,
            **(settings or {}),
        }
    )


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks share the driver's file system."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def create_unsorted_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer whose tasks keep one file open per output partition instead of sorting their rows.

    Uses a separate session because changing the setting would break writes already planned by other threads.
    """
    spark = df.sparkSession
    view_name = f"gatetally_{uuid4().hex}"
    writer_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - writer_session.conf.getAll.items():
        try:
            writer_session.conf.set(name, value)
        except AnalysisException as error:
            # A later ``getOrCreate`` can record startup-only configs, such as heap size, that cannot be set at runtime.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    writer_session.conf.set("spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES)
    df.createGlobalTempView(view_name)
    try:
        return writer_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).write
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily stop whole-stage codegen from fusing wide projections into methods too large to JIT-compile."""
    return overridden(
        spark, "spark.sql.codegen.hugeMethodLimit", str(_MAX_METHOD_BYTES)
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the initial shuffle partition count and the default parallelism."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to stay within the configured rows per task."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    if rows_per_task <= 0:
        raise ValueError(f"{TASK_ROWS_SETTING} must be positive, not {rows_per_task}")
    return math.ceil(row_count / rows_per_task)


@contextmanager
def shuffles_sized_for(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily size the shuffle partition count for ``row_count`` rows, overriding the session config if needed.

    Unlike repartitioning by key, this preserves map-side aggregation and skew join optimization.
    """
    num_tasks = compute_task_count(spark, row_count)
    cores = spark.sparkContext.defaultParallelism
    if num_tasks <= min(cores, int(spark.conf.get("spark.sql.shuffle.partitions"))):
        yield
        return
    # AQE would otherwise coalesce the partitions based on compressed size, about a tenth of their in-memory size.
    with (
        overridden(spark, "spark.sql.shuffle.partitions", str(max(num_tasks, cores))),
        overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently and return their results. Errors are raised only after all finish."""
    with ThreadPoolExecutor(at_once or len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return tuple(future.result() for future in futures)
