"""Scratch storage that keeps intermediate results readable by all executors and safe from executor loss.

Results are written to a per-application directory under ``spark.checkpoint.dir``, which is deleted when
the application ends. The setting is optional only in local mode.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from gatetally.session import overridden, runs_on_one_machine
from gatetally.sources.filesystem import FileSystem

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared scratch storage."""
    return f"{_scope.get() or application_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and return a scan of the result.

    This truncates the lineage and gives Spark accurate size statistics for broadcast join decisions.
    """
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, "rows"))


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a job's result and clean up its intermediate scratch and shuffle files."""
    path = new_scratch_path(spark, "rows")
    with scratch_scope(spark), eager_shuffle_cleanup(spark):
        return _write_and_read_back(job(), path)


def materialize_large(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame and delete its shuffle files without waiting for garbage collection."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files as soon as the action finishes."""
    return overridden(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            FileSystem(df.sparkSession, path).remove_own_folder(path)


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's result, then release the previous one."""
    materialized_df = materialize(next_df)
    release(previous_df)
    return materialized_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in this context on exit, so it does not accumulate in long-running jobs."""
    app_dir = application_folder(spark)
    with FileSystem(spark, app_dir).temporary_folder(app_dir, "scope") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the system temp directory in local mode."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if runs_on_one_machine(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def application_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory under the checkpoint directory."""
    checkpoint_dir = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_folders:
        _application_folders[key] = FileSystem(
            spark, checkpoint_dir
        ).application_folder(checkpoint_dir, "gatetally")
    return _application_folders[key]


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df
