"""Temporary working copies of a data directory's contents, for queries that run a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from gatetally.plans.warehouse import Warehouse
from gatetally.scratch import new_scratch_path
from gatetally.session import runs_on_one_machine
from gatetally.sources.database import Database
from gatetally.sources.tables import read_table
from gatetally.sources.text import write_text_files
from gatetally.sources.views import sql_text

WORKING_DATABASE_SETTING = "spark.gatetally.workingDatabase.url"


def unpack_weekly_files(spark: SparkSession, data_dir: str) -> str:
    """Write the text files archived in ``weekly_lines`` to a new scratch directory and return its path."""
    output_dir = new_scratch_path(spark, "files")
    write_text_files(read_table(spark, data_dir, "weekly_lines"), output_dir)
    return output_dir


def create_working_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    """Create a scratch warehouse containing only copies of the given tables."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    if tables:
        warehouse.adopt({name: read_table(spark, data_dir, name) for name in tables})
    return warehouse


@contextmanager
def working_namespace(spark: SparkSession) -> Iterator[str]:
    """Create a temporary namespace in the session catalog and drop it on exit."""
    namespace = f"gatetally_{uuid4().hex}"
    spark.sql(
        f"CREATE NAMESPACE {namespace} LOCATION {sql_text(new_scratch_path(spark, 'namespace'))}"
    )
    try:
        yield namespace
    finally:
        spark.sql(f"DROP NAMESPACE {namespace} CASCADE")


def get_working_database(spark: SparkSession) -> Database:
    """Return the configured working database, falling back to a new embedded one in local mode only."""
    if url := spark.conf.get(WORKING_DATABASE_SETTING, None):
        return Database(spark, url)
    if not runs_on_one_machine(spark):
        raise RuntimeError(
            f"executors cannot reach an embedded database; set {WORKING_DATABASE_SETTING}"
        )
    return Database.embedded(spark, new_scratch_path(spark, "database"))
