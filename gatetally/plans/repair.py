"""Deduplicate an adopted warehouse in which some weeks were loaded twice."""

from pyspark.sql import DataFrame, SparkSession

from gatetally.operators import integrity
from gatetally.plans.warehouse import COUNTS, Warehouse
from gatetally.scratch import materialize
from gatetally.sources.store import get_partition_values


def deduplicate_counts(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Remove duplicate counts, keeping the first occurrence and rewriting only the affected partitions.

    Returns the ``count_id`` of each row that had duplicates, with ``copies_removed``.
    """
    warehouse = Warehouse(spark, warehouse_path)
    originals = materialize(integrity.replayed_counts(warehouse.read(COUNTS)))
    file_dates = get_partition_values(originals, "file_date")
    if file_dates:
        warehouse.replace(
            COUNTS,
            integrity.without_copies(warehouse.read(COUNTS, file_dates), originals),
            file_dates,
        )
        warehouse.commit()
    return originals.select("count_id", originals["copies"].alias("copies_removed"))
