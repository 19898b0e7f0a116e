"""Helpers for evaluating expensive expressions once per row and in parallel across all cores."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

# Approximate size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown on the new columns.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, once per reference.
    Passing the columns through a single-row generator prevents that; filters on other columns are still pushed down.
    """
    return df.withColumns(dict(columns)).select(
        *df.columns, inline(array(struct(*columns)))
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the default parallelism if the input is small enough that a single task might read it all."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    if estimated_bytes > _ROW_GROUP_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
