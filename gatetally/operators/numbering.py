"""Assign consecutive row numbers without shuffling all rows to a single partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from gatetally.functions.numbers import MAX_BIGINT
from gatetally.operators.series import Series
from gatetally.schemas import BIGINT, INT, schema
from gatetally.scratch import materialize
from gatetally.sources.tables import create_small_df


def add_row_index(df: DataFrame, index_column: str) -> tuple[DataFrame, int]:
    """Add a zero-based row index in partition order, and return the result with its row count.

    Rows are materialized once with per-partition indexes, which are then offset by the sizes of earlier partitions.
    """
    materialized = materialize(
        df.withColumns(
            {"_task": spark_partition_id(), index_column: monotonically_increasing_id()}
        )
    )
    offsets, row_count = [], 0
    for partition_id, min_id, size in sorted(
        materialized.groupBy("_task").agg(F.min(index_column), count("*")).collect()
    ):
        offsets.append((partition_id, row_count - min_id))
        row_count += size
    offset_lookup = broadcast(
        create_small_df(df.sparkSession, offsets, schema(_task=INT, _shift=BIGINT))
    )
    indexed = materialized.join(offset_lookup, "_task").withColumn(
        index_column, col(index_column) + col("_shift")
    )
    return indexed.drop("_task", "_shift"), row_count


def with_unused_ids(
    df: DataFrame, id_column: str, existing: DataFrame, max_id: int
) -> DataFrame:
    """Assign consecutive ids after ``max_id``, or in the largest gap in existing ids if that would overflow."""
    indexed, row_count = add_row_index(df, id_column)
    id_offset = (
        max_id
        if max_id + row_count <= MAX_BIGINT
        else _find_largest_id_gap_offset(existing, id_column, row_count)
    )
    return indexed.withColumn(id_column, col(id_column) + 1 + id_offset)


def _find_largest_id_gap_offset(
    existing: DataFrame, id_column: str, required_count: int
) -> int:
    """Return the id immediately before the largest range of unused positive ids."""
    bounds = create_small_df(
        existing.sparkSession, [(0,), (MAX_BIGINT,)], schema(id=BIGINT)
    )
    ids = (
        bounds.union(existing.select(id_column))
        .where(col("id") >= 0)
        .distinct()
        .withColumn("all", lit(0))
    )
    gaps = Series.of(ids, ["all"], ["id"]).following({"next_id": col("id")}).frame()
    gap_size, id_offset = gaps.agg(
        F.max(struct(col("next_id") - col("id") - 1, "id"))
    ).first()[0]
    if gap_size < required_count:
        raise OverflowError(f"no {required_count} consecutive ids are unused")
    return id_offset
