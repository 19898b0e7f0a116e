"""Iterative proportional fitting (Deming and Stephan, 1940) of a sparse matrix stored as a DataFrame.

The matrix never changes, and is cached twice: partitioned by row and by column. Each step joins one copy with a
vector of factors and aggregates into the other vector, so only vectors and their partial sums are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gatetally.scratch import materialize, release
from gatetally.session import get_parallelism

# Iterations between checkpoints. Truncating the lineage keeps plans short and recovery from executor loss cheap.
_CHECKPOINT_INTERVAL = 5


def fit_balancing_factors(
    cells: DataFrame, initial_factors: DataFrame, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Fit factors so that the sums of ``row_factor * weight * column_factor`` approach the target marginal totals.

    ``cells`` has ``row``, ``column`` and positive ``weight``, ``row_total`` and ``column_total`` columns.
    ``initial_factors`` holds the initial column factors. Each iteration fits the rows and then the columns. Returns
    the DataFrames ``(row, row_factor)`` and ``(column, column_factor)``.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    num_partitions = get_parallelism(cells.sparkSession)
    by_row, by_column = (
        cells.repartition(num_partitions, key).sortWithinPartitions(key).persist()
        for key in ("row", "column")
    )
    try:
        column_factors, checkpoints = initial_factors, []
        for remaining in reversed(range(iterations)):
            row_factors = _update_factors(by_column, column_factors, "column", "row")
            if remaining % _CHECKPOINT_INTERVAL == 0:
                checkpoints.append(row_factors := materialize(row_factors))
                release(*checkpoints[:-1])
            column_factors = _update_factors(by_row, row_factors, "row", "column")
        return row_factors, materialize(column_factors)
    finally:
        by_row.unpersist()
        by_column.unpersist()


def _update_factors(
    cells: DataFrame, factors: DataFrame, fixed_axis: str, target_axis: str
) -> DataFrame:
    factor = F.max(f"{target_axis}_total") / F.sum(
        col("weight") * col(f"{fixed_axis}_factor")
    )
    return (
        cells.join(factors, fixed_axis)
        .groupBy(target_axis)
        .agg(factor.alias(f"{target_axis}_factor"))
    )
