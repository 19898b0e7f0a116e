"""Add group-level aggregates to each row, using salting to avoid shuffling a whole group to one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, xxhash64

from gatetally.session import get_parallelism

Aggregate = tuple[Callable[[Column], Column], Column]
"""An aggregate function that can merge its own partial results (``F.sum``, ``F.min`` or ``F.max``) and its input."""


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    row_keys: Sequence[str],
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Add aggregates grouped by ``keys``, which must be non-null. ``row_keys`` identify a row within its group.

    A window would use one task per group, and so would a join with the aggregated rows: Spark cannot split
    a skewed join whose other side is an aggregate on the same key. Groups are therefore salted by ``row_keys``, and
    only their partial aggregates, at most one per task, are merged. The input is read twice.
    """
    salted_keys = [*keys, "_salt"]
    salted = df.withColumn(
        "_salt", pmod(xxhash64(*row_keys), lit(get_parallelism(df.sparkSession)))
    )
    partial = salted.groupBy(salted_keys).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    merged = partial.withColumns(
        {
            name: agg_fn(col(name)).over(Window.partitionBy(*keys))
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(merged, salted_keys).drop("_salt")
