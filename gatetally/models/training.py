"""Make MLlib's seeded algorithms reproducible regardless of input partitioning and row order."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

_ROWS_PER_PARTITION = 250_000


def repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort by a unique key, so MLlib's position-based sampling is the same on every run."""
    return df.repartition(
        math.ceil(row_count / _ROWS_PER_PARTITION), *key_cols
    ).sortWithinPartitions(*key_cols)
