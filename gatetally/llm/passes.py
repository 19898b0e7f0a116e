"""Run batches of queries against a table without shuffling the table.

Queries are split into batches of bounded size. Each batch is broadcast for one table scan, and only the results are
stored.
"""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from gatetally.scratch import materialize, new_scratch_path


def split_into_batches(
    queries: DataFrame, row_size: Column, max_batch_size: int
) -> list[DataFrame]:
    """Add a unique ``serial`` and split into one or more batches, each totalling about ``max_batch_size`` or less."""
    materialized = materialize(
        queries.withColumn("serial", monotonically_increasing_id())
    )
    num_batches = max(
        1,
        math.ceil((materialized.agg(F.sum(row_size)).first()[0] or 0) / max_batch_size),
    )
    return [
        materialized.where(pmod(xxhash64("serial"), lit(num_batches)) == batch_id)
        for batch_id in range(num_batches)
    ]


def process_sequentially(
    batches: Sequence[DataFrame], process_batch: Callable[[pa.Table], DataFrame]
) -> DataFrame:
    """Return the results of all batches, writing each before starting the next so no process holds two batches."""
    spark = batches[0].sparkSession
    path = new_scratch_path(spark, "answers")
    for batch in batches:
        results = process_batch(batch.toArrow())
        results.write.parquet(path, mode="append")
    return spark.read.schema(results.schema).parquet(path)
