"""Deterministically shuffle rows into shards whose row counts differ by at most one.

Rows are numbered in key order, and a Feistel network maps each row number to a shuffled position.
Position ``p`` is slot ``p // shards`` of shard ``p % shards``. No lookup table is needed: the seed and the row
count determine the mapping in both directions.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from gatetally.operators.numbering import add_row_index
from gatetally.scratch import eager_shuffle_cleanup
from gatetally.shipping import ship_package

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random bijection of ``range(size)``.

    The Feistel network permutes all integers of an even bit width, a domain of at most ``4 * size`` values. It is
    reapplied to out-of-range outputs until they are in range ("cycle walking", Black and Rogaway, 2002).
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: Sequence[int]) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, self._keys())

    def backward(self, positions: Sequence[int]) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(str(self.seed).encode()).digest(8 * _FEISTEL_ROUNDS),
            "<u8",
        )

    def _walk(self, numbers: Sequence[int], round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(numbers, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must lie in range({self.size})")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64(2**half_bits - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (_splitmix64(right + key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, shards: int, key_cols: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot`` (consecutive from 0 in each shard), replacing any existing columns with those names.

    The result depends on the rows and the seed, not on storage layout or partitioning. Every row gets a unique
    slot: null keys sort first, ties are broken by a hash of the full row, and duplicate rows are
    interchangeable. Other columns may have any type, and empty input returns an empty result.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    ship_package(df.sparkSession)
    numbered, row_count = _assign_row_numbers(df, key_cols)
    permutation = Permutation(row_count, seed)

    @arrow_udf("long")
    def permute_row_numbers(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    position = permute_row_numbers("row_number")
    sharded_row = col("row").withField("shard", (position % shards).cast("int"))
    sharded_row = sharded_row.withField(
        "slot", call_function("div", position, lit(shards))
    )
    return numbered.select(sharded_row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, with file names sorting in slot order.

    Rows are range-partitioned by shard and slot, so the number of shards does not limit parallelism.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _assign_row_numbers(
    df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return ``(row, row_number)`` and the row count, using a distributed sort and per-partition offsets."""
    packed = df.select(
        struct("*").alias("row"),
        struct(*key_cols).alias("key"),
        monotonically_increasing_id().alias("copy"),
    )
    # The last sort key lets the range partitioner split identical rows across partitions.
    ordered = packed.withColumn("content", xxhash64(col("row").cast("string")))
    ordered = ordered.orderBy(
        *(col("key")[name] for name in key_cols), "content", "copy"
    )
    with eager_shuffle_cleanup(df.sparkSession):
        return add_row_index(ordered.select("row"), "row_number")


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
