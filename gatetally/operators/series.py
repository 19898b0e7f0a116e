"""Skew-aware window functions over ordered groups of rows.

A standard window sends a whole group to one task, so a single high-volume device can stall a cluster.
``Series`` counts its groups first and uses a standard window when none is skewed. Skewed groups are
range-partitioned by their sort order into slices. Each slice is windowed independently, and values it
needs from other slices (a lag or lead value, a running total) are joined in from a summary with one row
per slice. The results are the same either way::

    series = Series.of(readings, keys=["device_id"], order=["ts", "line_no"])
    series.preceding({"ts_before": F.col("ts")}).numbered("place").frame()

Counting, slicing and summarising trigger Spark jobs eagerly; only ``frame()`` is evaluated lazily.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    reverse,
    row_number,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from gatetally.functions.numbers import alias_columns, zero_if_null
from gatetally.scratch import materialize
from gatetally.session import get_parallelism
from gatetally.sources.tables import create_small_df

# Groups with at most this many rows are too small to benefit from slicing.
MIN_SLICE_ROWS_SETTING = "spark.gatetally.series.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 100_000

# A larger group is sliced when it exceeds the average rows per task divided by this value.
_SLICES_PER_TASK = 4

# An IN filter with more values than this is not worth pushing down to the scan.
_MAX_FILTER_VALUES = 100

# Target average number of rows per task for ``spread``.
_ROWS_PER_TASK = 1_000_000

_SKEWED_GROUP = "_long_group"
_SLICE = "_slice"


class _SlicedWindowFunction(NamedTuple):
    """A window function decomposed into the stages needed to evaluate it across slices.

    ``over_rows`` computes the result within a slice. ``summarise_slice`` aggregates a slice's values, given their
    sort keys. ``over_slices`` derives each slice's carry-over from those summaries. ``combine`` merges both results.
    """

    over_rows: Callable[[Column, WindowSpec], Column]
    summarise_slice: Callable[[Column, Column], Column]
    over_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _lag(value: Column, window: WindowSpec) -> Column:
    return lag(value).over(window)


def _lead(value: Column, window: WindowSpec) -> Column:
    return lead(value).over(window)


def _first(value: Column, window: WindowSpec) -> Column:
    return F.first(value).over(window.rowsBetween(Window.unboundedPreceding, 0))


def _last_non_null_before(value: Column, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_sum_inclusive(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))


def _running_sum_exclusive(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _last_non_null(value: Column, place: Column) -> Column:
    return max_by(value, when(value.isNotNull(), place))


_LAG = _SlicedWindowFunction(_lag, max_by, _lag, coalesce)
_LEAD = _SlicedWindowFunction(_lead, min_by, _lead, coalesce)
_LAST_NON_NULL_BEFORE = _SlicedWindowFunction(
    _last_non_null_before, _last_non_null, _last_non_null_before, coalesce
)
_FIRST = _SlicedWindowFunction(
    _first, min_by, _first, lambda local, carry: coalesce(carry, local)
)
_RUNNING_SUM = _SlicedWindowFunction(
    _running_sum_inclusive,
    lambda value, place: F.sum(value),
    _running_sum_exclusive,
    lambda local, carry: local + zero_if_null(carry),
)


@dataclass(frozen=True)
class Series:
    """Rows grouped by ``keys`` and sorted by ``order``. Keys must be non-null, and the order must have no ties."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool = False
    row_count: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sizes: DataFrame | None = None,
        at_most: int | None = None,
    ) -> "Series":
        """Build a series, counting the rows per group and slicing any skewed groups.

        ``sizes`` (the keys and a ``count``) replaces counting ``rows`` when it is cheaper to compute.
        ``at_most`` is a known upper bound on group size; if it is small enough, counting is skipped.
        """
        spark = rows.sparkSession
        keys, order = tuple(keys), tuple(order)
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS))
        )
        if at_most is not None and at_most <= min_slice_rows:
            return cls(rows, keys, order)

        if sizes is None:
            sizes = rows.groupBy(*keys).count()
        total_rows, max_group_rows = sizes.agg(
            zero_if_null(F.sum("count")), zero_if_null(F.max("count"))
        ).first()
        rows_per_slice = max(
            min_slice_rows,
            math.ceil(total_rows / (_SLICES_PER_TASK * get_parallelism(spark))),
        )
        series = cls(rows, keys, order, row_count=total_rows)
        if max_group_rows <= rows_per_slice:
            return series

        # Safe to collect: fewer than _SLICES_PER_TASK * parallelism groups can be this large.
        skewed_groups = (
            sizes.where(col("count") > rows_per_slice).select(*keys, "count").collect()
        )
        slice_count = sum(
            math.ceil(group["count"] / rows_per_slice) for group in skewed_groups
        )
        return series._cut([group[:-1] for group in skewed_groups], slice_count)

    def regroup(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Series":
        """Build a series from rows derived from this one. The new groups must be no larger than their source groups."""
        return (
            Series.of(materialize(rows), keys, order)
            if self.sliced
            else Series(rows, tuple(keys), tuple(order))
        )

    def frame(self) -> DataFrame:
        """Return the DataFrame with the columns added so far, without the internal slicing columns."""
        return self.rows.drop(_SKEWED_GROUP, _SLICE)

    def task_count(self) -> int:
        """Return a task count that uses every core and bounds the average rows per task, based on ``row_count``."""
        return max(
            self.rows.sparkSession.sparkContext.defaultParallelism,
            math.ceil(self.row_count / _ROWS_PER_TASK),
        )

    def spread(self) -> "Series":
        """Repartition so that the tasks of subsequent window functions are sized by row count.

        Spark sizes them by compressed bytes, and sorted counters are about ten times larger in memory.
        """
        return replace(
            self, rows=self.rows.repartition(self.task_count(), *self._slice_key())
        )

    def with_columns(self, columns: Mapping[str, Column]) -> "Series":
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def where(self, condition: Column) -> "Series":
        """Filter the rows; subsequent window functions see only the matching rows."""
        return replace(self, rows=self.rows.where(condition))

    def only(self, groups: DataFrame) -> "Series":
        """Filter to the groups whose keys are in ``groups`` and materialize the result."""
        rows = materialize(
            self.rows.join(materialize(groups), list(self.keys), "left_semi")
        )
        return replace(self, rows=rows, row_count=rows.count())

    def preceding(self, columns: Mapping[str, Column]) -> "Series":
        """Add the previous row's values (lag). Values must be non-null; a group's first row gets null."""
        return self._scan(_LAG, columns)

    def following(self, columns: Mapping[str, Column]) -> "Series":
        """Add the next row's values (lead). Values must be non-null; a group's last row gets null."""
        return self._scan(_LEAD, columns)

    def recent(self, columns: Mapping[str, Column], count: int) -> "Series":
        """Add arrays of values from up to ``count`` preceding rows, most recent first. Values must be non-null."""
        slice_window = self._within_slice()

        def collect_lags(value: Column) -> Column:
            lags = array(
                *(lag(value, offset + 1).over(slice_window) for offset in range(count))
            )
            return F.slice(lags, 1, row_number().over(slice_window) - 1)

        def extend_with_carry(local: Column, carry: Column) -> Column:
            needs_carry = carry.isNotNull() & (size(local) < count)
            return when(needs_carry, F.slice(concat(local, carry), 1, count)).otherwise(
                local
            )

        windowed = self.with_columns(
            {name: collect_lags(value) for name, value in columns.items()}
        )
        if not self.sliced:
            return windowed

        # Later slices need only the last ``count`` rows of each slice.
        reverse_rank = (
            row_number()
            .over(Window.partitionBy(_SLICE).orderBy(*map(desc, self.order)))
            .alias("_from_end")
        )
        lookback_window = (
            Window.partitionBy(_SKEWED_GROUP)
            .orderBy(_SLICE, desc("_from_end"))
            .rowsBetween(-count, -1)
        )
        carry_df = (
            self._long_rows()
            .select(_SLICE, _SKEWED_GROUP, reverse_rank, *alias_columns(columns))
            .where(col("_from_end") <= count)
            .withColumns(
                {
                    name: reverse(collect_list(name).over(lookback_window))
                    for name in columns
                }
            )
            .groupBy(_SLICE)
            .agg(*(max_by(name, "_from_end").alias(name) for name in columns))
        )
        return windowed._combined(carry_df, extend_with_carry)

    def latest_before(self, columns: Mapping[str, Column]) -> "Series":
        """Add the last non-null value before each row, with unbounded lookback."""
        return self._scan(_LAST_NON_NULL_BEFORE, columns)

    def first(self, columns: Mapping[str, Column]) -> "Series":
        """Add the values of the group's first row. Values must be non-null."""
        return self._scan(_FIRST, columns)

    def running_sum(self, columns: Mapping[str, Column]) -> "Series":
        """Add running sums that include the current row."""
        return self._scan(_RUNNING_SUM, columns)

    def numbered(self, name: str) -> "Series":
        """Add a 1-based row number within each group."""
        return self.running_sum({name: lit(1)})

    def partial_sums(
        self, group_by: Mapping[str, Column], values: Mapping[str, Column]
    ) -> DataFrame:
        """Sum the values by keys and ``group_by``. Each slice yields its own rows, which avoids another shuffle."""
        grouped = self.rows.groupBy(
            *dict.fromkeys((*self.keys, *self._slice_key())), *alias_columns(group_by)
        )
        return grouped.agg(
            *(F.sum(value).alias(name) for name, value in values.items())
        ).drop(_SKEWED_GROUP, _SLICE)

    def address(self) -> Column:
        """Return a struct of a row's key, slice and order columns, used as the join key in ``joined``."""
        return struct(*self._slice_key(), *self.order)

    def joined(self, annotations: DataFrame, address: str) -> "Series":
        """Left-join ``annotations`` on their ``address`` column, which must reference each row at most once.

        Each annotation sorts just before its row, so the join shares one shuffle and sort with subsequent windows.
        """
        value_columns = annotations.drop(address).columns
        annotations = annotations.select(
            f"{address}.*", struct(*value_columns).alias("_mark")
        )
        unioned = self.rows.unionByName(
            annotations, allowMissingColumns=True
        ).withColumn("_is_row", col("_mark").isNull())
        merged = replace(self, rows=unioned, order=(*self.order, "_is_row")).spread()
        rows = merged.rows.withColumn(
            "_mark", lag("_mark").over(merged._within_slice())
        ).where("_is_row")
        return replace(self, rows=rows.select(*self.rows.columns, "_mark.*"))

    def in_stretches(self, name: str, segment: Column) -> "Series":
        """Prepend a segment column, such as the week, to the order. It must be non-decreasing within each group."""
        return replace(self.with_columns({name: segment}), order=(name, *self.order))

    def with_stretch_aggregates(self, aggregates: Mapping[str, Column]) -> "Series":
        """Add aggregates over each segment: the rows of a group with the same value in the first order column.

        This reuses the existing partitioning and sort. Only segments that span slices are aggregated separately.
        """
        segment_column = self.order[0]
        segment_window = Window.partitionBy(*self._slice_key(), segment_column)
        rows = self.rows.withColumns(
            {
                name: aggregate.over(segment_window)
                for name, aggregate in aggregates.items()
            }
        )
        if not self.sliced:
            return replace(self, rows=rows)

        # Safe to broadcast: at most one row per slice boundary.
        split_segments = materialize(
            self._long_rows()
            .groupBy(_SKEWED_GROUP, segment_column)
            .agg(
                struct(*alias_columns(aggregates)).alias("_whole"),
                (F.min(_SLICE) < F.max(_SLICE)).alias("_is_cut"),
            )
            .where("_is_cut")
        )
        final_aggregates = {
            name: when(col("_is_cut"), col("_whole")[name]).otherwise(col(name))
            for name in aggregates
        }
        rows = rows.join(
            broadcast(split_segments), [_SKEWED_GROUP, segment_column], "left"
        ).withColumns(final_aggregates)
        return replace(self, rows=rows.drop("_whole", "_is_cut"))

    def _cut(self, skewed_groups: Sequence[tuple], slice_count: int) -> "Series":
        """Slice the skewed groups and assign numeric group and slice IDs, which sort and join faster than keys.

        Every other group has a null group ID and a single slice, identified by a negative hash of its keys.
        """
        keys = list(self.keys)
        indexed_groups = [
            (*group, group_id) for group_id, group in enumerate(skewed_groups)
        ]
        lookup_schema = self.rows.select(
            *keys, lit(0).cast("bigint").alias(_SKEWED_GROUP)
        ).schema
        skew_lookup = broadcast(
            create_small_df(self.rows.sparkSession, indexed_groups, lookup_schema)
        )
        unskewed_rows = self.rows.join(skew_lookup, keys, "left_anti").withColumn(
            _SLICE, xxhash64(*keys).bitwiseOR(-(2**63))
        )

        # Unlike the join, these filters are pushed down, so the scan can skip data that holds only other groups.
        candidates = self.rows
        for key, values in zip(keys, map(set, zip(*skewed_groups))):
            if len(values) <= _MAX_FILTER_VALUES:
                candidates = candidates.where(col(key).isin(values))
        # Range boundaries are sampled, so materialize the slices to keep them stable. The group ID and partition
        # ID are both non-decreasing in sort order, so their sum is unique to each slice.
        slices = materialize(
            candidates.join(skew_lookup, keys)
            .repartitionByRange(slice_count, _SKEWED_GROUP, *self.order)
            .sortWithinPartitions(_SKEWED_GROUP, *self.order)
            .withColumn(_SLICE, col(_SKEWED_GROUP) + spark_partition_id())
        )
        return replace(
            self,
            rows=unskewed_rows.unionByName(slices, allowMissingColumns=True),
            sliced=True,
        )

    def _slice_key(self) -> tuple[str, ...]:
        return (_SLICE, _SKEWED_GROUP, *self.keys) if self.sliced else self.keys

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_key()).orderBy(*self.order)

    def _long_rows(self) -> DataFrame:
        return self.rows.where(col(_SKEWED_GROUP).isNotNull())

    def _scan(
        self, window_fn: _SlicedWindowFunction, columns: Mapping[str, Column]
    ) -> "Series":
        slice_window = self._within_slice()
        windowed = self.with_columns(
            {
                name: window_fn.over_rows(value, slice_window)
                for name, value in columns.items()
            }
        )
        if not self.sliced:
            return windowed

        sort_key = struct(*self.order)
        group_window = Window.partitionBy(_SKEWED_GROUP).orderBy(_SLICE)
        carry_df = (
            self._long_rows()
            .groupBy(_SLICE, _SKEWED_GROUP)
            .agg(
                *(
                    window_fn.summarise_slice(value, sort_key).alias(name)
                    for name, value in columns.items()
                )
            )
            .select(
                _SLICE,
                *(
                    window_fn.over_slices(col(name), group_window).alias(name)
                    for name in columns
                ),
            )
        )
        return windowed._combined(carry_df, window_fn.combine)

    def _combined(
        self, carry_df: DataFrame, combine: Callable[[Column, Column], Column]
    ) -> "Series":
        """Merge each carry-over column in ``carry_df`` with the within-slice result of the same name."""
        carry_names = {
            name: f"_carried_{name}" for name in carry_df.columns if name != _SLICE
        }
        # Safe to broadcast: one row per slice of a skewed group, bounded by parallelism rather than data volume.
        rows = (
            self.rows.join(
                broadcast(materialize(carry_df.withColumnsRenamed(carry_names))),
                _SLICE,
                "left",
            )
            .withColumns(
                {
                    name: combine(col(name), col(carry_names[name]))
                    for name in carry_names
                }
            )
            .drop(*carry_names.values())
        )
        return replace(self, rows=rows)
