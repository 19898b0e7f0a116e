"""Overflow-safe and null-safe arithmetic for dirty counters and empty groups."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, try_subtract, when

MAX_BIGINT = 2**63 - 1


def saturating_abs_diff(left: Column, right: Column) -> Column:
    """Return the absolute difference of two integers, or null if either is null.

    On 64-bit overflow the result saturates at ``MAX_BIGINT``, so threshold comparisons remain correct. Use
    ``exact_abs_diff`` for further arithmetic.
    """
    difference = try_subtract(greatest(left, right), least(left, right))
    return when(
        left.isNotNull() & right.isNotNull(), coalesce(difference, lit(MAX_BIGINT))
    )


def exact_abs_diff(left: Column, right: Column) -> Column:
    """Return the absolute difference of two integers of up to 65 bits, as a decimal."""
    return F.abs(left.cast("decimal(20, 0)") - right)


def clamp_to_bigint(value: Column) -> Column:
    """Cast an ``exact_abs_diff`` result to bigint for output, saturating like ``saturating_abs_diff``."""
    return when(value > MAX_BIGINT, MAX_BIGINT).otherwise(value.cast("bigint"))


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
