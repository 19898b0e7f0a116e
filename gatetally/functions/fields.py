"""Strict parsers for the fields of a weekly file. Invalid values return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    ltrim,
    replace,
    rtrim,
    split,
    substring_index,
    when,
)

from gatetally.functions.clock import epoch_timestamp_ntz

_ASCII_WHITESPACE = " \t\n\r\x0b\x0c"

# Accepted formats: dates as M-D-YY or M/D/YYYY, times as H:M:S, counters as digits with optional padding and sign.
_DATE_PATTERN = r"(?:\d\d?-\d\d?-\d\d|\d\d?/\d\d?/(?!0000)\d{4})"
_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
_COUNTER_PATTERN = r"[ \t]*+[+-]?\d++[ \t]*+"

# Two-digit years at or above this value are parsed as 19xx.
_CENTURY_PIVOT = "69"


def split_fields(line: Column) -> Column:
    """Split a line on every comma after removing NULs and trimming whitespace. CSV quoting is not supported."""
    return split(btrim(replace(line, lit("\x00")), lit(_ASCII_WHITESPACE)), ",", -1)


def epoch_seconds(date_text: Column, time_text: Column) -> Column:
    """Parse a UTC date and time into epoch seconds. Return null for malformed input or a nonexistent date."""
    is_well_formed = concat(date_text, lit(","), time_text).rlike(
        rf"\A{_DATE_PATTERN} *+, *+{_TIME_PATTERN}\z"
    )
    normalized_date = replace(rtrim(date_text), lit("/"), lit("-"))
    month_and_day = substring_index(normalized_date, "-", 2)
    year = substring_index(normalized_date, "-", -1)
    century = (
        when(length(year) == 4, "").when(year >= _CENTURY_PIVOT, "19").otherwise("20")
    )
    timestamp_text = concat(
        century, year, lit("-"), month_and_day, lit(" "), ltrim(time_text)
    )
    return (
        when(is_well_formed, timestamp_text).try_cast("timestamp_ntz")
        - epoch_timestamp_ntz()
    ).cast("bigint")


def counter_value(text: Column) -> Column:
    """Parse a counter as a bigint. Return null if it is malformed or overflows 64 bits."""
    return when(text.rlike(rf"\A{_COUNTER_PATTERN}\z"), text.try_cast("bigint"))
