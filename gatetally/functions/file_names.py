"""Identify weekly files by name and derive their date and layout."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, substring_index, when

# The publisher's naming scheme (YYMMDD), and the date of the first file with a header and one reading per line.
WEEKLY_FILE_PATTERN = r"turnstile_([0-9]{2})([0-9]{2})([0-9]{2})\.txt"
MODERN_LAYOUT_SINCE = date(2014, 10, 18)


def base_name(path: Column) -> Column:
    """Return the part of a path or URL after the last slash."""
    return substring_index(path, "/", -1)


def file_date(name: Column) -> Column:
    """Parse the date from a weekly file name. Return null if the name doesn't match or the date is invalid."""
    anchored_pattern = rf"\A{WEEKLY_FILE_PATTERN}\z"
    return when(
        name.rlike(anchored_pattern),
        regexp_replace(name, anchored_pattern, "20$1-$2-$3").try_cast("date"),
    )


def date_in_name(name: str) -> date | None:
    """Parse the date from a single file name. Pure-Python equivalent of ``file_date`` for directory listings."""
    match = re.fullmatch(WEEKLY_FILE_PATTERN, name)
    try:
        return date.fromisoformat(match.expand(r"20\1-\2-\3")) if match else None
    except ValueError:
        return None


def is_modern_layout(date_col: Column) -> Column:
    return date_col >= lit(MODERN_LAYOUT_SINCE)


def layout_for_date(date_col: Column) -> Column:
    return when(is_modern_layout(date_col), "modern").otherwise("legacy")
