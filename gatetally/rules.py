"""Job parameters: file date ranges and counter cleaning rules."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit


class NoFilesInRange(LookupError):
    """A job was given a date range that holds no weekly file."""


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of file dates. A ``start`` or ``end`` of None leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValueError(f"the date range starts after it ends: {self}")

    @classmethod
    def parse(cls, start: str | None = None, end: str | None = None) -> "DateRange":
        """Parse bounds in YYYY-MM-DD format, raising ValueError on invalid input."""
        return cls(_parse_bound(start), _parse_bound(end))

    def __contains__(self, day: date) -> bool:
        return (self.start or date.min) <= day <= (self.end or date.max)

    def covers(self, date_col: Column) -> Column:
        """Return a boolean column that is true where ``date_col`` is within the range."""
        return date_col.between(
            lit(self.start) if self.start else date_col,
            lit(self.end) if self.end else date_col,
        )

    def __str__(self) -> str:
        return f"{self.start or 'the beginning'} to {self.end or 'the end'}"


def _parse_bound(text: str | None) -> date | None:
    return None if text is None else datetime.strptime(text, "%Y-%m-%d").date()


ALL_DATES = DateRange()
DEFAULT_DATES = DateRange(date(2018, 1, 1), date(2018, 2, 1))


@dataclass(frozen=True)
class Counter:
    """Column names and outlier threshold for a device's entry or exit counter."""

    name: str
    passages: str
    limit: int

    @property
    def total(self) -> str:
        """Column name for the cumulative value reported by the device."""
        return f"{self.name}_counter"

    @property
    def before(self) -> str:
        """Column name for the previous reading's cumulative value."""
        return f"{self.name}_before"

    @property
    def after(self) -> str:
        """Column name for the next reading's cumulative value."""
        return f"{self.name}_after"

    @property
    def step(self) -> str:
        """Column name for the absolute delta from the previous reading."""
        return f"{self.name}_step"


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds for cleaning counter readings.

    A delta at or above its limit is an outlier. A baseline must be exactly ``cadence_days`` old.
    """

    entry_limit: int = 7000
    exit_limit: int = 6000
    cadence_days: int = 7

    def __post_init__(self) -> None:
        if min(self.entry_limit, self.exit_limit, self.cadence_days) < 1:
            raise ValueError(f"limits and cadence must be positive: {self}")

    @property
    def counters(self) -> tuple[Counter, Counter]:
        return Counter("entry", "entries", self.entry_limit), Counter(
            "exit", "exits", self.exit_limit
        )


DEFAULT_RULES = CleaningRules()
