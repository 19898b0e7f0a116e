"""Recompute traffic from a warehouse's raw readings, separating interleaved registers.

The stored counts are cleaned week by week, using a rule that overcounts alternating registers and drops the interval
before a week with no baseline. A recount measures that error. It is read-only and does not need the source text files.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from gatetally.functions.clock import start_of_day
from gatetally.functions.numbers import sum_columns
from gatetally.operators import dimensions, parsing, registers, ridership
from gatetally.operators.untangling import untangle
from gatetally.plans.load import loaded_files
from gatetally.plans.warehouse import (
    COUNTS,
    DEVICES,
    OPENING_STATE,
    PARSED,
    STATIONS,
    Warehouse,
)
from gatetally.rules import (
    ALL_DATES,
    DEFAULT_RULES,
    CleaningRules,
    DateRange,
    NoFilesInRange,
)
from gatetally.schemas import DEVICE_KEY, STATION_KEY

# Sentinel slot for rows from the adopted state. No parsed reading uses it.
_ADOPTED = -1


def recount(
    warehouse: Warehouse,
    dates: DateRange = ALL_DATES,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the ``untangle`` output for every reading of the loaded files in the date range.

    An episode can start before the range or end after it, so the scan is padded by only a few weeks on each side.
    Adopted weeks have no raw readings; only their state is used, as the start of the next interval.
    """
    file_dates = _get_file_dates_in_range(warehouse, dates)
    loaded_dates = loaded_files(warehouse)
    margin = timedelta(registers.MAX_LINK_DAYS + rules.cadence_days)
    padded_range = DateRange(min(file_dates) - margin, max(file_dates) + margin)
    parsed = parsing.select_readings(
        warehouse.read(PARSED, [day for day in loaded_dates if day in padded_range])
    )

    file_date = col("file_date")
    adopted = warehouse.read(OPENING_STATE).where(
        padded_range.covers(file_date) & ~file_date.isin(list(loaded_dates))
    )
    adopted = dimensions.with_natural_keys(adopted, warehouse.directory()).dropna(
        subset=DEVICE_KEY
    )
    adopted = adopted.withColumns({"line_no": col("device_id"), "slot": lit(_ADOPTED)})

    untangled = untangle(parsed.union(adopted.select(parsed.columns)), rules=rules)
    return untangled.where(dates.covers(file_date) & (col("slot") != _ADOPTED))


def recount_stations(
    warehouse: Warehouse,
    dates: DateRange = ALL_DATES,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare recounted and stored ``entries`` and ``exits`` per station and day for the files in the date range.

    ``switches`` counts register switches, and ``unknown_intervals`` counts readings whose traffic cannot be determined,
    such as a device's first reading or a reset. Missing metrics are filled with 0.
    """
    source = col("source")
    recounted = (
        recount(warehouse, dates, rules)
        .groupBy(*STATION_KEY, start_of_day(col("ts")).alias("service_date"))
        .agg(
            *sum_columns("entries", "exits"),
            count_if(source == "untangled").alias("switches"),
            count_if(source == "unknown").alias("unknown_intervals"),
        )
    )
    stations = warehouse.read(STATIONS).select("station_id", *STATION_KEY)
    stored = (
        ridership.aggregate_by_station_day(
            warehouse.read(COUNTS, _get_file_dates_in_range(warehouse, dates)),
            warehouse.read(DEVICES),
        )
        .join(stations, "station_id")
        .select(
            *STATION_KEY,
            "service_date",
            *(col(name).alias(f"stored_{name}") for name in ("entries", "exits")),
        )
    )
    return recounted.join(stored, [*STATION_KEY, "service_date"], "full").fillna(0)


def _get_file_dates_in_range(warehouse: Warehouse, dates: DateRange) -> list[date]:
    file_dates = [day for day in loaded_files(warehouse) if day in dates]
    if not file_dates:
        raise NoFilesInRange(
            f"{warehouse.root} has loaded no weekly file dated from {dates}"
        )
    return file_dates
