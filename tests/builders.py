"""Helpers for building test inputs."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gatetally import schemas
from gatetally.sources.tables import create_small_df

FIRST_FILE_DATE = date(2018, 1, 6)


def create_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def file_date(days: int) -> date:
    return FIRST_FILE_DATE + timedelta(days)


def file_name(day: date) -> str:
    return f"turnstile_{day:%y%m%d}.txt"


def parse_series(spec: str) -> list[tuple[date, int, int, int]]:
    """Parse a series spec such as "@0 1:100/50 @7 2:110/55".

    ``@n`` starts the file dated n days after ``FIRST_FILE_DATE``, and each ``ts:entry/exit`` token is a row.
    """
    rows = []
    for token in spec.split():
        if token.startswith("@"):
            day = file_date(int(token[1:]))
        else:
            rows.append((day, *map(int, token.replace("/", ":").split(":"))))
    return rows


def create_readings_df(
    spark: SparkSession, series_by_device: Mapping[str, str]
) -> DataFrame:
    """Create a readings DataFrame for one station from each device's series spec (see ``parse_series``)."""
    rows = [
        (scp, *row)
        for scp, spec in series_by_device.items()
        for row in parse_series(spec)
    ]
    return create_small_df(
        spark,
        [
            (
                "A1",
                "R1",
                scp,
                ts,
                "RECOVER AUD" if line_no % 2 else "REGULAR",
                entry_counter,
                exit_counter,
                day,
                line_no,
            )
            for line_no, (scp, day, ts, entry_counter, exit_counter) in enumerate(rows)
        ],
        schemas.READINGS,
    )


def format_modern_line(scp: str, ts: int, entry_counter: int, exit_counter: int) -> str:
    return f"A1,R1,{scp},MAIN ST,NQ,XYZ,{datetime.fromtimestamp(ts, UTC):%m/%d/%Y,%H:%M:%S},REGULAR,{entry_counter},{exit_counter}"


def write_weekly_files(output_dir: Path, series_by_device: Mapping[str, str]) -> None:
    """Write one weekly file for each file date in the devices' series specs (see ``parse_series``)."""
    lines_by_date: dict[date, list[str]] = {}
    for scp, spec in series_by_device.items():
        for day, *reading in parse_series(spec):
            lines_by_date.setdefault(day, ["header"]).append(
                format_modern_line(scp, *reading)
            )
    output_dir.mkdir(exist_ok=True)
    for day, lines in lines_by_date.items():
        (output_dir / file_name(day)).write_text("".join(f"{line}\n" for line in lines))


def degrees(value: float | None) -> Decimal | None:
    return None if value is None else Decimal(f"{value:.6f}")


def create_stations_df(
    spark: SparkSession, locations: Iterable[tuple[float, float]]
) -> DataFrame:
    """Create a stations DataFrame with sequential IDs from 0 and a distinct unit per station."""
    rows = [
        (station_id, "A", f"R{station_id}", None, None, None, *map(degrees, location))
        for station_id, location in enumerate(locations)
    ]
    return create_small_df(spark, rows, schemas.STATIONS)
