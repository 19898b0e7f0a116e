"""Schemas and keys of the tables that the jobs read and write.

A station is identified by its control area and remote unit, and a device by its position within a station.
``ts`` is always a timezone-naive wall-clock time, interpreted as UTC and stored as Unix epoch seconds.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
DEGREES = DecimalType(10, 6)

STATION_KEY = ("ca", "unit")
DEVICE_KEY = ("ca", "unit", "scp")
STATION_LABEL = ("station_name", "line_name", "division")
STATION_ATTRIBUTES = (*STATION_LABEL, "latitude", "longitude")
READING_VALUES = ("ts", "description", "entry_counter", "exit_counter")
COUNT_VALUES = ("ts", "description", "entries", "exits")

# Column rules for relational database DDL, applied by column name across all tables.
REQUIRED_COLUMNS = frozenset(
    (
        *DEVICE_KEY,
        "ts",
        "timestamp",
        "entries",
        "exits",
        "entry",
        "exit",
        "entry_counter",
        "exit_counter",
        "file_date",
    )
)
FREE_TEXT_COLUMNS = frozenset(("raw_line",))


def schema(**columns: DataType) -> StructType:
    """Build a flat schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_DEVICE_FIELDS = dict(ca=TEXT, unit=TEXT, scp=TEXT)
_READING_FIELDS = dict(
    ts=BIGINT, description=TEXT, entry_counter=BIGINT, exit_counter=BIGINT
)
_COUNT_FIELDS = dict(ts=BIGINT, description=TEXT, entries=BIGINT, exits=BIGINT)
_ATTRIBUTE_FIELDS = dict(
    station_name=TEXT,
    line_name=TEXT,
    division=TEXT,
    latitude=DEGREES,
    longitude=DEGREES,
)

# Source tables.
INDEX_PAGES = schema(page_id=BIGINT, url=TEXT, fetched_at=TIMESTAMP_NTZ, html=TEXT)
LANDED_FILES = schema(file_path=TEXT, size_bytes=BIGINT, modified_at=TIMESTAMP_NTZ)
WEEKLY_LINES = schema(file_name=TEXT, line_no=BIGINT, raw_line=TEXT)
READINGS = schema(**_DEVICE_FIELDS, **_READING_FIELDS, file_date=DATE, line_no=BIGINT)
STATION_MAP = schema(row_no=BIGINT, booth=TEXT, remote=TEXT, **_ATTRIBUTE_FIELDS)
ISSUE_LABELS = schema(**_DEVICE_FIELDS, file_date=DATE, issue=TEXT)

# Parsing and cleaning outputs, which identify devices by natural key.
PARSED_READINGS = schema(
    file_date=DATE, line_no=BIGINT, slot=INT, **_DEVICE_FIELDS, **_READING_FIELDS
)
REJECTS = schema(
    file_date=DATE,
    line_no=BIGINT,
    slot=INT,
    reason=TEXT,
    field_count=INT,
    raw_line=TEXT,
)
DEVICE_STATE = schema(**_DEVICE_FIELDS, **_READING_FIELDS, file_date=DATE)
DEVICE_COUNTS = schema(**_DEVICE_FIELDS, file_date=DATE, **_COUNT_FIELDS)

# Warehouse tables.
STATIONS = schema(station_id=BIGINT, ca=TEXT, unit=TEXT, **_ATTRIBUTE_FIELDS)
DEVICES = schema(device_id=BIGINT, station_id=BIGINT, scp=TEXT)
TURNSTILE_COUNTS = schema(
    count_id=BIGINT, device_id=BIGINT, **_COUNT_FIELDS, file_date=DATE
)
PREVIOUS_READINGS = schema(device_id=BIGINT, **_READING_FIELDS, file_date=DATE)
