"""Maintain the station and device dimensions: assign stable surrogate keys and attach names and locations."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    count,
    lit,
    map_from_arrays,
    max_by,
    struct,
    translate,
)

from gatetally import schemas
from gatetally.functions.numbers import zero_if_null
from gatetally.operators.groups import with_group_aggregates
from gatetally.operators.series import Series
from gatetally.operators.state import filter_valid_readings
from gatetally.schemas import DEVICE_KEY, STATION_ATTRIBUTES, STATION_KEY


class DimensionInserts(NamedTuple):
    """The rows to insert into a dimension table and the ids assigned to them."""

    rows: DataFrame
    ids: range


def get_device_first_seen(readings: DataFrame) -> DataFrame:
    """Return the earliest ``file_date`` with a valid reading for each device."""
    return _get_min_file_date(filter_valid_readings(readings), DEVICE_KEY)


def build_station_inserts(
    stations: DataFrame, observed_devices: DataFrame
) -> DimensionInserts:
    """Build inserts for observed stations that are not yet in ``stations``. Their attributes are null."""
    new_stations = _get_min_file_date(observed_devices, STATION_KEY).join(
        stations, list(STATION_KEY), "left_anti"
    )
    return _assign_surrogate_keys(stations, "station_id", new_stations, STATION_KEY)


def build_device_inserts(
    devices: DataFrame, stations: DataFrame, observed_devices: DataFrame
) -> DimensionInserts:
    """Build inserts for observed devices not yet in ``devices``. Their stations must already be in ``stations``."""
    new_devices = (
        _get_min_file_date(observed_devices, DEVICE_KEY)
        .join(stations.select("station_id", *STATION_KEY), list(STATION_KEY))
        .join(devices, ["station_id", "scp"], "left_anti")
    )
    return _assign_surrogate_keys(devices, "device_id", new_devices, DEVICE_KEY)


def _get_min_file_date(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.min("file_date").alias("file_date"))


def _assign_surrogate_keys(
    dimension: DataFrame,
    id_column: str,
    new_rows: DataFrame,
    natural_key: Sequence[str],
) -> DimensionInserts:
    """Assign consecutive ids after the maximum existing id, ordered by first file date and then natural key.

    Only the per-file row counts are collected to the driver. Each file's rows are then numbered independently.
    """
    max_id = dimension.agg(zero_if_null(F.max(id_column))).scalar()
    file_stats = sorted(
        new_rows.groupBy("file_date").count().withColumn("largest_id", max_id).collect()
    )
    if not file_stats:
        return DimensionInserts(dimension.limit(0), range(0))

    dates, row_counts, max_ids = zip(*file_stats)
    id_offsets = list(accumulate(row_counts, initial=max_ids[0]))
    offset_by_date = map_from_arrays(
        lit(list(dates)), lit(id_offsets[:-1]).cast("array<bigint>")
    )
    numbered = (
        Series.of(new_rows, ["file_date"], natural_key, at_most=max(row_counts))
        .numbered("place")
        .frame()
    )
    with_ids = numbered.withColumn(
        id_column, offset_by_date[col("file_date")] + col("place")
    )
    inserts = (
        dimension.limit(0)
        .unionByName(with_ids, allowMissingColumns=True)
        .select(dimension.columns)
    )
    return DimensionInserts(inserts, range(id_offsets[0] + 1, id_offsets[-1] + 1))


def build_device_lookup(stations: DataFrame, devices: DataFrame) -> DataFrame:
    """Join each device to its station's keys and attributes, which are null if the station is missing."""
    return devices.select(schemas.DEVICES.names).join(
        stations.select(schemas.STATIONS.names), "station_id", "left"
    )


def with_surrogate_keys(df: DataFrame, device_lookup: DataFrame) -> DataFrame:
    """Replace the natural key columns with ``station_id`` and ``device_id``."""
    return df.join(
        device_lookup.select(*DEVICE_KEY, "station_id", "device_id"), list(DEVICE_KEY)
    ).drop(*DEVICE_KEY)


def with_natural_keys(df: DataFrame, device_lookup: DataFrame) -> DataFrame:
    """Look up ``station_id`` and the natural key columns by ``device_id``. They are null for unmatched rows."""
    return df.join(
        device_lookup.select("device_id", "station_id", *DEVICE_KEY),
        "device_id",
        "left",
    )


def normalize_station_mapping(mapping: DataFrame) -> DataFrame:
    """Rename the mapping's key columns to match the station key and drop rows where either is null."""
    return mapping.withColumnsRenamed({"booth": "ca", "remote": "unit"}).dropna(
        subset=STATION_KEY
    )


def apply_station_mapping(stations: DataFrame, mapping: DataFrame) -> DataFrame:
    """Overwrite each station's attributes with those from its last mapping row, including blank values.

    Stations missing from the mapping are unchanged, and no stations are inserted.
    """
    attributes = struct(*STATION_ATTRIBUTES)
    latest = (
        normalize_station_mapping(mapping)
        .groupBy(*STATION_KEY)
        .agg(max_by(attributes, "row_no").alias("mapped"))
    )
    return (
        stations.join(latest, list(STATION_KEY), "left")
        .withColumn("mapped", coalesce("mapped", attributes))
        .select("station_id", *STATION_KEY, "mapped.*")
    )


def find_key_variants(readings: DataFrame) -> DataFrame:
    """Find device keys that differ only in ASCII case or padding, each paired with its most frequent variant."""
    lower = "abcdefghijklmnopqrstuvwxyz"
    normalized_key = array(
        *(
            translate(btrim(name, lit(" \t")), lower, lower.upper())
            for name in DEVICE_KEY
        )
    )
    variants = (
        readings.groupBy(*DEVICE_KEY)
        .agg(
            count("*").alias("reading_count"),
            F.min("file_date").alias("first_file_date"),
            F.max("file_date").alias("last_file_date"),
        )
        .withColumn("folded", normalized_key)
    )
    variant_aggs = {
        "main": (F.min, struct(-col("reading_count"), *DEVICE_KEY)),
        "members": (F.sum, lit(1)),
    }
    variant_stats = with_group_aggregates(
        variants, ["folded"], DEVICE_KEY, variant_aggs
    )
    return variant_stats.where(col("members") > 1).select(
        *DEVICE_KEY,
        *(col(f"main.{name}").alias(f"main_{name}") for name in DEVICE_KEY),
        "reading_count",
        "first_file_date",
        "last_file_date",
    )
