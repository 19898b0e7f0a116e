"""Geospatial ridership analysis: grid aggregates, station complexes, closure spillover and trip estimates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    floor,
    lit,
    min_by,
    struct,
    unix_date,
)

from gatetally.functions import geo
from gatetally.functions.numbers import zero_if_null, sum_columns
from gatetally.operators import proximity
from gatetally.operators.balancing import fit_balancing_factors
from gatetally.operators.components import connected_components
from gatetally.operators.groups import with_group_aggregates
from gatetally.operators.ridership import aggregate_by_station, aggregate_by_station_day
from gatetally.scratch import materialize, materialize_job


def aggregate_ridership_grid(
    counts: DataFrame,
    devices: DataFrame,
    stations: DataFrame,
    cells_per_degree: int = 100,
) -> DataFrame:
    """Compute ridership totals and the station with the most entries, per file and latitude-longitude grid cell."""
    latitude = col("latitude")
    longitude = col("longitude")
    cells = stations.where(geo.has_valid_coordinates(latitude, longitude)).select(
        "station_id",
        floor(latitude * cells_per_degree).cast("int").alias("cell_lat"),
        floor(longitude * cells_per_degree).cast("int").alias("cell_lon"),
    )
    return (
        aggregate_by_station(counts, devices, file_date=col("file_date"))
        .join(cells, "station_id")
        .groupBy("file_date", "cell_lat", "cell_lon")
        .agg(
            *sum_columns("entries", "exits"),
            count("*").alias("station_count"),
            min_by("station_id", struct(-col("entries"), "station_id")).alias(
                "top_station_id"
            ),
        )
    )


def find_station_complexes(
    counts: DataFrame, devices: DataFrame, stations: DataFrame, radius_m: int = 200
) -> DataFrame:
    """Group stations transitively linked by ``unit`` or proximity into complexes, with their size and total entries."""
    units = with_group_aggregates(
        stations, ["unit"], ["station_id"], {"neighbour": (F.min, col("station_id"))}
    )
    unit_edges = units.select(col("station_id").alias("node"), "neighbour")
    proximity_edges = materialize_job(
        stations.sparkSession,
        lambda: proximity.build_spanning_edges(stations, radius_m),
    )
    roots = connected_components(unit_edges.union(proximity_edges))
    members = materialize(
        stations.join(
            roots.withColumnRenamed("node", "station_id"), "station_id", "left"
        )
        .join(aggregate_by_station(counts, devices), "station_id", "left")
        .select(
            "station_id", coalesce("root", "station_id").alias("complex_id"), "entries"
        )
    )
    complex_aggs = {
        "complex_size": (F.sum, lit(1)),
        "complex_entries": (F.sum, zero_if_null("entries")),
    }
    return with_group_aggregates(
        members, ["complex_id"], ["station_id"], complex_aggs
    ).select("station_id", "complex_id", *complex_aggs)


def compute_closure_spillover(
    counts: DataFrame, devices: DataFrame, stations: DataFrame, radius_m: int = 1000
) -> DataFrame:
    """Compute the entries gained by nearby stations on each day a station's entries fell to zero week over week."""
    week_ago_window = (
        Window.partitionBy("station_id")
        .orderBy(unix_date("service_date"))
        .rangeBetween(-7, -7)
    )
    station_days = materialize(
        aggregate_by_station_day(counts, devices)
        .select(
            "station_id",
            "service_date",
            "entries",
            F.sum("entries").over(week_ago_window).alias("entries_before"),
        )
        .dropna()
        .join(proximity.get_station_locations(stations), "station_id")
        .withColumn("group", col("service_date"))
    )
    closures = station_days.where(
        (col("entries") == 0) & (col("entries_before") > 0)
    ).select(
        "station_id",
        "service_date",
        "group",
        "place",
        col("entries_before").alias("lost_entries"),
    )
    sites = station_days.groupBy("group", "place").agg(
        F.min("station_id").alias("site"),
        count("*").alias("stations"),
        *sum_columns("entries", "entries_before"),
    )
    # These sums include the closed station itself, which is subtracted below.
    measures = ["stations", "entries", "entries_before"]
    nearby_totals = materialize_job(
        station_days.sparkSession,
        lambda: proximity.sum_within_radius(closures, sites, radius_m, measures),
    )
    prev_neighbour_entries = col("entries_before") - col("lost_entries")
    return closures.join(nearby_totals, ["group", "place"]).select(
        "station_id",
        "service_date",
        "lost_entries",
        (col("stations") - 1).alias("neighbour_count"),
        col("entries").alias("neighbour_entries"),
        prev_neighbour_entries.alias("neighbour_entries_before"),
        ((col("entries") - prev_neighbour_entries) / col("lost_entries")).alias(
            "absorbed_share"
        ),
    )


def estimate_trips(
    counts: DataFrame,
    devices: DataFrame,
    stations: DataFrame,
    min_distance_m: int = 500,
    max_distance_m: int = 5000,
    decay_m: int = 2000,
    iterations: int = 20,
) -> DataFrame:
    """Estimate trips between nearby stations with a gravity model, balanced to exits first and entries last.

    Co-located stations behave alike, so balancing runs per site and the trips are then allocated to its stations.
    """
    active_stations = materialize(_get_active_stations(counts, devices, stations))
    sites = active_stations.where(col("station_id") == col("site")).withColumn(
        "group", lit(0)
    )

    # In the origin-destination (OD) matrix, columns are origins and rows are destinations.
    origins = sites.selectExpr(
        "group", "place", "site AS column", "site_entries AS column_total"
    )
    destinations = sites.selectExpr(
        "group", "place", "site", "site AS row", "site_exits AS row_total"
    )
    od_pairs = materialize_job(
        active_stations.sparkSession,
        lambda: proximity.join_by_distance(
            origins, destinations, min_distance_m, max_distance_m
        ).drop("group", "site"),
    ).withColumn("weight", exp(-col("distance_m") / decay_m))
    initial_factors = sites.select("site", "stations").toDF("column", "column_factor")
    row_factors, column_factors = fit_balancing_factors(
        od_pairs, initial_factors, iterations
    )

    production = (col("column_factor") * col("entries") / col("site_entries")).alias(
        "push"
    )
    attraction = (col("row_factor") * col("exits") / col("site_exits")).alias("pull")
    origin_stations = active_stations.withColumnsRenamed(
        {"station_id": "origin_id", "site": "column"}
    ).join(column_factors, "column")
    destination_stations = active_stations.withColumnsRenamed(
        {"station_id": "destination_id", "site": "row"}
    ).join(row_factors, "row")
    return (
        od_pairs.join(
            origin_stations.select("column", "origin_id", production), "column"
        )
        .join(destination_stations.select("row", "destination_id", attraction), "row")
        .withColumn("trips", col("push") * col("weight") * col("pull"))
        .select("origin_id", "destination_id", "distance_m", "trips")
    )


def _get_active_stations(
    counts: DataFrame, devices: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return stations that have coordinates, entries and exits, each with its ``site`` and that site's totals."""
    totals = aggregate_by_station(counts, devices).where(
        (col("entries") > 0) & (col("exits") > 0)
    )
    active_stations = materialize(
        totals.join(proximity.get_station_locations(stations), "station_id")
    )
    site_aggs = {
        "site": (F.min, col("station_id")),
        "stations": (F.sum, lit(1)),
        "site_entries": (F.sum, col("entries")),
        "site_exits": (F.sum, col("exits")),
    }
    return with_group_aggregates(active_stations, ["place"], ["station_id"], site_aggs)
