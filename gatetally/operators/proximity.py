"""Exact spatial searches, implemented as joins on grid cells.

Mapping sheets give many stations the same coordinates, such as 0, 0, and dense clusters must not cause a quadratic
join. Co-located stations are therefore searched once, as a *site*, and dense areas use a finer grid or bounding
boxes (``Boxes``). Without dense areas, each search is a single join.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from gatetally.functions import geo
from gatetally.functions.geo import AXES
from gatetally.functions.numbers import sum_columns
from gatetally.operators.boxes import (
    Boxes,
    cube_side,
    max_box_distance_m,
    min_box_distance_m,
)
from gatetally.operators.groups import with_group_aggregates
from gatetally.scratch import materialize

# Distances are reported in whole metres, so the search radius is padded by this amount.
_TOLERANCE_M = 1


def get_station_locations(stations: DataFrame) -> DataFrame:
    """Return ``station_id`` and ``place`` for stations with valid coordinates."""
    latitude = col("latitude")
    longitude = col("longitude")
    return stations.where(geo.has_valid_coordinates(latitude, longitude)).select(
        "station_id", geo.place(latitude, longitude).alias("place")
    )


def nearest(stations: DataFrame, count: int = 3, radius_m: int = 1000) -> DataFrame:
    """Return each station's ``count`` nearest neighbours within the radius, ranked by distance and then by id.

    If a site's cell on a finer grid contains enough stations, its search radius only needs to span that cell.
    This keeps the number of candidates linear in the number of stations, regardless of density.
    """
    locations = materialize(get_station_locations(stations))
    # Keep one extra station per site, because a station can match itself.
    candidates = materialize(
        _top_n_per_group(locations, "place", ["station_id"], count + 1)
    )
    search_radii = [float(radius_m + _TOLERANCE_M)]
    while search_radii[-1] > 8 * _TOLERANCE_M:
        search_radii.append(search_radii[-1] / 3)
    search_radius = col("reach")
    candidates_by_radius = candidates.withColumn("reach", explode(lit(search_radii)))

    candidate_cells = candidates_by_radius.withColumn(
        "home", geo.cell(col("place"), cube_side(search_radius - _TOLERANCE_M))
    )
    sites = (
        with_group_aggregates(
            candidate_cells,
            ["reach", "home"],
            ["station_id"],
            {"at_home": (F.sum, lit(1))},
        )
        .groupBy("place")
        .agg(
            F.min(
                when(col("at_home") > count, search_radius).otherwise(search_radii[0])
            ).alias("reach")
        )
    )
    neighbours = candidates_by_radius.withColumnsRenamed(
        {"station_id": "neighbour_id", "place": "other_place"}
    )
    matches = _join_within_distance(sites, neighbours, search_radius, ["reach"]).where(
        col("distance_m") <= radius_m
    )
    nearest_by_site = materialize(
        _top_n_per_group(matches, "place", ["distance_m", "neighbour_id"], count + 1)
        .groupBy("place")
        .agg(
            sort_array(collect_list(struct("distance_m", "neighbour_id"))).alias(
                "closest"
            )
        )
    )
    nearest_excluding_self = F.slice(
        F.filter("closest", lambda other: other.neighbour_id != col("station_id")),
        1,
        count,
    )
    return (
        locations.join(nearest_by_site, "place")
        .select(
            "station_id", posexplode(nearest_excluding_self).alias("index", "other")
        )
        .select(
            "station_id",
            (col("index") + 1).alias("rank_no"),
            "other.neighbour_id",
            "other.distance_m",
        )
    )


def sum_within_radius(
    query_points: DataFrame,
    sites: DataFrame,
    radius_m: int,
    value_columns: Sequence[str],
) -> DataFrame:
    """Sum ``value_columns`` over same-group sites within the radius of each distinct query ``(group, place)``."""
    partial_sums = (
        matches.join(
            boxes.sites.groupBy("group", "box").agg(*sum_columns(*value_columns)),
            ["group", "box"],
        )
        for matches, boxes in _cover_range_with_boxes(
            query_points.select("group", "place").distinct(), sites, 0, radius_m
        )
    )
    return (
        reduce(DataFrame.union, partial_sums)
        .groupBy("group", "place")
        .agg(*sum_columns(*value_columns))
    )


def join_by_distance(
    query_points: DataFrame, sites: DataFrame, min_distance_m: int, max_distance_m: int
) -> DataFrame:
    """Join each query point to the sites in its group whose ``distance_m`` is within the inclusive range."""
    site_matches = (
        matches.join(
            boxes.sites.withColumnRenamed("place", "other_place").drop("parent"),
            ["group", "box"],
        )
        for matches, boxes in _cover_range_with_boxes(
            query_points, sites, min_distance_m, max_distance_m
        )
    )
    pairs = reduce(DataFrame.union, site_matches).withColumn(
        "distance_m", _distance_m()
    )
    return pairs.drop("box", "place", "other_place")


def _cover_range_with_boxes(
    query_points: DataFrame, sites: DataFrame, min_distance_m: int, max_distance_m: int
) -> Iterator[tuple[DataFrame, Boxes]]:
    """Cover each query point's distance range with bounding boxes, splitting only those that cross its boundary.

    Yields the query points paired with each ``box`` fully within range, from the largest boxes to the smallest.
    """
    corners = [col(name) for name in ("place", "place", "low", "high")]
    lower_bound = min_box_distance_m(*corners)
    upper_bound = max_box_distance_m(*corners)
    diameter_m = max_distance_m / 8
    boxes = Boxes.of(sites, diameter_m)
    box_bounds = boxes.outlines().withColumnRenamed("place", "other_place")
    pairs = _join_within_distance(
        query_points,
        box_bounds,
        lit(max_distance_m + diameter_m + 2 * _TOLERANCE_M),
        ["group"],
    )
    while True:
        pairs = materialize(
            pairs.where(
                (lower_bound <= max_distance_m) & (upper_bound >= min_distance_m)
            ).select(
                *query_points.columns,
                "box",
                (
                    (lower_bound >= min_distance_m) & (upper_bound <= max_distance_m)
                ).alias("inside"),
            )
        )
        yield pairs.where("inside").drop("inside"), boxes
        boundary_pairs = pairs.where(~col("inside")).withColumnRenamed("box", "parent")
        if boundary_pairs.isEmpty():
            return
        boxes = boxes.split()
        pairs = boundary_pairs.join(
            boxes.outlines().withColumnRenamed("place", "other_place"),
            ["group", "parent"],
        )


def build_spanning_edges(stations: DataFrame, radius_m: int) -> DataFrame:
    """Build ``(node, neighbour)`` edges with the same connected components as all pairs within the radius.

    Cells are small enough that the stations in one cell, a *group*, are all within the radius of each other; each
    links to the group's smallest id. Two groups are linked if any pair of their sites is within the radius. Box
    pairs are pruned by their bounds or linked through their first sites, and are split only while the link
    between their groups is unresolved.
    """
    locations = get_station_locations(stations).withColumn(
        "home", geo.cell(col("place"), cube_side(radius_m))
    )
    grouped = materialize(
        with_group_aggregates(
            locations, ["home"], ["station_id"], {"group": (F.min, col("station_id"))}
        )
    )
    edges = [grouped.select("station_id", "group")]

    box_distance = min_box_distance_m(
        *map(col, ("low", "high", "other_low", "other_high"))
    )
    boxes = Boxes.of(
        grouped.groupBy("group", "place").agg(F.min("station_id").alias("site")),
        radius_m,
    )
    # A box lies within one radius of its first site, so boxes in range have first sites at most three radii apart.
    pairs = _join_within_distance(
        boxes.outlines(),
        _with_other_prefix(boxes.outlines()),
        lit(3 * radius_m + 2 * _TOLERANCE_M),
    )
    while True:
        pairs = materialize(
            pairs.where(
                (col("group") < col("other_group")) & (box_distance <= radius_m)
            ).select(
                "group",
                "other_group",
                "box",
                "other_box",
                (_distance_m() <= radius_m).alias("linked"),
            )
        )
        edges.append(pairs.where("linked").select("group", "other_group").distinct())
        unresolved_pairs = pairs.where(~col("linked")).join(
            edges[-1], ["group", "other_group"], "left_anti"
        )
        if unresolved_pairs.isEmpty():
            return reduce(DataFrame.union, edges).toDF("node", "neighbour")
        boxes = boxes.split()
        pairs = (
            unresolved_pairs.withColumnsRenamed(
                {"box": "parent", "other_box": "other_parent"}
            )
            .join(boxes.outlines(), ["group", "parent"])
            .join(_with_other_prefix(boxes.outlines()), ["other_group", "other_parent"])
        )


def _join_within_distance(
    query_points: DataFrame,
    candidates: DataFrame,
    radius: Column,
    join_keys: Sequence[str] = (),
) -> DataFrame:
    """Join rows whose ``place`` and ``other_place`` are within ``radius``, probing the eight cells it can overlap."""
    cell_size = 2 * radius
    for axis in AXES:
        centre = col("place")[axis]
        cell_indexes = sequence(
            floor((centre - radius) / cell_size), floor((centre + radius) / cell_size)
        )
        query_points = query_points.withColumn(axis, explode(cell_indexes))
    return (
        query_points.withColumn("cell", struct(*AXES))
        .join(
            candidates.withColumn("cell", geo.cell(col("other_place"), cell_size)),
            ["cell", *join_keys],
        )
        .withColumn("distance_m", _distance_m())
        .where(col("distance_m") <= radius + _TOLERANCE_M)
        .drop("cell", *AXES)
    )


def _distance_m() -> Column:
    return geo.distance_m(col("place"), col("other_place"))


def _top_n_per_group(
    df: DataFrame, group_key: str, order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per group. Spark applies this limit in each task before the shuffle."""
    rank = row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= n).drop("rank")


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))
