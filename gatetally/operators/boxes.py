"""Group nearby sites into bounding boxes so that a spatial search can accept or prune a whole box at once."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, min_by, struct, when

from gatetally.functions import geo
from gatetally.functions.geo import AXES
from gatetally.operators.groups import with_group_aggregates
from gatetally.scratch import materialize

# In a cell with at most this many sites, each site gets its own box.
_FEW_SITES = 16


@dataclass(frozen=True)
class Boxes:
    """Sites, each with its ``box`` and that box's ``parent``. A box's id is its smallest site id.

    A site is a ``place`` with a ``site`` id, both unique within its ``group``. No box spans two groups.
    """

    sites: DataFrame
    side: float

    @classmethod
    def of(cls, sites: DataFrame, diameter_m: float) -> "Boxes":
        """Build boxes in which no two sites are more than ``diameter_m`` apart."""
        return cls(sites.withColumn("box", lit(0)), 2 * cube_side(diameter_m)).split()

    def split(self) -> "Boxes":
        """Subdivide every box using a grid with half the side length."""
        side = self.side / 2
        gridded = self.sites.withColumns(
            {"parent": col("box"), "part": geo.cell(col("place"), side)}
        )
        cell_aggs = {"first_site": (F.min, col("site")), "crowd": (F.sum, lit(1))}
        box = when(col("crowd") > _FEW_SITES, col("first_site")).otherwise(col("site"))
        sites = with_group_aggregates(
            gridded, ["group", "parent", "part"], ["site"], cell_aggs
        ).withColumn("box", box)
        return Boxes(materialize(sites.drop("part", *cell_aggs)), side)

    def outlines(self) -> DataFrame:
        """Return one row per box, with the ``place`` of its first site and its ``low`` and ``high`` corners."""
        position = col("place")
        return self.sites.groupBy("group", "box", "parent").agg(
            min_by(position, "site").alias("place"),
            struct(*(F.min(position[axis]).alias(axis) for axis in AXES)).alias("low"),
            struct(*(F.max(position[axis]).alias(axis) for axis in AXES)).alias("high"),
        )


def cube_side(diagonal: Column | float) -> Column | float:
    return diagonal / math.sqrt(3)


def min_box_distance_m(
    low: Column, high: Column, other_low: Column, other_high: Column
) -> Column:
    """Return a lower bound on the distance between any point in one box and any point in the other."""
    gaps = (
        greatest(low[axis] - other_high[axis], other_low[axis] - high[axis], lit(0.0))
        for axis in AXES
    )
    return geo.chord_to_arc_m(*gaps)


def max_box_distance_m(
    low: Column, high: Column, other_low: Column, other_high: Column
) -> Column:
    """Return an upper bound on the distance between any point in one box and any point in the other."""
    return geo.chord_to_arc_m(
        *(
            greatest(high[axis] - other_low[axis], other_high[axis] - low[axis])
            for axis in AXES
        )
    )
