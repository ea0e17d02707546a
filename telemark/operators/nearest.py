"""Nearest other place on a sphere, by a search that widens until none can be nearer.

Places are points in space, in a grid of cubes. Whatever lies within a cube's edge of a place
is in its own cube or one of the 26 around it, so a place is settled once its nearest neighbour there is
within that distance. The others search on in cubes eight times as large. Space has neither
meridians nor poles, so nothing needs care there. Few places are unsettled near each other,
which keeps the wide searches small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
FIRST_EDGE_KM = 0.125
WIDENING = 8
#: Distances that differ by less than this count as equal.
SAME_KM = 0.001


def _cell(edge_km: float) -> list[Column]:
    return [F.floor(F.col(axis) * (EARTH_RADIUS_KM / edge_km)).alias(f"c{axis}") for axis in "xyz"]


def _distance_km() -> Column:
    chord = F.sqrt(sum((F.pow(F.col(f"q{a}") - F.col(a), 2) for a in "xyz"), F.lit(0.0)))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0)))


def _found(open_: DataFrame, places: DataFrame, edge_km: float) -> DataFrame:
    """Each open place with its nearest others among the cells around it: km and the lowest device there."""
    around = F.array(*(F.struct(*(F.lit(i).alias(a) for i, a in zip((x, y, z), "xyz"))) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)))
    asked = open_.select("place", "shared", *(F.col(a).alias(f"q{a}") for a in "xyz"), *_cell(edge_km), F.explode(around).alias("d"))
    asked = asked.withColumns({f"c{a}": F.col(f"c{a}") + F.col(f"d.{a}") for a in "xyz"}).drop("d")
    others = places.select(F.col("place").alias("other"), "first", *"xyz", *_cell(edge_km))
    pairs = asked.join(others, ["cx", "cy", "cz"]).where("place != other").withColumn("km", _distance_km())
    # Devices that share a place are 0 km apart, so only those within the tolerance can count beside them.
    nearest = F.when(F.col("shared"), 0.0).otherwise(F.min("km").over(Window.partitionBy("place")))
    pairs = pairs.withColumn("nearest", nearest).where(F.col("km") <= F.col("nearest") + SAME_KM)
    return pairs.groupBy("place").agg(F.min("nearest").alias("km"), F.min("first").alias("other_device"))


def nearest_neighbours(devices: DataFrame) -> DataFrame:
    """The nearest other device of each row of ``devices(device_id, latitude, longitude)``.

    Returns device_id, neighbour_id and distance_km along the great circle. Of devices within a
    metre of the smallest distance, the lowest id counts. Ids are unique, positions valid degrees. Devices that
    share a position are one place in the search, however many they are. A single device has no row.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    spot = devices.withColumn("place", F.xxhash64(F.col("latitude") + 0.0, F.col("longitude") + 0.0))
    lowest = F.min("device_id").alias("first")
    places = spot.groupBy("place").agg(
        lowest,
        (F.count(F.lit(1)) > 1).alias("shared"),
        F.first(F.cos(lat) * F.cos(lon)).alias("x"),
        F.first(F.cos(lat) * F.sin(lon)).alias("y"),
        F.first(F.sin(lat)).alias("z"),
    ).checkpoint()
    open_, settled, edge = places, None, FIRST_EDGE_KM
    while True:
        found = _found(open_, places, edge)
        # Beyond half the circumference there is nothing left to search.
        last = edge > EARTH_RADIUS_KM * 4
        done = (found if last else found.where(F.col("km") + SAME_KM <= edge)).checkpoint()
        settled = done if settled is None else settled.unionByName(done)
        if last:
            break
        # Where a place is shared, the first search is wide enough.
        open_ = open_.where(~F.col("shared")).join(done, "place", "left_anti").checkpoint()
        if open_.isEmpty():
            break
        edge *= WIDENING
    second = spot.join(places.where("shared").select("place", "first"), "place").where("device_id != first")
    second = second.groupBy("place").agg(F.min("device_id").alias("second"))
    own = F.when(F.col("shared"), F.when(F.col("device_id") == F.col("first"), F.col("second")).otherwise(F.col("first")))
    found = spot.join(places.select("place", "first", "shared"), "place").join(second, "place", "left").join(settled, "place", "left")
    found = found.select("device_id", F.least(own, "other_device").alias("neighbour_id"), F.when(F.col("shared"), 0.0).otherwise(F.col("km")).alias("distance_km"))
    return found.where("neighbour_id is not null")
