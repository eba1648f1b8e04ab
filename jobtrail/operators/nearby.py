"""What lies near a point on the globe: counts within a reach, and the nearest of all.

Points are placed in cubes of a grid through the globe, not on a map, so that neighbouring cubes
hold all near points everywhere, also at the poles and across the date line.  A point is compared
with the places in the 27 cubes around it.  For the nearest place the cubes are doubled, round by
round, for those points that have found none close enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.sources.snapshots import checkpointed

EARTH_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere, by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _cube(size: float) -> Column:
    """The cube of ``size`` km that holds ``lat, lon``."""
    lat, lon = F.radians("lat"), F.radians("lon")
    sides = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return F.struct(*[F.floor(side * EARTH_KM / size).alias(name) for side, name in zip(sides, "xyz")])


def _near_pairs(points: DataFrame, places: DataFrame, size: float) -> DataFrame:
    """Points joined with the places in the cubes around them, with their distance in ``km``.

    No pair less than ``size`` km apart is missing, since no straight line is longer than its arc.
    """
    around = points.withColumn("_c", _cube(size))
    for side in "xyz":
        steps = F.explode(F.array(*[F.lit(s) for s in (-1, 0, 1)]))
        around = around.withColumn("_s", steps).withColumn(f"_{side}", F.col(f"_c.{side}") + F.col("_s")).drop("_s")
    there = places.withColumn("_c", _cube(size)).select(
        F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), *[c for c in places.columns if c not in ("lat", "lon")],
        *[F.col(f"_c.{side}").alias(f"_{side}") for side in "xyz"])
    km = great_circle_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))
    return around.drop("_c").join(there, ["_x", "_y", "_z"]).withColumn("km", km)


def nearest_km(points: DataFrame, places: DataFrame, key: str, size: float) -> DataFrame:
    """``key, nearest_km`` of every point: the distance to the nearest of ``places``, however far.

    A round settles the points with a place no further than its cubes are wide.  The others go on
    with cubes of twice the size, until one cube is wider than the globe.
    """
    found, left = None, points.select(key, "lat", "lon")
    while True:
        last = size > 2 * EARTH_KM
        nearest = _near_pairs(left, places, size).groupBy(key).agg(F.min("km").alias("nearest_km"))
        settled = checkpointed(nearest if last else nearest.where(F.col("nearest_km") <= size))
        found = settled if found is None else found.unionByName(settled)
        left = left.join(settled.select(key), key, "left_anti")
        if last or left.isEmpty():
            return found
        size *= 2


def jobs_near(localities: DataFrame, jobs: DataFrame, km: float = 50.0) -> DataFrame:
    """For each locality, the jobs at most ``km`` away, those with incentives, and the nearest one.

    ``localities`` needs ``suburb, lat, lon``, ``jobs`` needs ``lat, lon, has_incentives``.  Jobs at one
    site are counted before they meet the localities, so a large town costs as much as a small one.
    """
    sites = checkpointed(jobs.groupBy("lat", "lon").agg(
        F.count("*").alias("n"), F.count_if("has_incentives").alias("n_inc")))
    reached = _near_pairs(localities.select("suburb", "lat", "lon"), sites, km).where(F.col("km") <= km).groupBy(
        "suburb").agg(F.sum("n").alias("n_jobs"), F.sum("n_inc").alias("n_incentives"))
    nearest = nearest_km(localities, sites, "suburb", km)
    return localities.join(reached, "suburb", "left").join(nearest, "suburb", "left").select(
        "suburb", "median_price", F.coalesce("n_jobs", F.lit(0)).alias("n_jobs"),
        F.coalesce("n_incentives", F.lit(0)).alias("n_incentives"), "nearest_km")
