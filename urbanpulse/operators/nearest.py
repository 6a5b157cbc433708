"""Nearest neighbours on the globe, by a grid that grows around each place.

Latitude and longitude become points of the unit sphere in space, where the
straight distance orders places as the great circle does and neither poles nor
the date line need care. Each round divides space into cubes and joins every
open place with the 27 cubes around it. A neighbour no farther than one cube's
edge is the nearest for certain; places without one go on with larger cubes. The
first cubes are small, so crowded areas are settled before their cubes could
hold many places, and no round joins all pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
_GROWTH = 4
_AXES = ("x", "y", "z")


def _on_sphere(places: DataFrame) -> DataFrame:
    # Both ends of the date line are the same meridian.
    lat, lon = F.radians("latitude"), F.radians(F.when(F.col("longitude") == -180, 180.0).otherwise(F.col("longitude")))
    return places.select("id", lat.alias("lat"), lon.alias("lon"), (F.cos(lat) * F.cos(lon)).alias("x"),
                         (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance of two places given in radians (haversine formula)."""
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearest(places: DataFrame, sites: DataFrame) -> DataFrame:
    """For each of ``places`` the nearest of ``sites`` with another id (both: id,
    latitude, longitude, never null): id, nearest_id, distance_km. The smallest id
    counts if several are equally near. Places without any such site are left out.
    """
    open_places = _on_sphere(places).checkpoint()
    # Of sites at one place only the two smallest ids can be somebody's nearest.
    same = Window.partitionBy("lat", "lon").orderBy("id")
    sites = _on_sphere(sites).withColumn("_n", F.row_number().over(same)).where("_n <= 2").drop("_n").checkpoint()
    extent = sites.agg(F.count(F.lit(1)).alias("n"), *[(F.max(c) - F.min(c)).alias(c) for c in _AXES]).first()
    if not extent.n:
        return open_places.select("id", F.col("id").alias("nearest_id"), F.lit(0.0).alias("distance_km")).where("false")
    edge = max(max(extent[c] for c in _AXES) / extent.n, 1e-6)
    steps, found = F.array(*[F.lit(k) for k in (-1, 0, 1)]), []
    while True:
        # From this size on, the neighbouring cubes hold the whole sphere.
        last = edge >= 2
        cubes = [F.floor(F.col(c) / edge).alias(f"c{c}") for c in _AXES]
        around = open_places.select("*", *cubes)
        for c in _AXES:
            around = around.withColumn(f"d{c}", F.explode(steps)).withColumn(f"c{c}", F.col(f"c{c}") + F.col(f"d{c}"))
        near = around.alias("p").join(sites.select("*", *cubes).alias("s"), [f"c{c}" for c in _AXES]).where("p.id != s.id")
        distance = great_circle_km(*[F.col(c) for c in ("p.lat", "p.lon", "s.lat", "s.lon")])
        best = near.groupBy("p.id").agg(F.min(F.struct(distance.alias("distance_km"), F.col("s.id").alias("nearest_id"))).alias("b"))
        best = best.select("id", "b.nearest_id", "b.distance_km")
        if not last:
            chord = 2 * F.sin(F.col("distance_km") / (2 * EARTH_KM))
            best = best.where(chord <= edge * (1 - 1e-9))
        best = best.checkpoint()
        found.append(best)
        open_places = open_places.join(best, "id", "left_anti").checkpoint()
        if last or open_places.isEmpty():
            return reduce(DataFrame.union, found)
        edge *= _GROWTH


def backup_hospitals(city: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Per zone its own hospital and the nearest one of another zone, with the
    great-circle distance in km; null where no other zone has a hospital."""
    places = city.select(F.col("zone_id").alias("id"), "latitude", "longitude")
    own = hospitals.select("zone_id", "hospital")
    sites = places.join(own.select(F.col("zone_id").alias("id")), "id", "left_semi")
    found = nearest(places, sites).select(F.col("id").alias("zone_id"), F.col("nearest_id").alias("backup_zone_id"), "distance_km")
    backup = own.select(F.col("zone_id").alias("backup_zone_id"), F.col("hospital").alias("backup_hospital"))
    return (city.select("zone_id").join(own, "zone_id", "left").join(found, "zone_id", "left")
            .join(backup, "backup_zone_id", "left")
            .select("zone_id", "hospital", "backup_zone_id", "backup_hospital", "distance_km"))
