"""Places on the globe: packed coordinates, distances and nearest neighbours."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.operators.iterate import materialize

EARTH_RADIUS_KM = 6371.0


def packed_degrees(packed: Column) -> Column:
    """Degrees of a coordinate packed as DDMMSS; a minus sign applies to the whole."""
    size = F.abs(packed.cast("long"))
    degrees = F.floor(size / 10000) + F.floor(size % 10000 / 100) / 60 + size % 100 / 3600
    return F.signum(packed.cast("double")) * degrees


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two places given in radians; the same both ways."""
    across = F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_a - lon_b) / 2), 2)
    half = F.pow(F.sin((lat_a - lat_b) / 2), 2) + across
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearest_other(places: DataFrame, first_km: float = 2.0, growth: int = 4) -> DataFrame:
    """``(group, id, nearest_km)``: how far the nearest place of the same group with another id is.

    ``places`` holds ``group``, ``id``, ``latitude`` and ``longitude`` in
    degrees. Space is cut into cubes, and a place is compared with those in its
    own and the 26 cubes around it. Places that find none within a cube's side
    try again with cubes ``growth`` times as wide. Those left lie far from each
    other, so that few of them meet the places of any one cube and the work
    grows with the number of places, not with its square. A place without
    coordinates, or alone in its group, has a NULL distance.

    Both sides of every join here grow with the places. Their files compress so
    well that Spark would take them for small tables and collect them on the
    driver, hence the hints for sort-merge joins.
    """
    spots = places.where("latitude is not null and longitude is not null").groupBy(
        "group", F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon")
    ).agg(F.min("id").alias("least"), F.max("id").alias("most"))
    spots = materialize(spots, "places")
    others = spots.groupBy("group").agg(F.min("least").alias("_a"), F.max("most").alias("_b")).where("_a < _b")
    waiting = spots.where("least = most").join(others.hint("merge"), "group", "left_semi").drop("most")
    found = [spots.where("least < most").select("group", "lat", "lon", F.lit(0.0).alias("km"))]

    axes = [F.cos("lat") * F.cos("lon"), F.cos("lat") * F.sin("lon"), F.sin("lat")]
    around = F.array(F.lit(-1), F.lit(0), F.lit(1))
    side = first_km
    while True:
        cube = [F.floor(x * EARTH_RADIUS_KM / side).alias(name) for x, name in zip(axes, "xyz")]
        asking = waiting.select("*", *cube)
        for name in "xyz":
            asking = asking.withColumn("_step", F.explode(around)).withColumn(name, F.col(name) + F.col("_step")).drop("_step")
        near = spots.select("group", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), F.col("least").alias("_a"), F.col("most").alias("_b"), *cube)
        met = asking.join(near.hint("merge"), ["group", *"xyz"]).where("_a != least or _b != least")
        km = met.groupBy("group", "lat", "lon").agg(F.min(great_circle_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon"))).alias("km"))
        tried = materialize(waiting.join(km.hint("merge"), ["group", "lat", "lon"], "left"), "nearest-places")
        # The widest cubes hold the whole globe.
        last = side > 2 * EARTH_RADIUS_KM
        settled = F.coalesce(F.col("km") < 0.999 * side, F.lit(False)) | F.lit(last)
        found.append(tried.where(settled).select("group", "lat", "lon", "km"))
        waiting = tried.where(~settled).drop("km")
        if last or waiting.isEmpty():
            break
        side *= growth
    distances = reduce(DataFrame.unionByName, found)
    own = places.select("group", "id", F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon"))
    return own.join(distances.hint("merge"), ["group", "lat", "lon"], "left").groupBy("group", "id").agg(F.min("km").alias("nearest_km"))
