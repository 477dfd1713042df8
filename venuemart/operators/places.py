"""The places nearest to each business, found through a grid that grows coarser.

Positions become points on a unit sphere, and the grid cuts space into cubes; so neither the poles nor
the line where longitudes wrap need care. Whoever has enough neighbours in the 27 cubes around it,
nearer than a cube's side, is done. The others look again in cubes four times as wide.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuemart.runtime import new_run_folder

EARTH_KM = 6371.0
FINEST, COARSEST, GROWTH = 2.0**-14, 2.0, 4  # sides of the cubes, in radii of the earth
LEAST, CROWD = 2.0**-26, 64  # cubes with more places than CROWD are cut finer, down to this side
ASKED = 20_000  # positions searched for by one task


def _usable(places: DataFrame) -> DataFrame:
    listed = places.where("business_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    return listed.select("business_id", (F.col("latitude") + 0.0).alias("latitude"), (F.col("longitude") + 0.0).alias("longitude"))


def _cube(side: float) -> list[Column]:
    across = F.cos(F.radians("latitude"))
    point = (across * F.cos(F.radians("longitude")), across * F.sin(F.radians("longitude")), F.sin(F.radians("latitude")))
    return [F.floor(p / side).alias(name) for p, name in zip(point, "xyz", strict=True)]


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """The great-circle distance, by the haversine formula; 0 for equal positions."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    chord = half(latitude, other_latitude) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half(longitude, other_longitude)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def first_side(places: DataFrame) -> float:
    """The side of the cubes to begin with: the denser the places, the smaller."""
    side = FINEST
    while side > LEAST and not places.groupBy(*_cube(side)).count().where(F.col("count") > CROWD).isEmpty():
        side /= GROWTH
    return side


def nearest_places(businesses: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """For each business its ``k`` nearest ``places`` other than itself: ``rank``, ``restaurant_id``, ``distance_km``.

    Repeated listings count once; those without a valid position take no part. Ties go to the smaller
    id. All businesses at one position are searched for together, and of the places at one position
    only the first ``k + 1`` can be in a result, so crowded addresses cost no more than others. Only
    pairs within a cube's side are ranked, and the number of tasks grows with that of positions, so
    a task needs no more memory for a larger table.
    """
    spark = businesses.sparkSession
    run = new_run_folder(spark, "nearest")
    position = ["latitude", "longitude"]
    first = Window.partitionBy(*position).orderBy("restaurant_id")
    offered = (
        _usable(places).distinct().withColumnRenamed("business_id", "restaurant_id")
        .withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1).drop("_n")
    )
    offered.write.parquet(f"{run}/places")
    offered = spark.read.parquet(f"{run}/places")
    asking = _usable(businesses).distinct()
    asking.write.parquet(f"{run}/businesses")
    asking = spark.read.parquet(f"{run}/businesses")
    left, found, side = asking.select(position).distinct(), [], first_side(offered)
    near = F.array(*(F.struct(*(F.lit(n).alias(f"d{a}") for n, a in zip((i, j, m), "xyz", strict=True))) for i in (-1, 0, 1) for j in (-1, 0, 1) for m in (-1, 0, 1)))
    order = Window.partitionBy(*position).orderBy("distance_km", "restaurant_id")
    while True:
        cubes = offered.select("restaurant_id", *(F.col(c).alias(f"_{c}") for c in position), *_cube(side))
        # With a number given, small rows that make many pairs are not put together in few tasks.
        dealt = left.repartition(left.count() // ASKED + 1, *position)
        around = dealt.select("*", *(c.alias(f"_{a}") for c, a in zip(_cube(side), "xyz", strict=True)), F.explode(near).alias("d"))
        around = around.select(*position, *((F.col(f"_{a}") + F.col(f"d.d{a}")).alias(a) for a in "xyz"))
        pairs = around.join(cubes, ["x", "y", "z"]).select(*position, "restaurant_id", distance_km(*map(F.col, (*position, "_latitude", "_longitude"))).alias("distance_km"))
        last = side >= COARSEST
        if not last:  # A straight line of one side can't leave the 27 cubes; on the sphere the way is a little longer.
            pairs = pairs.where(F.col("distance_km") <= 2 * EARTH_KM * math.asin(side / 2))
        best = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
        if not last:
            best = best.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*position))).where(F.col("_n") == k + 1).drop("_n")
        best.write.parquet(f"{run}/found-{len(found)}")
        found.append(spark.read.parquet(f"{run}/found-{len(found)}"))
        left = left.join(found[-1].select(position).distinct(), position, "left_anti")
        if last or left.isEmpty():
            break
        side = min(side * GROWTH, COARSEST)
    answers = asking.join(reduce(DataFrame.unionByName, found), position).where("business_id <> restaurant_id")
    own = Window.partitionBy("business_id").orderBy("distance_km", "restaurant_id")
    return answers.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k).select("business_id", "rank", "restaurant_id", "distance_km")
