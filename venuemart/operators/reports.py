"""Answers for readers of the warehouse: busy hours, rating histories and restaurant activity.

All of them aggregate before they shuffle, and windows run over the aggregated rows only: at most
168 hours of a week or the months of a business, however many check-ins or reviews it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuemart.functions import to_date_lenient
from venuemart.operators.lists import explode_list
from venuemart.schemas import AMBIENCE_DIM_COLUMNS

AMBIENCE_FLAGS = AMBIENCE_DIM_COLUMNS[1:]
TIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def checkin_times(checkins: DataFrame) -> DataFrame:
    """One row (``business_id``, ``time``, ``day``) per valid ``yyyy-MM-dd HH:mm:ss`` in the date lists."""
    pieces = explode_list(checkins, "date", out="time", keep=["business_id"]).withColumn("time", F.trim("time"))
    return pieces.where(F.col("time").rlike(TIME_TEXT)).withColumn("day", to_date_lenient("time")).where(F.col("day").isNotNull())


def busy_hours(checkins: DataFrame) -> DataFrame:
    """Check-ins per business, weekday (1 is Monday) and hour, and their share of the business's.

    Times are taken as written. Pieces that are not a valid ``yyyy-MM-dd HH:mm:ss`` are ignored.
    """
    hours = (
        checkin_times(checkins)
        .groupBy("business_id", (F.weekday("day") + 1).alias("weekday"), F.substring("time", 12, 2).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("checkins"))
    )
    total = F.sum("checkins").over(Window.partitionBy("business_id"))
    return hours.withColumn("share", F.col("checkins") / total)


def rating_history(reviews: DataFrame) -> DataFrame:
    """Reviews and mean stars per business and month, and over all months so far.

    A ``review_id`` counts once. Reviews without a business, stars or a valid date are left out.
    """
    once = (
        reviews.select("review_id", "business_id", "stars", to_date_lenient("date").alias("day"))
        .where("business_id IS NOT NULL AND stars IS NOT NULL AND day IS NOT NULL")
        .dropDuplicates(["review_id"])
    )
    months = once.groupBy("business_id", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("stars")
    )
    so_far = Window.partitionBy("business_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        "business_id",
        "month",
        "reviews",
        (F.col("stars") / F.col("reviews")).alias("avg_stars"),
        F.sum("reviews").over(so_far).alias("total_reviews"),
        (F.sum("stars").over(so_far) / F.sum("reviews").over(so_far)).alias("running_avg"),
    )


def restaurant_activity(restaurants: DataFrame) -> DataFrame:
    """Restaurants, check-ins and tips by state, city and ambience, with subtotals.

    ``restaurants`` has one row per restaurant. Cities are compared without regard to case and outer
    spaces. A restaurant with several ambiences counts in each of their rows, but once in subtotals.
    """
    places = restaurants.groupBy("etat", F.lower(F.trim("city")).alias("city"), *AMBIENCE_FLAGS).agg(
        F.count(F.lit(1)).alias("restaurants"), F.sum("nbchekin").alias("nbchekin"), F.sum("nbtip").alias("nbtip")
    )
    sums = [F.sum(c).alias(c) for c in ("restaurants", "nbchekin", "nbtip")]
    level = F.when(F.grouping_id() == 0, "city").when(F.grouping_id() == 1, "state").otherwise("all")
    subtotals = places.rollup("etat", "city").agg(level.alias("level"), F.lit(None).cast("string").alias("ambience"), *sums)
    named = F.array_compact(F.array(*(F.when(F.col(name), F.lit(name)) for name in AMBIENCE_FLAGS)))
    ambience = F.explode(F.when(F.size(named) > 0, named).otherwise(F.array(F.lit("none"))))
    detail = places.withColumn("ambience", ambience).groupBy("etat", "city", "ambience").agg(F.lit("ambience").alias("level"), *sums)
    columns = ["level", "etat", "city", "ambience", "restaurants", "nbchekin", "nbtip"]
    return detail.select(columns).unionByName(subtotals.select(columns)).where("restaurants > 0")
