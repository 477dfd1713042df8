"""When members and guests visit businesses: check-ins outside opening hours, and different visitors.

Visitors are counted with sketches: a few kilobytes per business and month that can be merged. So the
different visitors of any period follow from the stored sketches, without reading a visit again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuemart.functions import to_date_lenient
from venuemart.operators.reports import checkin_times
from venuemart.operators.star import tip_key
from venuemart.schemas import HOURS_FIELDS

HOURS_TEXT = r"\A([01]?[0-9]|2[0-3]):[0-5]?[0-9]-([01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"
DAY, WEEK = 24 * 60, 7 * 24 * 60  # minutes
SKETCH_BITS = 12  # 4096 registers: a standard error of 1.6 %


def _minutes(text: Column) -> Column:
    return F.split_part(text, F.lit(":"), F.lit(1)).cast("int") * 60 + F.split_part(text, F.lit(":"), F.lit(2)).cast("int")


def _open_span(day: int) -> Column:
    """(first, end) of the day's opening hours in minutes since Monday; NULL if it isn't open.

    An end that isn't later than the start is on the next day.
    """
    text = F.col(f"hours.{HOURS_FIELDS[day]}")
    start, end = (_minutes(F.split_part(text, F.lit("-"), F.lit(part))) for part in (1, 2))
    span = F.struct((start + day * DAY).alias("first"), (end + day * DAY + F.when(end <= start, DAY).otherwise(0)).alias("end"))
    return F.when(text.rlike(HOURS_TEXT), span)


def checkins_outside_hours(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Check-ins per business, how many of them fall ``outside`` its opening hours, and their ``share``.

    Businesses without readable hours or without check-ins have no row. Check-ins are counted per
    minute of the week before they meet the hours, so a business has 10080 rows there at most.
    """
    spans = F.array_compact(F.array(*map(_open_span, range(7))))
    open_ = businesses.select("business_id", spans.alias("open")).where(F.size("open") > 0).dropDuplicates(["business_id"])
    minute = F.weekday("day") * DAY + F.substring("time", 12, 2).cast("int") * 60 + F.substring("time", 15, 2).cast("int")
    counted = checkin_times(checkins).groupBy("business_id", minute.alias("minute")).agg(F.count(F.lit(1)).alias("checkins"))
    inside = lambda at: F.exists("open", lambda span: (span["first"] <= at) & (at < span["end"]))
    is_open = inside(F.col("minute")) | inside(F.col("minute") + WEEK)  # Sunday's hours may reach into Monday
    sums = counted.join(open_, "business_id").groupBy("business_id").agg(
        F.sum("checkins").alias("checkins"), F.sum(F.when(is_open, 0).otherwise(F.col("checkins"))).alias("outside")
    )
    return sums.withColumn("share", F.col("outside") / F.col("checkins"))


def visitor_sketches(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """One mergeable sketch of the visitors of each business and month, from reviews and tips."""
    visits = reviews.select("user_id", "business_id", to_date_lenient("date").alias("day")).unionByName(
        tips.select("user_id", tip_key("business_id").alias("business_id"), to_date_lenient("date").alias("day"))
    )
    visits = visits.where("business_id IS NOT NULL AND day IS NOT NULL")
    return visits.groupBy("business_id", F.trunc("day", "month").alias("month")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("visitors"))


def visitors_between(sketches: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """The different visitors of each business in a range of months, both included."""
    some = sketches.where(F.col("month").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date")))
    return some.groupBy("business_id").agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).cast("double").alias("visitors"))


def monthly_visitors(sketches: DataFrame) -> DataFrame:
    """The different visitors of each business and month, and of the twelve months up to it."""
    months = sketches.withColumn("_n", F.year("month") * 12 + F.month("month"))
    year = Window.partitionBy("business_id").orderBy("_n").rangeBetween(-11, 0)
    return months.select(
        "business_id",
        "month",
        F.hll_sketch_estimate("visitors").cast("double").alias("visitors"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors").over(year)).cast("double").alias("visitors_12m"),
    )
