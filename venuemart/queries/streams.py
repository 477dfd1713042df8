"""Streaming queries: the exported tables read as streams, run until what arrived is processed.

Each starts its streaming job with an ``availableNow`` trigger against a fresh run folder
below the shared folder, waits for it, and returns the sink's current contents. The expected
results equal the batch queries over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuemart.queries.star import CHECKIN_COUNTS_SQL, TIP_COUNTS_SQL
from venuemart.queries.users import NORMALIZE_REVIEWS_SQL
from venuemart.runtime import new_run_folder
from venuemart.streaming.jobs import (
    checkin_count_updates,
    rating_updates,
    read_ratings,
    read_running_counts,
    start_review_append,
    start_running_counts,
    stream_table,
    tip_count_updates,
)


def tip_counts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running tip counts per business id cut to 22 characters, as tips arrive."""
    run = new_run_folder(spark, "tip-counts-stream")
    counts = tip_count_updates(stream_table(spark, sf_dir, "tips"))
    start_running_counts(counts, f"{run}/counts", f"{run}/progress").awaitTermination()
    return read_running_counts(spark, f"{run}/counts", "business_id", "nbTip_temp")


TIP_COUNTS_STREAM_SQL = TIP_COUNTS_SQL


def checkin_counts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running check-in token counts per business, as check-ins arrive."""
    run = new_run_folder(spark, "checkin-counts-stream")
    counts = checkin_count_updates(stream_table(spark, sf_dir, "checkins"))
    start_running_counts(counts, f"{run}/counts", f"{run}/progress").awaitTermination()
    return read_running_counts(spark, f"{run}/counts", "business_id", "nbchekin_temp")


CHECKIN_COUNTS_STREAM_SQL = CHECKIN_COUNTS_SQL


def review_normalize_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Arriving reviews appended with their date typed, exactly once; the review table."""
    run = new_run_folder(spark, "review-stream")
    start_review_append(stream_table(spark, sf_dir, "reviews"), f"{run}/review", f"{run}/progress").awaitTermination()
    return spark.read.parquet(f"{run}/review")


REVIEW_NORMALIZE_STREAM_SQL = NORMALIZE_REVIEWS_SQL


def live_ratings_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Review count and mean stars of each business, as reviews arrive; repeated deliveries count once."""
    run = new_run_folder(spark, "ratings-stream")
    ratings = rating_updates(stream_table(spark, sf_dir, "reviews"))
    start_running_counts(ratings, f"{run}/ratings", f"{run}/progress").awaitTermination()
    return read_ratings(spark, f"{run}/ratings")


LIVE_RATINGS_STREAM_SQL = """
WITH once AS (SELECT DISTINCT review_id, business_id, stars FROM reviews WHERE business_id IS NOT NULL)
SELECT business_id, count(*) AS reviews, avg(stars) AS stars FROM once GROUP BY business_id
"""
