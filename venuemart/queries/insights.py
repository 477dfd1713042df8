"""Queries about members and places beyond the star schema, each with its expected result in DuckDB SQL where it has one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuemart.operators import network, places, reviewers, visits
from venuemart.operators.business import filter_category
from venuemart.queries.sql import RESTAURANTS_CTE, lenient_date
from venuemart.runtime import new_run_folder
from venuemart.sources.files import read_table
from venuemart.sources.tables import FolderTables
from venuemart.streaming.jobs import start_running_counts, stream_table
from venuemart.streaming.sessions import read_sessions, session_updates


def member_influence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The standing of every member in the friend network."""
    return network.member_influence(read_table(spark, sf_dir, "members"))


def nearest_restaurants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five restaurants nearest to each business."""
    businesses = read_table(spark, sf_dir, "businesses")
    return places.nearest_places(businesses, filter_category(businesses), 5)


# Distances are compared to a tenth of a millimetre; equal ones go to the smaller id.
NEAREST_RESTAURANTS_SQL = f"""
WITH {RESTAURANTS_CTE},
place AS (
  SELECT DISTINCT business_id, radians(latitude) AS lat, radians(longitude) AS lon FROM businesses
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
apart AS (
  SELECT b.business_id, r.business_id AS restaurant_id, 2 * 6371 * asin(sqrt(least(1,
    pow(sin((r.lat - b.lat) / 2), 2) + cos(b.lat) * cos(r.lat) * pow(sin((r.lon - b.lon) / 2), 2)))) AS distance_km
  FROM place b JOIN place r ON b.business_id <> r.business_id
  WHERE r.business_id IN (SELECT business_id FROM restaurants)
)
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY round(distance_km, 7), restaurant_id) AS rank, restaurant_id, distance_km
FROM apart QUALIFY rank <= 5
"""


def opening_hours_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many of each business's check-ins fall outside its posted opening hours."""
    return visits.checkins_outside_hours(read_table(spark, sf_dir, "businesses"), read_table(spark, sf_dir, "checkins"))


_DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
OPENING_HOURS_CHECK_SQL = f"""
WITH said AS ({" UNION ALL ".join(f"SELECT DISTINCT business_id, {n} AS day, hours.{d} AS said FROM businesses" for n, d in enumerate(_DAYS, 1))}),
parts AS (
  SELECT business_id, day, list_transform(regexp_extract_all(said, '[0-9]+'), lambda n: CAST(n AS INT)) AS p
  FROM said WHERE regexp_full_match(said, '[0-9]{{1,2}}:[0-9]{{1,2}}-[0-9]{{1,2}}:[0-9]{{1,2}}')
),
hours AS (
  SELECT business_id, day, p[1] * 60 + p[2] AS first, p[3] * 60 + p[4] AS last
  FROM parts WHERE p[1] < 24 AND p[2] < 60 AND p[3] < 24 AND p[4] < 60
),
piece AS (SELECT business_id, trim(unnest(string_split(date, ','))) AS time FROM checkins),
times AS (
  SELECT business_id, try_cast(time AS TIMESTAMP) AS moment FROM piece
  WHERE regexp_full_match(time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
),
visit AS (
  SELECT business_id, isodow(moment) AS day, hour(moment) * 60 + minute(moment) AS clock FROM times
  WHERE moment IS NOT NULL AND business_id IN (SELECT business_id FROM hours)
),
judged AS (
  SELECT business_id, EXISTS (
    FROM hours h WHERE h.business_id = v.business_id AND (
      h.day = v.day AND clock >= first AND (clock < last OR last <= first)
      OR h.day % 7 + 1 = v.day AND last <= first AND clock < last)) AS is_open
  FROM visit v
)
SELECT business_id, count(*) AS checkins, count(*) FILTER (NOT is_open) AS outside, count(*) FILTER (NOT is_open) / count(*) AS share
FROM judged GROUP BY business_id
"""


def distinct_visitors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About how many different members visit each business, per month and per year up to it.

    The monthly summaries are stored first; both figures are read from them.
    """
    tables = FolderTables(spark, new_run_folder(spark, "visitors"))
    tables.overwrite(visits.visitor_sketches(read_table(spark, sf_dir, "reviews"), read_table(spark, sf_dir, "tips")), "visitor_summaries")
    return visits.monthly_visitors(tables.read("visitor_summaries"))


# The exact numbers, which the estimates come close to.
EXACT_VISITORS_SQL = f"""
WITH visit AS (
  SELECT DISTINCT user_id, business_id, date_trunc('month', day) AS month FROM (
    SELECT user_id, business_id, {lenient_date("date")} AS day FROM reviews
    UNION ALL SELECT user_id, substr(business_id, 1, 22), {lenient_date("date")} FROM tips
  ) WHERE business_id IS NOT NULL AND day IS NOT NULL
),
months AS (SELECT business_id, month, count(*) AS visitors FROM visit GROUP BY ALL)
SELECT m.business_id, CAST(m.month AS DATE) AS month, any_value(m.visitors) AS visitors, count(DISTINCT user_id) AS visitors_12m
FROM months m JOIN visit v ON v.business_id = m.business_id AND v.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
GROUP BY m.business_id, m.month
"""


def shared_reviewers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of businesses that two or more members have both reviewed."""
    return reviewers.shared_reviewers(read_table(spark, sf_dir, "reviews"))


SHARED_REVIEWERS_SQL = """
WITH seen AS (SELECT DISTINCT user_id, business_id FROM reviews WHERE business_id IS NOT NULL),
sizes AS (SELECT business_id, count(*) AS n FROM seen GROUP BY business_id),
pairs AS (
  SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS common
  FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.business_id < b.business_id GROUP BY ALL HAVING count(*) > 1
)
SELECT business_a, business_b, common, common / (a.n + b.n - common) AS share
FROM pairs JOIN sizes a ON a.business_id = business_a JOIN sizes b ON b.business_id = business_b
"""


def restaurant_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restaurants that each member may like and hasn't reviewed."""
    return reviewers.recommended_restaurants(read_table(spark, sf_dir, "reviews"), filter_category(read_table(spark, sf_dir, "businesses")))


def restaurant_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten words most typical of each restaurant's reviews."""
    return reviewers.typical_words(read_table(spark, sf_dir, "reviews"), filter_category(read_table(spark, sf_dir, "businesses")))


RESTAURANT_KEYWORDS_SQL = f"""
WITH {RESTAURANTS_CTE},
once AS (SELECT DISTINCT review_id, business_id, text FROM reviews WHERE business_id IN (SELECT business_id FROM restaurants)),
said AS (SELECT business_id, unnest(list_distinct(list_transform(regexp_extract_all(text, '\\pL+'), lambda w: lower(w)))) AS word FROM once),
counts AS (SELECT business_id, word, count(*) AS reviews FROM said GROUP BY ALL),
scored AS (
  SELECT *, reviews * ln((SELECT count(DISTINCT business_id) FROM counts) / count(*) OVER (PARTITION BY word)) AS score FROM counts
)
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY round(score, 9) DESC, word) AS rank, word, reviews, score
FROM scored QUALIFY rank <= 10
"""


def member_sessions_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessions of each member's reviews and tips, kept while both arrive as streams."""
    run = new_run_folder(spark, "sessions-stream")
    updates = session_updates(stream_table(spark, sf_dir, "reviews"), stream_table(spark, sf_dir, "tips"))
    start_running_counts(updates, f"{run}/sessions", f"{run}/progress").awaitTermination()
    return read_sessions(spark, f"{run}/sessions")


_ENTRY = "regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')"
MEMBER_SESSIONS_STREAM_SQL = f"""
WITH entry AS (
  SELECT user_id, try_cast(date AS TIMESTAMP) AS moment, 1 AS review FROM (SELECT DISTINCT review_id, user_id, date FROM reviews) WHERE {_ENTRY}
  UNION ALL SELECT user_id, try_cast(date AS TIMESTAMP), 0 FROM tips WHERE {_ENTRY}
),
marked AS (
  SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY user_id ORDER BY moment) > INTERVAL 168 HOUR, true) AS begins FROM entry WHERE moment IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY moment, begins DESC ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, strftime(min(moment), '%Y-%m-%d %H:%M:%S') AS session_start, strftime(max(moment), '%Y-%m-%d %H:%M:%S') AS session_end,
  sum(review) AS reviews, count(*) - sum(review) AS tips
FROM numbered GROUP BY user_id, session
"""
