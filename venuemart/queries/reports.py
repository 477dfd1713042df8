"""Queries that build, check and read the warehouse, each with its expected result in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuemart.operators import reports
from venuemart.operators.business import restaurant_table
from venuemart.plans.star_load import DIMENSIONS
from venuemart.plans.warehouse import audit_warehouse, build_warehouse
from venuemart.queries.business import FINAL_RESTAURANTS_SQL
from venuemart.queries.sql import lenient_date
from venuemart.queries.star import CHECKIN_COUNTS_SQL, TIP_COUNTS_SQL
from venuemart.runtime import new_run_folder
from venuemart.schemas import AMBIENCE_DIM_COLUMNS, ATTRIBUTES_DIM_COLUMNS
from venuemart.sources.files import read_table
from venuemart.sources.tables import FolderTables

_AMBIENCES = ", ".join(AMBIENCE_DIM_COLUMNS[1:])
_ATTRIBUTES = ", ".join(ATTRIBUTES_DIM_COLUMNS[1:])


def warehouse_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A new warehouse of all restaurants: fact joined to its three dimensions."""
    tables = FolderTables(spark, new_run_folder(spark, "warehouse"))
    restaurants = restaurant_table(read_table(spark, sf_dir, "businesses"))
    built = build_warehouse(tables, restaurants, read_table(spark, sf_dir, "checkins"), read_table(spark, sf_dir, "tips"))
    return built.select(
        "business_id", *DIMENSIONS["dim_geographie"], *AMBIENCE_DIM_COLUMNS, *ATTRIBUTES_DIM_COLUMNS, "nbchekin", "nbtip"
    )


# The keys are open, so this states all other columns.
WAREHOUSE_ROWS_SQL = f"""
WITH final AS (SELECT DISTINCT business_id, etat, city, {_AMBIENCES}, {_ATTRIBUTES} FROM ({FINAL_RESTAURANTS_SQL}))
SELECT final.*, coalesce(nbchekin_temp, 0) AS nbchekin, coalesce(nbTip_temp, 0) AS nbtip
FROM final LEFT JOIN ({CHECKIN_COUNTS_SQL}) c USING (business_id) LEFT JOIN ({TIP_COUNTS_SQL}) t USING (business_id)
"""


def warehouse_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Faults of the exported fact table: broken references, ambiguous keys, stale and lost counts."""
    fact, businesses, checkins, tips = (read_table(spark, sf_dir, n) for n in ("fact", "businesses", "checkins", "tips"))
    return audit_warehouse(fact, restaurant_table(businesses), businesses, checkins, tips)


def _ambiguous_sql(columns: list[str]) -> str:
    key = columns[0]
    return f"""
SELECT '{key.removesuffix("_id")}', CAST({key} AS VARCHAR), count(*)
FROM (SELECT DISTINCT {", ".join(columns)} FROM fact JOIN final USING (business_id))
WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""


def _counts_sql(events: str, measure: str, count: str) -> str:
    return f"""
SELECT 'stale_{events}', business_id, count(*) FROM fact LEFT JOIN {events}_counted USING (business_id)
WHERE business_id IS NOT NULL AND {measure} IS DISTINCT FROM coalesce({count}, 0) GROUP BY business_id
UNION ALL
SELECT 'lost_{events}', business_id, {count} FROM {events}_counted c
WHERE NOT EXISTS (FROM fact f WHERE f.business_id = c.business_id)"""


WAREHOUSE_AUDIT_SQL = f"""
WITH final AS ({FINAL_RESTAURANTS_SQL}), checkins_counted AS ({CHECKIN_COUNTS_SQL}), tips_counted AS ({TIP_COUNTS_SQL})
SELECT 'orphan' AS problem, business_id AS key, count(*) AS rows FROM fact f
WHERE NOT EXISTS (FROM businesses b WHERE b.business_id = f.business_id) GROUP BY business_id
UNION ALL
SELECT 'repeated', business_id, count(*) FROM fact WHERE business_id IS NOT NULL GROUP BY business_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT 'missing', business_id, 0 FROM final r WHERE NOT EXISTS (FROM fact f WHERE f.business_id = r.business_id)
UNION ALL {_counts_sql("checkins", "nbchekin", "nbchekin_temp")}
UNION ALL {_counts_sql("tips", "nbtip", "nbTip_temp")}
UNION ALL {" UNION ALL ".join(map(_ambiguous_sql, DIMENSIONS.values()))}
"""


def restaurant_activity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where restaurants are visited and talked about: totals by state, city and ambience."""
    return reports.restaurant_activity(warehouse_build(spark, sf_dir))


RESTAURANT_ACTIVITY_REPORT_SQL = f"""
WITH restaurant AS (SELECT * REPLACE (lower(trim(city)) AS city) FROM ({WAREHOUSE_ROWS_SQL})),
named AS (
  SELECT *, list_filter([{", ".join(f"CASE WHEN {a} THEN '{a}' END" for a in AMBIENCE_DIM_COLUMNS[1:])}], lambda a: a IS NOT NULL) AS found
  FROM restaurant
),
detail AS (SELECT *, unnest(CASE WHEN len(found) > 0 THEN found ELSE ['none'] END) AS ambience FROM named)
SELECT 'ambience' AS level, etat, city, ambience, count(*) AS restaurants, sum(nbchekin) AS nbchekin, sum(nbtip) AS nbtip
FROM detail GROUP BY etat, city, ambience
UNION ALL SELECT 'city', etat, city, NULL, count(*), sum(nbchekin), sum(nbtip) FROM restaurant GROUP BY etat, city
UNION ALL SELECT 'state', etat, NULL, NULL, count(*), sum(nbchekin), sum(nbtip) FROM restaurant GROUP BY etat
UNION ALL SELECT 'all', NULL, NULL, NULL, count(*), sum(nbchekin), sum(nbtip) FROM restaurant HAVING count(*) > 0
"""


def rating_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each business's rating develops from month to month."""
    return reports.rating_history(read_table(spark, sf_dir, "reviews"))


RATING_HISTORY_SQL = f"""
WITH once AS (SELECT DISTINCT review_id, business_id, stars, {lenient_date("date")} AS day FROM reviews),
months AS (
  SELECT business_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS reviews, sum(stars) AS stars
  FROM once WHERE business_id IS NOT NULL AND stars IS NOT NULL AND day IS NOT NULL GROUP BY ALL
)
SELECT business_id, month, reviews, stars / reviews AS avg_stars,
  sum(reviews) OVER so_far AS total_reviews, sum(stars) OVER so_far / sum(reviews) OVER so_far AS running_avg
FROM months WINDOW so_far AS (PARTITION BY business_id ORDER BY month)
"""


def checkin_busy_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When each business is busy: check-ins by weekday and hour."""
    return reports.busy_hours(read_table(spark, sf_dir, "checkins"))


CHECKIN_BUSY_HOURS_SQL = """
WITH piece AS (SELECT business_id, trim(unnest(string_split(date, ','))) AS time FROM checkins),
times AS (
  SELECT business_id, try_cast(time AS TIMESTAMP) AS moment FROM piece
  WHERE regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
)
SELECT business_id, isodow(moment) AS weekday, hour(moment) AS hour, count(*) AS checkins,
  count(*) / sum(count(*)) OVER (PARTITION BY business_id) AS share
FROM times WHERE moment IS NOT NULL GROUP BY business_id, isodow(moment), hour(moment)
"""
