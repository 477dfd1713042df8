"""Queries over the fact table, check-ins and tips: joins, counts, keyed updates, previews.

Each query takes a session and the folder of the exported tables and returns a lazy DataFrame;
``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuemart.functions import char_length, first_chars
from venuemart.operators.business import filter_category
from venuemart.operators.columns import drop_null_rows as drop_rows_with_nulls
from venuemart.operators.columns import preview
from venuemart.operators.lists import explode_list
from venuemart.operators.star import (
    attach_counts,
    checkin_counts as count_checkins,
    count_non_null as count_present,
    count_rows as count_all_rows,
    join_on_key,
    null_default as fill_default,
    tip_counts as count_tips,
    update_by_key as update_rows,
)
from venuemart.queries.sql import RESTAURANTS_CTE, token_count
from venuemart.schemas import FACT
from venuemart.sources.files import read_table

FACT_COLUMNS = [f.name for f in FACT.fields]
_FACT = ", ".join(FACT_COLUMNS)


def join_inner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact rows paired with restaurant listings of the same business, one key column."""
    restaurants = filter_category(read_table(spark, sf_dir, "businesses")).select("business_id", "city", "state")
    return join_on_key(read_table(spark, sf_dir, "fact"), restaurants, how="inner")


JOIN_INNER_SQL = f"""
WITH {RESTAURANTS_CTE}
SELECT f.business_id, f.geography_id, f.ambience_id, f.attributes_id, f.nbchekin, f.nbtip, r.city, r.state
FROM fact f JOIN restaurants r ON f.business_id = r.business_id
"""


def checkin_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check-in tokens per business over non-NULL date lists."""
    return count_checkins(read_table(spark, sf_dir, "checkins"))


CHECKIN_COUNTS_SQL = f"""
SELECT business_id, CAST(sum({token_count("date")}) AS BIGINT) AS nbchekin_temp
FROM checkins WHERE date IS NOT NULL GROUP BY business_id
"""


def join_left(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every fact row with its business's check-in count, NULL when it has none."""
    return attach_counts(read_table(spark, sf_dir, "fact"), checkin_counts(spark, sf_dir))


JOIN_LEFT_SQL = f"""
WITH counts AS ({CHECKIN_COUNTS_SQL})
SELECT f.*, c.nbchekin_temp FROM fact f LEFT JOIN counts c ON f.business_id = c.business_id
"""


def tip_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tips per business id cut to 22 characters, without the NULL id group."""
    return count_tips(read_table(spark, sf_dir, "tips"))


TIP_COUNTS_SQL = """
SELECT substr(business_id, 1, 22) AS business_id, count(*) AS nbTip_temp
FROM tips WHERE business_id IS NOT NULL GROUP BY 1
"""


def update_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact with nbtip overwritten by the tip count of each matching business; nothing added."""
    updates = tip_counts(spark, sf_dir).withColumnRenamed("nbTip_temp", "nbtip")
    return update_rows(read_table(spark, sf_dir, "fact"), updates, ["nbtip"])


UPDATE_BY_KEY_SQL = f"""
WITH counts AS ({TIP_COUNTS_SQL})
SELECT f.business_id, f.geography_id, f.ambience_id, f.attributes_id, f.nbchekin,
  CASE WHEN c.business_id IS NOT NULL THEN c.nbTip_temp ELSE f.nbtip END AS nbtip
FROM fact f LEFT JOIN counts c ON f.business_id = c.business_id
"""


def count_non_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per business in checkins, the rows with a non-NULL date list."""
    return count_present(read_table(spark, sf_dir, "checkins"), "business_id", "date", "n_dates")


COUNT_NON_NULL_SQL = """
SELECT business_id, count(date) AS n_dates FROM checkins GROUP BY business_id
"""


def count_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tips rows per raw business id, NULL being one group."""
    return count_all_rows(read_table(spark, sf_dir, "tips"), "business_id", "n_tips")


COUNT_ROWS_SQL = """
SELECT business_id, count(*) AS n_tips FROM tips GROUP BY business_id
"""


def explode_list_regex(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per check-in token, split at each comma and the whitespace after it."""
    return explode_list(read_table(spark, sf_dir, "checkins"), "date", pattern=r",\s*", keep=["business_id"])


EXPLODE_LIST_REGEX_SQL = """
SELECT business_id, unnest(string_split_regex(date, ',\\s*')) AS date FROM checkins WHERE date IS NOT NULL
"""


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 20 fact rows by business id, then the other columns, NULLs last."""
    return preview(read_table(spark, sf_dir, "fact"), FACT_COLUMNS, 20)


PREVIEW_ROWS_SQL = f"""
SELECT * FROM fact ORDER BY {", ".join(f"{c} ASC NULLS LAST" for c in FACT_COLUMNS)} LIMIT 20
"""


def null_default(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact check-in counts with NULL replaced by 0."""
    return fill_default(read_table(spark, sf_dir, "fact"), "nbchekin", 0).select("business_id", "nbchekin")


NULL_DEFAULT_SQL = """
SELECT business_id, coalesce(nbchekin, 0) AS nbchekin FROM fact
"""


def str_substring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each tip's business id with its first 22 characters."""
    return read_table(spark, sf_dir, "tips").select("business_id", first_chars("business_id", 22).alias("business_id_22"))


STR_SUBSTRING_SQL = """
SELECT business_id, substr(business_id, 1, 22) AS business_id_22 FROM tips
"""


def str_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each tip's business id with its length in characters."""
    return read_table(spark, sf_dir, "tips").select("business_id", char_length("business_id").alias("id_length"))


STR_LENGTH_SQL = """
SELECT business_id, CAST(length(business_id) AS INTEGER) AS id_length FROM tips
"""


def filter_id_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Business ids of tips that are exactly 22 characters long, repeats kept."""
    tips = read_table(spark, sf_dir, "tips")
    return tips.where(char_length("business_id") == 22).select("business_id")


FILTER_ID_LENGTH_SQL = """
SELECT business_id FROM tips WHERE length(business_id) = 22
"""


def drop_null_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tips rows without a NULL in any column."""
    return drop_rows_with_nulls(read_table(spark, sf_dir, "tips"))


DROP_NULL_ROWS_SQL = """
SELECT * FROM tips
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND text IS NOT NULL AND date IS NOT NULL
  AND compliment_count IS NOT NULL
"""
