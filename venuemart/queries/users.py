"""Queries over members and reviews: list splitting, typed dates and years, deduplication.

Each query takes a session and the folder of the exported tables and returns a lazy DataFrame;
``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuemart.operators.columns import project
from venuemart.operators.lists import explode_list as explode_pieces
from venuemart.operators.lists import split_list
from venuemart.operators.users import (
    elite_tokens,
    filter_sentinel as drop_sentinel,
    friend_edges as edges,
    normalize_reviews as typed_reviews,
    normalize_users as typed_users,
)
from venuemart.operators.users import elite_years as years
from venuemart.queries.sql import lenient_date, lenient_int
from venuemart.sources.files import read_table


def project_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Member id and friend list, in that order."""
    return project(read_table(spark, sf_dir, "members"), ["user_id", "friends"])


PROJECT_COLUMNS_SQL = """
SELECT user_id, friends FROM members
"""


def filter_sentinel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Members whose friends value is neither NULL nor the placeholder None."""
    members = read_table(spark, sf_dir, "members").select("user_id", "friends")
    return drop_sentinel(members, "friends", "None")


FILTER_SENTINEL_SQL = """
SELECT user_id, friends FROM members WHERE friends <> 'None'
"""


def explode_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per comma-separated piece of each member's friends, untrimmed."""
    return explode_pieces(read_table(spark, sf_dir, "members"), "friends", out="token", keep=["user_id"])


EXPLODE_LIST_SQL = """
SELECT user_id, unnest(string_split(friends, ',')) AS token FROM members WHERE friends IS NOT NULL
"""


def str_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each member's friends split at commas into a list, empty pieces kept."""
    members = read_table(spark, sf_dir, "members").select("user_id", "friends")
    return split_list(members, "friends", "friends_list").select("user_id", "friends_list")


def cast_int(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each elite token with the integer year it writes, NULL for junk."""
    return elite_tokens(read_table(spark, sf_dir, "members"))


CAST_INT_SQL = f"""
WITH tokens AS (
  SELECT user_id, unnest(string_split(elite, ',')) AS token FROM members WHERE elite IS NOT NULL
)
SELECT user_id, token, {lenient_int("token")} AS year FROM tokens
"""


def normalize_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The user table: sign-up date typed, friend and elite lists removed."""
    return typed_users(read_table(spark, sf_dir, "members"))


NORMALIZE_USERS_SQL = f"""
SELECT user_id, name, review_count, {lenient_date("member_since")} AS member_since, useful, funny, cool,
  fans, average_stars, compliment_hot, compliment_note
FROM members
"""


def friend_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Directed user-to-friend rows, untrimmed, without the None placeholder."""
    return edges(read_table(spark, sf_dir, "members"))


FRIEND_EDGES_SQL = """
WITH pieces AS (
  SELECT user_id, unnest(string_split(friends, ',')) AS friend_id FROM members WHERE friends IS NOT NULL
)
SELECT user_id, friend_id FROM pieces WHERE friend_id <> 'None'
"""


def friend_edges_trimmed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Directed user-to-friend rows with each id trimmed, without the None placeholder."""
    return edges(read_table(spark, sf_dir, "members"), trim=True)


FRIEND_EDGES_TRIMMED_SQL = """
WITH pieces AS (
  SELECT user_id, unnest(string_split(friends, ',')) AS piece FROM members WHERE friends IS NOT NULL
),
trimmed AS (SELECT user_id, regexp_replace(piece, '^\\s+|\\s+$', '', 'g') AS friend_id FROM pieces)
SELECT user_id, friend_id FROM trimmed WHERE friend_id <> 'None'
"""


def elite_years(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per non-empty elite piece, with its integer year or NULL."""
    return years(read_table(spark, sf_dir, "members"))


ELITE_YEARS_SQL = f"""
WITH tokens AS (
  SELECT user_id, unnest(string_split(elite, ',')) AS token FROM members WHERE elite IS NOT NULL
)
SELECT user_id, {lenient_int("token")} AS year FROM tokens WHERE token <> ''
"""


def normalize_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The review table: date typed, every other column unchanged."""
    return typed_reviews(read_table(spark, sf_dir, "reviews"))


NORMALIZE_REVIEWS_SQL = f"""
SELECT * REPLACE ({lenient_date("date")} AS date) FROM reviews
"""


def cast_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each review's date text as a calendar date, NULL for bad values."""
    return typed_reviews(read_table(spark, sf_dir, "reviews").select("review_id", "date"))


CAST_DATE_SQL = f"""
SELECT review_id, {lenient_date("date")} AS date FROM reviews
"""


def distinct_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct review row once, comparing whole rows."""
    return read_table(spark, sf_dir, "reviews").distinct()


DISTINCT_ROWS_SQL = """
SELECT DISTINCT * FROM reviews
"""
