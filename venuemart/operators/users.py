"""Member and review normalisation into relational tables.

A member row carries two lists in text, friends and elite years; they become the friend and
elite tables, and the member row keeps only scalar columns. All of it is narrow: explode and
filter within each input split, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuemart.functions import to_date_lenient, to_int_lenient
from venuemart.operators.lists import explode_list

NO_FRIENDS = "None"


def normalize_users(members: DataFrame, date_column: str = "member_since") -> DataFrame:
    """Members with the sign-up text typed as a date and the friend and elite lists removed."""
    return members.withColumn(date_column, to_date_lenient(date_column)).drop("friends", "elite")


def filter_sentinel(df: DataFrame, column: str, sentinel: str) -> DataFrame:
    """Drop rows whose ``column`` equals ``sentinel`` exactly; NULL is dropped too."""
    return df.filter(F.col(column) != F.lit(sentinel))


def friend_edges(members: DataFrame, trim: bool = False) -> DataFrame:
    """Directed ``(user_id, friend_id)`` rows, one per comma-separated piece of ``friends``.

    The exact piece ``None`` is the no-friends placeholder and is dropped. Pieces are untrimmed
    unless ``trim`` is set, so by default ``"a, b"`` gives ``"a"`` and ``" b"`` and
    ``"a, None"`` keeps ``" None"``. Repeats are kept. NULL friends give no row.
    """
    edges = explode_list(members, "friends", out="friend_id", trim=trim, keep=["user_id"])
    return filter_sentinel(edges, "friend_id", NO_FRIENDS)


def elite_tokens(members: DataFrame) -> DataFrame:
    """``(user_id, token, year)`` per comma-separated piece of ``elite``; junk years are NULL."""
    tokens = explode_list(members, "elite", out="token", keep=["user_id"])
    return tokens.withColumn("year", to_int_lenient("token"))


def elite_years(members: DataFrame) -> DataFrame:
    """``(user_id, year)`` per non-empty piece of ``elite``; a junk piece keeps a NULL year."""
    tokens = explode_list(members, "elite", out="year", keep=["user_id"])
    tokens = tokens.filter(F.col("year") != F.lit(""))
    return tokens.withColumn("year", to_int_lenient("year"))


def normalize_reviews(reviews: DataFrame, date_column: str = "date") -> DataFrame:
    """Reviews with the date text typed as a date; every other column unchanged."""
    return reviews.withColumn(date_column, to_date_lenient(date_column))
