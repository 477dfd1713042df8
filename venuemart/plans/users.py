"""Publishing the user tables: members and reviews normalised into four warehouse tables.

``user`` (members without their lists, sign-up date typed), ``friend`` (one row per friend
link), ``elite`` (one row per elite year) and ``review`` (date typed). Members feed three tables,
so they are read once and kept while those are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuemart.operators.users import elite_years, friend_edges, normalize_reviews, normalize_users

USER_TABLES = ("user", "friend", "elite", "review")


def publish_user_tables(tables, members: DataFrame, reviews: DataFrame, trim_friends: bool = False) -> DataFrame:
    """Overwrite the four tables and return ``(table, rows)`` with each table's row count."""
    members = members.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables.overwrite(normalize_users(members), "user")
        tables.overwrite(friend_edges(members, trim=trim_friends), "friend")
        tables.overwrite(elite_years(members), "elite")
    finally:
        members.unpersist()
    tables.overwrite(normalize_reviews(reviews), "review")
    return table_row_counts(tables, USER_TABLES)


def table_row_counts(tables, names) -> DataFrame:
    """``(table, rows)`` for each named table, as one lazy union of counts."""
    counts = [tables.read(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table"), "rows") for n in names]
    return reduce(DataFrame.unionByName, counts)
