"""The history of listings: each state of a listing with the days from which and up to which it held."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATE = ("name", "city", "state", "is_open")
HISTORY = "listing_history"


def apply_load(tables, listings: DataFrame, day: str, columns: Sequence[str] = STATE, name: str = HISTORY, key: str = "business_id") -> DataFrame:
    """Bring the history table up to date with the listings of ``day``; return it.

    A listing whose ``columns`` changed, or that is missing, ends on that day (``valid_to``), and a new
    or changed one begins (``valid_from``). What didn't change keeps its row. Applying a day's listings
    again changes nothing; a day before the latest one raises an error. NULL equals NULL, and a repeated
    listing counts once. The day's state of the listings is ``as_of``.
    """
    at = F.lit(day).cast("date")
    new = listings.select(key, *columns).where(F.col(key).isNotNull()).dropDuplicates([key])
    if not tables.exists(name):
        tables.overwrite(new.withColumns({"valid_from": at, "valid_to": F.lit(None).cast("date")}), name)
        return tables.read(name)
    history = tables.read(name)
    latest = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if latest is not None and str(latest) > day:
        raise ValueError(f"the history already holds {latest}, which is after {day}")
    past, current = history.where("valid_to IS NOT NULL"), history.where("valid_to IS NULL")
    loaded = new.select(key, F.struct(*columns).alias("_new"))
    both = current.join(loaded, key, "full")
    same = reduce(lambda a, c: a & F.col(c).eqNullSafe(F.col(f"_new.{c}")), columns, F.col("_new").isNotNull() & F.col("valid_from").isNotNull())
    old_row = F.struct(*columns, "valid_from", F.when(same, F.lit(None).cast("date")).otherwise(at).alias("valid_to"))
    new_row = F.struct(*(F.col(f"_new.{c}").alias(c) for c in columns), at.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    rows = F.array_compact(
        F.array(
            F.when(F.col("valid_from").isNotNull() & (same | (F.col("valid_from") < at)), old_row),  # a state of no day is dropped
            F.when(F.col("_new").isNotNull() & ~same, new_row),
        )
    )
    changed = both.select(key, F.explode(rows).alias("row")).select(key, "row.*")
    tables.overwrite(past.unionByName(changed), name)
    return tables.read(name)


def as_of(history: DataFrame, day: str) -> DataFrame:
    """The listings as they were on ``day``."""
    at = F.lit(day).cast("date")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")
