"""Sessions of members' activity from two streams, reviews and tips, in whatever order the rows arrive.

A session is a longest run of a member's entries with at most ``GAP`` from each to the next. The state
store keeps the sessions of each member, not the entries: a late row falls into one of them, widens it,
or closes the gap between two, and their counts add up. No watermark is set, so no row is too late.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from venuemart.functions import to_date_lenient
from venuemart.streaming.jobs import read_changelog

GAP = 7 * 24 * 3600  # seconds
ENTRY_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
SESSION = "user_id string, first bigint, last bigint, reviews bigint, tips bigint"


def entries(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """(``user_id``, ``time``, ``reviews``, ``tips``) of each entry with a valid time, in seconds as written.

    A date alone means midnight. A ``review_id`` counts once, however late a copy arrives.
    """
    day, part = to_date_lenient("date"), lambda at: F.coalesce(F.substring("date", at, 2).try_cast("int"), F.lit(0))
    time = F.datediff(day, F.lit("1970-01-01").cast("date")).cast("bigint") * 86400 + part(12) * 3600 + part(15) * 60 + part(18)
    timed = lambda rows, review: rows.where(F.col("date").rlike(ENTRY_TIME) & day.isNotNull()).select(
        "user_id", time.alias("time"), F.lit(review).cast("bigint").alias("reviews"), F.lit(1 - review).cast("bigint").alias("tips")
    )
    return timed(reviews.dropDuplicates(["review_id"]), 1).unionByName(timed(tips, 0))


def merged(sessions: np.ndarray) -> np.ndarray:
    """Sessions (rows of first time, last time, reviews, tips) with those joined that lie within ``GAP``."""
    sessions = sessions[np.argsort(sessions[:, 0], kind="stable")]
    last = np.maximum.accumulate(sessions[:, 1])
    begins = np.flatnonzero(np.concatenate([[True], sessions[1:, 0] - last[:-1] > GAP]))
    ends = np.append(begins[1:], len(sessions)) - 1
    return np.column_stack([sessions[begins, 0], last[ends], np.add.reduceat(sessions[:, 2:], begins, axis=0)])


def _update(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merges new entries into a member's sessions; gives all of them."""
    known = np.frombuffer(state.get[0], np.int64).reshape(-1, 4) if state.exists else np.zeros((0, 4), np.int64)
    for batch in batches:
        known = merged(np.concatenate([known, batch[["time", "time", "reviews", "tips"]].to_numpy(np.int64)]))
    state.update((known.tobytes(),))
    yield pd.DataFrame(known, columns=["first", "last", "reviews", "tips"]).assign(user_id=key[0])[["user_id", "first", "last", "reviews", "tips"]]


def session_updates(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """All sessions of each member who has new entries, from streams of reviews and tips."""
    grouped = entries(reviews, tips).groupBy("user_id")
    return grouped.applyInPandasWithState(_update, SESSION, "sessions binary", "update", GroupStateTimeout.NoTimeout)


def read_sessions(spark: SparkSession, changelog: str) -> DataFrame:
    """The current sessions: for each member those of the latest batch that touched them."""
    log = read_changelog(spark, changelog, SESSION)
    latest = F.max("epoch").over(Window.partitionBy("user_id"))
    said = lambda c: F.date_format(F.timestamp_add("SECOND", F.col(c), F.lit("1970-01-01").cast("timestamp_ntz")), "yyyy-MM-dd HH:mm:ss")
    current = log.withColumn("latest", latest).where("epoch = latest")
    return current.select("user_id", said("first").alias("session_start"), said("last").alias("session_end"), "reviews", "tips")
