"""The standing of members in the friend network, by iteration over a stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuemart.operators.users import friend_edges
from venuemart.runtime import new_run_folder

STEPS = 4  # between two checks whether the scores are settled


def friend_links(members: DataFrame) -> DataFrame:
    """(``user_id``, ``friend_id``) of each member and each other member in their friend list, once."""
    ids = members.select(F.col("user_id").alias("friend_id")).distinct()
    return friend_edges(members, trim=True).where("user_id <> friend_id").distinct().join(ids, "friend_id").select("user_id", "friend_id")


def member_influence(members: DataFrame, follow: float = 0.85, tolerance: float = 0.0005) -> DataFrame:
    """Each member's ``score``, which is higher the more is passed on by those who list them.

    A member passes the share ``follow`` of their score on to those they list, in equal parts; the
    rest, and all of it where they list nobody, goes to everybody alike. All scores add up to 1, and
    each is within ``tolerance`` of the exact one. ``listed_by`` counts the links to a member.

    A score is the sum of what arrives over links, over two links, and so on. Once no member gets more
    than the share q of what arrived a step before, all that is still to come is below q / (1 - q) of
    it, which tells when to stop. Each step joins the graph, kept in the workers by the linking member,
    to the last arrivals, and adds up per member before it shuffles; so a member whom a third of all
    others list costs one row per task. Every few steps the arrivals are written, and lineage ends there.
    """
    spark, run = members.sparkSession, new_run_folder(members.sparkSession, "influence")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    links = kept(friend_links(members), "links")
    parts = links.groupBy("user_id").agg((F.lit(follow) / F.count(F.lit(1))).alias("part"))
    graph = links.join(parts, "user_id").repartition("user_id").persist()
    listed = links.groupBy(F.col("friend_id").alias("user_id")).agg(F.count(F.lit(1)).alias("listed_by"))
    state = members.select("user_id").distinct().join(listed, "user_id", "left")
    state = state.select("user_id", F.coalesce("listed_by", F.lit(0)).alias("listed_by"), F.lit(1.0).alias("total"), F.lit(1.0).alias("arrived"))
    state = kept(state, "scores-0")
    try:
        rounds = 0
        while True:
            rounds += 1
            for _ in range(STEPS):
                sent = graph.join(state.select("user_id", "arrived"), "user_id").groupBy(F.col("friend_id").alias("user_id"))
                state = state.withColumnRenamed("arrived", "before").join(sent.agg(F.sum(F.col("part") * F.col("arrived")).alias("arrived")), "user_id", "left")
                state = state.withColumn("arrived", F.coalesce("arrived", F.lit(0.0))).withColumn("total", F.col("total") + F.col("arrived"))
                last, state = state, state.drop("before")
            last = kept(last, f"scores-{rounds}")
            state = last.drop("before")
            slowest = F.max(F.when(F.col("before") > 0, F.col("arrived") / F.col("before")))
            q, due = last.agg(slowest, F.max(F.col("arrived") / F.col("total"))).first()
            if not q or (q < 1 and due * q / (1 - q) <= tolerance):
                break
        whole = state.agg(F.sum("total")).first()[0]
        return state.select("user_id", "listed_by", (F.col("total") / F.lit(whole)).alias("score"))
    finally:
        graph.unpersist()
