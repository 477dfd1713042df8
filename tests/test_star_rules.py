"""Counting, dimension and keyed-update rules on small hand-built rows."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from venuemart.operators.star import (
    attach_counts,
    checkin_counts,
    new_measure,
    tip_counts,
    update_by_key,
)
from venuemart.plans.star_load import load_dimensions, refresh_all_counts, refresh_checkins, refresh_tips
from venuemart.schemas import CHECKINS, FACT, TIPS
from venuemart.sources.tables import FolderTables

B1 = "B" + "1" * 21
B2 = "B" + "2" * 21
B3 = "B" + "3" * 21


def test_checkin_tokens_are_counted_not_parsed(spark):
    rows = [(B1, "a, b,c"), (B2, "a,"), (B3, ""), ("Bnull", None), (B1, "x")]
    got = {r["business_id"]: r["nbchekin_temp"] for r in checkin_counts(spark.createDataFrame(rows, CHECKINS)).collect()}
    assert got == {B1: 4, B2: 2, B3: 1}


def test_tip_ids_are_cut_to_22_characters(spark):
    rows = [
        ("u", B1, "t", "d", 0),
        ("u", B1 + "\r", "t", "d", 0),
        ("u", B1 + "-old", "t", "d", 0),
        ("u", B2[:21], "t", "d", 0),
        ("u", None, "t", "d", 0),
    ]
    got = {r["business_id"]: r["nbTip_temp"] for r in tip_counts(spark.createDataFrame(rows, TIPS)).collect()}
    assert got == {B1: 3, B2[:21]: 1}


def fact(spark, rows):
    return spark.createDataFrame(rows, FACT)


def warehouse(spark, rows):
    tables = FolderTables(spark, tempfile.mkdtemp(prefix="run-"))
    tables.overwrite(fact(spark, rows), "fact")
    return tables


def test_refreshes_replace_counts_and_keep_null_keys(spark):
    tables = warehouse(spark, [(B1, 1, 1, 1, 7, 7), (B2, 1, 1, 1, 7, 7), (None, 1, 1, 1, 7, 7), (B1, 2, 2, 2, None, 0)])
    checkins = spark.createDataFrame([(B1, "a,b"), (B1, "c"), (B3, "d"), (B2, None)], CHECKINS)
    tips = spark.createDataFrame([("u", B2 + "-old", "t", "d", 0), ("u", None, "t", "d", 0)], TIPS)
    want = Counter([(B1, 1, 1, 1, 3, 0), (B2, 1, 1, 1, 0, 1), (None, 1, 1, 1, 7, 7), (B1, 2, 2, 2, 3, 0)])
    for _ in range(2):  # a second refresh changes nothing
        assert refresh_checkins(tables, checkins) == 3
        assert refresh_tips(tables, tips) == 3
        assert Counter(tuple(r) for r in tables.read("fact").collect()) == want


def test_update_by_key_never_inserts_and_null_values_overwrite(spark):
    f = fact(spark, [(B1, 1, 1, 1, 0, 7), (B2, 1, 1, 1, 0, 7), (None, 1, 1, 1, 0, 7)])
    updates = spark.createDataFrame([(B1, None), (B3, 4)], "business_id string, nbtip bigint")
    out = update_by_key(f, updates, ["nbtip"], matched_column="hit")
    got = {(r["business_id"], r["nbtip"], r["hit"]) for r in out.collect()}
    assert got == {(B1, None, True), (B2, 7, False), (None, 7, False)}


def test_new_measure_has_every_fact_key_once(spark):
    f = fact(spark, [(B1, 1, 1, 1, 0, 0), (B1, 2, 1, 1, 0, 0), (B2, 1, 1, 1, 0, 0), (None, 1, 1, 1, 0, 0)])
    counts = spark.createDataFrame([(B1, 3), (B3, 1)], "business_id string, c bigint")
    got = {r["business_id"]: r["m"] for r in new_measure(f, counts, "c", "m").collect()}
    assert got == {B1: 3, B2: 0}


def test_dimensions_are_distinct_by_whole_row(spark):
    tables = warehouse(spark, [(B1, 10, 1, 1, 0, 0), (B1, 10, 1, 1, 0, 0), (B2, 10, 1, 1, 0, 0), (B3, 11, 1, 1, 0, 0)])
    restaurants = spark.createDataFrame(
        [(B1, "NV", "Reno"), (B1, "NV", "Reno"), (B2, "NV", "reno "), (None, "NV", "x")],
        "business_id string, etat string, city string",
    )
    for _ in range(2):
        load_dimensions(tables, tables.read("fact"), restaurants, ["dim_geographie"], skip_existing=True)
        got = Counter(tuple(r) for r in tables.read("dim_geographie").collect())
        assert got == Counter({(10, "NV", "Reno"): 1, (10, "NV", "reno "): 1})


def test_a_hot_key_is_split_when_counts_are_joined(spark):
    """Two thirds of the rows have one key, and others have none."""
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in low}
    key = "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 6 = 0 THEN concat('b', id) END AS business_id"
    rows = spark.range(0, 120_000, 1, 16).selectExpr(key, "id AS geography_id", "0L AS nbtip")
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        counts = rows.groupBy("business_id").agg(F.count("*").alias("nbtip"))
        for joined in (update_by_key(rows, counts, ["nbtip"]), attach_counts(rows.drop("nbtip"), counts)):
            found = joined.groupBy("business_id").agg(F.max("nbtip").alias("n")).where("business_id = 'hot'").collect()
            assert found[0]["n"] == 80_000
            joined.write.format("noop").mode("overwrite").save()
            joined.collect()
            assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_attach_counts_keeps_every_fact_row(spark):
    f = fact(spark, [(B1, 1, 1, 1, 0, 0), (None, 1, 1, 1, 0, 0), (B2, 1, 1, 1, 0, 0)])
    counts = spark.createDataFrame([(B1, 3), (None, 5)], "business_id string, c bigint")
    got = sorted((r["business_id"] or "", r["c"] or -1) for r in attach_counts(f, counts).collect())
    assert got == [("", -1), (B1, 3), (B2, -1)]


def test_combined_refresh_equals_two_refreshes(spark):
    f = fact(spark, [(B1, 1, 1, 1, 7, 7), (B2, 1, 1, 1, 7, 7), (None, 1, 1, 1, 7, None), (B1, 2, 1, 1, None, 7)])
    checkins = spark.createDataFrame([(B1, "a,b"), (B3, "c")], CHECKINS)
    tips = spark.createDataFrame([("u", B2 + "-old", "t", "d", 0), ("u", None, "t", "d", 0)], TIPS)
    one, two = (FolderTables(spark, tempfile.mkdtemp(prefix="run-")) for _ in range(2))
    for t in (one, two):
        t.overwrite(f, "fact")
    assert refresh_all_counts(one, checkins, tips) == 3
    refresh_checkins(two, checkins)
    refresh_tips(two, tips)
    assert Counter(tuple(r) for r in one.read("fact").collect()) == Counter(tuple(r) for r in two.read("fact").collect())
