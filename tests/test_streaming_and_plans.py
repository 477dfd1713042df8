"""Streams that stop and restart between arriving files, and the shape of the main plans."""

from __future__ import annotations

import contextlib
import glob
import io
import os
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from pyspark.sql import functions as F

from tests.conftest import data_dir
from venuemart.operators.business import restaurant_table
from venuemart.operators.star import checkin_counts, tip_counts
from venuemart.operators.users import normalize_reviews
from venuemart.sources.buckets import BucketedTables
from venuemart.sources.files import read_table
from venuemart.sources.tables import FolderTables
from venuemart.streaming.jobs import (
    checkin_count_updates,
    read_running_counts,
    start_review_append,
    start_running_counts,
    start_tip_refresh,
    stream_table,
    tip_count_updates,
)
from venuemart.plans.star_load import refresh_tips


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def arrive(spark, df, folder: str, name: str, parts: int) -> list:
    """Split ``df`` into ``parts`` single-file chunks, kept aside until they arrive."""
    staging = tempfile.mkdtemp(prefix="run-")
    paths = []
    for i, chunk in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        out = f"{staging}/{i}"
        chunk.coalesce(1).write.mode("overwrite").parquet(out)
        paths.append(out)
    return paths


def copy_part(spark, src: str, folder: str, name: str, i: int) -> None:
    """Let chunk ``i`` arrive in ``folder`` under a file name like the table's."""
    for f in glob.glob(f"{src}/*.parquet"):
        shutil.copy(f, f"{folder}/{name}-{i}.parquet")


def test_tip_counts_survive_stop_and_restart(spark):
    tips = read_table(spark, data_dir("sf0.01"), "tips")
    folder, run = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    parts = arrive(spark, tips, folder, "tips", 3)
    for i, part in enumerate(parts):
        copy_part(spark, part, folder, "tips", i)
        counts = tip_count_updates(stream_table(spark, folder, "tips"))
        start_running_counts(counts, f"{run}/counts", f"{run}/progress").awaitTermination()
    got = read_running_counts(spark, f"{run}/counts", "business_id", "nbTip_temp")
    assert bag(got) == bag(tip_counts(tips))


def test_checkin_counts_stream_equals_batch(spark):
    checkins = read_table(spark, data_dir("sf0.01"), "checkins")
    folder, run = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for i, part in enumerate(arrive(spark, checkins, folder, "checkins", 2)):
        copy_part(spark, part, folder, "checkins", i)
        counts = checkin_count_updates(stream_table(spark, folder, "checkins"))
        start_running_counts(counts, f"{run}/counts", f"{run}/progress").awaitTermination()
    got = read_running_counts(spark, f"{run}/counts", "business_id", "nbchekin_temp")
    assert bag(got) == bag(checkin_counts(checkins))


def test_review_append_is_exactly_once_across_restarts(spark):
    reviews = read_table(spark, data_dir("sf0.01"), "reviews")
    folder, run = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for i, part in enumerate(arrive(spark, reviews, folder, "reviews", 2)):
        copy_part(spark, part, folder, "reviews", i)
        start_review_append(stream_table(spark, folder, "reviews"), f"{run}/review", f"{run}/progress").awaitTermination()
    start_review_append(stream_table(spark, folder, "reviews"), f"{run}/review", f"{run}/progress").awaitTermination()
    assert bag(spark.read.parquet(f"{run}/review")) == bag(normalize_reviews(reviews))


def test_tip_refresh_stream_equals_batch_refresh(spark):
    sf = data_dir("sf0.01")
    tips = read_table(spark, sf, "tips")
    streamed = FolderTables(spark, tempfile.mkdtemp(prefix="run-"))
    batch = FolderTables(spark, tempfile.mkdtemp(prefix="run-"))
    for t in (streamed, batch):
        t.overwrite(read_table(spark, sf, "fact"), "fact")
    refresh_tips(batch, tips)
    folder, run = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for i, part in enumerate(arrive(spark, tips, folder, "tips", 2)):
        copy_part(spark, part, folder, "tips", i)
        start_tip_refresh(streamed, stream_table(spark, folder, "tips"), f"{run}/progress").awaitTermination()
    assert bag(streamed.read("fact")) == bag(batch.read("fact"))


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_restaurant_table_is_one_narrow_plan_without_python(spark):
    plan = plan_text(restaurant_table(read_table(spark, data_dir("sf0.01"), "businesses")))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(categories)]" in plan


def test_counts_aggregate_before_the_shuffle(spark):
    plan = plan_text(checkin_counts(read_table(spark, data_dir("sf0.01"), "checkins")))
    assert plan.count("HashAggregate") >= 2
    assert "ReadSchema: struct<business_id:string,date:string>" in plan


def test_partitions_follow_the_cores_and_streams_run_on_rocksdb(spark):
    from venuemart.runtime import cluster_settings, stream_settings

    partitions = lambda size, cores: int(cluster_settings(size, cores)["spark.sql.shuffle.partitions"])
    assert [partitions(100 * 1024**4, 8000), partitions(3 * 1024**4, 8000), partitions(1, 8)] == [80000, 24576, 16]
    settings = stream_settings(8000)
    assert settings["spark.sql.shuffle.partitions"] == "1000"
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, settings[key])
    try:
        checkins = read_table(spark, data_dir("sf0.001"), "checkins")
        folder, run = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
        copy_part(spark, arrive(spark, checkins, folder, "checkins", 1)[0], folder, "checkins", 0)
        counts = checkin_count_updates(stream_table(spark, folder, "checkins"))
        start_running_counts(counts, f"{run}/counts", f"{run}/progress").awaitTermination()
        got = read_running_counts(spark, f"{run}/counts", "business_id", "nbchekin_temp")
        assert bag(got) == bag(checkin_counts(checkins))
    finally:
        spark.conf.set(key, before)


@pytest.mark.parametrize("parts", [0, 3])
def test_streams_read_tables_of_one_file_and_of_many(spark, parts):
    folder, run = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    source = data_dir("sf0.001")
    for name in ("tips", "checkins", "reviews"):
        if parts:
            read_table(spark, source, name).repartition(parts).write.parquet(f"{folder}/{name}.parquet")
        else:
            shutil.copy(f"{source}/{name}.parquet", folder)
    for name, updates, batch, key, value in (
        ("tips", tip_count_updates, tip_counts, "business_id", "nbTip_temp"),
        ("checkins", checkin_count_updates, checkin_counts, "business_id", "nbchekin_temp"),
    ):
        start_running_counts(updates(stream_table(spark, folder, name)), f"{run}/{name}", f"{run}/{name}-progress").awaitTermination()
        assert bag(read_running_counts(spark, f"{run}/{name}", key, value)) == bag(batch(read_table(spark, source, name)))
    start_review_append(stream_table(spark, folder, "reviews"), f"{run}/review", f"{run}/progress").awaitTermination()
    assert spark.read.parquet(f"{run}/review").count() == read_table(spark, source, "reviews").count()
    with pytest.raises(AnalysisException):
        stream_table(spark, folder, "members")


def test_ratings_count_a_review_once_across_restarts(spark, tmp_path):
    from venuemart.schemas import TABLES
    from venuemart.streaming.jobs import rating_updates, read_ratings, start_running_counts, stream_table

    def deliver(name, *rows):
        full = [(i, "u", b, stars, 0, 0, 0, "text", "junk") for i, b, stars in rows]
        spark.createDataFrame(full, "review_id string, user_id string, business_id string, stars double, useful long, "
                              "funny long, cool long, text string, date string").select(TABLES["reviews"].names).write.parquet(f"{tmp_path}/in/{name}.parquet")
        ratings = rating_updates(stream_table(spark, f"{tmp_path}/in", "reviews"))
        start_running_counts(ratings, f"{tmp_path}/out", f"{tmp_path}/progress").awaitTermination()
        return {tuple(r) for r in read_ratings(spark, f"{tmp_path}/out").collect()}

    assert deliver("reviews", ("1", "a", 4.0), ("1", "a", 4.0), ("2", "b", None), ("3", None, 1.0)) == {("a", 1, 4.0), ("b", 1, None)}
    assert deliver("reviews-2", ("1", "a", 4.0), ("4", "a", 2.0)) == {("a", 2, 3.0), ("b", 1, None)}


def test_a_tip_rewrites_one_bucket_and_a_restart_loses_nothing(spark):
    sf = data_dir("sf0.01")
    tips, fact = read_table(spark, sf, "tips"), read_table(spark, sf, "fact")
    batch = FolderTables(spark, tempfile.mkdtemp(prefix="run-"))
    batch.overwrite(fact, "fact")
    refresh_tips(batch, tips)
    root, folder, run = (tempfile.mkdtemp(prefix="run-") for _ in range(3))
    BucketedTables(spark, root, buckets=16).overwrite(fact, "fact")
    one = tips.where(F.col("business_id") == fact.where("business_id IS NOT NULL").join(tips, "business_id").first()["business_id"])
    keys = ["user_id", "business_id", "text", "date", "compliment_count"]
    for i, part in enumerate((tips.exceptAll(one), one.select(keys))):
        [part] = arrive(spark, part, folder, "tips", 1)
        copy_part(spark, part, folder, "tips", i)
        tables = BucketedTables(spark, root, buckets=16)  # a new program each time
        start_tip_refresh(tables, stream_table(spark, folder, "tips"), f"{run}/progress").awaitTermination()
    assert bag(tables.read("fact")) == bag(batch.read("fact"))
    last = max(name for name in os.listdir(f"{root}/fact") if name.startswith("u"))
    assert len([name for name in os.listdir(f"{root}/fact/{last}") if name.startswith("bucket=")]) == 1


def test_bucketed_tables_update_and_start_over(spark):
    tables = BucketedTables(spark, tempfile.mkdtemp(prefix="run-"), buckets=4)
    assert not tables.exists("t")
    rows = [(f"b{i}", i) for i in range(20)] + [(None, 7)]
    tables.overwrite(spark.createDataFrame(rows, "business_id string, n int"), "t")
    for n in (1, 2, 3):
        updates = spark.createDataFrame([("b1", n), ("unknown", n), (None, n)], "business_id string, n int")
        assert tables.update_by_key("t", updates, ["n"]) == 1
        assert bag(tables.read("t")) == Counter([("b1", n), *(r for r in rows if r[0] != "b1")])
    tables.overwrite(tables.read("t").where("false"), "t")
    assert tables.exists("t") and tables.read("t").columns == ["business_id", "n"] and tables.read("t").count() == 0


def test_merged_changelogs_read_the_same(spark):
    tips = read_table(spark, data_dir("sf0.01"), "tips")
    folder, run = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for i, part in enumerate(arrive(spark, tips, folder, "tips", 5)):
        copy_part(spark, part, folder, "tips", i)
        counts = tip_count_updates(stream_table(spark, folder, "tips"))
        start_running_counts(counts, f"{run}/counts", f"{run}/progress", merge_every=2).awaitTermination()
    found = read_running_counts(spark, f"{run}/counts", "business_id", "nbTip_temp")
    assert bag(found) == bag(tip_counts(tips))
    assert len({os.path.dirname(f) for f in found.inputFiles()}) == 2  # the latest merge and the batch after it
