"""Stages, the restaurant job's stops and resumes, and the warehouse table stores."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_business_rules import frame, listing
from venuemart.load import load_exports
from venuemart.operators.business import restaurant_table
from venuemart.plans.restaurants import STAGES, RestaurantJob
from venuemart.runtime import file_system, new_run_folder
from venuemart.sources.files import read_csv, read_table, write_csv, write_json
from venuemart.sources.stages import StageMissing, read_stage, require_stage, write_stage
from venuemart.sources.tables import FolderTables, quote_identifier, update_from_sql
from venuemart.schemas import FACT, TABLES


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def sample(spark):
    rows = [
        listing("a", "Restaurants", OutdoorSeating="False", Ambience="{'casual': True}"),
        listing("a", "Restaurants", OutdoorSeating="False", Ambience="{'casual': True}"),
        listing("b", "Bars, RESTAURANTS", WiFi="u'free'", Ambience="{'casual': True, 'divey': None}"),
        listing("c", "Bars"),
        listing("d", None, _null=True),
    ]
    return frame(spark, rows)


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_job_writes_four_stages_and_equals_the_direct_table(spark, fmt):
    job = RestaurantJob(spark, fresh(), format=fmt)
    final = job.run(sample(spark))
    assert [r.step for r in job.reports] == list(STAGES)
    assert final.dtypes == restaurant_table(sample(spark)).dtypes
    assert bag(final) == bag(restaurant_table(sample(spark)))


def test_stages_keep_types_with_helper_columns(spark):
    job = RestaurantJob(spark, fresh(), format="json", keep_helpers=True)
    job.run(sample(spark))
    ambience = job.read("ambience_added")
    assert dict(ambience.dtypes)["AmbienceMap"] == "map<string,boolean>"
    assert dict(ambience.dtypes)["casual"] == "boolean"


def test_resume_continues_from_last_complete_stage(spark):
    root = fresh()
    job = RestaurantJob(spark, root)
    job.filter_step(sample(spark))
    job.attribute_step()
    first = RestaurantJob(spark, root).resume()
    second = RestaurantJob(spark, root).resume()
    want = bag(restaurant_table(sample(spark)))
    assert bag(first) == want and bag(second) == want


def test_empty_or_missing_input_stops_the_step(spark):
    empty = RestaurantJob(spark, fresh())
    empty.filter_step(sample(spark).where("false"))
    assert empty.attribute_step() is None
    assert empty.reports[-1].status == "stopped"
    assert read_stage(spark, empty.location("attributes_added"), empty.schema("attributes_added")) is None
    missing = RestaurantJob(spark, fresh())
    assert missing.attribute_step() is None
    assert missing.run(sample(spark).where("false")) is None


def test_stage_write_replaces_old_contents_and_creates_missing_location(spark):
    location = fresh() + "/deep/final"
    old = restaurant_table(sample(spark)).where("business_id = 'b'")
    write_stage(old, location)
    new = restaurant_table(sample(spark)).where("business_id = 'a'")
    write_stage(new.repartition(3), location)
    back = read_stage(spark, location, new.schema)
    assert bag(back) == bag(new)
    with pytest.raises(StageMissing):
        require_stage(spark, fresh() + "/nothing", new.schema)


def fact_rows(spark):
    b1, b2 = "B" + "1" * 21, "B" + "2" * 21
    return spark.createDataFrame([(b1, 1, 1, 1, 5, 5), (b2, 2, 1, 1, 5, 5), (None, 3, 1, 1, 5, 5)], FACT)


def test_folder_tables_append_skip_existing(spark):
    tables = FolderTables(spark, fresh())
    rows = spark.createDataFrame([(1, "NV", None), (1, "NV", "Reno")], "geography_id bigint, etat string, city string")
    tables.append(rows, "dim")
    tables.append(rows, "dim")
    assert tables.read("dim").count() == 4
    skipping = FolderTables(spark, fresh())
    skipping.append(rows, "dim", skip_existing=True)
    skipping.append(rows, "dim", skip_existing=True)
    assert bag(skipping.read("dim")) == bag(rows)


def test_folder_tables_overwrite_from_itself_and_update_by_key(spark):
    tables = FolderTables(spark, fresh())
    tables.overwrite(fact_rows(spark), "fact")
    tables.overwrite(tables.read("fact").where("geography_id < 3"), "fact")
    assert tables.read("fact").count() == 2
    tables.overwrite(fact_rows(spark), "fact")
    updates = spark.createDataFrame([("B" + "1" * 21, 9), ("B" + "9" * 21, 1)], "business_id string, nbtip bigint")
    assert tables.update_by_key("fact", updates, ["nbtip"]) == 1
    got = {r["geography_id"]: r["nbtip"] for r in tables.read("fact").collect()}
    assert got == {1: 9, 2: 5, 3: 5}


def test_database_update_statement_text():
    sql = update_from_sql('"site"."fact"', '"site"."temp_nbtip"', ["nbtip"], ["business_id"])
    assert sql == (
        'UPDATE "site"."fact" AS t SET "nbtip" = s."nbtip" FROM "site"."temp_nbtip" AS s '
        'WHERE t."business_id" = s."business_id"'
    )
    merge = update_from_sql("fact", "staging", ["nbtip"], ["business_id"], dialect="merge")
    assert merge.startswith("MERGE INTO fact AS t USING staging AS s ON")
    assert quote_identifier("user") == '"user"'


def test_resume_skips_half_written_and_outdated_stages(spark):
    root = fresh()
    job = RestaurantJob(spark, root)
    job.run(sample(spark))
    os.remove(f"{job.location('final')}/_SUCCESS")
    assert job.last_complete_stage() == 2
    assert bag(job.resume()) == bag(restaurant_table(sample(spark)))

    one = restaurant_table(sample(spark)).select("business_id").first()[0]
    fewer = sample(spark).where(F.col("business_id") == one)
    job.filter_step(fewer)  # a new run on other input stops here
    assert job.last_complete_stage() == 0
    assert bag(RestaurantJob(spark, root).resume()) == bag(restaurant_table(fewer))


def test_a_failed_write_leaves_the_table(spark):
    tables = FolderTables(spark, fresh())
    rows = spark.range(100)
    tables.overwrite(rows, "t")
    with pytest.raises(Exception, match="made to fail"):
        tables.overwrite(rows.select(F.when(F.col("id") == 99, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id")), "t")
    assert tables.read("t").count() == 100
    for _ in range(3):  # a plan may read the table it replaces
        tables.overwrite(tables.read("t").where("id < 50"), "t")
    assert tables.read("t").count() == 50


def test_csv_keeps_spaces_quotes_and_line_breaks(spark):
    path, rows = fresh() + "/t", [("  a  ", 1), ('say "x", y\nz', 2), (" ", 3)]
    write_csv(spark.createDataFrame(rows, "text string, n int"), path, rows_per_file=1)
    got = read_csv(spark, path, schema="text string, n int", multiline=True, escape='"')
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == rows


def test_the_load_needs_every_export_and_refreshes_without_restaurants(spark):
    folder = fresh()
    tables = FolderTables(spark, folder + "/warehouse")
    b = "b" * 22
    tables.overwrite(spark.createDataFrame([(b, 1, 1, 1, 9, 9)], TABLES["fact"]), "fact")
    tips = spark.createDataFrame([("u", b, 'two\nlines, "quoted"', "2020-01-01 10:00:00", 0)], TABLES["tips"])
    write_csv(tips, folder + "/tips.csv")
    write_json(spark.createDataFrame([(b, "x, y")], TABLES["checkins"]), folder + "/checkins.json")
    for name in ("businesses", "members"):
        write_json(read_table(spark, data_dir("sf0.001"), name).where("false"), f"{folder}/{name}.json")
    with pytest.raises(AnalysisException):
        load_exports(spark, folder, tables, folder + "/stages")
    assert tables.read("fact").first()["nbtip"] == 9
    write_json(read_table(spark, data_dir("sf0.001"), "reviews"), folder + "/reviews.json")
    for _ in range(2):
        fact = load_exports(spark, folder, tables, folder + "/stages")
        assert [tuple(r) for r in fact.collect()] == [(b, 1, 1, 1, 2, 1)]


def test_a_table_takes_the_room_of_two_versions_however_often_it_is_replaced(spark):
    root = new_run_folder(spark, "slots")
    for number in range(5):
        tables = FolderTables(spark, root)  # a new program each time
        before = tables.read("fact") if tables.exists("fact") else None
        rows = spark.createDataFrame([(number,)], "n int")
        tables.overwrite(rows if before is None else before.unionByName(rows), "fact")
    assert sorted(r["n"] for r in tables.read("fact").collect()) == [0, 1, 2, 3, 4]
    fs, path = file_system(spark, f"{root}/fact")
    assert sorted(f.getPath().getName() for f in fs.listStatus(path)) == ["a", "b"]


def test_a_write_that_fails_leaves_the_table(spark):
    tables = FolderTables(spark, new_run_folder(spark, "slots"))
    tables.overwrite(spark.createDataFrame([(1,)], "n int"), "fact")
    tables.overwrite(spark.createDataFrame([(2,)], "n int"), "fact")
    with pytest.raises(Exception, match="(?i)zero"):
        tables.overwrite(tables.read("fact").selectExpr("n / 0 AS n"), "fact")
    assert [r["n"] for r in FolderTables(spark, tables.root).read("fact").collect()] == [2]
