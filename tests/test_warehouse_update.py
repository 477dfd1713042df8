"""Updates of a warehouse whose keys were given elsewhere, on small rows made for the test."""

from __future__ import annotations

from venuemart.plans.star_load import DIMENSIONS
from venuemart.plans.warehouse import update_warehouse
from venuemart.runtime import new_run_folder
from venuemart.schemas import AMBIENCE_DIM_COLUMNS, ATTRIBUTES_DIM_COLUMNS
from venuemart.sources.tables import FolderTables

FLAGS = [*AMBIENCE_DIM_COLUMNS[1:], *ATTRIBUTES_DIM_COLUMNS[1:]]


def restaurants(spark, rows):
    """Restaurants (id, state, city, whether all flags are set)."""
    schema = "business_id string, etat string, city string, " + ", ".join(f"{f} boolean" for f in FLAGS)
    return spark.createDataFrame([(*row[:3], *[row[3]] * len(FLAGS)) for row in rows], schema)


def test_foreign_keys_stay_and_repeating_an_update_changes_nothing(spark):
    tables = FolderTables(spark, new_run_folder(spark, "update"))
    before = restaurants(spark, [("a", "PA", "Erie", True), ("b", None, "Erie", True)])
    tables.overwrite(before.selectExpr("if(etat = 'PA', 70, 9) + 0L AS geography_id", "etat", "city"), "dim_geographie")
    tables.overwrite(before.limit(1).selectExpr("5L AS ambience_id", *AMBIENCE_DIM_COLUMNS[1:]), "dim_ambience")
    tables.overwrite(before.where("false").selectExpr("5L AS attributes_id", *ATTRIBUTES_DIM_COLUMNS[1:]), "dim_attributes")
    today = restaurants(spark, [("b", None, "Erie", False), ("c", "PA", "Erie", True), ("c", "PA", "Erie", True), ("d", "PA", None, True)])
    checkins = spark.createDataFrame([("c", "x, y"), ("z", "x")], "business_id string, date string")
    tips = spark.createDataFrame([("b", "u"), ("b", "u")], "business_id string, user_id string")
    seen = []
    for _ in range(2):
        fact = {r["business_id"]: r for r in update_warehouse(tables, today, checkins, tips).collect()}
        seen.append((fact, {n: tables.read(n).count() for n in DIMENSIONS}))
    assert seen[0] == seen[1]
    fact, sizes = seen[0]
    assert sizes == {"dim_geographie": 3, "dim_ambience": 2, "dim_attributes": 2}
    assert {k: (r["nbchekin"], r["nbtip"]) for k, r in fact.items()} == {"b": (0, 2), "c": (2, 0), "d": (0, 0)}
    assert fact["b"]["geography_id"] == 9 and fact["c"]["geography_id"] == 70 and fact["d"]["geography_id"] > 70
    assert fact["c"]["ambience_id"] == fact["d"]["ambience_id"] == 5 < fact["b"]["ambience_id"]
    assert fact["c"]["attributes_id"] == fact["d"]["attributes_id"] != fact["b"]["attributes_id"]
