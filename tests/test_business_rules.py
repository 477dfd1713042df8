"""Flag and filter rules on small hand-built listings, including the odd values exports hold."""

from __future__ import annotations

from pyspark.sql import Row
from pyspark.sql import functions as F

from venuemart.operators.business import (
    ambience_flags,
    attribute_flags,
    filter_category,
    finalize_restaurants,
    restaurant_table,
)
from venuemart.operators.columns import derive, drop_columns, fill_false, rename_columns
from venuemart.schemas import AMBIENCES, ATTRIBUTE_FIELDS, ATTRIBUTES, BUSINESSES


def listing(business_id, categories="Restaurants", state="AZ", **attrs):
    values = {f: None for f in ATTRIBUTE_FIELDS}
    values.update(attrs)
    attributes = None if attrs.get("_null") else Row(*[values[f] for f in ATTRIBUTE_FIELDS])
    return (business_id, "n", "addr", "city", state, "z", 1.0, 2.0, 4.5, 3, 1, attributes, categories, None)


def frame(spark, rows):
    return spark.createDataFrame(rows, BUSINESSES)


def flags_by_id(df, names):
    return {r["business_id"]: tuple(r[n] for n in names) for r in df.collect()}


def test_category_filter_is_a_lower_cased_substring_test(spark):
    rows = [
        listing("a", "Bars, RESTAURANTS"),
        listing("b", "Restaurant Supplies"),
        listing("c", "Food, Pop-Up Restaurants"),
        listing("d", None),
        listing("e", ""),
        listing("f", "Bars"),
    ]
    out = filter_category(frame(spark, rows))
    got = {r["business_id"]: r["categories"] for r in out.collect()}
    assert got == {"a": "bars, restaurants", "b": "restaurant supplies", "c": "food, pop-up restaurants"}


def test_attribute_flags_mean_present_by_default(spark):
    rows = [
        listing("t", OutdoorSeating="True"),
        listing("f", OutdoorSeating="False"),
        listing("n", OutdoorSeating="None"),
        listing("e", OutdoorSeating=""),
        listing("missing"),
        listing("null_struct", _null=True),
    ]
    got = flags_by_id(attribute_flags(frame(spark, rows)), ["OutdoorSeating"])
    assert got == {
        "t": (True,),
        "f": (True,),
        "n": (True,),
        "e": (True,),
        "missing": (False,),
        "null_struct": (False,),
    }


def test_attribute_flags_by_value(spark):
    rows = [
        listing("t", OutdoorSeating="True", WiFi="free"),
        listing("lower", OutdoorSeating="true", WiFi="u'free'"),
        listing("f", OutdoorSeating="False", WiFi="'free'"),
        listing("n", OutdoorSeating="None", WiFi="u'no'"),
        listing("p", OutdoorSeating="", WiFi="'paid'"),
        listing("null_struct", _null=True),
    ]
    got = flags_by_id(attribute_flags(frame(spark, rows), mode="value"), ["OutdoorSeating", "WiFi"])
    assert got == {
        "t": (True, True),
        "lower": (True, True),
        "f": (False, True),
        "n": (False, False),
        "p": (False, False),
        "null_struct": (False, False),
    }


def test_one_none_blanks_every_ambience_flag_unless_read_as_null(spark):
    rows = [
        listing("ok", Ambience="{'casual': True, 'divey': False}"),
        listing("none_value", Ambience="{'casual': True, 'divey': None}"),
        listing("null", Ambience=None),
        listing("none_text", Ambience="None"),
        listing("empty", Ambience="{}"),
        listing("u_key", Ambience="{u'casual': True}"),
        listing("number", Ambience="{'casual': 1}"),
        listing("word", Ambience="{'casual': Trueish}"),
    ]
    df = frame(spark, rows)
    default = flags_by_id(ambience_flags(df), ["casual", "divey"])
    assert default["ok"] == (True, False)
    for key in ["none_value", "null", "none_text", "empty", "u_key", "number", "word"]:
        assert default[key] == (False, False), key
    lenient = flags_by_id(ambience_flags(df, none_as_null=True), ["casual", "divey"])
    assert lenient["none_value"] == (True, False)
    assert lenient["u_key"] == (False, False)


def test_flags_are_never_null(spark):
    rows = [listing("x", _null=True), listing("y", Ambience="junk", WiFi=None)]
    out = restaurant_table(frame(spark, rows))
    for r in out.collect():
        for name in ATTRIBUTES + AMBIENCES:
            assert r[name] is not None


def test_final_table_columns(spark):
    out = restaurant_table(frame(spark, [listing("x", state="NV")]))
    assert out.columns == ["business_id", "address", "city", "etat", "postal_code", *ATTRIBUTES, *AMBIENCES]
    assert out.collect()[0]["etat"] == "NV"


def test_finalize_passes_other_columns_through(spark):
    df = frame(spark, [listing("x")]).withColumn("extra", F.lit(7))
    out = finalize_restaurants(df)
    assert "extra" in out.columns and "state" not in out.columns


def test_derive_matches_names_case_insensitively(spark):
    df = frame(spark, [listing("x", "Bars, RESTAURANTS")])
    out = derive(df, {"CATEGORIES": F.lower("categories")})
    assert out.columns == df.columns
    assert out.collect()[0]["categories"] == "bars, restaurants"


def test_drop_and_rename_ignore_missing_names(spark):
    df = frame(spark, [listing("x")])
    assert drop_columns(df, ["no_such_column"]).columns == df.columns
    assert rename_columns(df, {"no_such_column": "y"}).columns == df.columns


def test_fill_false_leaves_text_columns(spark):
    df = spark.createDataFrame([(None, None), (True, "t")], "flag boolean, text string")
    got = [tuple(r) for r in fill_false(df, ["flag", "text"]).collect()]
    assert got == [(False, None), (True, "t")]
