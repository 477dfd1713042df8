"""List splitting and lenient casts on small hand-built member and review rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from venuemart.functions.casts import to_date_lenient, to_int_lenient
from venuemart.functions.flags import map_flag, parse_flag_map
from venuemart.operators.lists import explode_list, split_list
from venuemart.operators.users import elite_tokens, elite_years, friend_edges, normalize_reviews, normalize_users
from venuemart.schemas import MEMBERS


def member(user_id, friends=None, elite=None, since="2016-04-26 19:49:16"):
    return (user_id, "name", 1, since, 0, 0, 0, elite, friends, 0, 4.0, 0, 0)


def members(spark, rows):
    return spark.createDataFrame(rows, MEMBERS)


def test_friend_edges_are_untrimmed_and_drop_only_exact_none(spark):
    rows = [member("u1", "a, b"), member("u2", "a, None"), member("u3", ""), member("u4", "None"), member("u5", None)]
    got = Counter(tuple(r) for r in friend_edges(members(spark, rows)).collect())
    assert got == Counter({("u1", "a"): 1, ("u1", " b"): 1, ("u2", "a"): 1, ("u2", " None"): 1, ("u3", ""): 1})


def test_trimmed_friend_edges(spark):
    rows = [member("u1", "a, b"), member("u2", "a, None"), member("u3", ""), member("u4", "a,a")]
    got = Counter(tuple(r) for r in friend_edges(members(spark, rows), trim=True).collect())
    assert got == Counter({("u1", "a"): 1, ("u1", "b"): 1, ("u2", "a"): 1, ("u3", ""): 1, ("u4", "a"): 2})


def test_elite_years(spark):
    rows = [member("u1", elite="2015,2015"), member("u2", elite="2015,x"), member("u3", elite=""), member("u4", elite="20,20")]
    got = Counter(tuple(r) for r in elite_years(members(spark, rows)).collect())
    assert got == Counter({("u1", 2015): 2, ("u2", 2015): 1, ("u2", None): 1, ("u4", 20): 2})


def test_elite_tokens_cast_without_failing(spark):
    rows = [member("u1", elite=" 2019,2015.0,,99999999999,+7")]
    got = [(r["token"], r["year"]) for r in elite_tokens(members(spark, rows)).collect()]
    assert got == [(" 2019", 2019), ("2015.0", None), ("", None), ("99999999999", None), ("+7", 7)]


def test_dates_are_typed_leniently(spark):
    rows = [
        member("a", since="2016-04-26 19:49:16"),
        member("b", since="2016-04-26"),
        member("c", since="2016-02-30"),
        member("d", since="junk"),
        member("e", since=""),
        member("f", since="2015.0"),
        member("g", since="2016"),
        member("h", since=None),
    ]
    out = normalize_users(members(spark, rows))
    assert "friends" not in out.columns and "elite" not in out.columns
    got = {r["user_id"]: r["member_since"] for r in out.collect()}
    assert got == {
        "a": dt.date(2016, 4, 26),
        "b": dt.date(2016, 4, 26),
        "c": None,
        "d": None,
        "e": None,
        "f": None,
        "g": None,
        "h": None,
    }


def test_review_dates(spark):
    df = spark.createDataFrame([("r1", "2020-01-02 03:04:05"), ("r2", "n/a")], "review_id string, date string")
    got = {r["review_id"]: r["date"] for r in normalize_reviews(df).collect()}
    assert got == {"r1": dt.date(2020, 1, 2), "r2": None}


def test_split_round_trips_and_explode_keeps_empty_pieces(spark):
    df = spark.createDataFrame([("a", "x,,y,"), ("b", ""), ("c", None)], "k string, s string")
    lists = {r["k"]: r["l"] for r in split_list(df, "s", "l").collect()}
    assert lists == {"a": ["x", "", "y", ""], "b": [""], "c": None}
    assert ",".join(lists["a"]) == "x,,y,"
    pieces = Counter(tuple(r) for r in explode_list(df, "s").collect())
    assert pieces == Counter({("a", "x"): 1, ("a", ""): 2, ("a", "y"): 1, ("b", ""): 1})


def test_regex_split_consumes_whitespace_after_commas(spark):
    df = spark.createDataFrame([("a", "a , b,c"), ("b", "a,")], "k string, s string")
    got = Counter(tuple(r) for r in explode_list(df, "s", pattern=r",\s*").collect())
    assert got == Counter({("a", "a "): 1, ("a", "b"): 1, ("a", "c"): 1, ("b", "a"): 1, ("b", ""): 1})


def test_casts_refuse_text_around_a_value(spark):
    texts = ["2016-01-01", "2016-01-01 23:59:00", "2016-01-01 junk", "2016-01-01 25:00:00", "2016-01-01\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(to_date_lenient("t")).collect()] == [dt.date(2016, 1, 1)] * 2 + [None] * 3
    df = spark.createDataFrame([(t,) for t in ["2015", " +7 ", "2015\n", "2015\t", "2015.0"]], "t string")
    assert [r[0] for r in df.select(to_int_lenient("t")).collect()] == [2015, 7, None, None, None]


def test_flag_maps_refuse_text_after_the_object(spark):
    texts = ["{'casual': True}", "{'casual': True} junk", "{'casual': True}}", "{'casual': True}, {'divey': True}", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(map_flag(parse_flag_map("t"), "casual")).collect()]
    assert got == [True, False, False, False, False, False]
