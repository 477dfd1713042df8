"""Queries whose results SQL cannot state well, checked by round trips and brute force on sf0.01."""

from __future__ import annotations

import json
import re

from venuemart.queries import business, users
from venuemart.schemas import ATTRIBUTE_FIELDS
from venuemart.sources.files import read_table


def test_json_encode_round_trips_the_non_null_fields(spark, sf_small):
    encoded = {r["business_id"]: r["attributesAsJSON"] for r in business.json_encode(spark, sf_small).collect()}
    for r in read_table(spark, sf_small, "businesses").select("business_id", "attributes").collect():
        text = encoded[r["business_id"]]
        if r["attributes"] is None:
            assert text is None
            continue
        want = {f: r["attributes"][f] for f in ATTRIBUTE_FIELDS if r["attributes"][f] is not None}
        assert json.loads(text) == want


def python_flag_map(text):
    """The map a dict literal of booleans gives, written out by hand for comparison."""
    if text is None:
        return None
    rewritten = re.sub(r"\bTrue\b", "true", re.sub(r"\bFalse\b", "false", text.replace("'", '"')))
    try:
        value = json.loads(rewritten)
    except json.JSONDecodeError:
        return None
    if not isinstance(value, dict) or not all(v is None or isinstance(v, bool) for v in value.values()):
        return None
    return value


def test_json_to_map_matches_a_python_parse(spark, sf_small):
    maps = {r["business_id"]: r["AmbienceMap"] for r in business.json_to_map(spark, sf_small).collect()}
    rows = read_table(spark, sf_small, "businesses").select("business_id", "attributes.Ambience").collect()
    assert len({r[0] for r in rows}) == len(maps)
    for business_id, text in rows:
        assert maps[business_id] == python_flag_map(text), text


def test_str_split_joins_back_to_the_text(spark, sf_small):
    lists = {r["user_id"]: r["friends_list"] for r in users.str_split(spark, sf_small).collect()}
    for user_id, friends in read_table(spark, sf_small, "members").select("user_id", "friends").collect():
        if friends is None:
            assert lists[user_id] is None
        else:
            assert lists[user_id] == friends.split(",")
