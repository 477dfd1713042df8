"""Queries over business listings: restaurants, their flags and the column primitives they use.

Each query takes a session and the folder of the exported tables and returns a lazy DataFrame.
A ``*_SQL`` constant beside a query states the same result in DuckDB SQL over views named like
the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuemart.functions import lower_text, parse_flag_map, python_dict_to_json, token_to_bool, yes_when_text
from venuemart.operators.business import (
    ambience_flags as add_ambience_flags,
)
from venuemart.operators.business import (
    attribute_flags as add_attribute_flags,
)
from venuemart.operators.business import (
    filter_category,
    filter_contains as keep_containing,
    restaurant_table,
)
from venuemart.operators.columns import derive, drop_columns as drop_named, fill_false, flatten_structs
from venuemart.operators.columns import nested_field as add_nested_field
from venuemart.operators.columns import rename_columns as rename_named
from venuemart.queries.sql import (
    FLAT_LISTING_COLUMNS,
    RESTAURANTS_CTE,
    ambience_json,
    flag_from_map,
    flag_map,
)
from venuemart.schemas import AMBIENCES, ATTRIBUTES, HELPER_COLUMNS, LISTING_COLUMNS_DROPPED
from venuemart.sources.files import read_table

_ATTRS = ", ".join(ATTRIBUTES)
_AMBS = ", ".join(AMBIENCES)


def businesses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "businesses")


def flat_listings(df: DataFrame) -> DataFrame:
    """Listings with attributes and hours flattened into ``attributes_<F>`` and ``hours_<D>``."""
    return flatten_structs(df, ["attributes", "hours"])


# --- restaurants ---------------------------------------------------------------------------


def filter_restaurants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listings whose categories mention restaurant in any case; categories lower-cased."""
    return flat_listings(filter_category(businesses(spark, sf_dir)))


FILTER_RESTAURANTS_SQL = f"""
WITH {RESTAURANTS_CTE}
SELECT {FLAT_LISTING_COLUMNS}
FROM restaurants
"""


def attribute_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restaurants with eight attribute flags, true when the attribute is present at all."""
    df = add_attribute_flags(filter_category(businesses(spark, sf_dir)))
    return df.select("business_id", *ATTRIBUTES)


ATTRIBUTE_FLAGS_SQL = f"""
WITH {RESTAURANTS_CTE}
SELECT business_id, {", ".join(f"attributes.{a} IS NOT NULL AS {a}" for a in ATTRIBUTES)}
FROM restaurants
"""


def attribute_flags_by_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restaurants with eight attribute flags, true only when the value says yes."""
    df = add_attribute_flags(filter_category(businesses(spark, sf_dir)), mode="value")
    return df.select("business_id", *ATTRIBUTES)


# A WiFi value means yes when, after removing one u'…' or '…', it is free or true.
_WIFI_YES = "('free', 'true', '''free''', '''true''', 'u''free''', 'u''true''')"
ATTRIBUTE_FLAGS_BY_VALUE_SQL = f"""
WITH {RESTAURANTS_CTE}
SELECT business_id,
  {", ".join(f"coalesce(attributes.{a} IN ('True', 'true'), false) AS {a}" for a in ATTRIBUTES if a != "WiFi")},
  coalesce(attributes.WiFi IN {_WIFI_YES}, false) AS WiFi
FROM restaurants
"""


def ambience_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restaurants with nine ambience flags; text that does not parse gives all false."""
    df = add_ambience_flags(filter_category(businesses(spark, sf_dir)))
    return df.select("business_id", *AMBIENCES)


def _ambience_sql(none_as_null: bool) -> str:
    return f"""
WITH {RESTAURANTS_CTE},
parsed AS (
  SELECT business_id, {flag_map(ambience_json("attributes.Ambience", none_as_null))} AS m
  FROM restaurants
)
SELECT business_id, {", ".join(f"{flag_from_map('m', a)} AS {a}" for a in AMBIENCES)}
FROM parsed
"""


AMBIENCE_FLAGS_SQL = _ambience_sql(False)


def ambience_flags_none_as_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ambience flags reading a None value as null, so one None no longer blanks the record."""
    df = add_ambience_flags(filter_category(businesses(spark, sf_dir)), none_as_null=True)
    return df.select("business_id", *AMBIENCES)


AMBIENCE_FLAGS_NONE_AS_NULL_SQL = _ambience_sql(True)


def final_restaurants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The final restaurant table: kept listing columns, etat, 8 attribute and 9 ambience flags."""
    return restaurant_table(businesses(spark, sf_dir))


FINAL_RESTAURANTS_SQL = f"""
WITH {RESTAURANTS_CTE},
parsed AS (
  SELECT *, {flag_map(ambience_json("attributes.Ambience"))} AS m
  FROM restaurants
)
SELECT business_id, address, city, state AS etat, postal_code,
  {", ".join(f"attributes.{a} IS NOT NULL AS {a}" for a in ATTRIBUTES)},
  {", ".join(f"{flag_from_map('m', a)} AS {a}" for a in AMBIENCES)}
FROM parsed
"""

# --- column primitives over listings -------------------------------------------------------


def derive_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lower-cased categories (named case-insensitively) and the Ambience text, in one step."""
    df = derive(
        businesses(spark, sf_dir),
        {"CATEGORIES": lower_text("categories"), "AmbienceASStr": F.col("attributes").getField("Ambience")},
    )
    return df.select("business_id", "categories", "AmbienceASStr")


DERIVE_COLUMNS_SQL = """
SELECT business_id, lower(categories) AS categories, attributes.Ambience AS AmbienceASStr
FROM businesses
"""


def drop_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listings without the columns the final table drops; absent names are ignored."""
    return drop_named(businesses(spark, sf_dir), LISTING_COLUMNS_DROPPED + HELPER_COLUMNS)


DROP_COLUMNS_SQL = """
SELECT business_id, address, city, state, postal_code FROM businesses
"""


def rename_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listings with state renamed etat; renaming a missing column changes nothing."""
    df = rename_named(businesses(spark, sf_dir), {"state": "etat", "friends": "friend_id"})
    return df.select("business_id", "city", "etat")


RENAME_COLUMNS_SQL = """
SELECT business_id, city, state AS etat FROM businesses
"""


def nested_field(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The Ambience text of each listing's attributes, as stored."""
    df = add_nested_field(businesses(spark, sf_dir), "attributes", "Ambience", "AmbienceASStr")
    return df.select("business_id", "AmbienceASStr")


NESTED_FIELD_SQL = """
SELECT business_id, attributes.Ambience AS AmbienceASStr FROM businesses
"""


def filter_contains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listings whose raw categories contain restaurant, case-sensitively."""
    df = keep_containing(businesses(spark, sf_dir), "categories", "restaurant")
    return df.select("business_id", "categories")


FILTER_CONTAINS_SQL = """
SELECT business_id, categories FROM businesses WHERE contains(categories, 'restaurant')
"""


def fill_null_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The casual flag with NULL filled as false; the Ambience text column is left as it is."""
    df = businesses(spark, sf_dir)
    text = F.col("attributes").getField("Ambience")
    df = df.select("business_id", parse_flag_map(text).getItem("casual").alias("casual"), text.alias("AmbienceASStr"))
    return fill_false(df, ["casual", "AmbienceASStr"])


FILL_NULL_FLAGS_SQL = f"""
WITH parsed AS (
  SELECT business_id, attributes.Ambience AS AmbienceASStr,
    {flag_map(ambience_json("attributes.Ambience"))} AS m
  FROM businesses
)
SELECT business_id, {flag_from_map("m", "casual")} AS casual, AmbienceASStr FROM parsed
"""


def str_lower(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each listing's categories lower-cased."""
    return businesses(spark, sf_dir).select("business_id", lower_text("categories").alias("categories_lower"))


STR_LOWER_SQL = """
SELECT business_id, lower(categories) AS categories_lower FROM businesses
"""


def str_regexp_replace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each listing's Ambience text rewritten from a Python dict literal towards JSON."""
    text = F.col("attributes").getField("Ambience")
    return businesses(spark, sf_dir).select("business_id", python_dict_to_json(text).alias("AmbienceASJson"))


STR_REGEXP_REPLACE_SQL = f"""
SELECT business_id, {ambience_json("attributes.Ambience")} AS AmbienceASJson FROM businesses
"""


def json_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each listing's attributes as JSON text, NULL fields left out."""
    return businesses(spark, sf_dir).select("business_id", F.to_json("attributes").alias("attributesAsJSON"))


def json_to_struct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The attributes JSON text parsed back into the eight declared attribute fields."""
    schema = ", ".join(f"`{a}` string" for a in ATTRIBUTES)
    parsed = F.from_json(F.to_json("attributes"), schema).alias("p")
    return businesses(spark, sf_dir).select("business_id", parsed).select("business_id", *[F.col(f"p.{a}") for a in ATTRIBUTES])


JSON_TO_STRUCT_SQL = f"""
SELECT business_id, {", ".join(f"attributes.{a} AS {a}" for a in ATTRIBUTES)} FROM businesses
"""


def json_to_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rewritten Ambience text as a map of booleans; any bad value gives NULL."""
    text = F.col("attributes").getField("Ambience")
    return businesses(spark, sf_dir).select("business_id", parse_flag_map(text).alias("AmbienceMap"))


def map_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The casual entry of each listing's parsed Ambience map; NULL when absent."""
    text = F.col("attributes").getField("Ambience")
    return businesses(spark, sf_dir).select("business_id", parse_flag_map(text).getItem("casual").alias("casual"))


MAP_LOOKUP_SQL = f"""
WITH parsed AS (
  SELECT business_id, {flag_map(ambience_json("attributes.Ambience"))} AS m FROM businesses
)
SELECT business_id, m['casual'] AS casual FROM parsed
"""


def case_when(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The text true or false: whether each listing states OutdoorSeating at all."""
    field = F.col("attributes").getField("OutdoorSeating")
    return businesses(spark, sf_dir).select("business_id", yes_when_text(field).alias("OutdoorSeating"))


CASE_WHEN_SQL = """
SELECT business_id, CASE WHEN attributes.OutdoorSeating IS NOT NULL THEN 'true' ELSE 'false' END AS OutdoorSeating
FROM businesses
"""


def token_to_bool_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw WiFi text as a boolean: true only for the exact tokens free or true."""
    field = F.col("attributes").getField("WiFi")
    return businesses(spark, sf_dir).select("business_id", token_to_bool(field, ["free", "true"]).alias("WiFi"))


TOKEN_TO_BOOL_SQL = """
SELECT business_id, coalesce(attributes.WiFi IN ('free', 'true'), false) AS WiFi FROM businesses
"""
