"""Shared fragments of the DuckDB statements in which the query modules state their expected results.

The tables are DuckDB views named like the exports (``businesses``, ``fact``, ``checkins``,
``tips``, ``members``, ``reviews``).
"""

from __future__ import annotations

from venuemart.schemas import ATTRIBUTE_FIELDS, HOURS_FIELDS

# Listing columns with the nested attributes and hours as one text column per field.
FLAT_LISTING_COLUMNS = ",\n  ".join(
    ["business_id", "name", "address", "city", "state", "postal_code", "latitude", "longitude", "stars", "review_count", "is_open"]
    + [f"attributes.{f} AS attributes_{f}" for f in ATTRIBUTE_FIELDS]
    + ["categories"]
    + [f"hours.{d} AS hours_{d}" for d in HOURS_FIELDS]
)

# Restaurants: listings whose lower-cased categories contain restaurant, categories lower-cased.
RESTAURANTS_CTE = """restaurants AS (
  SELECT * REPLACE (lower(categories) AS categories)
  FROM businesses
  WHERE contains(lower(categories), 'restaurant')
)"""


def ambience_json(column: str, none_as_null: bool = False) -> str:
    """The Ambience text rewritten from a Python dict literal towards JSON."""
    text = f"regexp_replace({column}, '''', '\"', 'g')"
    text = f"regexp_replace({text}, '\\bFalse\\b', 'false', 'g')"
    text = f"regexp_replace({text}, '\\bTrue\\b', 'true', 'g')"
    if none_as_null:
        text = f"regexp_replace({text}, '\\bNone\\b', 'null', 'g')"
    return text


def flag_map(text: str) -> str:
    """The JSON text as MAP(VARCHAR, BOOLEAN) when it is an object of booleans, else NULL."""
    values = f"map_values(try(json_transform({text}, '\"MAP(VARCHAR, JSON)\"')))"
    all_booleans = f"coalesce(list_bool_and(list_transform({values}, lambda v: coalesce(json_type(v) IN ('BOOLEAN', 'NULL'), true))), true)"
    return (
        f"CASE WHEN json_valid({text}) AND try(json_type({text})) = 'OBJECT' AND {all_booleans} "
        f"THEN try(json_transform({text}, '\"MAP(VARCHAR, BOOLEAN)\"')) END"
    )


def flag_from_map(m: str, key: str) -> str:
    return f"coalesce({m}['{key}'], false)"


def lenient_date(column: str) -> str:
    """yyyy-MM-dd, alone or followed by a space, as a date; anything else NULL."""
    return (
        f"CASE WHEN regexp_matches({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( |$)') "
        f"THEN try_cast(substr({column}, 1, 10) AS DATE) END"
    )


def lenient_int(column: str) -> str:
    """The integer written by the trimmed text, else NULL."""
    return f"CASE WHEN regexp_matches(trim({column}), '^[+-]?[0-9]+$') THEN try_cast(trim({column}) AS INTEGER) END"


def token_count(column: str) -> str:
    """One more than the commas in the text."""
    return f"(1 + length({column}) - length(replace({column}, ',', '')))"
