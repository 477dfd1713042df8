"""Business listing transforms: keep restaurants and flatten their attributes into flags.

The steps chain with ``DataFrame.transform`` into one narrow plan over a single scan: no step
shuffles, and Catalyst collapses the projections, so the whole restaurant table is produced by
one code-generated stage per input split.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuemart.functions import (
    lower_text,
    map_flag,
    parse_flag_map,
    present,
    python_dict_to_json,
    token_to_bool,
    unquote_python_literal,
)
from venuemart.functions.flags import WIFI_YES_TOKENS, YES_TOKENS
from venuemart.operators.columns import derive, drop_columns, rename_columns
from venuemart.schemas import AMBIENCES, ATTRIBUTES, HELPER_COLUMNS, LISTING_COLUMNS_DROPPED

RESTAURANT_TERM = "restaurant"


def filter_category(df: DataFrame, term: str = RESTAURANT_TERM, column: str = "categories") -> DataFrame:
    """Lower-case ``column`` and keep the rows whose text contains ``term``.

    This is a substring test: ``Restaurant Supplies`` matches, NULL and ``""`` do not. The
    lower-cased text replaces the original.
    """
    out = derive(df, {column: lower_text(column)})
    return out.filter(F.col(column).contains(term.lower()))


def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Keep rows whose ``column`` contains ``text`` exactly (case-sensitive); NULL is dropped."""
    return df.filter(F.col(column).contains(text))


def attribute_flags(
    df: DataFrame,
    names: Iterable[str] = ATTRIBUTES,
    mode: str = "presence",
    keep_helpers: bool = False,
) -> DataFrame:
    """Add one boolean column per attribute, never NULL.

    ``mode="presence"`` (the default) sets a flag when the attribute is present, whatever its
    text: ``"False"``, ``"None"`` and ``""`` all give true. ``mode="value"`` sets it only for
    ``True`` or ``true``, and for WiFi, after removing one ``u'…'`` or ``'…'``, for ``free`` or
    ``true``. With ``keep_helpers`` the attributes also come as JSON text and as a parsed
    struct (``attributesAsJSON``, ``attributesParsed``), as the staged layout keeps them.
    """
    names = list(names)
    attrs = F.col("attributes")
    flags = {}
    for n in names:
        field = attrs.getField(n)
        if mode == "presence":
            flags[n] = present(field)
        elif mode == "value":
            if n == "WiFi":
                flags[n] = token_to_bool(unquote_python_literal(field), WIFI_YES_TOKENS)
            else:
                flags[n] = token_to_bool(field, YES_TOKENS)
        else:
            raise ValueError(f"unknown mode {mode!r}; use 'presence' or 'value'")
    if keep_helpers:
        as_json = F.to_json(attrs)
        parsed_schema = ", ".join(f"`{n}` string" for n in names)
        helpers = {"attributesAsJSON": as_json, "attributesParsed": F.from_json(as_json, parsed_schema)}
        df = derive(df, helpers)
    return derive(df, flags)


def ambience_flags(
    df: DataFrame,
    names: Iterable[str] = AMBIENCES,
    none_as_null: bool = False,
    keep_helpers: bool = False,
) -> DataFrame:
    """Parse ``attributes.Ambience`` into one boolean column per key, never NULL.

    A flag is true exactly when its key maps to true. Text that does not parse as a JSON object
    of booleans after rewriting (NULL, ``None``, ``u'…'`` keys, a ``None`` value) gives all
    false; ``none_as_null`` reads ``None`` values as null so one of them no longer blanks the
    record. The map is parsed once and shared by all flags. ``keep_helpers`` keeps the
    intermediate ``AmbienceASStr``, ``AmbienceASJson`` and ``AmbienceMap`` columns.
    """
    text = F.col("attributes").getField("Ambience")
    parsed = parse_flag_map(text, none_as_null=none_as_null)
    if keep_helpers:
        df = derive(
            df,
            {
                "AmbienceASStr": text,
                "AmbienceASJson": python_dict_to_json(text, none_as_null=none_as_null),
                "AmbienceMap": parsed,
            },
        )
        parsed = F.col("AmbienceMap")
    return derive(df, {n: map_flag(parsed, n) for n in names})


def finalize_restaurants(df: DataFrame) -> DataFrame:
    """Drop the listing and helper columns and rename ``state`` to ``etat``.

    Any other column passes through, in place.
    """
    out = drop_columns(df, LISTING_COLUMNS_DROPPED + HELPER_COLUMNS)
    return rename_columns(out, {"state": "etat"})


def restaurant_table(
    businesses: DataFrame,
    attribute_mode: str = "presence",
    none_as_null: bool = False,
    term: str = RESTAURANT_TERM,
) -> DataFrame:
    """Businesses to the final restaurant table, in one narrow plan with no shuffle."""
    return (
        businesses.transform(filter_category, term=term)
        .transform(attribute_flags, mode=attribute_mode)
        .transform(ambience_flags, none_as_null=none_as_null)
        .transform(finalize_restaurants)
    )
