"""Boolean flags from dirty attribute text.

Listing attributes arrive as text (``True``, ``False``, ``None``, ``""``, ``u'free'``) and the
Ambience attribute as a Python dict literal. These expressions turn them into booleans that are
never NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuemart.functions.text import ColumnOrName, _col, python_dict_to_json

# Map type that a dict of flags is parsed into.
FLAG_MAP_TYPE = "map<string,boolean>"

# Attribute values that mean yes when flags are read by value.
YES_TOKENS = ("True", "true")
# WiFi values that mean yes when flags are read by value, after unquoting.
WIFI_YES_TOKENS = ("free", "true")


def present(c: ColumnOrName) -> Column:
    """True when the value is not NULL, whatever it says; never NULL."""
    return _col(c).isNotNull()


def token_to_bool(c: ColumnOrName, tokens: Iterable[str]) -> Column:
    """True when the value is one of ``tokens`` (exact, case-sensitive), else false; never NULL."""
    return F.coalesce(_col(c).isin(*list(tokens)), F.lit(False))


def unquote_python_literal(c: ColumnOrName) -> Column:
    """Remove one surrounding ``u'…'`` or ``'…'``; other text is unchanged."""
    return F.regexp_replace(_col(c), r"(?s)^u?'(.*)'$", "$1")


def parse_flag_map(c: ColumnOrName, none_as_null: bool = False) -> Column:
    """Parse a Python dict literal of booleans into ``map<string,boolean>``.

    The map is NULL when the text is NULL or is not a JSON object whose values are all true,
    false or null after rewriting (a ``None`` value, a ``1``, a ``u'…'`` key, the text ``None``).
    The text is read as the only element of a JSON array, since a lone object may be followed by
    anything.
    """
    text = F.concat(F.lit("["), python_dict_to_json(c, none_as_null=none_as_null), F.lit("]"))
    maps = F.from_json(text, f"array<{FLAG_MAP_TYPE}>")
    return F.when(F.size(maps) == 1, maps[0])


def map_flag(m: ColumnOrName, key: str) -> Column:
    """True exactly when ``key`` maps to true; false when absent, null, or the map is NULL."""
    return F.coalesce(_col(m).getItem(key), F.lit(False))


def yes_when_text(c: ColumnOrName, text: str = "true") -> Column:
    """The text ``true`` when the value is not NULL, else ``false``; never NULL."""
    return F.when(_col(c).isNotNull(), F.lit(text)).otherwise(F.lit("false"))
