"""String expressions: case, cutting, measuring, and rewriting Python literals towards JSON.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(c: ColumnOrName) -> Column:
    """Every character lower-cased, Unicode included; NULL stays NULL."""
    return F.lower(_col(c))


def first_chars(c: ColumnOrName, n: int = 22) -> Column:
    """The first ``n`` characters; shorter values are unchanged and NULL stays NULL."""
    return F.substring(_col(c), 1, n)


def char_length(c: ColumnOrName) -> Column:
    """Length in characters (not bytes); NULL gives NULL."""
    return F.length(_col(c))


def python_dict_to_json(c: ColumnOrName, none_as_null: bool = False) -> Column:
    """Rewrite a Python dict literal such as ``{'casual': True}`` into JSON text.

    Every ``'`` becomes ``"``, then the whole words ``False`` and ``True`` become ``false`` and
    ``true``. ``None`` is left alone unless ``none_as_null`` is set, so by default a single
    ``None`` value keeps the text from parsing as a JSON object of booleans.
    """
    text = F.regexp_replace(_col(c), "'", '"')
    text = F.regexp_replace(text, r"(?U)\bFalse\b", "false")
    text = F.regexp_replace(text, r"(?U)\bTrue\b", "true")
    if none_as_null:
        text = F.regexp_replace(text, r"(?U)\bNone\b", "null")
    return text


def count_tokens(c: ColumnOrName, separator: str = ",") -> Column:
    """Number of pieces a split at ``separator`` would give: one more than the separators.

    Counting separators avoids building an array for lists of many thousands of tokens.
    Whitespace after a separator does not change the count, so this equals the size of a split
    at ``,`` as well as at ``,\\s*``. NULL gives NULL.
    """
    c = _col(c)
    separators = F.length(c) - F.length(F.replace(c, F.lit(separator), F.lit("")))
    return (F.lit(1) + separators).cast("bigint")
