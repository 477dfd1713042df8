"""Delimited lists stored in one text column, turned into one row per piece."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_list(df: DataFrame, column: str, out: str, pattern: str = ",") -> DataFrame:
    """Add ``out``: ``column`` split at the regular expression ``pattern``.

    Pieces are kept in order and untrimmed, empty pieces included, so joining them back with
    the separator gives the original text. NULL gives NULL.
    """
    return df.withColumn(out, F.split(F.col(column), pattern, -1))


def explode_list(
    df: DataFrame,
    column: str,
    out: str | None = None,
    pattern: str = ",",
    trim: bool = False,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per piece of ``column`` split at ``pattern``.

    Pieces are untrimmed unless ``trim`` is set (leading and trailing whitespace removed) and
    never deduplicated; ``""`` gives one empty
    piece and a trailing separator a final empty piece. A NULL list gives no row. ``keep`` names
    the columns carried to each row (default: all but ``column``).
    """
    out = column if out is None else out
    keep = [c for c in df.columns if c != column] if keep is None else keep
    piece = F.explode(F.split(F.col(column), pattern, -1))
    exploded = df.select(*keep, piece.alias(out))
    if trim:
        exploded = exploded.withColumn(out, F.regexp_replace(F.col(out), r"^\s+|\s+$", ""))
    return exploded
