"""Bounded labelled samples to train models on, and shared column helpers of the operators."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of the id's text, modulo ``modulus``; NULL for a NULL id."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(modulus))


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    rows: int,
    chars: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> pd.DataFrame:
    """At most ``rows`` labelled texts as a pandas frame with columns ``text`` and ``label``.

    Rows are taken in the order of a hash of their id, so the choice is the same on every run.
    A text longer than ``chars`` gives a passage of that length that starts at a position taken
    from the same hash, which bounds what reaches the driver at ``rows * chars`` characters.
    Ids with a NULL or contradicting label and NULL texts are left out; a repeated id counts once.
    """
    one = F.col(label)
    ids = (
        labels.where(F.col(id_column).isNotNull() & one.isNotNull())
        .groupBy(F.col(id_column).alias("_id"))
        .agg(F.min(one).alias("label"), F.max(one).alias("_most"))
        .where(F.col("label") == F.col("_most"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(rows)
        .select("_id", "label")
    )
    text = F.col(text_column)
    start = F.pmod(F.xxhash64(id_column), F.greatest(F.length(text) - chars + 1, F.lit(1))).cast("int") + 1
    return (
        docs.where(text.isNotNull())
        .select(F.col(id_column).alias("_id"), F.substring(text, start, F.lit(chars)).alias("text"))
        .join(F.broadcast(ids), "_id")  # at most `rows` ids
        .groupBy("_id", "label")
        .agg(F.min("text").alias("text"))
        .orderBy(F.xxhash64("_id"), "_id")
        .select("text", "label")
        .toPandas()
    )
