"""Star-schema operators: dimension rows, per-business counts and keyed updates of the fact table.

Scale notes. Every join here is an equi-join on ``business_id`` that Spark plans as a
sort-merge join, or as a broadcast hash join when adaptive execution measures one side below
the broadcast threshold at run time; nothing forces a broadcast, because both sides grow with
the number of businesses. Counts are aggregated before they are joined, and Spark's partial
(map-side) aggregation collapses a hot business to one row per input split before the shuffle,
so a business holding a third of all check-ins or tips costs one row per task, not one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuemart.functions import count_tokens, first_chars

KEY = "business_id"
ID_LENGTH = 22


def join_on_key(left: DataFrame, right: DataFrame, how: str = "inner", key: str = KEY) -> DataFrame:
    """Equi-join on ``key``, keeping one key column; NULL keys never match."""
    return left.join(right, on=[key], how=how)


def matched_rows(
    fact: DataFrame,
    restaurants: DataFrame,
    fact_columns: Sequence[str],
    restaurant_columns: Sequence[str],
    key: str = KEY,
) -> DataFrame:
    """Distinct ``fact_columns`` and ``restaurant_columns`` of fact rows matched to restaurants.

    Each side is reduced to its distinct projected rows before the join. That gives the same
    distinct result as joining first, since repeated rows only multiply pairs, and it bounds the
    join: a business repeated many times on either side meets the other side once per distinct
    value instead of once per pair.
    """
    f = fact.select(key, *fact_columns).where(F.col(key).isNotNull()).distinct()
    r = restaurants.select(key, *restaurant_columns).where(F.col(key).isNotNull()).distinct()
    return f.join(r, on=[key], how="inner")


def checkin_counts(checkins: DataFrame, out: str = "nbchekin_temp", key: str = KEY) -> DataFrame:
    """Check-in tokens per business: the sum of ``1 + commas`` over non-NULL date lists.

    Tokens are counted, not parsed: ``""`` counts 1 and ``"a,"`` counts 2. A NULL key is a group
    of its own, and a business whose lists are all NULL has no row.
    """
    return (
        checkins.select(key, "date")
        .where(F.col("date").isNotNull())
        .groupBy(key)
        .agg(F.sum(count_tokens("date")).alias(out))
    )


def tip_key(column: str = KEY, n: int = ID_LENGTH) -> Column:
    """The tip's business id cut to its first ``n`` characters, so suffixed copies join the id."""
    return first_chars(column, n)


def tip_counts(tips: DataFrame, out: str = "nbTip_temp", key: str = KEY, n: int = ID_LENGTH) -> DataFrame:
    """Tips per business id cut to ``n`` characters; the NULL id forms no row.

    Shorter ids are not validated and form their own groups.
    """
    return (
        tips.select(tip_key(key, n).alias(key))
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(out))
    )


def count_non_null(df: DataFrame, key: str, column: str, out: str) -> DataFrame:
    """Per ``key`` (NULL is a group), the number of rows whose ``column`` is not NULL."""
    return df.groupBy(key).agg(F.count(column).alias(out))


def count_rows(df: DataFrame, key: str, out: str) -> DataFrame:
    """Per ``key`` (NULL is a group), the number of rows, repeats included."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def attach_counts(fact: DataFrame, counts: DataFrame, key: str = KEY) -> DataFrame:
    """Every fact row once, with the count columns of its key; NULL when there is none.

    ``counts`` must be unique by ``key``, as an aggregate is. Counts for keys absent from the
    fact add no rows.
    """
    extra = [c for c in counts.columns if c != key]
    joined = fact.join(_own_shuffle(counts, [key]), on=[key], how="left")
    return joined.select(*fact.columns, *extra)


def _own_shuffle(aggregated: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The same rows with text keys derived anew, so that a join shuffles them once more.

    An aggregate that is joined in the stage that computes it keeps Spark from splitting the other
    side's hot keys; the extra shuffle moves one small row per key.
    """
    text = {c for c, kind in aggregated.dtypes if kind == "string"}
    return aggregated.withColumns({k: F.concat(F.col(k), F.lit("")) for k in keys if k in text})


def update_by_key(
    target: DataFrame,
    updates: DataFrame,
    columns: Iterable[str],
    keys: Sequence[str] = (KEY,),
    matched_column: str | None = None,
) -> DataFrame:
    """Overwrite ``columns`` of target rows whose keys match an update row.

    Never inserts or deletes: unmatched target rows, rows with a NULL key and update rows that
    match nothing leave the target as it was. A match marker, not ``coalesce``, decides, so an
    update value of NULL still overwrites. ``updates`` must be unique by ``keys``. ``matched_column`` names an extra
    boolean output column telling which rows were updated.
    """
    columns = list(columns)
    keys = list(keys)
    marker = "__venuemart_matched"
    staged = updates.select(
        *keys, *[F.col(c).alias(f"__new_{c}") for c in columns], F.lit(True).alias(marker)
    )
    joined = target.join(_own_shuffle(staged, keys), on=keys, how="left")
    matched = F.col(marker).isNotNull()
    out = [
        F.when(matched, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in target.columns
    ]
    if matched_column:
        out.append(matched.alias(matched_column))
    return joined.select(*out)


def new_measure(fact: DataFrame, counts: DataFrame, count_column: str, measure: str, key: str = KEY) -> DataFrame:
    """The value each fact key gets in a refresh: its count, or 0 when it has none.

    One row per distinct non-NULL fact key, with columns ``key`` and ``measure``; this is what a
    refresh stages before applying it.
    """
    keys = fact.select(key).where(F.col(key).isNotNull()).distinct()
    joined = keys.join(counts.select(key, count_column), on=[key], how="left")
    return joined.select(key, F.coalesce(F.col(count_column), F.lit(0)).cast("bigint").alias(measure))


def new_measures(fact: DataFrame, measures: Sequence[tuple[DataFrame, str, str]], key: str = KEY) -> DataFrame:
    """Like :func:`new_measure` for several measures at once, in one row per fact key.

    ``measures`` holds ``(counts, count_column, measure)`` triples; each measure is its count
    or 0. The fact keys are deduplicated once and every count joins them by key.
    """
    out = fact.select(key).where(F.col(key).isNotNull()).distinct()
    values = []
    for counts, count_column, measure in measures:
        out = out.join(counts.select(key, F.col(count_column).alias(f"__{measure}")), on=[key], how="left")
        values.append(F.coalesce(F.col(f"__{measure}"), F.lit(0)).cast("bigint").alias(measure))
    return out.select(key, *values)


def null_default(df: DataFrame, column: str, value: object = 0) -> DataFrame:
    """``column`` with NULL replaced by ``value``; other values and the type are unchanged."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(df.schema[column].dataType)))
