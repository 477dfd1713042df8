"""Loading the star schema: dimensions from the final restaurants, then count refreshes of fact.

* Dimensions: fact rows matched to final restaurants by ``business_id``, projected to each
  dimension's columns, distinct, appended. The three dimensions share one join.
* Refreshes: check-in and tip counts per business, staged as ``temp_nbchekin`` and
  ``temp_nbtip`` (key and new value only), or both in ``temp_counts``, and applied to fact by
  key. A fact row with a key gets its count or 0; a row with a NULL key keeps its old value;
  nothing is inserted or deleted, and running a refresh twice gives the same fact.

The jobs take a table store (:mod:`venuemart.sources.tables`), so the same code loads a Parquet
warehouse or a database.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from venuemart.operators.star import checkin_counts, matched_rows, new_measure, new_measures, tip_counts
from venuemart.schemas import AMBIENCE_DIM_COLUMNS, ATTRIBUTES_DIM_COLUMNS, GEOGRAPHY_COLUMNS

# Dimension tables and their columns, key first.
DIMENSIONS = {
    "dim_geographie": GEOGRAPHY_COLUMNS,
    "dim_ambience": AMBIENCE_DIM_COLUMNS,
    "dim_attributes": ATTRIBUTES_DIM_COLUMNS,
}


def load_dimensions(
    tables,
    fact: DataFrame,
    restaurants: DataFrame,
    names=tuple(DIMENSIONS),
    skip_existing: bool = False,
) -> dict[str, DataFrame]:
    """Append the distinct rows of each named dimension; return each table read back.

    One join of fact keys to restaurant values feeds all dimensions; it is kept in memory and
    on disk while the dimensions are written, then released. With ``skip_existing`` rows the
    table already holds are not appended again.
    """
    columns = {n: DIMENSIONS[n] for n in names}
    wanted = [c for n in columns.values() for c in n]
    fact_columns = sorted({c for c in wanted if c in fact.columns and c != "business_id"})
    restaurant_columns = sorted({c for c in wanted if c not in fact_columns})
    matched = matched_rows(fact, restaurants, fact_columns, restaurant_columns)
    if len(columns) > 1:
        matched = matched.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, cols in columns.items():
            tables.append(matched.select(*cols).distinct(), name, skip_existing=skip_existing)
    finally:
        matched.unpersist()
    return {name: tables.read(name) for name in columns}


def refresh_from_counts(
    tables, counts: DataFrame, count_column: str, measure: str, staging: str, fact: str = "fact"
) -> int:
    """Stage each fact key's new ``measure`` (its count or 0) and apply it to ``fact``.

    Returns the number of fact rows updated, which is the number with a non-NULL key.
    """
    staged = new_measure(tables.read(fact), counts, count_column, measure)
    tables.overwrite(staged, staging)
    return tables.apply_staged(fact, staging, [measure], ["business_id"])


def refresh_checkins(tables, checkins: DataFrame, fact: str = "fact") -> int:
    """Set ``fact.nbchekin`` to each business's check-in token count, or 0."""
    counts = checkin_counts(checkins)
    return refresh_from_counts(tables, counts, "nbchekin_temp", "nbchekin", "temp_nbchekin", fact)


def refresh_tips(tables, tips: DataFrame, fact: str = "fact") -> int:
    """Set ``fact.nbtip`` to each business's tip count (ids cut to 22 characters), or 0."""
    counts = tip_counts(tips)
    return refresh_from_counts(tables, counts, "nbTip_temp", "nbtip", "temp_nbtip", fact)


def refresh_all_counts(tables, checkins: DataFrame, tips: DataFrame, fact: str = "fact") -> int:
    """Refresh ``nbchekin`` and ``nbtip`` together: one staged table, one rewrite of ``fact``.

    Gives the same fact as :func:`refresh_checkins` followed by :func:`refresh_tips`.
    """
    staged = new_measures(
        tables.read(fact),
        [(checkin_counts(checkins), "nbchekin_temp", "nbchekin"), (tip_counts(tips), "nbTip_temp", "nbtip")],
    )
    tables.overwrite(staged, "temp_counts")
    return tables.apply_staged(fact, "temp_counts", ["nbchekin", "nbtip"], ["business_id"])


def star_schema_load(
    tables,
    restaurant_job,
    businesses: DataFrame,
    checkins: DataFrame,
    tips: DataFrame,
    skip_existing: bool = False,
) -> DataFrame:
    """End to end: final restaurants, the three dimensions, then both refreshes of fact.

    The dimensions are loaded before the refreshes and use only fact's keys. Both counts are
    applied in one keyed update, so fact is rewritten once. Without any restaurant the dimensions get
    no rows and the counts are refreshed all the same. Returns fact read back.
    """
    final = restaurant_job.run(businesses)
    if final is not None:
        load_dimensions(tables, tables.read("fact"), final, skip_existing=skip_existing)
    refresh_all_counts(tables, checkins, tips)
    return tables.read("fact")
