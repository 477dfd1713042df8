"""Building the warehouse from nothing, bringing one up to date, and checking it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuemart.operators.star import checkin_counts, join_on_key, matched_rows, tip_counts
from venuemart.plans.star_load import DIMENSIONS
from venuemart.schemas import AMBIENCE_DIM_COLUMNS, ATTRIBUTES_DIM_COLUMNS
from venuemart.sources.tables import null_safe_anti_join

FACT_KEYS = ["geography_id", "ambience_id", "attributes_id"]


def _flag_key(flags: list[str]):
    """A number that has one bit per flag, so equal flags have equal keys and no others do."""
    return reduce(lambda a, b: a + b, (F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(flags))).cast("bigint")


def build_warehouse(tables, restaurants: DataFrame, checkins: DataFrame, tips: DataFrame) -> DataFrame:
    """Write ``fact`` and its dimensions with new keys; return fact joined to the dimensions.

    ``restaurants`` are final restaurants; a repeated listing counts once. Keys of flags are made from
    the flags. Places are numbered when their table is written, and fact takes the numbers from there.
    """
    places = restaurants.select("etat", "city").distinct()
    tables.overwrite(places.select(F.monotonically_increasing_id().alias("geography_id"), "etat", "city"), "dim_geographie")
    place = tables.read("dim_geographie").withColumnsRenamed({"etat": "_etat", "city": "_city"})
    keyed = (
        restaurants.dropDuplicates(["business_id"])
        .withColumn("ambience_id", _flag_key(AMBIENCE_DIM_COLUMNS[1:]))
        .withColumn("attributes_id", _flag_key(ATTRIBUTES_DIM_COLUMNS[1:]))
    )
    for name, columns in (("dim_ambience", AMBIENCE_DIM_COLUMNS), ("dim_attributes", ATTRIBUTES_DIM_COLUMNS)):
        tables.overwrite(keyed.select(columns).distinct(), name)
    located = keyed.join(place, F.col("etat").eqNullSafe(F.col("_etat")) & F.col("city").eqNullSafe(F.col("_city")))
    return _write_fact(tables, located, checkins, tips)


def _write_fact(tables, keyed: DataFrame, checkins: DataFrame, tips: DataFrame) -> DataFrame:
    """Write ``fact`` from restaurants with their three keys; return it joined to its dimensions."""
    counted = join_on_key(join_on_key(keyed, checkin_counts(checkins, "nbchekin"), "left"), tip_counts(tips, "nbtip"), "left")
    tables.overwrite(counted.select("business_id", *FACT_KEYS, "nbchekin", "nbtip").fillna(0, ["nbchekin", "nbtip"]), "fact")
    return reduce(lambda rows, name: rows.join(tables.read(name), DIMENSIONS[name][0]), DIMENSIONS, tables.read("fact"))


def with_key(rows: DataFrame, dimension: DataFrame, columns: list[str], out: str) -> DataFrame:
    """``rows`` with the key that the dimension has for their values, as ``out``; NULL if it has none.

    ``columns`` are the dimension's key and values. NULL equals NULL.
    """
    own, *values = columns
    known = dimension.select(F.col(own).alias("_own"), *(F.col(c).alias(f"_{c}") for c in values))
    same = reduce(lambda a, c: a & F.col(c).eqNullSafe(F.col(f"_{c}")), values, F.lit(True))
    return rows.join(known, same, "left").select(*(c for c in rows.columns if c != out), F.col("_own").alias(out))


def update_warehouse(tables, restaurants: DataFrame, checkins: DataFrame, tips: DataFrame) -> DataFrame:
    """Bring an existing warehouse up to date with today's exports; return fact joined to its dimensions.

    Places, ambiences and attribute sets that a dimension knows keep their keys, whatever gave them. New
    ones are appended with keys above all others. Fact then holds today's restaurants with current counts.
    An update that was cut off can be repeated, and the same exports applied again change nothing.
    """
    keyed = restaurants.dropDuplicates(["business_id"])
    for name, columns in DIMENSIONS.items():
        own, *values = columns
        known = tables.read(name)
        highest = known.agg(F.max(own)).first()[0]
        first = 0 if highest is None else highest + 1
        new = null_safe_anti_join(restaurants.select(values).distinct(), known, values)
        tables.append(new.select((F.monotonically_increasing_id() + first).alias(own), *values), name)
        keyed = with_key(keyed, tables.read(name), columns, own)
    return _write_fact(tables, keyed, checkins, tips)


def audit_warehouse(fact: DataFrame, restaurants: DataFrame, businesses: DataFrame, checkins: DataFrame, tips: DataFrame) -> DataFrame:
    """One row (``problem``, ``key``, ``rows``) for each fault of the warehouse; nothing is changed.

    ``orphan``: fact rows of an unknown business. ``repeated``: several fact rows of one business.
    ``missing``: a restaurant without fact row. ``geography``, ``ambience``, ``attributes``: a key that
    stands for several dimension rows. ``stale_…``: fact rows whose count isn't that of the events.
    ``lost_…``: events of a business without fact row.
    """
    key, rows = F.col("business_id").alias("key"), F.col("rows")
    found = lambda df, problem: df.select(F.lit(problem).alias("problem"), key, rows.cast("bigint").alias("rows"))
    facts = fact.groupBy("business_id").agg(F.count(F.lit(1)).alias("rows"))
    unlisted = facts.join(businesses.select("business_id").distinct(), "business_id", "left_anti")
    missing = restaurants.select("business_id").distinct().join(facts, "business_id", "left_anti")
    problems = [
        found(unlisted, "orphan"),
        found(facts.where("business_id IS NOT NULL AND rows > 1"), "repeated"),
        found(missing.withColumn("rows", F.lit(0)), "missing"),
    ]
    for events, measure, counts in (
        ("checkins", "nbchekin", checkin_counts(checkins, "events")),
        ("tips", "nbtip", tip_counts(tips, "events")),
    ):
        held = fact.where("business_id IS NOT NULL").groupBy("business_id", measure).agg(F.count(F.lit(1)).alias("rows"))
        right = F.col(measure).eqNullSafe(F.coalesce("events", F.lit(0)))
        stale = join_on_key(held, counts, "left").where(~right).groupBy("business_id").agg(F.sum("rows").alias("rows"))
        lost = counts.join(facts, "business_id", "left_anti").withColumnRenamed("events", "rows")
        problems += [found(stale, f"stale_{events}"), found(lost, f"lost_{events}")]
    for own, *values in DIMENSIONS.values():
        dimension = matched_rows(fact, restaurants, [own], values).select(own, *values).distinct()
        repeated = dimension.where(F.col(own).isNotNull()).groupBy(F.col(own).cast("string").alias("business_id"))
        problems.append(found(repeated.agg(F.count(F.lit(1)).alias("rows")).where("rows > 1"), own.removesuffix("_id")))
    return reduce(DataFrame.unionByName, problems)
