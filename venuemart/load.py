"""The whole load as one program: from the raw exports to the warehouse.

    spark-submit --conf spark.checkpoint.dir=<shared folder> venuemart/load.py EXPORTS WAREHOUSE STAGES

EXPORTS holds ``businesses.json``, ``checkins.json``, ``members.json`` and ``reviews.json`` (JSON lines)
and ``tips.csv`` (with a header), each a file or a folder of files. WAREHOUSE holds the tables, of which
``fact`` must be there. STAGES takes the stages of the restaurant table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from venuemart.plans.restaurants import RestaurantJob
from venuemart.plans.star_load import star_schema_load
from venuemart.plans.users import publish_user_tables
from venuemart.schemas import TABLES
from venuemart.sources.files import read_csv, read_json
from venuemart.sources.tables import FolderTables


def read_exports(spark: SparkSession, exports: str) -> dict[str, DataFrame]:
    """Every export by name; one that is missing raises an error."""
    names = ("businesses", "checkins", "members", "reviews")
    found = {n: read_json(spark, f"{exports}/{n}.json", schema=TABLES[n]) for n in names}
    found["tips"] = read_csv(spark, f"{exports}/tips.csv", schema=TABLES["tips"], multiline=True, escape='"')
    return found


def load_exports(spark: SparkSession, exports: str, tables, stages: str) -> DataFrame:
    """Loads the dimensions and the member tables and refreshes the counts of ``fact``; returns it.

    All exports are found before anything is written. A second run gives the same tables.
    """
    found = read_exports(spark, exports)
    job = RestaurantJob(spark, stages)
    fact = star_schema_load(tables, job, found["businesses"], found["checkins"], found["tips"], skip_existing=True)
    publish_user_tables(tables, found["members"], found["reviews"])
    return fact


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    for name in ("exports", "warehouse", "stages"):
        parser.add_argument(name)
    given = parser.parse_args()
    spark = SparkSession.builder.appName("venuemart-load").getOrCreate()
    load_exports(spark, given.exports, FolderTables(spark, given.warehouse), given.stages)
    spark.stop()


if __name__ == "__main__":
    main()
