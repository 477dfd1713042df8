"""Job queries: the staged restaurant job, dimension loads and user-table publishing.

Each runs the job against a fresh run folder below the cluster's shared folder
(``spark.checkpoint.dir``), writing its stages and tables there, and returns what it wrote,
read back. ``*_SQL`` constants state the expected table contents in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuemart.operators.business import restaurant_table
from venuemart.operators.columns import flatten_structs
from venuemart.plans.restaurants import RestaurantJob
from venuemart.plans.star_load import load_dimensions
from venuemart.plans.users import publish_user_tables
from venuemart.queries.business import FILTER_RESTAURANTS_SQL, FINAL_RESTAURANTS_SQL
from venuemart.queries.users import (
    ELITE_YEARS_SQL,
    FRIEND_EDGES_SQL,
    NORMALIZE_REVIEWS_SQL,
    NORMALIZE_USERS_SQL,
)
from venuemart.runtime import new_run_folder
from venuemart.schemas import AMBIENCE_DIM_COLUMNS, ATTRIBUTES_DIM_COLUMNS, GEOGRAPHY_COLUMNS
from venuemart.sources.files import read_table
from venuemart.sources.tables import FolderTables


def restaurant_filter_entry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the restaurants and write them as the restaurants_filtered stage; return the stage."""
    job = RestaurantJob(spark, new_run_folder(spark, "restaurant-stages"))
    return flatten_structs(job.filter_step(read_table(spark, sf_dir, "businesses")), ["attributes", "hours"])


RESTAURANT_FILTER_ENTRY_SQL = FILTER_RESTAURANTS_SQL


def restaurant_table_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Businesses to the final restaurant table through all four stages; the final stage."""
    job = RestaurantJob(spark, new_run_folder(spark, "restaurant-stages"))
    final = job.run(read_table(spark, sf_dir, "businesses"))
    if final is None:
        return spark.createDataFrame([], job.schema("final"))
    return final


RESTAURANT_TABLE_JOB_SQL = FINAL_RESTAURANTS_SQL


def _dimension_load(spark: SparkSession, sf_dir: str, name: str, runs: int = 1, skip_existing: bool = False) -> DataFrame:
    run = new_run_folder(spark, "star")
    final = restaurant_table(read_table(spark, sf_dir, "businesses"))
    tables = FolderTables(spark, f"{run}/warehouse")
    fact = read_table(spark, sf_dir, "fact")
    for _ in range(runs):
        load_dimensions(tables, fact, final, names=[name], skip_existing=skip_existing)
    return tables.read(name)


def dim_geography_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the distinct geography rows of fact rows matched to restaurants; the table."""
    return _dimension_load(spark, sf_dir, "dim_geographie")


def _dimension_sql(columns: list[str]) -> str:
    return f"""
WITH final AS ({FINAL_RESTAURANTS_SQL})
SELECT DISTINCT {", ".join(columns)}
FROM fact JOIN final USING (business_id)
"""


DIM_GEOGRAPHY_LOAD_SQL = _dimension_sql(GEOGRAPHY_COLUMNS)


def dim_ambience_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the distinct ambience rows of fact rows matched to restaurants; the table."""
    return _dimension_load(spark, sf_dir, "dim_ambience")


DIM_AMBIENCE_LOAD_SQL = _dimension_sql(AMBIENCE_DIM_COLUMNS)


def dim_attributes_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the distinct attribute rows of fact rows matched to restaurants; the table."""
    return _dimension_load(spark, sf_dir, "dim_attributes")


DIM_ATTRIBUTES_LOAD_SQL = _dimension_sql(ATTRIBUTES_DIM_COLUMNS)


def dimension_reload_skip_existing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The geography load run twice, skipping rows already present; each row once."""
    return _dimension_load(spark, sf_dir, "dim_geographie", runs=2, skip_existing=True)


DIMENSION_RELOAD_SKIP_EXISTING_SQL = DIM_GEOGRAPHY_LOAD_SQL


def user_tables_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite the user, friend, elite and review tables in one schema; their row counts."""
    tables = FolderTables(spark, f"{new_run_folder(spark, 'users')}/warehouse", schema="members")
    return publish_user_tables(tables, read_table(spark, sf_dir, "members"), read_table(spark, sf_dir, "reviews"))


USER_TABLES_PUBLISH_SQL = f"""
SELECT 'user' AS "table", count(*) AS rows FROM ({NORMALIZE_USERS_SQL})
UNION ALL SELECT 'friend', count(*) FROM ({FRIEND_EDGES_SQL})
UNION ALL SELECT 'elite', count(*) FROM ({ELITE_YEARS_SQL})
UNION ALL SELECT 'review', count(*) FROM ({NORMALIZE_REVIEWS_SQL})
"""
