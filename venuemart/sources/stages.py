"""Stages: the output of one job step, written to a location so a later step or run can resume.

A stage is written in overwrite mode, which replaces whatever an earlier run left at the
location and creates it when missing, and read back with the step's declared schema, so types,
all-NULL columns and map columns survive the round trip. Every part file of the location is
read. Parts are written in parallel; one file is an option for small outputs only, since it
funnels the whole step through one task.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

FORMATS = ("parquet", "json")


class StageMissing(Exception):
    """A step's input stage is absent or holds no rows."""


def write_stage(df: DataFrame, location: str, format: str = "parquet", single_file: bool = False, rows_per_file: int = 0) -> None:
    """Replace the stage at ``location`` with the rows of ``df``, in files of at most ``rows_per_file`` rows if set."""
    if format not in FORMATS:
        raise ValueError(f"unknown stage format {format!r}")
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).format(format).save(location)


def read_stage(
    spark: SparkSession,
    location: str,
    schema: T.StructType,
    format: str = "parquet",
    check_empty: bool = True,
) -> DataFrame | None:
    """The stage at ``location`` with ``schema``, or ``None`` when it is missing or empty.

    Checking for rows runs a small job that stops at the first row; ``check_empty=False``
    skips it and returns an empty stage as an empty DataFrame.
    """
    try:
        df = spark.read.schema(schema).format(format).load(location)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise
    if check_empty and df.isEmpty():
        return None
    return df


def require_stage(spark: SparkSession, location: str, schema: T.StructType, format: str = "parquet") -> DataFrame:
    """The stage at ``location``; raise :class:`StageMissing` when it is missing or empty."""
    df = read_stage(spark, location, schema, format=format)
    if df is None:
        raise StageMissing(f"stage {location} is missing or empty")
    return df
