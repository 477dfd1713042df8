"""File readers and writers for the raw exports: Parquet, JSON lines and CSV.

Readers take a declared schema, so no inference job runs and the plan's types are fixed before
any file is opened. Inference stays available for exploring an unknown export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from venuemart.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Location of an exported table: ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an exported Parquet table by name with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_json(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read JSON lines (one object per line) from a file, folder or list of them.

    With a ``schema`` fields absent from a record read as NULL and extra fields are ignored;
    without one the schema is inferred, which costs a pass over the data.
    """
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | str | None = None,
    header: bool = True,
    multiline: bool = False,
    escape: str | None = None,
    infer_schema: bool = False,
) -> DataFrame:
    """Read CSV with a header row.

    ``multiline`` keeps a quoted line break inside its record; without it, which is Spark's
    default, such a record splits in two. ``escape`` sets the character that escapes a quote
    inside a quoted field (``"`` for files that double their quotes). A declared ``schema``
    wins over ``infer_schema``.
    """
    reader = spark.read.option("header", header).option("multiLine", multiline)
    if escape is not None:
        reader = reader.option("escape", escape)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    return reader.csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int = 0) -> None:
    """Write JSON lines; NULL fields are left out of each object.

    A partition gives one file, or several of at most ``rows_per_file`` rows.
    """
    df.write.mode(mode).option("maxRecordsPerFile", rows_per_file).json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int = 0) -> None:
    """Write CSV with a header; every field quoted, inner quotes doubled, spaces kept.

    A partition gives one file, or several of at most ``rows_per_file`` rows.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", rows_per_file)
        .csv(path)
    )
