"""Column-level transforms shared by every job: project, derive, drop, rename, flatten, fill.

Each is a function from DataFrame to DataFrame that adds a single projection to the plan, so a
chain of them collapses into one ``Project`` and stays inside one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def resolve_name(df: DataFrame, name: str) -> str:
    """The existing column that ``name`` refers to, matched case-insensitively, else ``name``."""
    lowered = name.lower()
    for existing in df.columns:
        if existing.lower() == lowered:
            return existing
    return name


def project(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*[F.col(n) for n in names])


def derive(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns in one projection.

    A target name that matches an existing column case-insensitively replaces that column and
    keeps its spelling, so deriving ``CATEGORIES`` replaces ``categories``.
    """
    return df.withColumns({resolve_name(df, n): c for n, c in columns.items()})


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove the named columns; names that do not exist are ignored."""
    return df.drop(*list(names))


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns; a name that does not exist is ignored."""
    return df.withColumnsRenamed(dict(renames))


def nested_field(df: DataFrame, struct: str, field: str, alias: str) -> DataFrame:
    """Add ``alias`` holding ``struct.field``; a NULL struct or field gives NULL."""
    return df.withColumn(alias, F.col(struct).getField(field))


def flatten_struct(df: DataFrame, struct: str, prefix: str | None = None) -> DataFrame:
    """Replace a struct column by one column per field, named ``<prefix>_<field>``, in place.

    The fields keep their position among the other columns. A NULL struct gives NULL fields.
    """
    prefix = struct if prefix is None else prefix
    field_type = df.schema[struct].dataType
    if not isinstance(field_type, T.StructType):
        raise TypeError(f"{struct} is not a struct column")
    out: list[Column] = []
    for name in df.columns:
        if name == struct:
            out.extend(F.col(struct).getField(f.name).alias(f"{prefix}_{f.name}") for f in field_type.fields)
        else:
            out.append(F.col(name))
    return df.select(*out)


def flatten_structs(df: DataFrame, structs: Iterable[str]) -> DataFrame:
    """Flatten several struct columns with :func:`flatten_struct`."""
    for s in structs:
        df = flatten_struct(df, s)
    return df


def fill_false(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """NULL becomes false in the named boolean columns; columns of other types are untouched."""
    return df.fillna(False, subset=list(names))


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows that hold a NULL in any column."""
    return df.dropna(how="any")


def preview(df: DataFrame, order_by: Iterable[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ascending order of ``order_by``, NULLs last, as a DataFrame.

    Ordering makes the preview repeatable; Spark plans this as a top-k, so no full sort runs.
    """
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
