"""Warehouse tables: the fact table, the dimensions and the normalised user tables.

Two stores share one interface, so the jobs do not care where the warehouse lives:

* :class:`FolderTables` keeps each table as a Parquet folder below a root on shared storage.
* :class:`JdbcTables` keeps them in a relational database reached over JDBC (PostgreSQL in
  production). Reads can be split across tasks by a numeric column; keyed updates are staged
  in the database by Spark's parallel writer and applied there by one ``UPDATE``/``MERGE``.

Overwriting a table from a plan that still reads it would leave the table empty. The Parquet
store therefore writes a new version of the table beside the old one. Over JDBC, keyed updates go
through a staging table for the same reason.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuemart.operators.star import update_by_key as update_rows
from venuemart.runtime import ensure_checkpoint_dir, file_system


def null_safe_anti_join(rows: DataFrame, existing: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``rows`` with no equal row in ``existing`` over ``columns``; NULL equals NULL."""
    cond = None
    for c in columns:
        term = rows[c].eqNullSafe(existing[c])
        cond = term if cond is None else cond & term
    return rows.join(existing.select(*columns), on=cond, how="left_anti")


class FolderTables:
    """Tables stored as Parquet folders ``<root>[/<schema>]/<name>/a`` and ``…/b``.

    A table is replaced by writing the slot that isn't in use. Spark adds the ``_SUCCESS`` marker when
    a write has ended, and the slot with the latest marker is the table; so a write that fails, or is
    cut off, leaves the table as it was, and a plan may read the table that it replaces. Plans made
    before keep reading the version they saw until the table is replaced a second time. However often
    and by however many programs a table is replaced, it takes the room of two.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _folder(self, name: str) -> str:
        base = f"{self.root}/{self.schema}" if self.schema else self.root
        return f"{base}/{name}"

    def _slots(self, name: str) -> list[str]:
        """The slots that hold a complete version of the table, the current one first."""
        fs, path = file_system(self.spark, self._folder(name))
        markers = {slot: path.suffix(f"/{slot}/_SUCCESS") for slot in "ab"}
        times = {slot: fs.getFileStatus(marker).getModificationTime() for slot, marker in markers.items() if fs.exists(marker)}
        return sorted(times, key=times.get, reverse=True)

    def location(self, name: str) -> str:
        """The folder of the table's current version."""
        return f"{self._folder(name)}/{(self._slots(name) or 'a')[0]}"

    def in_schema(self, schema: str) -> FolderTables:
        """The same store, addressing the tables of another schema."""
        return FolderTables(self.spark, self.root, schema)

    def exists(self, name: str) -> bool:
        return bool(self._slots(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.location(name))

    def overwrite(self, df: DataFrame, name: str) -> None:
        """Replace the table's contents; creates it when absent."""
        free = "b" if self._slots(name)[:1] == ["a"] else "a"
        df.write.mode("overwrite").parquet(f"{self._folder(name)}/{free}")

    def append(self, df: DataFrame, name: str, skip_existing: bool = False) -> None:
        """Append rows, creating the table when absent.

        With ``skip_existing`` only rows that the table does not already hold are appended
        (NULL matching NULL), so running a load twice leaves each row once.
        """
        if not self.exists(name):
            self.overwrite(df, name)
            return
        if skip_existing:
            df = null_safe_anti_join(df, self.read(name), df.columns)
        df.write.mode("append").parquet(self.location(name))

    def apply_staged(
        self, name: str, staging: str, columns: Iterable[str], keys: Sequence[str] = ("business_id",)
    ) -> int:
        """Copy ``columns`` of the staged table into rows of ``name`` with equal ``keys``.

        The staged table must be unique by ``keys``. No row is inserted or deleted; returns the
        number of rows updated.
        """
        return self.update_by_key(name, self.read(staging), columns, keys)

    def update_by_key(
        self, name: str, updates: DataFrame, columns: Iterable[str], keys: Sequence[str] = ("business_id",)
    ) -> int:
        """Overwrite ``columns`` of rows whose ``keys`` match an update row; return their number.

        ``updates`` must be unique by ``keys``. No row is inserted or deleted. The rows are counted
        while the new version is written.
        """
        target = self.read(name)
        updated = update_rows(target, updates, list(columns), keys, matched_column="__venuemart_hit")
        hits = Observation()
        updated = updated.observe(hits, F.count_if("__venuemart_hit").alias("updated"))
        self.overwrite(updated.select(*target.columns), name)
        return hits.get["updated"]


def quote_identifier(name: str) -> str:
    """``name`` as a double-quoted SQL identifier, so reserved words such as user are safe."""
    return '"' + name.replace('"', '""') + '"'


def quote_text(text: str) -> str:
    """``text`` as an SQL string."""
    return "'" + text.replace("'", "''") + "'"


def update_from_sql(
    target: str,
    staging: str,
    columns: Sequence[str],
    keys: Sequence[str],
    dialect: str = "postgresql",
) -> str:
    """SQL that copies ``columns`` from ``staging`` into matching rows of ``target``.

    ``postgresql`` gives ``UPDATE … FROM``; ``merge`` gives the standard ``MERGE`` that other
    databases accept. Rows with NULL keys never match, and neither statement inserts or
    deletes. Table names are used as given, so pass them qualified and quoted as needed.
    """
    q = quote_identifier
    on = " AND ".join(f"t.{q(k)} = s.{q(k)}" for k in keys)
    if dialect == "postgresql":
        sets = ", ".join(f"{q(c)} = s.{q(c)}" for c in columns)
        return f"UPDATE {target} AS t SET {sets} FROM {staging} AS s WHERE {on}"
    if dialect == "merge":
        sets = ", ".join(f"{q(c)} = s.{q(c)}" for c in columns)
        return f"MERGE INTO {target} AS t USING {staging} AS s ON {on} WHEN MATCHED THEN UPDATE SET {sets}"
    raise ValueError(f"unknown dialect {dialect!r}")


class JdbcTables:
    """Tables in a relational database, read and written by Spark's JDBC source.

    ``properties`` holds ``user``, ``password`` and ``driver``; the caller brings them, along
    with the driver's jar on the classpath. ``schema`` qualifies every table name, which is
    quoted, so ``user`` can be a table name.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str],
        schema: str | None = None,
        dialect: str = "postgresql",
        column_types: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties)
        self.schema = schema
        self.dialect = dialect
        self.column_types = column_types or {}

    def qualified(self, name: str) -> str:
        table = quote_identifier(name)
        return f"{quote_identifier(self.schema)}.{table}" if self.schema else table

    def in_schema(self, schema: str) -> JdbcTables:
        return JdbcTables(self.spark, self.url, self.properties, schema, self.dialect, self.column_types)

    def read(
        self,
        name: str,
        partition_column: str | None = None,
        lower_bound: int | None = None,
        upper_bound: int | None = None,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Read a whole table; with ``partition_column`` and bounds, in parallel ranges.

        Bounds only decide how the range is cut: rows outside them are still read, by the
        first and last tasks.
        """
        if partition_column is None:
            return self.spark.read.jdbc(self.url, self.qualified(name), properties=self.properties)
        return self.spark.read.jdbc(
            self.url,
            self.qualified(name),
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=self.properties,
        )

    def exists(self, name: str) -> bool:
        """Whether the database's catalogue lists the table; a failed connection raises an error."""
        schema = f"table_schema = {quote_text(self.schema)} AND " if self.schema else ""
        found = f"(SELECT 1 AS found FROM information_schema.tables WHERE {schema}table_name = {quote_text(name)}) AS t"
        return not self.spark.read.jdbc(self.url, found, properties=self.properties).isEmpty()

    def _writer(self, df: DataFrame):
        types = ", ".join(f"{quote_identifier(c)} {t}" for c, t in self.column_types.items() if c in df.columns)
        writer = df.write
        if types:
            writer = writer.option("createTableColumnTypes", types)
        return writer

    def overwrite(self, df: DataFrame, name: str) -> None:
        """Replace a table; each partition is written by its own task and transaction."""
        self._writer(df).jdbc(self.url, self.qualified(name), mode="overwrite", properties=self.properties)

    def append(self, df: DataFrame, name: str, skip_existing: bool = False) -> None:
        """Append rows, creating the table when absent; optionally only rows not yet present."""
        if skip_existing and self.exists(name):
            df = null_safe_anti_join(df, self.read(name), df.columns)
            ensure_checkpoint_dir(self.spark)
            df = df.checkpoint(eager=True)
        self._writer(df).jdbc(self.url, self.qualified(name), mode="append", properties=self.properties)

    def execute(self, sql: str) -> int:
        """Run one statement on the database from the Spark driver; return the rows affected.

        This uses the JVM behind the session, so it needs a classic (non-Connect) session.
        """
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            stmt = conn.createStatement()
            try:
                return int(stmt.executeUpdate(sql))
            finally:
                stmt.close()
        finally:
            conn.close()

    def apply_staged(
        self, name: str, staging: str, columns: Iterable[str], keys: Sequence[str] = ("business_id",)
    ) -> int:
        """Apply a staged table to ``name`` by key in the database; return the rows updated."""
        sql = update_from_sql(self.qualified(name), self.qualified(staging), list(columns), list(keys), self.dialect)
        return self.execute(sql)

    def update_by_key(
        self,
        name: str,
        updates: DataFrame,
        columns: Iterable[str],
        keys: Sequence[str] = ("business_id",),
        staging: str | None = None,
    ) -> int:
        """Stage ``updates`` in the database, apply them to ``name`` by key, drop the staging.

        The staging table gets a unique name unless one is given, holds only keys and new
        values, and never includes NULL keys. Returns the number of rows updated; errors are
        raised.
        """
        columns = list(columns)
        staging = staging or f"{name}_staging_{uuid.uuid4().hex[:12]}"
        staged = updates.select(*keys, *columns)
        for k in keys:
            staged = staged.where(F.col(k).isNotNull())
        self.overwrite(staged, staging)
        try:
            return self.apply_staged(name, staging, columns, keys)
        finally:
            self.execute(f"DROP TABLE {self.qualified(staging)}")
