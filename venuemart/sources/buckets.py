"""A table store for tables that are updated often: each table lies in hash buckets of its key.

An update writes new versions of the buckets it touches and leaves the others alone. The versions of
one update share a folder, ``u<number>``; a replaced table starts over with ``t<number>``. Spark's
``_SUCCESS`` marker makes all buckets of an update valid at once, so an update that is cut off
changes nothing and can be repeated.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from venuemart.operators.star import update_by_key as update_rows
from venuemart.runtime import file_system


class BucketedTables:
    """Tables below ``root``, each in ``buckets`` buckets by ``key``; rows with a NULL key share one."""

    def __init__(self, spark: SparkSession, root: str, key: str = "business_id", buckets: int = 64):
        self.spark, self.root, self.key, self.buckets = spark, root.rstrip("/"), key, buckets
        self._own: set[str] = set()  # folders that this object wrote
        self._stale: list[str] = []  # of these, what the latest update replaced

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets))

    def _versions(self, name: str) -> tuple[dict[int, str], int]:
        """The folder that holds each bucket now, and the highest version number in use."""
        fs, path = file_system(self.spark, f"{self.root}/{name}")
        found = sorted((f.getPath() for f in fs.listStatus(path)), key=lambda p: p.getName()[1:]) if fs.exists(path) else []
        versions = [p for p in found if p.getName() != "schema"]
        current: dict[int, str] = {}
        for version in versions:
            if fs.exists(version.suffix("/_SUCCESS")):
                if version.getName().startswith("t"):
                    current = {}
                folders = [f.getPath() for f in fs.listStatus(version) if f.getPath().getName().startswith("bucket=")]
                current |= {int(f.getName().removeprefix("bucket=")): f.toString() for f in folders}
        return current, max((int(p.getName()[1:]) for p in versions), default=0)

    def exists(self, name: str) -> bool:
        fs, path = file_system(self.spark, f"{self.root}/{name}/schema/_SUCCESS")
        return fs.exists(path)

    def _read(self, name: str, folders: Iterable[str]) -> DataFrame:
        empty = self.spark.read.parquet(f"{self.root}/{name}/schema")
        folders = list(folders)
        return self.spark.read.schema(empty.schema).parquet(*folders) if folders else empty

    def read(self, name: str) -> DataFrame:
        return self._read(name, self._versions(name)[0].values())

    def _write(self, df: DataFrame, name: str, kind: str, number: int) -> None:
        folder = f"{self.root}/{name}/{kind}{number:08d}"
        df.withColumn("bucket", self._bucket()).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        self._own.add(folder)

    def overwrite(self, df: DataFrame, name: str) -> None:
        """Replace the table's contents; creates it when absent."""
        number = self._versions(name)[1] + 1
        self._write(df, name, "t", number)
        df.limit(0).write.mode("overwrite").parquet(f"{self.root}/{name}/schema")

    def update_by_key(self, name: str, updates: DataFrame, columns: Iterable[str], keys: Sequence[str] | None = None) -> int:
        """Overwrite ``columns`` of rows whose key matches an update row; return their number.

        ``updates`` must be unique by key. It is read twice: first to see which buckets it touches.
        Versions that were replaced an update ago go, if this object wrote them.
        """
        if keys and list(keys) != [self.key]:
            raise ValueError(f"the table is kept by {self.key}, not by {keys}")
        current, number = self._versions(name)
        touched = {r[0] for r in updates.where(F.col(self.key).isNotNull()).select(self._bucket()).distinct().collect()}
        old = {b: folder for b, folder in current.items() if b in touched}
        if not old:
            return 0
        target = self._read(name, old.values())
        hits = Observation()
        updated = update_rows(target, updates, list(columns), [self.key], matched_column="__venuemart_hit")
        updated = updated.observe(hits, F.count_if("__venuemart_hit").alias("updated"))
        self._write(updated.select(*target.columns), name, "u", number + 1)
        for folder in self._stale:
            fs, path = file_system(self.spark, folder)
            fs.delete(path, True)
        self._stale = [f for f in old.values() if any(f.removeprefix("file:").startswith(own.removeprefix("file:") + "/") for own in self._own)]
        return hits.get["updated"]
