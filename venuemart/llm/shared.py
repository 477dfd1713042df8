"""Tables kept in the cluster's shared folder, and objects kept by Python workers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuemart.runtime import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df``, written once to a new folder below ``spark.checkpoint.dir``.

    Later steps, and tasks that are run again because an executor was lost, read the same rows.
    """
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


FILTER_BITS = 2**26  # 8 MB


def flagged(rows: DataFrame, keys: DataFrame, columns: list[str], name: str) -> DataFrame:
    """``rows`` with a boolean column ``name`` that is true wherever ``columns`` equal those of a row of ``keys``.

    It may be true for some other rows too, so a join has to follow, but one that shuffles few rows in
    vain. The hashes of the keys are bits of a map of fixed size, which every task gets. With more keys
    than bits most rows pass, which costs time but changes no result.
    """
    bit = F.pmod(F.xxhash64(*columns), F.lit(FILTER_BITS))
    part, at = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    bits = keys.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("bigint")
    found = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return rows.join(F.broadcast(bits), part == F.col("_part"), "left").select(*rows.columns, found.alias(name))


_COPY: list[tuple] = []


def worker_copy(kind: type, *arguments):
    """The object ``kind(*arguments)``, made once by each Python worker.

    Workers outlive tasks; so what the object has looked up stays known to later tasks. Only the
    latest object is kept, which bounds what a worker holds after a job.
    """
    if not _COPY or _COPY[0][0] != (kind, arguments):
        _COPY[:] = [((kind, arguments), kind(*arguments))]
    return _COPY[0][1]


def placed(rows: DataFrame, keys: list[str], order: list[str], at: str = "at", size: str = "size") -> DataFrame:
    """``rows`` with their place (from 0) among those of equal ``keys``, and the number of these.

    Rows are dealt to partitions by ranges of keys and order, so a key with most rows is spread over
    many. Only keys that reach over a border need the counts of other partitions: two a partition.
    Rows that are equal in keys and order are placed in any order, but for good: they are written first.
    """
    dealt = stored(rows.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()), "dealt")
    same = Window.partitionBy(*keys)
    counts = dealt.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_rows"))
    borders = (
        counts.withColumn("_before", F.sum("_rows").over(same.orderBy("_part")) - F.col("_rows"))
        .withColumn("_all", F.sum("_rows").over(same))
        .where("_rows < _all")
        .select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("_part").alias("_other"), "_before", "_all")
    )
    equal = reduce(lambda a, k: a & F.col(k).eqNullSafe(F.col(f"_{k}")), keys, F.col("_part") == F.col("_other"))
    own = Window.partitionBy("_part", *keys)
    return (
        dealt.withColumn(at, F.row_number().over(own.orderBy(*order)).cast("bigint") - 1)
        .withColumn(size, F.count(F.lit(1)).over(own))
        .join(F.broadcast(borders), equal, "left")
        .withColumn(at, F.col(at) + F.coalesce("_before", F.lit(0)))
        .withColumn(size, F.coalesce("_all", size))
        .select(*rows.columns, at, size)
    )
