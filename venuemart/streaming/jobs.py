"""Streaming versions of the count and normalisation jobs, with restart-safe progress.

All of them keep their progress in a checkpoint location; a stopped query restarted with the
same location resumes after the last committed micro-batch, and a batch that was in flight is
replayed with the same rows. Each sink is written so that a replay changes nothing:

* Running counts keep their totals in Spark's state store and publish, per micro-batch, the new
  totals of the businesses that batch touched, into the batch's own folder of a changelog
  table (``epoch=<batch id>``), replaced on replay. The current count of a business is the one
  of its latest batch. No watermark is set: late and out-of-order rows are counted like any
  other, and state holds one row per business.
* Normalised reviews go through Spark's file sink, whose commit log gives exactly-once appends.
* The tip refresh resets the fact table's counts once, before the first batch, then applies
  each batch's new totals by key; totals replace the old value, so applying a batch twice
  gives the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from venuemart.functions import count_tokens
from venuemart.operators.star import new_measure, tip_key
from venuemart.operators.users import normalize_reviews
from venuemart.runtime import file_system
from venuemart.schemas import TABLES


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An exported table as a stream: ``<name>.parquet`` and later ``<name>-*.parquet`` in ``folder``.

    Each of them is a file or a folder of part files. A table that isn't there raises an error.
    """
    path = f"{folder}/{{{name}.parquet,{name}-*.parquet}}"
    spark.read.schema(TABLES[name]).parquet(path)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def tip_count_updates(tips: DataFrame) -> DataFrame:
    """Running tips per business id cut to 22 characters; NULL ids are counted nowhere."""
    keyed = tips.select(tip_key("business_id").alias("business_id")).where(F.col("business_id").isNotNull())
    return keyed.groupBy("business_id").agg(F.count(F.lit(1)).alias("nbTip_temp"))


def checkin_count_updates(checkins: DataFrame) -> DataFrame:
    """Running check-in tokens per business over non-NULL date lists; NULL is a group."""
    rows = checkins.where(F.col("date").isNotNull())
    return rows.groupBy("business_id").agg(F.sum(count_tokens("date")).alias("nbchekin_temp"))


def rating_updates(reviews: DataFrame) -> DataFrame:
    """Running ``rating`` (number of reviews, mean stars) per business; a ``review_id`` counts once.

    A copy may arrive however late, so the ids seen are kept for good, in the state store.
    """
    once = reviews.where("business_id IS NOT NULL").select("review_id", "business_id", "stars").dropDuplicates(["review_id"])
    rating = F.struct(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("stars"))
    return once.groupBy("business_id").agg(rating.alias("rating"))


def read_ratings(spark: SparkSession, changelog: str) -> DataFrame:
    """The current number of reviews and mean stars of each business."""
    latest = read_running_counts(spark, changelog, "business_id", "rating", "struct<reviews: bigint, stars: double>")
    return latest.select("business_id", "rating.*")


def _start(stream: DataFrame, checkpoint: str, sink, once: bool, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


MERGE_EVERY = 50  # batches


def merge_changelog(spark: SparkSession, changelog: str, batch_id: int) -> None:
    """Write what is current after a batch into one folder, so that readers need no batch before it."""
    log = read_changelog(spark, changelog)
    key = log.columns[0]
    latest = log.withColumn("_latest", F.max("epoch").over(Window.partitionBy(key))).where("epoch = _latest").drop("_latest")
    latest.withColumnRenamed("epoch", "_epoch").write.mode("overwrite").parquet(f"{changelog}/upto={batch_id}")


def read_changelog(spark: SparkSession, changelog: str, schema: str | None = None) -> DataFrame:
    """The rows published since the latest merge, and the merged ones, each with its ``epoch``.

    A batch publishes all rows of the keys it touched, the key being the first column.
    """
    fs, path = file_system(spark, changelog)
    found: dict[str, dict[int, str]] = {"epoch": {}, "upto": {}}
    for status in fs.listStatus(path) if fs.exists(path) else []:
        kind, _, number = status.getPath().getName().partition("=")
        if kind in found and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found[kind][int(number)] = status.getPath().toString()
    merged = max(found["upto"], default=-1)
    reader = lambda more="": spark.read.schema(schema + more) if schema else spark.read
    parts = []
    if merged >= 0:
        parts.append(reader(", _epoch bigint").parquet(found["upto"][merged]).withColumnRenamed("_epoch", "epoch"))
    newer = [folder for number, folder in found["epoch"].items() if number > merged]
    if newer:
        since = reader(", epoch bigint").option("basePath", changelog).parquet(*newer)
        parts.append(since.withColumn("epoch", F.col("epoch").cast("bigint")))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], f"{schema}, epoch bigint")


def start_running_counts(
    counts: DataFrame, changelog: str, checkpoint: str, once: bool = True, name: str | None = None, merge_every: int = MERGE_EVERY
) -> StreamingQuery:
    """Publish the running totals of a streaming aggregation into a changelog table.

    Every ``merge_every`` batches the current totals are merged, so that a read stays as short as that.

    ``once`` processes what has arrived and stops (``availableNow``); otherwise the query keeps
    running with a 30-second trigger.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changelog}/epoch={batch_id}")
        if (batch_id + 1) % merge_every == 0:
            merge_changelog(batch.sparkSession, changelog, batch_id)

    return _start(counts, checkpoint, publish, once, name)


def read_running_counts(spark: SparkSession, changelog: str, key: str, value: str, value_type: str = "bigint") -> DataFrame:
    """The current count per key: its value in the latest batch that touched it."""
    log = read_changelog(spark, changelog, f"`{key}` string, `{value}` {value_type}")
    return log.groupBy(key).agg(F.max_by(value, "epoch").alias(value))


def start_review_append(reviews: DataFrame, target: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append arriving reviews, date typed, to a Parquet table exactly once per input row."""
    writer = (
        normalize_reviews(reviews)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start(target)


def has_progress(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a streaming query has already planned a batch with this checkpoint location."""
    try:
        return not spark.read.text(f"{checkpoint}/offsets").isEmpty()
    except AnalysisException:
        return False


def start_tip_refresh(
    tables, tips: DataFrame, checkpoint: str, fact: str = "fact", once: bool = True
) -> StreamingQuery:
    """Keep ``fact.nbtip`` equal to each business's tip count as tips arrive.

    Before the first batch of a new checkpoint every keyed fact row is reset to 0, so stale
    counts from an earlier load do not survive even when no tip ever arrives; each batch then
    sets the new totals of the businesses it touched. Rows with a NULL key are never changed.
    A restart with the same checkpoint skips the reset and resumes. With ``BucketedTables`` a batch
    rewrites only the buckets of ``fact`` that it touches.
    """
    if not has_progress(tables.spark, checkpoint):
        counts = tip_count_updates(tips.sparkSession.createDataFrame([], tips.schema))
        reset = new_measure(tables.read(fact), counts, "nbTip_temp", "nbtip")
        tables.update_by_key(fact, reset, ["nbtip"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        tables.update_by_key(fact, batch.withColumnRenamed("nbTip_temp", "nbtip"), ["nbtip"])
        batch.unpersist()

    return _start(tip_count_updates(tips), checkpoint, apply, once, None)
