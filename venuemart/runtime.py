"""Where jobs put the files they write when the caller gives no location.

Stages, warehouse tables and streaming progress must live on storage that every executor and
a restarted driver can reach. The cluster names that storage in ``spark.checkpoint.dir``; jobs
take a fresh folder below it for each run, so two runs never share or clear each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder of the cluster, as set in ``spark.checkpoint.dir`` when the session was built."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("build the session with spark.checkpoint.dir naming a folder that all executors share")
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, pointing it at the shared folder when unset."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark) + "/checkpoints")


def file_system(spark: SparkSession, location: str) -> tuple:
    """The Hadoop file system that holds ``location``, and its path there.

    This uses the JVM behind the session, so it needs a classic (non-Connect) session.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder below the shared folder that no earlier run has used."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


MIB = 1024 * 1024


def cluster_settings(shuffled_bytes: int, cores: int, partition_bytes: int = 128 * MIB) -> dict[str, str]:
    """Session settings for batch jobs that shuffle about ``shuffled_bytes`` on ``cores`` cores.

    What the jobs shuffle is keys and counts, a small part of the exports. Partitions hold about
    ``partition_bytes`` each, but there are at least two and at most ten per core: every map task
    writes a block for each of them, so their number must not grow with the input alone. Adaptive
    execution coalesces small ones, splits skewed join partitions and picks broadcast joins from
    measured sizes.
    """
    partitions = min(max(2 * cores, -(-shuffled_bytes // partition_bytes)), 10 * cores)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
    }


def stream_settings(cores: int) -> dict[str, str]:
    """Session settings for the streams: one state store per core, at most 1000, kept in RocksDB.

    The number of stores is fixed by a stream's first batch, and each store takes part in every
    batch, however small. RocksDB spills to disk instead of holding all running counts in memory.
    """
    return {
        "spark.sql.shuffle.partitions": str(min(cores, 1000)),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
