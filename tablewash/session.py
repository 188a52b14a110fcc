"""Session settings the jobs rely on, and access to the checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that keep plans adaptive and results independent of the machine:
# AQE re-plans joins at runtime from measured sizes (a shuffled side that
# turns out small becomes a broadcast; a skewed partition is split), and a
# fixed session time zone keeps date arithmetic stable. Every timestamp in
# the jobs is TIMESTAMP_NTZ, so results do not depend on the zone anyway.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # merges checkpoint their inputs; let Spark remove checkpoint files once
    # nothing references them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tablewash",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` plus ``conf``.

    On a cluster, leave ``master`` as None so spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    Reliable checkpoints and stream progress live there, so a lost
    executor never loses state. When the session names no folder, one under
    the warehouse (``spark.sql.warehouse.dir``, shared storage on a cluster)
    is used; the library never picks a machine-local folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = f"{warehouse.rstrip('/')}/_tablewash_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@contextmanager
def fine_shuffles(spark: SparkSession, partitions: int = 512, partition_bytes: str = "16m") -> Iterator[None]:
    """Let shuffles that run inside have many small partitions, unless the session sets their number or size.

    AQE gathers small partitions but can't cut one that a sort or group needs whole,
    and gathers too many by default: rows take several times more room in memory than
    in a shuffle. Small partitions keep each task's rows in memory, so a large table
    isn't spilled.
    """
    fine = {FIRST_PARTITIONS: str(partitions), PARTITION_BYTES: partition_bytes}
    ours = [key for key in fine if not spark.conf.get(key, None)]
    for key in ours:
        spark.conf.set(key, fine[key])
    try:
        yield
    finally:
        for key in ours:
            spark.conf.unset(key)


def freeze(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint and read it from there.

    For a result that several later steps read: they share the written rows
    instead of each recomputing the plan, and a lost executor re-reads them
    from shared storage.
    """
    checkpoint_dir(df.sparkSession)
    with fine_shuffles(df.sparkSession):
        return df.checkpoint(eager=True)
