"""Session settings and the shared folder that run tables are written to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins from
# measured sizes (a broadcast only happens after the small side has been
# materialised and measured), splits skewed shuffle partitions and coalesces
# tiny ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options of ``RECOMMENDED_CONF`` on a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and stream checkpoints.

    This is the folder the cluster names in ``spark.checkpoint.dir`` (or the
    one set with ``SparkContext.setCheckpointDir``). Run tables must live on
    shared storage so that they survive the loss of any executor, so a
    machine-local default is never invented here.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs"
        )
    return folder.rstrip("/")


def shuffle_partitions(spark: SparkSession) -> int:
    """Partitions for a range exchange: the session's shuffle partitions, or the cluster's cores if more.

    Adaptive execution can merge small range partitions afterwards but never
    splits them, so the count must already cover every core of the cluster.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, spark.sparkContext.defaultParallelism)
