"""Build a Spark session tuned for this library. Any other session works too."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Window functions and parsing cost far more per byte than AQE assumes when coalescing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Jobs run many short stages; these settings let them compile generated code only once.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # By default, a stream launches one task per new file just to look up its size.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Recording the call site of every column expression slows the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` when running under ``spark-submit``.

    ``settings`` override ``DEFAULTS``, and both override the ``spark-submit`` configuration.
    """
    builder = SparkSession.builder.appName("tickframe").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the cluster's core count and the number of shuffle partitions.

    Adaptive query execution coalesces partitions by size in bytes. Stages dominated by other costs,
    such as training models or opening files, repartition to this number to keep the cluster busy.
    """
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    # Spark's default partition count allows for a cluster scaling up, which local mode cannot do.
    default_partitions = (
        "1" if is_local_mode(spark) else spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
    )
    num_partitions = initial_partitions or spark.conf.get(
        SHUFFLE_PARTITIONS_SETTING, default_partitions
    )
    return max(spark.sparkContext.defaultParallelism, int(num_partitions))
