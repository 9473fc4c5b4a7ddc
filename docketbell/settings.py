"""Court-specific constants and the Spark configuration used by the jobs."""

from datetime import date

from pyspark.sql import SparkSession

COURT_TIMEZONE = "America/New_York"
LEAD_DAYS = 7

# Values as stored in the case database: the phone types that receive texts, and the lookup type for courtrooms.
TEXTABLE_TYPES = ("CELL", "MOBILE")
ROOM_LOOKUP_TYPE = "CourtRoom"

# Date of the data extract. Jobs that read a data directory default to it so their results are reproducible.
EXTRACT_DATE = date(2024, 3, 5)

HOT_GROUP_ROWS = "spark.docketbell.hotGroupRows"
TASK_ROWS = "spark.docketbell.taskRows"
STREAM_BATCH_BYTES = "spark.docketbell.stream.batchBytes"
STREAM_INTERVAL = "spark.docketbell.stream.interval"


def apply_performance_defaults(spark: SparkSession) -> None:
    """Apply defaults for performance settings not already set on the session. None of them affects results."""
    sc = spark.sparkContext
    defaults = {
        # Split skewed join partitions even if that introduces an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Date-partitioned writes have per-directory overhead, so even small datasets benefit from using all cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
        # Late events are never dropped, so streaming state outgrows the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    # Set partition counts in local mode only: a cluster's initial size does not reflect its data volume.
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
            2 * sc.defaultParallelism
        )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
