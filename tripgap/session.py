"""SparkSession setup for the CLI and tests. The library itself runs on any session."""

from pyspark.sql import SparkSession

from tripgap.settings import Rules

# Config key for the local file path passed to ``Rules.from_file``.
RULES_SETTING = "spark.tripgap.rules"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep per-cell sketches in hash aggregation; at the default of 128 keys, every task would fall back to sorting.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Iterative jobs and micro-batches repeat their plans; at the default of 100 their compiled code is evicted.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Spark delete its checkpoint files once no DataFrame in this session references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``local_cores`` local threads, or on the ``spark-submit`` master if it is None."""
    options = dict(_DEFAULTS)
    if local_cores:
        options |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                local_cores
            ),
            "spark.sql.files.openCostInBytes": "1m",
            "spark.ui.showConsoleProgress": "false",
        }
    return (
        SparkSession.builder.appName("tripgap")
        .config(map=options | (settings or {}))
        .getOrCreate()
    )


def load_session_rules(spark: SparkSession) -> Rules:
    """Load rules from the file configured by ``RULES_SETTING``, or return the defaults if it is unset."""
    path = spark.conf.get(RULES_SETTING, None)
    return Rules.from_file(path) if path else Rules()
