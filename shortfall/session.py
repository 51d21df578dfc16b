"""Spark session creation and performance tuning for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings affect only performance and skew handling, not results.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.ui.enabled": "false",
}
SKEW_DEFAULTS = {
    # Skew detection uses compressed size, and rows sharing a hot key compress very well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "96m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
TASK_DEFAULTS = {
    # Spark sizes tasks by compressed bytes, but planning rows are ten times larger in memory.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
QUERY_DEFAULTS = {
    **SKEW_DEFAULTS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_STORED_BYTES_PER_PARTITION = 4 * 1024**2


def build_session(
    app_name: str = "shortfall", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session.

    ``settings`` overrides the startup settings. Query defaults apply only to keys that are not
    set in ``settings`` or the cluster configuration.
    """
    startup_settings = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=startup_settings)
        .getOrCreate()
    )
    set_defaults(spark, QUERY_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless it is already configured for this session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def scale_shuffle_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Scale the initial shuffle partition count to the table size to avoid spills.

    The count is never decreased. Adaptive execution coalesces the partitions of smaller shuffles.
    """
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    required_partitions = stored_bytes // _STORED_BYTES_PER_PARTITION
    if required_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or default_partitions
    ):
        spark.conf.set(_INITIAL_PARTITIONS, required_partitions)


def get_initial_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, including any scaling for table size."""
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return int(spark.conf.get(_INITIAL_PARTITIONS, None) or default_partitions)


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def single_machine_settings(cores: int, memory_gb: int = 8) -> dict[str, str]:
    """Return settings for running in local mode, in a single JVM with at least 2 GB of memory.

    The jobs have many short stages. Small memory pages and a preallocated young generation
    avoid memory allocation stalls in those stages.
    """
    jvm_options = [
        "-XX:+IgnoreUnrecognizedVMOptions",
        "-XX:+UseParallelGC",
        "-XX:+UseTransparentHugePages",
        "-XX:+AlwaysPreTouch",
        "-XX:MetaspaceSize=512m",
        "-XX:ReservedCodeCacheSize=1g",
        f"-Xms{max(2, memory_gb // 3)}g",
        "-Xmn1g",
    ]
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.buffer.pageSize": "2m",
        "spark.driver.memory": f"{memory_gb}g",
        "spark.driver.extraJavaOptions": " ".join(jvm_options),
        "spark.ui.showConsoleProgress": "false",
    }
