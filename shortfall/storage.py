"""Persist intermediate results to shared storage so they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from shortfall.session import overriding

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Parquet codec for planning rows, whose keys and descriptions are highly repetitive.
COMPACT_CODEC = "zstd"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if unset.

    Local mode falls back to a temporary directory; any other master must configure one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="shortfall-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating its lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def write_out(
    rows: DataFrame, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet and read it back, giving Spark accurate size statistics.

    A checkpoint inherits its plan's size estimate, which multiplies with every join. That prevents
    broadcast joins, and in a long loop computing the estimate takes longer than the joins.
    The shuffle files are not needed after the write, so Spark may clean them up immediately.
    """
    spark = rows.sparkSession
    path = f"{make_scratch_folder(spark, 'step')}/rows"
    with overriding(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(
            path, partitionBy=list(partition_by) or None, compression=compression
        )
    return spark.read.schema(rows.schema).parquet(path)


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a directory under the checkpoint directory that is deleted on application exit."""
    folder = make_new_folder(
        spark, f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(path)
    return folder


def make_new_folder(spark: SparkSession, location: str) -> str:
    """Create a directory and return its qualified path. Fail if it exists, to avoid stale data."""
    fs, path = _resolve_hadoop_path(spark, location)
    if fs.exists(path):
        raise FileExistsError(f"This output needs a new folder, but {location} exists")
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


def path_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists, on any Hadoop-compatible file system."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def make_empty_file(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.create(path, False).close()


def literal_pattern(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", location)


def count_entries(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in ``folder`` that match the glob ``pattern``."""
    return len(_glob_status(spark, folder, pattern))


def list_entries(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths that match the glob ``pattern``, relative to ``folder``."""
    depth = pattern.count("/") + 1
    paths = [
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    ]
    return ["/".join(path.split("/")[-depth:]) for path in paths]


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    fs, path = _resolve_hadoop_path(spark, f"{literal_pattern(folder)}/{pattern}")
    return fs.globStatus(path) or ()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
