"""Read landing directories as streams and run streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructType

from shortfall.sinks.merged import MergedTable
from shortfall.sinks.table import StoredTable
from shortfall.sources.schemas import SCHEMAS
from shortfall.sources.tables import Inputs, Tables
from shortfall.storage import is_folder

# Limits how much data is reprocessed when a batch fails.
DEFAULT_BATCH_BYTES = 64 * 1024**3


def read_landing(
    spark: SparkSession, folder: str, table: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(folder)


def stream_table(spark: SparkSession, data_dir: Inputs, table: str) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    tables = Tables(spark, data_dir)
    if name := tables.catalog_name_of(table):
        stream_df = spark.readStream.table(name).to(SCHEMAS[table])
    elif is_folder(spark, path := tables.path_of(table)):
        stream_df = read_landing(spark, path, table)
    else:
        # The file stream source rejects a single file path, so use a glob matching only that file.
        stream_df = read_landing(spark, f"{path[:-1]}[{path[-1]}]", table)
    return tables.replacing(**{table: stream_df})[table]


class BatchLog(StoredTable):
    """A table that stores the rows of each micro-batch exactly once.

    The table is partitioned by batch ID, so a replayed batch overwrites its previous attempt.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, *partition_by: str
    ):
        log_schema = StructType(list(schema)).add("batch_id", LongType())
        super().__init__(
            spark, path, log_schema, *partition_by, "batch_id", rebalance=False
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of one micro-batch."""
        self.replace_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("long")))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one micro-batch."""
        return self.read().where(f"batch_id = {batch_id}")


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job and its output table.

    ``folder`` holds both the job's tables and its checkpoint. Restarting the job with the same
    folder resumes from that checkpoint.
    """

    writer: DataStreamWriter
    folder: str
    table: StoredTable | MergedTable
    bookkeeping: tuple[str, ...] = ()

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background, with a trigger like ``processingTime="5 minutes"``."""
        writer = self.writer.option("checkpointLocation", f"{self.folder}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available files, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """Return the result as of the last completed batch, without internal columns."""
        return self.table.read().drop(*self.bookkeeping)
