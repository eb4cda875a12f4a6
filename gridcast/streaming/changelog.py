"""Streaming plumbing: file sources, an idempotent changelog sink and its latest view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from gridcast.operators.panel import keep_last_by
from gridcast.sources.schemas import DECLARED
from gridcast.sources.tables import nan_to_null

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep large streaming state (seen play keys) on local disk rather than the heap.

    Only applied when the session has not chosen a state store itself.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def read_feed_stream(spark: SparkSession, folder: str, name: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Stream the ``<name>*.parquet`` deliveries of ``folder`` with the declared schema.

    A delivery is one Parquet file or, as Spark writes tables, a folder of part files.
    """
    reader: DataStreamReader = spark.readStream.schema(DECLARED[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return nan_to_null(reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet"))


class ChangelogWriter:
    """foreachBatch sink: each micro-batch's updated rows become partition batch_id=N.

    Re-running a batch after a failure overwrites its own partition only, so the
    changelog never holds a batch twice; the current table is the latest row per
    key across batches.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("batch_id").parquet(self.path))


def run_to_changelog(stream: DataFrame, path: str, checkpoint: str, name: str) -> None:
    """Process everything available (in as many micro-batches as the source allows), then stop."""
    query = (stream.writeStream.queryName(name).outputMode("update")
                   .foreachBatch(ChangelogWriter(path))
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_view(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Current table from a changelog: the row of the highest batch per key."""
    log = spark.read.parquet(path)
    return keep_last_by(log, keys, ["batch_id"]).select(*columns)
