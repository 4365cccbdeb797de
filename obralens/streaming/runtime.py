"""Shared streaming helpers for checkpointing, state store configuration and deduplication."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from obralens.session import filter_unset_settings, session_settings

# Late reports must never be dropped, so no watermark evicts state. RocksDB keeps it off-heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Return a file stream reader that, unlike Spark's default, does not skip old files."""
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options)


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that calls `write_batch` and checkpoints to `<folder>/_progress`.

    The last micro-batch may be replayed after a restart, so `write_batch` must be idempotent. With
    a `trigger_interval` such as "5 minutes", the query keeps running; otherwise it stops after
    processing all available data.
    """
    spark = stream.sparkSession
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with session_settings(spark, filter_unset_settings(spark, _ROCKSDB_STATE_SETTINGS)):
        return writer.start(checkpointLocation=f"{folder}/_progress")


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate the stream on the integer `id_column`, however late duplicates arrive.

    Duplicates within an Arrow batch are dropped before the shuffle, so that a burst of redeliveries
    does not overload the single task that holds their state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )
