"""Run a streaming query with its checkpoint and state stored alongside its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelrank.session import overridden
from reelrank.sources.folders import Folder

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_CONF = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    folder: Folder,
    every: str | None = None,
    output_mode: str = "append",
    large_state: bool = False,
) -> None:
    """Process each micro-batch with `handle_batch`, resuming from the checkpoint in `folder`.

    Returns after processing the available data, or runs until stopped if `every` sets a trigger interval
    such as "1 minute". Spark replays an unfinished batch on restart, so `handle_batch` must be idempotent.
    `large_state` enables the RocksDB state store, which keeps state off the executor heap.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with overridden(folder.spark, ROCKSDB_STATE_CONF if large_state else {}):
        query = writer.option("checkpointLocation", (folder / "progress").path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
