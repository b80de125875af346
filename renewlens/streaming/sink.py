"""Write streaming micro-batches to a store with exactly-once semantics."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from renewlens.sources import files
from renewlens.sources.schemas import Table
from renewlens.sources.store import Release, Store

# Use RocksDB because per-customer and per-change state would outgrow the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a streaming query.

    `every` is the processing-time interval, such as "5 minutes". If unset, the query processes the
    available files and stops, which suits scheduled jobs. Both modes resume from the checkpoint.
    `files_per_batch` splits a large backlog into separately committed micro-batches.
    """

    every: str | None = None
    files_per_batch: int = 10_000

    def writer(self, stream_df: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Return a stream writer that uses this trigger and checkpoints to `checkpoint_dir`."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return stream_df.writeStream.trigger(**trigger).option(
            "checkpointLocation", checkpoint_dir
        )


AVAILABLE_NOW = TriggerConfig()


def publish_batches(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[Release, DataFrame], object],
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start an update-mode query that calls `process_batch` with a new release per micro-batch.

    The query must be the store's only writer: batch n maps to release n + 1, which is how a batch
    replayed after a restart is recognised as already published.
    """
    store = Store(stream_df.sparkSession, output_dir, sole_writer=True)
    checkpoint_dir = f"{store.root}/_progress"
    if store.last_number() and not files.exists(store.spark, checkpoint_dir):
        raise RuntimeError(
            f"{store.root} has tables but no saved progress; use a new folder."
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_release_number = store.last_number()
        if last_release_number == batch_id:
            with store.publish() as release:
                process_batch(release, batch_df)
        elif last_release_number == batch_id + 1:
            # A replayed batch must still be executed so that Spark commits its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"The saved progress doesn't belong to the tables in {store.root}."
            )

    writer = (
        trigger.writer(stream_df, checkpoint_dir)
        .outputMode("update")
        .foreachBatch(publish_batch)
    )
    return _start_with_state_store_settings(store.spark, writer)


def upsert_batches(
    stream_df: DataFrame, output_dir: str, table: Table, trigger: TriggerConfig
) -> StreamingQuery:
    """Start a query that upserts each micro-batch of updated rows into `table`."""
    return publish_batches(
        stream_df,
        output_dir,
        lambda release, batch_df: release.upsert(table, batch_df),
        trigger,
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def _start_with_state_store_settings(
    spark: SparkSession, writer: DataStreamWriter
) -> StreamingQuery:
    """Start a query with `STATE_STORE_SETTINGS` as temporary session defaults, which it copies."""
    with _stream_start_lock:
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_STORE_SETTINGS[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
