"""Streaming sinks that process all available source files into an output table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from rollbook.operators.sizing import SHUFFLE_PARTITIONS_KEY, cores, get_parallelism
from rollbook.session import default_settings
from rollbook.storage.keyed import KeyedTable
from rollbook.storage.scratch import scratch_scope
from rollbook.storage.tables import TableStore

# Use RocksDB because the streams accept arbitrarily late data, so their state outgrows the heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def process_available_batches(
    stream_df: DataFrame,
    store: TableStore,
    table_name: str,
    batch_handler: Callable[[DataFrame], object],
) -> None:
    """Call `batch_handler` on each micro-batch of data received since the last run.

    The checkpoint is kept in `store` and identified by `table_name`. If no data has ever arrived,
    the handler receives one empty batch so that the table is created. Each batch's scratch storage
    is deleted as soon as the batch is processed.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            batch_handler(batch_df)

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", (store.folder / "checkpoints" / table_name).path)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with default_settings(stream_df.sparkSession, _get_state_store_config(stream_df)):
        query = writer.start()
    query.awaitTermination()
    if store[table_name].current() is None:
        batch_handler(stream_df.sparkSession.createDataFrame([], stream_df.schema))


def upsert_aggregates(
    aggregates: DataFrame,
    store: TableStore,
    table_name: str,
    key_columns: Sequence[str],
) -> DataFrame:
    """Upsert the streaming `aggregates` into `table_name` and return the table's contents."""
    table = KeyedTable(store[table_name], key_columns)
    process_available_batches(aggregates, store, table_name, table.upsert)
    return table.read()


def _get_state_store_config(stream_df: DataFrame) -> dict[str, str | int]:
    """Return state store and partition count defaults, which session settings can override.

    The state partition count is fixed on a stream's first run. A cluster may still be scaling up
    at that point, so it gets at least Spark's default. Local mode uses one partition per core.
    """
    is_local = stream_df.sparkSession.sparkContext.master.startswith("local")
    num_partitions = cores(stream_df) if is_local else get_parallelism(stream_df)
    return {**ROCKSDB_STATE_CONFIG, SHUFFLE_PARTITIONS_KEY: num_partitions}
