"""Write a stream's micro-batches to a warehouse with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import nullcontext, suppress
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landledger.errors import ConflictError
from landledger.schemas import Table
from landledger.session import is_single_machine, session_settings
from landledger.sources.file_tree import tune_for_small_files
from landledger.sources.storage import cached
from landledger.sources.warehouse import Transaction, Warehouse

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, using defaults for any the session has not set."""
    # There is no watermark, so state never expires and should be kept on disk.
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_single_machine(spark):
        # State partitions are never coalesced; exceeding the core count only adds checkpoint files.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {name: spark.conf.get(name, value) for name, value in defaults.items()}


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, regardless of how far apart they arrive.

    Streaming deduplication has no partial aggregation before its shuffle, so a heavily duplicated
    row would cause skew. To limit this, each task first deduplicates within its Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the callback that writes its micro-batches.

    Spark may replay a batch after a failure. The last written batch ID is committed in the same
    release as the tables it changed, so replayed batches are detected and skipped.

    Attributes:
        name: The job's checkpoint name. The checkpoint is stored in and moves with the warehouse.
        stream: The incoming rows or, if ``aggregated``, the aggregates updated by each batch.
        store: Callback that writes one batch to the warehouse.
        table: The target table. Created empty at startup if it does not exist.
        aggregated: Whether ``stream`` keeps running aggregates in Spark's state store.
    """

    name: str
    stream: DataFrame
    store: Callable[[DataFrame, Transaction], None]
    table: Table
    aggregated: bool = False

    def start(
        self, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, using an interval like ``1 minute`` or else available-now."""
        spark = warehouse.spark
        with warehouse.transaction() as txn:
            txn.declare(self.table)
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{self.name}")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, batch_id, warehouse)
            )
        )
        with session_settings(spark, _state_store_settings(spark)):
            return writer.start()

    def catch_up(self, warehouse: Warehouse) -> None:
        """Process all data that has arrived since the last run, then stop."""
        with tune_for_small_files(warehouse.spark):
            self.start(warehouse).awaitTermination()

    def apply(self, batch_df: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
        """Write one batch idempotently, retrying on commit conflicts."""
        # Spark commits state only once the whole batch is computed, even for a replayed batch. It
        # cannot cache a batch that still reports the output ordering of its aggregation.
        sorted_df = batch_df.sortWithinPartitions(batch_df.columns[0])
        with cached(sorted_df) if self.aggregated else nullcontext(batch_df) as df:
            while True:
                with suppress(ConflictError):
                    return self._store_once(df, batch_id, warehouse)

    def _store_once(
        self, batch_df: DataFrame, batch_id: int, warehouse: Warehouse
    ) -> None:
        with warehouse.transaction() as txn:
            if batch_id > txn.marks.get(self.name, -1):
                self.store(batch_df, txn)
                txn.marks[self.name] = batch_id
