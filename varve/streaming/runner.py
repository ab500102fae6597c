"""Run streaming queries with exactly-once writes to their target tables."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from varve.sources.files import Location
from varve.sources.published import Properties, Table
from varve.sources.scratch import is_local
from varve.sources.streams import read_stream
from varve.sources.tables import InputTable
from varve.sources.warehouse import Warehouse

# Target number of micro-batches for processing a backlog.
DEFAULT_NUM_BATCHES = 3
# Table property holding the last committed batch ID. It is published atomically with the data.
LAST_BATCH_PROPERTY = "last batch"

# State is unbounded, so keep it on disk in RocksDB and upload only the changelog for each batch.
STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE_DEFAULTS = {
    STATE_PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per partition for stream-stream joins instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# These settings are applied temporarily to the shared session, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


class Sink(NamedTuple):
    """A stream and its target table. `store` must publish each batch with the given properties."""

    stream: DataFrame
    table: Table
    store: Callable[[DataFrame, Properties], object]
    output_mode: str = "append"

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self.table.manifest().properties.get(LAST_BATCH_PROPERTY, -1)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently, skipping it if it was committed before a restart."""
        if batch_id <= self.last_batch():
            # Stateful operators commit their state only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        self.store(batch_df, {LAST_BATCH_PROPERTY: batch_id})


def append_sink(stream_df: DataFrame, table: Table) -> Sink:
    """Create a sink that appends each micro-batch to `table`."""
    return Sink(
        stream_df,
        table,
        lambda batch_df, progress: table.append(batch_df, properties=progress),
    )


class StreamJob:
    """A streaming job whose staged input files, offsets and state are stored in a warehouse."""

    def __init__(self, name: str, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.folder = warehouse.checkpoint(name)

    def read(self, data_dir: str, table: InputTable, batches: int) -> DataFrame:
        """Read the input table as a streaming DataFrame."""
        staging_table = Table(self.spark, f"{self.folder}/deliveries")
        return read_stream(
            self.spark, data_dir, table, deliveries=staging_table, batches=batches
        )

    def catch_up(self, **sinks: Sink) -> None:
        """Run the named sinks concurrently until all available data has been processed."""
        with ExitStack() as stack:
            queries = []
            for name, sink in sinks.items():
                checkpoint = Location(self.spark, f"{self.folder}/{name}")
                # A new checkpoint restarts batch IDs at 0, so new data would be skipped as replays.
                if sink.last_batch() >= 0 and not checkpoint.exists():
                    raise RuntimeError(
                        f"{sink.table.path} cannot go on without {checkpoint.path}"
                    )
                writer = (
                    sink.stream.writeStream.foreachBatch(sink.write_batch)
                    .outputMode(sink.output_mode)
                    .option("checkpointLocation", checkpoint.path)
                    .trigger(availableNow=True)
                )
                with _QUERY_START_LOCK, _use_state_store_defaults(self.spark):
                    queries.append(writer.start())
                stack.callback(queries[-1].stop)
            for query in queries:
                query.awaitTermination()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset options while a starting query copies the config."""
    defaults = (
        {}
        if spark.conf.get(STATE_PROVIDER_SETTING, None)
        else dict(STATE_STORE_DEFAULTS)
    )
    if is_local(spark):
        # State partitions are never coalesced at runtime, and 200 stores are excessive locally.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
