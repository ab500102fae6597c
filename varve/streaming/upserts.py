"""Upsert rows by key into a Parquet table without a full scan or rewrite on every batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.sources.published import Properties, Table
from varve.sources.scratch import staged
from varve.streaming.runner import LAST_BATCH_PROPERTY

BATCH, BUCKET = "batch", "bucket"
# Upserting a row with this column set to true deletes its key.
TOMBSTONE_COL = "removed"
BASE_BATCH, N_BUCKETS = "base batch", "buckets"
SEED_BATCH_ID = -1
# Sized for a table of a few gigabytes. Aim for a few hundred megabytes per bucket.
NUM_BUCKETS = 8


class KeyedTable:
    """A merge-on-read table made up of a base snapshot and per-batch deltas.

    Rows are partitioned by the hash bucket of their key and sorted by key. Each batch reads only
    the buckets containing its keys and appends only its own rows. Reads resolve each key to the
    latest batch that contains it. After `compact_after` batches, the deltas are compacted into a
    new base snapshot, which is also when a change to `buckets` takes effect. Keys must not be null.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        buckets: int = NUM_BUCKETS,
        compact_after: int = 16,
    ) -> None:
        self.table = table
        self.keys = list(keys)
        self.buckets = buckets
        self.compact_after = compact_after

    def seed(
        self, build_df: Callable[[], DataFrame], origin: str | None = None
    ) -> None:
        """Initialize the table from `build_df()` unless it exists and matches any given `origin`."""
        if not (self.table.is_built_from(origin) if origin else self.table.exists()):
            self._rebase(build_df(), {LAST_BATCH_PROPERTY: SEED_BATCH_ID}, origin)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return current rows, optionally filtered to the keys in `only` (evaluated twice)."""
        if only is None:
            stored_df = self.table.read()
        else:
            bucket_rows = (
                only.select(self._bucket(self._stored_buckets())).distinct().collect()
            )
            stored_df = self.table.read({bucket for (bucket,) in bucket_rows})
            stored_df = stored_df.join(
                only.select(*self.keys).distinct(), self.keys, "left_semi"
            )
        base_df = stored_df.filter(F.col(BATCH) == self._base_batch())
        delta_df = stored_df.filter(F.col(BATCH) > self._base_batch())
        latest_batch = F.max(BATCH).over(Window.partitionBy(*self.keys))
        latest_df = delta_df.withColumn("newest", latest_batch).filter(
            F.col(BATCH) == F.col("newest")
        )
        merged_df = base_df.join(delta_df, self.keys, "left_anti").unionByName(
            latest_df.drop("newest")
        )
        return (
            merged_df.filter(~F.col(TOMBSTONE_COL))
            .select(*stored_df.columns)
            .drop(BATCH, BUCKET, TOMBSTONE_COL)
        )

    def upsert(self, updates_df: DataFrame, progress: Properties) -> None:
        """Upsert `updates_df`, replacing all stored rows with a matching key."""
        batch_id = progress[LAST_BATCH_PROPERTY]
        num_buckets = self._stored_buckets()
        bucketed_df = self._laid_out(updates_df, batch_id, num_buckets)
        properties = {**progress, N_BUCKETS: num_buckets}
        self.table.append(bucketed_df, partition_by=BUCKET, properties=properties)
        if batch_id - self._base_batch() >= self.compact_after:
            self._rebase(self.read(), progress)

    def merging(
        self, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> Callable[[DataFrame, Properties], None]:
        """Return a batch writer that upserts `merge_fn(stored rows for the batch's keys, batch)`."""

        def write_batch(batch_df: DataFrame, progress: Properties) -> None:
            # The batch is reused, so materialize it to run its stateful operators only once.
            with staged(batch_df) as staged_df:
                self.upsert(merge_fn(self.read(only=staged_df), staged_df), progress)

        return write_batch

    def _rebase(
        self, df: DataFrame, progress: Properties, origin: str | None = None
    ) -> None:
        batch_id = progress[LAST_BATCH_PROPERTY]
        properties = {**progress, BASE_BATCH: batch_id, N_BUCKETS: self.buckets}
        bucketed_df = self._laid_out(df, batch_id, self.buckets)
        self.table.replace(
            bucketed_df, partition_by=BUCKET, properties=properties, origin=origin
        )

    def _laid_out(self, df: DataFrame, batch_id: int, buckets: int) -> DataFrame:
        is_deleted = (
            F.col(TOMBSTONE_COL) if TOMBSTONE_COL in df.columns else F.lit(False)
        )
        tagged_df = df.withColumns(
            {TOMBSTONE_COL: is_deleted, BATCH: F.lit(batch_id).cast("long")}
        )
        rebalanced_df = tagged_df.withColumn(BUCKET, self._bucket(buckets)).hint(
            "rebalance", BUCKET
        )
        return rebalanced_df.sortWithinPartitions(BUCKET, *self.keys)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), buckets).cast("int")

    def _stored_buckets(self) -> int:
        return self.table.manifest().properties.get(N_BUCKETS, self.buckets)

    def _base_batch(self) -> int:
        return self.table.manifest().properties.get(BASE_BATCH, SEED_BATCH_ID)
