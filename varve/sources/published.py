"""Atomic Parquet table updates using the write-audit-publish pattern.

Plain Parquet has no transactions, so each load is written to a new folder, read back and
validated. It becomes visible only once a manifest that references it is committed::

    customers_scd/_loads/load=5f3a.../current_fiscal_year=2021/part-....parquet
    customers_scd/_manifests/00000001.json

Files are never moved, overwritten or deleted. A failed run leaves the table unchanged, reloads do
not affect concurrent readers, and a job can read the table it is replacing. Each table supports
only one writer at a time.
"""

import json
import re
from collections.abc import Callable, Container, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from varve.sources.files import Location, digest

# Data quality check that runs on the written rows and raises to block publishing.
Check = Callable[[DataFrame], None]
# Load metadata committed atomically with the data, such as streaming progress.
Properties = Mapping[str, str | int]

CODEC_SETTING = "spark.sql.parquet.compression.codec"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Each open file buffers a row group, so these two limits cap a task's write buffer memory.
MAX_OPEN_FILES = 64
ROW_GROUP_BYTES = 4 << 20


class NotPublishedError(LookupError):
    """Raised when a table or partition was never written or its load did not finish."""


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table revision. Revision 0 means the table does not exist yet.

    `origins` records the lineage of each folder; an entry is dropped when its folder is replaced.
    `whole` is true unless the table has only received single-partition writes.
    """

    revision: int = 0
    schema: StructType = field(default_factory=StructType)
    folders: Sequence[str] = ()
    properties: Properties = field(default_factory=dict)
    origins: Mapping[str, str] = field(default_factory=dict)
    whole: bool = False


class Table:
    """A manifest-backed Parquet table. Write methods return the new rows, re-read from storage."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._loads = Location(spark, f"{path}/_loads")
        self._manifests = Location(spark, f"{path}/_manifests")

    def manifest(self) -> Manifest:
        """Return the latest manifest, or an empty one if nothing has been published."""
        file_names = self._manifests.names()
        if not file_names:
            return Manifest()
        payload = json.loads((self._manifests / file_names[-1]).read_text())
        return Manifest(**{**payload, "schema": StructType.fromJson(payload["schema"])})

    def exists(self) -> bool:
        """Return whether any revision has been published."""
        return bool(self._manifests.names())

    def signature(self, partitions: Container[int] | None = None) -> str:
        """Return a change-detection signature for `partitions` (default: all); "" if none exist."""
        folders = _prune_folders(self.manifest(), partitions)
        return f"{self.path}@{digest(folders)}" if folders else ""

    def is_built_from(
        self, origin: str, partitions: Container[int] | None = None
    ) -> bool:
        """Return whether matching partitions exist and all were last built from `origin`."""
        manifest = self.manifest()
        origins = {
            manifest.origins.get(folder)
            for folder in _prune_folders(manifest, partitions)
        }
        return origins == {origin}

    def answers_for(self, column: str, value: int) -> bool:
        """Return whether this table is the authoritative source for a partition.

        True if the table is `whole` or a load of that partition was ever started.
        """
        folders = (
            self._loads / f"{load}/{column}={value}" for load in self._loads.names()
        )
        return self.manifest().whole or any(folder.exists() for folder in folders)

    def partitions(self) -> list[int]:
        """Return the published partition values in ascending order."""
        return sorted(
            {_parse_partition_value(folder) for folder in self.manifest().folders}
            - {None}
        )

    def has_partition(self, column: str, value: int) -> bool:
        """Return whether the partition has been published, even if it is empty."""
        return bool(_partition_folders(self.manifest(), column, value))

    def read(self, partitions: Container[int] | None = None) -> DataFrame:
        """Read the published `partitions` (default: all). Later filters also prune partitions."""
        manifest = self.manifest()
        if not manifest.revision:
            raise NotPublishedError(f"No finished load in {self.path}")
        return self._scan(_prune_folders(manifest, partitions), manifest.schema)

    def read_partition(self, column: str, value: int) -> DataFrame:
        """Read one partition, raising `NotPublishedError` if it has not been published."""
        manifest = self.manifest()
        folders = _partition_folders(manifest, column, value)
        if not folders:
            raise NotPublishedError(
                f"No finished load of {column}={value} in {self.path}"
            )
        return self._scan(folders, manifest.schema)

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        interleaved: bool = False,
        checks: Sequence[Check] = (),
        properties: Properties | None = None,
        origin: str | None = None,
    ) -> DataFrame:
        """Replace the entire table with `rows`.

        Set `interleaved` when each task writes to many partitions and row order does not matter.
        """
        empty_manifest = Manifest(revision=self.manifest().revision, whole=True)
        with (
            _unsorted_writer(rows) if interleaved else nullcontext(rows.write)
        ) as writer:
            new_folders = self._write(writer, partition_by)
        return self._publish(
            empty_manifest, [], new_folders, rows.schema, checks, properties, origin
        )

    def replace_partition(
        self,
        rows: DataFrame,
        column: str,
        value: int,
        *,
        checks: Sequence[Check] = (),
        properties: Properties | None = None,
        origin: str | None = None,
    ) -> DataFrame:
        """Replace a single partition with `rows`, which must all have `value` in `column`."""
        manifest = self.manifest()
        folder = f"{_new_load_folder()}/{column}={value}"
        rows.drop(column).write.parquet(f"{self._loads.path}/{folder}")
        replaced_folders = _partition_folders(manifest, column, value)
        retained_folders = [
            name for name in manifest.folders if name not in replaced_folders
        ]
        return self._publish(
            manifest,
            retained_folders,
            [folder],
            rows.schema,
            checks,
            properties,
            origin,
        )

    def append(
        self,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        properties: Properties | None = None,
        max_rows_per_file: int = 0,
    ) -> DataFrame:
        """Append `rows` to the table.

        `partition_by` must match the existing partitioning. `max_rows_per_file=0` means no limit.
        """
        manifest = replace(self.manifest(), whole=True)
        writer = rows.write.option("maxRecordsPerFile", max_rows_per_file)
        new_folders = self._write(writer, partition_by)
        return self._publish(
            manifest, manifest.folders, new_folders, rows.schema, (), properties, None
        )

    def follow(self, reader: DataStreamReader) -> DataFrame:
        """Stream the currently published loads. Later loads are picked up by the next run."""
        pattern = (
            f"{self._loads.path}/{{{','.join(self.manifest().folders or ['none'])}}}"
        )
        return reader.option("basePath", self._loads.path).parquet(pattern)

    def obsolete_loads(self) -> list[str]:
        """List the paths of replaced or unpublished loads, for cleanup by a retention policy."""
        active_loads = {folder.partition("/")[0] for folder in self.manifest().folders}
        return [
            f"{self._loads.path}/{name}"
            for name in self._loads.names()
            if name not in active_loads
        ]

    def _write(self, writer: DataFrameWriter, partition_by: str | None) -> list[str]:
        load_folder = _new_load_folder()
        target = self._loads / load_folder
        writer.parquet(target.path, partitionBy=partition_by)
        return (
            [f"{load_folder}/{name}" for name in target.names()]
            if partition_by
            else [load_folder]
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self._loads.path)
        paths = [f"{self._loads.path}/{folder}" for folder in folders]
        return reader.parquet(*paths).select(*(f"`{name}`" for name in schema.names))

    def _publish(
        self,
        base_manifest: Manifest,
        retained_folders: Sequence[str],
        new_folders: Sequence[str],
        schema: StructType,
        checks: Sequence[Check],
        properties: Properties | None,
        origin: str | None,
    ) -> DataFrame:
        written_df = self._scan(new_folders, schema)
        for check in checks:
            check(written_df)
        origins = {name: base_manifest.origins.get(name) for name in retained_folders}
        origins |= dict.fromkeys(new_folders, origin)
        manifest = {
            "revision": base_manifest.revision + 1,
            "schema": _merge_schemas(base_manifest.schema, schema).jsonValue(),
            "folders": [*retained_folders, *new_folders],
            "properties": {**base_manifest.properties, **(properties or {})},
            "origins": {
                name: folder_origin
                for name, folder_origin in origins.items()
                if folder_origin
            },
            "whole": base_manifest.whole,
        }
        self._manifests.add_text_file(
            f"{manifest['revision']:08d}.json", json.dumps(manifest)
        )
        return written_df


@contextmanager
def _unsorted_writer(rows: DataFrame) -> Iterator[DataFrameWriter]:
    """Yield a writer whose tasks keep one file open per partition to avoid sorting.

    By default, each task sorts its rows by partition, which spills to disk when they exceed its
    memory. With concurrent writers, Spark sorts only the rows remaining once `MAX_OPEN_FILES` are
    open. Tables written this way are large, so they use zstd unless the session sets a codec.
    """
    conf = rows.sparkSession.conf
    writer = rows.write.option("compression", conf.get(CODEC_SETTING, "zstd"))
    previous_limit = conf.get(OPEN_FILES_SETTING)
    conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
    try:
        yield writer.option("parquet.block.size", ROW_GROUP_BYTES)
    finally:
        conf.set(OPEN_FILES_SETTING, previous_limit)


def _new_load_folder() -> str:
    return f"load={uuid4()}"


def _partition_folders(manifest: Manifest, column: str, value: int) -> list[str]:
    return [
        folder for folder in manifest.folders if folder.endswith(f"/{column}={value}")
    ]


def _parse_partition_value(folder: str) -> int | None:
    match = re.search(r"/\w+=(-?\d+)$", folder)
    return int(match[1]) if match else None


def _prune_folders(manifest: Manifest, partitions: Container[int] | None) -> list[str]:
    """Return the folders that may contain rows for the given partitions."""
    return [
        folder
        for folder in manifest.folders
        if partitions is None
        or (value := _parse_partition_value(folder)) is None
        or value in partitions
    ]


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Add new columns to the schema, rejecting type changes. Earlier loads read them as null."""
    for column in incoming:
        expected = existing[column.name] if column.name in existing.names else column
        if expected.simpleString() != column.simpleString():
            raise TypeError(
                f"Cannot store {column.simpleString()} in {expected.simpleString()}"
            )
    return StructType(
        [
            *existing,
            *(column for column in incoming if column.name not in existing.names),
        ]
    )
